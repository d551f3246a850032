"""Toxicity scores from a small convolutional network over hashed words.

A word's embedding is the sum of one for its hash and one for the hash of its
first bytes, which its inflected forms share. Filters over one, two and three
words are max-pooled over the whole text, and a logistic layer scores the pooled
values. Thresholds are set for each language, which is told from function words
in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import Texts, find_words, hash_words, texts
from millrace.session import shared_root

WORD_BUCKETS = 1 << 18
HEAD_BUCKETS = 1 << 16
HEAD_BYTES = 4
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8

# Texts that a copy of the network learns from in one epoch before all copies are averaged.
PART_ROWS = 8_192
# Bits that tell which ids can have a label: at most 8 MB, however many labels there are.
ID_BITS = 1 << 26
# Changes are summed as whole numbers of this size, so that their order doesn't matter.
UNIT = 2.0**-40
# Chances are told apart by this many steps when thresholds are set.
STEPS = 10_000

FUNCTION_WORDS = {
    "en": "the of and to in is that for was with",
    "de": "der die das und ist nicht zu den mit von",
    "fr": "le la les des et est que dans une pour",
    "es": "el los las del que y por con una se",
}


def _language_table() -> np.ndarray:
    """For every word bucket the languages that have a function word there, as bits."""
    table = np.zeros(WORD_BUCKETS, np.uint8)
    for bit, listed in enumerate(FUNCTION_WORDS.values()):
        for part in texts(pa.array([listed])):
            buckets = hash_words(part, find_words(part)) % np.uint64(WORD_BUCKETS)
            table[buckets.astype(np.int64)] |= 1 << bit
    return table


LANGUAGES = _language_table()


class Tokens(NamedTuple):
    """Word and word-start buckets of several texts laid end to end."""

    words: np.ndarray
    heads: np.ndarray
    count: np.ndarray

    def languages(self) -> np.ndarray:
        """The language with most function words, from 1; 0 where there are none."""
        ends = np.cumsum(self.count)
        found = LANGUAGES[self.words]
        votes = []
        for bit in range(len(FUNCTION_WORDS)):
            total = np.concatenate([[0], np.cumsum(found >> bit & 1, dtype=np.int64)])
            votes.append(total[ends] - total[ends - self.count])
        votes = np.stack(votes, axis=1)
        return np.where(votes.max(1) > 0, votes.argmax(1) + 1, 0)


def tokens(part: Texts) -> Tokens:
    words = find_words(part)
    whole = hash_words(part, words) % np.uint64(WORD_BUCKETS)
    head = hash_words(part, words, head=HEAD_BYTES) % np.uint64(HEAD_BUCKETS)
    return Tokens(whole.astype(np.int32), head.astype(np.int32), np.bincount(words.rows, minlength=len(part.offsets) - 1))


class Network:
    """The network's weights, its forward pass and its training steps."""

    def __init__(self, seed: int) -> None:
        draw = np.random.default_rng(seed)
        # All weights lie in one table (SIZE equals FILTERS), so that the changes to any of them are rows of it.
        self.weights = np.zeros((WORD_BUCKETS + HEAD_BUCKETS + sum(WIDTHS) * SIZE + 2 * len(WIDTHS) + 1, FILTERS), np.float32)
        self.thresholds = np.full(len(FUNCTION_WORDS) + 1, 0.5)
        self._name_weights()
        self.words[:] = draw.normal(0, 0.01, (WORD_BUCKETS, SIZE))
        self.heads[:] = draw.normal(0, 0.01, (HEAD_BUCKETS, SIZE))
        for one in self.filters:
            one[:] = draw.normal(0, 0.3, one.shape)
            one[:, 0] = np.abs(one[:, 0]) + 0.5  # the first dimension starts as a word's odds
        self.bias[:] = -0.1
        self.out[:] = 0.2
        self.shift[0] = -2.0

    def _name_weights(self) -> None:
        sizes = [WORD_BUCKETS, HEAD_BUCKETS, *[width * SIZE for width in WIDTHS], len(WIDTHS), len(WIDTHS)]
        self.words, self.heads, *filters, self.bias, out, last = np.split(self.weights, np.cumsum(sizes))
        self.filters = [one.reshape(-1, SIZE, FILTERS) for one in filters]
        self.out, self.shift = out.reshape(-1), last[0, :1]

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        return self.weights, self.thresholds

    def __setstate__(self, state: tuple[np.ndarray, np.ndarray]) -> None:
        self.weights, self.thresholds = (part.copy() for part in state)
        self._name_weights()

    def start_from_odds(self, seen: np.ndarray, clean: int, toxic: int) -> None:
        """Sets first dimensions to how surely a bucket speaks for toxic texts, from 0 to 1.

        ``seen`` counts the clean and the toxic texts with each word and word start.
        """
        odds = np.log((seen[1] + 0.5) / (seen[0] + 0.5) * max(clean, 1) / max(toxic, 1))
        doubt = 2 * np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
        self.weights[: seen.shape[1], 0] = np.clip(odds - doubt, 0, 4) / 4

    def pool(self, text: Tokens) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest activation of each filter in each text (0 if none), and all activations."""
        embedded = self.words[text.words] + self.heads[text.heads]
        ends = np.cumsum(text.count)
        pooled = np.zeros((len(text.count), len(WIDTHS), FILTERS), np.float32)
        every = []
        for k, width in enumerate(WIDTHS):
            size = max(0, len(embedded) - width + 1)
            active = np.tile(self.bias[k], (size + 1, 1))
            for j in range(width):
                active[:size] += embedded[j : j + size] @ self.filters[k][j]
            enough = np.flatnonzero(text.count >= width)
            if len(enough):
                # Windows that reach into the next text stay out of the maximum.
                cuts = np.stack([ends[enough] - text.count[enough], ends[enough] - width + 1], axis=1).ravel()
                pooled[enough, k] = np.maximum(np.maximum.reduceat(active, cuts, axis=0)[::2], 0)
            every.append(active[:size])
        return pooled.reshape(len(text.count), -1), every

    def chance(self, text: Tokens) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pool(text)[0] @ self.out + self.shift)))

    def step(self, text: Tokens, label: float, rate: float) -> None:
        """One step of gradient descent on one text; only the windows that won the pooling learn."""
        pooled, every = self.pool(text)
        miss = float(1 / (1 + np.exp(-(pooled[0] @ self.out + self.shift[0]))) - label)
        slopes = (miss * self.out).reshape(len(WIDTHS), FILTERS)
        won = pooled[0].reshape(len(WIDTHS), FILTERS) > 0
        self.out -= rate * (miss * pooled[0] + 1e-4 * self.out)
        self.shift -= rate * miss
        for k, active in enumerate(every):
            live = np.flatnonzero(won[k])
            if not len(live):
                continue
            at, slope = active[:, live].argmax(0), rate * slopes[k, live]
            for j in range(WIDTHS[k]):
                words, heads = text.words[at + j], text.heads[at + j]
                embedded = self.words[words] + self.heads[heads]
                change = slope[:, None] * self.filters[k][j][:, live].T
                self.filters[k][j][:, live] -= slope * embedded.T
                np.subtract.at(self.words, words, change)
                np.subtract.at(self.heads, heads, change)
            self.bias[k, live] -= slope

    def set_thresholds(self, chances: np.ndarray, languages: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> None:
        """For each language the threshold with the best F1; with few toxic rows, that of all.

        Each entry stands for the texts of one language and chance: how many, and how many toxic.
        """
        for language in range(len(self.thresholds)):
            own = languages == language
            if toxic[own].sum() < 20:
                own = np.ones(len(toxic), bool)
            ranked, place = np.unique(-chances[own], return_inverse=True)
            right, taken = (np.cumsum(np.bincount(place, part[own], len(ranked))) for part in (toxic, rows))
            if not len(ranked) or not right[-1]:
                continue
            best = int((2 * right / (taken + right[-1])).argmax())
            following = -ranked[best + 1] if best + 1 < len(ranked) else 0.0
            self.thresholds[language] = np.clip((following - ranked[best]) / 2, 0.01, 0.99)

    def scores(self, text: Tokens, cut: float) -> np.ndarray:
        """Chances, stretched so that each language's threshold comes to lie at ``cut``."""
        chance, limit = self.chance(text), self.thresholds[text.languages()]
        return np.where(chance < limit, cut * chance / limit, cut + (1 - cut) * (chance - limit) / (1 - limit))


def train(
    docs: DataFrame, labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", epochs: int = 3, seed: int = 5
) -> Network:
    """Fits the network to the whole texts of all labelled documents (id and label 0 or 1).

    Texts are dealt into parts of about ``PART_ROWS``, once, and stay there. In each
    epoch every part trains a copy of the network, and the copies' changes are averaged;
    only changes reach the driver, never texts. A quarter of the texts, told by their
    hashed ids, sets the thresholds. Without toxic rows every score stays low.
    """
    network = Network(seed)
    known = labelled.select(id_col, F.col(label_col).cast("int").alias("label")).filter("label in (0, 1)")
    held = F.pmod("order", F.lit(4)) == 3
    order = F.xxhash64(id_col).alias("order")
    found = docs.select(id_col).join(known, id_col).select("label", order).filter(~held)
    counts = {r.label: r["count"] for r in found.groupBy("label").count().collect()}
    if not counts.get(1):
        return network
    parts = -(-sum(counts.values()) // PART_ROWS)
    # A merge join, so that labels never pass whole through the driver.
    rows = possibly_labelled(docs.select(id_col, text_col), known, id_col).join(known.hint("merge"), id_col).select("label", text_col, order)
    shared_root(docs.sparkSession)
    read = rows.mapInArrow(_tokenize, "label int, words binary, heads binary, order long").repartition(parts, "order").checkpoint()

    seen = np.zeros((2, WORD_BUCKETS + HEAD_BUCKETS))
    found = read.filter(~held).mapInArrow(_seen, "bucket int, clean long, toxic long").groupBy("bucket")
    found = found.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen[:, found["bucket"].to_numpy()] = [found["clean"].to_numpy(), found["toxic"].to_numpy()]
    network.start_from_odds(seen, counts.get(0, 0), counts[1])

    for epoch in range(epochs):
        shuffled = read.filter(~held).sortWithinPartitions(F.xxhash64("order", F.lit(epoch)), "order", "label", "words")
        changes = _changes(shuffled, network, 0.05 / (1 + epoch)).groupBy("row")
        changes = changes.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(FILTERS)]).toArrow()
        total = np.stack([changes[f"c{i}"].to_numpy() for i in range(FILTERS)], axis=1)
        network.weights[changes["row"].to_numpy()] += (total * UNIT / changes["n"].to_numpy()[:, None]).astype(np.float32)

    chances = _chances(read, network).groupBy(held.alias("held"), "language", "step")
    chances = chances.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("rows")).toPandas()
    checked = chances[chances["held"]] if chances["toxic"][chances["held"]].sum() else chances[~chances["held"]]
    columns = [checked[name].to_numpy() for name in ("step", "language", "toxic", "rows")]
    network.set_thresholds((columns[0] + 0.5) / STEPS, *columns[1:])
    return network


def possibly_labelled(docs: DataFrame, known: DataFrame, id_col: str) -> DataFrame:
    """Leaves out most documents whose id isn't among the known ones, and none whose id is.

    Ids are told by one bit of their hash, so that a join with ``known`` needn't move
    the texts of all documents.
    """
    if docs.schema[id_col].dataType != known.schema[id_col].dataType:
        return docs  # equal ids of two types have different hashes
    place = F.pmod(F.xxhash64(id_col), F.lit(ID_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = known.groupBy(bucket.alias("id_bucket")).agg(F.bitmap_construct_agg(bit).alias("id_bits"))
    byte = F.substring("id_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return docs.join(F.broadcast(marks), (F.col("id_bucket") == bucket) & marked, "leftsemi")


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, heads = [], []
        for part in texts(batch.column(1)):
            text = tokens(part)
            cuts = np.cumsum(text.count)[:-1]
            words += [one.tobytes() for one in np.split(text.words, cuts)]
            heads += [one.tobytes() for one in np.split(text.heads.astype(np.uint16), cuts)]
        columns = [batch.column(0), pa.array(words, pa.binary()), pa.array(heads, pa.binary()), batch.column(2)]
        yield pa.RecordBatch.from_arrays(columns, ["label", "words", "heads", "order"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Tokens, int]]:
    """Label, tokens and order of each stored text."""
    for batch in batches:
        for label, words, heads, order in zip(*(batch.column(name).to_pylist() for name in ("label", "words", "heads", "order"))):
            words, heads = np.frombuffer(words, np.int32), np.frombuffer(heads, np.uint16).astype(np.int32)
            yield label, Tokens(words, heads, np.array([len(words)])), order


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, WORD_BUCKETS + HEAD_BUCKETS), np.int64)
    for label, text, _ in _read(batches):
        seen[label, np.unique(text.words)] += 1
        seen[label, WORD_BUCKETS + np.unique(text.heads)] += 1
    used = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *map(pa.array, seen[:, used])], ["bucket", "clean", "toxic"])


def _changes(shuffled: DataFrame, network: Network, rate: float) -> DataFrame:
    """What one pass over each part changes in its copy of the network, by row of the weights."""
    shared = shuffled.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network.__new__(Network)
        own.__setstate__(shared.value.__getstate__())
        for label, text, _ in _read(batches):
            own.step(text, float(label), rate)
        change = own.weights.astype(np.float64) - shared.value.weights
        rows = np.flatnonzero(change.any(1))
        columns = [pa.array(one) for one in np.round(change[rows].T / UNIT).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *columns], ["row", *[f"c{i}" for i in range(FILTERS)]])

    return shuffled.mapInArrow(run, "row int, " + ", ".join(f"c{i} long" for i in range(FILTERS)))


def _chances(read: DataFrame, network: Network) -> DataFrame:
    """Label, language and chance of each text, the chance in whole steps."""
    shared = read.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(label, int(text.languages()[0]), int(shared.value.chance(text)[0] * STEPS), order) for label, text, order in _read([batch])]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["label", "language", "step", "order"])

    return read.mapInArrow(run, "label int, language int, step int, order long")


def score(docs: DataFrame, network: Network, *, cut: float = 0.3, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds a score from 0 to 1 for each whole text; from ``cut`` on it is toxic.

    Null and empty texts are scored like any other: nothing in them is toxic. A
    column named like the score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(tokens(part), cut) for part in texts(column))]))

    return docs.withColumn(score_col, scores(text_col))
