"""Phrases that occur together more than chance, from suffix trees built in parts.

Every place in the corpus starts a run of up to four words that stay within a piece
of a sentence. All these runs form one suffix tree, cut off at that depth, and a
phrase's count is the total of the leaves below it. The tree doesn't fit in memory,
so it is partitioned vertically: word prefixes are lengthened until few enough runs
start with each, prefixes are dealt to groups of bounded size, and each group builds
its subtrees on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import rank_within_groups
from millrace.session import stored

DEPTH = 4
# Runs handled at once when texts are read or runs are dealt.
CHUNK = 250_000
# Groups that runs are dealt to in one step; more groups take more steps.
FAN = 1024
SLICE = 4096
# Pieces end at punctuation and line ends; within them, words end at spaces and tabs.
PIECES = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" \n\n\n\n\n\n\n\n\n")
PACKED = "group int, langs array<string>, names binary, size long, columns array<binary>"
_TYPES = [pa.int32(), pa.list_(pa.string()), pa.binary(), pa.int64(), pa.list_(pa.binary())]


class Numbers(dict):
    """Numbers things 0, 1, 2 ... as they are first asked for."""

    def __missing__(self, key):
        self[key] = len(self)
        return self[key]


@dataclass
class Runs:
    """Runs of words with the names that their numbers stand for.

    ``columns`` has a column per run: its language, ``DEPTH`` words (0 where the run
    has ended), and ``whole``, the length from which on the run's prefixes have all
    of their runs in one group. ``counts`` tells how often each run occurs.
    """

    langs: list[str]
    names: list[bytes]
    columns: np.ndarray
    counts: np.ndarray

    def hashes(self) -> list[np.ndarray]:
        """64-bit hashes of language and first words, per length; an ended run keeps its last hash."""
        known = np.array([xxhash.xxh64_intdigest(name) for name in self.names], np.uint64)
        seeds = np.array([xxhash.xxh64_intdigest(lang.encode(), 1) for lang in self.langs], np.uint64)
        out = [seeds[self.columns[0]]]
        for column in self.columns[1 : DEPTH + 1]:
            mixed = (out[-1] ^ (out[-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + known[column]
            out.append(np.where(column > 0, mixed ^ (mixed >> np.uint64(32)), out[-1]))
        return out[1:]


def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
    """The runs that start at each word of whole texts (columns lang, text), some texts at a time."""
    tokens, langs, lengths = [], [], []

    def made() -> Runs:
        numbers, kinds = Numbers({b"": 0, b"\n": 1}), Numbers()
        ids = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
        lang = np.repeat(np.array([kinds[name] for name in langs], np.int32), lengths)
        starts = np.flatnonzero(ids > 1)
        ids = np.concatenate([np.where(ids > 1, ids, 0), np.zeros(DEPTH, np.int32)])
        columns = [lang[starts], ids[starts]]
        for i in range(1, DEPTH):
            columns.append(ids[starts + i] * (columns[-1] > 0))
        columns.append(np.full(len(starts), DEPTH, np.int32))
        return Runs(list(kinds), list(numbers), np.stack(columns), np.ones(len(starts), np.int64))

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            lines = (text.as_py() or "").encode().lower().translate(PIECES)
            before = len(tokens)
            tokens.extend(filter(None, lines.replace(b"\n", b" \n ").split(b" ")))
            tokens.append(b"\n")
            langs.append(lang)
            lengths.append(len(tokens) - before)
            if len(tokens) >= CHUNK:
                yield made()
                tokens, langs, lengths = [], [], []
    if tokens:
        yield made()


def pack(runs: Runs, group: np.ndarray) -> pa.RecordBatch:
    """Puts equal runs together and makes a row of each group's runs, with their own names."""
    order = np.argsort((group.astype(np.uint64) << np.uint64(40)) | (runs.hashes()[-1] >> np.uint64(24)))
    columns, group = runs.columns[:, order], group[order]
    first = np.flatnonzero(np.r_[True, (columns[:, 1:] != columns[:, :-1]).any(0) | (group[1:] != group[:-1])][: len(group)])
    rows = []
    if len(first):
        counts = np.add.reduceat(runs.counts[order], first)
        columns, group = columns[:, first], group[first]
        edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        for low, high in zip(edges[:-1], edges[1:]):
            held = columns[:, low:high].copy()
            used, places = np.unique(np.append(0, held[1 : DEPTH + 1]), return_inverse=True)
            held[1 : DEPTH + 1] = places[1:].reshape(DEPTH, -1)
            names = b"\n".join([runs.names[i] for i in used])
            rows.append((int(group[low]), runs.langs, names, high - low, [_narrow(c) for c in [*held, counts[low:high]]]))
    columns = zip(*rows) if rows else [[] for _ in _TYPES]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], ["group", "langs", "names", "size", "columns"])


def unpack(rows: list[dict]) -> Runs:
    """The runs of packed rows with one numbering of all their names."""
    langs, names = Numbers(), Numbers({b"": 0})
    parts, counts = [], []
    for row in rows:
        *columns, count = [_widened(column, row["size"]) for column in row["columns"]]
        columns = np.stack(columns).astype(np.int32)
        columns[0] = np.array([langs[lang] for lang in row["langs"]], np.int32)[columns[0]]
        columns[1 : DEPTH + 1] = np.array([names[name] for name in row["names"].split(b"\n")], np.int32)[columns[1 : DEPTH + 1]]
        parts.append(columns)
        counts.append(count.astype(np.int64))
    return Runs(list(langs), list(names), np.concatenate(parts, axis=1), np.concatenate(counts))


def _narrow(column: np.ndarray) -> bytes:
    """A column of numbers from 0 in as few bytes each as they need."""
    return column.astype(np.min_scalar_type(int(column.max()))).tobytes()


def _widened(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}")


def prefix_counts(texts: DataFrame, counters: int) -> np.ndarray:
    """How many runs start with the prefixes of each counter: a row per prefix length.

    A prefix belongs to the counter that its hash names. Counts may thus be too
    high, never too low.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DEPTH - 1, counters), np.int64)
        for runs in read_runs(batches):
            for length, hashes in enumerate(runs.hashes()[:-1]):
                present = hashes[runs.columns[length + 1] > 0] % np.uint64(counters)
                total[length] += np.bincount(present.astype(np.int64), minlength=counters)
        slices = total.reshape(-1, min(SLICE, counters))
        used = np.flatnonzero(slices.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([slices[i].tobytes() for i in used], pa.binary())], ["slice", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in rows["counts"])
        return pa.table({"slice": rows["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "slice long, counts binary"
    out = np.zeros((DEPTH - 1) * counters, np.int64).reshape(-1, min(SLICE, counters))
    for row in texts.mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(DEPTH - 1, counters)


def grouped_runs(texts: DataFrame, small: np.ndarray, groups: int) -> DataFrame:
    """All runs, packed by group. ``small`` tells which counters' prefixes are short of the budget.

    A run goes to the group of its first small prefix. One step deals to ``FAN``
    groups at most and the next splits each of these, so that packed rows don't get
    smaller when there are more groups.
    """
    counters = np.uint64(small.shape[1])

    def group(runs: Runs) -> np.ndarray:
        key = np.choose(np.minimum(runs.columns[DEPTH + 1], DEPTH) - 1, runs.hashes())
        return ((key >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in read_runs(batches):
            hashes, whole = runs.hashes(), runs.columns[DEPTH + 1]
            for i in reversed(range(DEPTH - 1)):
                whole[small[i][(hashes[i] % counters).astype(np.int64)]] = i + 1
            whole[:] = np.minimum(whole, (runs.columns[1 : DEPTH + 1] > 0).sum(0) + 1)
            yield pack(runs, group(runs) % FAN)

    def finer(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = []
            for batch in batches:
                for i in range(batch.num_rows):
                    held += batch.slice(i, 1).to_pylist()
                    if sum(row["size"] for row in held) >= CHUNK:
                        runs, held = unpack(held), []
                        yield pack(runs, group(runs) % width)
            if held:
                runs = unpack(held)
                yield pack(runs, group(runs) % width)

        return again

    found, width = texts.mapInArrow(first, PACKED), FAN
    while width < groups:
        width *= FAN
        found = found.repartition("group").sortWithinPartitions("group").mapInArrow(finer(width), PACKED)
    return found


def subtrees(rows: pa.Table, least: int) -> pa.Table:
    """Counts of the nodes of one group's subtrees: lang, words, phrase, n.

    Runs are put in order, which makes the runs below every node neighbours. Nodes
    below ``least`` are left out if the group holds all of their runs.
    """
    runs = unpack(rows.to_pylist())
    pairs = [runs.columns[i].astype(np.int64) << 32 | runs.columns[i + 1] for i in (1, 3)]
    order = np.lexsort([pairs[1], pairs[0], runs.columns[0]])
    columns, counts = runs.columns[:, order], runs.counts[order]
    new = np.r_[True, columns[0][1:] != columns[0][:-1]]
    out = []
    for depth in range(DEPTH + 1):
        if depth:
            new[1:] |= columns[depth][1:] != columns[depth][:-1]
        first = np.flatnonzero(new)
        total = np.add.reduceat(counts, first)
        kept = (total >= least) | (columns[DEPTH + 1][first] > depth)
        if depth:
            kept &= columns[depth][first] > 0
        for at, n in zip(first[kept], total[kept]):
            phrase = b" ".join([runs.names[i] for i in columns[1 : depth + 1, at]])
            out.append((runs.langs[columns[0][at]], depth, phrase.decode(), n))
    types = [pa.string(), pa.int32(), pa.string(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], ["lang", "words", "phrase", "n"])


def phrase_counts(texts: DataFrame, least: int, budget: int, counters: int) -> DataFrame:
    """``[lang, words, phrase, n]`` of all phrases of 1 to 4 words found ``least`` times, from ``[lang, text]``.

    The row of 0 words counts all words of a language. ``budget`` is how many runs a
    group may hold.
    """
    counts = prefix_counts(texts, counters)
    total = int(counts[0].sum())
    # Small prefixes hold an eighth of the budget at most, so that groups come out even.
    found = grouped_runs(texts, counts <= budget // 8, max(1, -(-2 * total // budget)))
    schema = "lang string, words int, phrase string, n long"
    nodes = found.groupBy("group").applyInArrow(lambda rows: subtrees(rows, least), schema)
    return nodes.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 30,
    share: int = 80,
    top: int = 2000,
    budget: int = 1_000_000,
    counters: int = 1 << 14,
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, at least ``least`` times; ``l`` and ``r``
    are the counts of its two parts, cut where ``2000000 * a / (l + r)``, rounded
    down, is lowest (the first such cut). That is its ``score``. ``n`` is the number
    of words in the language. Phrases are left out if a longer one that holds them
    occurs at least ``share`` percent as often.

    Texts are lower-cased (A-Z only) and cut into pieces at ``.,;:!?`` and line ends;
    no phrase crosses these. Null and empty texts have no words, a null language is
    ``und``. Repeated documents count again. Ties in score go to the more frequent
    phrase, then in byte order. An empty table gives an empty result, and other
    columns don't matter. ``counters`` only decides how evenly the work is dealt;
    about ``8 * words / budget`` or more is best.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    phrases = stored(phrase_counts(texts, least, budget, counters), "phrase-counts")
    candidates = phrases.where("words > 1")
    exact = "decimal(20,0)"

    cuts = candidates.select("lang", "words", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    left = phrases.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    parts = cuts.withColumns(
        {"_left": F.expr("substring_index(phrase, ' ', cut)"), "_right": F.expr("substring_index(phrase, ' ', cut - words)")}
    )
    score = F.expr(f"CAST(a AS {exact}) * 2000000 DIV (CAST(l AS {exact}) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    scored = parts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).groupBy("lang", "phrase", "a").agg(lowest)

    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
        "start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"
    )
    longer = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    covered = F.expr(f"coalesce(100 * CAST(_longer AS {exact}) >= {share} * CAST(a AS {exact}), false)")
    open_phrases = scored.join(longer, ["lang", "phrase"], "left").where(~covered)
    ranked = rank_within_groups(
        open_phrases.select("lang", "phrase", "a", "best.l", "best.r", "best.score"),
        ["lang"],
        [F.col("score").desc(), F.col("a").desc(), F.col("phrase")],
    )
    words = phrases.where("words = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
