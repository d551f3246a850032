"""Cross-entropy difference between a target and a background language model.

Both models predict every word of a text three times: from nothing, from the word
before it, and from the two words before it. They share one vocabulary, all words of
either table. A document is close to the target when the target model loses less on its
words than the background model does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import run_hashes, texts
from millrace.session import stored

ORDER = 3
PART_BYTES = 1 << 23  # text that a task counts at once, and text for each part of the runs
HASH_BITS = 56  # the last two say how many words a run has; among ten billion runs, one in two million shares its hash
LAST = np.uint32(1 << 31)  # marks the place of a run that no word follows


def _pack(values: np.ndarray) -> bytes:
    """Compressed values, with the first bytes of all before the second bytes of all."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _packed(gram: np.ndarray, counts: np.ndarray, places: np.ndarray | None) -> dict:
    """Sorted runs, how often each occurs and, run by run, the places."""
    row = {"distinct": len(gram), "total": int(counts.sum()), "counts": _pack(counts)}
    row["grams"] = _pack(np.diff(gram, prepend=np.uint64(0)))
    return row if places is None else row | {"places": _pack(places)}


def _runs(row: dict) -> np.ndarray:
    return np.cumsum(_unpack(row["grams"], row["distinct"], np.uint64), dtype=np.uint64)


def _counted(rows: DataFrame, parts: int, *, target: bool) -> DataFrame:
    """The runs of one to three words of each chunk of about ``PART_BYTES`` of text.

    A chunk has a row for each part of the runs, ordered by hash. Its ``places`` are
    the chunk's texts that hold each run. Places of a run that would fill more than a fair
    share of its part stay with the chunk; another row then has just the counts. So no part
    grows with a common word. One more row per chunk, in a part below 0 of its own,
    lists the ids, the numbers of words and the places that stayed.
    """
    kind = rows.schema[0].dataType.simpleString()
    limit, edges = PART_BYTES, np.array([(i << HASH_BITS) // parts for i in range(parts + 1)], np.uint64)

    def split(chunk: int, ids: list, words: list, places: list, grams: list) -> list[dict]:
        gram = np.concatenate(grams)
        order = np.argsort(gram)
        gram, place = gram[order], np.concatenate(places)[order]
        first = np.flatnonzero(np.diff(gram, prepend=~gram[:1]))
        counts = np.diff(np.append(first, len(gram))).astype(np.uint32)
        gram = gram[first]
        common = (counts * float(parts) > len(place)) & (not target)
        spread = np.repeat(common, counts)
        out = []
        if not target:
            kept = _packed(gram[common], counts[common], place[spread])
            out.append({"part": -1 - chunk, "chunk": chunk, "ids": ids, "words": np.concatenate(words)} | kept)
        for chosen, found in ((~common, place[~spread]), (common, None)):
            own, often = gram[chosen], counts[chosen]
            ends = np.append(0, np.cumsum(often, dtype=np.int64))
            cuts = np.searchsorted(own, edges)
            for part in np.flatnonzero(np.diff(cuts)):
                low, high = cuts[part], cuts[part + 1]
                inside = None if target or found is None else found[ends[low] : ends[high]]
                out.append({"part": part, "chunk": chunk, "target": target} | _packed(own[low:high], often[low:high], inside))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, held, schema = TaskContext.get().partitionId() << 32, 0, ([], [], [], []), None
        for batch in batches:
            schema = _schema(batch.schema.field(0).type)
            for part in texts(batch.column(1)):
                count = len(part.offsets) - 1
                runs = run_hashes(part, ORDER)
                for more, (rows, hashes) in enumerate(runs):
                    last = np.diff(rows, append=-1) != 0
                    held[2].append((rows + len(held[0])).astype(np.uint32) | np.where(last, LAST, np.uint32(0)))
                    held[3].append(hashes >> np.uint64(66 - HASH_BITS) << np.uint64(2) | np.uint64(more))
                held[0].extend(batch.column(0).slice(part.first, count).to_pylist())
                held[1].append(np.bincount(runs[0][0], minlength=count))
                size += len(part.data)
                if size >= limit:
                    yield pa.RecordBatch.from_pylist(split(chunk, *held), schema)
                    chunk, size, held = chunk + 1, 0, ([], [], [], [])
        if held[0]:
            yield pa.RecordBatch.from_pylist(split(chunk, *held), schema)

    columns = f"part long, chunk long, distinct long, total long, ids array<{kind}>, words array<long>, target boolean"
    return rows.mapInArrow(run, f"{columns}, grams binary, counts binary, places binary")


def _schema(kind: pa.DataType) -> pa.Schema:
    numbers = [(name, pa.int64()) for name in ("part", "chunk", "distinct", "total")]
    lists = [("ids", pa.list_(kind)), ("words", pa.list_(pa.int64())), ("target", pa.bool_())]
    return pa.schema([*numbers, *lists, *((name, pa.binary()) for name in ("grams", "counts", "places"))])


def _added(counts: np.ndarray, places: np.ndarray, loss: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Each text's losses on runs: one as a prediction, and one as what the next word is predicted from."""
    losses = np.repeat(loss + context, counts)
    last = places >= LAST
    losses[last] -= np.repeat(context, counts)[last]
    return np.bincount(places & ~LAST, losses)


def _compared(counted: DataFrame, flat: tuple[float, float], vocabulary: int) -> DataFrame:
    """Adds up the counts of each part of the runs, and every text's differences of losses on it.

    Rows with ``grams`` and ``losses`` are for places that stayed with their chunk.
    A row without a chunk has the numbers of words of either table.
    """
    kind = counted.schema["ids"].dataType.simpleString()
    passed = ("chunk", "ids", "words", "distinct", "total", "grams", "counts", "places")

    def compare(group: pa.Table) -> pa.Table:
        names = group.schema.field("ids").type.value_type
        schema = [(f.name, f.type) for f in _schema(names) if f.name in passed]
        schema += [(n, pa.list_(pa.float32())) for n in ("losses", "contexts")]
        schema = pa.schema([*schema, ("texts", pa.list_(pa.int32())), ("own", pa.int64()), ("seen", pa.int64())])
        rows = group.to_pylist()
        if rows[0]["part"] < 0:
            return pa.Table.from_pylist([{name: r[name] for name in passed} for r in rows], schema)
        known, gram = np.unique(np.concatenate([_runs(r) for r in rows]), return_inverse=True)
        ends = np.cumsum([0, *(r["distinct"] for r in rows)])
        counts = [_unpack(r["counts"], r["distinct"], np.uint32) for r in rows]
        both = np.zeros((2, len(known)))
        for row, low, high, count in zip(rows, ends, ends[1:], counts):
            both[0 if row["target"] else 1, gram[low:high]] += count  # a row has each run once
        more = known & np.uint64(3)
        loss = np.log(both[1] + flat[1]) - np.log(both[0] + flat[0])
        context = np.log(both[0] + flat[0] * vocabulary) - np.log(both[1] + flat[1] * vocabulary)
        context[more == ORDER - 1] = 0
        single = both[:, more == 0].sum(axis=1)
        out = [{"own": int(single[0]), "seen": int(single[1])}]
        for row, low, high, count in zip(rows, ends, ends[1:], counts):
            found = gram[low:high]
            if row["places"] is not None:
                total = _added(count, place := _unpack(row["places"], row["total"], np.uint32), loss[found], context[found])
                used = np.unique(place & ~LAST)
                out.append({"chunk": row["chunk"], "texts": used, "losses": total[used].astype(np.float32)})
            elif not row["target"]:
                stayed = {name: row[name] for name in ("chunk", "distinct", "grams")}
                out.append(stayed | {"losses": loss[found].astype(np.float32), "contexts": context[found].astype(np.float32)})
        return pa.Table.from_pylist(out, schema)

    columns = f"chunk long, distinct long, total long, ids {kind}, words array<long>, grams binary, counts binary"
    columns += ", places binary, losses array<float>, contexts array<float>, texts array<int>, own long, seen long"
    return counted.groupBy("part").applyInArrow(compare, columns)


def vocabulary_size(rows: DataFrame, text_col: str = "text") -> int:
    """About how many different words there are, within a few percent."""
    words = rows.select(F.explode(F.split(F.lower(text_col), r"[ \t-\r]+")).alias("word"))
    return max(1, words.where("word <> ''").agg(F.approx_count_distinct("word", 0.02)).first()[0])


def score(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``tokens`` (words) and ``loss_difference``, the mean per word in nats.

    The target model is counted on ``target``, the background model on ``docs``
    themselves. A word's loss is the mean of its three predictions; one that would need
    words from before the text's start makes no difference. Each prediction adds
    to the count of every word the same flat share, which is the model's share of all text, so
    that a small target isn't drowned by a large vocabulary. Negative scores are closer to
    the target than to the background. A-Z count as a-z. Null and blank texts
    have no tokens and a difference of 0. Repeated rows each get a score, other columns are
    ignored, and an empty table gives an empty result.

    Counts stay spread over parts of the runs, whose number grows with the
    text; only the totals reach the driver.
    """
    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType
    own = target.select(F.lit(None).cast(kind).alias(id_col), text_col)
    sizes = [1 + (x.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) for x in (own, rows)]
    flat = sizes[0] / sum(sizes), sizes[1] / sum(sizes)
    parts = -(-sum(sizes) // PART_BYTES)
    vocabulary = vocabulary_size(rows.unionByName(own), text_col)
    counted = _counted(rows, parts, target=False).unionByName(_counted(own, parts, target=True))
    compared = stored(_compared(counted, flat, vocabulary), "language-losses")
    totals = [n or 0 for n in compared.agg(F.sum("own"), F.sum("seen")).first()]
    weights = [n + share * vocabulary for n, share in zip(totals, flat)]
    same = float(np.log(weights[0] / weights[1]))

    def total(group: pa.Table) -> pa.Table:
        pieces = group.to_pylist()
        chunk = next(r for r in pieces if r["ids"] is not None)
        words, losses = np.array(chunk["words"]), np.zeros(len(chunk["ids"]))
        for r in pieces:
            if r["texts"] is not None:
                losses[r["texts"]] += r["losses"]
        stayed = [r for r in pieces if r["contexts"] is not None]
        if stayed:  # together they have the chunk's common runs, each once
            order = np.argsort(np.concatenate([_runs(r) for r in stayed]))
            loss, context = (np.concatenate([r[name] for r in stayed])[order] for name in ("losses", "contexts"))
            counts, places = _unpack(chunk["counts"], chunk["distinct"], np.uint32), _unpack(chunk["places"], chunk["total"], np.uint32)
            added = _added(counts, places, loss, context)
            losses[: len(added)] += added
        mean = np.where(words > 0, (losses / np.maximum(words, 1) + same) / ORDER, 0.0)
        ids = pa.array(chunk["ids"], group.schema.field("ids").type.value_type)
        return pa.table([ids, pa.array(words), pa.array(mean)], [id_col, "tokens", "loss_difference"])

    chunks = compared.filter("chunk is not null").groupBy("chunk")
    return chunks.applyInArrow(total, f"`{id_col}` {kind.simpleString()}, tokens long, loss_difference double")
