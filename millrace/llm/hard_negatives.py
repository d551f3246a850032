"""Hard negatives for contrastive training, by exact table-lookup scores.

Components are scaled to whole numbers, and a score is an inner product of whole
vectors. It is computed by the method of the Four Russians: eight dimensions form a
group, and an anchor has a table of the sums of all 256 subsets of each group.
Candidates are stored as bit planes, eight dimensions to a byte. A plane's byte is an
index into the anchor's table; the looked-up sums of a plane are added, and shifted
by the plane's place.

Both sides lie in blocks of bounded size. Every block of anchors meets every block
of candidates, and only the best rows of each meeting leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.blocks import meetings
from millrace.operators.ranking import top_k
from millrace.session import stored

CANDIDATES = 4096
ANCHORS = 128

Block = dict[str, bytes | int]


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``[id, label, vector]`` of usable rows, each component ``x`` as ``floor(scale * x)``."""
    infinite = F.lit(float("inf"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < infinite))
    rows = vectors.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("vector"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of whole numbers as rows, filled up with zeros to a multiple of eight numbers."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def pack_candidates(rows: pa.Table) -> pa.Table:
    """One block of candidates in order of id: ids, labels and bit planes in two's complement."""
    rows = rows.sort_by("id")
    vectors = matrix(rows["vector"])
    bits = 1 + max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length()
    planes = [np.packbits((vectors >> bit & 1).astype(bool), axis=1, bitorder="little").T for bit in range(bits)]
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    return pa.table(
        {
            "slot": rows["slot"][:1],
            "ids": [ids.tobytes()],
            "labels": [labels.tobytes()],
            "planes": [np.stack(planes).tobytes()],
            "bits": pa.array([bits], pa.int32()),
        }
    )


def pack_anchors(rows: pa.Table) -> pa.Table:
    """One block of anchors: ids, labels, vectors and up to five score bounds each."""
    bounds = rows["bounds"].to_pylist()
    filled = np.array([(b + [-1] * 5)[:5] for b in bounds], np.int64)
    return pa.table(
        {
            "group": rows["group"][:1],
            "anchor_ids": [rows["id"].to_numpy().tobytes()],
            "anchor_labels": [rows["label"].to_numpy().tobytes()],
            "vectors": [matrix(rows["vector"]).tobytes()],
            "bounds": [filled.tobytes()],
        }
    )


def subset_sums(vector: np.ndarray) -> np.ndarray:
    """Per group of eight numbers, the sum of every subset, the bits of its index telling the members."""
    sums = np.zeros((len(vector) // 8, 1), np.int64)
    for numbers in vector.reshape(-1, 8).T:
        sums = np.concatenate([sums, sums + numbers[:, None]], axis=1)
    return sums


def looked_up(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of one anchor with all candidates; ``planes`` is [bit, group, candidate]."""
    total = np.zeros(planes.shape[2], np.int64)
    for place, plane in enumerate(planes[::-1]):
        total <<= 1
        for sums, index in zip(tables, plane):
            found = sums.take(index, mode="clip")
            total += found if place else -found  # the highest plane holds the signs
    return total


def highest(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores, the first place among equals."""
    places = np.flatnonzero(allowed)
    found = scores[places]
    if len(places) > count:
        least = np.partition(found, len(found) - count)[len(found) - count]
        near = found >= least
        places, found = places[near], found[near]
    return places[np.argsort(-found, kind="stable")[:count]]


def meet(pairs: DataFrame, choose: Callable[..., Iterator[tuple[np.ndarray, int]]]) -> DataFrame:
    """``[anchor_id, bound, id, score]``: what ``choose`` picks for each anchor in each pair of blocks."""
    names = ["anchor_id", "bound", "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, labels, anchors, kinds = (
                    np.frombuffer(block[name], np.int64) for name in ("ids", "labels", "anchor_ids", "anchor_labels")
                )
                planes = np.frombuffer(block["planes"], np.uint8).reshape(block["bits"], -1, len(ids)).astype(np.intp)
                vectors = np.frombuffer(block["vectors"], np.int64).reshape(len(anchors), -1)
                bounds = np.frombuffer(block["bounds"], np.int64).reshape(len(anchors), -1)
                out = [(np.zeros(0, np.int64),) * 4]
                for anchor, kind, vector, limits in zip(anchors, kinds, vectors, bounds):
                    scores = looked_up(subset_sums(vector), planes)
                    for places, bound in choose(scores, ids != anchor, labels == kind, limits):
                        size = len(places)
                        out.append((np.full(size, anchor), np.full(size, bound), ids[places], scores[places]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*out)], names)

    return pairs.mapInArrow(run, "anchor_id long, bound long, id long, score long")


def mine(
    vectors: DataFrame,
    anchors: Column,
    *,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    share: int = 80,
) -> DataFrame:
    """For every anchor and each of its closest rows of the same label, the hardest rows of other labels.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. ``anchors`` says which rows are anchors. An anchor's positives
    are its ``positives`` (at most 5) best other rows of the same label. A
    negative's score lies between ``share`` percent of the positive's and the
    positive's own; the ``negatives`` best are returned. Ties go to the smaller id.

    Rows with a null label or vector, or a null or non-finite component, take no
    part. Vectors may differ in length, the missing components being 0. Copies are
    rows like others. Ids must be unique, labels are whole numbers, and scores must
    fit into 64 bits. Other columns, whatever their names, are ignored, and an
    empty table gives an empty result.
    """
    if positives > 5:
        raise ValueError("at most 5 positives per anchor")
    rows = whole_vectors(vectors, scale, id_col, label_col, vector_col)
    asked = whole_vectors(vectors.where(anchors), scale, id_col, label_col, vector_col)
    slots = max(1, -(-rows.count() // CANDIDATES))
    groups = max(1, -(-asked.count() // ANCHORS))
    slot = F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int")
    blocks = stored(
        rows.withColumn("slot", slot)
        .groupBy("slot")
        .applyInArrow(pack_candidates, "slot int, ids binary, labels binary, planes binary, bits int"),
        "candidate-blocks",
    )

    def pairs(queries: DataFrame) -> DataFrame:
        dealt = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).groupBy("group")
        packed = dealt.applyInArrow(pack_anchors, "group int, anchor_ids binary, anchor_labels binary, vectors binary, bounds binary")
        return meetings(stored(packed, "anchor-blocks"), blocks, "group", "slot")

    def same_label(scores, others, alike, limits):
        yield highest(scores, others & alike, positives), 0

    def other_labels(scores, others, alike, limits):
        for bound in np.unique(limits[limits >= 0]):
            hard = ~alike & (100 * scores <= 100 * bound) & (100 * scores >= share * bound)
            yield highest(scores, hard, negatives), bound

    best = [F.col("score").desc(), F.col("id")]
    no_bounds = asked.withColumn("bounds", F.array().cast("array<long>"))
    closest = stored(top_k(meet(pairs(no_bounds), same_label), ["anchor_id"], best, positives), "positives").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    bounds = closest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("bounds"))
    hardest = top_k(meet(pairs(asked.join(bounds, "id")), other_labels), ["anchor_id", "bound"], best, negatives)
    found = hardest.select(
        "anchor_id", F.col("bound").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return closest.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
