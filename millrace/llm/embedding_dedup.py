"""Near-duplicate embeddings by cosine similarity.

Spherical k-means puts every vector into a home cell, and cells lie in blocks of
bounded size. Every two blocks meet once; there a vector is compared with the cells
that are near enough. One vector of each linked group is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.linking import components, smallest_linked
from millrace.operators.blocks import meetings
from millrace.session import stored

MAX_CELLS = 32_768
BLOCK = 8192
# Vectors of a cell that are compared at once.
PIECE = 512


def _unit(vectors: pd.Series) -> np.ndarray:
    return _unit_rows(np.stack(vectors.to_numpy()))


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column, size: int) -> Column:
    """Vectors of the common length with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def cell_centres(vectors: DataFrame, cells: int, size: int, *, rounds: int = 4) -> np.ndarray:
    """Spherical k-means over all vectors; only one sum per cell reaches the driver."""
    start = vectors.orderBy(F.xxhash64("id")).limit(cells).toPandas()
    centres = _unit(start["vector"]).astype(np.float32)
    for _ in range(rounds):

        def sums(batches: Iterator[pd.DataFrame], centres: np.ndarray = centres) -> Iterator[pd.DataFrame]:
            total = np.zeros(centres.shape)
            for batch in batches:
                if len(batch):
                    rows = _unit(batch["vector"]).astype(np.float32)
                    np.add.at(total, (rows @ centres.T).argmax(1), rows)
            used = np.flatnonzero(total.any(1))
            yield pd.DataFrame({"cell": used, "total": list(total[used])})

        parts = vectors.select("vector").mapInPandas(sums, "cell int, total array<double>")
        found = parts.groupBy("cell").agg(F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total")).toPandas()
        moved = np.stack(found["total"].to_numpy())
        norm = np.linalg.norm(moved, axis=1, keepdims=True)
        centres[found["cell"]] = moved / np.maximum(norm, 1e-12)
    return centres


def homes(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Adds each vector's home cell, that of the nearest centre."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 4096):
                part = batch[low : low + 4096]
                yield part.assign(cell=(_unit(part["vector"]).astype(np.float32) @ centres.T).argmax(1))

    return vectors.mapInPandas(run, "id long, vector array<float>, copies long, cell int")


def blocks(homed: DataFrame, total: int) -> DataFrame:
    """About ``BLOCK`` vectors to a row, those of a cell next to each other: slot, size, ids, copies, cells, vectors."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slot = TaskContext.get().partitionId() << 32
        for batch in batches:
            if len(batch):
                part = batch.sort_values(["cell", "id"])
                names = {"ids": "id", "copies": "copies", "cells": "cell"}
                numbers = {name: [part[c].to_numpy().astype(np.int64).tobytes()] for name, c in names.items()}
                vectors = np.stack(part["vector"].to_numpy()).astype(np.float32)
                yield pd.DataFrame({"slot": [slot], **numbers, "vectors": [vectors.tobytes()]})
                slot += 1

    dealt = homed.repartitionByRange(max(1, -(-total // BLOCK)), "cell", F.xxhash64("id"))
    return dealt.mapInPandas(pack, "slot long, ids binary, copies binary, cells binary, vectors binary")


class Block:
    """One block's ids, copies and unit vectors, and where its cells, or pieces of them, begin."""

    def __init__(self, ids: bytes, copies: bytes, cells: bytes, vectors: bytes) -> None:
        self.ids, self.copies, self.cells = (np.frombuffer(part, np.int64) for part in (ids, copies, cells))
        self.unit = _unit_rows(np.frombuffer(vectors, np.float32).reshape(len(self.ids), -1))
        self.short = self.unit.astype(np.float32)
        changes = np.flatnonzero(np.diff(self.cells)) + 1
        self.starts = np.union1d(changes, np.arange(0, len(self.ids), PIECE))


def compare(asks: Block, homes: Block, centres: np.ndarray, threshold: float) -> Iterator[pd.DataFrame]:
    """Links between two blocks, or within one, cell by cell.

    A vector is compared with a cell unless its angle to the cell's centre is larger
    than the widest angle within the cell and that of a link together. Products of
    single precision, with room for rounding, tell which ones need double precision.
    Gives how many vectors each one is linked with, copies counted, and the smallest id
    it is connected with.
    """
    within = asks is homes
    link = np.arccos(np.clip(threshold, -1, 1))
    for start, end in zip(homes.starts, np.append(homes.starts[1:], len(homes.ids))):
        centre = centres[homes.cells[start]].astype(np.float64)
        centre /= max(np.linalg.norm(centre), 1e-12)
        wide = np.arccos(np.clip(homes.unit[start:end] @ centre, -1, 1)).max()
        near = np.flatnonzero(np.arccos(np.clip(asks.unit @ centre, -1, 1)) <= wide + link + 1e-3)
        rows, columns = np.nonzero(asks.short[near] @ homes.short[start:end].T >= threshold - 1e-4)
        rows, columns = near[rows], columns + start
        for low in range(0, len(rows), 1 << 16):
            part = slice(low, low + (1 << 16))
            exact = np.einsum("ij,ij->i", asks.unit[rows[part]], homes.unit[columns[part]])
            linked = (exact >= threshold) & (asks.ids[rows[part]] != homes.ids[columns[part]])
            rows[part], columns[part] = np.where(linked, rows[part], -1), np.where(linked, columns[part], -1)
        rows, columns = rows[rows >= 0], columns[columns >= 0]
        if not len(rows):
            continue
        left, at = np.unique(rows, return_inverse=True)
        right, to = np.unique(columns, return_inverse=True)
        table = np.zeros((len(left), len(right)), bool)
        table[at, to] = True
        ids, low = smallest_linked(table, asks.ids[left], homes.ids[right])
        counts = [np.bincount(at, homes.copies[columns]), np.zeros(len(right)) if within else np.bincount(to, asks.copies[rows])]
        yield pd.DataFrame({"id": ids, "linked": np.concatenate(counts).astype(np.int64), "low": low})


def near_duplicates(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    rounds: int = 4,
) -> DataFrame:
    """One row per vector: the id, n_links, component_id and kept.

    Two vectors are linked if their cosine in double precision is at least
    ``threshold``; no such pair is missed. Vectors that lie near no centre are
    compared with many cells, so tables without clusters take longer: up to the square
    of their size, while memory and disk stay in proportion to it. Equal vectors are
    compared once, and large cells are split, so no task holds a whole cell. Ids must be unique and whole numbers.

    Vectors that are null, all zero, of another length than most, or that hold
    null or non-finite components are linked with nothing and kept.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    common = rows.filter("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone_columns = ("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    alone = rows.select(*alone_columns)
    if common is None:
        return _named(alone, id_col)
    good = F.col("id").isNotNull() & F.coalesce(usable(F.col("vector"), common["n"]), F.lit(False))
    groups = rows.filter(good).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    groups = stored(groups.select("id", "vector", "copies"), "distinct-vectors")
    total = groups.count()
    if not total:
        return _named(alone, id_col)
    cells = min(MAX_CELLS, int(np.ceil(np.sqrt(total))))
    centres = cell_centres(groups, cells, common["n"], rounds=rounds)
    packed = stored(blocks(homes(groups, centres), total), "vector-blocks")
    found = stored(_links(packed, centres, threshold), "vector-links")
    counts = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    joined = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    known = groups.join(counts, "id", "left").join(joined, "id", "left")
    known = known.select(
        "vector",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    out = rows.filter(good).join(stored(known, "vector-groups"), "vector").select("id", "n_links", "component_id")
    return _named(out.unionByName(rows.filter(~good).select(*alone_columns)), id_col)


def _named(out: DataFrame, id_col: str) -> DataFrame:
    return out.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)


def _links(packed: DataFrame, centres: np.ndarray, threshold: float) -> DataFrame:
    """Compares every pair of blocks once: id, linked, low."""
    columns = ("slot", "ids", "copies", "cells", "vectors")
    asks, others = (packed.select(*[F.col(c).alias(f"{side}_{c}") for c in columns]) for side in ("ask", "home"))
    shared = packed.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                slots, *parts = ([batch.column(f"{side}_{c}")[row].as_py() for side in ("ask", "home")] for c in columns)
                first = Block(*[part[0] for part in parts])
                second = first if slots[0] == slots[1] else Block(*[part[1] for part in parts])
                for found in compare(first, second, shared.value, threshold):
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    pairs = meetings(asks, others, "ask_slot", "home_slot", F.col("ask_slot") <= F.col("home_slot"))
    return pairs.mapInArrow(run, "id long, linked long, low long")
