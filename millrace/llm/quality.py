"""Quality scores from statistics of a document's text.

Random Fourier features of the statistics stand for a Gaussian kernel. Ridge
regression is fitted from normal equations summed over all partitions, and
isotonic regression turns its output into the share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import Texts, find_words, hash_words, texts

FEATURES = 256
CALIBRATION_STEPS = 1000

# Classes of bytes whose share of a text is a statistic.
_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, [ord(c) for c in ".,;:?'\"-()"]),
    "symbol": np.isin(_BYTES, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]),
    "line": _BYTES == 10,
    "beyond_ascii": _BYTES >= 128,
}
STATISTICS = [*_CLASSES, "bytes", "words", "word_bytes", "distinct", "repeated_next", "marked", "lone_symbol"]


def statistics(part: Texts) -> np.ndarray:
    """One row of ``STATISTICS`` per text; zeros for a text without words."""
    rows = len(part.offsets) - 1
    sizes = np.maximum(np.diff(part.offsets), 1)
    words = find_words(part)
    hashed = hash_words(part, words)
    count = np.bincount(words.rows, minlength=rows)
    some = np.maximum(count, 1)
    ends = np.cumsum(count)
    columns = []
    for member in _CLASSES.values():
        total = np.concatenate([[0], np.cumsum(member[part.data])])
        columns.append((total[part.offsets[1:]] - total[part.offsets[:-1]]) / sizes)
    distinct = np.array([len(np.unique(hashed[e - n : e])) for n, e in zip(count, ends)])
    again = (hashed[1:] == hashed[:-1]) & (words.rows[1:] == words.rows[:-1])
    symbol = _CLASSES["symbol"]
    marked = symbol[part.data[words.ends - 1]] if len(hashed) else np.zeros(0, bool)
    lone = marked & (words.ends - words.starts == 1)
    columns += [
        np.log1p(np.diff(part.offsets)),
        np.log1p(count),
        np.bincount(words.rows, words.ends - words.starts, rows) / some / 10,
        distinct / some,
        np.bincount(words.rows[1:], again, rows) / some if len(hashed) else np.zeros(rows),
        np.bincount(words.rows, marked, rows) / some,
        np.bincount(words.rows, lone, rows) / some,
    ]
    return np.where((count > 0)[:, None], np.stack(columns, axis=1), 0.0)


def document_statistics(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and its text's statistics as an array. Null texts are empty."""
    rows = docs.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(part) for part in texts(batch.column(1))]
            if found:
                values = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(found).ravel()), len(STATISTICS))
                yield pa.RecordBatch.from_arrays([batch.column(0), values.cast(pa.list_(pa.float64()))], [id_col, "stats"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, stats array<double>")


class Model(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def expand(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        wave = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([wave, np.ones((len(x), 1))], axis=1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.expand(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.chances)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, len(STATISTICS)))


def isotonic(values: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rising shares of good rows over sorted values (pool adjacent violators)."""
    pools: list[list[float]] = []
    for g, n in zip(good, count):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in pools]) if pools else values


def fit(
    stats: DataFrame, labelled: DataFrame, *, id_col: str = "doc_id", label_col: str = "quality", width: float = 3.0, ridge: float = 1e-3, seed: int = 11
) -> Model:
    """Learns from the labelled documents (id and label 0 or 1; nulls are left out).

    All labelled rows take part: three quarters of them, chosen by their id's
    hash, in the ridge regression, the others in the calibration. Only sums reach
    the driver: a matrix of fixed size and one row per calibration step. Without
    labelled rows every score is 0.5.
    """
    n = len(STATISTICS)
    moments = stats.select(
        *[f(F.col("stats")[i]).alias(f"{name}{i}") for i in range(n) for name, f in (("m", F.avg), ("s", F.stddev_pop))]
    ).first()
    centre = np.array([moments[f"m{i}"] or 0.0 for i in range(n)])
    scale = np.maximum([moments[f"s{i}"] or 0.0 for i in range(n)], 1e-3)
    draw = np.random.default_rng(seed)
    model = Model(
        centre, scale, draw.normal(size=(n, FEATURES)) / width, draw.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    known = labelled.select(id_col, F.col(label_col).cast("double").alias("label")).filter("label is not null")
    rows = stats.join(known, id_col).withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(4)))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.expand(_matrix(batch["stats"]))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        if total.any():
            yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "sums": [np.sum(lines["sums"].to_list(), axis=0)]})

    schema = "line int, sums array<double>"
    lines = rows.filter("part > 0").select("stats", "label").mapInPandas(sums, schema)
    lines = lines.groupBy("line").applyInPandas(add, schema).toPandas().sort_values("line")
    if lines.empty:
        return model
    total = np.stack(lines["sums"].to_list())
    rows_seen = total[-1, -2]
    weights = np.linalg.solve(total[:, :-1] + ridge * max(rows_seen, 1) / FEATURES * np.eye(FEATURES + 1), total[:, -1])
    return _calibrate(model._replace(weights=weights), rows.filter("part = 0"))


def _calibrate(model: Model, rows: DataFrame) -> Model:
    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw(_matrix(stats)))

    step = F.round(raw("stats") * CALIBRATION_STEPS) / CALIBRATION_STEPS
    steps = rows.groupBy(step.alias("step")).agg(F.sum("label").alias("good"), F.count("*").alias("n")).toPandas()
    if steps.empty:
        return model._replace(steps=np.array([0.0, 1.0]), chances=np.array([0.0, 1.0]))
    steps = steps.sort_values("step")
    values = steps["step"].to_numpy()
    return model._replace(steps=values, chances=isotonic(values, steps["good"].to_numpy(), steps["n"].to_numpy()))


def score(stats: DataFrame, model: Model) -> DataFrame:
    """Replaces the statistics by a score from 0 to 1: the chance of a good document."""

    @F.pandas_udf("double")
    def chance(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(column)))

    return stats.withColumn("score", chance("stats")).drop("stats")
