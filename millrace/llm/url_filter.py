"""Allowing or blocking URLs by rules for hosts and paths, else by a trained model.

The model is a logistic regression on hashed character n-grams of host and
path, fitted to a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import mix, texts

BUCKETS = 1 << 16
GRAMS = (3, 4, 5)
MAX_LABELLED = 50_000


class Rule(NamedTuple):
    """Verdict for a host with its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for a url without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of rule and verdict, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def gram_buckets(column: pa.Array, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every character n-gram (in UTF-8 bytes) of a column."""
    rows, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in texts(column):
        row = part.first + np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))
        for n in GRAMS:
            size = max(0, len(part.data) - n + 1)
            code = np.full(size, salt * 8 + n, np.uint64)
            for j in range(n):
                code = code * np.uint64(257) + part.data[j : j + size]
            inside = row[:size] == row[n - 1 : n - 1 + size]
            rows.append(row[:size][inside])
            buckets.append((mix(code[inside]) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


def features(hosts: pd.Series, paths: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    host = gram_buckets(pa.array("^" + hosts + "$", pa.string()), 1)
    path = gram_buckets(pa.array("^" + paths + "$", pa.string()), 2)
    return np.concatenate([host[0], path[0]]), np.concatenate([host[1], path[1]])


def train(labelled: DataFrame, *, rounds: int = 300, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights per bucket and, last, the intercept, from columns url and blocked.

    At most ``MAX_LABELLED`` labelled rows are used. Each URL's n-grams share a
    weight of 1, so long URLs count no more than short ones.
    """
    host, path = url_parts(F.col("url"))
    rows = labelled.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("y"))
    rows = rows.filter("y is not null").limit(MAX_LABELLED).toPandas()
    weights = np.zeros(BUCKETS + 1)
    if rows.empty:
        return weights
    at, bucket = features(rows["host"], rows["path"])
    share = 1 / np.sqrt(np.bincount(at, minlength=len(rows)))[at]
    speed = np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        logit = np.bincount(at, weights[bucket] * share, len(rows)) + weights[-1]
        miss = (1 / (1 + np.exp(-logit)) - rows["y"].to_numpy()) / len(rows)
        slope = np.append(np.bincount(bucket, miss[at] * share, BUCKETS), miss.sum()) + decay * weights / len(rows)
        speed += slope**2
        weights -= rate * slope / np.sqrt(speed)
    return weights


def judge(pages: DataFrame, weights: np.ndarray, rules: Sequence[Rule] = (), *, url_col: str = "url") -> DataFrame:
    """Adds host, path, rule, verdict and blocked_score to every page.

    A rule's verdict stands; other URLs are blocked when the model gives them a
    score of 0.5 or more. ``rules`` is a list for one expression, of up to some
    hundred rules. Null and malformed URLs have an empty host and path and are
    judged like any other. Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        at, bucket = features(hosts, paths)
        count = np.maximum(np.bincount(at, minlength=len(hosts)), 1)
        logit = np.bincount(at, weights[bucket], len(hosts)) / np.sqrt(count) + weights[-1]
        return pd.Series(1 / (1 + np.exp(-logit)))

    host, path = url_parts(F.col(url_col))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(found["verdict"], F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow"))
    out = pages.withColumns({"host": host, "path": path})
    return out.withColumn("blocked_score", score("host", "path")).withColumns({"rule": found["rule"], "verdict": verdict})
