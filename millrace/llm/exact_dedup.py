"""Exact duplicates: one document of each group of equal texts stays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_case(text: Column) -> Column:
    """The text with only A-Z lower-cased; null is the empty text."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster, and for texts of ASCII characters it is the same.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text.cast("binary")))


def duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = fold_case,
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Texts are grouped by a 128-bit hash. The bytes of a group are all equal when
    its least text equals its greatest, which an aggregation finds out without
    gathering the group, however large it is. Groups in which they differ share
    only their hash and are grouped again by the texts themselves.

    ``keep`` chooses the ``smallest`` or ``largest`` id of a group. Ids must be
    unique; a row without one is never kept. Null texts are empty, and equal to
    each other. Other columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("id"), normalise(F.col(text_col)).alias("body"))
    texts = texts.withColumn("hash", hashed(F.col("body")))
    groups = stored(
        texts.groupBy("hash")
        .agg(best("id").alias("keep_id"), F.count("*").alias("group_size"), F.min("body").alias("a"), F.max("body").alias("z"))
        .select("hash", "keep_id", "group_size", _sha("a"), (F.col("a") == F.col("z")).alias("equal")),
        "text-groups",
    )
    out = texts.select("id", "hash").join(groups.filter("equal").drop("equal"), "hash")
    mixed = groups.filter("not equal").select("hash")
    if not mixed.isEmpty():
        rows = texts.join(mixed, "hash")
        split = rows.groupBy("hash", "body").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
        out = out.unionByName(rows.join(split, ["hash", "body"]).withColumn("text_sha256", _sha("body")).drop("body"))
    return out.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )


def _sha(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256).alias("text_sha256")


def drop_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = duplicate_groups(docs, id_col=id_col, text_col=text_col, keep=keep).filter("kept").select(id_col)
    return docs.join(kept, id_col, "left_semi")
