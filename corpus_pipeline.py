"""A training corpus from raw documents, in stages that each work on what the last one kept.

Toxic documents go, then exact and near copies; the sources are mixed to target
weights, and the mix is packed into training sequences. Every stage takes the
session, the documents and the folder of tables, and returns documents with all
their columns, whatever else these are named; the last returns the packed pieces.
Ids must be unique and not null. Null texts count as empty, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from millrace.llm.queries import held_out, table
from millrace.session import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below 0.3."""
    network = toxicity.train(docs, table(spark, folder, "labels").filter(~held_out()))
    name = "toxicity"
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    return toxicity.score(docs, network, cut=0.3, score_col=name).filter(F.col(name) < 0.3).drop(name)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of similar texts."""
    groups = jaccard_join.similar_groups(docs, width=5, percent=75)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, left out or repeated so that their sources come near their targets."""
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-words")
    mixed = mixing.mix(sized, (5.0, 2.0, 1.0), total_share=1.5, most=2)
    repeats = mixed.filter("repeats > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "repeats"))).select("doc_id")
    return docs.join(repeats, "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents in sequences of 2,048 tokens."""
    return packing.pack(docs, tokens=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents table; each one's result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
