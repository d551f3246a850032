"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import byte_bpe, collocations as phrases, embedding_dedup, exact_dedup, hard_negatives as negatives, jaccard_join, lm_scoring, mixing, packing, quality, sharding, toxicity, url_filter
from millrace.session import fresh_folder, stored

SHARDS = 24

URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(text: str = "text") -> Column:
    """The UTF-8 bytes of a text; null has none."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def held_out() -> Column:
    """Documents whose labels are kept for tests: a quarter, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def url_verdicts(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Every page's host, path and verdict, by rule or else by a model fitted to ``labelled``."""
    judged = url_filter.judge(table(spark, folder, "pages"), url_filter.train(labelled), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokens=2048)
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", checksum, "sequence_id", "offset")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 24 of near-equal bytes, with its place in the shard.

    ``next_shard`` is its shard after the stored map is edited for one shard more.
    ``grown_shard`` is null, since byte sizes, not the number of shards, decide here.
    """
    docs = table(spark, folder, "documents")
    size = (F.length(text_bytes()) + 8).cast("long").alias("size")
    sized = stored(docs.select("doc_id", size, F.crc32(text_bytes()).alias("text_crc32")), "document-sizes")
    loads = sharding.slot_loads(sized)
    maps = fresh_folder(spark, "slot-maps")
    sharding.write_map(spark, sharding.balanced_map(loads, SHARDS), maps, version=1)
    current = sharding.read_map(spark, maps, version=1)
    grown = sharding.rebalanced_map({r["virtual_slot"]: r["shard"] for r in current.collect()}, loads, SHARDS + 1)
    sharding.write_map(spark, grown, maps, version=2)
    grown = sharding.read_map(spark, maps, version=2).withColumnRenamed("shard", "next_shard")
    placed = sharding.place(sized, current).join(F.broadcast(grown), "virtual_slot")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "next_shard",
        "virtual_slot",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of its equals that stays, the one with the largest id."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"), keep="largest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document.

    Sources weigh 5, 2 and 1 in turn; none gives more than twice its words.
    """
    docs = table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-words")
    mixed = mixing.mix(sized, (5.0, 2.0, 1.0), total_share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being of good quality; 0.7 and more counts as good."""
    stats = stored(quality.document_statistics(table(spark, folder, "documents")), "text-statistics")
    labels = table(spark, folder, "labels").filter(~held_out())
    scored = quality.score(stats, quality.fit(stats, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; 0.3 and more counts as toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    network = toxicity.train(docs, table(spark, folder, "labels").filter(~held_out()))
    scored = toxicity.score(docs, network, cut=0.3)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer every document is to the benchmark's language than to the corpus's."""
    return lm_scoring.score(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links with others of a cosine of 0.9 or more, and the one kept of its group."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"), threshold=0.9)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share three quarters of their runs of five words."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"), width=5, percent=75)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's tokens and what they decode to, as counts and SHA-256 digests."""
    coded = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text")))
    return coded.select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding and its five closest of the same label, close ones of other labels.

    Every seventh embedding moves to the next label first.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").withColumn("label", moved)
    return negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 most telling phrases of two to four words that occur 30 times or more."""
    return phrases.collocations(table(spark, folder, "documents"))
