"""Text statistics: character, word and term counts, inverted index, TF-IDF.

Counting explodes tokens and aggregates them with Spark's two-phase hash
aggregation, so each task combines its own tokens before the shuffle and a
frequent token never floods one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import text as tx
from millrace.operators.ranking import rank_within_groups


def char_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``[char, n]``: occurrences of every code point other than CR and LF."""
    return (
        lines.select(F.explode(tx.characters(F.col(text))).alias("char"))
        .groupBy("char")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``[word, n]``: whitespace-separated words, case and punctuation kept."""
    return (
        lines.select(F.explode(tx.words(F.col(text))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def segment(docs: DataFrame, text: str = "text", dictionary: Iterable[str] | None = None) -> DataFrame:
    """Adds ``terms``: the lower-case terms of ``text`` in order of appearance.

    Without a dictionary a term is a maximal run of letters and numbers, so
    a Han run without spaces is one term. With a dictionary, Han runs are cut
    by forward longest match against it, falling back to single characters.
    """
    return docs.withColumn("terms", tx.terms(F.col(text), dictionary))


def term_count(lines: DataFrame, text: str = "value", dictionary: Iterable[str] | None = None) -> DataFrame:
    """``[term, n]``: occurrences of every lower-case term; ``dictionary`` as in :func:`segment`."""
    return (
        lines.select(F.explode(tx.terms(F.col(text), dictionary)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def inverted_index_flat(
    lines: DataFrame, source: str = "file_name", text: str = "value", dictionary: Iterable[str] | None = None
) -> DataFrame:
    """``[term, <source>, n]``: occurrences of each term in each source; ``dictionary`` as in :func:`segment`."""
    return (
        lines.select(F.col(source), F.explode(tx.terms(F.col(text), dictionary)).alias("term"))
        .groupBy("term", source)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("term", source, "n")
    )


def inverted_index(lines: DataFrame, source: str = "file_name", text: str = "value") -> DataFrame:
    """``[term, postings]``: per term, ``(source, n)`` entries sorted by source.

    The posting list of a term found everywhere holds one entry per source;
    use :func:`inverted_index_blocks` where that is too large for one row.
    """
    flat = inverted_index_flat(lines, source, text)
    return flat.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct(F.col(source), F.col("n")))).alias("postings")
    )


def inverted_index_blocks(flat: DataFrame, source: str = "file_name", block_size: int = 100) -> DataFrame:
    """``[term, block, postings]`` from :func:`inverted_index_flat`: posting lists over numbered rows.

    Block 1 holds a term's first ``block_size`` entries in order of source,
    block 2 the next, and so on, so no row grows with the number of sources.
    """
    ranked = rank_within_groups(flat, ["term"], [source], rank="_rank")
    block = F.floor((F.col("_rank") - 1) / block_size).cast("bigint") + 1
    return ranked.groupBy("term", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(source), F.col("n")))).alias("postings")
    )


def term_frequency(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", dictionary: Iterable[str] | None = None
) -> DataFrame:
    """``[doc_id, term, tf]``: raw occurrences of each term over all rows of a document."""
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.explode(tx.terms(F.col(text), dictionary)).alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def corpus_size(docs: DataFrame) -> DataFrame:
    """``[n_docs]``: number of document rows, those without terms included."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``[term, df]``: number of documents containing each term, from a TF table."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def tf_idf(
    docs: DataFrame,
    integer_ratio: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    dictionary: Iterable[str] | None = None,
) -> DataFrame:
    """``[doc_id, term, tf, df, weight]`` with ``weight = tf * ln(N / df)``.

    N counts document rows (a repeated id counts again), tf merges rows of
    the same id. N is a scalar subquery evaluated once; the vocabulary table
    joins on term, and adaptive execution broadcasts it when it is small or
    splits hot terms when it is not. With ``integer_ratio`` the ratio is
    truncated before the logarithm, as integer division would.
    ``dictionary`` cuts Han text as in :func:`segment`.
    """
    tf = term_frequency(docs, doc_id, text, dictionary)
    df = document_frequency(tf)
    n_docs = corpus_size(docs).scalar()
    ratio = n_docs / F.col("df")
    if integer_ratio:
        ratio = F.floor(ratio)
    return tf.join(df, "term").select(
        "doc_id", "term", "tf", "df", (F.col("tf") * F.ln(ratio)).alias("weight")
    )


def document_vectors(weights: DataFrame) -> DataFrame:
    """``[doc_id, weights]``: each document's ``(term, weight)`` pairs sorted by term.

    Weights are rounded to five decimals, ties to even.
    """
    return weights.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("term"), F.bround("weight", 5).alias("weight")))).alias("weights")
    )


def vector_text(vectors: DataFrame) -> DataFrame:
    """``[doc_id, vector]``: 'term:weight' pairs joined by tabs.

    Weights print with grouped thousands and at most five fraction digits,
    rounded half-even, without trailing zeros: '0.91629', '0', '1,234.5'.
    """

    def pair(p):
        number = F.call_function("format_number", p["weight"], F.lit("#,##0.#####"))
        return F.concat(p["term"], F.lit(":"), number)

    return vectors.select("doc_id", F.array_join(F.transform("weights", pair), "\t").alias("vector"))
