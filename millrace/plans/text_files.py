"""Text-file jobs: read every line of a set of files, count, write text results.

Input is the ``[file_name, value]`` lines of the files, as
:func:`millrace.sources.lines.read_lines` and ``read_text_folders`` give them;
output is a new folder of text part files. An existing output folder makes the
job fail instead of being overwritten. The jobs that take a dictionary cut runs
of Han characters into its words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import before_last
from millrace.operators import text as textops
from millrace.sources.sinks import write_delimited


def _read_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(folder)


def run_char_count_job(lines: DataFrame, output_folder: str) -> None:
    """Counts every character of every line; writes ``char <TAB> n`` lines."""
    write_delimited(textops.char_count(lines), output_folder)


def read_char_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``[char, n]`` from :func:`run_char_count_job` output; the char itself may be a tab."""
    rows = _read_output(spark, folder)
    return rows.select(
        before_last(F.col("value")).alias("char"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"),
    )


def run_term_count_job(lines: DataFrame, output_folder: str, dictionary: Iterable[str] | None = None) -> None:
    """Counts lower-case terms of every line; writes ``term <TAB> n`` lines."""
    write_delimited(textops.term_count(lines, dictionary=dictionary), output_folder)


def read_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = _read_output(spark, folder)
    return rows.select(
        F.substring_index("value", "\t", 1).alias("term"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"),
    )


def _entries(postings: str) -> Column:
    """``file:n`` entries of a posting list, joined by tabs."""
    return F.array_join(
        F.transform(postings, lambda p: F.concat(p["file_name"], F.lit(":"), p["n"].cast("string"))), "\t"
    )


def _postings(entries: Column) -> Column:
    """A posting list from its ``file:n`` entries."""

    def posting(p):
        return F.struct(
            before_last(p, ":").alias("file_name"),
            F.substring_index(p, ":", -1).cast("bigint").alias("n"),
        )

    return F.transform(entries, posting)


def run_inverted_index_job(lines: DataFrame, output_folder: str) -> None:
    """Builds postings per term, sorted by file; writes ``term <TAB> file:n <TAB> file:n ...`` lines."""
    write_delimited(textops.inverted_index(lines).select("term", _entries("postings").alias("entries")), output_folder)


def read_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """``[term, postings]`` from :func:`run_inverted_index_job` output."""
    fields = F.split(F.col("value"), "\t", -1)
    return _read_output(spark, folder).select(
        F.get(fields, 0).alias("term"), _postings(F.slice(fields, 2, 1 << 30)).alias("postings")
    )


def run_index_blocks_job(lines: DataFrame, output_folder: str, dictionary: Iterable[str] | None = None) -> None:
    """The inverted index with long posting lists spread over several lines.

    Writes ``term <TAB> block <TAB> file:n <TAB> file:n ...``, 100 files a line.
    """
    blocks = textops.inverted_index_blocks(textops.inverted_index_flat(lines, dictionary=dictionary))
    write_delimited(blocks.select("term", "block", _entries("postings").alias("entries")), output_folder)


def read_index_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """``[term, block, postings]`` from :func:`run_index_blocks_job` output."""
    fields = F.split(F.col("value"), "\t", -1)
    return _read_output(spark, folder).select(
        F.get(fields, 0).alias("term"),
        F.get(fields, 1).cast("bigint").alias("block"),
        _postings(F.slice(fields, 3, 1 << 30)).alias("postings"),
    )
