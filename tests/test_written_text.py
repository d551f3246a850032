"""Jobs that write text return exactly what they wrote, whatever characters the lines hold."""

from __future__ import annotations

import pytest

from millrace.plans import graph, temperature, text, text_files

from .compare import rows_of

# Characters that some readers or patterns take for the end of a line.
BREAKS = ["\r", "\u0085", "\u2028", "\u2029", "\x0b", "\x0c"]


def table(spark, folder, name: str, values: list[str]) -> str:
    rows = [("f.txt", i, value) for i, value in enumerate(values, 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_character_counts(spark, tmp_path):
    lines = spark.createDataFrame([("f", "a\tb".join(BREAKS))], "file_name string, value string")
    text_files.run_char_count_job(lines, str(tmp_path / "out"))
    got = {r.char: r.n for r in text_files.read_char_counts(spark, str(tmp_path / "out")).collect()}
    assert got == {"a": 5, "\t": 5, "b": 5} | {c: 1 for c in BREAKS if c != "\r"}


def test_postings_keep_file_names(spark, tmp_path):
    names = [f"a{c}:1" for c in BREAKS]
    lines = spark.createDataFrame([(name, "word") for name in names], "file_name string, value string")
    text_files.run_inverted_index_job(lines, str(tmp_path / "out"))
    (row,) = text_files.read_inverted_index(spark, str(tmp_path / "out")).collect()
    assert [tuple(p) for p in row.postings] == [(name, 1) for name in sorted(names)]


def test_second_degree_names(spark, tmp_path):
    folder = table(spark, tmp_path, "edge_lines", [f"hub x{c}y{c}" for c in BREAKS])
    got = graph.second_degree_job(spark, folder)
    assert rows_of(got) == rows_of(graph.second_degree(spark, folder).select("a", "b"))
    assert got.count() == len(BREAKS) * (len(BREAKS) - 1)


def test_temperature_lines(spark, tmp_path):
    values = [f"2001-01-0{i} 00:00:00\t{i}°C{c}\tmore{c}" for i, c in enumerate(BREAKS, 1)]
    got = temperature.yearly_temperature_job(spark, table(spark, tmp_path, "reading_lines", values)).collect()
    assert [r.line for r in sorted(got, key=lambda r: r.rank)] == values[::-1]
    assert [(r.rank, r.temperature) for r in sorted(got, key=lambda r: r.rank)] == [(i, 7 - i) for i in range(1, 7)]


@pytest.mark.parametrize("mark", BREAKS)
def test_document_ids(spark, tmp_path, mark):
    folder = table(spark, tmp_path, "post_lines", [f"a{mark}b\tword", "c\tother"])
    assert sorted(r.doc_id for r in text.tfidf_job(spark, folder).collect()) == [f"a{mark}b", "c"]
