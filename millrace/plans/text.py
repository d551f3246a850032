"""Text jobs over a folder of tables: post lines in, counts, indexes and weights out.

Each public function takes a SparkSession and the folder holding the input
tables, and returns a DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; the tests compare
both.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import after_fields
from millrace.operators import ingest, phrases, segmentation
from millrace.operators import text as textops
from millrace.operators.new_words import new_words
from millrace.operators.ranking import rank_within_groups
from millrace.operators.similarity import most_similar
from millrace.session import fresh_folder, stored, use_utc
from millrace.sources.lines import read_table
from millrace.sources.sinks import delimited_line, write_delimited, write_grouped

# Words of the user dictionary used to cut runs of Han characters.
USER_DICTIONARY = ["白云", "白云山", "山水", "山水画", "红花", "红花草", "新书", "花鸟", "花鸟画", "天地"]

# Phrases looked up by the phrase search.
PHRASES = ["don't", "3.14", "日月", "白云山水"]

# Keywords of each ad; they are words of the dictionary.
ADS = {"gallery": ["山水画", "花鸟画"], "books": ["新书", "天地"], "travel": ["白云山", "红花草"]}


def post_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "post_lines")


def accepted_posts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted rows of ``post_lines``: ``[file_name, line_no, doc_id, text]``."""
    return ingest.accepted(ingest.ingest_posts(post_lines(spark, base)))


def char_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every character (code point) in the post lines, CR and LF excluded."""
    return textops.char_count(post_lines(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every whitespace-separated word of the post lines, case and punctuation kept."""
    return textops.word_count(post_lines(spark, base))


def term_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every lower-case term (letter/number run) of the post lines."""
    return textops.term_count(post_lines(spark, base))


def inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """Per term, the files containing it with the term's count in each, sorted by file name."""
    return textops.inverted_index(post_lines(spark, base))


def inverted_index_flat(spark: SparkSession, base: str) -> DataFrame:
    """The inverted index as flat (term, file_name, n) rows."""
    return textops.inverted_index_flat(post_lines(spark, base))


def ingest_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every post line parsed into doc id and text, or tagged with its reject reason."""
    return ingest.ingest_posts(post_lines(spark, base))


def segment_terms(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted post's lower-case terms in order of appearance."""
    return textops.segment(accepted_posts(spark, base)).select("file_name", "line_no", "doc_id", "terms")


def segment_with_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted post's terms, Han runs cut by longest match against the user dictionary."""
    posts = accepted_posts(spark, base)
    return textops.segment(posts, dictionary=USER_DICTIONARY).select("file_name", "line_no", "doc_id", "terms")


def term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Raw count of each term in each document (all lines of a doc id together)."""
    return textops.term_frequency(accepted_posts(spark, base))


def corpus_size(spark: SparkSession, base: str) -> DataFrame:
    """Number of accepted post lines, N in TF-IDF."""
    return textops.corpus_size(accepted_posts(spark, base))


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Number of documents containing each term."""
    return textops.document_frequency(textops.term_frequency(accepted_posts(spark, base)))


def tf_idf(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF weight tf * ln(N / df) of every term in every document."""
    return textops.tf_idf(accepted_posts(spark, base))


def tf_idf_integer_ratio(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF with the ratio N / df truncated to an integer before the logarithm."""
    return textops.tf_idf(accepted_posts(spark, base), integer_ratio=True)


def document_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each document's (term, weight) pairs sorted by term, weights rounded half-even to 5 decimals."""
    return textops.document_vectors(textops.tf_idf(accepted_posts(spark, base)))


def checked_weights(lines: DataFrame, seen: Observation, dictionary: Iterable[str] | None = None) -> DataFrame:
    """TF-IDF weights of the accepted post lines, as :func:`millrace.operators.text.tf_idf` gives them.

    Term counts are stored once. ``seen`` receives the numbers of lines and of rejected lines meanwhile.
    """
    checked = ingest.ingest_posts(lines)
    observed = checked.observe(seen, F.count(F.lit(1)).alias("lines"), F.count(F.col("reject_reason")).alias("rejected"))
    n_docs = textops.corpus_size(ingest.accepted(checked)).scalar()
    tf = stored(textops.term_frequency(ingest.accepted(observed), dictionary=dictionary), "term-counts")
    df = textops.document_frequency(tf)
    weight = F.col("tf") * F.ln(n_docs / F.col("df"))
    return tf.join(df, "term").select("doc_id", "term", "tf", "df", weight.alias("weight"))


def run_tfidf_job(lines: DataFrame, output: str, dictionary: Iterable[str] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Whole TF-IDF job: validate post lines, weight every term, write one line per document.

    Written lines are ``doc_id <TAB> term:weight <TAB> term:weight ...``.
    Returns the unrounded weights and the numbers of accepted and rejected lines.
    """
    seen = Observation("posts")
    weights = checked_weights(lines, seen, dictionary)
    write_delimited(textops.vector_text(textops.document_vectors(weights)), output)
    counts = seen.get
    return weights, {"accepted": counts["lines"] - counts["rejected"], "rejected": counts["rejected"]}


def read_tfidf_output(spark: SparkSession, folder: str) -> DataFrame:
    """``[doc_id, vector]`` read back from :func:`run_tfidf_job`'s text output."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("doc_id"),
        after_fields(F.col("value"), 1).alias("vector"),
    )


def tfidf_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the whole TF-IDF job into a new folder and returns the written doc_id/vector lines."""
    output = fresh_folder(spark, "tfidf")
    run_tfidf_job(post_lines(spark, base), output)
    return read_tfidf_output(spark, output)


def tfidf_job_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """The whole TF-IDF job with Han runs cut by the user dictionary; returns the unrounded weights."""
    weights, _ = run_tfidf_job(post_lines(spark, base), fresh_folder(spark, "tfidf-dictionary"), USER_DICTIONARY)
    return weights


def run_ad_job(lines: DataFrame, ads: Mapping[str, Sequence[str]], output: str) -> dict[str, int]:
    """Ranks for each ad the posts that hold its keywords, by the summed TF-IDF weight of those keywords.

    A keyword matches a whole term only. Writes ``rank <TAB> doc_id <TAB>
    score`` lines in rank order, one folder per ad; returns the numbers of
    accepted and rejected lines. The keyword filter reaches the scan of the stored
    term counts, so only keywords are weighted.
    """
    seen = Observation("posts")
    term = F.col("term")
    keywords = sorted({word for words in ads.values() for word in words})
    weights = checked_weights(lines, seen, USER_DICTIONARY).where(term.isin(keywords))
    served = F.filter(F.array(*[F.when(term.isin(list(words)), F.lit(ad)) for ad, words in ads.items()]), F.isnotnull)
    scores = (
        weights.select(F.explode(served).alias("ad"), "doc_id", "weight")
        .groupBy("ad", "doc_id")
        .agg(F.round(F.sum("weight"), 6).alias("score"))
    )
    ranked = rank_within_groups(scores, ["ad"], [F.col("score").desc(), F.col("doc_id").asc()])
    counts = seen.get
    write_grouped(ranked, output, "ad", ["rank"], delimited_line(["rank", "doc_id", "score"], "\t"))
    return {"accepted": counts["lines"] - counts["rejected"], "rejected": counts["rejected"]}


def ad_targeting_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the ad job into a new folder and returns the written ranks and scores."""
    output = fresh_folder(spark, "ads")
    run_ad_job(post_lines(spark, base), ADS, output)
    fields = F.split("value", "\t")
    return spark.read.schema("value string, ad string").option("lineSep", "\n").text(output).select(
        "ad",
        F.get(fields, 0).cast("bigint").alias("rank"),
        F.get(fields, 1).alias("doc_id"),
        F.get(fields, 2).cast("double").alias("score"),
    )


def phrase_search(spark: SparkSession, base: str) -> DataFrame:
    """Posts that hold given phrases, with the number of places, answered from a stored index."""
    path = fresh_folder(spark, "positions")
    phrases.write_index(phrases.positional_index(accepted_posts(spark, base), dictionary=USER_DICTIONARY), path)
    return phrases.find_phrases(phrases.read_index(spark, path), PHRASES, USER_DICTIONARY)


def similar_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every post's ten most similar posts by the cosine of their TF-IDF weights."""
    return most_similar(stored(checked_weights(post_lines(spark, base), Observation("posts"), USER_DICTIONARY), "weights"))


def segment_by_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted post's terms, Han runs cut in the most likely way instead of by longest match."""
    cut = segmentation.segment_by_likelihood(accepted_posts(spark, base), USER_DICTIONARY)
    return cut.select("file_name", "line_no", "doc_id", "terms")


def run_new_words_job(lines: DataFrame, output: str) -> dict[str, int]:
    """Writes candidates for the user dictionary, found in the accepted post lines, as a Parquet table.

    Returns the numbers of accepted and rejected lines. See :func:`millrace.operators.new_words.new_words`.
    """
    seen = Observation("posts")
    checked = ingest.ingest_posts(lines)
    observed = checked.observe(seen, F.count(F.lit(1)).alias("lines"), F.count(F.col("reject_reason")).alias("rejected"))
    new_words(ingest.accepted(observed)).write.parquet(output)
    counts = seen.get
    return {"accepted": counts["lines"] - counts["rejected"], "rejected": counts["rejected"]}


def new_words_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the search for new words into a new folder and returns the written candidates."""
    output = fresh_folder(spark, "new-words")
    run_new_words_job(post_lines(spark, base), output)
    return spark.read.parquet(output)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over views named like the input tables.
# ---------------------------------------------------------------------------

# Lower-case terms of a text column: runs of letters and numbers, each
# lowercased with the full mapping of 'İ' and the final form of sigma.
_FINAL_SIGMA_RE2 = r"([\p{Lu}\p{Ll}\p{Lt}]\p{Lm}*)Σ(\p{Lm}*)([^\p{Lu}\p{Ll}\p{Lt}\p{Lm}]|$)"


def terms_sql(column: str) -> str:
    """DuckDB expression for the lower-case term list of ``column``."""
    return (
        f"list_transform(regexp_extract_all({column}, '[\\p{{L}}\\p{{N}}]+'), "
        f"lambda t: lower(replace(regexp_replace(t, '{_FINAL_SIGMA_RE2}', '\\1ς\\2\\3', 'g'), 'İ', 'i' || chr(775))))"
    )


_TRIM_RE2 = r"^[\x00-\x20]+|[\x00-\x20]+$"

INGEST_POSTS_SQL = f"""
WITH split AS (
  SELECT file_name, line_no,
         string_split(regexp_replace(value, '{_TRIM_RE2}', '', 'g'), chr(9)) AS parts
  FROM post_lines
), fields AS (
  SELECT file_name, line_no,
         regexp_replace(parts[1], '{_TRIM_RE2}', '', 'g') AS d,
         regexp_replace(parts[2], '{_TRIM_RE2}', '', 'g') AS t
  FROM split
), checked AS (
  SELECT *, coalesce(d <> '' AND t <> '', false) AS ok FROM fields
)
SELECT file_name, line_no,
       CASE WHEN ok THEN d END AS doc_id,
       CASE WHEN ok THEN t END AS text,
       CASE WHEN ok THEN NULL ELSE 'missing_field' END AS reject_reason
FROM checked
"""

_ACCEPTED_POSTS_SQL = f"(SELECT file_name, line_no, doc_id, text FROM ({INGEST_POSTS_SQL}) WHERE reject_reason IS NULL)"

CHAR_COUNT_SQL = """
SELECT c AS char, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^\\r\\n]')) AS c FROM post_lines)
GROUP BY c
"""

WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f\\x0B]+')) AS w FROM post_lines)
WHERE w <> ''
GROUP BY w
"""

TERM_COUNT_SQL = f"""
SELECT term, count(*) AS n
FROM (SELECT unnest({terms_sql('value')}) AS term FROM post_lines)
GROUP BY term
"""

INVERTED_INDEX_FLAT_SQL = f"""
SELECT term, file_name, count(*) AS n
FROM (SELECT file_name, unnest({terms_sql('value')}) AS term FROM post_lines)
GROUP BY term, file_name
"""

INVERTED_INDEX_SQL = f"""
SELECT term, list(struct_pack(file_name := file_name, n := n) ORDER BY file_name) AS postings
FROM ({INVERTED_INDEX_FLAT_SQL})
GROUP BY term
"""

SEGMENT_TERMS_SQL = f"""
SELECT file_name, line_no, doc_id, {terms_sql('text')} AS terms
FROM {_ACCEPTED_POSTS_SQL}
"""

TERM_FREQUENCY_SQL = f"""
SELECT doc_id, term, count(*) AS tf
FROM (SELECT doc_id, unnest({terms_sql('text')}) AS term FROM {_ACCEPTED_POSTS_SQL})
GROUP BY doc_id, term
"""

CORPUS_SIZE_SQL = f"SELECT count(*) AS n_docs FROM {_ACCEPTED_POSTS_SQL}"

DOCUMENT_FREQUENCY_SQL = f"SELECT term, count(*) AS df FROM ({TERM_FREQUENCY_SQL}) GROUP BY term"

TF_IDF_SQL = f"""
SELECT tf.doc_id, tf.term, tf.tf, d.df, tf.tf * ln((SELECT n_docs FROM ({CORPUS_SIZE_SQL})) / d.df) AS weight
FROM ({TERM_FREQUENCY_SQL}) tf JOIN ({DOCUMENT_FREQUENCY_SQL}) d USING (term)
"""

TF_IDF_INTEGER_RATIO_SQL = f"""
SELECT tf.doc_id, tf.term, tf.tf, d.df,
       tf.tf * ln(floor((SELECT n_docs FROM ({CORPUS_SIZE_SQL})) / d.df)) AS weight
FROM ({TERM_FREQUENCY_SQL}) tf JOIN ({DOCUMENT_FREQUENCY_SQL}) d USING (term)
"""

DOCUMENT_VECTORS_SQL = f"""
SELECT doc_id, list(struct_pack(term := term, weight := round_even(weight, 5)) ORDER BY term) AS weights
FROM ({TF_IDF_SQL})
GROUP BY doc_id
"""

# Weight text as the job writes it: five fraction digits half-even, grouped
# thousands, trailing fraction zeros and a bare point dropped.
_WEIGHT_TEXT = (
    "regexp_replace(regexp_replace(format('{:,.5f}', weight), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"
)

TFIDF_JOB_SQL = f"""
SELECT doc_id, string_agg(term || ':' || {_WEIGHT_TEXT}, chr(9) ORDER BY term) AS vector
FROM ({TF_IDF_SQL}) GROUP BY doc_id
"""


def _dictionary_sql_pattern(words: list[str]) -> str:
    """RE2 form of the longest-match pattern: dictionary words longest first,
    then one Han letter or number, then a run of other letters and numbers."""
    ordered = sorted(set(words), key=lambda w: (-len(w), w))
    han = r"[^\P{Han}\P{L}]|[^\P{Han}\P{N}]"
    other = r"(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"
    return "|".join([*ordered, han, other])


def dictionary_terms_sql(column: str) -> str:
    """DuckDB expression for the lower-case terms of ``column``, Han runs cut by the user dictionary."""
    return (
        f"list_transform(regexp_extract_all({column}, '{_dictionary_sql_pattern(USER_DICTIONARY)}'), "
        f"lambda t: lower(replace(regexp_replace(t, '{_FINAL_SIGMA_RE2}', '\\1ς\\2\\3', 'g'), 'İ', 'i' || chr(775))))"
    )


SEGMENT_WITH_DICTIONARY_SQL = f"""
SELECT file_name, line_no, doc_id, {dictionary_terms_sql('text')} AS terms
FROM {_ACCEPTED_POSTS_SQL}
"""

TERM_COUNT_DICTIONARY_SQL = f"""
SELECT term, count(*) AS n
FROM (SELECT unnest({dictionary_terms_sql('value')}) AS term FROM post_lines)
GROUP BY term
"""

INDEX_BLOCKS_DICTIONARY_SQL = f"""
WITH flat AS (
  SELECT term, file_name, count(*) AS n
  FROM (SELECT file_name, unnest({dictionary_terms_sql('value')}) AS term FROM post_lines)
  GROUP BY term, file_name
), numbered AS (
  SELECT *, 1 + (row_number() OVER (PARTITION BY term ORDER BY file_name) - 1) // 100 AS block FROM flat
)
SELECT term, block, list(struct_pack(file_name := file_name, n := n) ORDER BY file_name) AS postings
FROM numbered GROUP BY term, block
"""

TFIDF_JOB_DICTIONARY_SQL = f"""
WITH tf AS (
  SELECT doc_id, term, count(*) AS tf
  FROM (SELECT doc_id, unnest({dictionary_terms_sql('text')}) AS term FROM {_ACCEPTED_POSTS_SQL})
  GROUP BY doc_id, term
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT doc_id, term, tf, df, tf * ln((SELECT n_docs FROM ({CORPUS_SIZE_SQL})) / df) AS weight
FROM tf JOIN df USING (term)
"""

AD_TARGETING_JOB_SQL = f"""
WITH ads(ad, term) AS (
  VALUES {", ".join(f"('{ad}', '{word}')" for ad, words in ADS.items() for word in words)}
), scores AS (
  SELECT ad, doc_id, round(sum(weight), 6) AS score
  FROM ads JOIN ({TFIDF_JOB_DICTIONARY_SQL}) USING (term) GROUP BY ad, doc_id
)
SELECT ad, row_number() OVER (PARTITION BY ad ORDER BY score DESC, doc_id) AS rank, doc_id, score FROM scores
"""


PHRASE_SEARCH_SQL = f"""
WITH p(phrase, parts) AS (
  VALUES ('don''t', ['don', 't']), ('3.14', ['3', '14']), ('日月', ['日', '月']), ('白云山水', ['白云山', '水'])
), found AS (
  SELECT phrase, doc_id,
         len(list_filter(range(1, len(terms) + 1), lambda i: terms[i:i + len(parts) - 1] = parts)) AS places
  FROM ({SEGMENT_WITH_DICTIONARY_SQL}), p
)
SELECT phrase, doc_id, sum(places) AS n FROM found WHERE places > 0 GROUP BY 1, 2
"""

SIMILAR_POSTS_SQL = f"""
WITH w AS (SELECT doc_id, term, weight FROM ({TFIDF_JOB_DICTIONARY_SQL})),
u AS (SELECT doc_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS u FROM w WHERE weight > 0),
s AS (
  SELECT x.doc_id, y.doc_id AS similar_id, least(1.0, round(sum(x.u * y.u), 6)) AS similarity
  FROM u x JOIN u y ON x.term = y.term AND x.doc_id <> y.doc_id GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, similar_id) AS rank FROM s WHERE similarity > 0)
SELECT doc_id, rank, similar_id, similarity FROM r WHERE rank <= 10
"""

NEW_WORDS_JOB_SQL = f"""
WITH runs AS MATERIALIZED (
  SELECT unnest(regexp_extract_all(term, '\\p{{Han}}+')) AS run
  FROM (SELECT unnest(terms) AS term FROM ({SEGMENT_TERMS_SQL}))
), places AS MATERIALIZED (
  SELECT run[i:i + size - 1] AS word, run[i - 1:i - 1] AS before, run[i + size:i + size] AS after
  FROM (SELECT run, unnest(range(1, length(run) + 1)) AS i FROM runs), range(1, 5) s(size)
  WHERE i + size - 1 <= length(run)
), c AS MATERIALIZED (SELECT word, count(*) AS n, entropy(before) * ln(2) AS b, entropy(after) * ln(2) AS a FROM places GROUP BY word),
cuts AS (SELECT word, n, a, b, unnest(range(1, length(word))) AS k FROM c WHERE n >= 5 AND length(word) > 1)
SELECT cuts.word, cuts.n,
       min(ln(cuts.n::DOUBLE * (SELECT sum(length(run)) FROM runs) / (x.n::DOUBLE * y.n))) AS cohesion,
       least(cuts.a, cuts.b) AS freedom
FROM cuts JOIN c x ON x.word = left(cuts.word, k) JOIN c y ON y.word = substring(cuts.word, k + 1)
GROUP BY ALL
"""
