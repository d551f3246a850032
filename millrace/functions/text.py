"""Column expressions that split text into characters, words and terms.

Everything here is a built-in Spark expression; Java regular expressions run
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters (category L) and numbers (category N).
TERM_PATTERN = r"[\p{L}\p{N}]+"

# Whitespace that separates words: space, tab, LF, CR, form feed, vertical tab.
WORD_SEPARATORS = "[ \\t\\n\\r\\f\\u000B]+"


def lower_full(text: Column) -> Column:
    """Locale-independent full lowercase mapping, final sigma included.

    Spark's lower() already applies the full mapping ('İ' becomes 'i' plus
    U+0307).
    """
    return F.lower(text)


def terms(text: Column, dictionary: Iterable[str] | None = None) -> Column:
    """Lower-case terms of ``text`` in order of appearance, repeats kept.

    Runs are found on the original text and lowercased afterwards, since
    lowercasing can produce combining marks that would split a run. With a
    ``dictionary``, runs of Han characters are cut into its words.
    """
    if dictionary is not None:
        return dictionary_terms(text, dictionary)
    return F.transform(F.regexp_extract_all(text, F.lit(f"({TERM_PATTERN})"), 1), F.lower)


def words(text: Column) -> Column:
    """Non-empty pieces of ``text`` between runs of ASCII whitespace, case kept."""
    return F.filter(F.split(text, WORD_SEPARATORS, -1), lambda w: w != F.lit(""))


def characters(text: Column) -> Column:
    """Every code point of ``text`` except CR and LF, as one-character strings."""
    return F.regexp_extract_all(text, F.lit("([^\\r\\n])"), 1)


def after_fields(line: Column, n: int, sep: str = "\t") -> Column:
    """Everything after the first ``n`` fields of ``line``, exactly; empty if there is nothing more."""
    return F.substr(line, F.length(F.substring_index(line, sep, n)) + len(sep) + 1)


def before_last(line: Column, sep: str = "\t") -> Column:
    """Everything before the last ``sep`` of ``line``, exactly."""
    kept = F.length(line) - F.length(F.substring_index(line, sep, -1)) - len(sep)
    return F.substr(line, F.lit(1), kept)


def space_words(text: Column) -> Column:
    """Pieces between single spaces, empty pieces dropped, lowercased."""
    return F.transform(
        F.filter(F.split(text, " ", -1), lambda w: w != F.lit("")), lambda w: F.lower(w)
    )


def _check_dictionary(dictionary: Iterable[str]) -> list[str]:
    words_ = sorted({w for w in dictionary if w})
    for w in words_:
        if not regex.fullmatch(r"[\p{Han}&&\p{L}]+", w, flags=regex.V1):
            raise ValueError(f"dictionary words must consist of Han letters only: {w!r}")
    return words_


def _prefix_tree(words_: Iterable[str]) -> dict:
    """Nested dicts by character; the key '' marks the end of a word."""
    root: dict = {}
    for word in words_:
        node = root
        for char in word:
            node = node.setdefault(char, {})
        node[""] = {}
    return root


def _tree_pattern(node: dict) -> str:
    """Regular expression for the rest of a word below ``node``, longest first."""
    branches = [char + _tree_pattern(child) for char, child in node.items() if char]
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)})" + ("?" if "" in node else "")


def dictionary_pattern(dictionary: Iterable[str]) -> str:
    """Regular expression for forward longest-match segmentation.

    Dictionary words form a prefix tree, so a position is compared with each
    distinct prefix once, however many words there are. Optional groups are
    greedy, which makes every match the longest word starting there. Else a
    single Han letter matches, or a run of other letters and numbers.
    """
    alternatives = [
        _tree_pattern(_prefix_tree(_check_dictionary(dictionary))),
        r"[\p{IsHan}&&[\p{L}\p{N}]]",
        r"[[\p{L}\p{N}]&&[^\p{IsHan}]]+",
    ]
    return "(" + "|".join(filter(None, alternatives)) + ")"


def dictionary_terms(text: Column, dictionary: Iterable[str]) -> Column:
    """Lower-case terms of ``text`` with Han runs cut by longest match against ``dictionary``."""
    return F.transform(F.regexp_extract_all(text, F.lit(dictionary_pattern(dictionary)), 1), F.lower)
