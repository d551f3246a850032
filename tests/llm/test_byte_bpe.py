"""Encoding by joined halves gives the same ids as the tokenizers library; decoding gives the bytes back."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import byte_bpe

# Made up for the test: repeats, mixed scripts, white space of all kinds, and text that looks like a special token.
TEXTS = [
    None,
    "",
    " ",
    "it's we'LL  don't\n\n x",
    "naïve Straße 日本語テキスト 한국어 العربية 👩‍👩‍👧 é",
    "a b c\u0085d e\x1cf \x0b\x0c",
    "<|endoftext|> 3.14159 2024-01-01 ½ Ⅷ ٣٤",
    " " * 100_001 + "x",
    "ab" * 20_000 + "=" * 777 + "哈" * 3_333,
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids(data: bytes) -> list[int]:
    return list(memoryview(data).cast("I"))


def test_texts_through_spark(spark, library):
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(TEXTS * 2)], "id int, Text string, TOKENS string")
    encoded = byte_bpe.encode(docs.withColumnRenamed("TOKENS", "other"))
    rows = byte_bpe.decode(encoded).orderBy("id").collect()
    assert encoded.columns == ["id", "Text", "other", "tokens"]
    assert [ids(r.tokens) for r in rows] == [library(text) for text in TEXTS * 2]
    assert [r.decoded.decode() for r in rows] == [text or "" for text in TEXTS * 2]
    assert byte_bpe.encode(docs).columns == ["id", "Text", "tokens"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id int, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs)).collect() == []


@pytest.mark.parametrize("alphabet", ["ab", "aeinst", "the and ing", "哈希ab", "=-+. ", "\n\t x"])
def test_random_strings(library, alphabet):
    rng = random.Random(alphabet)
    encoder = byte_bpe.pieces(byte_bpe.default_ranks())
    for _ in range(300):
        text = "".join(rng.choices(alphabet, k=rng.randrange(200)))
        assert ids(byte_bpe.encode_text(text, encoder)) == library(text)


def test_joining_at_any_place(library):
    vocabulary = byte_bpe.pieces(byte_bpe.default_ranks()).vocabulary
    word = "internationalizationsssssaaaaaabababab"
    for cut in range(len(word) + 1):
        left, right = vocabulary.merge(word[:cut].encode()), vocabulary.merge(word[cut:].encode())
        assert vocabulary.join(left, right) == library(word)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, library, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    for row in byte_bpe.encode(docs).where(F.col("doc_id") % 10 == 0).collect():
        assert ids(row.tokens) == library(row.text)
