"""Byte-level BPE encoding and decoding of whole texts by joining encoded halves.

The encodings of neighbouring strings can be joined: only tokens near the seam can
change. So a piece of text is halved down to a few characters, and the halves are
joined upwards in a tree. Each join encodes a window around the seam anew and
widens it until the tokens outside are proven to stay.

The proof: merging always takes the pair of the lowest rank, the leftmost first. If
every two neighbours of a token sequence, merged on their own, give themselves
again, then no merge across a token's edge can ever come first, and the sequence is
the encoding of the whole. A join therefore only has to check the window's two edges.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# The split pattern that belongs to the byte-level rank files. \s is spelled out:
# it stands for Unicode white space, without the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Strings up to this length are merged as they are.
LEAF = 4
# Pieces up to this length are remembered, up to this many of them.
SHORT_PIECE = 64
REMEMBERED = 250_000


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Vocabulary:
    """Tokens and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merged = lru_cache(50_000)(self.merge)
        self.stays = lru_cache(100_000)(self._stays)

    def merge(self, data: bytes) -> list[int]:
        """Joins neighbouring parts, the pair of the lowest rank first, the leftmost among equals."""
        ranks, size = self.ranks, len(data)
        ends = list(range(1, size + 1))  # the end of the part that starts here
        starts = list(range(-1, size))  # the start of the part that ends here

        def rank(start: int) -> int | None:
            middle = ends[start]
            return ranks.get(data[start : ends[middle]]) if middle < size else None

        queue = [(r, start, start + 2) for start in range(size - 1) if (r := rank(start)) is not None]
        heapq.heapify(queue)
        while queue:
            _, start, end = heapq.heappop(queue)
            middle = ends[start]
            if middle < 0 or middle >= size or ends[middle] != end:
                continue  # one of the two parts has been merged since
            ends[start], ends[middle], starts[end] = end, -1, start
            for left in (starts[start], start):
                if left >= 0 and (r := rank(left)) is not None:
                    heapq.heappush(queue, (r, left, ends[ends[left]]))
        out, at = [], 0
        while at < size:
            out.append(ranks[data[at : ends[at]]])
            at = ends[at]
        return out

    def _stays(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens, merged on their own, give themselves again."""
        return self.merged(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two strings in a row from the encodings of both."""
        if not left or not right or self.stays(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            cut = len(left) - before
            held = b"".join([self.tokens[t] for t in [*left[cut:], *right[:after]]])
            window = self.merged(held) if len(held) <= SHORT_PIECE else self.merge(held)
            widen_left = cut > 0 and not self.stays(left[cut - 1], window[0])
            widen_right = after < len(right) and not self.stays(window[-1], right[after])
            if not widen_left and not widen_right:
                return [*left[:cut], *window, *right[after:]]
            if widen_left:
                before = min(len(left), 2 * before)
            if widen_right:
                after = min(len(right), 2 * after)

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one match of the split pattern; a piece that is a token itself stays whole."""
        whole = self.ranks.get(piece.encode())
        return self._tree(piece) if whole is None else [whole]

    def _tree(self, text: str) -> list[int]:
        if len(text) <= LEAF:
            return self.merged(text.encode())
        # The left half is the largest power of two, so that long repeats meet in step.
        half = 1 << (len(text) - 1).bit_length() - 1
        return self.join(self._tree(text[:half]), self._tree(text[half:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of all tokens, put together from halves."""
        if len(ids) <= 4096:
            return b"".join([self.tokens[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


class Pieces(dict):
    """The little-endian ids of pieces seen before; others are encoded when asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.vocabulary.encode_piece(piece), "<u4").tobytes()
        if len(piece) <= SHORT_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """The encoder of a rank file, read once per Python process."""
    with open(path, "rb") as lines:
        return Pieces(Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}))


def encode_text(text: str, encoder: Pieces) -> bytes:
    """Token ids of a text as unsigned 32-bit little-endian numbers."""
    return b"".join(map(encoder.__getitem__, SPLIT.findall(text)))


def encode(docs: DataFrame, *, text_col: str = "text", tokens_col: str = "tokens", ranks: str | None = None) -> DataFrame:
    """Adds the token ids of every whole text: unsigned 32-bit little-endian numbers as bytes.

    ``ranks`` is a rank file that every machine can read, by default the one in
    TOKENIZER_DIR. Null and empty texts have no tokens. Special tokens are
    ordinary text. Rows are independent of each other, so repeated rows, ties and
    empty tables need no rule; an existing column of the name ``tokens_col`` is replaced.
    """
    path = ranks or default_ranks()

    def run(column: pa.Array) -> list[bytes]:
        encoder = pieces(path)
        return [encode_text(text.as_py() or "", encoder) for text in column]

    return _with_binary(docs, text_col, tokens_col, run)


def decode(docs: DataFrame, *, tokens_col: str = "tokens", bytes_col: str = "decoded", ranks: str | None = None) -> DataFrame:
    """Adds the bytes that the ids of :func:`encode` stand for; null ids give none."""
    path = ranks or default_ranks()

    def run(column: pa.Array) -> list[bytes]:
        vocabulary = pieces(path).vocabulary
        return [vocabulary.decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in column]

    return _with_binary(docs, tokens_col, bytes_col, run)


def _with_binary(docs: DataFrame, source: str, target: str, run) -> DataFrame:
    """``docs`` with the binary column ``target``, made from each batch's ``source`` column."""
    kept = [name for name in docs.columns if name.lower() != target.lower()]
    if source.lower() == target.lower():
        raise ValueError("the new column needs a name of its own")
    at = [name.lower() for name in kept].index(source.lower())
    rows = docs.select(*[f"`{name}`" for name in kept])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = pa.array(run(part.column(at)), pa.large_binary() if part.nbytes > 1 << 29 else pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, target])

    return rows.mapInArrow(batches, StructType([*rows.schema, StructField(target, BinaryType())]))
