"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces are placed longest first, each into an open
sequence that can hold it under every capacity, chosen by a score of what would
be left.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import byte_bpe

# Word pattern of the byte-level vocabularies that come as tiktoken rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The vocabulary's special token; its id follows those of the rank file.
MARK = "<|endoftext|>"
LONG_BLANK = 50_000
END = 0
BLOCK_PIECES = 8_192

SCHEMA = "{id} {type}, piece int, start long, length long, tokens binary, sequence_id long, offset long"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def encoder(ranks: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={MARK: len(table)})


def token_ids(text: str, ranks: str) -> np.ndarray:
    """Ids of a whole text; the vocabulary's special token keeps its id where a text holds it.

    The library's pattern search runs out of stack in very long white space. Such
    texts are encoded by joined halves, which gives the same ids.
    """
    if len(text) < LONG_BLANK or not re.search(rf"\s{{{LONG_BLANK}}}", text):
        return encoder(ranks).encode_to_numpy(text, allowed_special="all")
    parts = [np.frombuffer(byte_bpe.encode_text(part, byte_bpe.pieces(ranks)), "<u4") for part in text.split(MARK)]
    mark = np.array([encoder(ranks).eot_token], "<u4")
    return np.concatenate([parts[0], *[ids for part in parts[1:] for ids in (mark, part)]])


def best_fit(lengths: np.ndarray, *, tokens: int, documents: int, cost: int, score: str = "residual") -> np.ndarray:
    """The sequence of each piece, numbered from 0.

    ``score`` is ``residual`` (the smallest norm of what is left, each capacity
    as a share of the whole) or ``dot`` (the largest product of the piece's needs
    with what is free, weighted by how scarce each capacity is). Every piece must
    fit into an empty sequence.
    """
    order = np.argsort(-lengths, kind="stable")
    whole = np.array([tokens, documents, cost], float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / whole
    scarce = needs.sum(0) / max(needs.sum(), 1e-9)
    least = needs[order[-1]] - 1e-12 if len(order) else needs
    out = np.empty(len(lengths), np.int64)
    free = np.empty((max(1, len(lengths)), 3))
    names = np.empty(max(1, len(lengths)), np.int64)
    used = made = 0
    for i in order:
        need = needs[i]
        left = free[:used] - need
        fits = np.flatnonzero((left >= -1e-12).all(1))
        if not len(fits):
            at, free[used], names[used] = used, 1.0 - need, made
            used, made = used + 1, made + 1
        else:
            if score == "dot":
                at = fits[np.argmax(free[fits] @ (need * scarce))]
            else:
                at = fits[np.argmin((left[fits] ** 2) @ scarce)]
            free[at] -= need
        out[i] = names[at]
        if (free[at] < least).any():  # not even the shortest piece fits any more
            used -= 1
            free[at], names[at] = free[used], names[used]
    return out


def pack(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: int = 2048,
    documents: int | None = None,
    cost: int | None = None,
    score: str = "residual",
    ranks: str | None = None,
) -> DataFrame:
    """Pieces of all documents with their place in a training sequence.

    A document is its token ids and a closing 0. One longer than ``tokens`` is
    cut into full pieces, the first taking what is left over. Columns: the id,
    ``piece`` from 0, ``start`` (ids before it), ``length``, ``tokens`` (unsigned
    32-bit little-endian ids), ``sequence_id`` and ``offset``, the place in that
    sequence. Pieces of a sequence follow each other without gaps.

    ``documents`` and ``cost`` bound the pieces and the summed squared lengths of
    a sequence; unset, they are as large as the token capacity allows. ``ranks``
    is a tiktoken rank file that every machine can read, by default the one in
    TOKENIZER_DIR. Null texts are empty documents of one token. Documents are
    dealt to tasks and ordered by a hash of their id, so that long and short ones
    meet however the table is stored. Each task packs its rows in blocks of
    ``BLOCK_PIECES`` pieces, so memory is bounded, and a repeated task gives the
    same numbers.
    """
    ranks = ranks or default_ranks()
    documents = documents or tokens
    cost = cost or tokens**2
    if cost < tokens**2:
        raise ValueError("cost must allow a full piece")
    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, held, lengths = TaskContext.get().partitionId(), 0, [], []

        def flush() -> pa.RecordBatch:
            nonlocal made, held, lengths
            sizes = np.array(lengths, np.int64)
            bins = best_fit(sizes, tokens=tokens, documents=documents, cost=cost, score=score)
            order = np.argsort(bins, kind="stable")
            ends = np.cumsum(sizes[order])
            starts = ends - sizes[order]
            first = np.r_[True, np.diff(bins[order]) > 0]
            offsets = starts - np.maximum.accumulate(np.where(first, starts, 0))
            columns = list(zip(*(held[i] for i in order)))
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], rows_type),
                    pa.array(columns[1], pa.int32()),
                    pa.array(columns[2], pa.int64()),
                    pa.array(sizes[order]),
                    pa.array(columns[3], pa.binary()),
                    pa.array((task << 33) + made + bins[order]),
                    pa.array(offsets),
                ],
                names=[id_col, "piece", "start", "length", "tokens", "sequence_id", "offset"],
            )
            made += int(bins.max()) + 1
            held, lengths = [], []
            return batch

        rows_type = pa.int64()
        for batch in batches:
            rows_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", ranks), np.uint32(END)).astype("<u4")
                cut = len(ids) % tokens or min(tokens, len(ids))
                for piece, (low, high) in enumerate(zip([0, *range(cut, len(ids), tokens)], range(cut, len(ids) + 1, tokens))):
                    held.append((key, piece, low, ids[low:high].tobytes()))
                    lengths.append(high - low)
                    if len(held) >= BLOCK_PIECES:
                        yield flush()
        if held:
            yield flush()

    dealt = rows.repartition(F.col(id_col)).sortWithinPartitions(F.xxhash64(id_col), id_col)
    return dealt.mapInArrow(run, SCHEMA.format(id=f"`{id_col}`", type=kind))
