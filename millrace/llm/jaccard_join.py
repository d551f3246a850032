"""Near-duplicate texts by the Jaccard similarity of their word n-grams, exactly.

Similar documents are partitioned into groups, and each group keeps the union of
its tokens (n-grams). A document's overlap with that union bounds its overlap
with every member, so a group is opened only for documents that share enough
tokens with it. Most documents share too few tokens with texts of about their
size to have any link. They are found first, by counts alone, and only the
tokens of the others are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.llm.linking import components, smallest_linked
from millrace.llm.words import shingle_sets, texts
from millrace.session import stored

WIDTH = 5
BATCH_DOCS = 8_192
BATCH_TOKENS = 2_000_000
BUCKET_TOKENS = 500_000
PART_TOKENS = 4_000_000
GROUP = 512

# A token in more documents of one batch is common: it is counted there and not sent on.
COMMON = 256
COMMON_COUNT = 2**15 - 1
_MARK = 2**16 - 1

# Sizes of token sets are sent as logarithms, in so many steps for a doubling.
SIZE_STEPS = 2_048


def token_sets(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Size and 128-bit hash of each document's token set: id, n, k1, k2."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in texts(batch.column(1)) for s in shingle_sets(part, width)]
            keys = [_key(s) for s in sets]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64())]
            columns += [pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "k1", "k2"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, n long, k1 long, k2 long")


def _key(tokens: np.ndarray) -> tuple[int, int]:
    """Two independent hashes of a set of evenly spread 64-bit values."""
    other = (tokens ^ (tokens >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return int(tokens.sum().view(np.int64)), int((other ^ (other >> np.uint64(32))).sum().view(np.int64))


def _bucket(tokens: np.ndarray, buckets: int) -> np.ndarray:
    return ((tokens >> np.uint64(24)) * np.uint64(buckets)) >> np.uint64(24)


def postings(docs: DataFrame, id_col: str, text_col: str, width: int, buckets: int) -> DataFrame:
    """Every document's tokens (48 bits each), packed by bucket of the token's value.

    Of equal sets in a batch one is sent. Rows with a negative bucket hold the
    common tokens of one batch with their documents; elsewhere a mark says that
    the token is common.
    """

    def pack(ids: np.ndarray, sets: list[np.ndarray], batch: int) -> pa.RecordBatch:
        sizes = (np.log2([len(s) for s in sets]) * SIZE_STEPS).astype("<u2")
        tokens = np.concatenate(sets) >> np.uint64(16)
        place = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])
        order = np.argsort(tokens)
        tokens, place = tokens[order], place[order]
        first = np.concatenate([[True], tokens[1:] != tokens[:-1]])
        count = np.diff(np.append(np.flatnonzero(first), len(tokens)))
        common = np.repeat(count > COMMON, count)
        parts = [(-1 - batch, tokens[common], place[common])] if common.any() else []
        place = np.where(common, np.uint16(_MARK), place)
        tokens, place = tokens[first | ~common], place[first | ~common]
        bucket = _bucket(tokens, buckets)
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        starts = np.concatenate([[0], cuts]).astype(np.int64)
        parts += [(int(bucket[s]), t, p) for s, t, p in zip(starts, np.split(tokens, cuts), np.split(place, cuts))]
        rows = []
        for name, values, at in parts:
            used = np.unique(at[at != _MARK])
            index = np.searchsorted(used, at).astype("<u2")
            index[at == _MARK] = _MARK
            steps = np.diff(ids[used], prepend=0)
            low, high = values.astype("<u4"), (values >> np.uint64(32)).astype("<u2")
            rows.append((name, low.tobytes(), high.tobytes(), steps.tobytes(), sizes[used].tobytes(), index.tobytes()))
        columns = ["bucket", "low", "high", "docs", "sizes", "places"]
        return pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=columns), preserve_index=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, {}, 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for part in texts(batch.column(1)):
                for i, tokens in enumerate(shingle_sets(part, width), part.first):
                    if not len(tokens):
                        continue
                    key = _key(tokens)
                    if key in held:
                        held[key] = (min(held[key][0], ids[i]), tokens)
                        continue
                    held[key] = (ids[i], tokens)
                    size += len(tokens)
                    if len(held) >= BATCH_DOCS or size >= BATCH_TOKENS:
                        rows = sorted(held.values(), key=lambda row: row[0])
                        yield pack(np.array([r[0] for r in rows], np.int64), [r[1] for r in rows], number)
                        number, held, size = number + 1, {}, 0
        if held:
            rows = sorted(held.values(), key=lambda row: row[0])
            yield pack(np.array([r[0] for r in rows], np.int64), [r[1] for r in rows], number)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_col).filter("id is not null")
    return rows.mapInArrow(run, "bucket long, low binary, high binary, docs binary, sizes binary, places binary")


def shared_tokens(bucket: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The tokens of a bucket that several documents of similar size hold: id, token.

    A token's upper bits say how many documents hold it, up to ``COMMON_COUNT``,
    so that rare tokens sort first. Of two linked documents the smaller has at
    least ``percent`` in a hundred of the larger one's size, so a token shared
    with other sizes only can't help to link. Common tokens are kept whatever
    the sizes.
    """
    parts = []
    for row in bucket.itertuples():
        places = np.frombuffer(row.places, "<u2").astype(np.int64)
        own = places != _MARK
        at = np.where(own, places, -1)
        docs = np.append(np.cumsum(np.frombuffer(row.docs, np.int64)), -1)
        sizes = np.append(np.frombuffer(row.sizes, "<u2"), 0).astype(np.int64)
        tokens = np.frombuffer(row.high, "<u2").astype(np.int64) << 32 | np.frombuffer(row.low, "<u4")
        parts.append((docs[at], tokens, sizes[at], own))
    ids, tokens, sizes, own = (np.concatenate(column) for column in zip(*parts))
    if bucket["bucket"].iloc[0] < 0:
        return pd.DataFrame({"id": ids, "token": COMMON_COUNT << 48 | tokens})
    order = np.argsort(tokens.astype(np.uint64) << np.uint64(16) | sizes.astype(np.uint64))
    ids, tokens, sizes, own = ids[order], tokens[order], sizes[order], own[order]
    same = tokens[1:] == tokens[:-1]
    close = same & (np.diff(sizes) <= np.log2(100 / percent) * SIZE_STEPS + 1)
    run = np.concatenate([[0], np.cumsum(~same)])
    count = np.minimum(np.bincount(run), COMMON_COUNT)
    count[run[~own]] = COMMON_COUNT
    df = count[run]
    kept = own & (np.append(close, False) | np.append(False, close) | (df == COMMON_COUNT))
    return pd.DataFrame({"id": ids[kept], "token": df[kept] << 48 | tokens[kept]})


def shared_counts(bucket: pd.DataFrame, percent: int, parts: int) -> pd.DataFrame:
    """How many of each document's tokens in a bucket are shared, packed by part of the documents."""
    ids, counts = np.unique(shared_tokens(bucket, percent)["id"], return_counts=True)
    part = ids % parts
    order = np.argsort(part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    packed = [[piece.tobytes() for piece in np.split(column[order], starts)[1:]] for column in (ids, counts.astype("<u4"))]
    return pd.DataFrame({"part": names, "ids": packed[0], "counts": packed[1]})


def added_counts(part: pd.DataFrame) -> pd.DataFrame:
    """The sum of each document's packed counts: id, shared."""
    ids, at = np.unique(np.frombuffer(b"".join(part["ids"]), np.int64), return_inverse=True)
    shared = np.bincount(at, np.frombuffer(b"".join(part["counts"]), "<u4"))
    return pd.DataFrame({"id": ids, "shared": shared.astype(np.int64)})


def compare_clusters(pairs: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compares a pair of groups for each cluster in the rows, clusters apart."""
    return pd.concat([compare(pair, percent) for _, pair in pairs.groupby("cluster")])


def compare(pair: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Opens one group for the documents whose overlap with its tokens allows a link.

    Returns for every linked document the smallest one it is connected with: a, b.
    """
    asks, members = pair[pair["asks"]], pair[~pair["asks"]]
    nothing = pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    if asks.empty or members.empty:
        return nothing
    union = np.unique(np.concatenate(members["tokens"].to_list()))
    inside = [tokens[np.isin(tokens, union)] for tokens in asks["tokens"]]
    sizes = asks["n"].to_numpy()
    open_for = np.flatnonzero(100 * np.array([len(t) for t in inside]) >= percent * sizes)
    if not len(open_for):
        return nothing
    columns = np.unique(np.concatenate([inside[i] for i in open_for]))
    left = _places([inside[i] for i in open_for], columns)
    right = _places(members["tokens"].to_list(), columns)
    overlap = np.zeros((len(open_for), len(members)), np.float32)
    for low in range(0, len(columns), 4096):
        overlap += _block(left, len(open_for), low) @ _block(right, len(members), low).T
    either = sizes[open_for][:, None] + members["n"].to_numpy() - overlap
    ids, member_ids = asks["id"].to_numpy()[open_for], members["id"].to_numpy()
    linked = (100 * overlap >= percent * either) & (ids[:, None] != member_ids)
    return pd.DataFrame(dict(zip("ab", smallest_linked(linked, ids, member_ids))))


def _places(sets: list[np.ndarray], columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens = np.concatenate(sets)
    at = np.minimum(np.searchsorted(columns, tokens), len(columns) - 1)
    found = columns[at] == tokens
    return rows[found], at[found]


def _block(places: tuple[np.ndarray, np.ndarray], rows: int, low: int) -> np.ndarray:
    out = np.zeros((rows, 4096), np.float32)
    inside = (places[1] >= low) & (places[1] < low + 4096)
    out[places[0][inside], places[1][inside] - low] = 1
    return out


def similar_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = 75
) -> DataFrame:
    """One row per document: the id, n_shingles and component_id.

    A document's tokens are its distinct runs of ``width`` words, A-Z lower-cased;
    a shorter text is one token, a null text or one without words has none and is
    linked with nothing. Two documents are linked when their common tokens are at
    least ``percent`` in a hundred of all their tokens; ``component_id`` is the
    smallest id reachable by links. Ids must be unique whole numbers; a row without
    one gets the component of its equals, if any. No link is
    missed: no candidate is capped or drawn at random.
    """
    sets = stored(token_sets(docs, id_col, text_col, width), "token-sets")
    classes = stored(sets.filter("n > 0 and id is not null").groupBy("k1", "k2", "n").agg(F.min("id").alias("id")), "token-classes")
    bodies = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    linkable = stored(_linkable(bodies, sets, classes, width, percent), "linkable-texts")
    packed = _packed(bodies.join(linkable.select("id"), "id", "left_semi"), linkable, width)
    shared = packed.applyInPandas(lambda bucket: shared_tokens(bucket, percent), "id long, token long")
    links = _links(_candidates(shared, linkable, percent), percent)
    joined = stored(components(links), "token-components")
    known = classes.join(joined, "id", "left").select("k1", "k2", F.coalesce("component_id", "id").alias("component_id"))
    out = sets.join(stored(known, "class-components"), ["k1", "k2"], "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def _packed(bodies: DataFrame, sizes: DataFrame, width: int) -> GroupedData:
    """The texts' tokens by bucket, in as many buckets as their sizes ask for."""
    total = sizes.agg(F.sum("n")).first()[0] or 0
    return postings(bodies, "id", "text", width, max(1, -(-total // BUCKET_TOKENS))).groupBy("bucket")


def _linkable(bodies: DataFrame, sets: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """One document of each set of tokens that shares enough of them to have a link: id, n.

    Copies are left out before counting, or they would make all their tokens look shared.
    """
    copies = stored(sets.select("id").join(classes, "id", "left_anti"), "copied-texts")
    packed = _packed(bodies.join(copies, "id", "left_anti"), classes, width)
    parts = (classes.agg(F.sum("n")).first()[0] or 0) // PART_TOKENS + 1
    counts = packed.applyInPandas(lambda bucket: shared_counts(bucket, percent, parts), "part long, ids binary, counts binary")
    counts = counts.groupBy("part").applyInPandas(added_counts, "id long, shared long")
    return counts.join(classes, "id").filter(F.col("shared") * 100 >= F.col("n") * percent).select("id", "n")


def _candidates(shared: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Documents that can have a link, with their shared tokens, rarest first, and their cluster.

    A link needs ``need`` common tokens, ``percent`` in a hundred of either set. So
    two linked documents have one in common among the rarest ``n - need + 1`` of
    each; tokens of one document only take the first of these places. Documents
    connected by such tokens form a cluster, and links never leave it.
    """
    need = F.ceil(F.col("n") * percent / 100)
    rarest_first = F.sort_array(F.array_distinct(F.collect_list("token")))
    held = shared.groupBy("id").agg(rarest_first.alias("tokens")).join(classes.select("id", "n"), "id")
    held = stored(held.filter(F.size("tokens") >= need).select("id", "n", "tokens"), "token-candidates")
    rare = F.slice("tokens", 1, (F.size("tokens") - need + 1).cast("int"))
    rare = stored(held.select("id", F.explode(rare).alias("token")), "rare-tokens")
    first = stored(rare.groupBy("token").agg(F.min("id").alias("first"), F.count("*").alias("df")).filter("df > 1"), "first-holders")
    near = rare.join(first, "token").select(F.col("id").alias("a"), F.col("first").alias("b"))
    clusters = stored(components(near).withColumnRenamed("component_id", "cluster"), "token-clusters")
    return held.join(clusters, "id")


def _links(candidates: DataFrame, percent: int) -> DataFrame:
    """Deals clusters out in groups and compares every document with the groups of its cluster.

    Clusters of one group are mostly tiny, so many of them are compared in one call.
    """
    candidates = stored(candidates, "clustered-candidates")
    groups = candidates.groupBy("cluster").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("groups"))
    dealt = candidates.join(stored(groups, "cluster-groups"), "cluster")
    own = F.pmod(F.xxhash64("id"), "groups").cast("int")
    together = F.pmod(F.xxhash64("cluster"), F.lit(candidates.count() // GROUP + 1))
    dealt = dealt.withColumn("batch", F.when(F.col("groups") > 1, F.col("cluster")).otherwise(together))
    every = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    asks = dealt.select("batch", "cluster", own.alias("ask"), every.alias("at"), "id", "n", "tokens", F.lit(True).alias("asks"))
    members = dealt.select("batch", "cluster", every.alias("ask"), own.alias("at"), "id", "n", "tokens", F.lit(False).alias("asks"))
    pairs = asks.unionByName(members).filter("ask <= at")
    return pairs.groupBy("batch", "ask", "at").applyInPandas(lambda rows: compare_clusters(rows, percent), "a long, b long")
