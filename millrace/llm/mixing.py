"""Mixing sources to target weights in blocks of equal length.

Every source's documents form one long line of words in seeded order, cut into
blocks. Sainte-Laguë apportionment turns the sources' targets into whole numbers of
blocks, these are shared out among shards, and in each shard a seeded permutation
says which of its blocks are taken.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.ranking import rank_within_groups
from millrace.session import stored

BLOCK_WORDS = 64
# A source whose target is below this many blocks is cut into smaller ones.
LEAST_BLOCKS = 64
BUCKETS = 256
_STRIDES = (1_000_003, 999_983)  # primes: multiples of one that doesn't divide n visit n blocks once each


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, LF, VT, FF and CR; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted(sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]) -> DataFrame:
    """Adds ``weight`` to ``[source, size]`` rows: by name, or in turn by code point order, null last."""
    if isinstance(weights, Mapping):
        named = sources.sparkSession.createDataFrame(list(weights.items()), "_name string, weight double")
        return sources.join(named, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    ranked = rank_within_groups(sources, [], [F.col("source").asc_nulls_last()], rank="_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights)))
    return ranked.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double")).drop("_place")


def with_targets(sources: DataFrame, total_share: float, most: int) -> DataFrame:
    """Adds ``target``: shares of ``total_share`` of all words by weight, at most ``most`` times a source's size.

    What capped sources cannot take is shared again among the others. That raises
    the words per unit of weight step by step, until no more sources are capped.
    """
    limit = F.col("size") * most
    rate = 0.0
    while True:
        capped = limit < F.col("weight") * rate
        state = sources.agg(
            (F.sum("size") * total_share - F.coalesce(F.sum(F.when(capped, limit)), F.lit(0))).alias("left"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
        ).first()
        if not state.weight or state.left / state.weight <= rate:
            break
        rate = state.left / state.weight
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * rate))


def with_quotas(sources: DataFrame, block: int, most: int) -> DataFrame:
    """Adds ``block``, ``blocks`` (of the source's line) and ``quota`` (how many blocks the mix takes).

    Sainte-Laguë gives each seat to the highest ``target / (2 * held + 1)``. Taking
    every quotient of half a block or more, as many as there are, leaves each source
    with its target in blocks, rounded. So no list of seats is needed. No source gets
    more than ``most`` times its blocks, and one at that limit gives them all.
    """
    length = F.greatest(F.lit(1), F.least(F.lit(block), F.floor(F.col("target") / LEAST_BLOCKS))).cast("long")
    cut = sources.withColumn("block", length).withColumn("blocks", F.ceil(F.col("size") / F.col("block")))
    limit = F.col("blocks") * most
    rounded = F.least(F.floor(F.col("target") / F.col("block") + 0.5), limit)
    quota = F.when(F.col("target") < F.col("size") * most, rounded).otherwise(limit)
    return cut.withColumn("quota", quota)


def with_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Adds ``shards``: for each shard its blocks, whole passes over them, and the seeded choice of the rest.

    Shard ``k`` holds every ``shards``-th block from ``k`` on, and gets that share of the quota.
    """

    def shard(k: Column) -> Column:
        def before(k: Column) -> Column:  # blocks of the shards before k
            whole, rest = F.floor(F.col("blocks") / shards), F.col("blocks") % shards
            return whole * k + F.least(k, rest)

        def quota(k: Column) -> Column:
            return F.floor(F.col("quota") * before(k) / F.greatest(F.lit(1), F.col("blocks")))

        held = F.greatest(F.lit(1), before(k + 1) - before(k)).cast("long")
        taken = (quota(k + 1) - quota(k)).cast("long")
        stride = F.when(held % _STRIDES[0] != 0, F.lit(_STRIDES[0])).otherwise(F.lit(_STRIDES[1]))
        return F.struct(
            held.alias("blocks"),
            F.floor(taken / held).alias("whole"),
            (taken % held).alias("rest"),
            F.when(held > 1, stride).otherwise(1).cast("long").alias("stride"),
            F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), k), held).alias("shift"),
        )

    return sources.withColumn("shards", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), shard))


def mix(
    sized: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    total_share: float = 1.5,
    most: int = 2,
    seed: int = 7,
    block: int = BLOCK_WORDS,
    shards: int = 16,
) -> DataFrame:
    """Adds source_size, target, taken and the repeats of the mix to every document.

    ``weights`` is a weight per source, or weights given in turn to the sources
    in code point order, null last; sources without a weight are left out.
    ``taken`` counts the words that the mix takes from a document, at most ``most``
    times its size.
    ``repeats`` is how often to use the whole document instead: ``taken / size``
    rounded up or down by a seeded draw, so that totals stay near the targets.

    Null sources form a source; documents without words are taken zero times. Ids
    must be unique. There may be any number of sources. Existing columns named like
    the added ones are replaced, and an empty table gives an empty result.
    """
    values = {"_source": F.col(source_col), "_size": F.col(size_col), "_draw": F.xxhash64(F.lit(seed), F.col(id_col))}
    rows = sized.withColumns(values).withColumn("_bucket", F.pmod("_draw", F.lit(BUCKETS)).cast("int"))
    buckets = stored(rows.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_words")), "source-buckets")
    sources = buckets.groupBy(F.col("_source").alias("source")).agg(F.sum("_words").alias("size"))
    targets = with_targets(stored(weighted(sources, weights), "source-weights"), total_share, most)
    plan = with_shards(with_quotas(targets, block, most), shards, seed)

    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    packed = F.struct("target", "block", "shards", F.col("size").alias("source_size"))
    starts = starts.join(plan.select("source", packed.alias("_plan")), F.col("_source").eqNullSafe(F.col("source")))
    starts = starts.select(F.col("_source").alias("_name"), F.col("_bucket").alias("_part"), "_start", "_plan")
    laid = _laid(rows, id_col).join(starts, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_bucket") == F.col("_part")))
    share = F.when(F.col("_size") > 0, F.col("_taken") / F.col("_size")).otherwise(0)
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    added = {
        "source_size": F.col("_plan.source_size"),
        "target": F.col("_plan.target"),
        "taken": F.col("_taken"),
        "repeats": F.floor(share + draw).cast("int"),
    }
    kept = [c for c in sized.columns if c.lower() not in added]
    return laid.withColumn("_taken", _taken(shards)).select(*kept, *[value.alias(name) for name, value in added.items()])


def _laid(rows: DataFrame, id_col: str) -> DataFrame:
    """Adds ``_until``, the words up to each document's end in its source's bucket.

    Running totals are kept per source and bucket and shifted later by the words of
    the earlier buckets, so a large source is spread over many tasks.
    """
    line = Window.partitionBy("_source", "_bucket").orderBy("_draw", id_col)
    return rows.withColumn("_until", F.sum("_size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _taken(shards: int) -> Column:
    """Words of a document that lie in taken blocks, each counted as often as its block is taken."""
    last = F.col("_start") + F.col("_until")
    first, block = last - F.col("_size"), F.col("_plan.block")

    def words(i: Column) -> Column:
        shard = F.get("_plan.shards", F.pmod(i, F.lit(shards)).cast("int"))
        place = F.floor(i / shards) * shard["stride"] + shard["shift"]
        times = shard["whole"] + F.when(F.pmod(place, shard["blocks"]) < shard["rest"], 1).otherwise(0)
        return (F.least((i + 1) * block, last) - F.greatest(i * block, first)) * times

    blocks = F.sequence(F.floor(first / block), F.floor((last - 1) / block))
    total = F.aggregate(blocks, F.lit(0).cast("long"), lambda total, i: total + words(i).cast("long"))
    return F.when(F.col("_size") > 0, total).otherwise(0).cast("long")
