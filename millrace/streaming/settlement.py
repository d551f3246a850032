"""Live shop totals of a sale day that count every order once, although messages are replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.time import on_day
from millrace.operators import ingest

REPLAY_MICROS = 7 * 86_400 * 1_000_000
LATE_MICROS = 3_600 * 1_000_000
KNOWN = "order_id string, last long"
TOTALS = {"orders": None, "list_total": "product_price", "promo_total": "promotion_price", "paid_total": "pay_price"}
SNAPSHOT = "shop_id string, orders bigint, list_total bigint, promo_total bigint, paid_total bigint, batch_id int"


def checked_payments(messages: DataFrame) -> DataFrame:
    """Decoded messages with their arrival; undecodable and unnamed ones are counted as ``payments``."""
    unnamed = F.col("reject_reason").isNull() & (F.coalesce("order_id", F.lit("")) == "")
    return ingest.ingest_payments(messages, carry=["ingest_ts", "value"]).observe(
        "payments", F.count("reject_reason").alias("undecodable"), F.count(F.when(unnamed, 1)).alias("without_order")
    )


def without_order(messages: DataFrame) -> DataFrame:
    """Decoded messages without an order id, as they came, to be set aside."""
    decoded = ingest.accepted(ingest.ingest_payments(messages, carry=["ingest_ts", "value"]))
    return decoded.where(F.coalesce("order_id", F.lit("")) == "").select("partition", "offset", "ingest_ts", "value")


def named_orders(messages: DataFrame, day: str) -> DataFrame:
    """Decoded messages with an order id: their arrival, shop and prices, and whether they are of ``day``."""
    prices = [column for column in TOTALS.values() if column]
    shown = F.coalesce(on_day(F.col("create_order_time"), day), F.lit(False)).alias("on_day")
    named = ingest.accepted(checked_payments(messages)).where("order_id <> ''")
    return named.select("order_id", F.unix_micros("ingest_ts").alias("at"), "partition", "offset", "shop_id", *prices, shown)


def judged_orders(orders: DataFrame, known: DataFrame, replay_micros: int = REPLAY_MICROS) -> DataFrame:
    """``[order_id, last, counted, replays]``: each order's counted messages and number of dropped replays.

    Messages are judged in order of arrival, then partition and offset. One is a
    replay if its order was counted at most ``replay_micros`` before. ``last`` says when
    the order was last counted; ``known`` holds ``[order_id, last]`` from before.
    """
    message = F.struct("at", "partition", "offset", *[c for c in orders.columns if c not in ("order_id", "at", "partition", "offset")])
    found = orders.groupBy("order_id").agg(F.array_sort(F.collect_list(message)).alias("found"))
    kind = found.schema["found"].dataType
    start = F.struct(F.col("last"), F.array().cast(kind).alias("counted"))

    def judge(state: Column, one: Column) -> Column:
        fresh = state["last"].isNull() | (one["at"] - state["last"] > replay_micros)
        return F.when(fresh, F.struct(one["at"].alias("last"), F.concat(state["counted"], F.array(one)).alias("counted"))).otherwise(state)

    judged = found.join(known, "order_id", "full").withColumn("state", F.aggregate(F.coalesce("found", F.array().cast(kind)), start, judge))
    return judged.select("order_id", "state.last", "state.counted", (F.size(F.coalesce("found", F.array().cast(kind))) - F.size("state.counted")).alias("replays"))


def totals_writer(path: str, replay_micros: int = REPLAY_MICROS):
    """A ``foreachBatch`` function adding a batch to the totals before it and writing all of them under its id.

    A repeated batch starts from the same earlier totals and orders, so nothing counts
    twice. The orders that a later replay can still meet are kept under ``orders``, others
    are forgotten: messages must come in order of arrival, give or take an hour. The
    number of dropped replays is written under ``replays``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        known = spark.createDataFrame([], KNOWN)
        if batch_id:
            known = spark.read.schema(KNOWN).parquet(f"{path}/orders/batch_id={batch_id - 1}")
        judged = judged_orders(batch, known, replay_micros).persist()
        newest = batch.agg(F.max("at")).first()[0]
        kept = judged.where(F.col("last") >= newest - LATE_MICROS - replay_micros) if newest is not None else judged
        kept.select("order_id", "last").write.mode("overwrite").parquet(f"{path}/orders/batch_id={batch_id}")
        sums = [F.sum(column).alias(name) if column else F.count(F.lit(1)).alias(name) for name, column in TOTALS.items()]
        new = judged.select(F.inline("counted")).where("on_day").groupBy("shop_id").agg(*sums)
        if batch_id:
            new = new.unionByName(read_totals(spark, path, batch_id - 1))
        totals = new.groupBy("shop_id").agg(*[F.sum(name).alias(name) for name in TOTALS])
        totals.write.mode("overwrite").parquet(f"{path}/totals/batch_id={batch_id}")
        judged.agg(F.coalesce(F.sum("replays"), F.lit(0)).alias("replays")).write.mode("overwrite").parquet(f"{path}/replays/batch_id={batch_id}")
        judged.unpersist()
        batch.unpersist()

    return write


def read_totals(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """``[shop_id, orders, list_total, promo_total, paid_total]`` of the newest snapshot, or the newest up to a batch."""
    snapshots = spark.read.schema(SNAPSHOT).parquet(f"{path}/totals")
    if upto is not None:
        snapshots = snapshots.where(F.col("batch_id") <= upto)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def run_settlement(messages: DataFrame, day: str, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the totals of ``day``; :func:`read_totals` on ``output`` gives the newest."""
    writer = named_orders(messages, day).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(totals_writer(output)).trigger(**(trigger or {"availableNow": True})).start()
