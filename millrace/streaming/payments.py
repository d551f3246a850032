"""Payment streams: sale-day filtering and running sale-day counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.payments import decode_payments
from millrace.functions.time import on_day
from millrace.sources.counters import write_counters

# Counter names and what they total over the sale day's decoded payments.
SALE_COUNTERS = ["orderTotalNum", "orderTotalPrice", "orderPromotionPrice", "orderTotalRealPay", "userNum"]
REJECT_COUNTER = "rejectedMessages"


def on_sale_day(messages: DataFrame, day: str) -> DataFrame:
    """``[partition, offset, value]`` of messages that decode and whose order was created on ``day``.

    The order's own creation time decides, however late the message arrives.
    """
    decoded = decode_payments(messages.select("partition", "offset", "value"))
    keep = F.col("_reject").isNull() & F.coalesce(on_day(F.col("_payment.create_order_time"), day), F.lit(False))
    return decoded.where(keep).select("partition", "offset", "value")


def sale_day_totals(messages: DataFrame, day: str) -> DataFrame:
    """One row of running counters for ``day`` plus the number of undecodable messages.

    Prices are summed as given (not multiplied by quantity) and orders are
    not deduplicated, so replays count again; the user counter equals the
    order counter. A global aggregation: its state is one row.
    """
    decoded = decode_payments(messages.select("value"))
    kept = F.col("_reject").isNull() & F.coalesce(on_day(F.col("_payment.create_order_time"), day), F.lit(False))
    flagged = decoded.select(kept.alias("_kept"), F.col("_payment"), F.col("_reject"))

    def total(field: str):
        return F.coalesce(F.sum(F.when(F.col("_kept"), F.col(f"_payment.{field}"))), F.lit(0)).cast("bigint")

    orders = F.count(F.when(F.col("_kept"), 1)).cast("bigint")
    reason = F.col("_reject")
    return flagged.agg(
        orders.alias("orderTotalNum"),
        total("product_price").alias("orderTotalPrice"),
        total("promotion_price").alias("orderPromotionPrice"),
        total("pay_price").alias("orderTotalRealPay"),
        orders.alias("userNum"),
        F.count(F.when(reason.isNotNull(), 1)).cast("bigint").alias(REJECT_COUNTER),
    )


def run_sale_day_totals(
    messages: DataFrame, day: str, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Starts the counters in complete mode, writing all counters as a snapshot after each batch."""
    writer = write_counters(sale_day_totals(messages, day), output, checkpoint, [*SALE_COUNTERS, REJECT_COUNTER])
    return writer.trigger(**(trigger or {"availableNow": True})).start()
