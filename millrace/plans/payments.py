"""Payment and sentence topic jobs: decoding, sale totals, and the streaming queries.

The topics are stored as Parquet tables of ``[partition, offset, ingest_ts,
value]`` messages. Streaming jobs read them with the file stream source
(each file is read once, tracked in the checkpoint) and run to completion
with an ``availableNow`` trigger; the result is read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.payments import encode_payment
from millrace.functions.time import on_day
from millrace.operators import ingest
from millrace.operators.ranking import rank_within_groups, top_k
from millrace.session import fresh_folder, stored, use_utc
from millrace.sources import counters, messages
from millrace.sources.lines import read_table
from millrace.streaming import payments as pay_stream
from millrace.streaming import settlement
from millrace.streaming import words as word_stream

# The sale day of the sale-day jobs.
SALE_DAY = "2015-11-11"


def payment_messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "payment_messages")


def topic(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The topic stored as ``<base>/<name>.parquet``, one file or a folder of files, as a stream.

    A file source takes a folder or a pattern, so the name is given as a pattern.
    """
    use_utc(spark)
    return messages.topic_stream(spark, f"{base}/{name}.parque[t]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_payments(spark: SparkSession, base: str) -> DataFrame:
    """Every payment message decoded into thirteen typed columns, or tagged 'bad_json'."""
    return ingest.ingest_payments(payment_messages(spark, base))


def decoded_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments that decoded."""
    return ingest.accepted(ingest.ingest_payments(payment_messages(spark, base)))


def sale_totals(payments: DataFrame, key: list) -> DataFrame:
    """Orders, list, promotion and paid sums per key; prices as given, replays counted."""
    return payments.groupBy(*key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_price").alias("list_total"),
        F.sum("promotion_price").alias("promo_total"),
        F.sum("pay_price").alias("paid_total"),
    )


def sales_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Orders and price totals per order day."""
    totals = sale_totals(decoded_payments(spark, base), [F.to_date("create_order_time").alias("day")])
    return totals.withColumn("users", F.col("orders"))


def sales_by_shop(spark: SparkSession, base: str) -> DataFrame:
    """Orders and price totals per shop on the sale day."""
    payments = decoded_payments(spark, base).where(on_day(F.col("create_order_time"), SALE_DAY))
    return sale_totals(payments, ["shop_id"])


def sales_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Orders and price totals per hour of order creation on the sale day."""
    payments = decoded_payments(spark, base).where(on_day(F.col("create_order_time"), SALE_DAY))
    totals = sale_totals(payments, [F.hour("create_order_time").alias("hour")])
    return totals.withColumn("users", F.col("orders"))


def shop_rank(spark: SparkSession, base: str) -> DataFrame:
    """Every shop ranked by what was paid on the sale day, equal totals by shop id."""
    order = [F.col("paid_total").desc(), F.col("shop_id").asc_nulls_last()]
    return rank_within_groups(sales_by_shop(spark, base), [], order).select("rank", "shop_id", "paid_total")


def run_shop_settlement(topic_rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Settles every order once: ``[shop_id, day, orders, items, paid_total]`` and what was left out.

    Of an order's messages the one that arrived first counts. The counts name
    all ``messages``, the ``undecodable`` ones, those ``without_order`` id
    and the dropped ``replays``.
    """
    read, kept = Observation("messages"), Observation("orders")
    unnamed = F.col("reject_reason").isNull() & (F.coalesce("order_id", F.lit("")) == "")
    checked = ingest.ingest_payments(topic_rows, carry=["ingest_ts"]).observe(
        read,
        F.count(F.lit(1)).alias("messages"),
        F.count("reject_reason").alias("undecodable"),
        F.count(F.when(unnamed, 1)).alias("without_order"),
    )
    arrival = F.struct("ingest_ts", "partition", "offset")
    values = F.struct("shop_id", F.to_date("create_order_time").alias("day"), "num", "pay_price")
    first = ingest.accepted(checked).where("order_id <> ''").groupBy("order_id").agg(F.min_by(values, arrival).alias("order"))
    totals = first.observe(kept, F.count(F.lit(1)).alias("orders")).groupBy("order.shop_id", "order.day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order.num").alias("items"), F.sum("order.pay_price").alias("paid_total")
    )
    settled = stored(totals, "settlement")
    counts = dict(read.get)
    counts["replays"] = counts["messages"] - counts["undecodable"] - counts["without_order"] - kept.get["orders"]
    return settled, counts


def shop_settlement_job(spark: SparkSession, base: str) -> DataFrame:
    """Orders, items and payments per shop and day, every order counted once."""
    settled, _ = run_shop_settlement(payment_messages(spark, base))
    return settled


def publish_payment_messages(spark: SparkSession, base: str) -> DataFrame:
    """Encodes every decoded payment as JSON and publishes it to a message folder."""
    payments = decoded_payments(spark, base)
    encoded = payments.select("partition", "offset", encode_payment({c: F.col(c) for c in payments.columns}).alias("value"))
    output = fresh_folder(spark, "published-payments")
    messages.publish_to_folder(encoded, output)
    return spark.read.parquet(output)


def consume_messages(spark: SparkSession, base: str) -> DataFrame:
    """Consumes the payment topic into a table; the file sink and checkpoint make it exactly once."""
    output, checkpoint = fresh_folder(spark, "consumed"), fresh_folder(spark, "consumed-checkpoint")
    stream = topic(spark, base, "payment_messages").select("partition", "offset", "ingest_ts", "value")
    _run(messages.to_folder(stream, output, checkpoint).trigger(availableNow=True).start())
    return spark.read.parquet(output)


def filter_payments_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams the payment messages of the sale day into a new topic folder and returns it."""
    output, checkpoint = fresh_folder(spark, "sale-day"), fresh_folder(spark, "sale-day-checkpoint")
    stream = pay_stream.on_sale_day(topic(spark, base, "payment_messages"), SALE_DAY)
    _run(messages.to_folder(stream, output, checkpoint).trigger(availableNow=True).start())
    return spark.read.parquet(output)


def sale_day_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams the running sale-day counters and returns the newest snapshot."""
    output, checkpoint = fresh_folder(spark, "sale-totals"), fresh_folder(spark, "sale-totals-checkpoint")
    _run(pay_stream.run_sale_day_totals(topic(spark, base, "payment_messages"), SALE_DAY, output, checkpoint))
    return counters.read_counters(spark, output).where(F.col("name").isin(*pay_stream.SALE_COUNTERS))


def split_words_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams the sentence topic into one row per lower-case word and returns the sink."""
    output, checkpoint = fresh_folder(spark, "words"), fresh_folder(spark, "words-checkpoint")
    stream = word_stream.split_words(topic(spark, base, "sentence_messages"))
    _run(messages.to_folder(stream, output, checkpoint).trigger(availableNow=True).start())
    return spark.read.parquet(output)


def running_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams running word counts over the sentence topic and returns the latest counts."""
    output, checkpoint = fresh_folder(spark, "word-counts"), fresh_folder(spark, "word-counts-checkpoint")
    _run(word_stream.run_running_word_count(topic(spark, base, "sentence_messages"), output, checkpoint))
    return counters.read_latest_rows(spark, output, ["word"])


def trending_words_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams hourly word counts over the sentence topic and returns each hour's ten most used words."""
    output, checkpoint = fresh_folder(spark, "hourly-words"), fresh_folder(spark, "hourly-words-checkpoint")
    _run(word_stream.run_hourly_word_count(topic(spark, base, "sentence_messages"), output, checkpoint))
    counts = counters.read_latest_rows(spark, output, ["hour", "word"])
    return top_k(counts, ["hour"], [F.col("n").desc(), F.col("word").asc()], 10).select("hour", "rank", "word", "n")


def settle_once_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams the payments and returns the sale day's totals per shop, every order counted once.

    Messages without an order id are set aside in a folder of their own.
    """
    output, checkpoint = fresh_folder(spark, "settled-once"), fresh_folder(spark, "settled-once-checkpoint")
    aside = settlement.without_order(topic(spark, base, "payment_messages"))
    _run(messages.to_folder(aside, f"{output}/without-order", f"{checkpoint}/without-order").trigger(availableNow=True).start())
    _run(settlement.run_settlement(topic(spark, base, "payment_messages"), SALE_DAY, output, f"{checkpoint}/totals"))
    return settlement.read_totals(spark, output)


# Expected results as DuckDB SQL over views named like the input tables.

_US_DATE = "[A-Za-z]{3} [0-9]{1,2}, [0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]"


def _json_string(field: str) -> tuple[str, str]:
    t = f"json_type(j, '$.{field}')"
    return (f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END",
            f"({t} IS NULL OR {t} = 'NULL' OR {t} = 'VARCHAR')")


def _json_time(field: str) -> tuple[str, str]:
    t = f"json_type(j, '$.{field}')"
    s = f"json_extract_string(j, '$.{field}')"
    v = (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_US_DATE}') "
         f"THEN try_strptime({s}, '%b %d, %Y %I:%M:%S %p') END")
    return v, f"({t} IS NULL OR {t} = 'NULL' OR {v} IS NOT NULL)"


def _json_number(field: str, sql_type: str) -> tuple[str, str]:
    t = f"json_type(j, '$.{field}')"
    s = f"json_extract_string(j, '$.{field}')"
    v = (f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 0 "
         f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN try_cast({s} AS {sql_type}) "
         f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS {sql_type}) END")
    return v, f"({v} IS NOT NULL)"


_FIELDS = [
    ("order_id", _json_string("orderId")),
    ("create_order_time", _json_time("createOrderTime")),
    ("payment_id", _json_string("paymentId")),
    ("payment_time", _json_time("paymentTime")),
    ("product_id", _json_string("productId")),
    ("product_name", _json_string("productName")),
    ("product_price", _json_number("productPrice", "BIGINT")),
    ("promotion_price", _json_number("promotionPrice", "BIGINT")),
    ("shop_id", _json_string("shopId")),
    ("shop_name", _json_string("shopName")),
    ("shop_mobile", _json_string("shopMobile")),
    ("pay_price", _json_number("payPrice", "BIGINT")),
    ("num", _json_number("num", "INTEGER")),
]

_GOOD = " AND ".join(["j IS NOT NULL"] + [ok for _, (_, ok) in _FIELDS])

INGEST_PAYMENTS_SQL = f"""
WITH v AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM payment_messages
), m AS (SELECT partition, "offset", j, coalesce({_GOOD}, false) AS good FROM v)
SELECT partition, "offset",
       {", ".join(f"CASE WHEN good THEN {v} END AS {name}" for name, (v, _) in _FIELDS)},
       CASE WHEN good THEN NULL ELSE 'bad_json' END AS reject_reason
FROM m
"""

_DECODED = f"(SELECT * FROM ({INGEST_PAYMENTS_SQL}) WHERE reject_reason IS NULL)"

SALES_BY_DAY_SQL = f"""
SELECT CAST(create_order_time AS DATE) AS day, count(*) AS orders,
       CAST(sum(product_price) AS BIGINT) AS list_total, CAST(sum(promotion_price) AS BIGINT) AS promo_total,
       CAST(sum(pay_price) AS BIGINT) AS paid_total, count(*) AS users
FROM {_DECODED} GROUP BY 1
"""

_SALE_DAY_ROWS = (f"(SELECT * FROM {_DECODED} WHERE create_order_time >= TIMESTAMP '{SALE_DAY} 00:00:00' "
                  f"AND create_order_time < TIMESTAMP '{SALE_DAY} 00:00:00' + INTERVAL 1 DAY)")

SALES_BY_SHOP_SQL = f"""
SELECT shop_id, count(*) AS orders, CAST(sum(product_price) AS BIGINT) AS list_total,
       CAST(sum(promotion_price) AS BIGINT) AS promo_total, CAST(sum(pay_price) AS BIGINT) AS paid_total
FROM {_SALE_DAY_ROWS} GROUP BY 1
"""

SALE_DAY_TOTALS_STREAM_SQL = f"""
WITH t AS (
  SELECT count(*) AS n, CAST(coalesce(sum(product_price), 0) AS BIGINT) AS lp,
         CAST(coalesce(sum(promotion_price), 0) AS BIGINT) AS pp, CAST(coalesce(sum(pay_price), 0) AS BIGINT) AS rp
  FROM {_SALE_DAY_ROWS}
)
SELECT 'orderTotalNum' AS name, n AS value FROM t
UNION ALL SELECT 'orderTotalPrice', lp FROM t
UNION ALL SELECT 'orderPromotionPrice', pp FROM t
UNION ALL SELECT 'orderTotalRealPay', rp FROM t
UNION ALL SELECT 'userNum', n FROM t
"""

FILTER_PAYMENTS_STREAM_SQL = f"""
SELECT m.partition, m."offset", m.value
FROM payment_messages m JOIN {_SALE_DAY_ROWS} d ON d.partition = m.partition AND d."offset" = m."offset"
"""

CONSUME_MESSAGES_SQL = 'SELECT partition, "offset", ingest_ts, value FROM payment_messages'

SPLIT_WORDS_STREAM_SQL = """
SELECT partition, "offset",
       lower(replace(regexp_replace(w, '([\\p{Lu}\\p{Ll}\\p{Lt}])Σ([^\\p{Lu}\\p{Ll}\\p{Lt}]|$)', '\\1ς\\2', 'g'),
                     'İ', 'i' || chr(775))) AS word
FROM (SELECT partition, "offset", unnest(string_split(value, ' ')) AS w FROM sentence_messages)
WHERE w <> ''
"""

RUNNING_WORD_COUNT_STREAM_SQL = f"SELECT word, count(*) AS n FROM ({SPLIT_WORDS_STREAM_SQL}) GROUP BY word"

TRENDING_WORDS_STREAM_SQL = f"""
WITH counts AS (
  SELECT date_trunc('hour', ingest_ts) AS hour, word, count(*) AS n
  FROM ({SPLIT_WORDS_STREAM_SQL}) JOIN sentence_messages USING (partition, "offset")
  GROUP BY 1, 2
), ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, word) AS rank FROM counts)
SELECT hour, rank, word, n FROM ranked WHERE rank <= 10
"""

SALES_BY_HOUR_SQL = f"""
SELECT hour(create_order_time) AS hour, count(*) AS orders, sum(product_price) AS list_total,
       sum(promotion_price) AS promo_total, sum(pay_price) AS paid_total, count(*) AS users
FROM {_SALE_DAY_ROWS} GROUP BY 1
"""

SHOP_RANK_SQL = f"""
SELECT row_number() OVER (ORDER BY paid_total DESC, shop_id NULLS LAST) AS rank, shop_id, paid_total
FROM ({SALES_BY_SHOP_SQL})
"""

SHOP_SETTLEMENT_JOB_SQL = f"""
WITH arrivals AS (
  SELECT p.*, row_number() OVER (PARTITION BY order_id ORDER BY m.ingest_ts, p.partition, p."offset") AS place
  FROM ({INGEST_PAYMENTS_SQL}) p JOIN payment_messages m ON m.partition = p.partition AND m."offset" = p."offset"
  WHERE reject_reason IS NULL AND order_id <> ''
)
SELECT shop_id, CAST(create_order_time AS DATE) AS day, count(*) AS orders, sum(num) AS items, sum(pay_price) AS paid_total
FROM arrivals WHERE place = 1 GROUP BY 1, 2
"""
