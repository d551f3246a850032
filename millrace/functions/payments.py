"""Decoding and encoding of JSON payment messages.

Messages are parsed into Spark's VARIANT type, which keeps the JSON type of
every field, so a field of the wrong type can be told from a missing one
without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import SIGNED_DIGITS
from millrace.functions.time import US_FORMAT, us_timestamp

# The payment's JSON fields in message order, with their Spark types.
PAYMENT_FIELDS = [
    ("orderId", "string"),
    ("createOrderTime", "timestamp"),
    ("paymentId", "string"),
    ("paymentTime", "timestamp"),
    ("productId", "string"),
    ("productName", "string"),
    ("productPrice", "bigint"),
    ("promotionPrice", "bigint"),
    ("shopId", "string"),
    ("shopName", "string"),
    ("shopMobile", "string"),
    ("payPrice", "bigint"),
    ("num", "int"),
]


def snake_case(name: str) -> str:
    return "".join("_" + c.lower() if c.isupper() else c for c in name)


def decode_payments(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_payment`` (struct with snake-case fields) and ``_reject`` to ``messages``.

    The message must be one JSON object. Strings and dates may be absent or
    null (giving null); numbers may be absent or null (giving 0), a JSON
    integer, or a string holding one. Dates read 'MMM d, yyyy h:mm:ss a'.
    Anything else makes the whole message 'bad_json' (``_reject``), with
    ``_payment`` null.

    The parsed document, and later the decoded result, each come out of a
    one-element ``explode``. Filters cannot be pushed below a generator, so
    the optimizer never copies the parse or the field checks into a filter:
    every message is parsed and checked once, in code-generated projections.
    """
    names = [name for name, _ in PAYMENT_FIELDS]
    # The parser ignores text after a document. As an element of an array that
    # must end in the message's own hash, a message with such text is rejected.
    mark = F.xxhash64(value).cast("string")
    framed = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(',"'), mark, F.lit('"]')))
    parsed = messages.select("*", F.explode(F.array(framed)).alias("_framed"))
    whole = F.try_variant_get("_framed", "$[1]", "string") == mark
    parsed = parsed.withColumn("_doc", F.when(whole, F.variant_get("_framed", "$[0]", "variant"))).drop("_framed")
    extracted = parsed.select(
        "*",
        F.coalesce(F.schema_of_variant(F.col("_doc")).startswith("OBJECT"), F.lit(False)).alias("_ok_object"),
        *[F.variant_get(F.col("_doc"), f"$.{name}", "variant").alias(f"_v_{name}") for name in names],
    ).drop("_doc")
    typed = extracted.select("*", *[F.schema_of_variant(F.col(f"_v_{name}")).alias(f"_t_{name}") for name in names])
    checks, values = [], []
    for name, kind in PAYMENT_FIELDS:
        value_, ok = _field(F.col(f"_v_{name}"), F.col(f"_t_{name}"), kind)
        values.append(value_.alias(f"_x_{name}"))
        checks.append(F.coalesce(ok, F.lit(False)).alias(f"_ok_{name}"))
    checked = typed.select("*", *values, *checks)
    good = F.col("_ok_object")
    for name in names:
        good = good & F.col(f"_ok_{name}")
    payment = F.when(good, F.struct(*[F.col(f"_x_{name}").alias(snake_case(name)) for name in names]))
    outcome = F.struct(payment.alias("payment"), F.when(~good, F.lit("bad_json")).alias("reject"))
    kept = list(messages.columns)
    decided = checked.select(*kept, F.explode(F.array(outcome)).alias("_decoded"))
    return decided.select(*kept, F.col("_decoded.payment").alias("_payment"), F.col("_decoded.reject").alias("_reject"))


def _field(v: Column, json_type: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for one extracted field: ok is false when it is present with a wrong type."""
    absent = json_type.isNull() | (json_type == F.lit("VOID"))
    text = F.variant_get(v, "$", "string")
    if kind == "string":
        value = F.when(json_type == "STRING", text)
        ok = absent | (json_type == "STRING")
    elif kind == "timestamp":
        value = F.when(json_type == "STRING", us_timestamp(text))
        ok = absent | value.isNotNull()
    else:
        from_number = F.try_variant_get(v, "$", kind)
        from_text = F.when(text.rlike(SIGNED_DIGITS), text.try_cast(kind))
        parsed = F.when(json_type == "BIGINT", from_number).when(json_type == "STRING", from_text)
        value = F.when(absent, F.lit(0).cast(kind)).otherwise(parsed)
        ok = value.isNotNull()
    return value, ok


# JSON escapes that a strict HTML-safe writer uses but Spark's writer does not:
# the five HTML-sensitive characters, and lower-case hex for control characters.
_HTML_ESCAPES = [("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"), ("=", "\\u003d"), ("'", "\\u0027")]
_UPPER_HEX_CONTROLS = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def encode_payment(payment_columns: dict[str, Column]) -> Column:
    """One JSON object per payment, fields in message order, no spaces.

    Null strings and dates are left out; numbers are always written. Dates
    use 'MMM d, yyyy h:mm:ss a' in English. The HTML-sensitive characters are
    swapped by plain string replacement; only the rare text holding a
    control-character escape goes through the regular expressions.
    """
    struct = F.struct(*[payment_columns[snake_case(name)].alias(name) for name, _ in PAYMENT_FIELDS])
    text = F.to_json(
        struct,
        {"timestampFormat": US_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    for char, escape in _HTML_ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escape))
    lowered = text
    for code in _UPPER_HEX_CONTROLS:
        # Only an escape that is not itself an escaped backslash followed by text.
        lowered = F.regexp_replace(
            lowered, F.lit(r"(?<!\\)((?:\\\\)*)\\u" + code), F.lit("$1\\\\u" + code.lower())
        )
    return F.when(text.contains("\\u00"), lowered).otherwise(text)
