"""Ingest jobs: raw lines or messages in, typed rows out.

Every ingest keeps one output row per input row. Accepted rows carry typed
columns and a null ``reject_reason``; rejected rows carry nulls and the
reason ('missing_field', 'bad_time', 'bad_number' or 'bad_json'). Nothing is
dropped here, so accepted plus rejected rows always equal the input, and
rejects can be counted or quarantined downstream. ``carry`` names input
columns (such as the raw ``value``) to pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import strict_int, strict_long
from millrace.functions.payments import PAYMENT_FIELDS, decode_payments, snake_case
from millrace.functions.time import padded_timestamp

# Characters removed when trimming a line: U+0000 to U+0020.
_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def trim_controls(text: Column) -> Column:
    """``text`` without leading and trailing characters U+0000-U+0020.

    Spark's native trim with an explicit character set only looks at the
    ends of the string, unlike a regular expression that scans all of it.
    """
    return F.btrim(text, F.lit(_TRIM_CHARS))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def _emit(lines: DataFrame, carry: Sequence[str], reason: Column, **columns: Column) -> DataFrame:
    """``file_name``, ``line_no``, the carried columns, the typed columns (null on
    rejected rows) and ``reject_reason``.

    The values are computed in one projection (where shared parts such as
    the split line are evaluated once) and then passed through a one-element
    generator. The optimizer cannot push a later filter (on ``ts``, or on
    the reason) below a generator, so a line is parsed once instead of once
    more inside every pushed-down filter.
    """
    names = [*columns, "reject_reason"]
    computed = lines.select(
        "file_name",
        "line_no",
        *carry,
        *[F.when(reason.isNull(), c).alias(f"_p_{name}") for name, c in columns.items()],
        reason.alias("_p_reject_reason"),
    )
    packed = F.struct(*[F.col(f"_p_{name}").alias(name) for name in names])
    return computed.select("file_name", "line_no", *carry, F.inline(F.array(packed)))


def ingest_posts(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id <TAB> text`` lines to ``[file_name, line_no, doc_id, text, reject_reason]``.

    The line is trimmed and split at tabs; the trimmed first and second
    fields are the id and text, further fields are ignored. Both must be
    non-empty, else 'missing_field'.
    """
    fields = F.split(trim_controls(F.col("value")), "\t", -1)
    doc_id = trim_controls(F.get(fields, 0))
    text = trim_controls(F.get(fields, 1))
    reason = F.when(~(_nonempty(doc_id) & _nonempty(text)), F.lit("missing_field"))
    return _emit(lines, carry, reason, doc_id=doc_id, text=text)


def ingest_readings(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``time <TAB> <int>°C`` lines to ``[file_name, line_no, ts, year, temperature, reject_reason]``.

    Checks in order: two tab fields ('missing_field'), a padded
    ``yyyy-MM-dd HH:mm:ss`` real time ('bad_time'), and a 32-bit signed
    integer before the first '°C' ('bad_number').
    """
    fields = F.split(F.col("value"), "\t", -1)
    raw_ts, raw_temp = F.get(fields, 0), F.get(fields, 1)
    ts = padded_timestamp(raw_ts)
    temperature = F.when(F.instr(raw_temp, "°C") > 0, strict_int(F.substring_index(raw_temp, "°C", 1)))
    reason = (
        F.when(F.size(fields) < 2, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(temperature.isNull(), F.lit("bad_number"))
    )
    return _emit(lines, carry, reason, ts=ts, year=F.year(ts), temperature=temperature)


# Field positions of a traffic session line.
TRAFFIC_PHONE = 1
TRAFFIC_COUNTERS = {"up_packets": 6, "down_packets": 7, "up_bytes": 8, "down_bytes": 9}


def ingest_traffic(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Tab-separated session lines to phone and four 64-bit counters.

    At least 10 fields and a non-empty phone are required ('missing_field');
    fields 6-9 must be signed 64-bit integers ('bad_number'). The phone is
    kept exactly as written.
    """
    fields = F.split(F.col("value"), "\t", -1)
    phone = F.get(fields, TRAFFIC_PHONE)
    counters = {name: strict_long(F.get(fields, pos)) for name, pos in TRAFFIC_COUNTERS.items()}
    any_bad = None
    for c in counters.values():
        any_bad = c.isNull() if any_bad is None else (any_bad | c.isNull())
    reason = (
        F.when((F.size(fields) < 10) | ~_nonempty(phone), F.lit("missing_field"))
        .when(any_bad, F.lit("bad_number"))
    )
    return _emit(lines, carry, reason, phone=phone, **counters)


# Sighting feeds by file-name prefix: positions of (imsi, location, time).
SIGHTING_LAYOUTS = {"pos": (0, 3, 4), "net": (0, 2, 3)}


def ingest_sightings(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Two cell-sighting feeds, told apart by file name, to ``[imsi, location, ts]``.

    Files named ``pos*`` and ``net*`` have different field positions. A line
    from a file with any other name fails the whole job: the layout column
    every output depends on raises an error for it.
    """
    fields = F.split(F.col("value"), "\t", -1)
    name = F.col("file_name")
    layout = F.when(name.startswith("pos"), F.lit("pos")).when(name.startswith("net"), F.lit("net"))
    layout = F.coalesce(layout, F.raise_error(F.concat(F.lit("unknown sighting feed file: "), name)).cast("string"))

    def pick(i: int) -> Column:
        pos, net = SIGHTING_LAYOUTS["pos"][i], SIGHTING_LAYOUTS["net"][i]
        return F.when(layout == "pos", F.get(fields, pos)).when(layout == "net", F.get(fields, net))

    imsi, location, raw_ts = pick(0), pick(1), pick(2)
    ts = padded_timestamp(raw_ts)
    reason = (
        F.when(~(_nonempty(imsi) & _nonempty(location) & _nonempty(raw_ts)), F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    return _emit(lines, carry, reason, imsi=imsi, location=location, ts=ts)


def ingest_edges(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``name <SPACE> name`` lines to ``[src, dst]``.

    The line is split at every single space, keeping empty fields; fields 0
    and 1 are the names, unchanged. A missing or empty name is
    'missing_field'. Self-loops, reversed and repeated edges are accepted.
    """
    fields = F.split(F.col("value"), " ", -1)
    src, dst = F.get(fields, 0), F.get(fields, 1)
    reason = F.when(~(_nonempty(src) & _nonempty(dst)), F.lit("missing_field"))
    return _emit(lines, carry, reason, src=src, dst=dst)


PAYMENT_COLUMNS = [snake_case(name) for name, _ in PAYMENT_FIELDS]


def ingest_payments(messages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """JSON payment messages to thirteen typed columns plus ``reject_reason``.

    Works on a batch or a streaming DataFrame with ``partition``, ``offset``
    and ``value`` columns.
    """
    decoded = decode_payments(messages.select("partition", "offset", "value", *[c for c in carry if c != "value"]))
    return decoded.select(
        "partition",
        "offset",
        *carry,
        *[F.col(f"_payment.{c}").alias(c) for c in PAYMENT_COLUMNS],
        F.col("_reject").alias("reject_reason"),
    )


def accepted(ingested: DataFrame) -> DataFrame:
    """Rows of an ingest that were accepted, without the reason column."""
    return ingested.where(F.col("reject_reason").isNull()).drop("reject_reason")
