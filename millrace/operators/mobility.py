"""Where subscribers were and for how long: day filters, time slots, dwell time.

Sightings are bucketed into (day, slot); gaps are measured inside one
subscriber's (day, slot) group. One subscriber may hold a large share of all
sightings: deduplication is an aggregation on (imsi, second) that collapses
copies before the shuffle, which bounds every such group by the seconds of its
slot, and dwell sums are partial-then-final aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import on_day

# Upper bounds, in hours, of the default time slots 00-09, 09-17 and 17-24.
DEFAULT_BOUNDS = (9, 17, 24)
# A gap longer than this means the phone was off; it is dropped, not capped.
MAX_GAP_SECONDS = 3600


def slot_labels(bounds: Sequence[int]) -> list[tuple[int, int, str]]:
    """(lower, upper, label) per slot, e.g. (0, 9, '00-09')."""
    out, lower = [], 0
    for upper in bounds:
        out.append((lower, upper, f"{lower:02d}-{upper:02d}"))
        lower = upper
    return out


def keep_day(df: DataFrame, day: str, ts: str = "ts") -> DataFrame:
    """Rows whose own ``ts`` falls on calendar day ``day`` (yyyy-MM-dd)."""
    return df.where(on_day(F.col(ts), day))


def time_slot(df: DataFrame, bounds: Sequence[int] = DEFAULT_BOUNDS, ts: str = "ts") -> DataFrame:
    """Adds ``day``, ``slot`` and ``slot_end``.

    A slot holds the hours [lower, upper) of the calendar day; ``slot_end``
    is the day plus ``upper`` hours, so a slot ending at 24 ends at the next
    midnight. Hours at or past the last bound get a null slot.
    """
    hour = F.hour(F.col(ts))
    slot: Column | None = None
    end_hours: Column | None = None
    for lower, upper, label in slot_labels(bounds):
        inside = (hour >= lower) & (hour < upper)
        slot = F.when(inside, F.lit(label)) if slot is None else slot.when(inside, F.lit(label))
        end_hours = F.when(inside, F.lit(upper)) if end_hours is None else end_hours.when(inside, F.lit(upper))
    day_begin = F.date_trunc("DAY", F.col(ts))
    return df.select(
        "*",
        F.to_date(F.col(ts)).alias("day"),
        slot.alias("slot"),
        F.timestamp_add("HOUR", end_hours, day_begin).alias("slot_end"),
    )


def dedupe_sightings(df: DataFrame) -> DataFrame:
    """``[imsi, ts, location]``: one row per subscriber and whole second, greatest location."""
    second = F.date_trunc("SECOND", F.col("ts"))
    return df.groupBy("imsi", second.alias("ts")).agg(F.max("location").alias("location"))


def stay_intervals(df: DataFrame, bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """``[imsi, ts, location, day, slot, gap_seconds]`` per deduplicated sighting.

    Sightings are deduplicated per (imsi, second) keeping the greatest
    location, then each gap runs to the next sighting in the same
    (imsi, day, slot), and the last one to the slot end. Such a group has at
    most one row per second of its slot, 86,400 for the longest slot.
    """
    following = F.coalesce(F.lead("ts").over(Window.partitionBy("imsi", "day", "slot").orderBy("ts")), F.col("slot_end"))
    gap = F.unix_seconds(following) - F.unix_seconds(F.col("ts"))
    return time_slot(dedupe_sightings(df), bounds).select("imsi", "ts", "location", "day", "slot", gap.alias("gap_seconds"))


def dwell_time(intervals: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """``[imsi, day, slot, location, minutes]`` from :func:`stay_intervals`.

    Gaps up to ``max_gap_seconds`` (inclusive) are credited to the earlier
    sighting's location; longer gaps are dropped whole. Whole seconds are
    summed and divided by 60 once.
    """
    kept = intervals.where(F.col("gap_seconds") <= max_gap_seconds)
    return kept.groupBy("imsi", "day", "slot", "location").agg(
        (F.sum("gap_seconds") / F.lit(60.0)).alias("minutes")
    )


def commuter_flows(intervals: DataFrame, home_slot: str, work_slot: str, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """``[home, work, subscribers]``: subscribers per pair of main cells, from :func:`stay_intervals`.

    The main cell of a slot has the most dwell seconds over all days, the
    smallest location winning ties; it is null without dwell in the slot.
    """
    stays = intervals.where((F.col("gap_seconds") <= max_gap_seconds) & F.col("slot").isin(home_slot, work_slot))
    totals = stays.groupBy("imsi", "slot", "location").agg(F.sum("gap_seconds").alias("seconds"))

    def main_cell(slot: str) -> Column:
        return F.min(F.when(F.col("slot") == slot, F.struct(-F.col("seconds"), F.col("location"))))["location"]

    cells = totals.groupBy("imsi").agg(main_cell(home_slot).alias("home"), main_cell(work_slot).alias("work"))
    return cells.groupBy("home", "work").agg(F.count(F.lit(1)).alias("subscribers"))


def period_totals(dwell: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``[imsi, slot, location, minutes, days]`` summed over days in [first_day, last_day]."""
    inside = dwell.where((F.col("day") >= F.to_date(F.lit(first_day))) & (F.col("day") <= F.to_date(F.lit(last_day))))
    return inside.groupBy("imsi", "slot", "location").agg(
        F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("days")
    )


def day_rejects(ingested: DataFrame, day: str) -> DataFrame:
    """``[reject_reason, n]``: ingest rejects plus accepted rows off ``day`` ('out_of_period')."""
    reason = F.coalesce(
        F.col("reject_reason"), F.when(~on_day(F.col("ts"), day), F.lit("out_of_period"))
    )
    return (
        ingested.select(reason.alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def visits(intervals: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """``[imsi, location, start, end]`` in epoch seconds: unbroken stays within a slot, from :func:`stay_intervals`."""
    start = F.unix_seconds("ts")
    stays = intervals.where(F.col("gap_seconds").between(1, max_gap_seconds))
    stays = stays.select("imsi", "location", "day", "slot", start.alias("start"), (start + F.col("gap_seconds")).alias("end"))
    order = Window.partitionBy("imsi", "day", "slot").orderBy("start")
    goes_on = (F.lag("end").over(order) == F.col("start")) & (F.lag("location").over(order) == F.col("location"))
    numbered = stays.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_visit", F.sum("_new").over(order))
    grouped = numbered.groupBy("imsi", "day", "slot", "_visit", "location")
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("day", "slot", "_visit")


def shared_stays(visited: DataFrame, busy: int = 200) -> DataFrame:
    """``[imsi_a, imsi_b, location, minutes]``: how long two subscribers were at one cell together, from :func:`visits`.

    Visits are cut at full hours, and a cell's hour with more than ``busy`` visits is
    cut into narrower slices, a minute at least. Only visits of one slice are
    compared, and the seconds shared in all slices add up.
    """
    hours = F.explode(F.sequence(F.floor(F.col("start") / 3600), F.floor((F.col("end") - 1) / 3600))).alias("hour")
    hourly = visited.select("*", hours)
    loads = hourly.groupBy("location", "hour").agg(F.count(F.lit(1)).alias("_n"))
    width = F.floor(F.lit(3600) / F.least(F.lit(60), F.ceil(F.col("_n") / busy)))
    cut = hourly.join(loads.select("location", "hour", width.alias("_width")), ["location", "hour"])
    from_, until = F.greatest("start", F.col("hour") * 3600), F.least("end", (F.col("hour") + 1) * 3600)
    slices = F.explode(F.sequence(F.floor(from_ / F.col("_width")), F.floor((until - 1) / F.col("_width")))).alias("slice")
    dealt = cut.select("imsi", "location", "hour", "_width", from_.alias("start"), until.alias("end"), slices)
    dealt = dealt.select(
        "imsi",
        "location",
        "hour",
        "slice",
        F.greatest("start", F.col("slice") * F.col("_width")).alias("start"),
        F.least("end", (F.col("slice") + 1) * F.col("_width")).alias("end"),
    )
    other = dealt.select(F.col("imsi").alias("imsi_b"), "location", "hour", "slice", F.col("start").alias("_start"), F.col("end").alias("_end"))
    shared = F.least("end", "_end") - F.greatest("start", "_start")
    met = dealt.withColumnRenamed("imsi", "imsi_a").join(other, ["location", "hour", "slice"]).where((F.col("imsi_a") < F.col("imsi_b")) & (shared > 0))
    return met.groupBy("imsi_a", "imsi_b", "location").agg((F.sum(shared) / F.lit(60.0)).alias("minutes"))


# 2 to this power registers per sketch: a standard error of 0.8%.
SKETCH_BITS = 14


def daily_visitors(df: DataFrame) -> DataFrame:
    """``[location, day, visitors]``: a mergeable sketch of the different subscribers seen at a cell on a day."""
    return df.groupBy("location", F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("imsi", F.lit(SKETCH_BITS)).alias("visitors"))


def visitors_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``[first_day, last_day, location, visitors]``: estimated different subscribers over a range of days.

    Reads the sketches of :func:`daily_visitors` only; a subscriber seen on several days counts once.
    """
    first, last = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    merged = daily.where(F.col("day").between(first, last)).groupBy("location").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select(
        first.alias("first_day"), last.alias("last_day"), "location", F.hll_sketch_estimate("visitors").cast("double").alias("visitors")
    )
