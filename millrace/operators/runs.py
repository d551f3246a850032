"""Runs of consecutive days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hot_days(readings: DataFrame, percent: int) -> DataFrame:
    """``[year, day, peak, threshold]``: days whose highest temperature exceeds the year's threshold.

    The threshold is the smallest daily maximum that at least ``percent`` percent of
    the year's days don't exceed, found by counting days.
    """
    daily = readings.groupBy("year", F.to_date("ts").alias("day")).agg(F.max("temperature").alias("peak"))
    year = Window.partitionBy("year")
    upto = F.count(F.lit(1)).over(year.orderBy("peak").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    enough = upto * 100 >= F.count(F.lit(1)).over(year) * percent
    counted = daily.withColumn("_peak_if_enough", F.when(enough, F.col("peak")))
    return counted.withColumn("threshold", F.min("_peak_if_enough").over(year)).where("peak > threshold").drop("_peak_if_enough")


def longest_runs(days: DataFrame) -> DataFrame:
    """``[year, first_day, last_day, days, peak, threshold]``: each year's longest runs of the given days.

    Consecutive days less their place in order all give the same date.
    """
    place = F.row_number().over(Window.partitionBy("year").orderBy("day"))
    runs = days.withColumn("_run", F.date_sub("day", place)).groupBy("year", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("peak").alias("peak"),
        F.max("threshold").alias("threshold"),
    )
    longest = F.max("days").over(Window.partitionBy("year"))
    return runs.withColumn("_longest", longest).where("days = _longest").drop("_run", "_longest")
