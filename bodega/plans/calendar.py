"""Gap-free calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar(spark: SparkSession, start: Column | str, end: Column | str) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive with year, month,
    day, ISO week number and weekday (Monday = 0).

    The offsets are one array of the span's length in days (a few thousand
    entries for decades), exploded into rows.
    """
    bounds = spark.range(1).select(F.to_date(F.lit(start) if isinstance(start, str) else start).alias("s"),
                                   F.to_date(F.lit(end) if isinstance(end, str) else end).alias("e"))
    return calendar_between(bounds)


def calendar_between(bounds: DataFrame) -> DataFrame:
    """Calendar for a one-row frame of start date ``s`` and end date ``e``."""
    days = bounds.select("s", F.explode(F.sequence(F.lit(0), F.datediff("e", "s"))).alias("offset"))
    d = F.date_add("s", F.col("offset").cast("int"))
    return days.select(
        d.alias("cal_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        (F.dayofweek(d) + 5) % 7,
    ).toDF("cal_date", "year", "month", "day", "week", "day_of_week")


def calendar_like(table: DataFrame, date_col: str = "cal_date") -> DataFrame:
    """Calendar spanning the dates of ``table`` (its first to its last date)."""
    bounds = table.agg(F.min(date_col).alias("s"), F.max(date_col).alias("e"))
    return calendar_between(bounds)
