"""The date dimension: bounds from staged usage, and one row per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.columns import date_key
from wareloom.schemas import DIM_DATE


def date_bounds(usage: DataFrame, ts: str = "used_at") -> DataFrame:
    """One row ``min_date, max_date`` over non-NULL ``ts``; both NULL when none."""
    d = F.to_date(F.col(ts))
    return usage.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def calendar_rows(days: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar attributes of a frame of dates.

    ISO 8601 year and week (weeks start on Monday; week 1 holds the year's
    first Thursday), day of week 1 = Monday to 7 = Sunday, the full English
    day name and a weekend flag for Saturday and Sunday.
    """
    d = F.col(date_col)
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
    )


def calendar_build(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Raises ``ValueError`` when ``end`` precedes ``start``.  Days are generated
    as a numbered range, so the work is spread over partitions.
    """
    if end < start:
        raise ValueError(f"calendar end {end} precedes start {start}")
    n_days = (end - start).days + 1
    days = spark.range(0, n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return calendar_rows(days)


def empty_calendar(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_DATE)
