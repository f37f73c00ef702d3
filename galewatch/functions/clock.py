"""Timestamp parsing and calendar fields. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp format of raw turbine readings: day first, with no seconds or time zone.
TIME_FORMAT = "dd MM yyyy HH:mm"


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp, returning null unless it matches ``TIME_FORMAT`` exactly.

    Spark's parser also accepts signed years and year 0, so these are rejected before parsing.
    """
    passes_precheck = (F.length(text) == len(TIME_FORMAT)) & ~text.contains(" 0000 ")
    return F.when(
        passes_precheck,
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{TIME_FORMAT}X")),
    )


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's time bucket, counting buckets of ``seconds`` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def truncate_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``seconds``."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month_start(timestamp: Column | str) -> Column:
    return F.trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    return F.year(utc_date(timestamp))
