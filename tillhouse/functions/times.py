"""Helpers for timestamps and validity intervals."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, lit, timestamp_add

from tillhouse.functions.text import as_column

# Jobs take an as-of time instead of reading the wall clock, so reruns are deterministic.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)

END_OF_TIME = "9999-12-31 23:59:59"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return lit(to_utc(dt))


def valid_to(next_start: Column | str, stated_end: Column | None = None) -> Column:
    """Return a version's end time: ``stated_end``, else one second before ``next_start``, else ``END_OF_TIME``.

    The result is a string because many clients cannot represent the year 9999 as a timestamp.
    """
    end = timestamp_add("SECOND", lit(-1), as_column(next_start).cast("timestamp"))
    if stated_end is not None:
        end = coalesce(stated_end.cast("timestamp"), end)
    return coalesce(date_format(end, "yyyy-MM-dd HH:mm:ss"), lit(END_OF_TIME))
