"""Date and time helpers for TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def utc_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal for a naive datetime interpreted as UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def to_utc(timestamp_expr: str) -> Column:
    """Convert a timezone-aware SQL timestamp expression to TIMESTAMP_NTZ in UTC."""
    return F.expr(f"{_EPOCH} + unix_micros({timestamp_expr}) * INTERVAL 1 MICROSECOND")


def sent_on() -> Column:
    """Return the UTC date on which a message was sent."""
    return F.expr("date(sent_at) AS sent_on")


def epoch_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {timestamp_col})")


def period_index(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of `duration` that contains each timestamp."""
    return F.expr(
        f"floor(bigint({timestamp_col} - {_EPOCH}) / {duration.total_seconds()}D)"
    )
