"""Time arithmetic on TIMESTAMP_NTZ columns without any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from ``start`` to ``end`` (named columns), truncated."""
    return F.expr(f"timestampdiff(SECOND, {_q(start)}, {_q(end)})")


def epoch_seconds(ts: str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a naive timestamp column."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {_q(ts)})")


def hour_start(ts: Column) -> Column:
    """The naive timestamp cut down to the start of its clock hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def plus_minutes_seconds(ts: Column, minutes: Column, seconds: Column, sign: int = 1) -> Column:
    """``ts`` shifted by ``sign`` * (minutes, seconds) as a day-time interval."""
    iv = F.make_dt_interval(F.lit(0), F.lit(0), minutes, seconds.cast("decimal(18,6)"))
    return ts + iv if sign > 0 else ts - iv
