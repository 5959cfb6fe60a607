"""Arrival-lag arithmetic for dated business rows and their ingest time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_end(date_col) -> Column:
    """The midnight that ends a business date, as ``timestamp_ntz``."""
    return F.date_add(_col(date_col), 1).cast("timestamp_ntz")


def day_end_plus_hours(date_col, hours: int) -> Column:
    """The midnight ending ``date_col`` plus a number of hours."""
    return day_end(date_col) + F.make_dt_interval(F.lit(0), F.lit(hours))


def lag_seconds(date_col, ts_col) -> Column:
    """Whole seconds (truncated) from the end of the business day to arrival."""
    return F.timestamp_diff("SECOND", day_end(date_col), _col(ts_col))
