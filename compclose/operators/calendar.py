"""The compensation period dimension and assignment of dates to periods.

A period is an inclusive date range.  Assigning a fact's date to its period is
a range join; to keep it an equi-join we expand the (small, calendar-bounded)
dimension to one row per day and join on the date.  The day table is
broadcast only after its row count has been checked; beyond the bound the join
falls back to an ordinary shuffle join on the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.policy import DEFAULT_POLICY, Policy


class CalendarError(ValueError):
    """The period dimension is not a valid calendar."""


_SIZE_CHECKS: dict[tuple, bool] = {}


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``max_rows``.

    Counting is one cheap job on a dimension (stopped after ``max_rows + 1``
    rows); a larger table is returned unhinted, and Spark plans a shuffle join
    (or an adaptive broadcast of its own).  The outcome is remembered per
    logical plan and the exact files it reads, so a job joining the same
    dimension several times counts once, while a rewritten table (new files)
    is counted again.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def dimension(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A dimension joined to facts: broadcast when its size is proven small."""
    return sized_broadcast(df, policy.max_broadcast_rows)


_DAYS_CACHE: dict[int, tuple[DataFrame, DataFrame]] = {}


def period_days(periods: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per (comp_period_id, day) for every valid period; size-checked."""
    key = id(periods)
    hit = _DAYS_CACHE.get(key)
    if hit is not None and hit[0] is periods:
        return hit[1]
    days = periods.where(F.col("period_start") <= F.col("period_end")).select(
        F.col("comp_period_id").alias("_period_id"),
        F.explode(F.sequence("period_start", "period_end")).alias("_day"),
    )
    days = sized_broadcast(days, policy.max_broadcast_rows)
    _DAYS_CACHE[key] = (periods, days)
    return days


def assign_period(
    df: DataFrame,
    date_col: str,
    periods: DataFrame,
    out_col: str = "comp_period_id",
    how: str = "inner",
) -> DataFrame:
    """Stamp each row with the period whose inclusive range holds ``date_col``.

    ``how='inner'`` drops rows in no period; ``'left'`` keeps them with NULL.
    """
    days = period_days(periods)
    joined = df.join(days, df[date_col] == days["_day"], how)
    return joined.drop("_day").withColumnRenamed("_period_id", out_col)


def load_comp_periods(periods: DataFrame) -> DataFrame:
    """Validated period dimension with ``is_locked``.

    Fails on a NULL or repeated id, a reversed range, or two periods sharing
    a day.  The checks run as one aggregate job over the dimension.
    """
    p = periods.select("comp_period_id", "period_start", "period_end", "lock_ts")
    bad_ids = (
        p.groupBy("comp_period_id").count().where(
            F.col("comp_period_id").isNull() | (F.col("count") > 1)
        )
    ).count()
    if bad_ids:
        raise CalendarError(f"{bad_ids} period ids are NULL or repeated")
    reversed_ = p.where(
        ~F.coalesce(F.col("period_start") <= F.col("period_end"), F.lit(False))
    ).count()
    if reversed_:
        raise CalendarError(f"{reversed_} periods have a reversed or missing range")
    # Two periods overlap when, ordered by start, one starts on or before the
    # previous one's latest end.
    # The dimension is calendar-sized, so one ordered window over it is cheap.
    w = Window.orderBy("period_start", "comp_period_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    overlaps = (
        p.withColumn("_prev_end", F.max("period_end").over(w))
        .where(F.col("period_start") <= F.col("_prev_end"))
        .count()
    )
    if overlaps:
        raise CalendarError(f"{overlaps} periods overlap an earlier period")
    return p.withColumn("is_locked", F.col("lock_ts").isNotNull())
