"""Audit trail of the close: lock cutoffs, snapshots, run manifests and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.hashing import multiset_hash
from compclose.functions.money import cents
from compclose.operators.calendar import assign_period, dimension
from compclose.operators.curation import won_rows


def detect_lock_violations(raw_opportunities: DataFrame, periods: DataFrame) -> DataFrame:
    """Won rows that reached a locked period after its lock, as 'added' or 'changed' deals.

    'changed' when the same deal already had a won row of that period at or
    before the lock.  Per deal and period the earlier-row flag is a partial
    aggregate, then joined back to the late rows.
    """
    locked = periods.where(F.col("lock_ts").isNotNull())
    won = assign_period(
        won_rows(raw_opportunities).select("oppty_id", "close_date", "amount", "ingest_ts"),
        "close_date", locked,
    ).join(dimension(locked.select("comp_period_id", "lock_ts")), "comp_period_id")
    late = won.where(F.col("ingest_ts") > F.col("lock_ts"))
    early = (
        won.where(F.col("ingest_ts") <= F.col("lock_ts"))
        .select("comp_period_id", "oppty_id").distinct()
        .withColumn("_had_early", F.lit(True))
    )
    return late.join(early, ["comp_period_id", "oppty_id"], "left").select(
        "comp_period_id", "oppty_id", "ingest_ts", cents("amount").alias("amount"),
        F.when(F.col("_had_early"), F.lit("changed")).otherwise(F.lit("added")).alias("violation"),
    )


def first_snapshot(df: DataFrame, periods: DataFrame, ts_col: str = "ingest_ts") -> DataFrame:
    """Tag each row with the first lock that includes it (``snapshot_period``, ``snapshot_lock``).

    A row belongs to the snapshot of every locked period whose lock_ts is at
    or after its ingest_ts, so it is enough to know the earliest such lock.
    The lookup is an equi-join on the ingest date against a day table of the
    lock calendar (one row per day it spans, size-checked broadcast): each day
    carries the locks that fall on it and the first lock after it.  Rows after
    the last lock belong to no snapshot (NULL).
    """
    locks = periods.where(F.col("lock_ts").isNotNull()).select(
        "comp_period_id", "lock_ts", F.to_date("lock_ts").alias("_lock_day")
    )
    span = locks.agg(F.min("_lock_day").alias("_lo"), F.max("_lock_day").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_day"))
    on_day = locks.groupBy("_lock_day").agg(
        F.array_sort(F.collect_list(F.struct("lock_ts", "comp_period_id"))).alias("_same_day")
    )
    after = days.join(
        locks.select("_lock_day", "lock_ts", "comp_period_id"),
        F.col("_lock_day") > F.col("_day"),
        "inner",
    ).groupBy("_day").agg(F.min(F.struct("lock_ts", "comp_period_id")).alias("_next"))
    lookup = dimension(
        days.join(on_day, F.col("_day") == F.col("_lock_day"), "left")
        .join(after, "_day", "left")
        .select("_day", "_same_day", "_next")
    )
    # One row (a global aggregate): the first lock day and the first lock, for
    # rows ingested before the lock calendar starts.
    edge = locks.agg(
        F.min("_lock_day").alias("_lo"),
        F.min(F.struct("lock_ts", "comp_period_id")).alias("_first"),
    ).withColumn("_one", F.lit(1))
    keyed = df.withColumn("_ingest_day", F.to_date(ts_col)).withColumn("_one", F.lit(1))
    j = keyed.join(F.broadcast(edge), "_one").join(
        lookup, F.col("_ingest_day") == F.col("_day"), "left"
    )
    ts = F.col(ts_col)
    same_day_hit = F.try_element_at(
        F.filter(F.col("_same_day"), lambda x: x["lock_ts"] >= ts), F.lit(1)
    )
    pick = F.when(F.col("_ingest_day") < F.col("_lo"), F.col("_first")).otherwise(
        F.coalesce(same_day_hit, F.col("_next"))
    )
    return j.withColumn("_pick", pick).select(
        *df.columns,
        F.col("_pick.comp_period_id").alias("snapshot_period"),
        F.col("_pick.lock_ts").alias("snapshot_lock"),
    )


def snapshot_counts(tagged: dict[str, DataFrame], periods: DataFrame) -> DataFrame:
    """Per locked period and raw table: rows in its snapshot and their latest ingest.

    Rows are counted once under their first snapshot; a period's snapshot is
    the running total over locks up to its own (a window over one row per
    period and table).
    """
    locks = periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id", "lock_ts")
    parts = []
    for name, df in tagged.items():
        per = df.where(F.col("snapshot_period").isNotNull()).groupBy("snapshot_period").agg(
            F.count(F.lit(1)).alias("_n"), F.max("ingest_ts").alias("_mx")
        )
        grid = dimension(locks).join(
            per, F.col("comp_period_id") == F.col("snapshot_period"), "left"
        ).select("comp_period_id", "lock_ts", F.lit(name).alias("table_name"), "_n", "_mx")
        parts.append(grid)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("table_name").orderBy("lock_ts", "comp_period_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return out.select(
        "comp_period_id", "table_name",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint").alias("row_count"),
        F.max("_mx").over(w).alias("max_ingest_ts"),
    )


def table_manifest(tables: dict[str, tuple[DataFrame, object]], run_id: str, run_ts,
                   model_version: str) -> DataFrame:
    """One manifest row per table: count, control total and order-free content hash.

    ``tables`` maps a table name to (DataFrame, total column expression or None).
    """
    parts = []
    for name, (df, total) in tables.items():
        cols = df.columns
        total_expr = (F.sum(total) if total is not None else F.lit(None)).cast("decimal(38,4)")
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                total_expr.alias("amount_total"),
                multiset_hash(cols).alias("content_hash"),
            ).select(F.lit(name).alias("table_name"), "row_count", "amount_total", "content_hash")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
        F.lit(model_version).alias("model_version"),
        "table_name", "row_count", "amount_total", "content_hash",
    )


def audit_sample_deals(opportunities: DataFrame, seed: int = 42, size: int = 25) -> DataFrame:
    """Uniform sample of ``size`` distinct deals per period, reproducible by ``seed``.

    Each deal gets a seeded uniform key (a hash of seed and deal id); the
    sample is the ``size`` smallest keys of its period, a uniform sample
    without replacement.  The rank filter lets Spark keep only the ``size``
    best rows per period inside every task before the shuffle (a partial
    group limit), so no task ever ranks a whole period.
    """
    pop = opportunities.select("comp_period_id", "oppty_id").distinct()
    u = (F.xxhash64(F.lit(seed), F.col("oppty_id")).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    w = Window.partitionBy("comp_period_id").orderBy("_u", "oppty_id")
    return (
        pop.withColumn("_u", u)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= size)
        .select("comp_period_id", "oppty_id")
    )
