"""Deal credit: allocating deal value to reps and the reports built on it.

A credit row pairs a curated split with a curated deal row of the same period
and deal; credit is the deal amount times the split percentage over one
hundred, kept exact (eight decimals) until a report rounds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import credit_amount, pct4
from compclose.operators.calendar import dimension

CREDIT = "decimal(38,6)"


def credit_rows(opportunities: DataFrame, splits: DataFrame) -> DataFrame:
    """Every pair of a curated split and a curated deal row on (period, deal).

    Pairs multiply on purpose: repeated deal rows multiply credit, which is
    what the reconciliation spine exists to expose.  Columns: the split's
    columns, the paired deal's amount, close date, account and currency, and
    the exact ``credit``.
    """
    deals = opportunities.select(
        "comp_period_id", "oppty_id", "amount", "close_date", "account_id", "currency"
    )
    return splits.join(deals, ["comp_period_id", "oppty_id"], "inner").withColumn(
        "credit", credit_amount("amount", "split_pct")
    )


def credit_from_raw_splits(raw_splits: DataFrame, opportunities: DataFrame, at_lock: bool = False) -> DataFrame:
    """The rows of ``credit_rows(opportunities, curate_splits(raw_splits, opportunities))``, reading the deals once.

    A curated split pairs a raw split with one of the k rows its deal has in a
    period, and its credit rows pair it again with each of those k rows; so
    every (raw split, deal row) pair occurs exactly k times.  The deals are
    hash-partitioned by deal id once: the count of k per deal and period and
    the join with the splits both run on that partitioning, and the k copies
    are generated in place (k is 1 unless a deal row is repeated).

    ``at_lock``: splits ingested after a deal row's ``lock_ts`` do not count.
    """
    deals = opportunities.select(
        "comp_period_id", "oppty_id", "amount", "close_date", "account_id", "currency",
        *(["lock_ts"] if at_lock else []),
    ).repartition("oppty_id")
    k = F.count(F.lit(1)).over(Window.partitionBy("oppty_id", "comp_period_id"))
    s = raw_splits.select("oppty_id", "rep_id", "split_type",
                          pct4("split_pct").alias("split_pct"), F.col("ingest_ts").alias("_split_ts"))
    pairs = s.join(deals.withColumn("_k", k), "oppty_id", "inner")
    if at_lock:
        pairs = pairs.where(F.col("_split_ts") <= F.col("lock_ts"))
    return pairs.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_k")))).select(
        "comp_period_id", "oppty_id", "rep_id", "split_type", "split_pct",
        "amount", "close_date", "account_id", "currency",
        credit_amount("amount", "split_pct").alias("credit"),
    )


def allocate_credit(opportunities: DataFrame, splits: DataFrame) -> DataFrame:
    """Credit per split row: the split's columns and ``credited_amount_proxy``."""
    return allocation(credit_rows(opportunities, splits))


def allocation(credit: DataFrame) -> DataFrame:
    """Credit rows (``credit_rows`` or ``credit_from_raw_splits``) as the allocation report."""
    return credit.select(
        "comp_period_id", "oppty_id", "rep_id", "split_type", "split_pct",
        F.col("credit").cast(CREDIT).alias("credited_amount_proxy"),
    )


def rep_hr_status(raw_employees: DataFrame) -> DataFrame:
    """Per rep id: whether any HR row maps it, and its worst HR facts.

    One row per rep, built by a partial aggregate, so joining it to credit rows
    never fans out and a rep with many HR rows is reduced map-side.
    """
    return (
        raw_employees.where(F.col("rep_id").isNotNull())
        .groupBy("rep_id")
        .agg(
            F.max(F.col("employee_id").isNotNull()).alias("_mapped"),
            F.max(F.col("active_flag") == F.lit(False)).alias("_inactive"),
            F.min("termination_date").alias("_first_termination"),
        )
    )


def credit_by_rep(credit: DataFrame) -> DataFrame:
    """Credit rows and credit per period, rep and split type.

    Eligibility depends on period and rep only, so summing before HR is joined
    gives the same totals and leaves few rows of a rep who is on many deals.
    """
    return credit.groupBy("comp_period_id", "rep_id", "split_type").agg(
        F.count(F.lit(1)).alias("credit_rows"), F.sum("credit").alias("credit"))


def eligible_credit(credit: DataFrame, raw_employees: DataFrame, periods: DataFrame) -> DataFrame:
    """Each credit row with ``eligible`` and the first exclusion reason.

    Reasons, first that applies: 'unmapped' (no HR row of the rep has an
    employee id), 'inactive' (such a row is flagged inactive), 'terminated'
    (such a row ended before the period started).
    """
    hr = rep_hr_status(raw_employees)
    starts = periods.select("comp_period_id", "period_start")
    joined = credit.join(hr, "rep_id", "left").join(dimension(starts), "comp_period_id", "left")
    return _with_reason(joined)


def eligible_credit_as_of(credit: DataFrame, raw_employees: DataFrame,
                          periods: DataFrame) -> DataFrame:
    """``eligible_credit`` judged on the HR rows ingested by each credit row's ``lock_ts``.

    The HR status is rebuilt per locked period from the rows known at its lock
    (HR is a small dimension next to credit; one status row per rep and period).
    """
    locks = periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id", "lock_ts")
    known = raw_employees.join(dimension(locks), F.col("ingest_ts") <= F.col("lock_ts"), "inner")
    hr = (
        known.where(F.col("rep_id").isNotNull())
        .groupBy("comp_period_id", "rep_id")
        .agg(
            F.max(F.col("employee_id").isNotNull()).alias("_mapped"),
            F.max(F.col("active_flag") == F.lit(False)).alias("_inactive"),
            F.min("termination_date").alias("_first_termination"),
        )
    )
    starts = periods.select("comp_period_id", "period_start")
    joined = credit.drop("lock_ts").join(hr, ["comp_period_id", "rep_id"], "left").join(
        dimension(starts), "comp_period_id", "left")
    return _with_reason(joined)


def _with_reason(joined: DataFrame) -> DataFrame:
    reason = (
        F.when(~F.coalesce(F.col("_mapped"), F.lit(False)), F.lit("unmapped"))
        .when(F.coalesce(F.col("_inactive"), F.lit(False)), F.lit("inactive"))
        .when(
            F.coalesce(F.col("_first_termination") < F.col("period_start"), F.lit(False)),
            F.lit("terminated"),
        )
    )
    return joined.withColumn("reason", reason).withColumn("eligible", F.col("reason").isNull())


def rep_credit_by_period(credit: DataFrame) -> DataFrame:
    """Revenue credit per period and rep, with deals credited and credit rows."""
    rev = credit.where((F.col("split_type") == "Revenue") & F.col("rep_id").isNotNull())
    return rev.groupBy("comp_period_id", "rep_id").agg(
        F.sum("credit").cast(CREDIT).alias("credit"),
        F.countDistinct("oppty_id").alias("deal_count"),
        F.count(F.lit(1)).alias("credit_rows"),
    )


def top_reps_by_credit(rep_credit: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` reps with the most Revenue credit per period (rank 1-based, unique).

    The window runs over per-rep totals, one row per period and rep.
    """
    w = Window.partitionBy("comp_period_id").orderBy(F.desc("credit"), F.asc("rep_id"))
    return (
        rep_credit.where(F.col("credit").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("comp_period_id", "rank", "rep_id", "credit")
    )


def with_assignment(
    df: DataFrame, key_cols: list[str], assignments: DataFrame, kind: str, date_col: str,
    out_col: str, value_col: str = "value",
) -> DataFrame:
    """``df`` (unique on ``key_cols``, which include rep_id) with the rep's ``kind`` value on ``date_col``.

    Covering means effective_start <= date and effective_end NULL or >= date.
    Among several, the latest start wins, then the smallest assignment id; none
    gives NULL.  One pass: a left join on rep with the date range as a residual
    filter, then a grouping by the key that picks the winner.  The grouping is
    clustered by rep like the join, so it adds no shuffle, and ``df`` is read
    once (a second branch over ``df`` would recompute it).
    """
    a = assignments.where(F.col("kind") == kind).select(
        F.col("rep_id").alias("_a_rep"),
        F.col("assignment_id").alias("_a_id"),
        F.col(value_col).alias("_a_value"),
        F.col("effective_start").alias("_a_start"),
        F.col("effective_end").alias("_a_end"),
    )
    cover = df.join(
        a,
        (F.col("rep_id") == F.col("_a_rep"))
        & (F.col("_a_start") <= F.col(date_col))
        & (F.col("_a_end").isNull() | (F.col("_a_end") >= F.col(date_col))),
        "left",
    )
    # A matched row always has a start date; an unmatched one gives no candidate.
    ranked = F.when(
        F.col("_a_start").isNotNull(),
        F.struct(
            (-F.datediff(F.col("_a_start"), F.lit("1970-01-01").cast("date"))).alias("_o1"),
            F.col("_a_id").alias("_o2"),
            F.col("_a_value").alias("v"),
        ),
    )
    # Non-key columns depend on the key alone, so any value of the group is the value.
    carried = [F.any_value(c).alias(c) for c in df.columns if c not in key_cols]
    best = cover.groupBy(*key_cols).agg(*carried, F.min(ranked).alias("_best"))
    return best.select(*df.columns, F.col("_best.v").alias(out_col))


def credit_by_territory(credit: DataFrame, assignments: DataFrame) -> DataFrame:
    """Credit per period and territory of the rep on the deal's close date.

    Credit is first reduced per (period, rep, close date), the only grain the
    territory depends on; the territory lookup then runs on those keys.
    """
    per_key = credit.groupBy("comp_period_id", "rep_id", "close_date").agg(
        F.sum("credit").alias("_credit"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # Rows of a NULL rep or date find no assignment and keep a NULL territory.
    with_t = with_assignment(per_key, ["comp_period_id", "rep_id", "close_date"], assignments,
                             "territory", "close_date", "territory")
    return with_t.groupBy("comp_period_id", "territory").agg(
        F.sum("_credit").cast(CREDIT).alias("credit"),
        F.sum("_rows").cast("bigint").alias("credit_rows"),
    )


def credit_rollup(credit: DataFrame) -> DataFrame:
    """Credit by period, split type and rep with subtotals and a grand total."""
    r = credit.rollup("comp_period_id", "split_type", "rep_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("credit_rows"),
        F.sum("credit").cast(CREDIT).alias("credit"),
    )
    # grouping_id bits: period=4, split_type=2, rep=1; level counts kept keys.
    level = (
        F.when(F.col("_gid") == 0, 3)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1)
        .otherwise(0)
        .cast("int")
    )
    return r.select(
        level.alias("level"), "comp_period_id", "split_type", "rep_id", "credit_rows", "credit"
    )


def credit_after_termination(credit: DataFrame, raw_employees: DataFrame, periods: DataFrame) -> DataFrame:
    """Credit rows of reps who left after the period began but before the deal closed."""
    hr = raw_employees.where(F.col("termination_date").isNotNull()).select(
        "rep_id", "termination_date"
    )
    starts = periods.select("comp_period_id", "period_start")
    return (
        credit.join(hr, "rep_id", "inner")
        .join(dimension(starts), "comp_period_id", "inner")
        .where(
            (F.col("period_start") <= F.col("termination_date"))
            & (F.col("termination_date") < F.col("close_date"))
        )
        .select(
            "comp_period_id", "oppty_id", "rep_id", "close_date", "termination_date",
            F.col("credit").cast(CREDIT).alias("credit"),
        )
    )


def plan_assignment_coverage(splits: DataFrame, assignments: DataFrame, periods: DataFrame) -> DataFrame:
    """Credited reps with no plan assignment covering the end of their period."""
    per_rep = (
        splits.where(F.col("rep_id").isNotNull())
        .groupBy("comp_period_id", "rep_id")
        .agg(F.count(F.lit(1)).alias("credit_rows"))
    )
    ends = periods.select("comp_period_id", "period_end")
    with_end = per_rep.join(dimension(ends), "comp_period_id", "inner")
    with_plan = with_assignment(with_end, ["comp_period_id", "rep_id"], assignments, "plan",
                                "period_end", "_plan", value_col="assignment_id")
    return with_plan.where(F.col("_plan").isNull()).select(
        "comp_period_id", "rep_id", "credit_rows"
    )
