"""Data checks of the close.

A check returns its offending rows; an empty result is a pass.  Blocking
checks stop the close until fixed; flags are logged and never block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compclose.functions.money import cents, pct4
from compclose.operators.calendar import dimension
from compclose.policy import DEFAULT_POLICY, Policy

TOTAL_PCT = "decimal(38,4)"


def check_split_totals(splits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deals whose split percentages, all types together, miss 100 by more than 0.01.

    Sums are exact decimals, so 99.99 and 100.01 pass.  Deals with no split or
    only NULL percentages form no total and are not reported.
    """
    return _bad_totals(splits, ["comp_period_id", "oppty_id"], policy)


def check_split_totals_by_type(splits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """As ``check_split_totals`` but per deal and split type, types compared as stored."""
    return _bad_totals(splits, ["comp_period_id", "oppty_id", "split_type"], policy)


def _bad_totals(splits: DataFrame, keys: list[str], policy: Policy) -> DataFrame:
    total = F.sum("split_pct")
    return (
        splits.groupBy(*keys)
        .agg(total.cast(TOTAL_PCT).alias("total_split_pct"))
        .where(
            F.abs(F.col("total_split_pct") - F.lit(policy.split_target))
            > F.lit(policy.split_tolerance)
        )
    )


def check_inactive_reps(splits: DataFrame, raw_employees: DataFrame, periods: DataFrame) -> DataFrame:
    """Split rows credited to a rep with no employee id, inactive, or gone before the period.

    Each split row meets every HR row of its rep (or none, giving NULL HR
    columns, which fails as unmapped).  A NULL active flag alone passes; hire
    and deal dates are ignored.
    """
    hr = raw_employees.select("rep_id", "employee_id", "active_flag", "termination_date")
    starts = periods.select("comp_period_id", "period_start")
    joined = (
        splits.select("comp_period_id", "oppty_id", "rep_id")
        .join(hr, "rep_id", "left")
        .join(dimension(starts), "comp_period_id", "inner")
    )
    failing = (
        F.col("employee_id").isNull()
        | (F.col("active_flag") == F.lit(False))
        | (F.col("termination_date") < F.col("period_start"))
    )
    return joined.where(failing).select(
        "comp_period_id", "oppty_id", "rep_id", "employee_id", "active_flag",
        "termination_date",
    )


def check_duplicate_invoices(raw_invoices: DataFrame, key: str = "invoice_line_id") -> DataFrame:
    """Invoice keys seen more than once (NULL keys form one group), with count and sum."""
    return (
        raw_invoices.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("dup_count"),
            F.sum(cents("amount")).cast("decimal(38,2)").alias("dup_amount"),
        )
        .where(F.col("dup_count") > 1)
    )


def readiness_summary(split_failures: DataFrame, inactive_failures: DataFrame,
                      duplicate_invoices: DataFrame) -> DataFrame:
    """Failure count of each blocking check: always three rows; all zero means go.

    Each count is a global aggregate, which yields a row even when the check
    finds nothing.
    """
    named = [
        ("split_totals_100", split_failures),
        ("inactive_rep_credited", inactive_failures),
        ("duplicate_invoice_line_id", duplicate_invoices),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("fail_count")).select(
            F.lit(name).alias("check_name"), "fail_count"
        )
        for name, df in named
    ]
    return reduce(DataFrame.unionByName, parts)


def check_duplicate_opportunities(raw_opportunities: DataFrame) -> DataFrame:
    """Deal ids present more than once, with distinct versions and amount range."""
    cols = raw_opportunities.columns
    # Distinct full rows are counted exactly: rows are first reduced to
    # distinct (id, row) pairs, then counted per id.
    distinct_rows = (
        raw_opportunities.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("oppty_id")
        .agg(F.count(F.lit(1)).alias("distinct_versions"))
    )
    stats = raw_opportunities.groupBy("oppty_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    ).where(F.col("row_count") > 1)
    return stats.join(distinct_rows, "oppty_id", "inner").select(
        "oppty_id", "row_count", "distinct_versions", "min_amount", "max_amount",
        "first_ingest_ts", "last_ingest_ts",
    )


def check_duplicate_splits(raw_splits: DataFrame) -> DataFrame:
    """Split rows repeated for one deal, rep and split type (as stored)."""
    return (
        raw_splits.groupBy("oppty_id", "rep_id", "split_type")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(pct4("split_pct")).cast(TOTAL_PCT).alias("total_split_pct"),
        )
        .where(F.col("row_count") > 1)
    )


def check_duplicate_payout_lines(payouts: DataFrame) -> DataFrame:
    """Payroll lines repeated for one period and employee (NULL employee is one group)."""
    cols = payouts.columns
    distinct_lines = (
        payouts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("comp_period_id", "employee_id")
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    stats = (
        payouts.groupBy("comp_period_id", "employee_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum(cents("earned_paid")).cast("decimal(38,2)").alias("earned_total"),
        )
        .where(F.col("line_count") > 1)
    )
    return stats.join(
        distinct_lines,
        stats["comp_period_id"].eqNullSafe(distinct_lines["comp_period_id"])
        & stats["employee_id"].eqNullSafe(distinct_lines["employee_id"]),
        "inner",
    ).select(
        stats["comp_period_id"], stats["employee_id"], "line_count", "distinct_lines",
        "earned_total",
    )


def orphan_splits(raw_splits: DataFrame, raw_opportunities: DataFrame) -> DataFrame:
    """Split rows whose deal id matches no CRM deal row."""
    ids = raw_opportunities.select("oppty_id")
    return raw_splits.join(ids, "oppty_id", "left_anti").select(*raw_splits.columns)


def check_missing_children(opportunities: DataFrame, raw_splits: DataFrame,
                           lines: DataFrame) -> DataFrame:
    """Curated deals with no split carrying a percentage, or no product line."""
    deals = opportunities.select("comp_period_id", "oppty_id").distinct()
    with_pct = raw_splits.where(F.col("split_pct").isNotNull()).select("oppty_id")
    no_splits = deals.join(with_pct, "oppty_id", "left_anti").withColumn(
        "missing", F.lit("splits")
    )
    no_lines = deals.join(lines.select("oppty_id"), "oppty_id", "left_anti").withColumn(
        "missing", F.lit("lines")
    )
    return no_splits.unionByName(no_lines).select("comp_period_id", "oppty_id", "missing")


def quarantine_opportunities(opportunities: DataFrame, raw_splits: DataFrame,
                             lines: DataFrame) -> DataFrame:
    """Every curated deal row with ``held`` and the reason it is incomplete."""
    has_pct = (
        raw_splits.where(F.col("split_pct").isNotNull())
        .select("oppty_id").distinct().withColumn("_has_split", F.lit(True))
    )
    has_line = lines.select("oppty_id").distinct().withColumn("_has_line", F.lit(True))
    j = opportunities.join(has_pct, "oppty_id", "left").join(has_line, "oppty_id", "left")
    reason = F.concat_ws(
        ",",
        F.when(F.col("_has_split").isNull(), F.lit("splits")),
        F.when(F.col("_has_line").isNull(), F.lit("lines")),
    )
    return j.select(
        "comp_period_id", "oppty_id", "account_id", "close_date", "amount", "currency",
        (F.col("_has_split").isNull() | F.col("_has_line").isNull()).alias("held"),
        F.when(reason != "", reason).alias("reason"),
    )


def check_effective_overlaps(assignments: DataFrame, periods: DataFrame) -> DataFrame:
    """Pairs of one rep's assignments of one kind that share a day, per period.

    The self-join keeps rep and kind as equality keys, so its cost is
    quadratic only in the handful of assignments each rep has.  Repeated rows
    are collapsed first; each overlap is clipped to every period it touches.
    """
    a = (
        assignments.where(
            F.col("effective_end").isNull() | (F.col("effective_end") >= F.col("effective_start"))
        )
        .select("assignment_id", "rep_id", "kind", "effective_start", "effective_end")
        .distinct()
    )
    l, r = a.alias("l"), a.alias("r")
    pairs = l.join(
        r,
        (F.col("l.rep_id") == F.col("r.rep_id"))
        & (F.col("l.kind") == F.col("r.kind"))
        & (F.col("l.assignment_id") < F.col("r.assignment_id")),
        "inner",
    ).select(
        F.col("l.rep_id").alias("rep_id"),
        F.col("l.kind").alias("kind"),
        F.col("l.assignment_id").alias("assignment_id_a"),
        F.col("r.assignment_id").alias("assignment_id_b"),
        F.greatest("l.effective_start", "r.effective_start").alias("_o_start"),
        F.least(
            F.coalesce("l.effective_end", "r.effective_end"),
            F.coalesce("r.effective_end", "l.effective_end"),
        ).alias("_o_end"),
    ).where(F.col("_o_end").isNull() | (F.col("_o_start") <= F.col("_o_end")))
    p = dimension(periods.select("comp_period_id", "period_start", "period_end"))
    clipped = pairs.join(
        p,
        (F.col("period_end") >= F.col("_o_start"))
        & (F.col("_o_end").isNull() | (F.col("period_start") <= F.col("_o_end"))),
        "inner",
    )
    return clipped.select(
        "comp_period_id", "rep_id", "kind", "assignment_id_a", "assignment_id_b",
        F.greatest("_o_start", "period_start").alias("overlap_start"),
        F.least(F.coalesce("_o_end", "period_end"), "period_end").alias("overlap_end"),
    )


def hr_mapping_coverage(splits: DataFrame, raw_employees: DataFrame,
                        periods: DataFrame) -> DataFrame:
    """Per period, share of credited reps that map to an active HR employee id."""
    credited = splits.where(F.col("rep_id").isNotNull()).select(
        "comp_period_id", "rep_id"
    ).distinct()
    mapped = (
        raw_employees.where(
            F.col("employee_id").isNotNull() & (F.col("active_flag") == F.lit(True))
        )
        .select("rep_id").distinct().withColumn("_mapped", F.lit(1))
    )
    per = (
        credited.join(mapped, "rep_id", "left")
        .groupBy("comp_period_id")
        .agg(
            F.count(F.lit(1)).alias("credited_reps"),
            F.count("_mapped").alias("mapped_reps"),
        )
    )
    out = periods.select("comp_period_id").join(per, "comp_period_id", "left").select(
        "comp_period_id",
        F.coalesce("credited_reps", F.lit(0)).cast("bigint").alias("credited_reps"),
        F.coalesce("mapped_reps", F.lit(0)).cast("bigint").alias("mapped_reps"),
    )
    return out.select(
        "comp_period_id", "credited_reps", "mapped_reps",
        F.when(
            F.col("credited_reps") > 0,
            F.lit(100.0) * F.col("mapped_reps") / F.col("credited_reps"),
        ).cast("double").alias("coverage_pct"),
        (F.col("mapped_reps") == F.col("credited_reps")).alias("passes"),
    )


def check_unmapped_usage(raw_usage: DataFrame, account_map: DataFrame) -> DataFrame:
    """Usage rows whose customer id has no account mapping (NULL ids never map)."""
    ids = account_map.select("customer_external_id")
    return raw_usage.join(ids, "customer_external_id", "left_anti").select(*raw_usage.columns)


def stage_name_mismatch(raw_opportunities: DataFrame) -> DataFrame:
    """Rows whose stage text and closed-won flag disagree."""
    says_won = F.lower(F.regexp_replace("stage_name", r"^\s+|\s+$", "")) == F.lit("closed won")
    flag = F.coalesce(F.col("is_closed_won"), F.lit(False))
    mismatch = (
        F.when(F.coalesce(says_won, F.lit(False)) & ~flag, F.lit("flag_not_won"))
        .when(flag & ~F.coalesce(says_won, F.lit(False)), F.lit("stage_not_won"))
    )
    return (
        raw_opportunities.withColumn("mismatch", mismatch)
        .where(F.col("mismatch").isNotNull())
        .select("oppty_id", "stage_name", "is_closed_won", "ingest_ts", "mismatch")
    )


def currency_code_anomalies(raw_opportunities: DataFrame, raw_invoices: DataFrame) -> DataFrame:
    """Distinct currency values (NULL included) that are not three letters A-Z, per source."""
    def per_source(df: DataFrame, name: str) -> DataFrame:
        c = F.col("currency")
        clean = F.coalesce(c.rlike("^[A-Z]{3}$") & (F.length(c) == 3), F.lit(False))
        return (
            df.select("currency").where(~clean)
            .groupBy("currency").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("source"), "currency", "row_count")
        )

    return per_source(raw_opportunities, "raw_opportunities").unionByName(
        per_source(raw_invoices, "raw_invoices")
    )


def check_line_totals(opportunities: DataFrame, lines: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Curated deals whose product lines do not add up to the deal amount (beyond a cent)."""
    deals = opportunities.select("comp_period_id", "oppty_id", "amount").distinct()
    # Repeated line rows are copies: keep one row per line id.
    per_line = lines.groupBy("oppty_id", "line_id").agg(F.min(cents("amount")).alias("_amt"))
    totals = per_line.groupBy("oppty_id").agg(
        F.sum("_amt").cast("decimal(38,2)").alias("line_total")
    )
    j = deals.join(totals, "oppty_id", "inner")
    diff = (F.col("line_total") - F.col("amount")).cast("decimal(38,2)")
    return j.where(
        F.col("amount").isNull() | (F.abs(diff) > F.lit(policy.line_tolerance))
    ).select(
        "comp_period_id", "oppty_id", "amount", "line_total", diff.alias("difference")
    )


def map_crm_users(raw_splits: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Reps on the CRM side, the HR side or both, by rep id."""
    crm = (
        raw_splits.where(F.col("rep_id").isNotNull())
        .groupBy("rep_id").agg(F.count(F.lit(1)).alias("split_rows"))
    )
    hr = (
        raw_employees.where(F.col("rep_id").isNotNull())
        .groupBy("rep_id").agg(F.countDistinct("employee_id").alias("employee_ids"))
    )
    j = crm.join(hr, "rep_id", "full_outer")
    status = (
        F.when(F.col("split_rows").isNotNull() & F.col("employee_ids").isNotNull(), "matched")
        .when(F.col("split_rows").isNotNull(), "crm_only")
        .otherwise("hr_only")
    )
    return j.select(
        "rep_id", status.alias("status"),
        F.coalesce("employee_ids", F.lit(0)).cast("bigint").alias("employee_ids"),
        F.coalesce("split_rows", F.lit(0)).cast("bigint").alias("split_rows"),
    )
