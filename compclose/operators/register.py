"""The register of reconciliation variances and the worklist before sign-off."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compclose.functions.money import trimmed
from compclose.operators.adjustments import (
    classify_materiality, period_payout_totals, vp_plus_assignments, vp_plus_reps,
)
from compclose.operators.calendar import dimension, sized_broadcast
from compclose.operators.curation import newest_first, pick_first
from compclose.policy import DEFAULT_POLICY, Policy

TOTAL = "decimal(38,6)"
KEYS = ["comp_period_id", "stage", "entity_id"]
#: Most VP+ reps that are sent to every task, some megabytes; more are joined by a shuffle.
MOST_VP_PLUS = 100_000
#: Reasons that can make a variance acceptable.
DOCUMENTED = ("FX_ROUNDING", "TIMING_LAG", "PLAN_MECHANICS")


def latest_explanations(explanations: DataFrame) -> DataFrame:
    """The newest explanation per period, stage and entity, its reason code cleaned."""
    newest = pick_first(explanations, KEYS, [F.col("explained_ts").isNull(), newest_first("explained_ts")],
                        ["reason_code", "finance_approved", "approved_by"])
    return newest.withColumn("reason_code", F.upper(trimmed("reason_code")))


def variances(drilldown: DataFrame, earned_vs_paid: DataFrame) -> DataFrame:
    """Credit variances per deal and pay variances per employee, one row each."""
    zero = F.lit(0)
    paid = F.coalesce("paid", zero) - F.coalesce("expected", zero)
    return drilldown.select(
        "comp_period_id", F.lit("Credited").alias("stage"), F.col("oppty_id").alias("entity_id"), "variance",
    ).unionByName(earned_vs_paid.select(
        "comp_period_id", F.lit("Paid").alias("stage"), F.col("employee_id").alias("entity_id"),
        paid.cast(TOTAL).alias("variance")))


def variance_register(found: DataFrame, raw_splits: DataFrame, raw_employees: DataFrame, assignments: DataFrame,
                      comp_plans: DataFrame, periods: DataFrame, payouts: DataFrame, explanations: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every variance of ``found`` (``variances``) as 'blocking', 'acceptable' or 'investigate'.

    Blocking: any pay variance, a material amount, a VP+ participant, or a reason
    'UNEXPLAINED'.  Acceptable: a documented reason that Finance approved, or
    whose stage is off by a small share of the payout in total.
    """
    # Only reps who ever hold a VP+ plan matter; the others are left out before people are shuffled.
    ever_vp = sized_broadcast(vp_plus_assignments(assignments, comp_plans).select("rep_id").distinct(), MOST_VP_PLUS)
    people = raw_splits.select(F.lit("Credited").alias("stage"), F.col("oppty_id").alias("entity_id"), "rep_id") \
        .unionByName(raw_employees.select(F.lit("Paid").alias("stage"), F.col("employee_id").alias("entity_id"),
                                          "rep_id")).join(ever_vp, "rep_id", "left_semi").distinct()
    involved = found.select(*KEYS).join(people, ["stage", "entity_id"])
    vp = involved.join(vp_plus_reps(involved, assignments, comp_plans, periods), ["rep_id", "comp_period_id"]) \
        .select(*KEYS).distinct().withColumn("vp_plus", F.lit(True))
    totals = found.groupBy("comp_period_id", "stage").agg(F.sum("variance").alias("_total"))
    rows = (
        found.join(dimension(totals), ["comp_period_id", "stage"], "left")
        .join(dimension(period_payout_totals(payouts)), "comp_period_id", "left")
        .join(latest_explanations(explanations), KEYS, "left").join(vp, KEYS, "left")
        .withColumn("vp_plus", F.coalesce("vp_plus", F.lit(False)))
    )
    size, payout = F.abs("variance"), F.col("payout_total")
    blocking = [
        F.col("stage") == "Paid", size >= F.lit(policy.material_amount),
        size * 100 > payout * F.lit(policy.material_pct), F.col("vp_plus"), F.col("reason_code") == "UNEXPLAINED",
    ]
    small = F.abs("_total") * 100 <= payout * F.lit(policy.documented_variance_pct)
    settled = F.coalesce("finance_approved", F.lit(False)) | F.coalesce(small, F.lit(False))
    kind = (
        F.when(reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in blocking]), "blocking")
        .when(F.col("reason_code").isin(*DOCUMENTED) & settled, "acceptable").otherwise("investigate")
    )
    return rows.select(*KEYS, F.col("variance").cast(TOTAL).alias("variance"), "vp_plus", "reason_code",
                       kind.alias("class"))


def open_issues(issue_log: DataFrame, payouts: DataFrame, assignments: DataFrame, comp_plans: DataFrame,
                periods: DataFrame) -> DataFrame:
    """Blockers among unresolved issues: material ones, and others that Finance has not acknowledged."""
    unresolved = issue_log.where(F.col("resolved_ts").isNull())
    judged = classify_materiality(
        unresolved.select(F.col("issue_id").alias("adjustment_id"), "comp_period_id", "rep_id",
                          F.col("impact").alias("amount")), payouts, assignments, comp_plans, periods)
    known = unresolved.groupBy(F.col("issue_id").alias("adjustment_id")).agg(
        F.max(F.coalesce("finance_acknowledged", F.lit(False))).alias("_known"))
    blocker = F.when(F.col("material"), "material_issue").when(~F.col("_known"), "unacknowledged_issue")
    return judged.join(known, "adjustment_id").select(
        "comp_period_id", blocker.alias("blocker"), F.col("adjustment_id").cast("string").alias("entity_id")
    ).where(F.col("blocker").isNotNull())


def missing_accruals(periods: DataFrame, explanations: DataFrame) -> DataFrame:
    """Periods whose latest accrual decision is not an approval by a named person."""
    latest = pick_first(explanations.where(F.col("stage") == "Accrual"), ["comp_period_id"],
                        [F.col("explained_ts").isNull(), newest_first("explained_ts")],
                        ["finance_approved", "approved_by"])
    approved = latest.where(F.col("finance_approved") & (trimmed("approved_by") != ""))
    return periods.join(approved, "comp_period_id", "left_anti").select(
        "comp_period_id", F.lit("accrual_not_approved").alias("blocker"),
        F.lit(None).cast("string").alias("entity_id"))


def close_blockers(failures: dict[str, DataFrame], missing_children: DataFrame, issues: DataFrame,
                   register: DataFrame, accruals: DataFrame) -> DataFrame:
    """One worklist of all that stands between a period and its sign-off, each item once."""
    parts = [f.select("comp_period_id", F.lit(name).alias("blocker"), "entity_id") for name, f in failures.items()]
    parts += [
        missing_children.select("comp_period_id", F.lit("missing_children").alias("blocker"),
                                F.col("oppty_id").alias("entity_id")),
        issues,
        register.where(F.col("class") != "acceptable").select(
            "comp_period_id", F.lit("open_variance").alias("blocker"), "entity_id"),
        accruals,
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
