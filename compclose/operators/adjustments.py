"""Post-close adjustments: audit of the log, roll-forward, balances and materiality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import cents
from compclose.operators.calendar import dimension
from compclose.policy import DEFAULT_POLICY, Policy

MONEY2 = "decimal(38,2)"


def _distinct(adjustments: DataFrame) -> DataFrame:
    # Rows sharing an adjustment id are copies of one adjustment.
    return adjustments.dropDuplicates(["adjustment_id"])


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def validate_adjustments(adjustments: DataFrame) -> DataFrame:
    """Adjustments missing a reason, approval, approver, period or amount, with the defects."""
    a = _distinct(adjustments)
    checks = [
        ("missing_reason", _blank("reason_code")),
        ("not_approved", ~F.coalesce(F.col("approved"), F.lit(False))),
        ("missing_approver", F.coalesce(F.col("approved"), F.lit(False)) & _blank("approved_by")),
        ("approved_before_created",
         F.coalesce(F.col("approved_date") < F.to_date("created_ts"), F.lit(False))),
        ("missing_period", F.col("comp_period_id").isNull()),
        ("missing_amount", F.col("amount").isNull()),
    ]
    defects = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return (
        a.select("adjustment_id", "comp_period_id", "rep_id", defects.alias("defects"))
        .where(F.size("defects") > 0)
    )


def roll_forward_adjustments(adjustments: DataFrame, periods: DataFrame) -> DataFrame:
    """Approved adjustments landed in the first cycle still open when they were created.

    The target period is used if it was still open (no lock, or locked after the
    adjustment was created); otherwise the earliest later period open at that
    time.  The calendar is a small, size-checked dimension, so each adjustment
    is compared with every later period in a broadcast join.
    """
    p = periods.select("comp_period_id", "period_start", "lock_ts")
    a = _distinct(adjustments).where(F.coalesce(F.col("approved"), F.lit(False)))
    target = dimension(p.select(F.col("comp_period_id").alias("_t_id"),
                                F.col("period_start").alias("_t_start")))
    a = a.join(target, F.col("comp_period_id") == F.col("_t_id"), "inner")
    cand = dimension(p.select(F.col("comp_period_id").alias("_c_id"),
                              F.col("period_start").alias("_c_start"),
                              F.col("lock_ts").alias("_c_lock")))
    landed = a.join(
        cand,
        ((F.col("_c_id") == F.col("_t_id")) | (F.col("_c_start") > F.col("_t_start")))
        & (F.col("_c_lock").isNull() | (F.col("_c_lock") > F.col("created_ts"))),
        "inner",
    )
    first = landed.groupBy("adjustment_id").agg(
        F.min(F.struct(
            F.when(F.col("_c_id") == F.col("_t_id"), F.lit(0)).otherwise(F.lit(1)).alias("_o0"),
            F.col("_c_start").alias("_o1"), F.col("_c_id").alias("landing"),
            F.col("rep_id").alias("rep_id"), F.col("amount").alias("amount"),
            F.col("comp_period_id").alias("target"),
        )).alias("_b")
    ).select("_b.landing", "_b.rep_id", "_b.amount", "_b.target")
    return first.groupBy(F.col("landing").alias("landing_period_id"), "rep_id").agg(
        F.count(F.lit(1)).alias("adjustment_count"),
        F.count(F.when(F.col("landing") != F.col("target"), F.lit(1))).alias("rolled_forward"),
        F.coalesce(F.sum(cents("amount")), F.lit(0)).cast(MONEY2).alias("amount_total"),
    )


def adjustment_running_balance(adjustments: DataFrame) -> DataFrame:
    """Running total of approved adjustment amounts per rep across target periods.

    Amounts are first summed per rep and period; the window then runs over
    those rows (a rep has one per period), never over raw adjustment rows.
    """
    a = _distinct(adjustments).where(
        F.coalesce(F.col("approved"), F.lit(False)) & F.col("comp_period_id").isNotNull()
    )
    per = a.groupBy("rep_id", "comp_period_id").agg(
        F.coalesce(F.sum(cents("amount")), F.lit(0)).cast(MONEY2).alias("period_amount")
    )
    w = Window.partitionBy("rep_id").orderBy("comp_period_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per.withColumn("running_total", F.sum("period_amount").over(w).cast(MONEY2))


def vp_plus_assignments(assignments: DataFrame, comp_plans: DataFrame) -> DataFrame:
    """The assignments that put a rep on a VP+ plan."""
    vp_plans = dimension(
        comp_plans.where(F.col("is_vp_plus")).select(F.col("plan_id").alias("value")).distinct()
    )
    return assignments.where(F.col("kind") == "plan").join(vp_plans, "value", "left_semi")


def vp_plus_reps(keys: DataFrame, assignments: DataFrame, comp_plans: DataFrame,
                 periods: DataFrame) -> DataFrame:
    """(rep_id, comp_period_id) keys whose rep holds a VP+ plan on any day of the period."""
    plans = vp_plus_assignments(assignments, comp_plans)
    k = keys.select("rep_id", "comp_period_id").distinct().join(
        dimension(periods.select("comp_period_id", "period_start", "period_end")),
        "comp_period_id",
    )
    return k.join(
        plans.select(F.col("rep_id").alias("_r"), "effective_start", "effective_end"),
        (F.col("rep_id") == F.col("_r"))
        & (F.col("effective_start") <= F.col("period_end"))
        & (F.col("effective_end").isNull() | (
            (F.col("effective_end") >= F.col("period_start"))
            & (F.col("effective_end") >= F.col("effective_start")))),
        "left_semi",
    ).select("rep_id", "comp_period_id")


def period_payout_totals(payouts: DataFrame) -> DataFrame:
    """Per period: earned plus adjustment paid (NULL as 0) over every payroll row."""
    line = F.coalesce(cents("earned_paid"), F.lit(0)) + F.coalesce(cents("adjustment_paid"), F.lit(0))
    return payouts.groupBy("comp_period_id").agg(F.sum(line).cast(MONEY2).alias("payout_total"))


def classify_materiality(adjustments: DataFrame, payouts: DataFrame, assignments: DataFrame,
                         comp_plans: DataFrame, periods: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each adjustment as an issue: material if large, large against payout, or VP+."""
    a = _distinct(adjustments).select(
        "adjustment_id", "comp_period_id", "rep_id",
        cents(F.abs(F.col("amount"))).alias("impact"),
    )
    vp = vp_plus_reps(a, assignments, comp_plans, periods).withColumn("vp_plus", F.lit(True))
    j = (
        a.join(period_payout_totals(payouts), "comp_period_id", "left")
        .join(vp, ["rep_id", "comp_period_id"], "left")
        .withColumn("vp_plus", F.coalesce(F.col("vp_plus"), F.lit(False)))
    )
    material = (
        F.coalesce(F.col("impact") >= F.lit(policy.material_amount), F.lit(False))
        | F.coalesce(
            F.col("impact") * F.lit(100) > F.col("payout_total") * F.lit(policy.material_pct),
            F.lit(False),
        )
        | F.col("vp_plus")
    )
    return j.select(
        "adjustment_id", "comp_period_id", "rep_id", "impact", "payout_total", "vp_plus",
        material.alias("material"),
    )
