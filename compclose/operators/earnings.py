"""Commission earnings from eligible credit and marginal plan tiers, and payroll checks.

The plan tables and the per-rep credit totals are small next to the credit
rows: credit is reduced to one row per period and rep before it meets a plan,
and plan tiers (a dimension) are broadcast only after their size is checked.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import cents
from compclose.operators.calendar import dimension
from compclose.operators.credit import with_assignment
from compclose.operators.curation import largest_first_nulls_last, newest_first, pick_first
from compclose.policy import DEFAULT_POLICY, Policy

CREDIT = "decimal(38,6)"
MONEY2 = "decimal(38,2)"
# Component of a plan's rate table paid on each split type's credit.
COMPONENT_OF_SPLIT_TYPE = {"Revenue": "new_business", "Overlay": "overlay"}


def plan_tiers(comp_plans: DataFrame) -> DataFrame:
    """Distinct tier rows (repeated rows are copies) with decimal bounds and rates."""
    return comp_plans.select(
        "plan_id", "component",
        F.col("tier_from").cast("decimal(24,8)").alias("tier_from"),
        F.col("tier_to").cast("decimal(24,8)").alias("tier_to"),
        F.col("rate_pct").cast("decimal(12,6)").alias("rate_pct"),
        F.col("threshold").cast("decimal(24,8)").alias("threshold"),
        F.col("period_cap").cast("decimal(24,8)").alias("period_cap"),
    ).distinct()


def rep_credit_summary(eligible: DataFrame) -> DataFrame:
    """Eligible credit per period and rep: rows and credit of every split type, and per component.

    ``eligible`` holds sums per split type, as ``credit_by_rep`` makes them.
    ``typed_rows`` counts the rows of split types that map to a plan component;
    a rep with none has nothing a plan pays on.
    """
    e = eligible.where(F.col("eligible"))
    typed = F.col("split_type").isin(*COMPONENT_OF_SPLIT_TYPE)
    zero = F.lit(0).cast(CREDIT)
    return e.groupBy("comp_period_id", "rep_id").agg(
        F.sum("credit_rows").alias("credit_rows"),
        F.sum("credit").alias("credit"),
        F.count(F.when(typed, 1)).alias("typed_rows"),
        F.coalesce(F.sum(F.when(F.col("split_type") == "Revenue", F.col("credit"))), zero)
        .alias("new_business_credit"),
        F.coalesce(F.sum(F.when(F.col("split_type") == "Overlay", F.col("credit"))), zero)
        .alias("overlay_credit"),
    )


def rep_period_credit(eligible: DataFrame) -> DataFrame:
    """Eligible credit per period and rep, split into new-business and overlay credit."""
    return component_credit(rep_credit_summary(eligible))


def component_credit(summary: DataFrame) -> DataFrame:
    """The reps of a credit summary that hold component credit, with that credit."""
    return summary.where(F.col("typed_rows") > 0).select(
        "comp_period_id", "rep_id", "new_business_credit", "overlay_credit"
    )


def compute_earnings(eligible: DataFrame, assignments: DataFrame, comp_plans: DataFrame,
                     periods: DataFrame) -> DataFrame:
    """Commission per period and rep from eligible credit and the rep's plan.

    The plan is the rep's 'plan' assignment covering the period end (latest
    start, then smallest id).  Per component nothing is earned unless credit
    exceeds the threshold; otherwise each marginal tier pays its rate on the
    credit inside it.  Earnings are capped per period and rounded to cents once.
    """
    return earnings_from_credit(rep_period_credit(eligible), assignments, comp_plans, periods)


def earnings_from_credit(credit: DataFrame, assignments: DataFrame, comp_plans: DataFrame,
                         periods: DataFrame) -> DataFrame:
    """``compute_earnings`` on credit already reduced per period and rep (``rep_period_credit``)."""
    ends = dimension(periods.select("comp_period_id", "period_end"))
    keyed = credit.join(ends, "comp_period_id")
    with_plan = with_assignment(keyed, ["comp_period_id", "rep_id"], assignments, "plan",
                                "period_end", "plan_id")

    tiers = dimension(plan_tiers(comp_plans))
    comp_credit = with_plan.select(
        "comp_period_id", "rep_id", "plan_id", "new_business_credit", "overlay_credit",
        F.explode(
            F.array(
                F.struct(F.lit("new_business").alias("component"),
                         F.col("new_business_credit").alias("c")),
                F.struct(F.lit("overlay").alias("component"),
                         F.col("overlay_credit").alias("c")),
            )
        ).alias("_cc"),
    ).select("comp_period_id", "rep_id", "plan_id", "new_business_credit", "overlay_credit",
             "_cc.component", F.col("_cc.c").cast("decimal(24,8)").alias("c"))
    paid_in_tier = F.greatest(
        F.lit(Decimal(0)),
        F.least(F.col("c"), F.coalesce(F.col("tier_to"), F.col("c"))) - F.col("tier_from"),
    )
    rate = F.col("rate_pct") * F.lit(Decimal("0.01"))
    # Left join: a rep without a plan (or a component without tiers) keeps its
    # row and earns nothing; the per-rep grouping below then restores one row
    # per period and rep without a second pass over the credit.
    tiered = comp_credit.join(tiers, ["plan_id", "component"], "left").withColumn(
        "_pay", F.when(F.col("c") > F.col("threshold"), rate * paid_in_tier)
        .otherwise(F.lit(Decimal(0)))
    )
    out = tiered.groupBy("comp_period_id", "rep_id").agg(
        F.any_value("plan_id").alias("plan_id"),
        F.any_value("new_business_credit").alias("new_business_credit"),
        F.any_value("overlay_credit").alias("overlay_credit"),
        F.sum("_pay").alias("_gross"),
        F.min("period_cap").alias("_cap"),
    )
    gross = F.coalesce(F.col("_gross"), F.lit(Decimal(0)))
    capped = F.when(F.col("_cap").isNull(), gross).otherwise(F.least(gross, F.col("_cap")))
    earned = F.when(F.col("plan_id").isNotNull(), F.round(capped, 2).cast("decimal(18,2)"))
    return out.select(
        "comp_period_id", "rep_id", "plan_id",
        F.col("new_business_credit").cast(CREDIT).alias("new_business_credit"),
        F.col("overlay_credit").cast(CREDIT).alias("overlay_credit"),
        earned.alias("earned"),
    )


def rep_employee(raw_employees: DataFrame) -> DataFrame:
    """Each rep's employee id: its HR row with an employee id and the latest ingest."""
    e = raw_employees.where(F.col("employee_id").isNotNull() & F.col("rep_id").isNotNull())
    return pick_first(e, ["rep_id"], [newest_first("ingest_ts"), F.col("employee_id")],
                      ["employee_id"])


def approved_adjustments(adjustments: DataFrame) -> DataFrame:
    """Distinct adjustments approved by a named approver."""
    a = adjustments.dropDuplicates(["adjustment_id"])
    return a.where(
        F.coalesce(F.col("approved"), F.lit(False))
        & (F.length(F.trim(F.coalesce(F.col("approved_by"), F.lit("")))) > 0)
    )


def payout_lines(earnings: DataFrame, adjustments: DataFrame,
                 raw_employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payout per period and employee, and the reps that map to no employee.

    Earned (NULL as 0) and approved adjustments (cents, NULL as 0) are summed
    per period and rep first, then mapped to the rep's employee id.
    """
    earned = earnings.select(
        "comp_period_id", "rep_id",
        F.coalesce(F.col("earned"), F.lit(0).cast("decimal(18,2)")).alias("_earned"),
        F.lit(None).cast("decimal(18,2)").alias("_adj"),
    )
    adj = approved_adjustments(adjustments).select(
        "comp_period_id", "rep_id", F.lit(None).cast("decimal(18,2)").alias("_earned"),
        F.coalesce(cents("amount"), F.lit(0).cast("decimal(18,2)")).alias("_adj"),
    )
    per_rep = earned.unionByName(adj).groupBy("comp_period_id", "rep_id").agg(
        F.coalesce(F.sum("_earned"), F.lit(0)).alias("_earned"),
        F.coalesce(F.sum("_adj"), F.lit(0)).alias("_adj"),
    )
    emp = rep_employee(raw_employees)
    mapped = per_rep.join(emp, "rep_id", "left")
    unmapped = mapped.where(F.col("employee_id").isNull()).select(
        "comp_period_id", "rep_id",
        F.col("_earned").cast(MONEY2).alias("earned_amount"),
        F.col("_adj").cast(MONEY2).alias("adjustment_amount"),
    )
    lines = (
        mapped.where(F.col("employee_id").isNotNull())
        .groupBy("comp_period_id", "employee_id")
        .agg(F.sum("_earned").alias("_e"), F.sum("_adj").alias("_a"))
        .select(
            "comp_period_id", "employee_id",
            F.col("_e").cast(MONEY2).alias("earned_amount"),
            F.col("_a").cast(MONEY2).alias("adjustment_amount"),
            (F.col("_e") + F.col("_a")).cast(MONEY2).alias("payout_amount"),
        )
    )
    return lines, unmapped


def rep_commission_statement(earnings: DataFrame, adjustments: DataFrame,
                             raw_employees: DataFrame) -> DataFrame:
    """Per period and rep: credit, earnings, approved adjustments and payout, in one row.

    The statement a rep reads and disputes from.  Rows are the reps with
    component credit (the earnings rows) and the reps with approved
    adjustments targeting the period, joined on (period, rep); the payout is
    earned (NULL as 0) plus the adjustments.  The employee id is the rep's
    current HR mapping (NULL when unmapped), from a one-row-per-rep dimension.
    """
    adj = (
        approved_adjustments(adjustments)
        .groupBy("comp_period_id", "rep_id")
        .agg(
            F.coalesce(F.sum(cents("amount")), F.lit(0)).cast(MONEY2).alias("adjustment_amount"),
            F.count(F.lit(1)).alias("adjustment_count"),
        )
    )
    j = earnings.join(adj, ["comp_period_id", "rep_id"], "full_outer")
    emp = dimension(rep_employee(raw_employees))
    j = j.join(emp, "rep_id", "left")
    zero = F.lit(0).cast(MONEY2)
    return j.select(
        "comp_period_id", "rep_id", "employee_id", "plan_id",
        F.col("new_business_credit").cast(CREDIT).alias("new_business_credit"),
        F.col("overlay_credit").cast(CREDIT).alias("overlay_credit"),
        F.col("earned").cast(MONEY2).alias("earned"),
        F.coalesce(F.col("adjustment_amount"), zero).alias("adjustment_amount"),
        F.coalesce(F.col("adjustment_count"), F.lit(0)).cast("bigint").alias("adjustment_count"),
        (F.coalesce(F.col("earned"), zero) + F.coalesce(F.col("adjustment_amount"), zero))
        .cast(MONEY2).alias("payout_amount"),
    )


def payout_variance_by_employee(lines: DataFrame, payouts: DataFrame,
                                periods: DataFrame) -> DataFrame:
    """Per locked period and employee: computed payout against the payroll file, by part.

    ``lines`` are the computed payout lines (``payout_lines``).  Payroll lines
    of unknown (NULL) employees are left out, as in the earned-vs-paid check.
    Variances are paid minus computed (NULL as 0); ``status`` is 'match',
    'adjustment_differs' (earned agrees, adjustments do not) or
    'earned_differs'.
    """
    locked = dimension(periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id"))
    expected = lines.join(locked, "comp_period_id").select(
        "comp_period_id", "employee_id", "earned_amount", "adjustment_amount")
    paid = (
        payouts.where(F.col("employee_id").isNotNull())
        .join(locked, "comp_period_id")
        .groupBy("comp_period_id", "employee_id")
        .agg(F.sum(cents("earned_paid")).cast(MONEY2).alias("paid_earned"),
             F.sum(cents("adjustment_paid")).cast(MONEY2).alias("paid_adjustment"))
    )
    j = expected.join(paid, ["comp_period_id", "employee_id"], "full_outer")
    zero = F.lit(0).cast(MONEY2)
    ev = (F.coalesce("paid_earned", zero) - F.coalesce("earned_amount", zero)).cast(MONEY2)
    av = (F.coalesce("paid_adjustment", zero) - F.coalesce("adjustment_amount", zero)).cast(MONEY2)
    out = j.select(
        "comp_period_id", "employee_id",
        F.col("earned_amount").alias("computed_earned"), "paid_earned",
        F.col("adjustment_amount").alias("computed_adjustment"), "paid_adjustment",
        ev.alias("earned_variance"), av.alias("adjustment_variance"),
    )
    return out.withColumn(
        "payout_variance", (F.col("earned_variance") + F.col("adjustment_variance")).cast(MONEY2)
    ).withColumn(
        "status",
        F.when(F.col("earned_variance") != 0, F.lit("earned_differs"))
        .when(F.col("adjustment_variance") != 0, F.lit("adjustment_differs"))
        .otherwise(F.lit("match")),
    )


def commission_accrual(earnings: DataFrame, periods: DataFrame) -> DataFrame:
    """Per open period (no lock yet): the commission to accrue from credit so far.

    Sums the recomputed earnings of every credited rep; reps with no plan in
    force accrue nothing and are counted, so Finance sees what the estimate
    leaves out.  Every open period appears, with zeros when nothing is credited.
    """
    open_periods = dimension(periods.where(F.col("lock_ts").isNull()).select("comp_period_id"))
    per = earnings.groupBy("comp_period_id").agg(
        F.count(F.lit(1)).alias("_reps"),
        F.count(F.when(F.col("plan_id").isNull(), 1)).alias("_no_plan"),
        F.sum("new_business_credit").alias("_nb"),
        F.sum("overlay_credit").alias("_ov"),
        F.sum(F.coalesce(F.col("earned"), F.lit(0))).alias("_earned"),
    )
    zero2 = F.lit(0).cast(MONEY2)
    zero6 = F.lit(0).cast(CREDIT)
    return open_periods.join(per, "comp_period_id", "left").select(
        "comp_period_id",
        F.coalesce("_reps", F.lit(0)).cast("bigint").alias("credited_reps"),
        F.coalesce("_no_plan", F.lit(0)).cast("bigint").alias("reps_without_plan"),
        F.coalesce(F.col("_nb").cast(CREDIT), zero6).alias("new_business_credit"),
        F.coalesce(F.col("_ov").cast(CREDIT), zero6).alias("overlay_credit"),
        F.coalesce(F.col("_earned").cast(MONEY2), zero2).alias("accrued_earnings"),
    )


def check_earned_vs_paid(earnings: DataFrame, raw_employees: DataFrame, payouts: DataFrame,
                         periods: DataFrame) -> DataFrame:
    """Per locked period and employee, recomputed earnings that differ from earnings paid."""
    locked = dimension(periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id"))
    emp = rep_employee(raw_employees)
    expected = (
        earnings.join(locked, "comp_period_id")
        .join(emp, "rep_id", "inner")
        .groupBy("comp_period_id", "employee_id")
        .agg(F.sum(F.coalesce(F.col("earned"), F.lit(0))).cast(MONEY2).alias("expected"))
    )
    paid = (
        payouts.where(F.col("employee_id").isNotNull())
        .join(locked, "comp_period_id")
        .groupBy("comp_period_id", "employee_id")
        .agg(F.sum(cents("earned_paid")).cast(MONEY2).alias("paid"))
    )
    j = expected.join(paid, ["comp_period_id", "employee_id"], "full_outer")
    return j.where(~F.col("expected").eqNullSafe(F.col("paid")) | F.col("paid").isNull()).select(
        "comp_period_id", "employee_id", "expected", "paid",
        (F.col("paid") - F.col("expected")).cast(MONEY2).alias("difference"),
    )


def latest_reported(reported_earnings: DataFrame) -> DataFrame:
    """Reported earnings per period, rep, plan and component; of amounts reported anew only the latest counts."""
    return pick_first(
        reported_earnings, ["comp_period_id", "rep_id", "plan_id", "component"],
        [F.col("reported_ts").isNull(), newest_first("reported_ts"), *largest_first_nulls_last("earned")],
        ["earned"])


def reported_by_rep(reported_earnings: DataFrame, periods: DataFrame) -> DataFrame:
    """Reported earnings per locked period and rep."""
    locked = dimension(periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id"))
    return latest_reported(reported_earnings).join(locked, "comp_period_id").groupBy("comp_period_id", "rep_id").agg(
        F.coalesce(F.sum(cents("earned")), F.lit(0)).cast(MONEY2).alias("reported"))


def check_earnings_vs_plan(earnings: DataFrame, reported_earnings: DataFrame, periods: DataFrame) -> DataFrame:
    """Per locked period and rep, reported earnings that differ from the plan's recomputation.

    A missing side counts as 0.  ``status``: 'not_reported', 'not_recomputed' (no
    credit that a plan pays on) or 'differs'.
    """
    locked = dimension(periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id"))
    recomputed = earnings.join(locked, "comp_period_id").select(
        "comp_period_id", "rep_id", "plan_id",
        F.coalesce(F.col("earned"), F.lit(0)).cast(MONEY2).alias("recomputed"))
    j = recomputed.join(reported_by_rep(reported_earnings, periods), ["comp_period_id", "rep_id"], "full_outer")
    difference = F.coalesce("reported", F.lit(0)) - F.coalesce("recomputed", F.lit(0))
    status = (
        F.when(F.col("reported").isNull(), "not_reported")
        .when(F.col("recomputed").isNull(), "not_recomputed").otherwise("differs")
    )
    return j.where(difference != 0).select(
        "comp_period_id", "rep_id", "plan_id", "recomputed", "reported",
        difference.cast(MONEY2).alias("difference"), status.alias("status"))


def propose_true_ups(earnings: DataFrame, reported_earnings: DataFrame, adjustments: DataFrame,
                     periods: DataFrame) -> DataFrame:
    """Per rep, what locked periods owe after reported earnings and approved adjustments.

    A negative true-up was overpaid.  It lands in the earliest open period.
    """
    locked = dimension(periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id"))
    sides = {
        "recomputed": earnings.join(locked, "comp_period_id").select("rep_id", F.col("earned").alias("_v")),
        "reported": reported_by_rep(reported_earnings, periods).select("rep_id", F.col("reported").alias("_v")),
        "adjusted": approved_adjustments(adjustments).select("rep_id", cents("amount").alias("_v")),
    }
    parts = [df.select("rep_id", *[(F.col("_v") if s == name else F.lit(None)).cast(MONEY2).alias(s) for s in sides])
             for name, df in sides.items()]
    per_rep = reduce(DataFrame.unionByName, parts).groupBy("rep_id").agg(
        *[F.coalesce(F.sum(s), F.lit(0)).cast(MONEY2).alias(s) for s in sides])
    landing = periods.where(F.col("lock_ts").isNull()).orderBy("period_start", "comp_period_id").first()
    owed = F.col("recomputed") - F.col("reported") - F.col("adjusted")
    return per_rep.withColumn("true_up", owed.cast(MONEY2)).where("true_up != 0").withColumn(
        "landing_period_id", F.lit(landing and landing["comp_period_id"]).cast("string"))


def retro_change_impact(before: DataFrame, after: DataFrame,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per period and rep, the change in earnings between two calculations.

    ``before`` is the calculation with the HR data known at the period's lock,
    ``after`` the one with today's HR data.  A change is immaterial when it is
    at most the amount limit and at most the share limit of the payout before.
    """
    b = before.select("comp_period_id", "rep_id",
                      F.coalesce("earned", F.lit(0)).cast(MONEY2).alias("payout_before"))
    a = after.select("comp_period_id", "rep_id",
                     F.coalesce("earned", F.lit(0)).cast(MONEY2).alias("payout_after"))
    j = b.join(a, ["comp_period_id", "rep_id"], "full_outer")
    pb = F.coalesce(F.col("payout_before"), F.lit(0))
    pa = F.coalesce(F.col("payout_after"), F.lit(0))
    change = (pa - pb).cast(MONEY2)
    immaterial = (F.abs(change) <= F.lit(policy.retro_amount)) & (
        F.abs(change) * F.lit(100) <= F.abs(pb) * F.lit(policy.retro_pct)
    )
    return (
        j.select("comp_period_id", "rep_id", pb.cast(MONEY2).alias("payout_before"),
                 pa.cast(MONEY2).alias("payout_after"), change.alias("change"))
        .where(F.col("change") != 0)
        .withColumn("material", ~immaterial)
    )


def validate_plan_tiers(comp_plans: DataFrame) -> DataFrame:
    """Defects of the plan rate tables, per plan, component and defect.

    Tiers of a plan and component must start at zero, be contiguous, not
    overlap, pay no negative rate, and carry one cap, threshold and VP flag
    per plan.  The rate tables are a small dimension; windows run per plan.
    """
    t = comp_plans.distinct()
    w = Window.partitionBy("plan_id", "component").orderBy("tier_from", F.col("tier_to").asc_nulls_last())
    nxt = F.lead("tier_from").over(w)
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    steps = t.select(
        "plan_id", "component", "tier_from", "tier_to", "rate_pct",
        nxt.alias("_next_from"), has_next.alias("_has_next"),
    )
    keys = ["plan_id", "component"]
    gap = steps.where(F.col("_next_from").isNotNull() & (F.col("tier_to") < F.col("_next_from")))
    overlap = steps.where(
        (F.col("_next_from").isNotNull() & (F.col("tier_to") > F.col("_next_from")))
        | (F.col("tier_to").isNull() & F.col("_has_next"))
    )
    negative = steps.where(F.col("rate_pct") < 0)
    first = t.groupBy(*keys).agg(F.min("tier_from").alias("_f")).where(F.col("_f") != 0)
    plan_values = t.groupBy("plan_id").agg(
        F.count_distinct(
            F.coalesce(F.col("period_cap").cast("string"), F.lit("null")),
            F.coalesce(F.col("threshold").cast("string"), F.lit("null")),
            F.coalesce(F.col("is_vp_plus").cast("string"), F.lit("null")),
        ).alias("_variants")
    ).where(F.col("_variants") > 1)
    inconsistent = t.join(plan_values, "plan_id", "left_semi")

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("detail_count")).select(
            *keys, F.lit(name).alias("defect"), "detail_count"
        )

    parts = [
        first.select(*keys, F.lit("first_tier_not_zero").alias("defect"),
                     F.lit(1).cast("bigint").alias("detail_count")),
        count(gap, "gap"),
        count(overlap, "overlap"),
        count(negative, "negative_rate"),
        count(inconsistent, "inconsistent_plan_values"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
