"""Close decisions: the exception log, variance classes, sign-off and go / no-go.

These reports combine the checks and the spine per period.  Where the close
has no record table for a decision input (issue acknowledgements,
explanations, Finance sign-offs), the operators take it as an optional
DataFrame; without it nothing counts as explained or approved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from compclose.functions.money import cents
from compclose.operators.calendar import assign_period, dimension
from compclose.policy import DEFAULT_POLICY, Policy

MONEY2 = "decimal(38,2)"
TOTAL = "decimal(38,6)"

# The failure-handling matrix: check name, blocking, action, owner.
ROUTING = [
    ("split_totals_100", True, "Fix source & re-snapshot", "RevOps"),
    ("effective_overlap", True, "Correct HRIS", "HR"),
    ("inactive_rep_credited", True, "Exclude impacted reps", "ICM"),
    ("late_usage", False, "Adjustment", "ICM"),
    ("duplicate_invoice_line_id", True, None, None),
]
ROUTING_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("blocking", T.BooleanType()),
    T.StructField("action", T.StringType()),
    T.StructField("owner", T.StringType()),
])


def routing_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ROUTING, ROUTING_SCHEMA)


def exception_log(failures: dict[str, DataFrame], routing: DataFrame) -> DataFrame:
    """One log of failure rows, each with its blocking flag, action and owner.

    ``failures`` maps a check name to a DataFrame with ``comp_period_id`` and
    ``entity_id``.  The routing matrix is a fixed handful of rows.
    """
    parts = [
        df.select(F.lit(name).alias("check_name"),
                  F.col("comp_period_id").cast("string"), F.col("entity_id").cast("string"))
        for name, df in failures.items()
    ]
    log = reduce(DataFrame.unionByName, parts)
    return log.join(F.broadcast(routing), "check_name", "left").select(
        "check_name", "comp_period_id", "entity_id", "blocking", "action", "owner"
    )


def period_payout(payouts: DataFrame) -> DataFrame:
    line = F.coalesce(cents("earned_paid"), F.lit(0)) + F.coalesce(cents("adjustment_paid"), F.lit(0))
    return payouts.groupBy("comp_period_id").agg(F.sum(line).cast(MONEY2).alias("payout_total"))


def classify_variances(spine: DataFrame, payouts: DataFrame,
                       explanations: DataFrame | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each spine variance per period as 'acceptable', 'investigate' or 'blocking'.

    Order of the rules: zero is acceptable; material (at least the material
    amount, or above the material share of period payout) is blocking; a
    documented variance within the documented share of payout, or one Finance
    approved, is acceptable; everything else is investigated.  ``explanations``
    (comp_period_id, stage, reason_code, finance_approved) documents variances.
    """
    v = spine.where(F.col("stage_order") > 1).select(
        "comp_period_id", "stage", "variance_to_prev"
    )
    v = v.join(period_payout(payouts), "comp_period_id", "left")
    if explanations is not None:
        e = explanations.groupBy("comp_period_id", "stage").agg(
            F.lit(True).alias("_documented"),
            F.max(F.coalesce(F.col("finance_approved"), F.lit(False))).alias("_approved"),
        )
        v = v.join(e, ["comp_period_id", "stage"], "left")
    else:
        v = v.withColumn("_documented", F.lit(None).cast("boolean")).withColumn(
            "_approved", F.lit(None).cast("boolean"))
    size = F.abs(F.col("variance_to_prev"))
    material = (size >= F.lit(policy.material_amount)) | F.coalesce(
        size * 100 > F.col("payout_total") * F.lit(policy.material_pct), F.lit(False))
    documented_small = F.coalesce(F.col("_documented"), F.lit(False)) & F.coalesce(
        size * 100 <= F.col("payout_total") * F.lit(policy.documented_variance_pct), F.lit(False))
    cls = (
        F.when(F.col("variance_to_prev").isNull(), F.lit("investigate"))
        .when(size == 0, F.lit("acceptable"))
        .when(material, F.lit("blocking"))
        .when(documented_small | F.coalesce(F.col("_approved"), F.lit(False)), F.lit("acceptable"))
        .otherwise(F.lit("investigate"))
    )
    return v.select(
        "comp_period_id", "stage", F.col("variance_to_prev").alias("variance"), "payout_total",
        cls.alias("classification"),
    )


def signoff_status(spine: DataFrame, periods: DataFrame, variances: DataFrame, explanations: DataFrame,
                   missing_accruals: DataFrame) -> DataFrame:
    """Per period: spine stages present, unexplained variances, accrual approval and completeness.

    ``variances``: comp_period_id, stage, entity_id and variance; ``explanations``: the
    newest one of each.  A variance is explained once its newest explanation names a
    reason other than 'UNEXPLAINED'.
    """
    stages = spine.groupBy("comp_period_id").agg(F.count_if(F.col("row_count") > 0).alias("_stages"))
    explained = explanations.where((F.col("reason_code") != "") & (F.col("reason_code") != "UNEXPLAINED"))
    open_ = variances.where(F.col("variance").isNull() | (F.col("variance") != 0)).join(
        explained, ["comp_period_id", "stage", "entity_id"], "left_anti").groupBy("comp_period_id").agg(
        F.count(F.lit(1)).alias("_open"))
    missing = missing_accruals.select("comp_period_id", F.lit(True).alias("_missing"))
    out = dimension(periods.select("comp_period_id", "lock_ts"))
    for part in (stages, open_, missing):
        out = out.join(part, "comp_period_id", "left")
    present, unexplained = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_stages", "_open"))
    approved = F.col("_missing").isNull()
    return out.select(
        "comp_period_id", present.alias("stages_present"), unexplained.alias("unexplained_variances"),
        approved.alias("accrual_approved"), F.col("lock_ts").isNotNull().alias("is_locked"),
        ((present == 3) & (unexplained == 0) & approved).alias("signoff_complete"),
    )


def go_no_go(periods: DataFrame, split_failures: DataFrame, inactive_failures: DataFrame,
             duplicate_invoice_rows: DataFrame, issues: DataFrame) -> DataFrame:
    """Per period: GO only when no blocking check fails and no material issue is open.

    ``duplicate_invoice_rows`` are raw invoice rows of repeated keys; a key is
    counted in each period holding one of its copies, the missing key like any
    other.  ``issues`` (comp_period_id, blocker) are the open ones that block:
    'material_issue', or 'unacknowledged_issue' until Finance acknowledged it.
    """
    split_n = split_failures.groupBy("comp_period_id").agg(F.count(F.lit(1)).alias("_split"))
    inactive_n = inactive_failures.groupBy("comp_period_id").agg(F.count(F.lit(1)).alias("_inactive"))
    dup = assign_period(duplicate_invoice_rows.select("invoice_line_id", "invoice_date"),
                        "invoice_date", periods)
    dup_n = dup.groupBy("comp_period_id").agg(F.count_distinct(F.struct("invoice_line_id")).alias("_dup"))
    out = (
        dimension(periods.select("comp_period_id"))
        .join(split_n, "comp_period_id", "left")
        .join(inactive_n, "comp_period_id", "left")
        .join(dup_n, "comp_period_id", "left")
    )
    kinds = {"_mat": "material_issue", "_unack": "unacknowledged_issue"}
    out = out.join(issues.groupBy("comp_period_id").agg(
        *[F.count_if(F.col("blocker") == kind).alias(c) for c, kind in kinds.items()]), "comp_period_id", "left")
    c = {k: F.coalesce(F.col(k), F.lit(0)).cast("bigint") for k in
         ["_split", "_inactive", "_dup", "_mat", "_unack"]}
    blocking = c["_split"] + c["_inactive"] + c["_dup"]
    return out.select(
        "comp_period_id",
        c["_split"].alias("split_total_failures"),
        c["_inactive"].alias("inactive_rep_failures"),
        c["_dup"].alias("duplicate_invoice_keys"),
        c["_mat"].alias("open_material_issues"),
        c["_unack"].alias("unacknowledged_issues"),
        F.when((blocking == 0) & (c["_mat"] == 0) & (c["_unack"] == 0), F.lit("GO"))
        .otherwise(F.lit("NO_GO")).alias("decision"),
    )


FULL_STAGES = ["BOOKINGS", "STAGED", "CREDITED", "EARNED", "PAID"]


def recon_spine_full(bookings: DataFrame, staged: DataFrame, credited: DataFrame,
                     earned: DataFrame, reported: DataFrame, paid: DataFrame,
                     approved_adjustments: DataFrame, periods: DataFrame) -> DataFrame:
    """Five-stage spine per period with each total against the stage before and its expectation.

    Inputs are per-period totals (comp_period_id, row_count, total_amount).
    Bookings, Staged and Credited compare deal value with the stage before.
    Earned is commission, so it is compared with what the commission system ``reported``;
    Paid is expected to equal Earned plus approved adjustments.
    """
    totals = [bookings, staged, credited, earned, paid]
    parts = []
    for i, (name, t) in enumerate(zip(FULL_STAGES, totals), start=1):
        parts.append(
            dimension(periods.select("comp_period_id")).join(t, "comp_period_id", "left").select(
                "comp_period_id", F.lit(name).alias("stage"), F.lit(i).alias("stage_order"),
                F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                F.col("total_amount").cast(TOTAL).alias("total_amount"),
            )
        )
    s = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("comp_period_id").orderBy("stage_order")
    s = s.withColumn("_prev", F.lag("total_amount").over(w))
    exp_earned = reported.select("comp_period_id", F.col("total_amount").alias("_exp_earned"))
    adj = approved_adjustments.select("comp_period_id", F.col("total_amount").alias("_adj"))
    s = s.join(exp_earned, "comp_period_id", "left").join(adj, "comp_period_id", "left")
    earned_total = F.max(F.when(F.col("stage") == "EARNED", F.col("total_amount"))).over(
        Window.partitionBy("comp_period_id"))
    expected = (
        F.when(F.col("stage") == "EARNED", F.col("_exp_earned"))
        .when(F.col("stage") == "PAID", earned_total + F.coalesce(F.col("_adj"), F.lit(0)))
        .otherwise(F.col("_prev"))
    ).cast(TOTAL)
    return s.select(
        "comp_period_id", "stage", F.col("stage_order").cast("int"), "row_count", "total_amount",
        (F.col("total_amount") - F.col("_prev")).cast(TOTAL).alias("variance_to_prev"),
        expected.alias("expected_total"),
        (F.col("total_amount") - expected).cast(TOTAL).alias("variance_to_expected"),
    )
