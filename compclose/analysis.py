"""Reports that explain the close: why earnings, credit and variances are what they are.

Entry points like those in ``jobs``: ``report(spark, data_dir) -> DataFrame`` over whole
tables.  Reports that keep records write them under the session's shared output root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compclose.operators import commission, credit, curation, earnings, matching, recon, since_lock
from compclose.plans import replay
from compclose.sources.schemas import SCHEMAS
from compclose.sources.sinks import new_output_dir, workspace_root, write_parquet
from compclose.sources.tables import Tables
from compclose.streaming import silence


def _credit_rows(t: Tables) -> DataFrame:
    return credit.credit_from_raw_splits(
        t.raw_splits, curation.curate_opportunities(t.raw_opportunities, t.comp_periods))


def _rep_credit(by_split_type: DataFrame, t: Tables) -> DataFrame:
    """Eligible credit by component, per period and rep, from sums per split type."""
    return earnings.rep_period_credit(credit.eligible_credit(by_split_type, t.raw_employees, t.comp_periods))


def _earnings(t: Tables) -> DataFrame:
    rep_credit = _rep_credit(credit.credit_by_rep(_credit_rows(t)), t)
    return earnings.earnings_from_credit(rep_credit, t.rep_assignments, t.comp_plans, t.comp_periods)


def deal_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which deal earned which commission, adding up to each rep's earnings."""
    t = Tables(spark, data_dir)
    workspace_root(spark)
    # Deals and earnings both start here; kept once, the credit rows are made once.
    deals = commission.credit_by_deal(_credit_rows(t)).checkpoint()
    earned = earnings.earnings_from_credit(
        _rep_credit(commission.deal_credit_by_rep(deals), t), t.rep_assignments, t.comp_plans, t.comp_periods)
    return commission.deal_commission(deals, earned, t.comp_plans)


def model_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each period would have cost with the reps of one plan paid by another."""
    t = Tables(spark, data_dir)
    return commission.model_plan_change(_earnings(t), t.comp_plans)


def earnings_variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combinations of rep, plan, component and territory behind each period's earnings variance."""
    t = Tables(spark, data_dir)
    workspace_root(spark)
    base = commission.earnings_variances(_earnings(t), t.reported_earnings, t.comp_plans, t.rep_assignments,
                                         t.comp_periods).checkpoint()
    return commission.variance_drivers(base, t.comp_periods)


def changes_since_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals, billing lines and usage events of locked periods that were added, removed or changed since."""
    t = Tables(spark, data_dir)
    parts = []
    for name, (key, date, counts) in since_lock.AUDITED.items():
        found = since_lock.changes_since_lock(getattr(t, name), t.comp_periods, key, date, counts)
        parts.append(found.select("comp_period_id", F.lit(name).alias("table_name"), "entity_id", "change"))
    return reduce(DataFrame.unionByName, parts)


def earnings_bridge_since_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a locked period's earnings would differ today: by late deals or by late splits."""
    t = Tables(spark, data_dir)
    by_state = since_lock.credit_by_state(t.raw_opportunities, t.raw_splits, t.comp_periods)
    return since_lock.earnings_bridge(by_state, t.raw_employees, t.rep_assignments, t.comp_plans, t.comp_periods)


def retro_assignment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and earnings that change by assignments entered after the lock, also written as adjustments.

    A changed plan owes the rep the difference in earnings.  A changed territory moves
    credit, which nobody is paid by territory for, so its adjustment is for the record: 0.
    """
    t = Tables(spark, data_dir)
    rows = _credit_rows(t)
    out = new_output_dir(spark, "retro_assignments")
    found = since_lock.retro_assignment_impact(
        rows, _rep_credit(credit.credit_by_rep(rows), t), t.rep_assignments, t.comp_plans, t.comp_periods)
    write_parquet(found, f"{out}/impact")
    written = spark.read.schema(found.schema).parquet(f"{out}/impact")
    landing = t.comp_periods.where(F.col("lock_ts").isNull()).orderBy("period_start", "comp_period_id").first()
    known = F.concat_ws("", F.lit("from "), F.coalesce("value_at_lock", F.lit("none")), F.lit(" to "),
                        F.coalesce("value_now", F.lit("none")), F.lit(" in "), F.col("comp_period_id"),
                        F.lit(", "), F.col("amount").cast("string"))
    values = {
        "adjustment_id": F.xxhash64(*found.columns), "comp_period_id": F.lit(landing and landing["comp_period_id"]),
        "rep_id": F.col("rep_id"), "reason_code": F.concat(F.lit("RETRO_"), F.upper("kind")),
        "amount": F.when(F.col("kind") == "plan", F.col("amount")).otherwise(0), "approved": F.lit(False),
        "created_ts": F.localtimestamp(), "note": known,
    }
    write_parquet(written.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in SCHEMAS["adjustments"]]), f"{out}/adjustments")
    return written


def replay_close_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Record a run for each locked period that ``store`` lacks, replay all, and tell which would differ today.

    ``store`` keeps the runs of all calls that name it (by default a new folder).
    """
    t = Tables(spark, data_dir)
    runs = replay.RunStore(spark, store or new_output_dir(spark, "recorded_runs"))
    runs.record(t)
    return runs.replay(t)


def match_timing_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing-against-usage variances less what a neighbouring period makes good."""
    t = Tables(spark, data_dir)
    return matching.match_timing_variances(
        recon.billing_vs_usage_recon(t.raw_invoices, t.raw_usage, t.comp_periods), t.comp_periods)


def suggest_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known ids that unknown customer and rep ids were probably meant to be."""
    t = Tables(spark, data_dir)
    uses = matching.ids_in_use([
        ("customer", t.raw_usage, "customer_external_id"), ("customer", t.raw_invoices, "customer_external_id"),
        ("rep", t.raw_splits, "rep_id")])
    known = matching.ids_in_use([
        ("customer", t.account_map, "customer_external_id"), ("rep", t.raw_employees, "rep_id")])
    return matching.suggest_id_matches(uses, known.select("kind", "id"))


def stream_silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: customers whose usage feed stayed silent for more than 48 hours."""
    root = new_output_dir(spark, "stream_silent_customers")
    silence.stream_silent_customers(spark, data_dir, f"{root}/sink", f"{root}/checkpoint")
    return silence.read_silences(spark, f"{root}/sink")
