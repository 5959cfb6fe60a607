"""Deals as they stood when their period was locked, against how they stand now.

Credit is not spread out to rows here: a deal with k curated rows and n splits has
k * k * n credit rows, worth k * (sum of amounts) * (sum of percentages) / 100.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compclose.functions.money import cents, pct4
from compclose.operators.calendar import assign_period, dimension
from compclose.operators.curation import won_rows
from compclose.operators.recon import STAGES, TOTAL, stack_spine, stage_rows
from compclose.policy import DEFAULT_POLICY, Policy

KEYS = ["comp_period_id", "oppty_id"]


def deals_of_locked_periods(raw_opportunities: DataFrame, periods: DataFrame, at_lock: bool) -> DataFrame:
    """Won deal rows of locked periods; ``as_of`` is the lock, or NULL for today's state.

    At the lock, rows ingested later are left out.
    """
    locks = periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id", "lock_ts")
    won = won_rows(raw_opportunities).select("oppty_id", "close_date", "amount", "ingest_ts")
    rows = assign_period(won, "close_date", periods).join(dimension(locks), "comp_period_id")
    if at_lock:
        rows = rows.where(F.col("ingest_ts") <= F.col("lock_ts"))
    as_of = F.col("lock_ts") if at_lock else F.lit(None).cast("timestamp_ntz")
    return rows.select(*KEYS, cents("amount").alias("amount"), as_of.alias("as_of"))


def deal_states(deals: DataFrame, raw_splits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per period and deal: rows, amount, credit rows, credit and the fault of its splits.

    Splits ingested after a deal's ``as_of`` do not count.  ``fault`` is
    'no_splits' without any percentage, 'split_totals' when those of a split type
    miss the target, else NULL.
    """
    deal = deals.groupBy(*KEYS, "as_of").agg(F.count(F.lit(1)).alias("deal_rows"), F.sum("amount").alias("amount"))
    splits = raw_splits.select(F.col("oppty_id").alias("_id"), "split_type", pct4("split_pct").alias("_pct"),
                               F.col("ingest_ts").alias("_ts"))
    known = F.col("as_of").isNull() | (F.col("_ts") <= F.col("as_of"))
    per_type = (
        deal.join(splits, (F.col("oppty_id") == F.col("_id")) & known, "left")
        .groupBy(*KEYS, "deal_rows", "amount", "split_type")
        .agg(F.count("_id").alias("_n"), F.sum("_pct").alias("_pct"))
    )
    off = F.abs(F.col("_pct") * F.col("deal_rows") - F.lit(policy.split_target)) > F.lit(policy.split_tolerance)
    per_deal = per_type.groupBy(*KEYS, "deal_rows", "amount").agg(
        F.sum("_n").alias("_n"), F.sum("_pct").alias("_pct"), F.max(F.coalesce(off, F.lit(False))).alias("_off"))
    copies = (F.col("amount") * F.col("deal_rows").cast("decimal(10,0)")).cast("decimal(20,2)")
    return per_deal.select(
        *KEYS, "deal_rows", "amount", (F.col("deal_rows") * F.col("deal_rows") * F.col("_n")).alias("credit_rows"),
        (copies * F.col("_pct").cast("decimal(13,4)") * F.lit(Decimal("0.01"))).cast(TOTAL).alias("credit"),
        F.when(F.col("_pct").isNull(), "no_splits").when(F.col("_off"), "split_totals").alias("fault"))


def recon_at_lock(raw_opportunities: DataFrame, raw_splits: DataFrame, periods: DataFrame) -> DataFrame:
    """The reconciliation spine of every locked period on the rows ingested by its lock."""
    locked = periods.where(F.col("lock_ts").isNotNull())
    deals = deals_of_locked_periods(raw_opportunities, periods, at_lock=True)
    states = deal_states(deals, raw_splits)
    count = F.count(F.lit(1))
    totals = [
        deals.groupBy("comp_period_id").agg(count.alias("row_count"), F.sum("amount").alias("total_amount")),
        states.groupBy("comp_period_id").agg(
            F.sum("deal_rows").alias("row_count"), F.sum("amount").alias("total_amount")),
        states.groupBy("comp_period_id").agg(
            F.sum("credit_rows").alias("row_count"), F.sum("credit").alias("total_amount")),
    ]
    stages = [stage_rows(t, locked, name, ["comp_period_id"]) for t, name in zip(totals, STAGES)]
    return stack_spine(stages, ["comp_period_id"]).select(
        "comp_period_id", "stage", "stage_order", "row_count", "total_amount", "variance_to_prev")


def followup_quarantined_deals(raw_opportunities: DataFrame, raw_splits: DataFrame,
                               periods: DataFrame) -> DataFrame:
    """Deals whose splits were missing or wrong at the lock, with their fault and credit now."""
    then = deal_states(deals_of_locked_periods(raw_opportunities, periods, True), raw_splits)
    now = deal_states(deals_of_locked_periods(raw_opportunities, periods, False), raw_splits).select(
        F.col("comp_period_id").alias("_p"), F.col("oppty_id").alias("_d"), F.col("fault").alias("fault_now"),
        F.col("credit").alias("credit_now"))
    same = (F.col("comp_period_id") == F.col("_p")) & F.col("oppty_id").eqNullSafe(F.col("_d"))
    return then.where(F.col("fault").isNotNull()).join(now, same, "left").select(
        *KEYS, "fault", "fault_now", F.col("credit").alias("credit_at_lock"), "credit_now")
