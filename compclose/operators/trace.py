"""Dispute trace: every split of chosen deals with deal facts, HR status and credit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CREDIT = "decimal(38,6)"


def trace_deals(opportunities: DataFrame, credit: DataFrame, raw_employees: DataFrame,
                deal_ids=None) -> DataFrame:
    """Each curated row of a chosen deal, with every credit row of its period and deal.

    ``deal_ids`` is a list of ids (pushed down to the scans as an IN filter), a
    one-column DataFrame of ids (a semi join, for long dispute lists), or None
    for every deal.  Fan-out is kept: k deal copies with m split rows give
    k*k*k*m rows.  Each credit row meets every HR row of its rep, or none.
    """
    base = opportunities.select(
        "comp_period_id", "oppty_id", "account_id", "close_date",
        F.col("amount").alias("oppty_amount"),
    )
    c = credit.select(
        "comp_period_id", "oppty_id", "rep_id", "split_type", "split_pct",
        F.col("credit").cast(CREDIT).alias("credited_amount_proxy"),
    )
    if isinstance(deal_ids, DataFrame):
        ids = deal_ids.select(F.col(deal_ids.columns[0]).alias("oppty_id")).distinct()
        base = base.join(ids, "oppty_id", "left_semi")
        c = c.join(ids, "oppty_id", "left_semi")
    elif deal_ids is not None:
        wanted = list(deal_ids)
        base = base.where(F.col("oppty_id").isin(wanted))
        c = c.where(F.col("oppty_id").isin(wanted))
    hr = raw_employees.select("rep_id", "employee_id", "active_flag", "termination_date")
    return (
        base.join(c, ["comp_period_id", "oppty_id"], "inner")
        .join(hr, "rep_id", "left")
        .select(
            "comp_period_id", "oppty_id", "account_id", "close_date", "oppty_amount",
            "rep_id", "employee_id", "active_flag", "termination_date", "split_type",
            "split_pct", "credited_amount_proxy",
        )
    )


def deal_credit_lineage(raw_opportunities: DataFrame, raw_splits: DataFrame,
                        periods: DataFrame) -> DataFrame:
    """Every extracted row of every deal, with what that version did in the close.

    One row per raw deal row (repeated copies included).  ``version`` ranks a
    deal's distinct ingest times, 1 for the latest; copies share a version.
    A row is curated when it is flagged won and its close date lies in a
    period.  ``split_rows`` and ``split_pct_total`` describe the deal's raw
    split rows, and ``standalone_credit`` is the credit a curated row yields
    with those splits (amount times the percentage total over one hundred).
    The version window and the split summary are both keyed by deal, so no
    task holds more than one deal's rows at a time.
    """
    from compclose.functions.money import cents, pct4
    from compclose.operators.calendar import assign_period
    from pyspark.sql.window import Window

    rows = raw_opportunities.select(
        "oppty_id", "ingest_ts", "stage_name", "is_closed_won", "close_date",
        cents("amount").alias("amount"),
    )
    stamped = assign_period(rows, "close_date", periods, out_col="_period", how="left")
    won = F.coalesce(F.col("is_closed_won"), F.lit(False))
    version = F.dense_rank().over(Window.partitionBy("oppty_id").orderBy(F.desc("ingest_ts")))
    splits = raw_splits.groupBy("oppty_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(pct4("split_pct")).alias("_pct")
    )
    j = stamped.withColumn("version", version).join(splits, "oppty_id", "left")
    period = F.when(won, F.col("_period"))
    pct_total = F.col("_pct").cast("decimal(19,4)")
    return j.select(
        "oppty_id", "ingest_ts", F.col("version").cast("int").alias("version"),
        (F.col("version") == 1).alias("is_latest"),
        "stage_name", "is_closed_won", "close_date", "amount",
        period.alias("comp_period_id"),
        period.isNotNull().alias("curated"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("split_rows"),
        pct_total.alias("split_pct_total"),
        F.when(period.isNotNull(),
               F.col("amount").cast("decimal(20,2)") * pct_total * F.lit(Decimal("0.01")))
        .cast(CREDIT).alias("standalone_credit"),
    )
