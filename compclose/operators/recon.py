"""Reconciliation: control totals from raw bookings to credited value.

Each stage is a per-period aggregate; the spine stacks the stages and takes
each total's variance to the stage before.  Windows run only over the
aggregated stage rows (three per period), partitioned by period, never over
fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import cents
from compclose.operators.calendar import assign_period, dimension
from compclose.operators.curation import won_rows

TOTAL = "decimal(38,6)"
STAGES = {
    "SFDC_CLOSED_WON_RAW": 1,
    "CURATED_OPPORTUNITY_FACT": 2,
    "CREDITED_SPLIT_PROXY": 3,
}


def stage_rows(per_period: DataFrame, periods: DataFrame, stage: str, keys: list[str]) -> DataFrame:
    """Fill a stage's per-period totals out to every period (count 0, total NULL)."""
    grid = dimension(periods.select("comp_period_id"))
    if keys != ["comp_period_id"]:
        # Extra keys: only combinations present in ``per_period`` exist.
        return per_period.select(
            *keys, F.lit(stage).alias("stage"),
            F.col("row_count").cast("bigint"), F.col("total_amount").cast(TOTAL),
        )
    return grid.join(per_period, "comp_period_id", "left").select(
        "comp_period_id",
        F.lit(stage).alias("stage"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.col("total_amount").cast(TOTAL).alias("total_amount"),
    )


def _totals(df: DataFrame, value, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(value).alias("total_amount")
    )


def bookings_total(raw_opportunities: DataFrame, periods: DataFrame,
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Stage 1: raw won rows by close date, every copy, amounts in cents.

    Reads the raw extract, never curated output, so curation losses show up
    as a variance.
    """
    k = ["comp_period_id", *keys]
    won = won_rows(raw_opportunities).select("close_date", "amount", *keys)
    stamped = assign_period(won, "close_date", periods)
    return stage_rows(_totals(stamped, cents("amount"), k), periods, "SFDC_CLOSED_WON_RAW", k)


def curated_total(opportunities: DataFrame, periods: DataFrame,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Stage 2: curated deal rows per period."""
    k = ["comp_period_id", *keys]
    return stage_rows(_totals(opportunities, F.col("amount"), k), periods,
                  "CURATED_OPPORTUNITY_FACT", k)


def credited_total(credit: DataFrame, periods: DataFrame,
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Stage 3: credit rows per period, all types and reps, eligible or not."""
    k = ["comp_period_id", *keys]
    return stage_rows(_totals(credit, F.col("credit"), k), periods, "CREDITED_SPLIT_PROXY", k)


def stack_spine(stages: list[DataFrame], keys: list[str]) -> DataFrame:
    """Stack stage rows and add ``stage_order`` and ``variance_to_prev``."""
    order = F.lit(99)
    for name, i in reversed(list(STAGES.items())):
        order = F.when(F.col("stage") == name, F.lit(i)).otherwise(order)
    # Dealt out by key here: the partitions of a union change when Spark finds a stage empty while it runs.
    stacked = reduce(DataFrame.unionByName, stages).withColumn("stage_order", order.cast("int")).repartition(*keys)
    w = Window.partitionBy(*keys).orderBy("stage_order")
    return stacked.withColumn(
        "variance_to_prev",
        (F.col("total_amount") - F.lag("total_amount").over(w)).cast(TOTAL),
    )


def recon_spine(raw_opportunities: DataFrame, opportunities: DataFrame, credit: DataFrame,
                periods: DataFrame) -> DataFrame:
    """Three stage rows per period with each stage's variance to the one before."""
    stages = [
        bookings_total(raw_opportunities, periods),
        curated_total(opportunities, periods),
        credited_total(credit, periods),
    ]
    return stack_spine(stages, ["comp_period_id"]).select(
        "comp_period_id", "stage", "stage_order", "row_count", "total_amount",
        "variance_to_prev",
    )


def recon_spine_by_currency(raw_opportunities: DataFrame, opportunities: DataFrame,
                            credit: DataFrame, periods: DataFrame) -> DataFrame:
    """The spine with deal currency as an extra key (as stored; NULL its own value).

    Every (period, currency) with a raw won row gets all three stages.  The
    three stage aggregates are stacked once and widened per key with
    conditional sums, so no stage is read twice and the variances come from
    the wide row without a window.
    """
    keys = ["comp_period_id", "currency"]
    stages = [
        bookings_total(raw_opportunities, periods, ("currency",)),
        curated_total(opportunities, periods, ("currency",)),
        credited_total(credit, periods, ("currency",)),
    ]
    stacked = reduce(DataFrame.unionByName, [
        s.select(*keys, F.lit(i).alias("_o"), "row_count", "total_amount")
        for i, s in enumerate(stages, start=1)
    ])
    per_stage = []
    for i in range(1, len(stages) + 1):
        this = F.col("_o") == i
        per_stage += [F.sum(F.when(this, F.col("row_count"))).alias(f"_n{i}"),
                      F.sum(F.when(this, F.col("total_amount"))).alias(f"_t{i}")]
    wide = stacked.groupBy(*keys).agg(
        F.max(F.col("_o") == 1).alias("_raw"), *per_stage
    ).where(F.col("_raw"))
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("stage"),
            F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col(f"_t{i}").cast(TOTAL).alias("total_amount"),
            (F.col(f"_t{i}") - F.col(f"_t{i - 1}")).cast(TOTAL).alias("variance_to_prev")
            if i > 1 else F.lit(None).cast(TOTAL).alias("variance_to_prev"),
        )
        for name, i in STAGES.items()
    ])
    return wide.select(*keys, F.explode(rows).alias("_s")).select(*keys, "_s.*")


def recon_drilldown(opportunities: DataFrame, credit: DataFrame) -> DataFrame:
    """Per curated deal, staged amount against credited amount where they differ.

    A period's variances add up to its credited minus curated spine totals.
    """
    keys = ["comp_period_id", "oppty_id"]
    staged = opportunities.groupBy(*keys).agg(
        F.sum("amount").cast("decimal(38,2)").alias("staged_amount")
    )
    credited = credit.groupBy(*keys).agg(F.sum("credit").alias("_credited"))
    j = staged.join(credited, keys, "left")
    variance = F.coalesce(F.col("_credited"), F.lit(0)) - F.coalesce(
        F.col("staged_amount"), F.lit(0)
    )
    return (
        j.select(
            *keys, "staged_amount",
            F.col("_credited").cast(TOTAL).alias("credited_amount"),
            variance.cast(TOTAL).alias("variance"),
            (variance != 0).alias("_nz"),
        )
        .where("_nz")
        .drop("_nz")
    )


def bookings_period_over_period(opportunities: DataFrame, periods: DataFrame) -> DataFrame:
    """Curated bookings per period against the period immediately before.

    The window runs over one row per period (the calendar), ordered by start.
    """
    booked = opportunities.groupBy("comp_period_id").agg(F.sum("amount").alias("_b"))
    p = dimension(periods.select("comp_period_id", "period_start"))
    j = p.join(booked, "comp_period_id", "left").select(
        "comp_period_id", "period_start",
        F.coalesce("_b", F.lit(0)).cast("decimal(38,2)").alias("booked"),
    )
    w = Window.orderBy("period_start", "comp_period_id")
    j = j.withColumn("prev_booked", F.lag("booked").over(w).cast("decimal(38,2)"))
    change = (F.col("booked") - F.col("prev_booked")).cast("decimal(38,2)")
    return j.select(
        "comp_period_id", "booked", "prev_booked", change.alias("change"),
        F.when(
            F.col("prev_booked") != 0,
            F.lit(100.0) * change.cast("double") / F.col("prev_booked").cast("double"),
        ).alias("change_pct"),
    )


def top_accounts_by_bookings(opportunities: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` accounts with the largest curated bookings per period."""
    per = (
        opportunities.where(F.col("account_id").isNotNull())
        .groupBy("comp_period_id", "account_id")
        .agg(
            F.sum("amount").cast("decimal(38,2)").alias("booked"),
            F.count(F.lit(1)).alias("deal_rows"),
        )
        .where(F.col("booked").isNotNull())
    )
    w = Window.partitionBy("comp_period_id").orderBy(F.desc("booked"), F.asc("account_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("comp_period_id", "rank", "account_id", "booked", "deal_rows")
    )


def account_of_customer(account_map: DataFrame) -> DataFrame:
    """Each customer's account: the mapping with the latest mapped_ts (ties: smallest account)."""
    from compclose.operators.curation import newest_first, pick_first

    m = account_map.where(F.col("account_id").isNotNull())
    return pick_first(
        m, ["customer_external_id"], [newest_first("mapped_ts"), F.col("account_id")],
        ["account_id"],
    )


def bookings_vs_billing_recon(opportunities: DataFrame, raw_invoices: DataFrame,
                              account_map: DataFrame, periods: DataFrame) -> DataFrame:
    """Curated bookings against invoiced amounts per CRM account and period."""
    keys = ["comp_period_id", "account_id"]
    booked = opportunities.groupBy(*keys).agg(F.sum("amount").alias("_booked"))
    inv = assign_period(
        raw_invoices.select("customer_external_id", "invoice_date", "amount"),
        "invoice_date", periods,
    )
    acct = account_of_customer(account_map)
    # Pre-aggregate per customer before mapping, so a hot customer is reduced map-side.
    per_cust = inv.groupBy("comp_period_id", "customer_external_id").agg(
        F.sum(cents("amount")).alias("_inv")
    )
    invoiced = (
        per_cust.join(acct, "customer_external_id", "left")
        .groupBy(*keys).agg(F.sum("_inv").alias("_invoiced"))
    )
    j = booked.join(
        invoiced,
        (booked["comp_period_id"] == invoiced["comp_period_id"])
        & booked["account_id"].eqNullSafe(invoiced["account_id"]),
        "full_outer",
    )
    b = F.coalesce(F.col("_booked"), F.lit(0)).cast("decimal(38,2)")
    i = F.coalesce(F.col("_invoiced"), F.lit(0)).cast("decimal(38,2)")
    return j.select(
        F.coalesce(booked["comp_period_id"], invoiced["comp_period_id"]).alias("comp_period_id"),
        F.when(booked["comp_period_id"].isNotNull(), booked["account_id"])
        .otherwise(invoiced["account_id"]).alias("account_id"),
        b.alias("booked"), i.alias("invoiced"), (i - b).cast("decimal(38,2)").alias("difference"),
    )


def billing_vs_usage_recon(raw_invoices: DataFrame, raw_usage: DataFrame,
                           periods: DataFrame) -> DataFrame:
    """Invoiced amounts against metered usage per customer and period."""
    from compclose.functions.money import amount4

    keys = ["comp_period_id", "customer_external_id"]
    inv = assign_period(
        raw_invoices.select("customer_external_id", "invoice_date", "amount"),
        "invoice_date", periods,
    ).groupBy(*keys).agg(F.sum(cents("amount")).alias("_inv"))
    use = assign_period(
        raw_usage.select("customer_external_id", "usage_date", "usage_amount"),
        "usage_date", periods,
    ).groupBy(*keys).agg(F.sum(amount4("usage_amount")).alias("_use"))
    j = inv.join(
        use,
        (inv["comp_period_id"] == use["comp_period_id"])
        & inv["customer_external_id"].eqNullSafe(use["customer_external_id"]),
        "full_outer",
    )
    i = F.coalesce(F.col("_inv"), F.lit(0)).cast("decimal(38,2)")
    u = F.coalesce(F.col("_use"), F.lit(0)).cast("decimal(38,4)")
    return j.select(
        F.coalesce(inv["comp_period_id"], use["comp_period_id"]).alias("comp_period_id"),
        F.when(inv["comp_period_id"].isNotNull(), inv["customer_external_id"])
        .otherwise(use["customer_external_id"]).alias("customer_external_id"),
        i.alias("invoiced"), u.alias("usage"), (i - u).cast("decimal(38,4)").alias("difference"),
    )
