"""Deals in US dollars, checked against their product lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import cents, trimmed
from compclose.operators.calendar import assign_period
from compclose.operators.curation import (
    largest_first_nulls_last, latest_opportunity_versions, newest_first, pick_first, won_rows,
)
from compclose.policy import DEFAULT_POLICY, Policy

RATE = "decimal(18,8)"
MONEY2 = "decimal(38,2)"


def daily_rates(fx_rates: DataFrame, periods: DataFrame) -> DataFrame:
    """The rate in force per currency and day, up to the calendar's last day.

    A day without a rate has the one before it; of several published for a day
    the latest counts.  One row per day turns the lookup into an equi-join.
    """
    known = fx_rates.where(F.col("usd_rate").isNotNull() & F.col("rate_date").isNotNull())
    best = pick_first(known, ["currency", "rate_date"],
                      [F.col("published_ts").isNull(), newest_first("published_ts"),
                       *largest_first_nulls_last("usd_rate")], ["usd_rate"])
    last_day = F.lit(periods.agg(F.max("period_end")).first()[0]).cast("date")
    until = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = best.withColumn("_until", until).withColumn(
        "_until", F.coalesce(F.date_sub("_until", 1), last_day))
    return spans.where(F.col("rate_date") <= F.col("_until")).select(
        F.col("currency").alias("_currency"),
        F.explode(F.sequence("rate_date", "_until")).alias("_rate_day"),
        F.round(F.col("usd_rate").cast("decimal(38,18)"), 8).cast(RATE).alias("_rate"))


def bookings_in_usd(raw_opportunities: DataFrame, lines: DataFrame, fx_rates: DataFrame,
                    periods: DataFrame) -> DataFrame:
    """Per won deal, its latest version and its product lines at the close date's rate.

    ``status``: 'equal'; 'rounding' when deal and lines agree before conversion;
    'mismatch' otherwise; NULL when a side or the rate is missing.
    """
    deals = assign_period(won_rows(latest_opportunity_versions(raw_opportunities)), "close_date", periods)
    deals = deals.select("oppty_id", "comp_period_id", "close_date", cents("amount").alias("amount"),
                         F.upper(trimmed("currency")).alias("currency"))
    rates = daily_rates(fx_rates, periods)
    deals = deals.join(rates, (F.col("currency") == F.col("_currency")) & (F.col("close_date") == F.col("_rate_day")),
                       "left").withColumn(
        "rate", F.when(F.col("currency") == "USD", F.lit(1).cast(RATE)).otherwise(F.col("_rate")))
    once = lines.groupBy(F.col("oppty_id").alias("_id"), "line_id").agg(F.max(cents("amount")).alias("_line"))
    in_usd = F.round(F.col("_line") * F.col("rate"), 2).cast("decimal(28,2)")
    deal = ["oppty_id", "comp_period_id", "currency", "rate", "amount"]
    totals = deals.join(once, F.col("oppty_id") == F.col("_id"), "left").groupBy(*deal).agg(
        F.sum("_line").alias("_lines"), F.sum(in_usd).cast(MONEY2).alias("lines_usd"))
    out = totals.withColumn("amount_usd", F.round(F.col("amount") * F.col("rate"), 2).cast(MONEY2)).withColumn(
        "difference", (F.col("amount_usd") - F.col("lines_usd")).cast(MONEY2))
    status = (
        F.when(F.col("difference").isNull(), F.lit(None).cast("string"))
        .when(F.col("difference") == 0, "equal")
        .when(F.col("_lines") == F.col("amount"), "rounding")
        .otherwise("mismatch")
    )
    return out.select("oppty_id", "comp_period_id", "currency", "rate", "amount_usd", "lines_usd",
                      "difference", status.alias("status"))


def fx_rounding_variance(in_usd: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The deals of ``bookings_in_usd`` that differ by currency rounding only, and whether within tolerance."""
    return in_usd.where(F.col("status") == "rounding").select(
        "comp_period_id", "oppty_id", "currency", "rate", "amount_usd", "lines_usd", "difference",
        (F.abs("difference") <= F.lit(policy.fx_tolerance)).alias("within_tolerance"))
