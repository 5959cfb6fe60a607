"""What became of a locked period since its lock: changed inputs, earnings and assignments."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import cents, pct4
from compclose.operators.assignments import assignment_then_and_now, entered_on
from compclose.operators.calendar import assign_period, dimension
from compclose.operators.commission import CREDIT, CREDIT_OF_COMPONENT, REP, earned_on_plan, with_rates
from compclose.operators.credit import eligible_credit, with_assignment
from compclose.operators.curation import won_rows
from compclose.operators.earnings import COMPONENT_OF_SPLIT_TYPE, MONEY2

#: Tables that are audited, with their key, the date that puts a row into a period, and the rows that count.
AUDITED = {
    "raw_opportunities": ("oppty_id", "close_date", "row.is_closed_won"),
    "raw_invoices": ("invoice_line_id", "invoice_date", "true"),
    "raw_usage": ("usage_event_id", "usage_date", "true"),
}


def _locked(periods: DataFrame, *columns: str) -> DataFrame:
    return dimension(periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id", "lock_ts", *columns))


def changes_since_lock(rows: DataFrame, periods: DataFrame, key: str, date_col: str, counts: str) -> DataFrame:
    """Keys whose rows in a locked period differ now from those at its lock: comp_period_id, entity_id, change.

    A key's newest extract replaces all earlier ones.  Every row thus held its place from
    its own arrival to that of the key's next extract, which tells whether the period had
    it at the lock and whether it has it now.  So both states come from one table that is
    moved and sorted once, by key.  Only keys with an extract after the lock are compared.
    """
    values = [c for c in rows.columns if c not in (key, "ingest_ts")]
    ts, lock = F.col("ingest_ts"), F.col("lock_ts")
    latest_first = Window.partitionBy(key).orderBy(F.desc("ingest_ts"))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = F.lag("ingest_ts").over(latest_first)
    held = rows.where(F.col(key).isNotNull()).repartition(key).select(
        key, "ingest_ts", F.struct(*values).alias("row"), later.alias("_later"), F.first("ingest_ts").over(so_far).alias("_newest"),
    ).withColumn("upto", F.last(F.when(~F.col("_later").eqNullSafe(ts), F.col("_later")), ignorenulls=True).over(so_far))
    dated = held.withColumn("_date", F.col(f"row.{date_col}")).where(F.expr(counts))
    states = assign_period(dated, "_date", periods).join(_locked(periods), "comp_period_id").where(
        F.col("_newest") > lock).withColumn(
        "then", (ts <= lock) & (F.col("upto").isNull() | (F.col("upto") > lock))
    ).withColumn("now", F.col("upto").isNull()).where(F.col("then") | F.col("now"))
    per_row = states.groupBy(key, "comp_period_id", "row").agg(F.max("then").alias("then"), F.max("now").alias("now"))
    change = F.when(~F.max("then"), "added").when(~F.max("now"), "removed").when(
        F.max(F.col("then") != F.col("now")), "changed")
    return per_row.groupBy(key, "comp_period_id").agg(change.alias("change")).where("change is not null").select(
        "comp_period_id", F.col(key).alias("entity_id"), "change")


# ---------------------------------------------------------------- earnings

#: Credit on the deals and splits known at the lock, on all deals but only those splits, and on all of both.
STATES = ("at_lock", "late_deals", "now")


def credit_by_state(raw_opportunities: DataFrame, raw_splits: DataFrame, periods: DataFrame) -> DataFrame:
    """Credit of locked periods per rep and split type, one column per state of the inputs.

    A deal with k curated rows gives each split k times the sum of their amounts, so deals
    are summed before splits join them, and all states come from one pass over both tables.
    """
    won = won_rows(raw_opportunities).select("oppty_id", "close_date", cents("amount").alias("amount"), "ingest_ts")
    rows = assign_period(won, "close_date", periods).join(_locked(periods), "comp_period_id")
    known = F.col("ingest_ts") <= F.col("lock_ts")

    def worth(condition: Column) -> Column:
        amount = F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("decimal(20,2)")
        return (amount * F.count_if(condition).cast("decimal(9,0)")).cast("decimal(24,2)")

    deals = rows.groupBy("comp_period_id", "lock_ts", "oppty_id").agg(
        worth(known).alias("known"), worth(F.lit(True)).alias("whole"))
    splits = raw_splits.select("oppty_id", "rep_id", "split_type", pct4("split_pct").alias("pct"), "ingest_ts")
    pairs = deals.join(splits, "oppty_id")
    early = F.col("ingest_ts") <= F.col("lock_ts")
    share = F.col("pct") * F.lit(Decimal("0.01"))
    states = {"at_lock": F.when(early, F.col("known") * share), "late_deals": F.when(early, F.col("whole") * share),
              "now": F.col("whole") * share}
    return pairs.groupBy("comp_period_id", "rep_id", "split_type").agg(
        *[F.coalesce(F.sum(v), F.lit(0)).cast("decimal(38,8)").alias(s) for s, v in states.items()])


def earnings_bridge(credit: DataFrame, raw_employees: DataFrame, assignments: DataFrame, comp_plans: DataFrame,
                    periods: DataFrame) -> DataFrame:
    """Per locked period and rep, the step from earnings at the lock to earnings now, by cause.

    ``credit``: credit_by_state.
    """
    eligible = eligible_credit(credit, raw_employees, periods).where("eligible")
    sums = [F.coalesce(F.sum(F.when(F.col("split_type") == kind, F.col(state))), F.lit(0)).cast(CREDIT).alias(
        f"{state}_{component}") for state in STATES for kind, component in COMPONENT_OF_SPLIT_TYPE.items()]
    per_rep = eligible.groupBy(*REP).agg(*sums).join(_locked(periods, "period_end").drop("lock_ts"), "comp_period_id")
    planned = with_rates(with_assignment(per_rep, REP, assignments, "plan", "period_end", "plan_id"), comp_plans)
    earned = {s: F.coalesce(earned_on_plan({c: f"{s}_{c}" for c in CREDIT_OF_COMPONENT}), F.lit(0)).cast(MONEY2)
              for s in STATES}
    out = planned.select(*REP, *[v.alias(s) for s, v in earned.items()])
    return out.select(
        *REP, F.col("at_lock").alias("earned_at_lock"),
        (F.col("late_deals") - F.col("at_lock")).cast(MONEY2).alias("deal_effect"),
        (F.col("now") - F.col("late_deals")).cast(MONEY2).alias("split_effect"), F.col("now").alias("earned_now"),
    ).where("deal_effect != 0 or split_effect != 0")


# ---------------------------------------------------------------- assignments entered late

def retro_assignment_impact(credit: DataFrame, rep_credit: DataFrame, assignments: DataFrame, comp_plans: DataFrame,
                            periods: DataFrame) -> DataFrame:
    """Credit that moves between territories, and earnings that change, by assignments entered after the lock.

    ``credit``: credit rows; ``rep_credit``: eligible credit by component, per period and rep.
    """
    dated = assignments.withColumn("entered_on", entered_on())
    known = _locked(periods, "period_end").withColumn("locked_on", F.to_date("lock_ts")).drop("lock_ts")
    moved = ~F.col("value_at_lock").eqNullSafe(F.col("value_now"))
    output = [*REP, "kind", "value_at_lock", "value_now"]

    days = credit.where(F.col("rep_id").isNotNull()).groupBy(*REP, "close_date").agg(F.sum("credit").alias("credit"))
    territories = assignment_then_and_now(
        days.join(known, "comp_period_id"), [*REP, "close_date"], dated, "territory", "close_date", "locked_on")
    by_territory = territories.where(moved).withColumn("kind", F.lit("territory")).groupBy(*output).agg(
        F.coalesce(F.sum("credit"), F.lit(0)).cast(CREDIT).alias("amount"))

    plans = assignment_then_and_now(
        rep_credit.join(known, "comp_period_id"), REP, dated, "plan", "period_end", "locked_on").where(moved)

    def earned(plan: str) -> DataFrame:
        return with_rates(plans, comp_plans, plan).select(
            *output[:2], "value_at_lock", "value_now",
            F.when(F.col(plan).isNotNull(), earned_on_plan()).cast(MONEY2).alias("v"))

    sides = [earned("value_now"), earned("value_at_lock").withColumn("v", -F.col("v"))]
    by_plan = reduce(DataFrame.unionByName, sides).withColumn("kind", F.lit("plan")).groupBy(*output).agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast(CREDIT).alias("amount"))
    return by_territory.unionByName(by_plan).select(*output, "amount")
