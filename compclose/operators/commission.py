"""Commission taken apart: which deals earned it, what another plan would pay, what drives a variance.

A plan's rate table is folded into one row per plan, so a credit amount is paid by an
expression over that row and never multiplied by tiers.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import cents
from compclose.operators.calendar import dimension
from compclose.operators.credit import with_assignment
from compclose.operators.earnings import COMPONENT_OF_SPLIT_TYPE, MONEY2, latest_reported, plan_tiers

CREDIT = "decimal(38,6)"
#: Commission before it is rounded to cents.
PAY = "decimal(38,13)"
REP = ["comp_period_id", "rep_id"]
CREDIT_OF_COMPONENT = {"new_business": "new_business_credit", "overlay": "overlay_credit"}


def plan_rates(comp_plans: DataFrame) -> DataFrame:
    """One row per plan: its tiers of all components and its cap."""
    return plan_tiers(comp_plans).where(F.col("component").isin(*CREDIT_OF_COMPONENT)).groupBy("plan_id").agg(
        F.collect_list(F.struct("component", "tier_from", "tier_to", "rate_pct", "threshold")).alias("tiers"),
        F.min("period_cap").alias("period_cap"))


def with_rates(rows: DataFrame, comp_plans: DataFrame, plan_column: str = "plan_id") -> DataFrame:
    """``rows`` with the tiers and cap of their plan; without a plan, or one without rates, there are no tiers."""
    rates = plan_rates(comp_plans).withColumnRenamed("plan_id", "_plan")
    none = F.array().cast(rates.schema["tiers"].dataType)
    return rows.join(dimension(rates), F.col(plan_column) == F.col("_plan"), "left").drop("_plan").withColumn(
        "tiers", F.coalesce("tiers", none))


def tier_pay(component: str | Column, credit: Column, total: Column | None = None) -> Column:
    """What a row's ``tiers`` pay on ``credit``, before the cap.

    The threshold is held against ``total``, the component's credit of the whole
    period (``credit`` by default).
    """
    credit = credit.cast("decimal(24,8)")
    total = credit if total is None else total.cast("decimal(24,8)")
    zero = F.lit(Decimal(0))

    def add(paid: Column, tier: Column) -> Column:
        inside = F.greatest(zero, F.least(credit, F.coalesce(tier["tier_to"], credit)) - tier["tier_from"])
        due = F.when((tier["component"] == component) & (total > tier["threshold"]),
                     tier["rate_pct"] * F.lit(Decimal("0.01")) * inside).otherwise(zero)
        return (paid + due).cast(PAY)

    return F.aggregate("tiers", F.lit(0).cast(PAY), add)


def earned_on_plan(credits: dict[str, str] = CREDIT_OF_COMPONENT) -> Column:
    """Earnings of a row's ``tiers`` and ``period_cap`` on its credit columns."""
    gross = reduce(lambda a, b: a + b, [tier_pay(F.lit(c), F.col(column)) for c, column in credits.items()])
    return F.round(F.least(gross, F.col("period_cap")), 2).cast("decimal(18,2)")


def running_total(rows: DataFrame, keys: list[str], order: list, value: str, out: str) -> DataFrame:
    """``rows`` with the running sum of ``value`` within ``keys``, by ``order``.

    Rows that are already partitioned by ``keys`` stay where they are.
    """
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(out, F.sum(value).over(upto))


def credit_by_deal(credit: DataFrame) -> DataFrame:
    """Credit per period, rep and deal, by the component that pays on it, with the deal's earliest close date.

    ``new_business`` and ``overlay`` hold the credit, ``<component>_rows`` the credit rows behind it.
    """
    parts = []
    for split_type, component in COMPONENT_OF_SPLIT_TYPE.items():
        own = F.col("split_type") == split_type
        summed = F.coalesce(F.sum(F.when(own, F.col("credit"))), F.lit(0))
        parts += [F.count_if(own).alias(f"{component}_rows"), summed.cast("decimal(24,8)").alias(component)]
    return credit.where(F.col("split_type").isin(*COMPONENT_OF_SPLIT_TYPE) & F.col("rep_id").isNotNull()).groupBy(
        *REP, "oppty_id").agg(*parts, F.min("close_date").alias("close_date"))


def deal_credit_by_rep(deals: DataFrame) -> DataFrame:
    """``credit_by_deal`` summed per period, rep and split type, like ``credit_by_rep``."""
    sums = deals.groupBy(*REP).agg(*[
        F.sum(c).alias(c) for component in CREDIT_OF_COMPONENT for c in (component, f"{component}_rows")])
    by_type = F.explode(F.array(*[
        F.struct(F.lit(split_type).alias("split_type"), F.col(f"{component}_rows").alias("credit_rows"),
                 F.col(component).alias("credit")) for split_type, component in COMPONENT_OF_SPLIT_TYPE.items()]))
    return sums.select(*REP, by_type.alias("t")).select(*REP, "t.*").where("credit_rows > 0")


def deal_commission(deals: DataFrame, earnings: DataFrame, comp_plans: DataFrame) -> DataFrame:
    """Every rep's earnings shared out over the deals behind them, to the cent.

    ``deals``: credit_by_deal; ``earnings``: compute_earnings on the same credit.  Deals
    climb the plan's tiers in the order they closed: a deal earns what its credit adds to
    the tier sum.  A cap scales all deals of the period.  Amounts are rounded down, and
    the cents then missing go to the largest remainders, so deals add up to the earnings.

    Deals are shuffled once, by period and rep; all steps run on that partitioning.
    """
    climbing = deals
    for component in CREDIT_OF_COMPONENT:
        climbing = running_total(climbing, REP, ["close_date", "oppty_id"], component, f"{component}_upto")
    rated = with_rates(climbing.join(earnings, REP), comp_plans)

    def share(component: str, total: str) -> Column:
        upto, own = F.col(f"{component}_upto"), F.col(component)
        paid = [tier_pay(F.lit(component), credit, F.col(total)) for credit in (upto, upto - own)]
        return F.when(own == 0, F.lit(0)).otherwise(paid[0] - paid[1]).cast("decimal(24,12)")

    shares = rated.select(
        *REP, "oppty_id", "earned", "period_cap",
        reduce(lambda a, b: a + b, [F.col(c) for c in CREDIT_OF_COMPONENT]).cast(CREDIT).alias("credit"),
        reduce(lambda a, b: a + b, [share(c, total) for c, total in CREDIT_OF_COMPONENT.items()]).alias("share"),
        reduce(lambda a, b: a + b, [tier_pay(F.lit(c), F.col(v)) for c, v in CREDIT_OF_COMPONENT.items()]).alias("gross"))
    scaled = F.col("share").cast("double") * F.col("period_cap").cast("double") / F.col("gross").cast("double")
    exact = F.when(F.col("gross") > F.col("period_cap"), scaled.cast("decimal(24,13)")).otherwise(
        F.col("share").cast("decimal(24,13)")) * F.lit(100)
    rounded = shares.withColumn("exact", exact).withColumn("down", F.floor("exact")).withColumn(
        "rest", F.col("exact") - F.col("down"))

    ranked = running_total(rounded.withColumn("one", F.lit(1)), REP, [F.desc("rest"), "oppty_id"], "one", "place")
    missing = F.col("earned") * 100 - F.sum("down").over(Window.partitionBy(*REP))
    paid = ranked.withColumn("paid", F.col("down") + (F.col("place") <= missing).cast("int"))
    return paid.select(*REP, "oppty_id", "credit", (
        F.col("paid").cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)").alias("commission"))


def model_plan_change(earnings: DataFrame, comp_plans: DataFrame) -> DataFrame:
    """Per period and plan, what its reps would have earned on every other plan.

    The plans are a small dimension; every rep's period is paid by each of them in place
    and summed before anything is shuffled.
    """
    rated = with_rates(comp_plans.select(F.col("plan_id").alias("modelled_plan_id")).distinct(), comp_plans,
                       "modelled_plan_id")
    every = rated.agg(F.collect_list(F.struct(*rated.columns)).alias("plans"))
    modelled = (
        earnings.where(F.col("earned").isNotNull()).join(F.broadcast(every))  # one row
        .select("comp_period_id", "plan_id", "earned", *CREDIT_OF_COMPONENT.values(), F.explode("plans").alias("p"))
        .select("comp_period_id", "plan_id", "earned", *CREDIT_OF_COMPONENT.values(), "p.*")
        .withColumn("modelled", earned_on_plan())
    )
    return modelled.groupBy("comp_period_id", "plan_id", "modelled_plan_id").agg(
        F.count(F.lit(1)).alias("reps"), F.sum("earned").cast(MONEY2).alias("earned"),
        F.sum("modelled").cast(MONEY2).alias("modelled"),
        F.count_if(F.col("modelled") > F.col("earned")).alias("better_off"),
        F.count_if(F.col("modelled") < F.col("earned")).alias("worse_off"))


# ---------------------------------------------------------------- what drives a variance

DIMENSIONS = ["rep_id", "plan_id", "component", "territory"]
#: Least share of a period's variances that a combination must explain.
LEAST_SHARE = Decimal("0.05")


def earnings_variances(earnings: DataFrame, reported_earnings: DataFrame, comp_plans: DataFrame,
                       assignments: DataFrame, periods: DataFrame) -> DataFrame:
    """Reported minus recomputed earnings per locked period, rep, plan, component and territory; none is 0.

    What the cap takes from the rounded components is a component of its own.
    """
    locked = dimension(periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id", "period_end"))
    paid = with_rates(earnings.where(F.col("earned").isNotNull()), comp_plans)
    parts = {c: F.round(tier_pay(F.lit(c), F.col(v)), 2).cast(MONEY2) for c, v in CREDIT_OF_COMPONENT.items()}
    parts["cap"] = (F.col("earned") - reduce(lambda a, b: a + b, parts.values())).cast(MONEY2)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("component"), (-v).cast(MONEY2).alias("v"))
                                for c, v in parts.items()])).alias("p")
    recomputed = paid.select(*REP, "plan_id", pairs).select(*REP, "plan_id", "p.component", "p.v")
    reported = latest_reported(reported_earnings).select(*REP, "plan_id", "component", cents("earned").alias("v"))
    summed = (
        recomputed.unionByName(reported).join(locked, "comp_period_id")
        .groupBy(*REP, "plan_id", "component", "period_end").agg(F.sum("v").cast(MONEY2).alias("variance"))
        .where("variance != 0")
    )
    keys = [*REP, "plan_id", "component"]
    return with_assignment(summed, keys, assignments, "territory", "period_end", "territory").select(
        *keys, F.coalesce("territory", F.lit("none")).alias("territory"), "variance")


def variance_drivers(variances: DataFrame, periods: DataFrame) -> DataFrame:
    """The combinations of rep, plan, component and territory behind each period's variance.

    A combination is listed if its sum is at least ``LEAST_SHARE`` of the period's
    absolute variances; '*' stands for all values.  No combination can reach that with a
    value whose own absolute variances do not, and at most twenty values of a kind do.
    All other values are put together first, so that the many combinations are formed
    from a few rows per period.
    """
    size = F.sum(F.abs("variance"))
    whole = dimension(variances.groupBy("comp_period_id").agg(size.alias("whole")))
    large = variances
    for d in DIMENSIONS:
        values = variances.groupBy("comp_period_id", d).agg(size.alias("size")).join(whole, "comp_period_id").where(
            F.col("size") >= F.col("whole") * F.lit(LEAST_SHARE)).select("comp_period_id", d, F.lit(True).alias(f"_{d}"))
        large = large.join(dimension(values), ["comp_period_id", d], "left")
    large = large.select("comp_period_id", "variance", *[F.when(F.col(f"_{d}"), F.col(d)).alias(d) for d in DIMENSIONS])
    few = large.groupBy("comp_period_id", *DIMENSIONS).agg(
        F.sum("variance").alias("variance"), F.count(F.lit(1)).alias("base_rows"))

    choices = [set(c) for n in range(len(DIMENSIONS) + 1) for c in combinations(DIMENSIONS, n)]
    every = F.explode(F.array(*[F.struct(*[
        (F.col(d) if d in c else F.lit("*")).alias(d) for d in DIMENSIONS]) for c in choices])).alias("c")
    named = reduce(lambda a, b: a & b, [F.col(d).isNotNull() for d in DIMENSIONS])
    sums = few.select("comp_period_id", "variance", "base_rows", every).select(
        "comp_period_id", "variance", "base_rows", "c.*").where(named).groupBy("comp_period_id", *DIMENSIONS).agg(
        F.sum("variance").alias("variance"), F.sum("base_rows").alias("base_rows"))
    locked = periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id")
    total = reduce(lambda a, b: a & b, [F.col(d) == "*" for d in DIMENSIONS])
    empty = locked.select("comp_period_id", *[F.lit("*").alias(d) for d in DIMENSIONS],
                          F.lit(0).alias("variance"), F.lit(0).alias("base_rows"))
    keys = ["comp_period_id", *DIMENSIONS]
    return (
        sums.unionByName(empty).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("variance", "base_rows")])
        .join(whole, "comp_period_id", "left")
        .where(total | (F.col("variance") != 0) & (F.abs("variance") >= F.col("whole") * F.lit(LEAST_SHARE)))
        .select(*keys, F.col("variance").cast(MONEY2).alias("variance"), F.col("base_rows").cast("bigint").alias("base_rows"))
    )
