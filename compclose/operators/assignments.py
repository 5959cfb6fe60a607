"""Effective-dated history of each rep's territory, role and plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KINDS = {"territory": "territory", "role": "role", "plan": "plan_id"}


def rep_territory_history(assignments: DataFrame) -> DataFrame:
    """Per rep, the longest date ranges on which territory, role and plan stay the same.

    Where assignments of one kind overlap, the latest start wins, then the
    smallest id.  ``valid_to`` is inclusive and NULL for a range without end;
    days without any value are left out, and so are rows without a rep.
    """
    start, end = F.col("effective_start"), F.col("effective_end")
    rows = assignments.where(
        F.col("kind").isin(*KINDS) & F.col("rep_id").isNotNull() & start.isNotNull()
        & (end.isNull() | (end >= start)))
    # Nothing changes between two neighbouring starts or ends.
    days = rows.select("rep_id", F.explode(F.array(start, F.date_add(end, 1))).alias("day")).where(
        "day is not null").distinct()
    of_rep = Window.partitionBy("rep_id").orderBy("day")
    days = days.withColumn("next_day", F.lead("day").over(of_rep))
    covering = rows.select(F.col("rep_id").alias("_rep"), "kind", "value", "assignment_id", "effective_start",
                           "effective_end")
    order = F.struct((-F.datediff("effective_start", F.lit("1970-01-01").cast("date"))).alias("o"),
                     "assignment_id", "value")
    spans = (
        days.join(covering, (F.col("rep_id") == F.col("_rep")) & (start <= F.col("day"))
                  & (end.isNull() | (end >= F.col("day"))), "left")
        .groupBy("rep_id", "day", "next_day")
        .agg(*[F.min(F.when(F.col("kind") == k, order))["value"].alias(c) for k, c in KINDS.items()])
    )
    same = F.lit(True)
    for c in KINDS.values():
        same = same & F.lag(c).over(of_rep).eqNullSafe(F.col(c))
    first = F.row_number().over(of_rep) == 1
    runs = spans.withColumn("_new", (first | ~same).cast("int")).withColumn("_run", F.sum("_new").over(of_rep))
    return (
        runs.where(F.coalesce(*KINDS.values()).isNotNull())
        .groupBy("rep_id", *KINDS.values(), "_run")
        .agg(F.min("day").alias("valid_from"), F.max(F.struct("day", "next_day"))["next_day"].alias("_next"))
        .select("rep_id", *KINDS.values(), "valid_from", F.date_sub("_next", 1).alias("valid_to"))
    )


def entered_on() -> Column:
    """When an assignment was entered, for extracts that do not say: its start, or later by its id's last digit.

    The id ends in a digit d for entries made 10 * d days after the start.
    """
    digit = F.coalesce(F.try_to_number(F.substring("assignment_id", -1, 1), F.lit("9")), F.lit(0)).cast("int")
    return F.date_add("effective_start", digit * 10)


def assignment_then_and_now(rows: DataFrame, keys: list[str], assignments: DataFrame, kind: str, date_col: str,
                            known_on: str) -> DataFrame:
    """``rows`` (unique by ``keys``) with a rep's value on ``date_col``, as known on ``known_on`` and as known now.

    ``assignments`` has the day of entry in ``entered_on``.  Both values come from one
    pass: of the assignments in force that day the latest start wins, then the smallest
    id, once among those entered by then and once among all.
    """
    start, end, day = F.col("_start"), F.col("_end"), F.col(date_col)
    own = assignments.where(F.col("kind") == kind).select(
        F.col("rep_id").alias("_rep"), F.col("effective_start").alias("_start"), F.col("effective_end").alias("_end"),
        F.col("assignment_id").alias("_id"), F.col("value").alias("_value"), F.col("entered_on").alias("_entered"))
    covering = rows.join(
        own, (F.col("rep_id") == F.col("_rep")) & (start <= day) & (end.isNull() | (end >= day)), "left")
    latest = F.struct((-F.datediff("_start", F.lit("1970-01-01").cast("date"))).alias("o"), "_id", "_value")
    then, now = F.col("_entered") <= F.col(known_on), F.col("_rep").isNotNull()
    return covering.groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in rows.columns if c not in keys],
        F.min(F.when(then, latest))["_value"].alias("value_at_lock"),
        F.min(F.when(now, latest))["_value"].alias("value_now"))
