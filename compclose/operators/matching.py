"""Matches that are not exact: variances made good a period later, and ids with a typing error."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import trimmed
from compclose.operators.calendar import dimension
from compclose.sources.sinks import workspace_root

AMOUNT = "decimal(38,4)"


def match_timing_variances(recon: DataFrame, periods: DataFrame) -> DataFrame:
    """Cancel each customer's differences against opposite ones of the next period.

    ``recon``: comp_period_id, customer_external_id, difference.  What a period leaves
    open after the period before it can cancel only against the next one.  A customer has
    one row per period, so its periods are folded in order within one row.
    """
    # One row per period of the calendar.
    order = dimension(periods.select("comp_period_id", F.row_number().over(
        Window.orderBy("period_start", "comp_period_id")).alias("place")))
    steps = recon.join(order, "comp_period_id").groupBy("customer_external_id").agg(F.array_sort(F.collect_list(
        F.struct("place", "comp_period_id", F.coalesce("difference", F.lit(0)).cast(AMOUNT).alias("difference"))
    )).alias("steps"))
    zero = F.lit(0).cast(AMOUNT)
    fields = "place int, comp_period_id string, difference decimal(38,4), matched_prev decimal(38,4), " \
             "matched_next decimal(38,4), open_variance decimal(38,4)"

    def row(step: Column, prev: Column, next_: Column, open_: Column) -> Column:
        return F.struct(
            step["place"].alias("place"), step["comp_period_id"].alias("comp_period_id"),
            step["difference"].alias("difference"), prev.cast(AMOUNT).alias("matched_prev"),
            next_.cast(AMOUNT).alias("matched_next"), open_.cast(AMOUNT).alias("open_variance"))

    def add(done: Column, step: Column) -> Column:
        last, own = F.try_element_at(done, F.lit(-1)), step["difference"]
        cancels = (last["place"] == step["place"] - 1) & (F.sign(last["open_variance"]) * F.sign(own) < 0)
        matched = F.when(cancels, F.least(F.abs(last["open_variance"]), F.abs(own))).otherwise(zero)
        rest = row(last, last["matched_prev"], matched, last["open_variance"] - _signed(matched, last["open_variance"]))
        before = F.when(F.size(done) == 0, done).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(rest)))
        return F.concat(before, F.array(row(step, matched, zero, own - _signed(matched, own))))

    folded = F.aggregate("steps", F.array().cast(f"array<struct<{_typed(fields)}>>"), add)
    return steps.select("customer_external_id", F.explode(folded).alias("s")).select(
        "s.comp_period_id", "customer_external_id", "s.difference", "s.matched_prev", "s.matched_next", "s.open_variance")


def _typed(fields: str) -> str:
    return ", ".join(":".join(f.split(" ", 1)) for f in fields.split(", "))


def _signed(size: Column, like: Column) -> Column:
    return F.when(like < 0, -size).otherwise(size)


# ---------------------------------------------------------------- ids with a typing error

def _shortened(text: Column) -> Column:
    """A text and all texts that lack one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.explode(F.array_distinct(F.when(F.length(text) == 0, F.array(text)).otherwise(
        F.concat(F.array(text), without))))


def _spread_by_id(ids: DataFrame) -> DataFrame:
    """Ids in as many parts as the session shuffles into: short as they are, each becomes many rows."""
    return ids.repartition(int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions")), "kind", "id")


def suggest_id_matches(uses: DataFrame, known: DataFrame) -> DataFrame:
    """For ids in use that are not known, the known ids at most one edit away.

    ``uses``: kind, id and rows of every id in use; ``known``: kind and id.  Both are
    compared without outer white space and in upper case.  Texts one edit apart become
    equal once each loses at most one character, so candidates come from an equi-join on
    hashes of the shortened texts, and only those are measured.  Texts one edit apart have
    exactly one shortened text in common, and equal texts are taken where they meet
    unshortened, so every pair is found once.

    Shortening multiplies the rows, which Spark's size estimates do not see.  Both joins
    with known ids are therefore merge joins: no side is gathered for a broadcast.
    """
    def shortened(ids: DataFrame, name: str, plain: str) -> DataFrame:
        texts = _spread_by_id(ids).select("kind", F.col("id").alias(name), F.upper(trimmed("id")).alias(plain))
        short = texts.select("*", _shortened(F.col(plain)).alias("_short")).withColumn("_short", F.xxhash64("_short"))
        # The compared text goes along only where it is not the id itself.
        return short.withColumn(plain, F.nullif(F.col(plain), F.col(name)))

    workspace_root(uses.sparkSession)  # makes sure a checkpoint folder is set
    known = known.where(F.col("id").isNotNull()).distinct()
    used = uses.where(F.col("id").isNotNull()).groupBy("kind", "id").agg(F.sum("rows").alias("affected_rows"))
    # Suggestions are searched for these ids and joined to them; kept once, the tables in use are read once.
    unknown = used.join(known.hint("merge"), ["kind", "id"], "left_anti").checkpoint()
    pairs = shortened(unknown, "unknown_id", "_a").join(
        shortened(known, "known_id", "_b").hint("merge"), ["kind", "_short"]).withColumns(
        {"_a": F.coalesce("_a", "unknown_id"), "_b": F.coalesce("_b", "known_id")})
    unshortened = F.col("_short") == F.xxhash64("_a")
    found = pairs.withColumn("edits", F.levenshtein("_a", "_b", 1)).where(
        (F.col("edits") == 1) | (F.col("edits") == 0) & unshortened).select("kind", "unknown_id", "known_id", "edits")
    return unknown.withColumnRenamed("id", "unknown_id").join(found, ["kind", "unknown_id"], "left").select(
        "kind", "unknown_id", "known_id", "edits", F.col("affected_rows").cast("bigint").alias("affected_rows"))


def ids_in_use(parts: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """kind, id and rows of every id in the given (kind, table, column)."""
    return reduce(DataFrame.unionByName, [
        rows.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit(kind))
        for kind, rows, column in parts])
