"""Curated fact runs and the incremental opportunity fact.

Every run writes to a folder of its own, so a rerun never leaves stale
partitions behind and never deletes what an earlier run wrote; readers take
the run they want (normally the latest).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compclose.functions.money import cents
from compclose.operators.calendar import assign_period
from compclose.operators.curation import (
    OPPORTUNITY_COLUMNS, REP_COLUMNS, SPLIT_COLUMNS, curate_opportunities, curate_reps,
    curate_splits, largest_first_nulls_last, newest_first, pick_first,
)
from compclose.sources.schemas import CURATED_SCHEMAS, SCHEMAS
from compclose.sources.sinks import BatchTable, read_back, write_parquet


def write_curated_facts(raw_opportunities: DataFrame, raw_splits: DataFrame,
                        raw_employees: DataFrame, periods: DataFrame,
                        out_dir: str) -> dict[str, DataFrame]:
    """Write reps, opportunities and splits (facts partitioned by period) under ``out_dir``.

    Splits are curated from the opportunities as written, so the two facts
    agree even if the raw inputs change while the run is going on.
    """
    spark = raw_opportunities.sparkSession
    reps_path, opps_path, splits_path = (f"{out_dir}/{t}" for t in ("reps", "opportunities", "splits"))
    write_parquet(curate_reps(raw_employees), reps_path)
    write_parquet(curate_opportunities(raw_opportunities, periods), opps_path, ["comp_period_id"])
    opps = read_back(spark, opps_path, CURATED_SCHEMAS["opportunities"], OPPORTUNITY_COLUMNS)
    write_parquet(curate_splits(raw_splits, opps), splits_path, ["comp_period_id"])
    return read_curated_facts(spark, out_dir)


def read_curated_facts(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    cols = {"reps": REP_COLUMNS, "opportunities": OPPORTUNITY_COLUMNS, "splits": SPLIT_COLUMNS}
    return {
        t: read_back(spark, f"{out_dir}/{t}", CURATED_SCHEMAS[t], cols[t]) for t in cols
    }


def fact_counts(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows per fact and period (reps have no period)."""
    reps = facts["reps"].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("reps").alias("fact"), F.lit(None).cast("string").alias("comp_period_id"), "row_count"
    )
    parts = [reps]
    for t in ("opportunities", "splits"):
        parts.append(
            facts[t].groupBy("comp_period_id").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("fact"), "comp_period_id", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- current version

def published_versions(spark: SparkSession, store: str) -> dict[int, str]:
    """Folder of every published version of the curated tables in ``store``."""
    rows = BatchTable(spark, f"{store}/published").read()
    return {} if rows is None else {r["version"]: r["folder"] for r in rows.select("version", "folder").collect()}


def publish_curated_facts(raw_opportunities: DataFrame, raw_splits: DataFrame, raw_employees: DataFrame,
                          periods: DataFrame, store: str) -> int:
    """Write the three curated tables as the next version, then make it the current one.

    Until all three are written readers keep finding the version before.
    """
    spark = periods.sparkSession
    version = max(published_versions(spark, store), default=0) + 1
    folder = f"{store}/tables/{version}-{uuid.uuid4().hex}"
    write_curated_facts(raw_opportunities, raw_splits, raw_employees, periods, folder)
    BatchTable(spark, f"{store}/published").write(
        spark.createDataFrame([(version, folder)], "version int, folder string"), str(version))
    return version


def current_curated_facts(spark: SparkSession, store: str, version: int | None = None) -> dict[str, DataFrame]:
    """The curated tables of ``version``, by default of the current one."""
    versions = published_versions(spark, store)
    return read_curated_facts(spark, versions[version or max(versions)])


def version_totals(spark: SparkSession, store: str) -> DataFrame:
    """Rows and deal amount per published version, fact and period."""
    versions, parts = published_versions(spark, store), []
    for version, folder in sorted(versions.items()):
        for fact, rows in read_curated_facts(spark, folder).items():
            period = F.lit(None).cast("string") if fact == "reps" else F.col("comp_period_id")
            amount = F.col("amount") if fact == "opportunities" else F.lit(None)
            parts.append(rows.select(period.alias("comp_period_id"), amount.cast("decimal(18,2)").alias("amount"))
                         .groupBy("comp_period_id").agg(F.count(F.lit(1)).alias("row_count"),
                                                        F.sum("amount").cast("decimal(38,2)").alias("amount_total"))
                         .select(F.lit(version).alias("version"), F.lit(fact).alias("fact"), "comp_period_id",
                                 "row_count", "amount_total", F.lit(version == max(versions)).alias("is_current")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- incremental deal fact

STATE_COLUMNS = [
    "oppty_id", "account_id", "stage_name", "close_date", "amount", "currency",
    "is_closed_won", "ingest_ts",
]


def merge_versions(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Newest version per deal over the stored state and a new batch of raw rows.

    The state keeps each deal's newest raw version, won or not, so a replayed
    older batch can never resurrect a deal that a newer version removed.
    Newest: greatest ingest_ts, then larger amount (NULL lowest), then the
    smaller stage name.  Replaying a batch leaves the state unchanged.
    """
    rows = batch.select(*STATE_COLUMNS)
    if state is not None:
        rows = state.select(*STATE_COLUMNS).unionByName(rows)
    order = [newest_first("ingest_ts"), *largest_first_nulls_last("amount"), F.col("stage_name")]
    carry = [c for c in STATE_COLUMNS if c != "oppty_id"]
    return pick_first(rows, ["oppty_id"], order, carry).select(*STATE_COLUMNS)


def current_fact(state: DataFrame, periods: DataFrame) -> DataFrame:
    """The live opportunity fact: newest versions that are won and fall in a period."""
    won = state.where(F.col("is_closed_won"))
    return assign_period(won, "close_date", periods).select(
        "oppty_id", "account_id", "close_date", cents("amount").alias("amount"), "currency",
        "comp_period_id", "ingest_ts",
    )


def upsert_loads(log: BatchTable, raw_opportunities: DataFrame) -> DataFrame:
    """Add the extract's loads to the version log and return the state after the last one.

    A load is an ingest day.  The log keeps each load's newest version per deal,
    all new loads are written in one pass over the extract, and versions are
    resolved when the log is read.  Loads before the last logged one are complete
    and not taken again; that one is, since its day may have gone on.  Merging a
    load twice changes nothing.
    """
    rows = raw_opportunities.select(*STATE_COLUMNS, F.to_date("ingest_ts").alias("load"))
    logged = log.read()
    last = None if logged is None else logged.agg(F.max("load")).first()[0]
    if last is not None:
        rows = rows.where(F.col("ingest_ts") >= F.lit(str(last)).cast("timestamp_ntz"))
    order = [newest_first("ingest_ts"), *largest_first_nulls_last("amount"), F.col("stage_name")]
    carry = [c for c in STATE_COLUMNS if c != "oppty_id"]
    versions = pick_first(rows, ["load", "oppty_id"], order, carry)
    log.write(versions.hint("rebalance", "load"), uuid.uuid4().hex, ["load"])
    return merge_versions(None, log.read())


def deal_log(spark: SparkSession, root: str) -> BatchTable:
    """The version log under ``root``."""
    schema = SCHEMAS["raw_opportunities"]
    return BatchTable(spark, root, T.StructType([*schema.fields, T.StructField("load", T.DateType())]))
