"""Staging: load the raw extracts, as delivered, into a new immutable raw load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compclose.sources.schemas import RAW_TABLES, SCHEMAS
from compclose.sources.sinks import new_output_dir, read_back, write_parquet
from compclose.sources.tables import read_table


def stage_table(df: DataFrame, load_ts) -> DataFrame:
    """Keep every row as received; only a NULL ingest_ts takes the load timestamp."""
    return df.withColumn(
        "ingest_ts",
        F.coalesce(F.col("ingest_ts"), F.lit(load_ts).cast("timestamp_ntz")),
    )


def stage_raw_extracts(spark: SparkSession, data_dir: str, load_ts,
                       out_dir: str | None = None) -> tuple[str, dict[str, DataFrame]]:
    """Write the five raw extracts to a new load folder; returns it and the staged tables.

    Each extract is read with its declared schema (nothing inferred) and written
    once to ``<load>/<table>``; an existing load is never overwritten.
    """
    load = out_dir or new_output_dir(spark, "raw_load")
    staged = {}
    for name in RAW_TABLES:
        df = stage_table(read_table(spark, data_dir, name), load_ts)
        path = f"{load}/{name}"
        write_parquet(df, path)
        staged[name] = read_back(spark, path, SCHEMAS[name], SCHEMAS[name].fieldNames())
    return load, staged


def staged_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """Rows written per staged table, counted from the written load."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in staged.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
