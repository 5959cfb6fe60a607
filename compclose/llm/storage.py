"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from compclose.sources.sinks import new_output_dir, write_parquet


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return it as read back.

    The result has no lineage behind the files: later steps neither compute it
    again nor depend on the executors that made it.
    """
    path = new_output_dir(df.sparkSession, f"llm-{name}")
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
