"""Where and how the close writes.

All outputs live under one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session with no such folder gets a
fresh scratch folder of its own.  Every write goes to a new folder (or appends
under a new run id), so no run ever overwrites, deletes or leaves stale
partitions in the output of an earlier run.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class OutputExistsError(RuntimeError):
    """Raised when a write would replace something already recorded."""


def workspace_root(spark: SparkSession) -> str:
    """The shared output root, taken from the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        # A local session without a configured folder: use a fresh one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="compclose-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<root>/compclose/<job>/<stamp>-<id>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/compclose/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> None:
    """Write once: fails if ``path`` already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_back(
    spark: SparkSession, path: str, schema: T.StructType, columns: list[str]
) -> DataFrame:
    """Read a written table with its schema, columns in the given order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def append_run(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    run_id: str,
    partition_by: list[str],
    schema: T.StructType,
) -> None:
    """Append one run's rows stamped with ``run_id``; refuse a run id already stored."""
    if path_exists(spark, path):
        seen = (
            spark.read.schema(schema)
            .parquet(path)
            .where(F.col("run_id") == run_id)
            .limit(1)
            .count()
        )
        if seen:
            raise OutputExistsError(f"run {run_id!r} is already recorded in {path}")
    (
        df.withColumn("run_id", F.lit(run_id))
        .write.mode("append")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class BatchTable:
    """A table that grows batch by batch, each batch exactly once.

    A batch is written to an attempt folder of its own and counts once Spark has
    committed that write.  What a killed write leaves behind is never read and
    never in the way of the next attempt.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def committed(self) -> dict[str, str]:
        """Folder of every finished batch, by the batch's name."""
        jvm = self.spark.sparkContext._jvm
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch=*/attempt=*/_SUCCESS")
        fs = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = sorted(st.getPath().getParent().toString() for st in fs.globStatus(marks) or [])
        return {f.split("/batch=")[-1].split("/")[0]: f for f in reversed(folders)}

    def write(self, df: DataFrame, batch: str, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as ``batch``; nothing happens if that batch is finished already."""
        if batch not in self.committed():
            write_parquet(df, f"{self.root}/batch={batch}/attempt={uuid.uuid4().hex}", partition_by)

    def read(self) -> DataFrame | None:
        """All finished batches with their name in ``batch``; None if there are none."""
        folders = list(self.committed().values())
        if not folders:
            return None
        reader = self.spark.read.option("basePath", self.root)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*folders).drop("attempt")
