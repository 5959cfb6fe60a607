"""The whole close as a restartable run of written steps.

Steps run in order - stage the raw extracts, curate the facts, count the
blocking checks, build the reconciliation spine, trace the disputed deals -
and each writes its output under the run folder.  A step is done when one of
its attempts committed (Spark's ``_SUCCESS`` marker); an attempt that died
midway is left where it is and ignored, and a resumed run starts at the first
step that is not done.  Every step reads only the outputs of earlier steps,
so a resumed run writes exactly what one uninterrupted run writes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compclose.functions.hashing import multiset_hash
from compclose.operators import checks, credit, recon
from compclose.operators.trace import trace_deals
from compclose.plans.facts import read_curated_facts, write_curated_facts
from compclose.sources.schemas import RAW_TABLES, SCHEMAS
from compclose.sources.sinks import path_exists, read_back, write_parquet
from compclose.sources.staging import stage_table
from compclose.sources.tables import read_table

STEPS = ["stage", "curate", "readiness", "spine", "trace"]


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_attempt(spark: SparkSession, step_dir: str, marker: str) -> str | None:
    """The committed attempt folder of a step, if any (an attempt holds ``marker``)."""
    fs, p = _jvm_fs(spark, step_dir)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("attempt=") and path_exists(spark, f"{step_dir}/{name}/{marker}"):
            done.append(name)
    return f"{step_dir}/{sorted(done)[0]}" if done else None


class CloseRun:
    """One close run under ``run_dir`` over the extracts in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, run_dir: str, load_ts,
                 period: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.run_dir = run_dir.rstrip("/")
        self.load_ts = load_ts
        self.period = period
        self.ran: list[str] = []

    # -- step outputs ------------------------------------------------------
    def _marker(self, step: str) -> str:
        # stage and curate write several tables; their last table's marker counts.
        return {"stage": "raw_usage/_SUCCESS", "curate": "splits/_SUCCESS"}.get(step, "_SUCCESS")

    def done(self, step: str) -> str | None:
        return committed_attempt(self.spark, f"{self.run_dir}/{step}", self._marker(step))

    def _periods(self) -> DataFrame:
        p = read_table(self.spark, self.data_dir, "comp_periods")
        return p.where(F.col("comp_period_id") == self.period) if self.period else p

    def raw(self) -> dict[str, DataFrame]:
        d = self.done("stage")
        return {n: read_back(self.spark, f"{d}/{n}", SCHEMAS[n], SCHEMAS[n].fieldNames())
                for n in RAW_TABLES}

    def facts(self) -> dict[str, DataFrame]:
        return read_curated_facts(self.spark, self.done("curate"))

    def report(self, step: str) -> DataFrame:
        return self.spark.read.parquet(self.done(step))

    # -- steps ---------------------------------------------------------------
    def _run_step(self, step: str, out: str) -> None:
        if step == "stage":
            for n in RAW_TABLES:
                write_parquet(stage_table(read_table(self.spark, self.data_dir, n), self.load_ts),
                              f"{out}/{n}")
        elif step == "curate":
            r = self.raw()
            write_curated_facts(r["raw_opportunities"], r["raw_splits"], r["raw_employees"],
                                self._periods(), out)
        elif step == "readiness":
            f, r = self.facts(), self.raw()
            write_parquet(checks.readiness_summary(
                checks.check_split_totals(f["splits"]),
                checks.check_inactive_reps(f["splits"], r["raw_employees"], self._periods()),
                checks.check_duplicate_invoices(r["raw_invoices"]),
            ), out)
        elif step == "spine":
            f, r = self.facts(), self.raw()
            c = credit.credit_rows(f["opportunities"], f["splits"])
            write_parquet(recon.recon_spine(r["raw_opportunities"], f["opportunities"], c,
                                            self._periods()), out)
        elif step == "trace":
            f, r = self.facts(), self.raw()
            c = credit.credit_rows(f["opportunities"], f["splits"])
            disputed = checks.check_split_totals(f["splits"]).select("oppty_id")
            write_parquet(trace_deals(f["opportunities"], c, r["raw_employees"], disputed), out)

    def run(self, stop_after: int | None = None) -> "CloseRun":
        """Run (or resume) the steps not yet done; stop after ``stop_after`` steps if given."""
        for i, step in enumerate(STEPS, start=1):
            if stop_after is not None and i > stop_after:
                break
            if self.done(step):
                continue
            self._run_step(step, f"{self.run_dir}/{step}/attempt={uuid.uuid4().hex[:12]}")
            self.ran.append(step)
        return self

    # -- summary ---------------------------------------------------------------
    def outputs(self) -> dict[str, DataFrame]:
        out: dict[str, DataFrame] = {}
        if self.done("stage"):
            out.update({f"stage/{k}": v for k, v in self.raw().items()})
        if self.done("curate"):
            out.update({f"curate/{k}": v for k, v in self.facts().items()})
        for s in ("readiness", "spine", "trace"):
            if self.done(s):
                out[s] = self.report(s)
        return out

    def summary(self) -> DataFrame:
        """Rows and order-free content hash of every written output."""
        parts = []
        for name, df in self.outputs().items():
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                                multiset_hash(df.columns).alias("content_hash"))
                         .select(F.lit(name.split("/")[0]).alias("step"),
                                 F.lit(name).alias("output"), "row_count", "content_hash"))
        if not parts:
            schema = T.StructType([T.StructField(c, T.StringType()) for c in
                                   ("step", "output", "content_hash")])
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
