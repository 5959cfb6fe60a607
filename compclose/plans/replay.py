"""Recorded close runs of locked periods, and their replay.

A run's deals and splits are pinned by time: those ingested by the period's lock.  Its
other inputs count whole.  The run keeps its outputs and a fingerprint of every input, so
a replay shows whether the same inputs still give the same result, which inputs are no
longer the same, and whether today's data would give another result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.hashing import multiset_hash, row_digest
from compclose.functions.money import cents
from compclose.operators import audit, credit, curation, earnings
from compclose.operators.calendar import assign_period, dimension
from compclose.sources.sinks import BatchTable
from compclose.sources.tables import Tables

MODEL_VERSION = "compclose-1"
PINNED = ("raw_opportunities", "raw_splits")
WHOLE = ("raw_employees", "rep_assignments", "comp_plans", "comp_periods")
#: Outputs of a run and the amount that each adds up.
OUTPUTS = {"opportunities": "amount", "credit": "credit", "earnings": "earned"}
TOTAL = "decimal(38,6)"


def run_outputs(t: Tables, runs: DataFrame, at_lock: bool) -> dict[str, DataFrame]:
    """The outputs of ``runs`` (comp_period_id, lock_ts) on their pinned inputs, or on today's."""
    won = curation.won_rows(t.raw_opportunities).select(
        "oppty_id", "account_id", "close_date", cents("amount").alias("amount"), "currency", "ingest_ts")
    deals = assign_period(won, "close_date", t.comp_periods).join(
        dimension(runs.select("comp_period_id", "lock_ts")), "comp_period_id")
    if at_lock:
        deals = deals.where(F.col("ingest_ts") <= F.col("lock_ts"))
    rows = credit.credit_from_raw_splits(t.raw_splits, deals, at_lock)
    judged = credit.eligible_credit(rows, t.raw_employees, t.comp_periods)
    by_rep = credit.eligible_credit(credit.credit_by_rep(rows), t.raw_employees, t.comp_periods)
    return {
        "opportunities": deals.select(*curation.OPPORTUNITY_COLUMNS),
        "credit": judged.select("comp_period_id", "oppty_id", "rep_id", "split_type",
                                F.col("credit").cast(TOTAL).alias("credit"), "eligible", "reason"),
        "earnings": earnings.compute_earnings(by_rep, t.rep_assignments, t.comp_plans, t.comp_periods),
    }


def output_fingerprints(outputs: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """Rows, total and fingerprint of every run's outputs, empty ones included."""
    names = runs.select("comp_period_id", F.explode(F.array(*map(F.lit, outputs))).alias("output_name"))
    found = reduce(DataFrame.unionByName, [
        rows.groupBy("comp_period_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(OUTPUTS[name]).cast("decimal(38,6)").alias("amount_total"),
            multiset_hash(sorted(set(rows.columns))).alias("hash")).withColumn("output_name", F.lit(name))
        for name, rows in outputs.items()])
    return names.join(found, ["comp_period_id", "output_name"], "left").select(
        "comp_period_id", "output_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "amount_total", F.coalesce("hash", F.lit("0-0")).alias("hash"))


def input_fingerprints(t: Tables, runs: DataFrame) -> DataFrame:
    """Fingerprint of every run's inputs.

    A pinned input grows from lock to lock, and fingerprints add up: each row is read
    once, under the first lock that includes it, and the locks are summed in order.
    """
    parts = []
    for name in PINNED:
        rows = getattr(t, name)
        new = audit.first_snapshot(rows, runs).where("snapshot_period is not null").groupBy("snapshot_period").agg(
            F.count(F.lit(1)).alias("n"), F.sum(row_digest(rows.columns)).alias("digest"))
        upto = Window.orderBy("lock_ts", "comp_period_id").rowsBetween(Window.unboundedPreceding, 0)
        grown = runs.join(new, F.col("comp_period_id") == F.col("snapshot_period"), "left")  # one row per run
        parts.append(grown.select("comp_period_id", F.lit(name).alias("table_name"), F.concat_ws(
            "-", F.coalesce(F.sum("n").over(upto), F.lit(0)), F.coalesce(F.sum("digest").over(upto), F.lit(0))
        ).alias("fingerprint")))
    for name in WHOLE:
        rows = getattr(t, name)
        whole = rows.agg(multiset_hash(rows.columns).alias("fingerprint"))
        parts.append(runs.select("comp_period_id", F.lit(name).alias("table_name")).join(F.broadcast(whole)))
    return reduce(DataFrame.unionByName, parts)


class RunStore:
    """Recorded runs in a shared folder; what is recorded is never written again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {n: BatchTable(spark, f"{root}/{n}") for n in (*OUTPUTS, "inputs", "runs", "changed_inputs")}

    def record(self, t: Tables, model_version: str = MODEL_VERSION) -> None:
        """Record a run for every locked period that has none yet."""
        runs = t.comp_periods.where("lock_ts is not null").select("comp_period_id", "lock_ts")
        stored = self.tables["runs"].read()
        if stored is not None:
            runs = runs.join(stored, "comp_period_id", "left_anti")
        if runs.isEmpty():
            return
        batch = uuid.uuid4().hex
        for name, rows in run_outputs(t, runs, at_lock=True).items():
            self.tables[name].write(rows.hint("rebalance", "comp_period_id"), batch, ["comp_period_id"])
        self.tables["inputs"].write(input_fingerprints(t, runs), batch)
        # The runs count once this last table lists them with their batch.
        self.tables["runs"].write(runs.select(
            F.concat("comp_period_id", F.lit(f"-{batch[:12]}")).alias("run_id"), "comp_period_id", "lock_ts",
            F.localtimestamp().alias("run_ts"), F.lit(model_version).alias("model_version")), batch)

    def _recorded(self, name: str) -> DataFrame:
        finished = self.tables["runs"].read().select("comp_period_id", "batch")
        return self.tables[name].read().join(dimension(finished), ["comp_period_id", "batch"]).drop("batch")

    def replay(self, t: Tables) -> DataFrame:
        """Compare every recorded run with its replay and with today's data.

        Inputs that no longer match their fingerprint are named in ``changed_inputs``.
        """
        runs = self.tables["runs"].read().select("comp_period_id", "lock_ts")
        now = input_fingerprints(t, runs).withColumnRenamed("fingerprint", "found")
        self.tables["changed_inputs"].write(
            self._recorded("inputs").join(now, ["comp_period_id", "table_name"]).where("fingerprint != found"),
            uuid.uuid4().hex)
        recorded = output_fingerprints({n: self._recorded(n) for n in OUTPUTS}, runs)
        keys = ["comp_period_id", "output_name"]
        again, today = (output_fingerprints(run_outputs(t, runs, pinned), runs).select(*keys, F.col("hash").alias(name))
                        for pinned, name in ((True, "replayed_hash"), (False, "today")))
        return recorded.join(again, keys).join(today, keys).select(
            *keys, "row_count", "amount_total", F.col("hash").alias("recorded_hash"), "replayed_hash",
            (F.col("today") != F.col("hash")).alias("drifted"))

    def changed_inputs(self) -> DataFrame:
        """Inputs of recorded runs that a replay found changed."""
        return self.tables["changed_inputs"].read()
