"""Close decisions through their jobs: for each, a made-up close that passes and ones that fail."""

import pytest

from compclose import jobs
from compclose.sources.schemas import SCHEMAS
from compclose.sources.sinks import OutputExistsError
from tests.seed import LOAD, SEED, TS, D, frame

PERIOD = ("2026-01", D(2026, 1, 1), D(2026, 1, 31), LOAD)
DEAL = ("O1", "A1", "Closed Won", D(2026, 1, 10), 100.0, "USD", True, LOAD)
CLEAN = {
    "comp_periods": [PERIOD], "raw_employees": SEED["raw_employees"][:1], "raw_opportunities": [DEAL],
    "raw_splits": [("O1", "R001", "Revenue", 100.0, LOAD)],
    "raw_invoices": [("L1", "C", D(2026, 1, 5), 50.0, "USD", LOAD)],
    "issue_log": [(1, "2026-01", None, "late data", 20.0, LOAD, None, True, "known to Finance")],
    "variance_explanations": [("2026-01", "Accrual", "2026-01", None, None, True, "Finance lead", LOAD)],
}


@pytest.fixture
def decide(spark, tmp_path):
    """Runs a job on the clean close with some tables replaced."""
    count = iter(range(99))

    def run(job, tables, **options):
        folder = str(tmp_path / str(next(count)))
        for name in SCHEMAS:
            frame(spark, name, {**CLEAN, **tables}.get(name, [])).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return job(spark, folder, **options)

    return run


def test_go_only_without_failures_and_open_issues(decide):
    line, issue = CLEAN["raw_invoices"][0], CLEAN["issue_log"][0]
    cases = {
        "GO": {},
        "split_total_failures": {"raw_splits": [("O1", "R001", "Revenue", 90.0, LOAD)]},
        "duplicate_invoice_keys": {"raw_invoices": [(None, *line[1:])] * 2},
        "open_material_issues": {"issue_log": [(*issue[:4], 10_000.0, *issue[5:])]},
        "unacknowledged_issues": {"issue_log": [(*issue[:7], None, issue[8])]},
    }
    for failure, tables in cases.items():
        (row,) = decide(jobs.go_no_go, tables).collect()
        assert row.decision == ("GO" if failure == "GO" else "NO_GO"), failure
        assert [c for c in row.asDict() if isinstance(row[c], int) and row[c]] == ([] if failure == "GO" else [failure])


def test_snapshots_grow_by_lock_and_are_never_replaced(spark, decide, tmp_path):
    store, next_period = str(tmp_path / "store"), ("2026-02", D(2026, 2, 1), D(2026, 2, 28), TS(2026, 2, 25))
    first = {r.table_name: r.row_count for r in decide(jobs.snapshot_inputs, {}, snapshot_dir=store).collect()}
    assert first["raw_opportunities"] == 1
    with pytest.raises(OutputExistsError):
        decide(jobs.snapshot_inputs, {}, snapshot_dir=store)
    later = {"comp_periods": [PERIOD, next_period],
             "raw_opportunities": [DEAL, ("O0", *DEAL[1:]), ("O2", *DEAL[1:7], TS(2026, 2, 3))]}
    both = {(r.comp_period_id, r.table_name): r.row_count
            for r in decide(jobs.snapshot_inputs, later, snapshot_dir=store).collect()}
    # A deal slipped in before the first lock is not frozen afterwards.
    assert both["2026-01", "raw_opportunities"] == 1 and both["2026-02", "raw_opportunities"] == 2


def test_equal_true_ups_are_separate_adjustments(spark, decide, tmp_path):
    periods = {"comp_periods": [PERIOD, ("2026-02", D(2026, 2, 1), D(2026, 2, 28), None)]}
    spark.sparkContext.setCheckpointDir(str(tmp_path / "out"))
    for adjusted in (5.0, 10.0):
        owed = {"reported_earnings": [("2026-01", "R1", "P", "overlay", -adjusted - 5, LOAD)],
                "adjustments": [(1, "2026-01", "R1", "FIX", adjusted, True, "Finance", D(2026, 2, 1), LOAD, None)]}
        (row,) = decide(jobs.propose_true_ups, periods | owed).collect()
        assert row.true_up == 5
    proposed = spark.read.parquet(f"{spark.sparkContext.getCheckpointDir()}/compclose/true_ups/*/adjustments")
    assert proposed.select("adjustment_id").distinct().count() == 2
