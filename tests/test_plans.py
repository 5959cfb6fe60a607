"""Plan shape: no Python in the hot path, no cartesian products, filters reach the scan."""

import pytest

from compclose import analysis, jobs

LAZY_JOBS = [
    "allocate_credit", "rep_credit_by_period", "top_reps_by_credit", "credit_by_territory",
    "credit_rollup", "credit_after_termination", "plan_assignment_coverage", "trace_deals",
    "check_split_totals", "check_split_totals_by_type", "check_inactive_reps",
    "check_duplicate_invoices", "readiness_summary", "check_duplicate_opportunities",
    "orphan_splits", "check_missing_children", "check_effective_overlaps",
    "hr_mapping_coverage", "check_unmapped_usage", "check_line_totals", "map_crm_users",
    "recon_spine", "recon_spine_by_currency", "recon_drilldown", "bookings_vs_billing_recon",
    "billing_vs_usage_recon", "usage_lag_histogram", "usage_by_account_period",
    "top_usage_customers", "missing_usage_exposure", "compute_earnings", "check_earned_vs_paid",
    "classify_materiality", "roll_forward_adjustments", "detect_lock_violations",
    "latest_opportunity_versions", "dedupe_invoice_lines", "estimate_missing_usage",
    "deal_credit_lineage", "rep_commission_statement", "payout_variance_by_employee",
    "commission_accrual",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, str(root / "sf0.001")))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_trace_filter_reaches_both_scans(spark, root):
    from compclose.operators import credit, curation
    from compclose.operators.trace import trace_deals
    from compclose.sources.tables import Tables
    t = Tables(spark, str(root / "sf0.001"))
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    c = credit.credit_rows(opps, curation.curate_splits(t.raw_splits, opps))
    plan = trace_deals(opps, c, t.raw_employees, ["X"])._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "oppty_id" in line]
    assert scans and all("PushedFilters: [IsNotNull(oppty_id), In(oppty_id" in s or
                         "EqualTo(oppty_id" in s for s in scans)


def test_curation_reads_only_needed_columns(spark, root):
    plan = _plan(jobs.check_split_totals(spark, str(root / "sf0.001")))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "raw_opportunities" in line:
            assert "stage_name" not in line and "ingest_ts" not in line


def _scans(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines()
               if "FileScan parquet" in line and f"/{table}.parquet" in line)


# Upper bounds on how often a report reads each fact: a DataFrame used by two
# branches is recomputed, so these guard against plans that re-read facts.
SCAN_BOUNDS = [
    ("allocate_credit", "raw_opportunities", 1),
    ("allocate_credit", "raw_splits", 1),
    ("compute_earnings", "raw_opportunities", 1),
    ("compute_earnings", "raw_splits", 1),
    ("recon_spine_full", "raw_opportunities", 2),
    ("recon_spine_full", "raw_splits", 1),
    ("recon_spine", "raw_opportunities", 3),
    ("recon_spine_by_currency", "raw_opportunities", 3),
    ("audit_sample_deals", "raw_opportunities", 1),
    ("credit_by_territory", "raw_splits", 1),
]


@pytest.mark.parametrize("name,table,bound", SCAN_BOUNDS)
def test_facts_are_not_reread(spark, root, name, table, bound):
    plan = _plan(getattr(jobs, name)(spark, str(root / "sf0.001")))
    assert _scans(plan, table) <= bound


def test_trace_job_filter_reaches_both_scans(spark, root):
    from compclose.operators import credit, curation
    from compclose.operators.trace import trace_deals
    from compclose.sources.tables import Tables
    t = Tables(spark, str(root / "sf0.001"))
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    c = credit.credit_from_raw_splits(t.raw_splits, opps)
    plan = _plan(trace_deals(opps, c, t.raw_employees, ["X"]))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "oppty_id" in line]
    assert scans and all("In(oppty_id" in s or "EqualTo(oppty_id" in s for s in scans)


def test_shortened_ids_are_never_broadcast(spark, root):
    plan = _plan(analysis.suggest_id_matches(spark, str(root / "sf0.001")))
    joins = [line for line in plan.splitlines() if "Join" in line and "_short" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_id_suggestions_read_the_tables_in_use_once(spark, root):
    plan = _plan(analysis.suggest_id_matches(spark, str(root / "sf0.001")))
    assert [_scans(plan, t) for t in ("raw_usage", "raw_invoices", "raw_splits")] == [0, 0, 0]
    above_pairs = plan.partition("levenshtein")[0]
    assert above_pairs and "Aggregate" not in above_pairs


def test_deals_are_shuffled_once_to_share_out_commission(spark, root):
    df = analysis.deal_commission(spark, str(root / "sf0.001"))
    df.collect()
    plan = _plan(df).partition("== Initial Plan ==")[0]
    moved = [line for line in plan.splitlines() if " Exchange hashpartitioning(" in line]
    by_rep = [line for line in moved if "hashpartitioning(comp_period_id" in line]
    # Deals, their sums per rep and the earnings.
    assert "Window" in plan and len(by_rep) <= 3, by_rep


def test_only_vp_plus_splits_are_shuffled_to_class_variances(spark, root):
    lines = _plan(jobs.variance_register(spark, str(root / "sf0.001"))).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "/raw_splits.parquet" in line]
    assert scans
    for i in scans:
        above = next(line for line in reversed(lines[:i]) if "Join" in line or "Exchange hashpartitioning" in line)
        assert "LeftSemi" in above, above


def test_changes_since_lock_gather_no_rows_into_arrays(spark, root):
    plan = _plan(analysis.changes_since_lock(spark, str(root / "sf0.001")))
    assert "Window" in plan and "collect_set" not in plan and "ObjectHashAggregate" not in plan
