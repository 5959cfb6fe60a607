"""Golden results of the hand-made close, worked out by hand."""

from decimal import Decimal

import pytest

from compclose.operators import checks, credit, curation, recon
from compclose.operators.trace import trace_deals
from tests.seed import D, seed_frames


@pytest.fixture(scope="module")
def seed(spark):
    t = seed_frames(spark)
    opps = curation.curate_opportunities(t["raw_opportunities"], t["comp_periods"])
    splits = curation.curate_splits(t["raw_splits"], opps)
    c = credit.credit_rows(opps, splits)
    return t, opps, splits, c


def test_curation_keeps_every_row(seed):
    t, opps, splits, _ = seed
    assert opps.count() == 2
    assert splits.count() == 4
    assert curation.curate_reps(t["raw_employees"]).count() == 2


def test_split_totals(seed):
    _, _, splits, _ = seed
    rows = [tuple(r) for r in checks.check_split_totals(splits).collect()]
    assert rows == [("2026-01", "O200", Decimal("90.0000"))]


def test_inactive_reps(seed):
    t, _, splits, _ = seed
    rows = sorted(tuple(r) for r in checks.check_inactive_reps(
        splits, t["raw_employees"], t["comp_periods"]).collect())
    assert rows == [
        ("2026-01", "O100", "R002", "E002", False, D(2025, 12, 15)),
        ("2026-01", "O200", "R002", "E002", False, D(2025, 12, 15)),
    ]


def test_duplicate_invoices(seed):
    t, *_ = seed
    rows = [tuple(r) for r in checks.check_duplicate_invoices(t["raw_invoices"]).collect()]
    assert rows == [("INV-L1", 2, Decimal("10000.00"))]


def test_readiness_summary(seed):
    t, _, splits, _ = seed
    summary = checks.readiness_summary(
        checks.check_split_totals(splits),
        checks.check_inactive_reps(splits, t["raw_employees"], t["comp_periods"]),
        checks.check_duplicate_invoices(t["raw_invoices"]),
    )
    got = {r.check_name: r.fail_count for r in summary.collect()}
    assert got == {"inactive_rep_credited": 2, "duplicate_invoice_line_id": 1, "split_totals_100": 1}


def test_recon_spine(seed):
    t, opps, _, c = seed
    spine = recon.recon_spine(t["raw_opportunities"], opps, c, t["comp_periods"])
    rows = [(r.stage, r.row_count, r.total_amount, r.variance_to_prev)
            for r in spine.orderBy("stage_order").collect()]
    assert rows == [
        ("SFDC_CLOSED_WON_RAW", 2, Decimal("300000"), None),
        ("CURATED_OPPORTUNITY_FACT", 2, Decimal("300000"), Decimal("0")),
        ("CREDITED_SPLIT_PROXY", 4, Decimal("280000"), Decimal("-20000")),
    ]


def test_trace_of_disputed_deal(seed):
    t, opps, _, c = seed
    rows = trace_deals(opps, c, t["raw_employees"], ["O200"]).orderBy("rep_id").collect()
    got = [(r.rep_id, r.employee_id, r.active_flag, r.split_pct, r.credited_amount_proxy)
           for r in rows]
    assert got == [
        ("R001", "E001", True, Decimal("50.0000"), Decimal("100000.000000")),
        ("R002", "E002", False, Decimal("40.0000"), Decimal("80000.000000")),
    ]
    assert {r.oppty_amount for r in rows} == {Decimal("200000.00")}


def test_unknown_trace_ids_give_nothing(seed):
    t, opps, _, c = seed
    assert trace_deals(opps, c, t["raw_employees"], ["NOPE"]).count() == 0
