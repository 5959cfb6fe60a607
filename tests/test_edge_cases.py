"""Boundaries and traps of the close rules, each on a few made-up rows."""

from decimal import Decimal

from compclose.operators import checks, credit, curation, recon
from compclose.operators.calendar import CalendarError, load_comp_periods
from tests.seed import LOAD, D, frame, seed_frames

import pytest


def _curated(t):
    opps = curation.curate_opportunities(t["raw_opportunities"], t["comp_periods"])
    return opps, curation.curate_splits(t["raw_splits"], opps)


def _deal(oid, amount=1000.0, date=D(2026, 1, 15), won=True, stage="Closed Won"):
    return (oid, "A1", stage, date, amount, "USD", won, LOAD)


def _split(oid, rep, pct, kind="Revenue"):
    return (oid, rep, kind, pct, LOAD)


def test_split_sum_over_types_and_by_type(spark):
    t = seed_frames(spark,
                    raw_opportunities=[_deal("D1"), _deal("D2")],
                    raw_splits=[_split("D1", "R001", 100.0), _split("D1", "R001", 100.0, "Overlay"),
                                _split("D2", "R001", 60.0), _split("D2", "R002", 40.0, "Overlay")])
    _, s = _curated(t)
    assert {r.oppty_id: r.total_split_pct for r in checks.check_split_totals(s).collect()} == {
        "D1": Decimal("200.0000")}
    by_type = {(r.oppty_id, r.split_type) for r in checks.check_split_totals_by_type(s).collect()}
    assert by_type == {("D2", "Revenue"), ("D2", "Overlay")}


def test_tolerance_boundaries_are_exact(spark):
    pcts = {"D1": 99.98, "D2": 99.99, "D3": 100.01, "D4": 100.02}
    t = seed_frames(spark,
                    raw_opportunities=[_deal(k) for k in pcts],
                    raw_splits=[_split(k, "R001", v) for k, v in pcts.items()])
    _, s = _curated(t)
    assert {r.oppty_id for r in checks.check_split_totals(s).collect()} == {"D1", "D4"}


def test_no_splits_and_null_percentages_are_not_split_failures(spark):
    t = seed_frames(spark,
                    raw_opportunities=[_deal("D1"), _deal("D2")],
                    raw_splits=[_split("D2", "R001", None)])
    opps, s = _curated(t)
    assert checks.check_split_totals(s).count() == 0
    lines = frame(spark, "opportunity_lines", [("D1", "L1", 1, "P", 1.0, 1000.0),
                                              ("D2", "L2", 1, "P", 1.0, 1000.0)])
    missing = {(r.oppty_id, r.missing) for r in
               checks.check_missing_children(opps, t["raw_splits"], lines).collect()}
    assert missing == {("D1", "splits"), ("D2", "splits")}


def test_inactive_rep_conditions(spark):
    emps = [
        ("E2", "R2", True, D(2020, 1, 1), None, LOAD),          # mapped, active: passes
        (None, "R3", True, D(2020, 1, 1), None, LOAD),          # no employee id: fails
        ("E4", "R4", False, D(2020, 1, 1), None, LOAD),         # inactive: fails
        ("E5", "R5", True, D(2020, 1, 1), D(2025, 12, 31), LOAD),  # left the day before: fails
        ("E6", "R6", True, D(2020, 1, 1), D(2026, 1, 1), LOAD),   # left on the first day: passes
        ("E7", "R7", None, D(2020, 1, 1), None, LOAD),          # NULL flag alone: passes
        ("E8", "R8", True, D(2026, 2, 1), None, LOAD),          # hired after the deal: passes
    ]
    reps = ["R1", "R2", "R3", "R4", "R5", "R6", "R7", "R8"]    # R1 is not in HR: fails
    t = seed_frames(spark, raw_employees=emps, raw_opportunities=[_deal("D1")],
                    raw_splits=[_split("D1", r, 12.5) for r in reps])
    _, s = _curated(t)
    got = {r.rep_id for r in checks.check_inactive_reps(s, t["raw_employees"],
                                                        t["comp_periods"]).collect()}
    assert got == {"R1", "R3", "R4", "R5"}


def test_null_invoice_keys_form_one_group(spark):
    t = seed_frames(spark, raw_invoices=[
        (None, "C1", D(2026, 1, 5), 1.0, "USD", LOAD), (None, "C2", D(2026, 1, 6), 2.0, "USD", LOAD)])
    rows = checks.check_duplicate_invoices(t["raw_invoices"]).collect()
    assert [(r.invoice_line_id, r.dup_count) for r in rows] == [(None, 2)]


def test_clean_input_still_gives_three_readiness_rows(spark):
    t = seed_frames(spark, raw_splits=[_split("O100", "R001", 100.0), _split("O200", "R001", 100.0)],
                    raw_invoices=[("INV-L1", "C", D(2026, 1, 5), 1.0, "USD", LOAD)])
    _, s = _curated(t)
    summary = checks.readiness_summary(
        checks.check_split_totals(s),
        checks.check_inactive_reps(s, t["raw_employees"], t["comp_periods"]),
        checks.check_duplicate_invoices(t["raw_invoices"]))
    assert sorted(r.fail_count for r in summary.collect()) == [0, 0, 0]


def test_empty_period_spine(spark):
    periods = [("2026-01", D(2026, 1, 1), D(2026, 1, 31), None),
               ("2026-02", D(2026, 2, 1), D(2026, 2, 28), None)]
    t = seed_frames(spark, comp_periods=periods)
    opps, s = _curated(t)
    spine = recon.recon_spine(t["raw_opportunities"], opps, credit.credit_rows(opps, s),
                              t["comp_periods"]).where("comp_period_id = '2026-02'")
    rows = [(r.row_count, r.total_amount, r.variance_to_prev) for r in spine.collect()]
    assert rows == [(0, None, None)] * 3


def test_repeated_deal_rows_fan_out(spark):
    t = seed_frames(spark, raw_opportunities=[
                                              _deal("O100", 100000.0, D(2026, 1, 10)),
                                              _deal("O100", 100000.0, D(2026, 1, 10))])
    opps, s = _curated(t)
    o100 = s.where("oppty_id = 'O100'")
    assert o100.count() == 4
    assert o100.agg({"split_pct": "sum"}).first()[0] == Decimal("200.0000")
    assert credit.credit_rows(opps, s).where("oppty_id = 'O100'").count() == 8
    from compclose.operators.trace import trace_deals
    assert trace_deals(opps, credit.credit_rows(opps, s), t["raw_employees"],
                       ["O100"]).count() == 16


def test_period_boundaries_and_won_flag(spark):
    t = seed_frames(spark, raw_opportunities=[
        _deal("first", date=D(2026, 1, 1)), _deal("last", date=D(2026, 1, 31)),
        _deal("after", date=D(2026, 2, 1)), _deal("flag_false", won=False),
        _deal("flag_null", won=None), _deal("no_date", date=None)])
    opps, _ = _curated(t)
    assert {r.oppty_id for r in opps.collect()} == {"first", "last"}


def test_overlap_rules(spark):
    a = [("a1", "R1", "territory", "T1", D(2026, 1, 1), D(2026, 1, 10)),
         ("a2", "R1", "territory", "T2", D(2026, 1, 10), None),          # touches a1 on the 10th
         ("a3", "R2", "role", "AE", D(2026, 1, 1), D(2026, 1, 9)),
         ("a4", "R2", "role", "SE", D(2026, 1, 10), D(2026, 1, 20)),      # day after: no overlap
         ("a5", "R3", "plan", "P", D(2026, 1, 20), D(2026, 1, 5))]       # reversed: covers nothing
    periods = frame(spark, "comp_periods", [("2026-01", D(2026, 1, 1), D(2026, 1, 31), None)])
    rows = checks.check_effective_overlaps(frame(spark, "rep_assignments", a), periods).collect()
    assert [(r.assignment_id_a, r.assignment_id_b, r.overlap_start, r.overlap_end) for r in rows] == [
        ("a1", "a2", D(2026, 1, 10), D(2026, 1, 10))]


def test_calendar_validation(spark):
    good = frame(spark, "comp_periods", [("2026-01", D(2026, 1, 1), D(2026, 1, 31), None)])
    assert load_comp_periods(good).first().is_locked is False
    for bad in (
        [("2026-01", D(2026, 1, 1), D(2026, 1, 31), None), ("2026-01", D(2026, 2, 1), D(2026, 2, 28), None)],
        [("2026-01", D(2026, 1, 31), D(2026, 1, 1), None)],
        [("a", D(2026, 1, 1), D(2026, 1, 31), None), ("b", D(2026, 1, 31), D(2026, 2, 28), None)],
        [(None, D(2026, 1, 1), D(2026, 1, 31), None)],
    ):
        with pytest.raises(CalendarError):
            load_comp_periods(frame(spark, "comp_periods", bad))
