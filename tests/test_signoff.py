"""Reports behind a period's sign-off, each on a few made-up rows with results written out by hand."""

from decimal import Decimal

import pytest

from compclose import jobs
from compclose.operators import assignments, credit, curation, earnings, fx, locked, recon, register
from compclose.plans import facts
from compclose.sources.sinks import OutputExistsError, new_output_dir
from tests.seed import LOAD, SEED, TS, D, frame, seed_frames

LATER = TS(2026, 2, 20)
LOCKED = ("2026-01", D(2026, 1, 1), D(2026, 1, 31), LOAD)
OPEN = ("2026-02", D(2026, 2, 1), D(2026, 2, 28), None)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_resolves_overlaps_and_gaps(spark):
    rows = frame(spark, "rep_assignments", [
        ("a1", "R1", "territory", "EAST", D(2026, 1, 1), D(2026, 1, 20)),
        ("a2", "R1", "territory", "WEST", D(2026, 1, 11), None),
        ("a2", "R1", "territory", "WEST", D(2026, 1, 11), None),
        ("a3", "R1", "territory", "NEVER", D(2026, 1, 15), D(2026, 1, 2)),
        ("a4", "R1", "plan", "P1", D(2026, 1, 11), D(2026, 1, 31)),
        ("a5", "R2", "role", "AE", D(2026, 1, 1), D(2026, 1, 5)),
        ("a6", "R2", "role", "AE", D(2026, 1, 6), D(2026, 1, 9)),
        ("a7", "R2", "role", "AE", D(2026, 1, 20), D(2026, 1, 20)),
    ])
    assert _rows(assignments.rep_territory_history(rows)) == sorted([
        ("R1", "EAST", None, None, D(2026, 1, 1), D(2026, 1, 10)),
        ("R1", "WEST", None, "P1", D(2026, 1, 11), D(2026, 1, 31)),
        ("R1", "WEST", None, None, D(2026, 2, 1), None),
        ("R2", None, "AE", None, D(2026, 1, 1), D(2026, 1, 9)),
        ("R2", None, "AE", None, D(2026, 1, 20), D(2026, 1, 20)),
    ], key=str)


def test_spine_at_lock_equals_the_spine_until_later_rows_come(spark):
    deals = [*SEED["raw_opportunities"], SEED["raw_opportunities"][0],
             ("O300", "A1", "Closed Won", D(2026, 1, 5), None, "USD", True, LOAD)]
    t = seed_frames(spark, comp_periods=[LOCKED, OPEN], raw_opportunities=deals)
    opps = curation.curate_opportunities(t["raw_opportunities"], t["comp_periods"])
    spine = recon.recon_spine(t["raw_opportunities"], opps, credit.credit_from_raw_splits(t["raw_splits"], opps), t["comp_periods"])
    want = _rows(spine.where("comp_period_id = '2026-01'"))
    assert _rows(locked.recon_at_lock(t["raw_opportunities"], t["raw_splits"], t["comp_periods"])) == want
    late = seed_frames(
        spark, comp_periods=[LOCKED, OPEN],
        raw_opportunities=[*deals, ("O400", "A1", "Closed Won", D(2026, 1, 6), 5.0, "USD", True, LATER)],
        raw_splits=[*SEED["raw_splits"], ("O100", "R001", "Revenue", 7.0, LATER)])
    assert _rows(locked.recon_at_lock(late["raw_opportunities"], late["raw_splits"], late["comp_periods"])) == want


def test_quarantined_deals_are_followed_up(spark):
    def deal(name, ingested=LOAD):
        return (name, "A", "Closed Won", D(2026, 1, 9), 100.0, "USD", True, ingested)

    t = seed_frames(
        spark, comp_periods=[LOCKED], raw_opportunities=[deal("D1"), deal("D2"), deal("D3"), deal("D4", LATER)],
        raw_splits=[("D1", "R1", "Revenue", 100.0, LATER), ("D2", "R1", "Revenue", 60.0, LOAD),
                    ("D3", "R1", "Revenue", 100.0, LOAD)])
    assert _rows(locked.followup_quarantined_deals(t["raw_opportunities"], t["raw_splits"], t["comp_periods"])) == [
        ("2026-01", "D1", "no_splits", None, None, Decimal("100.000000")),
        ("2026-01", "D2", "split_totals", "split_totals", Decimal("60.000000"), Decimal("60.000000")),
    ]


def test_usd_amounts_tell_rounding_from_real_differences(spark):
    names = {"D1": 10.0, "D2": 10.0, "D3": 10.0, "D4": None}
    deals = [(k, "A", "Closed Won", D(2026, 1, 11), v, " eur " if k != "D3" else "USD", True, LOAD)
             for k, v in names.items()]
    lines = [("D1", "1", 1, "P", 1.0, 3.33), ("D1", "1", 1, "P", 1.0, 3.33), ("D1", "2", 2, "P", 1.0, 3.33),
             ("D1", "3", 3, "P", 1.0, 3.34), ("D2", "4", 1, "P", 1.0, 9.0), ("D3", "5", 1, "P", 1.0, 10.0)]
    rates = [("EUR", D(2026, 1, 9), 9.0, TS(2026, 1, 9)), ("EUR", D(2026, 1, 9), 1.5, TS(2026, 1, 10)),
             ("EUR", D(2026, 1, 10), None, LOAD), ("EUR", D(2026, 1, 12), 7.0, LOAD)]
    t = seed_frames(spark, raw_opportunities=deals)
    out = fx.bookings_in_usd(t["raw_opportunities"], frame(spark, "opportunity_lines", lines),
                             frame(spark, "fx_rates", rates), t["comp_periods"])
    # 3.33 * 1.5 = 4.995, up to 5.00, twice; 3.34 * 1.5 = 5.01
    assert {r.oppty_id: (r.amount_usd, r.lines_usd, r.status) for r in out.collect()} == {
        "D1": (Decimal("15.00"), Decimal("15.01"), "rounding"), "D2": (Decimal("15.00"), Decimal("13.50"), "mismatch"),
        "D3": (Decimal("10.00"), Decimal("10.00"), "equal"), "D4": (None, None, None)}
    within = {r.oppty_id: r.within_tolerance for r in fx.fx_rounding_variance(out).collect()}
    assert within == {"D1": True}


def _earned(spark, rows):
    return spark.createDataFrame(rows, "comp_period_id string, rep_id string, plan_id string, earned decimal(18,2)")


def test_reported_earnings_and_true_ups(spark):
    periods = frame(spark, "comp_periods", [LOCKED, OPEN])
    earned = _earned(spark, [("2026-01", "R1", "P", Decimal("100.00")), ("2026-01", "R2", "P", Decimal("50.00")),
                             ("2026-02", "R1", "P", Decimal("999.00"))])
    reported = frame(spark, "reported_earnings", [
        ("2026-01", "R1", "P", "overlay", 5.0, LOAD), ("2026-01", "R1", "P", "overlay", 80.0, LATER),
        ("2026-01", "R1", "P", "overlay", 80.0, LATER), ("2026-01", "R2", "P", "overlay", 50.0, LOAD),
        ("2026-01", "R3", "P", "overlay", 7.0, LOAD)])
    found = earnings.check_earnings_vs_plan(earned, reported, periods)
    assert {(r.rep_id, r.difference, r.status) for r in found.collect()} == {
        ("R1", Decimal("-20.00"), "differs"), ("R3", Decimal("7.00"), "not_recomputed")}

    def adjusted(*rows):
        return frame(spark, "adjustments", [(i, None, rep, "FIX", v, ok, "Ann", None, LOAD, None)
                                            for i, rep, v, ok in rows])

    owed = earnings.propose_true_ups(earned, reported, adjusted((1, "R1", 5.0, True), (2, "R1", 9.0, False)), periods)
    assert {(r.rep_id, r.true_up, r.landing_period_id) for r in owed.collect()} == {
        ("R1", Decimal("15.00"), "2026-02"), ("R3", Decimal("-7.00"), "2026-02")}
    settled = adjusted((1, "R1", 5.0, True), (3, "R1", 15.0, True), (4, "R3", -7.0, True))
    assert earnings.propose_true_ups(earned, reported, settled, periods).count() == 0


def test_variance_classes(spark):
    found = spark.createDataFrame(
        [("2026-01", "Credited", d, Decimal(v)) for d, v in
         {"D1": "9999", "D2": "-10000", "D3": "10", "D4": "10", "D5": "10", "D6": "10"}.items()]
        + [("2026-01", "Paid", "E1", Decimal("1"))],
        "comp_period_id string, stage string, entity_id string, variance decimal(38,6)")
    explained = frame(spark, "variance_explanations", [
        ("2026-01", "Credited", "D1", " timing_lag ", None, True, "Ann", LOAD),
        ("2026-01", "Credited", "D3", "UNEXPLAINED", None, True, "Ann", LATER),
        ("2026-01", "Credited", "D3", "TIMING_LAG", None, True, "Ann", LOAD),
        ("2026-01", "Credited", "D4", "TIMING_LAG", None, False, None, LOAD),
        ("2026-01", "Credited", "D6", "CREDIT_DROP", None, True, "Ann", LOAD),
        ("2026-01", "Accrual", "2026-01", None, None, True, "Ann", LOAD),
        ("2026-01", "Accrual", "2026-01", None, None, False, "Ann", LATER),
        ("2026-02", "Accrual", "2026-02", None, None, True, "Ann", LOAD)])
    periods = frame(spark, "comp_periods", [LOCKED, OPEN])
    plans = frame(spark, "comp_plans", [("VP", 2026, "VP", True, "overlay", 0.0, None, 1.0, None, 0.0)])
    held = frame(spark, "rep_assignments", [("a", "R9", "plan", "VP", D(2026, 1, 31), None)])
    payouts = frame(spark, "payouts", [("2026-01", "E1", 500000.0, None, "USD", LOAD)])
    out = register.variance_register(
        found, frame(spark, "raw_splits", [("D5", "R9", "Revenue", 1.0, LOAD)]),
        frame(spark, "raw_employees", []), held, plans, periods, payouts, explained)
    assert {r.entity_id: r["class"] for r in out.collect()} == {
        "D1": "acceptable", "D2": "blocking", "D3": "blocking", "D4": "acceptable", "D5": "blocking",
        "D6": "investigate", "E1": "blocking"}
    assert [r.comp_period_id for r in register.missing_accruals(periods, explained).collect()] == ["2026-01"]


@pytest.mark.parametrize("most", [0, 100])
def test_vp_plus_people_are_found_whether_few_or_many(spark, monkeypatch, most):
    monkeypatch.setattr(register, "MOST_VP_PLUS", most)
    found = spark.createDataFrame(
        [(p, stage, e, Decimal(1)) for p in ("2026-01", "2026-02") for stage, e in
         [("Credited", "D1"), ("Credited", "D2"), ("Credited", "D3"), ("Paid", "E1"), ("Paid", "E2"), ("Paid", "D1")]],
        "comp_period_id string, stage string, entity_id string, variance decimal(38,6)")
    splits = frame(spark, "raw_splits", [(d, rep, "Revenue", 1.0, LOAD) for d, rep in [
        ("D1", "R1"), ("D1", "R1"), ("D1", "R2"), ("D2", "R2"), ("D3", None), ("D9", "R1")]])
    people = frame(spark, "raw_employees", [
        (e, rep, True, D(2020, 1, 1), None, LOAD) for e, rep in [("E1", "R1"), ("E1", "R2"), ("E2", None), (None, "R1")]])
    held = frame(spark, "rep_assignments", [
        ("a", "R1", "plan", "VP", D(2026, 1, 5), D(2026, 1, 9)), ("a", "R1", "plan", "VP", D(2026, 1, 5), D(2026, 1, 9)),
        ("b", "R2", "plan", "AE", D(2026, 1, 1), None), ("c", "R2", "role", "VP", D(2026, 1, 1), None)])
    plans = frame(spark, "comp_plans", [("VP", 2026, "VP", True, "overlay", 0.0, None, 1.0, None, 0.0),
                                        ("AE", 2026, "AE", False, "overlay", 0.0, None, 1.0, None, 0.0)])
    out = register.variance_register(found, splits, people, held, plans, frame(spark, "comp_periods", [LOCKED, OPEN]),
                                     frame(spark, "payouts", []), frame(spark, "variance_explanations", [])).collect()
    assert len(out) == 12 and {tuple(r)[:3] for r in out if r.vp_plus} == {
        ("2026-01", "Credited", "D1"), ("2026-01", "Paid", "E1")}


def test_open_issues_block_until_acknowledged(spark):
    issues = frame(spark, "issue_log", [
        (1, "2026-01", None, "x", -10000.0, LOAD, None, True, None), (2, "2026-01", None, "x", 5.0, LOAD, None, None, None),
        (3, "2026-01", None, "x", 5.0, LOAD, None, True, None), (4, "2026-01", None, "x", 99999.0, LOAD, LATER, None, None)])
    out = register.open_issues(issues, frame(spark, "payouts", []), frame(spark, "rep_assignments", []),
                               frame(spark, "comp_plans", []), frame(spark, "comp_periods", [LOCKED]))
    assert {(r.entity_id, r.blocker) for r in out.collect()} == {("1", "material_issue"), ("2", "unacknowledged_issue")}


def test_readers_find_the_last_whole_version(spark):
    t = seed_frames(spark)
    store = new_output_dir(spark, "test-store")
    raw = [t["raw_opportunities"], t["raw_splits"], t["raw_employees"], t["comp_periods"]]
    assert facts.publish_curated_facts(raw[0].where("oppty_id = 'O100'"), *raw[1:], store) == 1
    # A load that stopped after its tables, before it was published.
    facts.write_curated_facts(*raw, f"{store}/tables/2-stopped")
    assert facts.current_curated_facts(spark, store)["opportunities"].count() == 1
    assert facts.publish_curated_facts(*raw, store) == 2
    assert facts.current_curated_facts(spark, store)["opportunities"].count() == 2
    assert facts.current_curated_facts(spark, store, 1)["opportunities"].count() == 1
    totals = {(r.version, r.fact): (r.row_count, r.is_current) for r in facts.version_totals(spark, store).collect()}
    assert totals[1, "splits"] == (2, False) and totals[2, "splits"] == (4, True)


def test_records_of_earlier_runs_stay(spark, root):
    data, store = str(root / "sf0.001"), new_output_dir(spark, "test-records")
    first = jobs.control_total_history(spark, data, ("r1",), store).count()
    assert jobs.control_total_history(spark, data, ("r2",), store).count() == 2 * first
    with pytest.raises(OutputExistsError):
        jobs.control_total_history(spark, data, ("r2",), store)
    assert jobs.run_manifest(spark, data, "m1", store=store).count() == 3
    with pytest.raises(OutputExistsError):
        jobs.run_manifest(spark, data, "m1", store=store)
    logged = jobs.exception_log(spark, data, store).count()
    assert jobs.exception_log(spark, data, store).count() == 2 * logged
