"""Explaining reports against plain Python over the same tables, which hold repeats, ties and nulls."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from compclose import analysis, jobs
from compclose.operators import commission, credit, curation, earnings, matching
from compclose.plans.replay import RunStore
from compclose.sources.tables import Tables

SPLIT_TYPES = {"new_business": "Revenue", "overlay": "Overlay"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, root):
    return str(root / request.param)


@pytest.fixture(scope="module")
def table(spark, folder):
    tables, read = Tables(spark, folder), {}

    def rows(name):
        if name not in read:
            read[name] = getattr(tables, name).collect()
        return read[name]

    return rows


@pytest.fixture(scope="module")
def earned(spark, folder):
    return jobs.compute_earnings(spark, folder).collect()


@pytest.fixture(scope="module")
def credit_rows(spark, folder):
    t = Tables(spark, folder)
    return analysis._credit_rows(t).collect()


def _cents(value) -> Decimal:
    exact = Decimal(value.numerator) / value.denominator if isinstance(value, Fraction) else Decimal(value)
    return exact.quantize(Decimal("0.01"), ROUND_HALF_UP)


def _tiers(plans) -> dict:
    """Distinct tiers by plan and component, and caps by plan."""
    tiers, caps = defaultdict(set), {}
    for p in plans:
        numbers = [None if v is None else Fraction(str(v)) for v in (p.tier_from, p.tier_to, p.rate_pct, p.threshold)]
        tiers[p.plan_id, p.component].add(tuple(numbers))
        if p.period_cap is not None:
            caps[p.plan_id] = min(Fraction(str(p.period_cap)), caps.get(p.plan_id, math.inf))
    return tiers, caps


def _pay(tiers, credit_, total) -> Fraction:
    return sum((rate / 100 * max(Fraction(0), min(credit_, credit_ if to is None else to) - from_)
                for from_, to, rate, threshold in tiers if total > threshold), Fraction(0))


def _earned(tiers, caps, plan, new_business, overlay) -> Decimal:
    gross = sum(_pay(tiers[plan, c], Fraction(v), Fraction(v))
                for c, v in (("new_business", new_business), ("overlay", overlay)))
    return _cents(min(gross, caps.get(plan, gross)))


def test_deals_share_every_cent_of_the_earnings(spark, folder, table, earned, credit_rows):
    tiers, caps = _tiers(table("comp_plans"))
    deals = defaultdict(lambda: [None, Fraction(0)])
    for r in credit_rows:
        if r.split_type in SPLIT_TYPES.values():
            deal = deals[r.comp_period_id, r.rep_id, r.split_type, r.oppty_id]
            deal[0] = min(r.close_date, deal[0] or r.close_date)
            deal[1] += Fraction(r.credit or 0)
    want = {}
    for e in earned:
        shares, credits = defaultdict(Fraction), defaultdict(Fraction)
        for component, kind in SPLIT_TYPES.items():
            own = sorted((d[0], key[3], d[1]) for key, d in deals.items() if key[:3] == (e.comp_period_id, e.rep_id, kind))
            total, upto = sum((c for *_, c in own), Fraction(0)), Fraction(0)
            for _, deal, c in own:
                rates = tiers[e.plan_id, component]
                shares[deal] += _pay(rates, upto + c, total) - _pay(rates, upto, total)
                credits[deal] += c
                upto += c
        gross, cap = sum(shares.values()), caps.get(e.plan_id, math.inf)
        if gross > cap:
            shares = {d: s * cap / gross for d, s in shares.items()}
        down = {d: math.floor(s * 100) for d, s in shares.items()}
        missing = None if e.earned is None else int(e.earned * 100) - sum(down.values())
        order = sorted(shares, key=lambda d: (-(shares[d] * 100 - down[d]), d))
        for place, deal in enumerate(order):
            cents = None if e.earned is None else Decimal(down[deal] + (place < missing)) / 100
            want[e.comp_period_id, e.rep_id, deal] = (round(float(credits[deal]), 6), cents)
    got = {(r.comp_period_id, r.rep_id, r.oppty_id): (round(float(r.credit), 6), r.commission)
           for r in analysis.deal_commission(spark, folder).collect()}
    assert got == want


def test_deals_of_both_components_ties_and_missing_plans(spark):
    day = dt.date(2025, 1, 2)
    credit_rows = spark.createDataFrame(
        [("p", rep, deal, kind, day, None if v is None else Decimal(v)) for rep, deal, kind, v in [
            ("r", "a", "Revenue", "0.50"), ("r", "b", "Revenue", "0.50"), ("r", "b", "Revenue", None),
            ("r", "b", "Overlay", "3.00"), ("r", "c", "Overlay", None), ("r", "d", "Bonus", "9.00"),
            (None, "a", "Revenue", "1.00"), ("s", "a", "Revenue", "7.00"), ("gone", "a", "Revenue", "5.00")]],
        "comp_period_id string, rep_id string, oppty_id string, split_type string, close_date date, credit decimal(31,8)")
    plans = spark.createDataFrame(
        [("x", component, 0.0, None, 1.0, 0.0, None) for component in SPLIT_TYPES] * 2,
        "plan_id string, component string, tier_from double, tier_to double, rate_pct double, threshold double, period_cap double")
    earned = spark.createDataFrame(
        [("p", "r", "x", Decimal(1), Decimal(3), Decimal("0.04")), ("p", "s", None, Decimal(7), Decimal(0), None)],
        "comp_period_id string, rep_id string, plan_id string, new_business_credit decimal(38,6), "
        "overlay_credit decimal(38,6), earned decimal(18,2)")
    deals = commission.credit_by_deal(credit_rows)
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in commission.deal_commission(deals, earned, plans).collect()}
    assert got == {("r", "a"): (Decimal("0.5"), Decimal("0.01")), ("r", "b"): (Decimal("3.5"), Decimal("0.03")),
                   ("r", "c"): (0, 0), ("s", "a"): (7, None)}
    sums = {tuple(r) for r in commission.deal_credit_by_rep(deals).collect()}
    assert sums == {("p", "r", "Revenue", 3, Decimal(1)), ("p", "r", "Overlay", 2, Decimal(3)),
                    ("p", "s", "Revenue", 1, Decimal(7)), ("p", "gone", "Revenue", 1, Decimal(5))}


def test_modelled_plans_pay_by_their_own_rates(spark, folder, table, earned):
    tiers, caps = _tiers(table("comp_plans"))
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), 0, 0])
    for e in earned:
        for plan in {p.plan_id for p in table("comp_plans")} if e.earned is not None else ():
            modelled = _earned(tiers, caps, plan, e.new_business_credit, e.overlay_credit)
            sums = want[e.comp_period_id, e.plan_id, plan]
            for i, v in enumerate((1, e.earned, modelled, modelled > e.earned, modelled < e.earned)):
                sums[i] += v
    got = {tuple(r)[:3]: list(r)[3:] for r in analysis.model_plan_change(spark, folder).collect()}
    assert got == dict(want)


def test_variance_drivers_equal_an_exhaustive_search(spark, folder, table, earned):
    tiers, _ = _tiers(table("comp_plans"))
    ends = {p.comp_period_id: p.period_end for p in table("comp_periods") if p.lock_ts}
    base = defaultdict(Decimal)
    for e in earned:
        if e.earned is not None:
            parts = {c: _cents(_pay(tiers[e.plan_id, c], Fraction(v), Fraction(v)))
                     for c, v in (("new_business", e.new_business_credit), ("overlay", e.overlay_credit))}
            for c, v in [*parts.items(), ("cap", e.earned - sum(parts.values()))]:
                base[e.comp_period_id, e.rep_id, e.plan_id, c] -= v
    latest = {}
    for r in table("reported_earnings"):
        key = (r.comp_period_id, r.rep_id, r.plan_id, r.component)
        latest[key] = max(latest.get(key, (r.reported_ts, -math.inf)), (r.reported_ts, -math.inf if r.earned is None else r.earned))
    for key, (_, v) in latest.items():
        base[key] += _cents(str(v)) if v != -math.inf else 0
    sums, sizes = defaultdict(lambda: [Decimal(0), 0]), Counter()
    for (period, rep, plan, component), v in base.items():
        if period in ends and v:
            territory = _in_force(table("rep_assignments"), rep, "territory", ends[period]) or "none"
            sizes[period] += abs(v)
            for c in itertools.product(*[(d, "*") for d in (rep, plan, component, territory)]):
                sums[period, *c][0] += v
                sums[period, *c][1] += 1
    want = {k: tuple(v) for k, v in sums.items() if k[1:] == ("*",) * 4 or v[0] and abs(v[0]) * 20 >= sizes[k[0]]}
    want |= {(p, *"****"): (Decimal(0), 0) for p in ends if p not in sizes}
    got = analysis.earnings_variance_drivers(spark, folder).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == want and len(got) == len(want)


def _in_force(assignments, rep, kind, day, known_on=None) -> str | None:
    found = [(-a.effective_start.toordinal(), a.assignment_id, a.value) for a in assignments
             if a.rep_id == rep and a.kind == kind and a.effective_start <= day
             and (a.effective_end is None or a.effective_end >= day)
             and (known_on is None or a.effective_start + dt.timedelta(days=10 * int(
                 a.assignment_id[-1] if a.assignment_id[-1].isdigit() else 0)) <= known_on)]
    return min(found)[2] if found else None


def test_late_assignments_move_credit_and_earnings(spark, folder, table, earned, credit_rows):
    tiers, caps = _tiers(table("comp_plans"))
    locked = {p.comp_period_id: p for p in table("comp_periods") if p.lock_ts}
    own, want, seen = defaultdict(list), defaultdict(Fraction), {}
    for a in table("rep_assignments"):
        own[a.rep_id].append(a)

    def values(rep, kind, day, period):
        key = rep, kind, day, period
        if key not in seen:
            seen[key] = tuple(_in_force(own[rep], rep, kind, day, k) for k in (locked[period].lock_ts.date(), None))
        return seen[key]

    for r in credit_rows:
        if r.comp_period_id in locked and r.rep_id is not None:
            then, now = values(r.rep_id, "territory", r.close_date, r.comp_period_id)
            if then != now:
                want[r.comp_period_id, r.rep_id, "territory", then, now] += Fraction(r.credit or 0)
    for e in earned:
        if e.comp_period_id in locked:
            then, now = values(e.rep_id, "plan", locked[e.comp_period_id].period_end, e.comp_period_id)
            if then != now:
                credits = e.new_business_credit, e.overlay_credit
                want[e.comp_period_id, e.rep_id, "plan", then, now] = sum(
                    sign * Fraction(_earned(tiers, caps, plan, *credits)) for sign, plan in ((1, now), (-1, then)) if plan)
    got = analysis.retro_assignment_impact(spark, folder).collect()
    assert {tuple(r)[:5]: round(float(r.amount), 5) for r in got} == {k: round(float(v), 5) for k, v in want.items()}
    assert len(got) == len(want)


def test_changes_since_the_lock(spark, folder, table):
    want = set()
    for name, key, date in (("raw_opportunities", "oppty_id", "close_date"), ("raw_invoices", "invoice_line_id", "invoice_date"),
                            ("raw_usage", "usage_event_id", "usage_date")):
        by_key = defaultdict(list)
        for r in table(name):
            if r[key] is not None:
                by_key[r[key]].append(r.asDict())

        def held(rows, period):
            newest = max((r["ingest_ts"] for r in rows), default=None)
            return {tuple((c, v) for c, v in r.items() if c != "ingest_ts") for r in rows
                    if r["ingest_ts"] == newest and r[date] and period.period_start <= r[date] <= period.period_end
                    and r.get("is_closed_won", True)}

        for p in table("comp_periods"):
            for k, rows in by_key.items() if p.lock_ts else ():
                if any(r[date] and p.period_start <= r[date] <= p.period_end for r in rows):
                    then, now = held([r for r in rows if r["ingest_ts"] <= p.lock_ts], p), held(rows, p)
                    if then != now:
                        want.add((p.comp_period_id, name, k, "changed" if then and now else "removed" if then else "added"))
    got = analysis.changes_since_lock(spark, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def _earnings_of(t, deals, splits) -> dict:
    rows = credit.credit_from_raw_splits(splits, curation.curate_opportunities(deals, t.comp_periods))
    by_rep = credit.eligible_credit(credit.credit_by_rep(rows), t.raw_employees, t.comp_periods)
    out = earnings.compute_earnings(by_rep, t.rep_assignments, t.comp_plans, t.comp_periods).collect()
    return {(r.comp_period_id, r.rep_id): r.earned or Decimal(0) for r in out}


def test_earnings_bridge_equals_three_calculations(spark, folder, table):
    t = Tables(spark, folder)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in analysis.earnings_bridge_since_lock(spark, folder).collect()}
    now = _earnings_of(t, t.raw_opportunities, t.raw_splits)
    for period in [p for p in table("comp_periods") if p.lock_ts][3::11]:
        known = F.col("ingest_ts") <= F.lit(str(period.lock_ts)).cast("timestamp_ntz")
        then = _earnings_of(t, t.raw_opportunities.where(known), t.raw_splits.where(known))
        deals = _earnings_of(t, t.raw_opportunities, t.raw_splits.where(known))
        want = {}
        for key in {k for k in now if k[0] == period.comp_period_id}:
            a, b, c = (x.get(key, Decimal(0)) for x in (then, deals, now))
            if b != a or c != b:
                want[key] = (a, b - a, c - b, c)
        assert {k: v for k, v in got.items() if k[0] == period.comp_period_id} == want


def test_recorded_runs_replay_equal_and_name_changed_inputs(spark, folder, table, tmp_path):
    t, store = Tables(spark, folder), RunStore(spark, str(tmp_path / "store"))
    store.record(t)
    first = {tuple(r)[:2]: r for r in store.replay(t).collect()}
    locked = [p for p in table("comp_periods") if p.lock_ts]
    assert len(first) == 3 * len(locked) and all(r.recorded_hash == r.replayed_hash for r in first.values())
    assert store.changed_inputs().count() == 0
    period = locked[5]
    deals = [r for r in table("raw_opportunities") if r.is_closed_won and r.close_date and r.ingest_ts <= period.lock_ts
             and period.period_start <= r.close_date <= period.period_end]
    assert first[period.comp_period_id, "opportunities"].row_count == len(deals)

    # A deal that arrives after all locks, and one slipped in before the sixth.
    late = t.raw_opportunities.where(F.col("is_closed_won") & (F.col("close_date") == F.lit(deals[0].close_date))).limit(1)
    late = late.withColumn("ingest_ts", F.lit("2027-01-01 00:00:00").cast("timestamp_ntz")).checkpoint()
    more = Tables(spark, folder)
    more._cache["raw_opportunities"] = t.raw_opportunities.unionByName(late)
    again = {tuple(r)[:2]: r for r in store.replay(more).collect()}
    assert all(r.recorded_hash == r.replayed_hash == first[k].recorded_hash for k, r in again.items())
    assert again[period.comp_period_id, "opportunities"].drifted and store.changed_inputs().count() == 0
    slipped = late.withColumn("ingest_ts", F.lit(str(period.lock_ts)).cast("timestamp_ntz"))
    more._cache["raw_opportunities"] = t.raw_opportunities.unionByName(slipped)
    store.record(more)  # nothing to record anew
    again = {tuple(r)[:2]: r for r in store.replay(more).collect()}
    assert again[period.comp_period_id, "opportunities"].replayed_hash != first[period.comp_period_id, "opportunities"].recorded_hash
    changed = {tuple(r) for r in store.changed_inputs().select("comp_period_id", "table_name").collect()}
    assert changed == {(p.comp_period_id, "raw_opportunities") for p in locked if p.lock_ts >= period.lock_ts}


def test_neighbouring_variances_cancel_once(spark, folder, table):
    recon = {(r.customer_external_id, r.comp_period_id): r.difference or Decimal(0)
             for r in jobs.billing_vs_usage_recon(spark, folder).collect()}
    periods = [p.comp_period_id for p in sorted(table("comp_periods"), key=lambda p: p.period_start)]
    want = {}
    for customer in {c for c, _ in recon}:
        open_ = [recon.get((customer, p), Decimal(0)) for p in periods]
        matched = [Decimal(0)] * (len(periods) + 1)
        for i in range(1, len(periods)):
            if open_[i - 1] * open_[i] < 0:
                matched[i] = size = min(abs(open_[i - 1]), abs(open_[i]))
                for j in (i - 1, i):
                    open_[j] -= size if open_[j] > 0 else -size
        for i, p in enumerate(periods):
            if (customer, p) in recon:
                want[p, customer] = (recon[customer, p], matched[i], matched[i + 1], open_[i])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in analysis.match_timing_variances(spark, folder).collect()}
    assert got == want and any(v[1] for v in want.values())


def test_suggested_ids_are_all_within_one_edit(spark):
    known = ["AB1", "ab2", " ABC ", "B1", "", "XYZ9", "A", None, "ÉB1"]
    used = ["AB1", "AB3", "BA1", "abc", "AB12", "Q", None, "xyz", "AB3", "éb1"]

    def near(a: str, b: str) -> int | None:
        a, b = a.strip().upper(), b.strip().upper()
        shorter, longer = sorted((a, b), key=len)
        cut = {longer[:i] + longer[i + 1:] for i in range(len(longer))}
        one = shorter in cut or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return 0 if a == b else 1 if one else None

    want = set()
    for u in set(used) - set(known) - {None}:
        found = {("k", u, k, near(u, k), used.count(u)) for k in known if k is not None and near(u, k) is not None}
        want |= found or {("k", u, None, None, used.count(u))}
    uses = matching.ids_in_use([("k", spark.createDataFrame([(u,) for u in used], "id string"), "id")])
    got = matching.suggest_id_matches(uses, spark.createDataFrame([("k", k) for k in known], "kind string, id string"))
    assert set(map(tuple, got.collect())) == want


def test_every_suggestion_is_made_once(spark):
    texts = ["".join(t) for n in range(1, 5) for t in itertools.product("AB", repeat=n)]
    known, used = texts[::2] + texts[::4] + [" aab"], texts[1::2] + ["aab", "AAB ", "aab"]
    uses = matching.ids_in_use([("k", spark.createDataFrame([(u,) for u in used], "id string"), "id")] * 2)
    got = matching.suggest_id_matches(uses, spark.createDataFrame([("k", k) for k in known], "kind string, id string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and {r[1] for r in rows} == set(used) - set(known)
    assert {r[2:] for r in rows if r[1] == "aab" and r[3] == 0} == {(k, 0, 4) for k in set(known) if k.strip().upper() == "AAB"}


def _silences(rows) -> set[tuple]:
    arrivals = defaultdict(set)
    for r in rows:
        if r.customer_external_id is not None:
            arrivals[r.customer_external_id].add(r.ingest_ts)
    clock, out = max(r.ingest_ts for r in rows), set()
    for customer, seen in arrivals.items():
        seen = sorted(seen)
        out |= {(customer, a, b) for a, b in zip(seen, seen[1:]) if b - a > dt.timedelta(hours=48)}
        if clock - seen[-1] > dt.timedelta(hours=48):
            out.add((customer, seen[-1], None))
    return out


def test_silent_customers_of_one_file(spark, folder, table):
    got = analysis.stream_silent_customers(spark, folder).collect()
    assert set(map(tuple, got)) == _silences(table("raw_usage")) and len(got) == len(set(got))


def _usage_in_files(spark, folder, files: int) -> None:
    """One event per file, each an hour after the last and the odd ones late."""
    schema = "usage_event_id string, customer_external_id string, usage_date date, usage_amount double, ingest_ts timestamp_ntz"
    day = dt.date(2025, 1, 10)
    rows = [(f"u{i}", "a", day - dt.timedelta(days=9 * (i % 2)), 1.5, dt.datetime(2025, 1, 11, i)) for i in range(files)]
    spark.createDataFrame(rows, schema).repartitionByRange(files, "ingest_ts").write.parquet(f"{folder}/raw_usage.parquet")
