"""Properties of reports whose output is not fixed row for row."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compclose import jobs
from compclose.operators import audit, credit, curation, recon
from compclose.operators.graph import customer_account_clusters
from compclose.plans.facts import deal_log, merge_versions, upsert_loads
from compclose.sources.tables import Tables
from tests.helpers import duck

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_customers_within_five_percent(spark, root, dataset):
    d = root / dataset
    got = {r.comp_period_id: (r.approx_customers, r.events)
           for r in jobs.approx_distinct_usage_customers(spark, str(d)).collect()}
    exact = duck(d).execute("""
        SELECT p.comp_period_id, count(DISTINCT u.customer_external_id), count(*)
        FROM raw_usage u JOIN comp_periods p ON u.usage_date BETWEEN p.period_start AND p.period_end
        GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for pid, n, events in exact:
        approx, ev = got[pid]
        assert ev == events
        assert abs(approx - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_quantiles_rank_error(spark, root, dataset):
    d = root / dataset
    got = {r.comp_period_id: (r.p50, r.p90, r.p99)
           for r in jobs.approx_usage_amount_quantiles(spark, str(d)).collect()}
    con = duck(d)
    amounts = con.execute("""
        SELECT p.comp_period_id, list(u.usage_amount ORDER BY u.usage_amount)
        FROM raw_usage u JOIN comp_periods p ON u.usage_date BETWEEN p.period_start AND p.period_end
        WHERE u.usage_amount IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(amounts)
    for pid, values in amounts:
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[pid]):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_audit_sample_is_a_reproducible_subset(spark, root, dataset):
    d = str(root / dataset)
    t = Tables(spark, d)
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    pop = {(r.comp_period_id, r.oppty_id) for r in opps.select("comp_period_id", "oppty_id").collect()}
    a = [tuple(r) for r in audit.audit_sample_deals(opps, seed=7).collect()]
    b = [tuple(r) for r in audit.audit_sample_deals(opps, seed=7).collect()]
    assert sorted(a) == sorted(b)
    assert len(set(a)) == len(a) and set(a) <= pop
    sizes = {}
    for p, _ in pop:
        sizes[p] = sizes.get(p, 0) + 1
    counts = {}
    for p, _ in a:
        counts[p] = counts.get(p, 0) + 1
    assert counts == {p: min(25, n) for p, n in sizes.items()}
    # brute force: rank every deal of a period by the same seeded key in Python
    keyed = opps.select("comp_period_id", "oppty_id").distinct().withColumn(
        "_u", F.xxhash64(F.lit(7), F.col("oppty_id")).bitwiseAND(F.lit((1 << 53) - 1))
    ).collect()
    by_period = {}
    for r in keyed:
        by_period.setdefault(r.comp_period_id, []).append((r._u, r.oppty_id))
    expected = {(p, o) for p, rows in by_period.items() for _, o in sorted(rows)[:25]}
    assert set(a) == expected


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, a in edges:
        ra, rb = find(("customer", c)), find(("account", a))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        cid = min(n for t, n in members if t == "account")
        for m in members:
            out[m] = (cid, len(members))
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_clusters_match_union_find(spark, root, dataset):
    d = root / dataset
    edges = duck(d).execute("""SELECT customer_external_id, account_id FROM account_map
                               WHERE customer_external_id IS NOT NULL AND account_id IS NOT NULL""").fetchall()
    expected = _components(edges)
    got = {(r.node_type, r.node_id): (r.cluster_id, r.cluster_size)
           for r in customer_account_clusters(Tables(spark, str(d)).account_map).collect()}
    assert got == expected


def test_clusters_follow_long_chains(spark):
    # made-up chain c0-a0-c1-a1-...: one component whose smallest account is a00
    rows = []
    for i in range(12):
        rows.append((f"c{i:02d}", f"a{i:02d}", "billing", None))
        rows.append((f"c{i + 1:02d}", f"a{i:02d}", "billing", None))
    from tests.seed import frame
    got = customer_account_clusters(frame(spark, "account_map", rows)).collect()
    assert {r.cluster_id for r in got} == {"a00"}
    assert {r.cluster_size for r in got} == {25}


def test_content_hash_ignores_order_and_sees_changes(spark, root):
    t = Tables(spark, str(root / "sf0.001"))
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)

    def h(df):
        return audit.table_manifest({"x": (df, F.col("amount"))}, "r", None, "m").first().content_hash

    base = h(opps)
    assert h(opps.repartition(7)) == base
    assert h(opps.orderBy(F.desc("oppty_id"))) == base
    changed = opps.withColumn("amount", F.when(F.col("oppty_id") == F.lit(opps.first().oppty_id),
                                               F.col("amount") + 1).otherwise(F.col("amount")))
    assert h(changed) != base
    assert h(opps.limit(opps.count() - 1)) != base
    nulled = opps.withColumn("account_id", F.when(F.col("oppty_id") == F.lit(opps.first().oppty_id),
                                                  F.lit(None)).otherwise(F.col("account_id")))
    assert h(nulled) != base


def test_run_manifest_rejects_a_recorded_run(spark, root, tmp_path):
    from compclose.sources.sinks import OutputExistsError, append_run
    d = str(root / "sf0.001")
    m = jobs.run_manifest(spark, d, run_id="r-test", run_ts="2026-01-01 00:00:00")
    rows = {r.table_name: r for r in m.collect()}
    assert set(rows) == {"reps", "opportunities", "splits"}
    path = str(tmp_path / "manifest")
    append_run(spark, m.drop("run_id"), path, "r-test", ["run_id"], m.schema)
    with pytest.raises(OutputExistsError):
        append_run(spark, m.drop("run_id"), path, "r-test", ["run_id"], m.schema)


def test_control_history_rejects_repeated_run_id(spark, root, tmp_path):
    from compclose.sources.sinks import OutputExistsError, append_run
    spine = jobs.recon_spine(spark, str(root / "sf0.001")).drop("stage_order")
    path = str(tmp_path / "history")
    schema = spine.withColumn("run_id", F.lit("")).schema
    append_run(spark, spine, path, "r1", ["comp_period_id", "run_id"], schema)
    before = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    with pytest.raises(OutputExistsError):
        append_run(spark, spine, path, "r1", ["comp_period_id", "run_id"], schema)
    append_run(spark, spine, path, "r2", ["comp_period_id", "run_id"], schema)
    after = spark.read.parquet(path)
    assert sorted(tuple(r) for r in after.where("run_id = 'r1'").collect()) == before


@pytest.mark.parametrize("dataset", DATASETS)
def test_resumed_close_equals_uninterrupted(spark, root, dataset):
    rows = jobs.resume_close_run(spark, str(root / dataset), stop_after=2).collect()
    assert len(rows) == 11
    assert all(r.matches_uninterrupted for r in rows)
    assert {r.step for r in rows if r.written_on_resume} == {"readiness", "spine", "trace"}


@pytest.mark.parametrize("dataset", DATASETS)
def test_staged_load_round_trips(spark, root, dataset):
    from compclose.functions.hashing import multiset_hash
    from compclose.sources import staging
    from compclose.sources.tables import read_table
    d = str(root / dataset)
    _, staged = staging.stage_raw_extracts(spark, d, "2026-06-30 00:00:00")
    for name, df in staged.items():
        src = read_table(spark, d, name)
        assert df.agg(multiset_hash(df.columns)).first()[0] == src.agg(
            multiset_hash(src.columns)).first()[0]


def test_upsert_replay_and_grain(spark, root, tmp_path):
    d = str(root / "odd")
    t = Tables(spark, d)
    raw = t.raw_opportunities
    once = merge_versions(None, raw)
    twice = merge_versions(once, raw)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    log = deal_log(spark, str(tmp_path / "log"))
    want = sorted(map(tuple, once.collect()))
    upsert_loads(log, raw.where("ingest_ts < '2025-01-01'"))
    # A write that was killed leaves files without a commit marker.
    raw.limit(5).withColumn("amount", F.lit(1e9)).withColumn("ingest_ts", F.lit("2099-01-01").cast("timestamp_ntz")) \
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(str(tmp_path / "log/batch=x/attempt=y/load=2099-01-01"))
    assert sorted(map(tuple, upsert_loads(log, raw).collect())) == want
    assert sorted(map(tuple, upsert_loads(log, raw).collect())) == want
    assert log.read().select("load").distinct().count() == raw.select(F.to_date("ingest_ts")).distinct().count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_credit_laws(spark, root, dataset):
    t = Tables(spark, str(root / dataset))
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    s = curation.curate_splits(t.raw_splits, opps)
    c = credit.credit_rows(opps, s)
    e = credit.eligible_credit(c, t.raw_employees, t.comp_periods)
    assert e.count() == c.count()
    assert e.where("eligible").count() + e.where("NOT eligible").count() == c.count()
    spine = recon.recon_spine(t.raw_opportunities, opps, c, t.comp_periods)
    v3 = {r.comp_period_id: r.variance_to_prev for r in spine.where("stage_order = 3").collect()}
    drill = recon.recon_drilldown(opps, c).groupBy("comp_period_id").agg(F.sum("variance").alias("v"))
    for r in drill.collect():
        assert r.v == v3[r.comp_period_id]


@pytest.mark.parametrize("dataset", DATASETS)
def test_single_read_credit_equals_pairwise_credit(spark, root, dataset):
    t = Tables(spark, str(root / dataset))
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    # Repeat one deal row three times so every credit row of it occurs nine times.
    with_splits = opps.join(t.raw_splits.select("oppty_id"), "oppty_id", "left_semi")
    one = with_splits.orderBy("oppty_id", "comp_period_id").limit(1)
    opps = opps.unionByName(one).unionByName(one)
    pairwise = credit.credit_rows(opps, curation.curate_splits(t.raw_splits, opps))
    single = credit.credit_from_raw_splits(t.raw_splits, opps)
    assert single.columns == pairwise.columns
    assert single.exceptAll(pairwise).count() == 0
    assert pairwise.exceptAll(single).count() == 0


def test_results_survive_repartitioning(spark, root):
    from compclose.operators import checks
    t = Tables(spark, str(root / "odd"))
    opps = curation.curate_opportunities(t.raw_opportunities.repartition(13), t.comp_periods)
    s = curation.curate_splits(t.raw_splits.repartition(5), opps)
    a = sorted(map(tuple, checks.check_split_totals(s).collect()))
    b = sorted(map(tuple, jobs.check_split_totals(spark, str(root / "odd")).collect()))
    assert a == b
