"""Laws the jobs promise, checked against brute force on small built rows and on the shared tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from adlake import jobs
from adlake.operators.asof import asof_match
from adlake.operators.clean import asc, desc
from adlake.operators.contract import LoadRejected
from adlake.plans import loads as L
from adlake.plans import refresh as R
from adlake.sources.raw import read_export
from adlake.sources.tables import TableStore, dated


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_fact_ignores_order_and_repeats(spark, data_dir):
    raw = read_export(spark, str(data_dir / "odd"), "banner_shows")
    base = _bag(L.impressions_fact(raw, "2024-06-01"))
    shuffled = raw.repartition(7, F.rand(3)).unionByName(raw.repartition(3))
    assert _bag(L.impressions_fact(shuffled, "2024-06-01")) == base


def test_stage_counts_agree_with_loads(spark, data_dir):
    raw = R.read_exports(spark, str(data_dir / "odd"))
    counts = {(r.table_name, r.stage): r.rows for r in R.stage_counts(raw).collect()}
    assert counts[("fct_banners", "deduplicated")] == L.impressions_fact(raw["banner_shows"]).count()
    assert counts[("fct_banners", "with_user")] == raw["banner_shows"].where("user_id IS NOT NULL").count()
    assert counts[("cd_banner", "deduplicated")] == L.banner_rows(raw["banner_catalog"]).count()


def test_asof_matches_brute_force(spark):
    # Made-up impressions and installs: ties at one instant, NULL times, a user without impressions.
    def t(h, m=0):
        return dt.datetime(2024, 3, 1, h, m)

    fact = spark.createDataFrame(
        [("B2", "C1", "U1", t(9), 0), ("B1", "C2", "U1", t(9), 1), ("B3", "C1", "U1", t(11), 0),
         ("B1", "C1", "U1", None, 1), ("B1", "C1", "U2", t(23, 59), 1), ("B9", None, "U2", dt.datetime(2024, 2, 27, 1), 0)],
        "banner_id string, campaign_id string, user_id string, event_timestamp timestamp_ntz, is_clicked int",
    )
    installs = spark.createDataFrame(
        [("U1", t(9)), ("U1", t(10, 30)), ("U1", t(8)), ("U2", t(23, 59)), ("U2", dt.datetime(2024, 2, 28)), ("U3", t(12)), ("U1", None)],
        "user_id string, install_timestamp timestamp_ntz",
    )
    got = {(r.user_id, r.install_timestamp): (r.banner_id, r.campaign_id) for r in asof_match(
        installs, fact, "user_id", "install_timestamp", "event_timestamp", ["banner_id", "campaign_id", "is_clicked"],
        (asc("banner_id"), asc("campaign_id"), desc("is_clicked")), "backward", bucket_micros=3_600_000_000,
    ).collect()}
    f_rows = [r for r in fact.collect() if r.event_timestamp is not None]
    for u, when in [(r.user_id, r.install_timestamp) for r in installs.collect() if r.install_timestamp]:
        cands = [r for r in f_rows if r.user_id == u and r.event_timestamp <= when]
        best = None
        if cands:
            top = max(r.event_timestamp for r in cands)
            best = min(((r.banner_id or "￿", r.campaign_id or "￿"), r) for r in cands if r.event_timestamp == top)[1]
        assert got[(u, when)] == ((best.banner_id, best.campaign_id) if best else (None, None)), (u, when)


def test_reach_sketch_within_bound(spark, data_dir):
    root = str(data_dir / "sf0.01")
    exact = {r.campaign_id: r.users for r in jobs.campaign_reach(spark, root).collect()}
    approx = {r.campaign_id: r.users_estimate for r in jobs.campaign_reach_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.05 * n), k


def test_quantiles_within_rank_error(spark, data_dir):
    root = str(data_dir / "sf0.01")
    fact = jobs._fact(spark, root).where("campaign_id IS NOT NULL")
    per_user = fact.groupBy("campaign_id", "user_id").count().collect()
    shows = {}
    for r in per_user:
        shows.setdefault(r.campaign_id, []).append(r["count"])
    for r in jobs.impressions_per_user_quantiles(spark, root).collect():
        values = shows[r.campaign_id]
        n = len(values)
        assert r.users == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_stream_equals_batch(spark, data_dir):
    root = str(data_dir / "sf0.001")
    batch = _bag(jobs.impressions_fact(spark, root, run_date="2024-06-01"))
    assert _bag(jobs.impressions_stream_dedup(spark, root, run_date="2024-06-01")) == batch
    counts = _bag(jobs.campaign_counts(spark, root))
    assert _bag(jobs.campaign_counters_stream(spark, root)) == counts


def test_replace_is_repeatable(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    store = TableStore(spark, scratch)
    stale = dated(jobs._fact(spark, root, dt.date(2024, 1, 1)))
    fresh = dated(jobs._fact(spark, root, dt.date(2024, 6, 1)))
    store.replace("fct_banners", stale, "old")
    store.replace("fct_banners", fresh, "new")
    first = _bag(store.read("fct_banners"))
    _, wrote = store.replace("fct_banners", fresh, "new")
    assert not wrote
    assert _bag(store.read("fct_banners")) == first == _bag(fresh)


def test_rejected_refresh_writes_nothing(spark, data_dir, scratch):
    try:
        R.full_refresh(spark, str(data_dir / "odd"), scratch, "2024-06-01")
    except LoadRejected as err:
        assert "cd_user" in str(err)
    else:
        raise AssertionError("duplicate users must reject the refresh")
    assert TableStore(spark, scratch).current_commit("fct_banners") is None


def test_refresh_restart_is_idempotent(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    first = _bag(R.full_refresh(spark, root, scratch, "2024-06-01"))
    store = TableStore(spark, scratch)
    before = {t: store.current_commit(t).parts for t in R.TARGET_ORDER}
    assert _bag(R.full_refresh(spark, root, scratch, "2024-06-01")) == first
    assert {t: store.current_commit(t).parts for t in R.TARGET_ORDER} == before


def test_layout_lookup_equals_filter(spark, data_dir):
    root = str(data_dir / "sf0.001")
    fact = jobs._fact(spark, root)
    got = _bag(jobs.layout_lookup(spark, root, "2024-03-10", "2024-04-20", None, "C000000001"))
    expected = _bag(fact.where("to_date(event_timestamp) BETWEEN '2024-03-10' AND '2024-04-20' AND campaign_id = 'C000000001'"))
    assert got == expected and got


def test_late_impressions_brute_force(spark, data_dir):
    root = str(data_dir / "sf0.001")
    raw = spark.read.parquet(f"{root}/banner_shows.parquet").withColumn("t", jobs.parse_timestamp("timestamp")).collect()
    seen, expected = None, set()
    for pos, r in enumerate(raw):
        if r.t is None:
            continue
        if seen is not None and r.t < seen - dt.timedelta(hours=24):
            expected.add((pos, r.banner_id, (seen - r.t).total_seconds() / 3600))
        seen = r.t if seen is None else max(seen, r.t)
    got = {(r.position, r.banner_id, r.lateness_hours) for r in jobs.late_impressions(spark, root).collect()}
    assert got == expected and got


def test_pruned_fact_equals_projection(spark, data_dir):
    raw = read_export(spark, str(data_dir / "odd"), "banner_shows")
    full = L.impressions_fact(raw)
    for cols in (["campaign_id", "is_clicked"], ["user_id", "event_timestamp"], ["campaign_id", "placement", "device_type", "is_clicked"], ["banner_id", "geo"]):
        assert _bag(L.impressions_columns(raw, cols)) == _bag(full.select(*cols)), cols


def test_only_users_with_installs_have_their_impressions_cleaned_for_attribution(spark, data_dir, monkeypatch):
    root, cleaned, clean = str(data_dir / "sf0.001"), [], L.impressions_columns
    monkeypatch.setattr(L, "impressions_columns", lambda raw, columns: cleaned.append(raw) or clean(raw, columns))
    jobs.install_last_touch(spark, root)
    users = {r.user_id for r in jobs.installs_fact(spark, root).select("user_id").collect()}
    shown = {r.user_id for r in cleaned[0].select("user_id").collect()}
    assert shown and shown <= users
