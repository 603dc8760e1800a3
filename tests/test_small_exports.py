"""Jobs over small exports with literal expected rows. All rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from adlake import jobs
from adlake.operators.contract import TARGETS, LoadRejected, UnknownColumn, to_target
from adlake.plans.subscribers import SUBSCRIBER_TABLES
from adlake.sources.tables import TableStore

DAY = dt.date(2024, 6, 1)
HEADERS = {
    "banner_shows": "banner_id campaign_id user_id timestamp placement device_type os geo is_clicked",
    "app_installs": "user_id install_timestamp source",
    "user_actions": "user_id session_start actions",
    "banner_catalog": "banner_id creative_type message size target_audience_segment",
    "ad_campaigns": "campaign_id daily_budget start_date end_date",
    "app_users": "user_id segment tariff date_create date_end",
}
HEADERS |= {"banner_shows_next": HEADERS["banner_shows"], "campaign_changes": HEADERS["ad_campaigns"]}

ROWS = {
    "banner_shows": [
        ("B1", "C1", "U1", "2024-03-01 10:00:00", "site", "phone", "os", "77", "0"),
        ("B1", "C1", "U1", "2024-03-01T10:00:00", "site", "phone", "os", "77", "1"),
        ("B2", "C1", "U2", "2024-03-09 23:59:59", "site", "phone", "os", "77", "no"),
        ("B2", "C2", "U3", "n/a", "app", None, "os", "78", " 1 "),
        ("B2", "C2", None, "2024-03-02 10:00:00", "app", None, "os", "78", "1"),
    ],
    "banner_shows_next": [("B2", "C1", "U2", "2024-03-09 23:59:59", "site", "phone", "os", "77", "1"), ("B3", "C3", "U1", "2024-04-02", "site", "phone", "os", "77", "0")],
    "app_installs": [("U1", "2024-03-02 08:00:00", "banner"), ("U1", "2024-03-02 08:00:00", "banner"), (None, "2024-03-02", "other")],
    "user_actions": [("U1", "2024-03-03 08:00:00", "регистрация, первый заказ"), ("U2", "31.12", None)],
    "banner_catalog": [
        ("B1", "video", "text; \"quoted\"\nnext line", "300x250", "mass" + " " * 120),
        ("B1", "static", None, None, "mass"),
        ("B1", None, "first", None, None),
        ("B2", "static", "text", "1x1", None),
    ],
    "ad_campaigns": [("C1", "1000,50", "01.03.2024", None), ("C1", "20", "01.03.2024", None), ("C2", "n/a", "2024-03-01", "31.02.2024")],
    "campaign_changes": [("C2", "30", "05.03.2024", None), ("C3", "1.5", None, None)],
    "app_users": [("U1", "mass", "S", "2023-01-01 12:00:00", "2024-02-01"), ("U2", "mass", "S", "2023-01-01", None), ("U3", "vip", None, "01.01.2023", "2024-02-01")],
}


@pytest.fixture
def exports(spark, scratch):
    def write(**changed):
        root = f"{scratch}/exports"
        for name, header in HEADERS.items():
            spark.createDataFrame(changed.get(name, ROWS[name]), ", ".join(f"{c} string" for c in header.split())).coalesce(1).write.parquet(f"{root}/{name}.parquet")
        return root

    return write


def found(rows):
    return Counter(map(tuple, rows.collect()))


def test_banner_dimension_keeps_the_smallest_row_of_an_id(spark, exports):
    root = exports()
    assert found(jobs.banner_dimension(spark, root, DAY)) == Counter([("B1", "static", None, None, "mass", DAY), ("B2", "static", "text", "1x1", None, DAY)])


def test_banner_dimension_without_an_id_is_rejected(spark, exports):
    root = exports(banner_catalog=[(None, "video", "a", "b", "c"), ("B1", "video", "a", "b", "c")])
    assert jobs.banner_dimension(spark, root, DAY).count() == 0


def test_load_dates_and_rows_of_accepted_loads(spark, exports):
    users = ROWS["app_users"] + [("U1", "vip", None, None, None)]
    assert found(jobs.load_date_stamp(spark, exports(app_users=users), DAY)) == Counter(
        [("fct_banners", 3, DAY), ("installs", 2, DAY), ("fct_actions", 2, DAY), ("cd_banner", 2, DAY), ("cd_campaign", 2, DAY)]
    )


def test_every_violation_is_listed(spark, exports):
    long, users = "x" * 51, ROWS["app_users"] + [("U1", "vip", None, None, None)]
    installs = [("U1", "2024-03-02", "s" * 101), ("U2", "2024-03-02", "s" * 101), ("U3", "2024-03-02", "s" * 100 + " " * 9)]
    campaigns = ROWS["ad_campaigns"] + [(None, "1", None, None), ("C9", "1e14", None, None), (long, "1", None, None)]
    root = exports(app_users=users, app_installs=installs, ad_campaigns=campaigns)
    lengths = [("installs", "source", "s" * 101, 2), ("cd_campaign", "campaign_id", long, 1)]
    keys = [("cd_user", "U1", 2), ("cd_campaign", None, 1)]
    assert found(jobs.length_violations(spark, root)) == Counter(lengths)
    assert found(jobs.key_violations(spark, root)) == Counter(keys)
    listed = [(table, "length", column, value, n) for table, column, value, n in lengths]
    listed += [("cd_user", "key", "user_id", "U1", 2), ("cd_campaign", "key", "campaign_id", None, 1), ("cd_campaign", "amount", "daily_budget", "1.0E14", 1)]
    assert found(jobs.refresh_validation(spark, root)) == Counter(listed)


def test_columns_are_aligned_by_name(spark, exports):
    plan = jobs.align_columns(spark, exports())
    assert found(plan.where("table_name = 'installs'")) == Counter(
        [("installs", 1, "user_id", "input"), ("installs", 2, "install_timestamp", "input"), ("installs", 3, "source", "input"), ("installs", 4, "processing_date", "default")]
    )
    target = TARGETS["installs"]
    rows = to_target(spark.sql("SELECT 'banner' AS SOURCE, 'U1' AS user_id"), target, DAY)
    assert rows.columns == target.column_names and found(rows) == Counter([("U1", None, "banner", DAY)])
    with pytest.raises(UnknownColumn, match="colour"):
        to_target(spark.sql("SELECT 'U1' AS user_id, 'red' AS colour"), target, DAY)


def test_unreadable_values_are_set_aside_and_counted(spark, exports):
    root = exports()
    quarantined = {(r.table_name, r.column_name, r.raw_value): r.rows for r in jobs.quarantine_bad_values(spark, root).collect()}
    assert quarantined["banner_shows", "timestamp", "n/a"] == 1
    assert quarantined["ad_campaigns", "end_date", "31.02.2024"] == 1
    summary = {(r.table_name, r.column_name): tuple(r[2:]) for r in jobs.parse_failure_summary(spark, root).collect()}
    assert summary["banner_shows", "timestamp"] == (5, 4, 1)
    assert summary["ad_campaigns", "daily_budget"] == (3, 2, 1)


def test_campaign_upsert_takes_later_rows_and_keeps_the_rest(spark, exports):
    upserted = {r.campaign_id: (float(r.daily_budget), r.start_date, r.impressions, r.clicks) for r in jobs.campaign_upsert(spark, exports()).collect()}
    assert upserted == {"C1": (20.0, dt.date(2024, 3, 1), 2, 1), "C2": (30.0, dt.date(2024, 3, 5), 1, 1), "C3": (1.5, None, 0, 0)}


def test_reach_per_day(spark, exports):
    assert found(jobs.daily_reach_approx(spark, exports())) == Counter([(dt.date(2024, 3, 1), 1.0), (dt.date(2024, 3, 9), 1.0), (None, 1.0)])


def test_streams_append_clean_rows(spark, exports):
    root = exports()
    assert found(jobs.installs_stream(spark, root, DAY)) == found(jobs.installs_fact(spark, root, DAY))
    assert found(jobs.actions_stream(spark, root, DAY)) == found(jobs.actions_fact(spark, root, DAY))
    hour = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 9, 23)
    assert found(jobs.hourly_clicks_stream(spark, root)) == Counter([("C1", hour[0], 1, 1), ("C1", hour[1], 1, 0)])


def test_rolling_reach_counts_users_of_the_last_days(spark, exports):
    root = exports()
    reached = {(r.campaign_id, r.event_date): (r.reach_7, r.reach_28) for r in jobs.rolling_reach(spark, root, dt.date(2024, 3, 1), dt.date(2024, 4, 30)).collect()}
    shown = {"C1": {dt.date(2024, 3, 1): {"U1"}, dt.date(2024, 3, 9): {"U2"}}, "C3": {dt.date(2024, 4, 2): {"U1"}}}
    expected = {}
    for campaign, days in shown.items():
        for day in (dt.date(2024, 3, 1) + dt.timedelta(n) for n in range(61)):
            users = [set().union(*(u for d, u in days.items() if 0 <= (day - d).days < n)) for n in (7, 28)]
            if users[1]:
                expected[campaign, day] = (len(users[0]), len(users[1]))
    assert reached == expected


@pytest.mark.parametrize("job", [jobs.hourly_clicks_stream, jobs.campaign_counters_stream, jobs.rolling_reach])
def test_counts_store_only_what_they_need_of_impressions(spark, exports, monkeypatch, job):
    stored, write = set(), TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda store, table, rows, *args, **named: stored.update(rows.columns) or write(store, table, rows, *args, **named))
    job(spark, exports())
    assert {"campaign_id", "user_id"} <= stored and not {"placement", "device_type", "os", "geo"} & stored


def test_rolling_reach_rejects_text_that_the_fact_cannot_hold(spark, exports):
    # Text over its limit, made up for the test.
    long = ("B1", "C1", "U1", "2024-03-01 10:00:00", "p" * 101, "phone", "ios", "77", "0")
    with pytest.raises(LoadRejected, match="placement length"):
        jobs.rolling_reach(spark, exports(banner_shows=[long]))


@pytest.mark.parametrize("stopped", [False, True])
def test_erasure_leaves_no_row_in_any_version(spark, exports, scratch, monkeypatch, stopped):
    users = ROWS["app_users"] + [("U1", "vip", None, None, "2024-05-01"), ("U3 ", None, None, None, None)]
    root, location = exports(app_users=users), f"{scratch}/tables"
    if stopped:
        with monkeypatch.context() as m:
            m.setattr(TableStore, "empty_older_versions", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                jobs.subscriber_erasure(spark, root, location=location)
    report = found(jobs.subscriber_erasure(spark, root, location=location))
    nothing = Counter([("fct_banners", 2, 0, 0, 2), ("installs", 2, 0, 0, 2), ("fct_actions", 2, 0, 0, 2), ("cd_user", 4, 0, 0, 4)])
    assert report == (nothing if stopped else Counter([("fct_banners", 3, 1, 1, 2), ("installs", 2, 0, 0, 2), ("fct_actions", 2, 0, 0, 2), ("cd_user", 5, 1, 1, 4)]))
    for table in SUBSCRIBER_TABLES:
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{location}/{table}")
        assert files.where("user_id = 'U3'").isEmpty()
    assert found(jobs.subscriber_erasure(spark, root, location=location)) == nothing
    assert found(TableStore(spark, location).read("cd_user").select("user_id")) == Counter([("U1",), ("U1",), ("U2",), ("U3 ",)])


def test_subscriber_data_is_found_in_every_table(spark, exports):
    root = exports()
    rows = jobs.subscriber_data_report(spark, root, ["U1", "U1", "nobody"]).collect()
    assert Counter((r.user_id, r.table_name, r.event_time) for r in rows) == Counter(
        [("U1", "fct_banners", dt.datetime(2024, 3, 1, 10)), ("U1", "fct_actions", dt.datetime(2024, 3, 3, 8)), ("U1", "cd_user", None)]
        + [("U1", "installs", dt.datetime(2024, 3, 2, 8))] * 2
    )
    assert {r.source for r in rows} == {"banner", None} and {r.date_end for r in rows} == {dt.date(2024, 2, 1), None}
