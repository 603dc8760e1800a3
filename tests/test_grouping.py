"""Large exports are dealt out before they are grouped, so a task's memory doesn't grow with its input split. The rows are made up here."""

import datetime as dt

import pytest
from adlake.plans import loads
from adlake.plans.refresh import stage_counts
from adlake.plans.reports import repeated_rows
from adlake.plans.subscribers import remaining_impressions
from adlake.sources.raw import LOAD_SOURCES
from adlake.sources.tables import DATE, SHARES, TableStore, dated

COLUMNS = ["banner_id", "campaign_id", "user_id", "event_timestamp", "placement", "device_type", "os", "geo", "is_clicked"]


@pytest.fixture
def shows(spark):
    rows = [(f"B{i % 3}", "C1", f"U{i % 40}", f"2024-05-0{1 + i % 4} 10:00:00", "site", "phone", "os", "77", str(i % 2)) for i in range(200)]
    rows += [("B1", "C1", None, "n/a", None, None, None, None, None)] * 2 + [("B1", "C1", "U1", "n/a", None, None, None, None, None)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def below_last_exchange(df) -> str:
    """What a task does to the rows that it reads, before they are first dealt out by their values."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]


def test_repeated_rows_are_grouped_after_they_are_dealt_out(shows):
    found = repeated_rows(shows, "shows")
    assert "Aggregate" not in below_last_exchange(found)
    assert found.first().asDict() == {"table_name": "shows", "rows": 203, "distinct_rows": 122, "repeated": 81, "max_copies": 2}


def test_stages_are_counted_after_impressions_are_dealt_out(spark, shows):
    other = spark.createDataFrame([], "user_id string, banner_id string, campaign_id string")
    found = stage_counts({export: other for export in LOAD_SOURCES.values()} | {"banner_shows": shows}).where("table_name = 'fct_banners'")
    assert "Aggregate" not in below_last_exchange(found)
    assert {r.stage: r.rows for r in found.collect()} == {"read": 203, "with_user": 201, "deduplicated": 121}


def test_impressions_are_moved_once_to_be_cleaned_and_stored(spark, shows, scratch):
    fact = dated(loads.impressions_fact(shows, dt.date(2024, 6, 1)))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in below_last_exchange(fact)
    store = TableStore(spark, scratch)
    written = store.write("fct_banners", fact, "load", dealt=True)
    assert written.rows == 121
    files = store.read(written).select(DATE, "_metadata.file_path").distinct().groupBy(DATE).count().collect()
    assert len(files) == 5 and max(f["count"] for f in files) <= SHARES


def test_impressions_are_sorted_once_to_be_cleaned_and_stored(spark, shows, scratch):
    load = loads.impressions_load(shows, dt.date(2024, 6, 1))
    assert load._jdf.queryExecution().executedPlan().toString().count(" Sort [") == 1
    store = TableStore(spark, scratch)
    rows = store.read(store.write("fct_banners", load, "load", dealt=True)).select("user_id", "_metadata.file_path", "_metadata.row_index").collect()
    assert len(rows) == 121
    stored = [(r.file_path, r.user_id) for r in sorted(rows, key=lambda r: (r.file_path, r.row_index))]
    assert stored == sorted(stored)


def test_an_erasure_moves_whole_impressions_once(spark, shows):
    fact = loads.impressions_load(shows, dt.date(2024, 6, 1)).localCheckpoint()
    left = remaining_impressions(fact, spark.createDataFrame([("U1",), ("U2",), ("U77",)], "user_id string"))
    moves = [line for line in left._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning(event_date" in line]
    joins = left._jdf.queryExecution().optimizedPlan().toString().split("Join LeftSemi")
    assert len(moves) == 1 and len(joins) == 2 and "placement" not in joins[1].split("LogicalRDD")[0]
    assert sorted(map(str, left.collect())) == sorted(map(str, fact.where("user_id NOT IN ('U1', 'U2')").collect()))
