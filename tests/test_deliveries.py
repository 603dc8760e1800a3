"""Merging deliveries into the stored fact, writing to relational targets, and frequency caps, on rows made up here."""

import datetime as dt
import re
from collections import Counter

import pytest
from adlake.operators.clean import asc, best_row_per_key, desc
from adlake.plans.loads import impressions_fact
from adlake.sources import jdbc
from adlake.sources.tables import TableStore, dated

COLUMNS = "banner_id string, campaign_id string, user_id string, event_timestamp string, placement string, device_type string, os string, geo string, is_clicked string"


def shows(spark, *rows, campaign="C1", placement="site"):
    return spark.createDataFrame([(b, campaign, u, t, placement, "phone", "os", "77", c) for b, u, t, c in rows], COLUMNS)


FIRST = [("B1", "U1", "2024-05-01 10:00:00", "0"), ("B1", "U1", "2024-05-02 10:00:00", "0"), ("B1", "U2", "n/a", "0")]
NEXT = [("B1", "U1", "2024-05-02 10:00:00", "1"), ("B2", "U1", "2024-05-03 10:00:00", "0")]


def stored(rows):
    return Counter(map(tuple, rows.collect()))


@pytest.fixture
def store(spark, scratch):
    filled = TableStore(spark, scratch)
    filled.replace("fct_banners", dated(impressions_fact(shows(spark, *FIRST), dt.date(2024, 6, 1))), "first")
    return filled


def test_survivors_keep_every_column(spark):
    rows = spark.createDataFrame([("a", 1, "x", 0.5), ("a", 3, "y", 1.5), ("a", 3, "z", 2.5), ("b", None, None, None)], "k string, n int, s string, d double")
    kept = best_row_per_key(rows, ["k"], [desc("n"), asc("s")])
    assert kept.schema == rows.schema
    assert sorted(map(tuple, kept.collect())) == [("a", 3, "y", 1.5), ("b", None, None, None)]


@pytest.mark.parametrize("mode, attempts", [("overwrite", 2), ("append", 1)])
def test_only_a_truncating_write_is_tried_again(monkeypatch, mode, attempts):
    calls = []

    def failing(df, url, table, props, mode, **options):
        calls.append(options)
        raise OSError("connection lost")

    monkeypatch.setattr(jdbc, "_write", failing)
    with pytest.raises(OSError):
        jdbc.reload_table(None, "installs", mode, url="jdbc:none:")
    assert len(calls) == attempts and calls[0] == {}
    assert calls[1:] == [{"batchsize": "1000", "numPartitions": "4"}] * (attempts - 1)
