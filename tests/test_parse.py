import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adlake.functions.parse import budget_violation, money_cents, parse_budget, parse_click_flag, parse_dotted_date, parse_timestamp


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_timestamps(any_mode):
    values = [
        "2024-03-01", "2024-3-1 9:05", "2024-03-01T10:00:00+03:00", "2024", "2024-03-01 10:00:00.000",
        " 2024-03-01 10:00:00 ", "2024-03-01 10:00:00-05:30", "2024-03-01 10",
        "01.03.2024 10:00", "2024-02-30", "n/a", "0000-00-00", None, "2024-03-01 10:00:60", "2024-03-01 24:00",
    ]
    got = _one(any_mode, parse_timestamp, values)
    assert got == [
        dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 9, 5), dt.datetime(2024, 3, 1, 7, 0), dt.datetime(2024, 1, 1),
        dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 15, 30), dt.datetime(2024, 3, 1, 10),
        None, None, None, None, None, None, None,
    ]


def test_timestamps_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
    try:
        got = _one(spark, parse_timestamp, ["2024-03-01 10:00:00", "2024-03-01T10:00:00+03:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 7)]


def test_click_flags(any_mode):
    values = [" 1 ", "1.0", "1.9", "-1.9", ".5", "2", "0", "1", "1,0", "1e2", "true", "yes", "2147483648", "", None]
    assert _one(any_mode, parse_click_flag, values) == [1, 1, 1, -1, 0, 2, 0, 1, None, None, None, None, None, None, None]


def test_budgets(any_mode):
    values = ["1500,50", "1500.50", " 7,5 ", "-5,5", "1e3", "1 500,50", "1.500,50", "n/a", None, "0x1p3", "1.5d"]
    assert _one(any_mode, parse_budget, values) == [1500.5, 1500.5, 7.5, -5.5, 1000.0, None, None, None, None, None, None]


def test_money_rounding(any_mode):
    values = [1.005, 1.15 / 10, 1.17 / 6, -0.005, 1e13, float("nan"), float("inf"), None, 9999999999999.99]
    got = _one(any_mode, money_cents, values, "double")
    assert got == [Decimal("1.01"), Decimal("0.12"), Decimal("0.20"), Decimal("-0.01"), None, None, None, None, Decimal("9999999999999.99")]
    flags = _one(any_mode, budget_violation, values, "double")
    assert flags == [False, False, False, False, True, True, True, False, False]


def test_dotted_dates(any_mode):
    values = ["01.03.2024", "31.02.2024", "2024-03-01", "1.3.2024", "01.03.24", "01/03/2024", "01.03.2024 10:00", None]
    assert _one(any_mode, parse_dotted_date, values) == [dt.date(2024, 3, 1), None, None, None, None, None, None, None]
