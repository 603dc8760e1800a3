"""Loading again into the same place replaces the rows, and every fraction of a second is read."""

import datetime as dt
import shutil

import pytest

from adlake import jobs
from adlake.functions.parse import parse_timestamp
from adlake.plans.refresh import content_key, report_violations
from adlake.sources.raw import read_export


@pytest.mark.parametrize("offset, hour", [("", 10), ("Z", 10), ("+03:00", 7)])
def test_fractions_of_one_to_six_digits(spark, offset, hour):
    fractions = ["7", "75", "999", "1234", "99999", "123499"]
    rows = spark.createDataFrame([(f"2024-03-01 10:00:00.{f}{offset}", int(f.ljust(6, "0"))) for f in fractions], "raw string, micros int")
    for row in rows.select("micros", parse_timestamp("raw").alias("value")).collect():
        assert row.value == dt.datetime(2024, 3, 1, hour, 0, 0, row.micros)


def test_second_load_replaces_the_first(spark, data_dir, scratch):
    first = jobs.installs_fact(spark, str(data_dir / "sf0.001"), location=scratch).count()
    second = jobs.installs_fact(spark, str(data_dir / "sf0.01"), location=scratch).count()
    assert second > 5 * first


def test_changed_export_under_the_same_name_has_another_key(spark, data_dir, tmp_path):
    target = tmp_path / "app_installs.parquet"
    keys = []
    for scale in ("sf0.001", "sf0.01"):
        shutil.copyfile(data_dir / scale / "app_installs.parquet", target)
        keys.append(content_key({"app_installs": read_export(spark, str(tmp_path), "app_installs")}, dt.date(2024, 6, 1)))
    assert keys[0] != keys[1]


def test_every_violation_is_reported(spark):
    problems = spark.range(3000).selectExpr("'cd_user' AS table_name", "'length' AS check", "'tariff' AS column_name", "CAST(id AS string) AS detail", "1L AS rows")
    assert report_violations(problems).startswith("cd_user.tariff length x3000; listed in ")
    assert report_violations(problems.where("detail < ''")) == ""
