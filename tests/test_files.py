"""Tables survive any file layout, and CSV in both directions. Odd texts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from accountpulse.sources import readers, schemas, writers
from tests.conftest import spark_frame

ODD_TEXTS = [
    "two\nlines", "", None, " outer spaces ", 'a "quoted", word', "back\\slash", '\\"', "é\r\nü", '"', "\\", "#", "\r", "\t", "\n", ",", "null", '""',
]


def _accounts(spark, texts):
    day = dt.date(2024, 1, 1)
    rows = [(f"C{i:02d}", t, t, "SMB", None, "Pro", i, None, day, 0, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.COMPANIES)


def test_csv_keeps_every_value(spark, tmp_path):
    accounts = _accounts(spark, ODD_TEXTS)
    writers.write_table(accounts.repartition(4), f"{tmp_path}/companies.csv", "csv")
    back = readers.read_accounts(spark, str(tmp_path))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, accounts.collect()))


def test_csv_keeps_microseconds_and_doubles_in_any_time_zone(spark, tmp_path):
    at = dt.datetime(2024, 3, 31, 1, 30, 0, 123456)
    facts = spark.createDataFrame([("A", dt.date(2024, 3, 1), 3, 0.1 + 0.2, 1, at), ("B", dt.date(2024, 3, 1), None, 1e-300, 0, at)], schemas.SUPPORT_MONTHLY)
    writers.write_table(facts, f"{tmp_path}/support_monthly.csv", "csv")
    expected = sorted(map(tuple, facts.selectExpr("* EXCEPT (loaded_at)", "unix_micros(loaded_at)").collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = readers.read_monthly(spark, str(tmp_path), "support").selectExpr("* EXCEPT (loaded_at)", "unix_micros(loaded_at)")
        assert sorted(map(tuple, back.collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("column", ["company_id", "logins", "loaded_at"])
@pytest.mark.parametrize("short_first", [True, False])
def test_any_parquet_file_without_a_column_fails(spark, odd, tmp_path, column, short_first):
    facts = readers.read_monthly(spark, odd, "usage").limit(50).coalesce(1)
    path = f"{tmp_path}/usage_monthly"
    for i in range(3):
        part = facts.drop(column) if i == (0 if short_first else 2) else facts
        part.write.parquet(f"{path}/part={i}")
    with pytest.raises(readers.SchemaMismatch, match=column):
        readers.read_table(spark, f"{path}/part=*", schemas.USAGE_MONTHLY)


def test_any_csv_file_without_a_column_fails(spark, odd, tmp_path):
    facts = readers.read_monthly(spark, odd, "usage").limit(50).coalesce(1)
    path = f"{tmp_path}/usage_monthly.csv"
    for i in range(3):
        part = facts.drop("logins") if i == 2 else facts
        part.write.mode("append").options(**readers.CSV_OPTIONS).csv(path)
    with pytest.raises((readers.SchemaMismatch, PySparkException, Py4JJavaError)):
        readers.read_monthly(spark, str(tmp_path), "usage").collect()


def test_a_folder_of_complete_files_is_read_whole(spark, odd, tmp_path):
    facts = readers.read_monthly(spark, odd, "usage")
    facts.repartition(5).write.parquet(f"{tmp_path}/usage_monthly")
    back = readers.read_monthly(spark, str(tmp_path), "usage")
    assert len(spark_frame(back)) == facts.count() and back.schema == facts.schema
