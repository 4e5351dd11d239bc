"""Current rows, keyed upserts, and the two streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from accountpulse.operators import current
from accountpulse.plans.health_job import health_features
from accountpulse.sources import readers, schemas
from accountpulse.streaming.current_stream import run_current_stream

T0 = dt.datetime(2024, 2, 1, 8, 0, 0)
T1 = dt.datetime(2024, 3, 5, 8, 0, 0)
JAN = dt.date(2024, 1, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_delivery_wins_and_ties_prefer_higher_measures(spark):
    deliveries = spark.createDataFrame(
        [
            ("A", JAN, 5, 50, 3, 10, T0),
            ("A", JAN, 7, 70, 4, 12, T1),  # restated later: wins
            ("A", JAN, 7, 70, 4, 12, T1),  # exact repeat
            ("B", JAN, None, 9, 1, 1, T1),  # tie on loaded_at: null sorts lowest
            ("B", JAN, 2, 1, 1, 1, T1),
            (" a", JAN, 1, 1, 1, 1, T0),  # ids compare exactly
        ],
        schemas.USAGE_MONTHLY,
    )
    got = {r["company_id"]: r for r in current.current_rows(deliveries, "usage_monthly").collect()}
    assert set(got) == {"A", "B", " a"}
    assert (got["A"]["active_users"], got["A"]["loaded_at"]) == (7, T1)
    assert got["B"]["active_users"] == 2


def test_current_rows_are_idempotent(spark, odd):
    usage = readers.read_monthly(spark, odd, "usage")
    once = current.current_rows(usage, "usage_monthly")
    twice = current.current_rows(once.unionByName(usage.limit(500)), "usage_monthly")
    assert rows(once) == rows(twice)
    assert once.groupBy("company_id", "month").count().where("count > 1").count() == 0


def test_upsert_replaces_older_versions_and_keeps_keys_unique(spark, tmp_path):
    path = str(tmp_path / "current_usage")
    first = spark.createDataFrame(
        [("A", JAN, 1, 1, 1, 1, T0), ("A", dt.date(2024, 2, 1), 2, 2, 2, 2, T0)], schemas.USAGE_MONTHLY
    )
    current.upsert_current(first, path, "usage_monthly")
    late = spark.createDataFrame(
        [("A", JAN, 9, 9, 9, 9, T1), ("A", dt.date(2024, 2, 1), 0, 0, 0, 0, dt.datetime(2024, 1, 1))],
        schemas.USAGE_MONTHLY,
    )
    after = rows(current.upsert_current(late, path, "usage_monthly"))
    assert {r[1]: r[2] for r in after} == {JAN: 9, dt.date(2024, 2, 1): 2}
    again = current.upsert_current(late, path, "usage_monthly")
    assert rows(again) == after


def _split_into_files(spark, df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` delivery files, later deliveries in later files."""
    ordered = df.withColumn("_part", F.ntile(parts).over(_by_load()))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _by_load():
    from pyspark.sql.window import Window

    return Window.orderBy(F.col("loaded_at").desc(), F.col("company_id"), F.col("month"))


def test_current_usage_stream_matches_batch_after_restart(spark, odd, tmp_path):
    usage = readers.read_monthly(spark, odd, "usage")
    src = str(tmp_path / "deliveries")
    # newest deliveries first, so older versions arrive after newer ones
    _split_into_files(spark, usage, src, 4)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    assert len(files) >= 4
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    out = run_current_stream(spark, src, "usage_monthly", table, ckpt, max_files_per_batch=1)
    batch = current.current_rows(usage, "usage_monthly")
    assert rows(out) == rows(batch)
    # a restart finds nothing new and leaves the table as it is
    again = run_current_stream(spark, src, "usage_monthly", table, ckpt, max_files_per_batch=1)
    assert rows(again) == rows(batch)


def test_current_usage_stream_resumes_with_only_new_deliveries(spark, odd, tmp_path):
    usage = readers.read_monthly(spark, odd, "usage")
    staged = str(tmp_path / "staged")
    _split_into_files(spark, usage, staged, 4)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    src = tmp_path / "deliveries"
    src.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    half = len(files) // 2
    for name in files[:half]:
        os.link(os.path.join(staged, name), src / name)
    first = rows(run_current_stream(spark, str(src), "usage_monthly", table, ckpt, max_files_per_batch=1))
    seen = readers.read_table(spark, str(src), schemas.USAGE_MONTHLY)
    assert first == rows(current.current_rows(seen, "usage_monthly"))
    for name in files[half:]:
        os.link(os.path.join(staged, name), src / name)
    # the restart reads only the files that arrived after the stop
    final = run_current_stream(spark, str(src), "usage_monthly", table, ckpt, max_files_per_batch=1)
    assert rows(final) == rows(current.current_rows(usage, "usage_monthly"))


def test_upsert_reads_only_the_months_it_touches(spark, tmp_path):
    path = str(tmp_path / "current_usage")
    feb = dt.date(2024, 2, 1)
    first = spark.createDataFrame([("A", JAN, 1, 1, 1, 1, T0), ("A", feb, 2, 2, 2, 2, T0)], schemas.USAGE_MONTHLY)
    current.upsert_current(first, path, "usage_monthly")
    # made up for the test: an unreadable file in February's folder, which a
    # January-only upsert must never open
    (tmp_path / "current_usage" / "month=2024-02-01" / "part-unreadable.parquet").write_bytes(b"not parquet")
    late = spark.createDataFrame([("A", JAN, 9, 9, 9, 9, T1)], schemas.USAGE_MONTHLY)
    out = current.upsert_current(late, path, "usage_monthly")
    assert [r["active_users"] for r in out.where(F.col("month") == JAN).collect()] == [9]
