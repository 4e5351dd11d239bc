"""CSV deliveries as a stream. All lines are made up for the test, some of them malformed on purpose."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from accountpulse.operators import current
from accountpulse.sources import schemas
from accountpulse.streaming import csv_intake

HEADER = "company_id,month,active_users,logins,features_used,key_action_count,loaded_at"
GOOD = ["A,2024-01-01,5,50,3,10,2024-02-01T08:00:00.000001Z", "A,2024-01-01,7,70,4,12,2024-03-01T08:00:00.5Z", "B,2024-02-01,1,,0,0,2024-03-01T08:00:00Z"]
BAD = ["A,2024-01-01,#N/A,1,1,1,2024-02-01T08:00:00Z", "B,2024-02-01,1,1.5,1,1,2024-02-01T08:00:00Z", "C,2024-02-01,1,1", "D,soon,1,1,1,1,2024-02-01T08:00:00Z"]


def test_every_line_counts_once_even_after_a_stop(spark, tmp_path, monkeypatch):
    source = tmp_path / "usage"
    source.mkdir()
    files = [[GOOD[1], BAD[0], BAD[3]], [GOOD[0], BAD[1]], [GOOD[0], GOOD[2], BAD[2]]]
    for i, lines in enumerate(files):
        (source / f"{i}.csv").write_text("\n".join([HEADER, *lines]) + "\n")
    real, calls = current.upsert_current, []

    def stopping(*args):
        real(*args)
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped after the merge, before the counts")

    monkeypatch.setattr(current, "upsert_current", stopping)
    run = lambda: csv_intake.run_csv_intake(spark, {"usage_monthly": str(source)}, f"{tmp_path}/state", max_files_per_batch=1)
    with pytest.raises(StreamingQueryException):
        run()
    for _ in range(2):  # the second call finds nothing new
        got = {r["month"]: (r["n_lines"], r["n_accepted"], r["n_rejected"]) for r in run().collect()}
        assert got == {dt.date(2024, 1, 1): (4, 3, 1), dt.date(2024, 2, 1): (3, 1, 2), None: (1, 0, 1)}
    kept = spark.read.parquet(f"{tmp_path}/state/quarantine/usage_monthly").collect()
    assert sorted(r["rejected_line"] for r in kept) == sorted(BAD)
    table = spark.read.schema(schemas.USAGE_MONTHLY).parquet(f"{tmp_path}/state/current/usage_monthly")
    assert {r["company_id"]: (r["active_users"], r["logins"]) for r in table.collect()} == {"A": (7, 70), "B": (1, None)}
