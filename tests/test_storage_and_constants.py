"""Stores other than the local disk, unfinished tables, saved runs, and constant columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accountpulse.functions.expressions import normalized_text, pearson
from accountpulse.operators import current, model
from accountpulse.plans import health_queries
from accountpulse.sources import files, schemas, writers

MONTH = dt.date(2024, 5, 1)


@pytest.fixture
def other_store(spark, tmp_path):
    """A default file system that is not the local disk."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shop.link./data", f"file://{tmp_path}")
    conf.set("fs.defaultFS", "viewfs://shop/")
    yield "/data"
    conf.set("fs.defaultFS", before)


def _usage(spark, company):
    row = (company, MONTH, 1, 2, 3, 4, dt.datetime(2024, 6, 1))
    return spark.createDataFrame([row], schemas.FACT_TABLES["usage_monthly"])


def test_upserts_keep_earlier_rows_whatever_the_default_store(spark, other_store):
    path = f"{other_store}/usage"
    current.upsert_current(_usage(spark, "A"), path, "usage_monthly")
    out = current.upsert_current(_usage(spark, "B"), path, "usage_monthly")
    assert sorted(r["company_id"] for r in out.collect()) == ["A", "B"]


def test_staging_files_are_no_table(spark, tmp_path):
    (tmp_path / "t" / ".spark-staging-1").mkdir(parents=True)
    (tmp_path / "t" / "_temporary").mkdir()
    assert not writers.table_exists(spark, str(tmp_path / "t"))


def test_latest_run_skips_unfinished_ones(spark, tmp_path):
    folder = str(tmp_path / "runs")
    done = files.new_run(folder)
    spark.range(1).write.parquet(done)
    spark.range(1).write.parquet(f"{files.new_run(folder)}/part_of_it")
    assert files.latest_run(spark, folder) == done
    assert files.latest_run(spark, str(tmp_path / "none")) is None


def test_a_later_health_job_leaves_earlier_results_readable(spark, sf0001):
    first = health_queries.build_health_features(spark, sf0001)
    health_queries.build_health_features(spark, sf0001)
    assert first.count() == health_queries.read_features(spark, sf0001).count()


def test_constant_features_have_no_deviation(spark):
    inputs = spark.range(300, numPartitions=4).select(F.lit(0.8).alias("x"), F.col("id").cast("double").alias("y"))
    scaler = model.fit_scaler(inputs, ("x", "y"))
    assert (scaler.means[0], scaler.stds[0]) == (0.8, 0.0)
    assert inputs.agg(pearson("x", "y")).first()[0] is None
    assert inputs.agg(pearson("y", F.col("y") * 2)).first()[0] == pytest.approx(1.0)


def test_all_white_space_around_names_is_ignored(spark):
    rows = spark.createDataFrame([("\t Pro\n",), (" re newal ",)], "t string")
    assert [r[0] for r in rows.select(normalized_text("t")).collect()] == ["pro", "re newal"]
