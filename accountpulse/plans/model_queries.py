"""Jobs of the model step: split, fit, holdout metrics, scoring, expansion and actions.

Every job that needs the churn model fits it once on the health table of the
same input (see ``model_job.fit``); the fitted model is a handful of
constants, so all per-account outputs are projections of the health table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from accountpulse.config import CANDIDATE_FEATURES, ModelSettings
from accountpulse.operators import evaluation, expansion, levers, model, reports, selection
from accountpulse.operators.health import health_table
from accountpulse.plans import model_job
from accountpulse.plans.health_job import BaseTables, health_features, output_root, scored_health, write_health_table
from accountpulse.session import cut_lineage
from accountpulse.sources import files, readers, schemas, writers

SETTINGS = ModelSettings()
# When the weekly action plan runs: after the last month's facts are in.
RUN_AT = dt.datetime(2025, 2, 10, tzinfo=dt.timezone.utc)


def _health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_features(BaseTables.read(spark, data_dir))


def _run(spark: SparkSession, data_dir: str) -> model_job.ModelRun:
    return model_job.fit(_health(spark, data_dir), SETTINGS)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return model_job.score(run.health, run.model)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_inputs(_health(spark, data_dir), SETTINGS)


def model_feature_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    # stored once: the statistics and the z values both read it
    inputs = cut_lineage(model.model_inputs(_health(spark, data_dir), SETTINGS))
    return model.standardize(inputs, model.fit_scaler(inputs, SETTINGS.features), SETTINGS.label)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = model.model_inputs(_health(spark, data_dir), SETTINGS)
    return model.stratified_split(inputs, SETTINGS).select("company_id", SETTINGS.label, "in_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = model.model_inputs(_health(spark, data_dir), SETTINGS)
    return model.class_weights(model.stratified_split(inputs, SETTINGS), SETTINGS.label)


def churn_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).model.terms(spark)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).predictions()


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return model.with_churn_probability(run.zscores, run.model).select("company_id", "churn_probability")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_run(spark, data_dir).predictions(), SETTINGS.label)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.accuracy(_run(spark, data_dir).predictions(), SETTINGS.label)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_run(spark, data_dir).predictions(), SETTINGS.label)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_run(spark, data_dir).predictions(), SETTINGS.label)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features; the ranked table is written in rank order, to a folder of its own per run."""
    run = _run(spark, data_dir)
    path = files.new_run(f"{output_root(spark, data_dir)}/churn_feature_importance")
    writers.write_table(evaluation.feature_importance(spark, run.model).coalesce(1).orderBy("rank"), path)
    return spark.read.parquet(path)


def model_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    path = files.new_run(f"{output_root(spark, data_dir)}/churn_model_metrics")
    writers.write_table(model_job.metrics_report(run).coalesce(1), path)
    return spark.read.parquet(path)


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole model job on the saved health table; returns the written scored table."""
    features_path = write_health_table(spark, data_dir)
    _, outs = model_job.run_model_job(spark, features_path, output_root(spark, data_dir), SETTINGS)
    return spark.read.parquet(outs.scored_path)


def score_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health and model jobs with the scored accounts written as CSV, for spreadsheets and dashboards.

    The base tables may themselves be CSV; neither way changes a value. Returns the
    table as read back from the written files.
    """
    features_path = write_health_table(spark, data_dir)
    _, outs = model_job.run_model_job(spark, features_path, output_root(spark, data_dir), SETTINGS, "csv")
    return readers.read_table(spark, outs.scored_path, schemas.FEATURES_FINAL, "csv")


def churn_driver_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features dropped one by one until every coefficient has the sign that business logic expects."""
    return selection.select_drivers(cut_lineage(_health(spark, data_dir).select(*CANDIDATE_FEATURES, SETTINGS.label)), SETTINGS)


def churn_reasons_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons that departed customers stated, against the main driver the model names for them."""
    run = _run(spark, data_dir)
    return reports.reasons_by_driver(model_job.drivers(run.health, run.model), readers.read_churn_events(spark, data_dir))


def expansion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("company_id", "expansion_score", "expansion_flag")


def action_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("company_id", "health_score", "churn_probability", "action_quadrant")


def expansion_ready_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expansion_ready_accounts(_scored(spark, data_dir))


def expansion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expansion_distribution(_scored(spark, data_dir))


def expansion_ready_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expansion_ready_count(_scored(spark, data_dir))


def quadrant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quadrant_summary(_scored(spark, data_dir))


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_by_segment(_scored(spark, data_dir))


def expansion_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expansion_revenue(_scored(spark, data_dir))


def expansion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expansion_targets(_scored(spark, data_dir), k=25)


def expansion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expansion_by_segment(_scored(spark, data_dir))


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_overview(_scored(spark, data_dir))


def churn_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return model_job.churn_risk_drivers(run.health, run.model)


def account_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest active accounts per quadrant, each with the main driver of its risk."""
    run = _run(spark, data_dir)
    with_driver = expansion.with_expansion(model_job.drivers(run.health, run.model))
    return reports.account_action_list(with_driver, k=10)


def _stored_model(spark: SparkSession, data_dir: str, features_path: str | None = None) -> model.ChurnModel:
    """The latest stored model; one is fitted, on the health table at ``features_path`` or a new one, only if there is none."""
    root = output_root(spark, data_dir)
    run = files.latest_run(spark, f"{root}/model_runs", "churn_model")
    if run is None:
        features_path = features_path or write_health_table(spark, data_dir)
        model_path = model_job.run_model_job(spark, features_path, root, SETTINGS)[1].model_path
    else:
        model_path = f"{run}/churn_model"
    return model_job.load_model(spark, model_path, SETTINGS.features)


def rescore_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a fresh health table with the stored model; one is fitted only if there is none."""
    features_path = write_health_table(spark, data_dir)
    stored = _stored_model(spark, data_dir, features_path)
    return model_job.rescore(readers.read_features(spark, features_path), stored)


def weekly_action_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts that moved to another quadrant during the week before the run."""
    return model_job.action_changes(BaseTables.read(spark, data_dir), _stored_model(spark, data_dir), RUN_AT)


def rescue_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active account in RESCUE, what each lever would do for its health, risk and quadrant."""
    joined = cut_lineage(scored_health(BaseTables.read(spark, data_dir)))
    fitted = model_job.fit(health_table(joined), SETTINGS, already_cut=True).model
    return levers.rescue_levers(joined, fitted)
