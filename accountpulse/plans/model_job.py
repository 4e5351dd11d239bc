"""The model job: health table to churn model, holdout metrics and scored accounts.

The health table is account-sized. It is cut from its lineage (a written
table or a reliable checkpoint) before the fit, because the scaler, the split
and every optimiser iteration read it again. Scoring afterwards is a
projection with the model's constants; it adds no shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.config import ExpansionWeights, ModelSettings, QuadrantCuts
from accountpulse.functions.expressions import rows
from accountpulse.operators import evaluation, expansion, model, reports
from accountpulse.operators.health import HEALTH_COLUMNS
from accountpulse.plans.health_job import BaseTables, health_features
from accountpulse.session import cut_lineage
from accountpulse.sources import files, readers, schemas, writers


@dataclass(frozen=True)
class ModelRun:
    """A fitted model with the inputs it was fitted and evaluated on.

    ``split`` has every account's z values, its label and whether it is held out.
    """

    health: DataFrame
    split: DataFrame
    model: model.ChurnModel
    settings: ModelSettings

    @property
    def zscores(self) -> DataFrame:
        return self.split.drop("in_test")

    def predictions(self) -> DataFrame:
        return model.holdout_predictions(
            self.split, self.model, self.settings.decision_threshold, self.settings.label
        )


def fit(health: DataFrame, settings: ModelSettings = ModelSettings(), already_cut: bool = False) -> ModelRun:
    """Standardise, split, weight and fit on ``health`` (the 24-column table)."""
    if not already_cut:
        health = cut_lineage(health)
    inputs = model.model_inputs(health, settings)
    scaler, counts = model.input_stats(inputs, settings)
    zscores = model.standardize(inputs, scaler, settings.label)
    split = cut_lineage(model.stratified_split(zscores, settings, counts))
    fitted = model.fit_churn_model(split, scaler, settings, counts)
    return ModelRun(health, split, fitted, settings)


def score(
    health: DataFrame,
    fitted: model.ChurnModel,
    weights: ExpansionWeights = ExpansionWeights(),
    cuts: QuadrantCuts = QuadrantCuts(),
) -> DataFrame:
    """The 28-column scored table: health columns, probability, expansion, quadrant."""
    with_p = health.withColumn("churn_probability", model.score_features(health, fitted))
    return expansion.with_expansion(with_p, weights, cuts).select(*schemas.FEATURES_FINAL.fieldNames())


def drivers(health: DataFrame, fitted: model.ChurnModel) -> DataFrame:
    """Probability, each feature's term b * z and the main driver, per account."""
    z = health.select(
        *HEALTH_COLUMNS, *[fitted.scaler.z(f).alias(f"z_{f}") for f in fitted.features]
    )
    out = model.risk_terms(z, fitted).withColumn("churn_probability", model.score_features(z, fitted))
    return out


def churn_risk_drivers(health: DataFrame, fitted: model.ChurnModel) -> DataFrame:
    terms = [f"term_{f}" for f in fitted.features]
    return drivers(health, fitted).where(F.col("is_churned") == 0).select(
        "company_id", "churn_probability", *terms, "main_driver"
    )


def metrics_report(run: ModelRun) -> DataFrame:
    """Holdout metrics, confusion counts, class report and drivers as (section, name, value)."""
    spark = run.health.sparkSession
    pred = run.predictions()
    counts = evaluation.confusion_counts(pred, run.settings.label)
    acc = evaluation.accuracy(pred, run.settings.label)
    auc = evaluation.roc_auc(pred, run.settings.label)
    metrics = reports.figures(acc, "metrics", F.lit("accuracy"), F.col("accuracy")).unionByName(
        reports.figures(auc, "metrics", F.lit("roc_auc"), F.col("roc_auc"))
    )
    confusion = counts.select(
        rows(
            ("section", "name", "value"),
            *[
                ("confusion", f"actual_{a}_predicted_{p}", F.col(c).cast("double"))
                for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
            ],
        )
    )
    report = evaluation.report_from_counts(counts).where(F.col("row_label") != "accuracy")
    report_rows = report.select(
        rows(
            ("section", "name", "value"),
            *[
                ("report", F.concat(F.col("row_label"), F.lit(f":{m}")), F.col(m).cast("double"))
                for m in ("precision", "recall", "f1", "support")
            ],
        )
    )
    importance = reports.figures(
        evaluation.feature_importance(spark, run.model), "importance", F.col("feature"), F.col("coefficient")
    )
    return metrics.unionByName(confusion).unionByName(report_rows).unionByName(importance)


@dataclass(frozen=True)
class ModelOutputs:
    scored_path: str
    importance_path: str
    metrics_path: str
    model_path: str


def run_model_job(
    spark: SparkSession,
    features_path: str,
    out_dir: str,
    settings: ModelSettings = ModelSettings(),
    scored_format: str = "parquet",
) -> tuple[ModelRun, ModelOutputs]:
    """Read the saved health table, fit, and write the scored table, drivers, metrics and model.

    ``scored_format`` is ``parquet``, or ``csv`` for a scored table that spreadsheets can open.
    """
    health = readers.read_features(spark, features_path)
    run = fit(health, settings, already_cut=True)
    out_dir = files.new_run(f"{out_dir}/model_runs")
    outs = ModelOutputs(
        f"{out_dir}/features_final",
        f"{out_dir}/churn_feature_importance",
        f"{out_dir}/churn_model_metrics",
        f"{out_dir}/churn_model",
    )
    writers.write_table(score(run.health, run.model), outs.scored_path, scored_format)
    ranked = evaluation.feature_importance(spark, run.model).coalesce(1).orderBy("rank")
    writers.write_table(ranked, outs.importance_path)
    writers.write_table(metrics_report(run).coalesce(1), outs.metrics_path)
    writers.write_table(run.model.terms(spark).coalesce(1), outs.model_path)
    return run, outs


def load_model(
    spark: SparkSession, model_path: str, features: tuple[str, ...] = ModelSettings().features
) -> model.ChurnModel:
    """A stored model (term, coefficient, mean, std) ready for scoring."""
    return model.ChurnModel.from_terms(spark.read.schema(schemas.MODEL_TERMS).parquet(model_path), features)


def model_from_parameters(
    means: tuple[float, ...], stds: tuple[float, ...], coefficients: tuple[float, ...], intercept: float,
    features: tuple[str, ...] = ModelSettings().features,
) -> model.ChurnModel:
    return model.ChurnModel(model.Scaler(features, tuple(means), tuple(stds)), tuple(coefficients), float(intercept))


def rescore(
    health: DataFrame,
    fitted: model.ChurnModel,
    weights: ExpansionWeights = ExpansionWeights(),
    cuts: QuadrantCuts = QuadrantCuts(),
) -> DataFrame:
    """Score with a stored model, no refit: probability, expansion, flag, quadrant."""
    return score(health, fitted, weights, cuts).select(
        "company_id", "churn_probability", "expansion_score", "expansion_flag", "action_quadrant"
    )


def action_changes(base: BaseTables, fitted: model.ChurnModel, run_at: dt.datetime, days: int = 7) -> DataFrame:
    """Active accounts whose quadrant at ``run_at`` differs from that ``days`` earlier, with both states.

    ``run_at`` carries its time zone. A state rests on the rows delivered before its
    time. Only accounts with a delivery between the two times can have moved, so
    only they are scored.
    """
    now = F.timestamp_seconds(F.lit(run_at.timestamp()))
    before = F.timestamp_seconds(F.lit((run_at - dt.timedelta(days=days)).timestamp()))
    loaded = F.col("loaded_at")
    new = base.with_facts((loaded >= before) & (loaded < now))
    touched = new.usage.select("company_id").union(new.support.select("company_id")).union(new.billing.select("company_id"))
    active = base.accounts.where("is_churned = 0").join(touched.distinct(), "company_id", "left_semi")
    base = replace(base, accounts=cut_lineage(active))
    columns = ("action_quadrant", "health_score", "churn_probability")
    states = [score(health_features(base.with_facts(loaded < at)), fitted).select("company_id", "mrr", *columns) for at in (before, now)]
    earlier = states[0].select("company_id", *[F.col(c).alias(f"previous_{c}") for c in columns])
    pairs = [c for name in columns for c in (f"previous_{name}", name)]
    return (
        earlier.join(states[1], "company_id")
        .where("previous_action_quadrant <> action_quadrant")
        .select("company_id", *pairs, "mrr")
        .withColumnRenamed("previous_action_quadrant", "previous_quadrant")
    )
