"""The health job: base tables to the per-account feature and health table.

Plan shape: each fact table is reduced to its current rows (partial
aggregate, one shuffle on the fact key), its recent rows are taken by a
window on ``company_id`` (one shuffle of the already reduced rows), and the
per-account aggregates reuse that partitioning. The aggregates are joined to
the accounts, scored with projections only, and rounded at the end.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from accountpulse.config import RECENT_ROWS, HealthWeights, SegmentCuts
from accountpulse.operators import current, features, health
from accountpulse.sources import files, readers, writers


@dataclass(frozen=True)
class BaseTables:
    """The account table and the three fact tables as delivered."""

    accounts: DataFrame
    usage: DataFrame
    support: DataFrame
    billing: DataFrame

    @staticmethod
    def read(spark: SparkSession, data_dir: str) -> "BaseTables":
        return BaseTables(
            readers.read_accounts(spark, data_dir),
            readers.read_monthly(spark, data_dir, "usage"),
            readers.read_monthly(spark, data_dir, "support"),
            readers.read_monthly(spark, data_dir, "billing"),
        )

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "companies": self.accounts,
            "usage_monthly": self.usage,
            "support_monthly": self.support,
            "billing_monthly": self.billing,
        }

    def with_facts(self, kept: Column) -> "BaseTables":
        """The same accounts with only the fact rows for which ``kept`` holds."""
        return BaseTables(self.accounts, self.usage.where(kept), self.support.where(kept), self.billing.where(kept))


@dataclass(frozen=True)
class RecentFacts:
    usage: DataFrame
    support: DataFrame
    billing: DataFrame


def recent_facts(base: BaseTables, n: int = RECENT_ROWS) -> RecentFacts:
    """Current rows of each fact table, then each account's latest ``n``."""
    return RecentFacts(
        current.recent_rows(current.current_rows(base.usage, "usage_monthly"), n),
        current.recent_rows(current.current_rows(base.support, "support_monthly"), n),
        current.recent_rows(current.current_rows(base.billing, "billing_monthly"), n),
    )


def joined_features(base: BaseTables, n: int = RECENT_ROWS) -> DataFrame:
    """Every account with its filled, unrounded features and seat utilisation."""
    recent = recent_facts(base, n)
    return features.join_features(
        base.accounts,
        features.usage_summary(recent.usage),
        features.support_features(recent.support),
        features.billing_features(recent.billing),
    )


def scored_health(
    base: BaseTables, n: int = RECENT_ROWS, weights: HealthWeights = HealthWeights(), cuts: SegmentCuts = SegmentCuts()
) -> DataFrame:
    """Joined features plus unrounded dimensions, score and segment."""
    return health.with_health_score(health.with_dimensions(joined_features(base, n), weights), weights, cuts)


def health_features(
    base: BaseTables, n: int = RECENT_ROWS, weights: HealthWeights = HealthWeights(), cuts: SegmentCuts = SegmentCuts()
) -> DataFrame:
    """The 24-column health table (features at two decimals)."""
    return health.health_table(scored_health(base, n, weights, cuts))


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Tables written for one input folder live together under the storage root."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{writers.storage_root(spark)}/{digest}"


def write_health_table(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> str:
    """Run the health job and write ``features_health``, each run to a folder of its own; returns its path."""
    path = files.new_run(f"{output_root(spark, data_dir)}/features_health")
    writers.write_table(health_features(BaseTables.read(spark, data_dir)), path, fmt)
    return path


def saved_health_table(spark: SparkSession, data_dir: str) -> str:
    """Path of the latest saved health table; the health job runs only if there is none."""
    return files.latest_run(spark, f"{output_root(spark, data_dir)}/features_health") or write_health_table(spark, data_dir)
