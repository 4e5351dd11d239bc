"""Fact validation: rows that cannot be trusted as delivered, with the rule they break.

Rules: ``unknown_company`` (no account with that exact id), ``null_measure``
(a measure is null), ``after_churn`` (month after the account's churn month)
and ``before_signup`` (month before its signup date). A row can break several
rules and is reported under each.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.sources import schemas

RULES = ("unknown_company", "null_measure", "after_churn", "before_signup")


def _rule_flags(table: str) -> dict[str, F.Column]:
    measures = schemas.FACT_MEASURES[table]
    null_measure = F.lit(False)
    for m in measures:
        null_measure = null_measure | F.col(m).isNull()
    return {
        "unknown_company": F.col("_known").isNull(),
        "null_measure": null_measure,
        "after_churn": F.coalesce(F.col("month") > F.col("_churn"), F.lit(False)),
        "before_signup": F.coalesce(F.col("month") < F.col("_signup"), F.lit(False)),
    }


def flag_rows(facts: DataFrame, accounts: DataFrame, table: str) -> DataFrame:
    """``facts`` with ``broken_rules``, the array of rules each row breaks."""
    known = accounts.select(
        F.col("company_id"),
        F.lit(True).alias("_known"),
        F.col("signup_date").alias("_signup"),
        F.col("churn_month").alias("_churn"),
    )
    flags = _rule_flags(table)
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in flags.items()]), lambda r: r.isNotNull()
    )
    joined = facts.join(known, "company_id", "left")
    return joined.withColumn("broken_rules", broken).drop("_known", "_signup", "_churn")


@dataclass(frozen=True)
class ValidationResult:
    """Per table: the quarantined rows with their rules, and the rows passed on."""

    quarantine: dict[str, DataFrame]
    clean: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """(table_name, company_id, month, loaded_at, rule, n_rows) over all tables."""
        parts = [
            q.groupBy("company_id", "month", "loaded_at", "rule")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(t).alias("table_name"), "company_id", "month", "loaded_at", "rule", "n_rows")
            for t, q in self.quarantine.items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def split_flagged(flagged: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows, one per broken rule; clean rows, unchanged) of a flagged table."""
    quarantine = flagged.where(F.size("broken_rules") > 0).select(*cols, F.explode("broken_rules").alias("rule"))
    clean = flagged.where(F.size("broken_rules") == 0).select(*cols)
    return quarantine, clean


def validate_facts(tables: Mapping[str, DataFrame], accounts: DataFrame) -> ValidationResult:
    """Split each fact table into quarantined rows (one per broken rule) and clean rows.

    Clean rows are passed on unchanged, repeats included.
    """
    quarantine, clean = {}, {}
    for table, facts in tables.items():
        quarantine[table], clean[table] = split_flagged(flag_rows(facts, accounts, table), facts.columns)
    return ValidationResult(quarantine, clean)
