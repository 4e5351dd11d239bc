"""Fixed schemas of the base tables and of the saved feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPANIES = _schema(
    ("company_id", S),
    ("company_name", S),
    ("industry", S),
    ("company_size", S),
    ("region", S),
    ("plan_tier", S),
    ("seats_licensed", L),
    ("mrr", L),
    ("signup_date", DT),
    ("is_churned", I),
    ("churn_month", DT),
)

USAGE_MONTHLY = _schema(
    ("company_id", S),
    ("month", DT),
    ("active_users", L),
    ("logins", L),
    ("features_used", L),
    ("key_action_count", L),
    ("loaded_at", TS),
)

SUPPORT_MONTHLY = _schema(
    ("company_id", S),
    ("month", DT),
    ("tickets_raised", L),
    ("avg_resolution_hours", D),
    ("tickets_breached_sla", L),
    ("loaded_at", TS),
)

BILLING_MONTHLY = _schema(
    ("company_id", S),
    ("month", DT),
    ("invoice_amount", L),
    ("payment_delay_days", L),
    ("payment_failed", I),
    ("loaded_at", TS),
)

CHURN_EVENTS = _schema(
    ("event_id", L),
    ("company_id", S),
    ("event_month", DT),
    ("event_type", S),
    ("reason", S),
    ("recorded_at", TS),
)

RATE_CARD = _schema(("plan_tier", S), ("seat_price", L))

# The per-account health table: account attributes, features, scores, label.
FEATURES_HEALTH = _schema(
    ("company_id", S),
    ("company_name", S),
    ("industry", S),
    ("company_size", S),
    ("region", S),
    ("plan_tier", S),
    ("seats_licensed", L),
    ("mrr", L),
    ("signup_date", DT),
    ("seat_utilization", D),
    ("avg_features_used", D),
    ("avg_resolution_hours", D),
    ("sla_breach_rate", D),
    ("avg_payment_delay", D),
    ("payment_failures", L),
    ("usage_trend_pct", D),
    ("product_health", D),
    ("support_health", D),
    ("billing_health", D),
    ("trend_health", D),
    ("health_score", D),
    ("health_segment", S),
    ("is_churned", I),
    ("churn_month", DT),
)

# The scored table adds the model and expansion columns.
FEATURES_FINAL = T.StructType(
    FEATURES_HEALTH.fields
    + [
        T.StructField("churn_probability", D, True),
        T.StructField("expansion_score", D, True),
        T.StructField("expansion_flag", S, True),
        T.StructField("action_quadrant", S, True),
    ]
)

# A stored churn model: one row per term with its scaler statistics.
MODEL_TERMS = _schema(("term", S), ("coefficient", D), ("mean", D), ("std", D))

BASE_TABLES: dict[str, T.StructType] = {
    "companies": COMPANIES,
    "usage_monthly": USAGE_MONTHLY,
    "support_monthly": SUPPORT_MONTHLY,
    "billing_monthly": BILLING_MONTHLY,
}

FACT_TABLES: dict[str, T.StructType] = {
    "usage_monthly": USAGE_MONTHLY,
    "support_monthly": SUPPORT_MONTHLY,
    "billing_monthly": BILLING_MONTHLY,
}

# Measures of each fact table, in the order that breaks ties between two
# deliveries loaded at the same instant.
FACT_MEASURES: dict[str, tuple[str, ...]] = {
    "usage_monthly": ("active_users", "logins", "features_used", "key_action_count"),
    "support_monthly": ("tickets_raised", "avg_resolution_hours", "tickets_breached_sla"),
    "billing_monthly": ("invoice_amount", "payment_delay_days", "payment_failed"),
}

FACT_KEY = ("company_id", "month")
