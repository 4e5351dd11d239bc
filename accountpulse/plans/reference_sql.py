"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is a self-contained query over the base tables registered as
views under their own names (companies, usage_monthly, support_monthly,
billing_monthly, churn_events, rate_card). The tests run them in DuckDB and
compare with the Spark jobs. Rounding half to even on the scaled value is
``round_even(x * 10^d, 0) / 10^d``; literals carry ``e0`` so that they are
doubles, as in the Spark expressions.
"""

from __future__ import annotations


def _r(expr: str, d: int) -> str:
    scale = f"1e{d}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0e0)"


def _clip(expr: str) -> str:
    return f"(CASE WHEN ({expr}) < 0 THEN 0.0e0 WHEN ({expr}) > 1 THEN 1.0e0 ELSE ({expr}) END)"


def _current(table: str, measures: tuple[str, ...]) -> str:
    order = ", ".join(f"{m} DESC NULLS LAST" for m in measures)
    return f"""
    SELECT company_id, month, loaded_at, {", ".join(measures)}
    FROM {table}
    QUALIFY row_number() OVER (PARTITION BY company_id, month ORDER BY loaded_at DESC, {order}) = 1"""


USAGE_MEASURES = ("active_users", "logins", "features_used", "key_action_count")
SUPPORT_MEASURES = ("tickets_raised", "avg_resolution_hours", "tickets_breached_sla")
BILLING_MEASURES = ("invoice_amount", "payment_delay_days", "payment_failed")

CURRENT_USAGE_MONTHLY = f"""
SELECT company_id, month, active_users, logins, features_used, key_action_count, loaded_at
FROM ({_current("usage_monthly", USAGE_MEASURES)})
"""

CURRENT_SUPPORT_MONTHLY = f"""
SELECT company_id, month, tickets_raised, avg_resolution_hours, tickets_breached_sla, loaded_at
FROM ({_current("support_monthly", SUPPORT_MEASURES)})
"""

CURRENT_BILLING_MONTHLY = f"""
SELECT company_id, month, invoice_amount, payment_delay_days, payment_failed, loaded_at
FROM ({_current("billing_monthly", BILLING_MEASURES)})
"""


def _recent(current_sql: str, cols: str) -> str:
    return f"""
SELECT {cols}, CAST(row_number() OVER (PARTITION BY company_id ORDER BY month DESC) AS INTEGER) AS recency_rank
FROM ({current_sql})
QUALIFY recency_rank <= 3
"""


RECENT_USAGE_ROWS = _recent(
    CURRENT_USAGE_MONTHLY, "company_id, month, active_users, logins, features_used, key_action_count, loaded_at"
)
RECENT_SUPPORT_ROWS = _recent(
    CURRENT_SUPPORT_MONTHLY, "company_id, month, tickets_raised, avg_resolution_hours, tickets_breached_sla, loaded_at"
)
RECENT_BILLING_ROWS = _recent(
    CURRENT_BILLING_MONTHLY, "company_id, month, invoice_amount, payment_delay_days, payment_failed, loaded_at"
)

USAGE_FEATURES = f"""
SELECT company_id,
       avg(active_users)::DOUBLE AS avg_active_users, avg(logins)::DOUBLE AS avg_logins,
       avg(features_used)::DOUBLE AS avg_features_used, avg(key_action_count)::DOUBLE AS avg_key_actions
FROM ({RECENT_USAGE_ROWS}) GROUP BY company_id
"""

USAGE_TREND = f"""
SELECT company_id,
       CASE WHEN count(*) >= 2 AND arg_min_null(active_users, month) IS NOT NULL
                 AND arg_max_null(active_users, month) IS NOT NULL AND arg_min_null(active_users, month) <> 0
            THEN (arg_max_null(active_users, month) - arg_min_null(active_users, month))::DOUBLE / arg_min_null(active_users, month)
            ELSE 0.0e0 END AS usage_trend_pct
FROM ({RECENT_USAGE_ROWS}) GROUP BY company_id
"""

SUPPORT_FEATURES = f"""
SELECT company_id, avg(avg_resolution_hours) AS avg_resolution_hours,
       coalesce(sum(tickets_raised), 0)::BIGINT AS total_tickets,
       coalesce(sum(tickets_breached_sla), 0)::BIGINT AS total_breached,
       CASE WHEN coalesce(sum(tickets_raised), 0) > 0
            THEN coalesce(sum(tickets_breached_sla), 0)::DOUBLE / sum(tickets_raised) ELSE 0.0e0 END AS sla_breach_rate
FROM ({RECENT_SUPPORT_ROWS}) GROUP BY company_id
"""

BILLING_FEATURES = f"""
SELECT company_id, avg(payment_delay_days)::DOUBLE AS avg_payment_delay,
       coalesce(sum(payment_failed), 0)::BIGINT AS payment_failures
FROM ({RECENT_BILLING_ROWS}) GROUP BY company_id
"""

ACCOUNT_FEATURE_JOIN = f"""
SELECT c.company_id, coalesce(c.seats_licensed, 0)::BIGINT AS seats_licensed,
       coalesce(u.avg_active_users, 0.0e0) AS avg_active_users,
       CASE WHEN coalesce(c.seats_licensed, 0) > 0
            THEN coalesce(u.avg_active_users, 0.0e0) / c.seats_licensed ELSE 0.0e0 END AS seat_utilization,
       coalesce(u.avg_features_used, 0.0e0) AS avg_features_used,
       coalesce(s.avg_resolution_hours, 0.0e0) AS avg_resolution_hours,
       coalesce(s.sla_breach_rate, 0.0e0) AS sla_breach_rate,
       coalesce(b.avg_payment_delay, 0.0e0) AS avg_payment_delay,
       coalesce(b.payment_failures, 0)::BIGINT AS payment_failures,
       coalesce(t.usage_trend_pct, 0.0e0) AS usage_trend_pct
FROM companies c
LEFT JOIN ({USAGE_FEATURES}) u USING (company_id)
LEFT JOIN ({SUPPORT_FEATURES}) s USING (company_id)
LEFT JOIN ({BILLING_FEATURES}) b USING (company_id)
LEFT JOIN ({USAGE_TREND}) t USING (company_id)
"""

def _dimensions(source: str, keys: str) -> str:
    return f"""
SELECT {keys},
  0.65e0 * ({_clip("seat_utilization")} * 100) + 0.35e0 * ({_clip("avg_features_used / 12.0e0")} * 100) AS product_health,
  0.5e0 * ({_clip("(72.0e0 - avg_resolution_hours) / 68.0e0")} * 100)
    + 0.5e0 * ({_clip("1.0e0 - sla_breach_rate")} * 100) AS support_health,
  0.6e0 * ({_clip("(30.0e0 - avg_payment_delay) / 30.0e0")} * 100)
    + 0.4e0 * (CASE WHEN payment_failures > 0 THEN 40.0e0 ELSE 100.0e0 END) AS billing_health,
  {_clip("usage_trend_pct + 0.5e0")} * 100 AS trend_health
FROM ({source})
"""


HEALTH_DIMENSIONS = _dimensions(ACCOUNT_FEATURE_JOIN, "company_id")

_SCORE = "0.40e0 * product_health + 0.25e0 * support_health + 0.20e0 * billing_health + 0.15e0 * trend_health"

def _scores(dimensions: str, keys: str) -> str:
    return f"""
SELECT {keys}, {_r(_SCORE, 1)} AS health_score,
       CASE WHEN {_r(_SCORE, 1)} < 40 THEN 'At-Risk' WHEN {_r(_SCORE, 1)} < 70 THEN 'Stable' ELSE 'Healthy' END
         AS health_segment
FROM ({dimensions})
"""


HEALTH_SCORES = _scores(HEALTH_DIMENSIONS, "company_id")

BUILD_HEALTH_FEATURES = f"""
SELECT c.company_id, c.company_name, c.industry, c.company_size, c.region, c.plan_tier,
       coalesce(c.seats_licensed, 0)::BIGINT AS seats_licensed, coalesce(c.mrr, 0)::BIGINT AS mrr, c.signup_date,
       {_r("f.seat_utilization", 2)} AS seat_utilization, {_r("f.avg_features_used", 2)} AS avg_features_used,
       {_r("f.avg_resolution_hours", 2)} AS avg_resolution_hours, {_r("f.sla_breach_rate", 2)} AS sla_breach_rate,
       {_r("f.avg_payment_delay", 2)} AS avg_payment_delay, f.payment_failures,
       {_r("f.usage_trend_pct", 2)} AS usage_trend_pct,
       {_r("d.product_health", 2)} AS product_health, {_r("d.support_health", 2)} AS support_health,
       {_r("d.billing_health", 2)} AS billing_health, {_r("d.trend_health", 2)} AS trend_health,
       s.health_score, s.health_segment, c.is_churned, c.churn_month
FROM companies c
JOIN ({ACCOUNT_FEATURE_JOIN}) f USING (company_id)
JOIN ({HEALTH_DIMENSIONS}) d USING (company_id)
JOIN ({HEALTH_SCORES}) s USING (company_id)
"""

_H = f"({BUILD_HEALTH_FEATURES})"

CHURN_BY_SEGMENT = f"""
SELECT health_segment, count(*)::BIGINT AS n_companies, sum(is_churned)::BIGINT AS n_churned,
       {_r("sum(is_churned)::DOUBLE / count(*)", 3)} AS churn_rate
FROM {_H} GROUP BY health_segment
"""

SEGMENT_COUNTS = f"""
SELECT health_segment, n_companies,
       CAST(row_number() OVER (ORDER BY n_companies DESC, health_segment ASC) AS INTEGER) AS rank
FROM (SELECT health_segment, count(*)::BIGINT AS n_companies FROM {_H} GROUP BY health_segment)
"""

HEALTH_BY_CHURN = f"""
SELECT is_churned, {_r("avg(health_score)", 1)} AS avg_health_score FROM {_H} GROUP BY is_churned
"""

HEALTH_CHURN_CORRELATION = f"""
SELECT CASE WHEN stddev_pop(is_churned) > 0 AND stddev_pop(health_score) > 0
            THEN covar_pop(is_churned, health_score) / (stddev_pop(is_churned) * stddev_pop(health_score)) END
         AS correlation,
       count(*)::BIGINT AS n
FROM {_H}
"""


def _distribution(source: str, column: str) -> str:
    return f"""
SELECT count({column})::BIGINT AS count, {_r(f"avg({column})", 1)} AS mean, {_r(f"stddev_samp({column})", 1)} AS std,
       {_r(f"min({column})", 1)} AS min, {_r(f"quantile_cont({column}, 0.25)", 1)} AS q25,
       {_r(f"quantile_cont({column}, 0.5)", 1)} AS q50, {_r(f"quantile_cont({column}, 0.75)", 1)} AS q75,
       {_r(f"max({column})", 1)} AS max
FROM {source}
"""


HEALTH_DISTRIBUTION = _distribution(_H, "health_score")

REVENUE_AT_RISK = f"""
SELECT count(*) FILTER (WHERE health_segment = 'At-Risk')::BIGINT AS n_at_risk,
       coalesce(sum(mrr) FILTER (WHERE health_segment = 'At-Risk'), 0)::BIGINT AS at_risk_mrr,
       (12 * coalesce(sum(mrr) FILTER (WHERE health_segment = 'At-Risk'), 0))::BIGINT AS at_risk_arr
FROM {_H}
"""

AT_RISK_ACCOUNTS = f"""
SELECT company_id, health_score, mrr, is_churned FROM {_H} WHERE health_segment = 'At-Risk'
"""

MODEL_INPUTS = f"""
SELECT company_id, seat_utilization, avg_resolution_hours, avg_payment_delay, is_churned FROM {_H}
"""

MODEL_FEATURE_ZSCORES = f"""
WITH m AS ({MODEL_INPUTS}),
s AS (SELECT avg(seat_utilization) AS m1, stddev_pop(seat_utilization) AS s1,
             avg(avg_resolution_hours) AS m2, stddev_pop(avg_resolution_hours) AS s2,
             avg(avg_payment_delay) AS m3, stddev_pop(avg_payment_delay) AS s3 FROM m)
SELECT company_id,
       CASE WHEN s1 = 0 THEN 0.0e0 ELSE (seat_utilization - m1) / s1 END AS z_seat_utilization,
       CASE WHEN s2 = 0 THEN 0.0e0 ELSE (avg_resolution_hours - m2) / s2 END AS z_avg_resolution_hours,
       CASE WHEN s3 = 0 THEN 0.0e0 ELSE (avg_payment_delay - m3) / s3 END AS z_avg_payment_delay,
       is_churned
FROM m, s
"""

HOLDOUT_SPLIT = f"""
WITH m AS ({MODEL_INPUTS}),
n AS (SELECT count(*) FILTER (WHERE is_churned = 0) AS n0, count(*) FILTER (WHERE is_churned = 1) AS n1,
             CAST(ceil(0.25e0 * count(*)) AS BIGINT) AS t FROM m),
q AS (SELECT *, floor(t * n0 / (n0 + n1)) AS f0, floor(t * n1 / (n0 + n1)) AS f1,
             t * n0 / (n0 + n1) - floor(t * n0 / (n0 + n1)) AS rem0,
             t * n1 / (n0 + n1) - floor(t * n1 / (n0 + n1)) AS rem1 FROM n),
quota AS (SELECT f0 + CASE WHEN t - f0 - f1 >= 1 AND rem0 >= rem1 THEN 1 ELSE 0 END AS q0,
                 f1 + CASE WHEN t - f0 - f1 >= 1 AND rem1 > rem0 THEN 1 ELSE 0 END AS q1 FROM q),
ranked AS (SELECT company_id, is_churned,
                  row_number() OVER (PARTITION BY is_churned ORDER BY md5('42:' || company_id), company_id) AS rk FROM m)
SELECT company_id, is_churned, rk <= CASE WHEN is_churned = 1 THEN q1 ELSE q0 END AS in_test
FROM ranked, quota
"""

CLASS_WEIGHTS = f"""
WITH s AS ({HOLDOUT_SPLIT}),
c AS (SELECT l.is_churned, count(s.company_id)::BIGINT AS n_train
      FROM (VALUES (0), (1)) l(is_churned) LEFT JOIN s ON s.is_churned = l.is_churned AND NOT s.in_test
      GROUP BY l.is_churned)
SELECT is_churned::INTEGER AS is_churned, n_train,
       CASE WHEN n_train > 0 THEN (sum(n_train) OVER ())::DOUBLE / (2 * n_train) END AS weight
FROM c
"""

READ_ACCOUNTS = "SELECT * FROM companies"
READ_USAGE_MONTHLY = "SELECT * FROM usage_monthly"
READ_SUPPORT_MONTHLY = (
    "SELECT company_id, month, tickets_raised, CASE WHEN isnan(avg_resolution_hours) THEN NULL "
    "ELSE avg_resolution_hours END AS avg_resolution_hours, tickets_breached_sla, loaded_at FROM support_monthly"
)
READ_BILLING_MONTHLY = "SELECT * FROM billing_monthly"

SAMPLE_ACCOUNT = "SELECT * FROM companies ORDER BY company_id LIMIT 1"

PORTFOLIO_SUMMARY = """
SELECT count(*)::BIGINT AS n_companies, avg(is_churned)::DOUBLE AS churn_rate, avg(mrr)::DOUBLE AS avg_mrr
FROM companies
"""


def _churn_by(column: str) -> str:
    return f"""
SELECT {column}, count(*)::BIGINT AS n_companies, {_r("avg(is_churned)", 3)} AS churn_rate
FROM companies GROUP BY {column}
"""


CHURN_BY_TIER = _churn_by("plan_tier")
CHURN_BY_SIZE = _churn_by("company_size")

TABLE_ROW_COUNTS = f"""
SELECT 'companies' AS table_name, (SELECT count(*) FROM companies)::BIGINT AS row_count
UNION ALL SELECT 'usage_monthly', (SELECT count(*) FROM usage_monthly)::BIGINT
UNION ALL SELECT 'support_monthly', (SELECT count(*) FROM support_monthly)::BIGINT
UNION ALL SELECT 'billing_monthly', (SELECT count(*) FROM billing_monthly)::BIGINT
UNION ALL SELECT 'features_health', (SELECT count(*) FROM {_H})::BIGINT
"""

LOAD_BASE_TABLES = """
SELECT 'companies' AS table_name, (SELECT count(*) FROM companies)::BIGINT AS rows_written
UNION ALL SELECT 'usage_monthly', (SELECT count(*) FROM usage_monthly)::BIGINT
UNION ALL SELECT 'support_monthly', (SELECT count(*) FROM support_monthly)::BIGINT
UNION ALL SELECT 'billing_monthly', (SELECT count(*) FROM billing_monthly)::BIGINT
"""

BASE_DATA_SUMMARY = f"""
SELECT 'rows' AS section, 'companies' AS name, (SELECT count(*) FROM companies)::DOUBLE AS value
UNION ALL SELECT 'rows', 'usage_monthly', (SELECT count(*) FROM usage_monthly)::DOUBLE
UNION ALL SELECT 'rows', 'support_monthly', (SELECT count(*) FROM support_monthly)::DOUBLE
UNION ALL SELECT 'rows', 'billing_monthly', (SELECT count(*) FROM billing_monthly)::DOUBLE
UNION ALL SELECT 'portfolio', 'churn_rate', (SELECT avg(is_churned) FROM companies)::DOUBLE
UNION ALL SELECT 'portfolio', 'avg_mrr', (SELECT avg(mrr) FROM companies)::DOUBLE
UNION ALL SELECT 'churn_by_tier', plan_tier, churn_rate FROM ({CHURN_BY_TIER})
UNION ALL SELECT 'churn_by_size', company_size, churn_rate FROM ({CHURN_BY_SIZE})
"""

HEALTH_DRIVERS = f"""
WITH h AS {_H},
g AS (
  SELECT 'overall' AS grouping, NULL::VARCHAR AS group_value, product_health, support_health, billing_health, trend_health FROM h
  UNION ALL SELECT 'industry', industry, product_health, support_health, billing_health, trend_health FROM h
  UNION ALL SELECT 'company_size', company_size, product_health, support_health, billing_health, trend_health FROM h
  UNION ALL SELECT 'region', region, product_health, support_health, billing_health, trend_health FROM h
  UNION ALL SELECT 'plan_tier', plan_tier, product_health, support_health, billing_health, trend_health FROM h),
a AS (SELECT grouping, group_value, count(*)::BIGINT AS n_companies, avg(product_health) AS avg_product_health,
             avg(support_health) AS avg_support_health, avg(billing_health) AS avg_billing_health,
             avg(trend_health) AS avg_trend_health FROM g GROUP BY grouping, group_value)
SELECT *, CASE least(avg_product_health, avg_support_health, avg_billing_health, avg_trend_health)
            WHEN avg_product_health THEN 'product' WHEN avg_support_health THEN 'support'
            WHEN avg_billing_health THEN 'billing' ELSE 'trend' END AS weakest_dimension
FROM a
"""

_CANDIDATES = (
    "seat_utilization",
    "avg_features_used",
    "avg_resolution_hours",
    "sla_breach_rate",
    "avg_payment_delay",
    "payment_failures",
    "usage_trend_pct",
)


def _pairs_sql() -> str:
    parts = []
    for i, a in enumerate(_CANDIDATES):
        for b in _CANDIDATES[i + 1 :]:
            parts.append(
                f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
                f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS correlation FROM h"
            )
    return "\nUNION ALL ".join(parts)


FEATURE_COLLINEARITY = f"WITH h AS {_H}\n{_pairs_sql()}"

ACCOUNT_MONTH_SPINE = """
WITH s AS (SELECT company_id, date_trunc('month', signup_date)::DATE AS signup_month FROM companies
           WHERE date_trunc('month', signup_date) <= DATE '2025-01-01')
SELECT company_id, m::DATE AS month,
       CAST(date_diff('month', signup_month, m::DATE) AS INTEGER) AS months_since_signup
FROM s, generate_series(greatest(signup_month, DATE '2023-02-01'), DATE '2025-01-01', INTERVAL 1 MONTH) g(m)
"""

LIST_PRICE_MRR = """
SELECT c.company_id, c.plan_tier, c.seats_licensed, r.seat_price, (c.seats_licensed * r.seat_price)::BIGINT AS list_mrr
FROM companies c LEFT JOIN rate_card r ON lower(trim(c.plan_tier)) = lower(trim(r.plan_tier))
"""

LABEL_CHURN = """
WITH q AS (
  SELECT e.company_id, min(e.event_month) AS churn_month
  FROM churn_events e JOIN companies c ON e.company_id = c.company_id
  WHERE lower(trim(e.event_type)) = 'cancellation'
    AND e.event_month >= date_trunc('month', c.signup_date) + INTERVAL 2 MONTH
  GROUP BY e.company_id)
SELECT c.company_id, CASE WHEN q.churn_month IS NULL THEN 0 ELSE 1 END::INTEGER AS is_churned, q.churn_month::DATE AS churn_month
FROM companies c LEFT JOIN q USING (company_id)
"""

CHURN_EVENTS_MONTHLY = """
WITH e AS (
  SELECT e.company_id, e.event_month, lower(trim(e.event_type)) AS event_type
  FROM churn_events e WHERE e.company_id IN (SELECT company_id FROM companies))
SELECT event_month, event_type, count(*)::BIGINT AS n_logged, count(DISTINCT company_id)::BIGINT AS n_accounts
FROM e GROUP BY event_month, event_type
"""

TRUNCATE_USAGE_AT_CHURN = """
SELECT u.* FROM usage_monthly u JOIN companies c ON u.company_id = c.company_id
WHERE c.churn_month IS NULL OR u.month <= c.churn_month
"""

PREPARE_LIFECYCLE_TABLES = f"""
SELECT c.company_id, c.company_name, c.industry, c.company_size, c.region, c.plan_tier, c.seats_licensed, c.mrr,
       c.signup_date, l.is_churned, l.churn_month
FROM companies c JOIN ({LABEL_CHURN}) l USING (company_id)
"""


def _latest_upto(current_sql: str, cols: str) -> str:
    """For every spine month, the account's latest three current rows at or before it."""
    return f"""
SELECT s.company_id, s.month AS spine_month, {cols},
       row_number() OVER (PARTITION BY s.company_id, s.month ORDER BY f.month DESC) AS rk
FROM ({ACCOUNT_MONTH_SPINE}) s JOIN ({current_sql}) f ON f.company_id = s.company_id AND f.month <= s.month
QUALIFY rk <= 3"""


_SNAP_FEATURES = f"""
WITH u AS (
  SELECT company_id, spine_month, avg(active_users) AS avg_active_users, avg(features_used) AS avg_features_used,
         CASE WHEN count(*) >= 2 AND arg_min_null(active_users, month) IS NOT NULL
                   AND arg_max_null(active_users, month) IS NOT NULL AND arg_min_null(active_users, month) <> 0
              THEN (arg_max_null(active_users, month) - arg_min_null(active_users, month))::DOUBLE
                   / arg_min_null(active_users, month)
              ELSE 0.0e0 END AS usage_trend_pct
  FROM ({_latest_upto(CURRENT_USAGE_MONTHLY, "f.month, f.active_users, f.features_used")}) GROUP BY 1, 2),
s AS (
  SELECT company_id, spine_month, avg(avg_resolution_hours) AS avg_resolution_hours,
         CASE WHEN coalesce(sum(tickets_raised), 0) > 0
              THEN coalesce(sum(tickets_breached_sla), 0)::DOUBLE / sum(tickets_raised) ELSE 0.0e0 END AS sla_breach_rate
  FROM ({_latest_upto(CURRENT_SUPPORT_MONTHLY, "f.month, f.tickets_raised, f.avg_resolution_hours, f.tickets_breached_sla")})
  GROUP BY 1, 2),
b AS (
  SELECT company_id, spine_month, avg(payment_delay_days)::DOUBLE AS avg_payment_delay,
         coalesce(sum(payment_failed), 0) AS payment_failures
  FROM ({_latest_upto(CURRENT_BILLING_MONTHLY, "f.month, f.payment_delay_days, f.payment_failed")}) GROUP BY 1, 2)
SELECT sp.company_id, sp.month,
       CASE WHEN coalesce(c.seats_licensed, 0) > 0
            THEN coalesce(u.avg_active_users, 0.0e0) / c.seats_licensed ELSE 0.0e0 END AS seat_utilization,
       coalesce(u.avg_features_used, 0.0e0) AS avg_features_used,
       coalesce(s.avg_resolution_hours, 0.0e0) AS avg_resolution_hours,
       coalesce(s.sla_breach_rate, 0.0e0) AS sla_breach_rate,
       coalesce(b.avg_payment_delay, 0.0e0) AS avg_payment_delay,
       coalesce(b.payment_failures, 0) AS payment_failures,
       coalesce(u.usage_trend_pct, 0.0e0) AS usage_trend_pct
FROM ({ACCOUNT_MONTH_SPINE}) sp
JOIN companies c ON c.company_id = sp.company_id
LEFT JOIN u ON u.company_id = sp.company_id AND u.spine_month = sp.month
LEFT JOIN s ON s.company_id = sp.company_id AND s.spine_month = sp.month
LEFT JOIN b ON b.company_id = sp.company_id AND b.spine_month = sp.month
"""

MONTHLY_HEALTH_SNAPSHOTS = _scores(_dimensions(_SNAP_FEATURES, "company_id, month"), "company_id, month")

HEALTH_SCORE_DRIFT = f"""
SELECT company_id, month, health_score, previous_score, {_r("health_score - previous_score", 1)} AS change,
       {_r("health_score - previous_score", 1)} <= -10 AS sudden_drop
FROM (SELECT company_id, month, health_score,
             lag(health_score) OVER (PARTITION BY company_id ORDER BY month) AS previous_score
      FROM ({MONTHLY_HEALTH_SNAPSHOTS}))
WHERE previous_score IS NOT NULL
"""

HEALTH_SEGMENT_TRANSITIONS = f"""
SELECT month, from_segment, to_segment, count(*)::BIGINT AS n_accounts
FROM (SELECT month, lag(health_segment) OVER (PARTITION BY company_id ORDER BY month) AS from_segment,
             health_segment AS to_segment
      FROM ({MONTHLY_HEALTH_SNAPSHOTS}))
WHERE from_segment IS NOT NULL
GROUP BY month, from_segment, to_segment
"""


def _known_at(table: str, measures: tuple[str, ...]) -> str:
    """For every account and month start, the latest three months among the rows loaded before it."""
    order = ", ".join(f"f.{m} DESC NULLS LAST" for m in measures)
    return f"""
SELECT * FROM (
  SELECT s.company_id, s.month AS as_of, f.month, {", ".join(f"f.{m}" for m in measures)}
  FROM ({ACCOUNT_MONTH_SPINE}) s
  JOIN {table} f ON f.company_id = s.company_id AND f.loaded_at < s.month::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY s.company_id, s.month, f.month ORDER BY f.loaded_at DESC, {order}) = 1)
QUALIFY row_number() OVER (PARTITION BY company_id, as_of ORDER BY month DESC) <= 3"""


CHURN_TRAINING_HISTORY = f"""
WITH u AS (
  SELECT company_id, as_of, avg(active_users) AS active, avg(features_used) AS features, count(*) AS n,
         arg_min_null(active_users, month) AS a, arg_max_null(active_users, month) AS z
  FROM ({_known_at("usage_monthly", USAGE_MEASURES)}) GROUP BY ALL),
s AS (
  SELECT company_id, as_of, avg(avg_resolution_hours) AS hours, sum(tickets_raised) AS tickets, sum(tickets_breached_sla) AS breached
  FROM ({_known_at("support_monthly", SUPPORT_MEASURES)}) GROUP BY ALL),
b AS (
  SELECT company_id, as_of, avg(payment_delay_days) AS delay, sum(payment_failed) AS failures
  FROM ({_known_at("billing_monthly", BILLING_MEASURES)}) GROUP BY ALL)
SELECT c.company_id, p.month AS as_of,
       CASE WHEN c.seats_licensed > 0 THEN coalesce(u.active, 0) / c.seats_licensed ELSE 0.0e0 END AS seat_utilization,
       coalesce(u.features, 0.0e0) AS avg_features_used,
       coalesce(s.hours, 0.0e0) AS avg_resolution_hours,
       CASE WHEN s.tickets > 0 THEN coalesce(s.breached, 0)::DOUBLE / s.tickets ELSE 0.0e0 END AS sla_breach_rate,
       coalesce(b.delay, 0.0e0) AS avg_payment_delay,
       coalesce(b.failures, 0)::BIGINT AS payment_failures,
       CASE WHEN u.n >= 2 AND u.a <> 0 AND u.z IS NOT NULL THEN (u.z - u.a)::DOUBLE / u.a ELSE 0.0e0 END AS usage_trend_pct,
       CASE WHEN c.churn_month >= p.month AND c.churn_month < p.month + INTERVAL 3 MONTH THEN 1 ELSE 0 END::INTEGER AS churns_soon
FROM ({ACCOUNT_MONTH_SPINE}) p JOIN companies c USING (company_id)
LEFT JOIN u ON u.company_id = c.company_id AND u.as_of = p.month
LEFT JOIN s ON s.company_id = c.company_id AND s.as_of = p.month
LEFT JOIN b ON b.company_id = c.company_id AND b.as_of = p.month
WHERE p.month <= DATE '2024-11-01' AND (c.churn_month IS NULL OR c.churn_month >= p.month)
"""


def _replayed(table: str, measures: tuple[str, ...]) -> str:
    """For every account and load time, the latest three months among the rows loaded until then."""
    order = ", ".join(f"f.{m} DESC NULLS LAST" for m in measures)
    return f"""
SELECT * FROM (
  SELECT t.company_id, t.at_time, f.month, {", ".join(f"f.{m}" for m in measures)}
  FROM times t JOIN {table} f ON f.company_id = t.company_id AND f.loaded_at <= t.at_time
  QUALIFY row_number() OVER (PARTITION BY t.company_id, t.at_time, f.month ORDER BY f.loaded_at DESC, {order}) = 1)
QUALIFY row_number() OVER (PARTITION BY company_id, at_time ORDER BY month DESC) <= 3"""


_REPLAYED_FEATURES = f"""
WITH times AS (
  SELECT company_id, loaded_at AS at_time FROM usage_monthly UNION SELECT company_id, loaded_at FROM support_monthly
  UNION SELECT company_id, loaded_at FROM billing_monthly),
u AS (
  SELECT company_id, at_time, avg(active_users) AS active, avg(features_used) AS features, count(*) AS n,
         arg_min_null(active_users, month) AS a, arg_max_null(active_users, month) AS z
  FROM ({_replayed("usage_monthly", USAGE_MEASURES)}) GROUP BY ALL),
s AS (
  SELECT company_id, at_time, avg(avg_resolution_hours) AS hours, sum(tickets_raised) AS tickets, sum(tickets_breached_sla) AS breached
  FROM ({_replayed("support_monthly", SUPPORT_MEASURES)}) GROUP BY ALL),
b AS (
  SELECT company_id, at_time, avg(payment_delay_days) AS delay, sum(payment_failed) AS failures
  FROM ({_replayed("billing_monthly", BILLING_MEASURES)}) GROUP BY ALL)
SELECT c.company_id, t.at_time,
       CASE WHEN c.seats_licensed > 0 THEN coalesce(u.active, 0) / c.seats_licensed ELSE 0.0e0 END AS seat_utilization,
       coalesce(u.features, 0.0e0) AS avg_features_used, coalesce(s.hours, 0.0e0) AS avg_resolution_hours,
       CASE WHEN s.tickets > 0 THEN coalesce(s.breached, 0)::DOUBLE / s.tickets ELSE 0.0e0 END AS sla_breach_rate,
       coalesce(b.delay, 0.0e0) AS avg_payment_delay, coalesce(b.failures, 0)::BIGINT AS payment_failures,
       CASE WHEN u.n >= 2 AND u.a <> 0 AND u.z IS NOT NULL THEN (u.z - u.a)::DOUBLE / u.a ELSE 0.0e0 END AS usage_trend_pct
FROM companies c JOIN times t USING (company_id)
LEFT JOIN u ON u.company_id = c.company_id AND u.at_time = t.at_time
LEFT JOIN s ON s.company_id = c.company_id AND s.at_time = t.at_time
LEFT JOIN b ON b.company_id = c.company_id AND b.at_time = t.at_time
"""

AT_RISK_ALERTS = f"""
SELECT company_id, at_time AS alerted_at, health_score, previous_score
FROM (SELECT company_id, at_time, health_score, health_segment,
             coalesce(lag(health_score) OVER w, 52.5e0) AS previous_score,
             coalesce(lag(health_segment) OVER w, 'Stable') AS previous_segment
      FROM ({_scores(_dimensions(_REPLAYED_FEATURES, "company_id, at_time"), "company_id, at_time")})
      WINDOW w AS (PARTITION BY company_id ORDER BY at_time))
WHERE health_segment = 'At-Risk' AND previous_segment <> 'At-Risk'
"""


AT_RISK_EPISODES = f"""
WITH r AS (
  SELECT s.company_id, s.month, s.health_score, c.churn_month, coalesce(c.mrr, 0) AS mrr,
         year(s.month) * 12 + month(s.month) - row_number() OVER (PARTITION BY s.company_id ORDER BY s.month) AS run
  FROM ({MONTHLY_HEALTH_SNAPSHOTS}) s JOIN companies c USING (company_id)
  WHERE s.health_segment = 'At-Risk' AND (c.churn_month IS NULL OR s.month < c.churn_month))
SELECT company_id, min(month) AS start_month, max(month) AS end_month, count(*)::INTEGER AS n_months,
       min(health_score) AS lowest_score,
       CASE WHEN any_value(churn_month) = max(month) + INTERVAL 1 MONTH THEN 'churned'
            WHEN max(month) = DATE '2025-01-01' THEN 'open' ELSE 'recovered' END AS outcome,
       any_value(mrr)::BIGINT AS mrr
FROM r GROUP BY company_id, run
"""

MONTHLY_REVENUE_MOVEMENT = f"""
WITH months AS (SELECT m::DATE AS month FROM generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) g(m)),
r AS (SELECT b.company_id, b.month, b.invoice_amount AS amount FROM ({CURRENT_BILLING_MONTHLY}) b
      JOIN companies c USING (company_id)
      WHERE b.invoice_amount > 0 AND b.month BETWEEN DATE '2023-02-01' AND DATE '2025-01-01'),
x AS (SELECT m.month, coalesce(p.amount, 0) AS p, coalesce(n.amount, 0) AS c,
             EXISTS (SELECT 1 FROM r e WHERE e.company_id = c.company_id AND e.month < m.month) AS earlier
      FROM months m CROSS JOIN companies c
      LEFT JOIN r p ON p.company_id = c.company_id AND p.month = m.month - INTERVAL 1 MONTH
      LEFT JOIN r n ON n.company_id = c.company_id AND n.month = m.month),
s AS (SELECT month, sum(p) AS o, coalesce(sum(c) FILTER (p = 0 AND NOT earlier), 0) AS n,
             coalesce(sum(c) FILTER (p = 0 AND earlier), 0) AS b, coalesce(sum(c - p) FILTER (c > p AND p > 0), 0) AS e,
             coalesce(sum(p - c) FILTER (p > c AND c > 0), 0) AS d, coalesce(sum(p) FILTER (c = 0), 0) AS l, sum(c) AS z
      FROM x GROUP BY month)
SELECT month, o::BIGINT AS opening_mrr, n::BIGINT AS new_mrr, b::BIGINT AS returning_mrr, e::BIGINT AS expansion_mrr,
       d::BIGINT AS contraction_mrr, l::BIGINT AS lost_mrr, z::BIGINT AS closing_mrr,
       CASE WHEN o > 0 THEN (o + e - d - l)::DOUBLE / o END AS net_retention
FROM s
"""

RETENTION_COHORTS = f"""
WITH a AS (SELECT company_id, date_trunc('month', signup_date)::DATE AS cohort_month, churn_month, coalesce(mrr, 0) AS mrr FROM companies),
t AS (SELECT cohort_month, count(*) AS n_accounts, sum(mrr) AS cohort_mrr FROM a GROUP BY 1),
k AS (SELECT DISTINCT a.cohort_month, s.months_since_signup FROM ({ACCOUNT_MONTH_SPINE}) s JOIN a USING (company_id)),
r AS (SELECT k.cohort_month, k.months_since_signup, count(a.company_id) AS n_retained, coalesce(sum(a.mrr), 0) AS retained_mrr
      FROM k LEFT JOIN a ON a.cohort_month = k.cohort_month
        AND (a.churn_month IS NULL OR a.churn_month > k.cohort_month + to_months(k.months_since_signup))
      GROUP BY 1, 2)
SELECT r.cohort_month, r.months_since_signup, t.n_accounts, r.n_retained, r.n_retained / t.n_accounts AS account_retention,
       t.cohort_mrr::BIGINT AS cohort_mrr, r.retained_mrr::BIGINT AS retained_mrr,
       CASE WHEN t.cohort_mrr <> 0 THEN r.retained_mrr::DOUBLE / t.cohort_mrr END AS revenue_retention
FROM r JOIN t USING (cohort_month)
"""


UNBILLED_USAGE = f"""
WITH b AS ({CURRENT_BILLING_MONTHLY}),
x AS (
  SELECT c.company_id, u.month, u.active_users, b.company_id IS NULL AS missing,
         coalesce((SELECT arg_max(e.invoice_amount, e.month) FROM b e
                   WHERE e.company_id = c.company_id AND e.month < u.month AND e.invoice_amount > 0), c.mrr) AS expected
  FROM companies c JOIN ({CURRENT_USAGE_MONTHLY}) u USING (company_id)
  LEFT JOIN b ON b.company_id = c.company_id AND b.month = u.month
  WHERE u.active_users > 0 AND coalesce(b.invoice_amount, 0) <= 0
    AND u.month >= date_trunc('month', c.signup_date) AND (c.churn_month IS NULL OR u.month <= c.churn_month))
SELECT company_id, month, active_users, CASE WHEN missing THEN 'no_invoice' ELSE 'no_amount' END AS cause,
       expected::BIGINT AS expected_amount
FROM x WHERE expected IS NULL OR expected > 0
"""


def _violations(table: str, measures: tuple[str, ...]) -> str:
    nulls = " OR ".join(f"f.{m} IS NULL" for m in measures)
    return f"""
SELECT '{table}' AS table_name, f.company_id, f.month, f.loaded_at,
       c.company_id IS NULL AS unknown_company, ({nulls}) AS null_measure,
       c.churn_month IS NOT NULL AND f.month > c.churn_month AS after_churn,
       c.signup_date IS NOT NULL AND f.month < c.signup_date AS before_signup
FROM {table} f LEFT JOIN companies c ON f.company_id = c.company_id"""


_WEIGHTED = " + ".join(f"{w} / 100.0e0 * {d}_health" for w, d in zip("psbt", ("product", "support", "billing", "trend")))

HEALTH_WEIGHT_SEARCH = f"""
WITH h AS ({_dimensions(CHURN_TRAINING_HISTORY, "churns_soon")}),
steps AS (SELECT unnest(range(5, 90, 5)) AS v),
w AS (SELECT a.v AS p, b.v AS s, c.v AS b, 100 - a.v - b.v - c.v AS t
      FROM steps a, steps b, steps c WHERE a.v + b.v + c.v <= 95),
n AS (SELECT p, s, b, t, {_r(_WEIGHTED, 1)} AS score,
             count(*) FILTER (churns_soon = 1) AS gone, count(*) FILTER (churns_soon = 0) AS stayed
      FROM h, w GROUP BY ALL),
u AS (SELECT *, gone * (sum(stayed) OVER (PARTITION BY p, s, b ORDER BY score DESC) - stayed / 2.0e0) AS wins FROM n)
SELECT w.p::INTEGER AS product_pct, w.s::INTEGER AS support_pct, w.b::INTEGER AS billing_pct, w.t::INTEGER AS trend_pct,
       (sum(wins) / nullif(sum(gone) * sum(stayed), 0))::DOUBLE AS roc_auc
FROM w LEFT JOIN u USING (p, s, b, t) GROUP BY ALL
"""

_ALL_DATES = CHURN_TRAINING_HISTORY.replace("2024-11-01", "2025-01-01")
_DRIFTING = ("seat_utilization", "avg_resolution_hours", "avg_payment_delay")

FEATURE_DRIFT = f"""
WITH h AS ({_ALL_DATES}),
r AS ({" UNION ALL ".join(f"SELECT as_of, '{f}' AS feature, {_r(f, 2)} AS x FROM h" for f in _DRIFTING)}),
s AS (SELECT t.test_month, feature, x, (as_of = t.test_month)::INTEGER AS scored
      FROM (SELECT DISTINCT as_of AS test_month FROM r) t
      JOIN r ON as_of = t.test_month OR as_of <= t.test_month - INTERVAL 3 MONTH),
n AS (SELECT test_month, feature, count(*) FILTER (scored = 0) AS n_train, count(*) FILTER (scored = 1) AS n_scored,
             avg(x) FILTER (scored = 0) AS train_mean, avg(x) FILTER (scored = 1) AS scored_mean
      FROM s GROUP BY ALL),
c AS (SELECT test_month, feature, sum(1 - scored) OVER below AS train, sum(scored) OVER below AS scored
      FROM s WINDOW below AS (PARTITION BY test_month, feature ORDER BY x))
SELECT test_month, feature, n_train, n_scored, train_mean, scored_mean,
       max(abs(train::DOUBLE / n_train - scored::DOUBLE / n_scored)) AS distance
FROM n JOIN c USING (test_month, feature) WHERE n_train > 0 AND n_scored > 0 GROUP BY ALL
"""

EARLY_WARNING_SIGNALS = f"""
WITH u AS ({CURRENT_USAGE_MONTHLY}),
v AS (
  SELECT company_id, month, 'seat_utilization' AS measure,
         CASE WHEN seats_licensed > 0 THEN active_users::DOUBLE / seats_licensed END AS value
  FROM u JOIN companies USING (company_id)
  UNION ALL SELECT company_id, month, 'features_used', features_used FROM u
  UNION ALL SELECT company_id, month, 'avg_resolution_hours', avg_resolution_hours FROM ({CURRENT_SUPPORT_MONTHLY})
  UNION ALL SELECT company_id, month, 'payment_delay_days', payment_delay_days FROM ({CURRENT_BILLING_MONTHLY})),
k AS (SELECT unnest(range(1, 7))::INTEGER AS months_before),
l AS (
  SELECT v.measure, months_before, l.company_id, v.value, avg(o.value) AS peers
  FROM companies l CROSS JOIN k
  JOIN v ON v.company_id = l.company_id AND v.month = l.churn_month - to_months(months_before) AND v.value IS NOT NULL
  JOIN companies p ON p.signup_date = l.signup_date AND p.company_size = l.company_size
                  AND (p.churn_month IS NULL OR p.churn_month > l.churn_month)
  JOIN v o ON o.company_id = p.company_id AND o.month = v.month AND o.measure = v.measure AND o.value IS NOT NULL
  GROUP BY ALL)
SELECT measure, months_before, count(company_id) AS n_leavers, avg(value) AS leaver_mean, avg(peers) AS peer_mean
FROM (SELECT DISTINCT measure FROM v) CROSS JOIN k LEFT JOIN l USING (measure, months_before) GROUP BY ALL
"""

FACT_VALIDATION = f"""
WITH v AS ({_violations("usage_monthly", USAGE_MEASURES)}
  UNION ALL {_violations("support_monthly", SUPPORT_MEASURES)}
  UNION ALL {_violations("billing_monthly", BILLING_MEASURES)}),
r AS (SELECT table_name, company_id, month, loaded_at, 'unknown_company' AS rule FROM v WHERE unknown_company
      UNION ALL SELECT table_name, company_id, month, loaded_at, 'null_measure' FROM v WHERE null_measure
      UNION ALL SELECT table_name, company_id, month, loaded_at, 'after_churn' FROM v WHERE after_churn
      UNION ALL SELECT table_name, company_id, month, loaded_at, 'before_signup' FROM v WHERE before_signup)
SELECT table_name, company_id, month, loaded_at, rule, count(*)::BIGINT AS n_rows
FROM r GROUP BY table_name, company_id, month, loaded_at, rule
"""

HEALTH_VALIDATION_REPORT = f"""
WITH h AS {_H}, d AS ({HEALTH_DISTRIBUTION})
SELECT 'rows' AS section, 'features_health' AS name, (SELECT count(*) FROM h)::DOUBLE AS value
UNION ALL SELECT 'health_distribution', 'count', count::DOUBLE FROM d
UNION ALL SELECT 'health_distribution', 'mean', mean FROM d
UNION ALL SELECT 'health_distribution', 'std', std FROM d
UNION ALL SELECT 'health_distribution', 'min', min FROM d
UNION ALL SELECT 'health_distribution', '25%', q25 FROM d
UNION ALL SELECT 'health_distribution', '50%', q50 FROM d
UNION ALL SELECT 'health_distribution', '75%', q75 FROM d
UNION ALL SELECT 'health_distribution', 'max', max FROM d
UNION ALL SELECT 'segment_counts', health_segment, count(*)::DOUBLE FROM h GROUP BY health_segment
UNION ALL SELECT 'health_by_churn', is_churned::VARCHAR, avg_health_score FROM ({HEALTH_BY_CHURN})
UNION ALL SELECT 'churn_rate_by_segment', health_segment, churn_rate FROM ({CHURN_BY_SEGMENT})
UNION ALL SELECT 'n_by_segment', health_segment, n_companies::DOUBLE FROM ({CHURN_BY_SEGMENT})
UNION ALL SELECT 'correlation', 'health_vs_churn', {_r("correlation", 3)} FROM ({HEALTH_CHURN_CORRELATION})
UNION ALL SELECT 'revenue', 'at_risk_mrr', at_risk_mrr::DOUBLE FROM ({REVENUE_AT_RISK})
"""


QUERIES: dict[str, str] = {
    "read_accounts": READ_ACCOUNTS,
    "read_usage_monthly": READ_USAGE_MONTHLY,
    "read_support_monthly": READ_SUPPORT_MONTHLY,
    "read_billing_monthly": READ_BILLING_MONTHLY,
    "current_usage_monthly": CURRENT_USAGE_MONTHLY,
    "current_support_monthly": CURRENT_SUPPORT_MONTHLY,
    "current_billing_monthly": CURRENT_BILLING_MONTHLY,
    "recent_usage_rows": RECENT_USAGE_ROWS,
    "recent_support_rows": RECENT_SUPPORT_ROWS,
    "recent_billing_rows": RECENT_BILLING_ROWS,
    "usage_features": USAGE_FEATURES,
    "usage_trend": USAGE_TREND,
    "support_features": SUPPORT_FEATURES,
    "billing_features": BILLING_FEATURES,
    "account_feature_join": ACCOUNT_FEATURE_JOIN,
    "health_dimensions": HEALTH_DIMENSIONS,
    "health_scores": HEALTH_SCORES,
    "build_health_features": BUILD_HEALTH_FEATURES,
    "read_features": BUILD_HEALTH_FEATURES,
    "churn_by_segment": CHURN_BY_SEGMENT,
    "segment_counts": SEGMENT_COUNTS,
    "health_by_churn": HEALTH_BY_CHURN,
    "health_churn_correlation": HEALTH_CHURN_CORRELATION,
    "health_distribution": HEALTH_DISTRIBUTION,
    "revenue_at_risk": REVENUE_AT_RISK,
    "at_risk_accounts": AT_RISK_ACCOUNTS,
    "model_inputs": MODEL_INPUTS,
    "model_feature_zscores": MODEL_FEATURE_ZSCORES,
    "holdout_split": HOLDOUT_SPLIT,
    "class_weights": CLASS_WEIGHTS,
    "sample_account": SAMPLE_ACCOUNT,
    "portfolio_summary": PORTFOLIO_SUMMARY,
    "churn_by_tier": CHURN_BY_TIER,
    "churn_by_size": CHURN_BY_SIZE,
    "table_row_counts": TABLE_ROW_COUNTS,
    "load_base_tables": LOAD_BASE_TABLES,
    "base_data_summary": BASE_DATA_SUMMARY,
    "health_drivers": HEALTH_DRIVERS,
    "feature_collinearity": FEATURE_COLLINEARITY,
    "account_month_spine": ACCOUNT_MONTH_SPINE,
    "list_price_mrr": LIST_PRICE_MRR,
    "label_churn": LABEL_CHURN,
    "truncate_usage_at_churn": TRUNCATE_USAGE_AT_CHURN,
    "churn_events_monthly": CHURN_EVENTS_MONTHLY,
    "prepare_lifecycle_tables": PREPARE_LIFECYCLE_TABLES,
    "fact_validation": FACT_VALIDATION,
    "monthly_health_snapshots": MONTHLY_HEALTH_SNAPSHOTS,
    "health_segment_transitions": HEALTH_SEGMENT_TRANSITIONS,
    "health_score_drift": HEALTH_SCORE_DRIFT,
    "health_validation_report": HEALTH_VALIDATION_REPORT,
    "churn_training_history": CHURN_TRAINING_HISTORY,
    "at_risk_episodes": AT_RISK_EPISODES,
    "monthly_revenue_movement": MONTHLY_REVENUE_MOVEMENT,
    "retention_cohorts": RETENTION_COHORTS,
    "unbilled_usage": UNBILLED_USAGE,
    "health_weight_search": HEALTH_WEIGHT_SEARCH,
    "feature_drift": FEATURE_DRIFT,
    "early_warning_signals": EARLY_WARNING_SIGNALS,
}
