"""DuckDB reference queries for the forecast jobs with exact, deterministic results."""

from factorloom.plans.panels_sql import MONTHLY_ASSET_RETURNS
from factorloom.plans.portfolios_sql import EQUAL_WEIGHTS
from factorloom.plans.series_sql import finite_or_null, growth, percentile

CLEAN_SCORES = f"""
SELECT strategy_id, last_day(score_date) AS month_end, security_id, security_id[:6] AS asset_id,
    {finite_or_null("score")} AS score, {finite_or_null("outcome")} AS outcome, score_date
FROM model_scores WHERE score_date IS NOT NULL AND security_id != ''"""

SCORE_PERCENTILES = f"""
SELECT * EXCLUDE (score_date), {percentile("score", "strategy_id, month_end")} AS percentile
FROM ({CLEAN_SCORES}) WHERE score IS NOT NULL"""

TOP_HOLDINGS = f"""
SELECT strategy_id, month_end, asset_id, max(score) AS best_score,
    1 / count(*) OVER (PARTITION BY strategy_id, month_end) AS weight
FROM ({SCORE_PERCENTILES}) WHERE percentile > 70 GROUP BY strategy_id, month_end, asset_id"""

ERROR_METRICS = f"""
avg(abs(outcome - score)) AS mae, avg((outcome - score) ^ 2) AS mse,
CASE WHEN min(outcome) < max(outcome) THEN 1 - avg((outcome - score) ^ 2) / var_pop(outcome) END AS r2
FROM ({CLEAN_SCORES}) WHERE score IS NOT NULL AND outcome IS NOT NULL GROUP BY ALL"""

MONTHLY_ERRORS = f"SELECT strategy_id, month_end, count(*) AS n, {ERROR_METRICS}"

OVERALL_ERRORS = (
    f"SELECT strategy_id, count(*) AS n, max(score_date) AS last_date, {ERROR_METRICS}"
)

OUTCOME_GROWTH = f"""
WITH months AS (
    SELECT strategy_id, month_end, avg(outcome) AS mean_outcome
    FROM ({SCORE_PERCENTILES}) WHERE percentile > 70 AND outcome IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT *, mean_outcome / nullif(lag(mean_outcome) OVER history, 0) - 1 AS pct_change
    FROM months WINDOW history AS (PARTITION BY strategy_id ORDER BY month_end))
SELECT *, {growth("pct_change", "strategy_id")} AS growth FROM changes"""

HELD_SCORES = f"""
SELECT strategy_id, month_end, security_id, asset_id, score
FROM ({CLEAN_SCORES}) SEMI JOIN ({EQUAL_WEIGHTS}) USING (asset_id, month_end)"""

FORWARD_RETURNS = f"""
SELECT asset_id, last_day(month_end - INTERVAL 1 MONTH) AS month_end, ret
FROM ({MONTHLY_ASSET_RETURNS})"""

SCORE_BACKTEST = f"""
WITH lagged AS (
    SELECT 0 AS return_lag, asset_id, month_end, ret FROM ({MONTHLY_ASSET_RETURNS})
    UNION ALL SELECT 1, asset_id, month_end, ret FROM ({FORWARD_RETURNS})),
held AS (SELECT *, count(*) OVER (PARTITION BY strategy_id, month_end) AS n_held FROM ({TOP_HOLDINGS})),
months AS (
    SELECT strategy_id, return_lag, month_end, n_held, avg(ret) AS ret
    FROM held JOIN lagged USING (asset_id, month_end) GROUP BY ALL)
SELECT *, {growth("ret", "strategy_id, return_lag")} AS growth FROM months"""

GROWTH_CURVES = f"""
SELECT strategy_id, month_end, outcomes.growth AS outcome_growth, realised.growth AS realised_growth
FROM ({OUTCOME_GROWTH}) outcomes JOIN ({SCORE_BACKTEST}) realised USING (strategy_id, month_end)
WHERE return_lag = 0"""

CUTOFF_SWEEP = f"""
WITH held AS (
    SELECT DISTINCT strategy_id, cutoff::INTEGER AS cutoff, month_end, asset_id
    FROM ({SCORE_PERCENTILES}) JOIN range(50, 100, 10) cutoffs(cutoff) ON percentile > cutoff),
months AS (
    SELECT strategy_id, cutoff, month_end, count(DISTINCT asset_id) AS n_held, avg(ret) AS ret
    FROM held LEFT JOIN ({MONTHLY_ASSET_RETURNS}) USING (asset_id, month_end) GROUP BY ALL)
SELECT strategy_id, cutoff, count(*) AS n_months, avg(n_held) AS mean_held, avg(ret) AS mean_ret,
    product(1 + ret) AS final_growth
FROM months WHERE ret >= -1 GROUP BY ALL"""

DECILE_RETURNS = f"""
WITH members AS (
    SELECT DISTINCT strategy_id, ceil(percentile / 10)::INTEGER AS decile, month_end, asset_id
    FROM ({SCORE_PERCENTILES}) WHERE percentile IS NOT NULL),
months AS (
    SELECT strategy_id, decile, month_end, avg(ret) AS ret
    FROM members JOIN ({FORWARD_RETURNS}) USING (asset_id, month_end) GROUP BY ALL)
SELECT strategy_id, decile, count(*) AS n_months, avg(ret) AS mean_ret
FROM months WHERE ret IS NOT NULL GROUP BY ALL"""

FORECAST_IC = f"""
SELECT strategy_id, month_end, count(*) AS n,
    CASE WHEN count(*) >= 3 AND min(percentile) < max(percentile) AND min(ret) < max(ret)
        THEN corr(percentile, ret) END AS forecast_ic
FROM ({SCORE_PERCENTILES})
JOIN (SELECT asset_id, month_end, if(min(ret) = max(ret), min(ret), avg(ret)) AS ret
    FROM ({FORWARD_RETURNS}) GROUP BY ALL) USING (asset_id, month_end)
WHERE percentile IS NOT NULL AND ret IS NOT NULL GROUP BY ALL"""
