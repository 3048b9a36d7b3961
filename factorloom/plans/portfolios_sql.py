"""DuckDB reference queries for the portfolio jobs that do not use random sampling."""

from factorloom.plans.panels_sql import MONTHLY_ASSET_RETURNS
from factorloom.plans.series_sql import (
    CLEAN_SERIES_RETURNS,
    growth,
    information_coefficient_sql,
    percentile,
)

EQUAL_WEIGHTS = """
WITH held AS (
    SELECT DISTINCT portfolio_id, last_day(pick_date) AS month_end, unnest(asset_ids) AS asset_id
    FROM pick_lists WHERE pick_date IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY portfolio_id, month_end) AS n_held, 1 / n_held AS weight
FROM held WHERE asset_id != ''"""

WEIGHT_CELLS = f"""
SELECT portfolio_id, strftime(month_end, '%Y-%m') AS month_label, asset_id,
    (1 + dense_rank() OVER (PARTITION BY portfolio_id ORDER BY asset_id))::INTEGER AS col_no, weight
FROM ({EQUAL_WEIGHTS})"""

HOLDINGS_WITH_RETURNS = f"""
SELECT * FROM ({EQUAL_WEIGHTS}) JOIN ({MONTHLY_ASSET_RETURNS}) USING (asset_id, month_end)"""

HOLDING_RETURNS = f"SELECT portfolio_id, month_end, asset_id, weight, ret FROM ({HOLDINGS_WITH_RETURNS})"

PORTFOLIO_RETURNS = f"""
SELECT *, {growth("ret", "portfolio_id")} AS growth
FROM (
    SELECT portfolio_id, month_end, n_held, count(ret) AS n_returns, avg(ret) AS ret
    FROM ({HOLDINGS_WITH_RETURNS}) GROUP BY ALL)"""

MEAN_RETURNS = (
    f"SELECT portfolio_id, month_end, n_returns, ret FROM ({PORTFOLIO_RETURNS})"
)

RANKED_MONTHS = f"""
SELECT *, {percentile("round(ret, 10)", "portfolio_id")} AS percentile FROM ({PORTFOLIO_RETURNS})"""

PORTFOLIO_SUMMARY = f"""
SELECT portfolio_id, n AS n_months, arg_max(growth, month_end) AS final_growth, ic, t_stat, p_value
FROM ({PORTFOLIO_RETURNS})
JOIN ({information_coefficient_sql(RANKED_MONTHS, "portfolio_id")}) USING (portfolio_id)
GROUP BY ALL"""

PERIOD_TOTAL_SUMMARY = f"""
SELECT portfolio_id, count(*) AS n_months, avg(total) AS mean_total, stddev_samp(total) AS std_total,
    min(total) AS min_total, quantile_cont(total, 0.25) AS q25, quantile_cont(total, 0.5) AS q50,
    quantile_cont(total, 0.75) AS q75, max(total) AS max_total
FROM (SELECT portfolio_id, month_end, coalesce(sum(ret), 0) AS total FROM ({HOLDINGS_WITH_RETURNS}) GROUP BY ALL)
GROUP BY ALL"""

BENCHMARK_COMPARISON = f"""
WITH bench AS (
    SELECT series_id, last_day(ret_date) AS month_end, product(1 + ret) - 1 AS bench_ret
    FROM ({CLEAN_SERIES_RETURNS}) WHERE ret >= -1 GROUP BY ALL)
SELECT portfolio_id, month_end, series_id, ret, bench_ret, ret - bench_ret AS active_ret,
    {growth("ret", "portfolio_id")} AS growth, {growth("bench_ret", "portfolio_id")} AS bench_growth
FROM ({MEAN_RETURNS}) JOIN portfolios USING (portfolio_id) JOIN bench USING (series_id, month_end)
WHERE ret >= -1"""

REBALANCE_MOVES = f"""
WITH months AS (
    SELECT portfolio_id, month_end, list(asset_id) AS later FROM ({EQUAL_WEIGHTS}) GROUP BY ALL),
pairs AS (
    SELECT *, lag(month_end) OVER history AS prev_month, lag(later) OVER history AS earlier
    FROM months WINDOW history AS (PARTITION BY portfolio_id ORDER BY month_end)
    QUALIFY prev_month IS NOT NULL)
SELECT portfolio_id, month_end, asset_id, prev_month,
    CASE WHEN asset_id NOT IN earlier THEN 'enter' WHEN asset_id NOT IN later THEN 'leave'
        ELSE 'stay' END AS move
FROM (SELECT *, unnest(list_distinct(earlier || later)) AS asset_id FROM pairs)"""

HOLDING_CHANGES = f"SELECT * FROM ({REBALANCE_MOVES}) WHERE move != 'stay'"

TURNOVER_COUNTS = f"""
SELECT portfolio_id, month_end, prev_month, count(*) FILTER (move = 'enter') AS n_entrants,
    count(*) FILTER (move = 'leave') AS n_leavers, count(*) FILTER (move = 'stay') AS n_stayers,
    least(4, n_entrants, n_leavers)::INTEGER AS n_swaps
FROM ({REBALANCE_MOVES}) GROUP BY portfolio_id, month_end, prev_month"""
