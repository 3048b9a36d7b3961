"""DuckDB reference queries for the series jobs, and SQL fragments shared with the other queries."""


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def percentile(value_expr: str, partition_by: str) -> str:
    n_lower = f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {value_expr} NULLS LAST) - 1)"
    n = f"count({value_expr}) OVER (PARTITION BY {partition_by})"
    bucket = f"greatest(1, (100 * {n_lower} + {n} - 2) // ({n} - 1))"
    return (
        f"(CASE WHEN {value_expr} IS NOT NULL AND {n} > 1 THEN {bucket} END)::INTEGER"
    )


def growth(return_col: str, partition_by: str, order_by: str = "month_end") -> str:
    window_spec = (
        f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return f"CASE WHEN {return_col} >= -1 THEN product(1 + {return_col}) FILTER ({return_col} >= -1) OVER ({window_spec}) END"


def information_coefficient_sql(ranked_query: str, group_by: str) -> str:
    """Build the IC query. The p-value uses the finite series for Student's t with integer degrees of freedom."""
    return f"""
    WITH points AS (SELECT {group_by}, percentile::DOUBLE AS x, 100 * ret AS y FROM ({ranked_query})),
    slopes AS (SELECT {group_by}, count(y) AS n, sum(x * y) / sum(x * x) AS ic FROM points GROUP BY ALL),
    errors AS (
        SELECT {group_by}, n, ic, sum((y - ic * x) ^ 2) AS sse, sum(x * x) AS xx, sum(y * y) AS yy
        FROM points JOIN slopes USING ({group_by}) GROUP BY ALL),
    tests AS (
        SELECT *, CASE WHEN sse > 1e-12 * yy THEN ic / sqrt(sse / ((n - 1) * xx)) END AS t_stat,
            atan(abs(t_stat) / sqrt(greatest(n - 1, 1))) AS angle
        FROM errors),
    tails AS (
        SELECT *, 1 - (n + 1) % 2 * 2 * angle / pi() - sin(angle) * coalesce(list_sum([
            exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * cos(angle) ^ k / sqrt(pi())
            FOR k IN range(n - 3, -1, -2)]), 0) AS p
        FROM tests)
    SELECT {group_by}, n, ic, t_stat, CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p_value FROM tails"""


CLEAN_SERIES_RETURNS = f"""
SELECT row_id, series_id, ret_date, {finite_or_null("ret")} AS ret
FROM series_returns WHERE ret_date IS NOT NULL"""

SERIES_GROWTH = f"""
SELECT *, {growth("ret", "series_id", "ret_date, row_id")} AS growth FROM ({CLEAN_SERIES_RETURNS})"""

DRAWDOWNS = f"""
SELECT *, CASE WHEN ret IS NOT NULL THEN max(ret) OVER so_far END AS peak_ret,
    peak_ret - ret AS drawdown,
    1 - growth / greatest(1, max(growth) OVER so_far) AS wealth_drawdown
FROM ({SERIES_GROWTH})
WINDOW so_far AS (PARTITION BY series_id ORDER BY ret_date, row_id)"""

SERIES_DRAWDOWNS = (
    f"SELECT row_id, series_id, ret_date, peak_ret, drawdown FROM ({DRAWDOWNS})"
)

MAX_DRAWDOWNS = f"""
SELECT series_id, count(ret) AS n, max(drawdown) AS max_drawdown,
    max(wealth_drawdown) AS max_wealth_drawdown
FROM ({DRAWDOWNS}) GROUP BY ALL"""

LATEST_DRAWDOWNS = f"""
SELECT series_id, count(*) AS n, max(ret_date) AS last_date,
    last(drawdown ORDER BY ret_date, row_id) AS last_drawdown,
    max(ret) AS peak_ret, max(drawdown) AS max_drawdown
FROM ({DRAWDOWNS}) WHERE ret IS NOT NULL GROUP BY ALL"""

SERIES_PERCENTILES = f"""
SELECT row_id, series_id, ret, {percentile("ret", "series_id")} AS percentile
FROM ({CLEAN_SERIES_RETURNS})"""

SERIES_IC = information_coefficient_sql(SERIES_PERCENTILES, "series_id")

BENCHMARK_SERIES = f"""
SELECT file_id, line_no, benchmark, ret_date, {finite_or_null("ret")} AS ret
FROM (
    SELECT file_id, line_no, try_strptime(date_text, '%Y%m%d')::DATE AS ret_date,
        unnest(['emerging', 'overseas', 'large_cap']) AS benchmark,
        unnest([emerging, overseas, large_cap]) AS ret
    FROM bench_rows WHERE regexp_full_match(date_text, '[0-9]{{8}}') AND date_text >= '0001')
WHERE ret_date IS NOT NULL"""

RANKED_BENCHMARKS = f"""
SELECT *, {percentile("ret", "file_id, benchmark")} AS percentile,
    max(ret) OVER (PARTITION BY file_id, benchmark ORDER BY ret_date, line_no) - ret AS drawdown
FROM ({BENCHMARK_SERIES})"""

BENCHMARK_REPORT = f"""
SELECT file_id, benchmark, n, max(drawdown) AS max_drawdown, ic, t_stat, p_value
FROM ({RANKED_BENCHMARKS})
JOIN ({information_coefficient_sql(RANKED_BENCHMARKS, "file_id, benchmark")}) USING (file_id, benchmark)
GROUP BY ALL"""
