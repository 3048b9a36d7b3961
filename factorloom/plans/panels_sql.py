"""DuckDB reference queries for the panel jobs."""

from factorloom.plans.panels import FEATURES
from factorloom.plans.series_sql import finite_or_null
from factorloom.sources.inputs import PANEL_VALUE_COLUMNS


def render_per_column(
    template: str, columns=PANEL_VALUE_COLUMNS, separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


OBSERVATIONS = f"""
SELECT security_id, last_day(obs_date) AS month_end, security_id[:6] AS asset_id, row_id,
    {render_per_column(finite_or_null("@") + " AS @")}
FROM factor_panel WHERE security_id != '' AND obs_date IS NOT NULL"""

CLEAN_PANEL = f"""
SELECT * FROM ({OBSERVATIONS})
QUALIFY row_id = max(row_id) OVER (PARTITION BY security_id, month_end)"""

VERSIONED_PANEL = f"""
SELECT security_id, month_end, row_id, count(*) OVER versions AS n_versions, {render_per_column("@")}
FROM ({OBSERVATIONS})
WINDOW versions AS (PARTITION BY security_id, month_end)
QUALIFY row_id = max(row_id) OVER versions"""

KEY_VIOLATIONS = f"""
SELECT feed.row_id,
    CASE WHEN coalesce(feed.security_id, '') = '' THEN 'no_id'
        WHEN obs_date IS NULL THEN 'no_date'
        WHEN {render_per_column(finite_or_null("feed.@") + " IS NOT DISTINCT FROM winner.@", separator=" AND ")}
            THEN 'repeat'
        ELSE 'conflict' END AS problem,
    winner.row_id AS winner_row_id
FROM factor_panel feed
LEFT JOIN ({CLEAN_PANEL}) winner
    ON feed.security_id = winner.security_id AND last_day(obs_date) = month_end
WHERE feed.row_id IS DISTINCT FROM winner.row_id"""

COLUMN_PROFILE = render_per_column(
    """SELECT '@' AS column_name, count(*) FILTER (isfinite(@)) AS n_known,
        count(*) - n_known AS n_missing, n_known = 0 AS dropped FROM factor_panel""",
    separator=" UNION ALL ",
)

MONTHLY_ASSET_RETURNS = f"""
SELECT asset_id, last_day(ret_date) AS month_end, {finite_or_null("ret")} AS ret, loaded_on
FROM asset_returns"""

RETURN_COVERAGE = f"""
WITH assets AS (
    SELECT month_end, asset_id, count(loaded_on) AS n_rows, count(ret) AS n_returns
    FROM (SELECT DISTINCT month_end, asset_id FROM ({CLEAN_PANEL}))
    LEFT JOIN ({MONTHLY_ASSET_RETURNS}) USING (asset_id, month_end) GROUP BY ALL)
SELECT month_end, count(*) AS n_assets, count(*) FILTER (n_returns > 0) AS n_priced,
    count(*) FILTER (n_rows > 0 AND n_returns = 0) AS n_null,
    count(*) FILTER (n_rows = 0) AS n_absent, count(*) FILTER (n_rows > 1) AS n_repeated
FROM assets GROUP BY ALL"""

UNIVERSE_SIZE = f"""
SELECT month_end, (row_number() OVER (ORDER BY month_end))::INTEGER AS month_no,
    count(DISTINCT security_id) AS n_securities, count(DISTINCT asset_id) AS n_assets,
    month_end = max(month_end) OVER () AS is_last
FROM ({OBSERVATIONS}) GROUP BY month_end"""

FORWARD_LABELS = render_per_column(
    f"""SELECT '@' AS target, security_id, month_end, lead(@) OVER history AS label,
        lead(month_end) OVER history AS label_month,
        date_diff('month', month_end, label_month)::INTEGER AS gap_months
    FROM ({CLEAN_PANEL}) WINDOW history AS (PARTITION BY security_id ORDER BY month_end)
    QUALIFY label IS NOT NULL""",
    ["ret_score", "ctef"],
    " UNION ALL ",
)

RETURN_LABELS = f"""
SELECT security_id, month_end, label, label_month FROM ({FORWARD_LABELS}) WHERE target = 'ret_score'"""

LABEL_HISTOGRAM = f"""
WITH bins AS (
    SELECT unnest(['ret_score', 'ctef']) AS target, range::INTEGER AS bin_low FROM range(0, 100, 10))
SELECT bins.target, bin_low, bin_low + 10 AS bin_high, count(label) AS n
FROM bins LEFT JOIN ({FORWARD_LABELS}) labelled
    ON bins.target = labelled.target AND label > bin_low AND label <= bin_low + 10
GROUP BY ALL"""

BACKFILLED_FACTORS = f"""
WITH filled AS (
    SELECT *, {render_per_column("first_value(@ IGNORE NULLS) OVER ahead AS next_@", FEATURES)}
    FROM ({CLEAN_PANEL})
    WINDOW ahead AS (
        PARTITION BY security_id ORDER BY month_end
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT security_id, month_end,
    {render_per_column("(@ IS DISTINCT FROM next_@)::INTEGER", FEATURES, " + ")} AS n_filled,
    {render_per_column("next_@ AS @", FEATURES)}
FROM filled"""

DELIVERY_REPORT = """
WITH feed AS (
    SELECT *, least(3, greatest(0, year(loaded_on) - 2017)) AS delivery,
        coalesce(security_id, '') = '' OR obs_date IS NULL AS rejected
    FROM factor_panel),
delivered AS (
    SELECT delivery, security_id, last_day(obs_date) AS month_end, max(row_id) AS row_id
    FROM feed WHERE NOT rejected GROUP BY ALL),
compared AS (
    SELECT *, max(row_id) OVER (
        PARTITION BY security_id, month_end ORDER BY delivery
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_id
    FROM delivered)
SELECT number::INTEGER AS delivery,
    (SELECT count(*) FROM feed WHERE delivery = number) AS n_rows,
    (SELECT count(*) FROM feed WHERE delivery = number AND rejected) AS n_rejected,
    (SELECT count(*) FROM compared WHERE delivery = number AND stored_id IS NULL) AS n_inserted,
    (SELECT count(*) FROM compared WHERE delivery = number AND stored_id < row_id) AS n_updated,
    (SELECT count(*) FROM compared WHERE delivery = number AND stored_id >= row_id) AS n_stale,
    (SELECT count(*) FROM compared WHERE delivery <= number AND stored_id IS NULL) AS n_stored
FROM range(4) numbers(number)"""
