"""DuckDB reference queries for the model jobs that do not require a solver."""

from factorloom.plans.panels import FEATURES
from factorloom.plans.panels_sql import CLEAN_PANEL, OBSERVATIONS, render_per_column
from factorloom.plans.series_sql import finite_or_null

NORMALIZED_FEATURES = f"""
WITH labelled AS (
    SELECT *, lead(ret_score) OVER (PARTITION BY security_id ORDER BY month_end) AS label
    FROM ({CLEAN_PANEL}) QUALIFY label IS NOT NULL),
complete AS (
    SELECT *, sqrt({render_per_column("coalesce(@ * @, 0)", FEATURES, " + ")}) AS norm FROM labelled
    QUALIFY {render_per_column("(@ IS NOT NULL OR count(@) OVER () = 0)", FEATURES, " AND ")})
SELECT security_id, month_end, asset_id, label, norm,
    {render_per_column("@ / if(norm = 0, 1, norm) AS @", FEATURES)}
FROM complete"""

WITH_FOLDS = f"""
WITH normalized AS MATERIALIZED ({NORMALIZED_FEATURES}),
cells AS (
    SELECT month_end, label, unnest({list(FEATURES)}) AS feature, unnest([{render_per_column("@", FEATURES)}]) AS x
    FROM normalized),
months AS (SELECT month_end, count(*) AS n FROM normalized GROUP BY ALL),
starts AS (
    SELECT month_end AS train_start,
        least(last_day(month_end + INTERVAL 12 MONTH), max(month_end) OVER ()) AS test_month
    FROM months),
folds AS (
    SELECT train_start, test_month,
        (SELECT sum(n)::BIGINT FROM months WHERE month_end >= train_start AND month_end < test_month)
            AS n_train,
        tested.n AS n_test, train_start = max(train_start) OVER (PARTITION BY test_month) AS is_final
    FROM starts JOIN months tested ON tested.month_end = test_month
    WHERE train_start > DATE '2003-10-01' AND train_start < least(DATE '2019-01-01', test_month))"""

FOLD_CALENDAR = f"{WITH_FOLDS} SELECT * FROM folds"

HOLDOUT_SPLIT = f"""
WITH candidates AS (
    SELECT *, unnest([DATE '2002-12-31', DATE '2004-09-30']) AS train_start
    FROM ({NORMALIZED_FEATURES})),
splits AS (
    SELECT *, least(last_day(train_start + INTERVAL 2 MONTH), max(month_end) OVER ()) AS test_month
    FROM candidates)
SELECT train_start, security_id, month_end, if(month_end = test_month, 'test', 'train') AS role, label
FROM splits WHERE month_end = test_month OR month_end BETWEEN train_start AND test_month"""


def _feature_ranks(from_clause: str) -> str:
    return f"""{WITH_FOLDS},
    scores AS (
        SELECT train_start, feature,
            CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(label) < max(label)
                THEN corr(x, label) END AS r,
            (count(*) - 2) * r * r / (1 - r * r) AS f_score
        FROM {from_clause} WHERE x IS NOT NULL GROUP BY train_start, feature)
    SELECT *, (row_number() OVER best_first)::INTEGER AS feature_rank FROM scores
    WINDOW best_first AS (PARTITION BY train_start ORDER BY f_score DESC NULLS LAST, feature DESC)"""


FEATURE_SCORES = f"""
SELECT feature, r, f_score, feature_rank, feature_rank <= 10 AS selected
FROM ({_feature_ranks("(SELECT *, NULL AS train_start FROM cells)")})"""

FOLD_FEATURES = f"""
SELECT train_start, feature, f_score, feature_rank
FROM ({_feature_ranks("cells JOIN folds ON month_end >= train_start AND month_end < test_month")})
WHERE feature_rank <= 10"""


def _stored_model_scores(source_query: str) -> str:
    value_expr = (
        "CASE feature " + render_per_column("WHEN '@' THEN @", separator=" ") + " END"
    )
    return f"""
    SELECT row_id, model_name, security_id, month_end,
        CASE WHEN count(term) = count(*) THEN sum(term) END AS prediction,
        (count(*) - count(term))::INTEGER AS n_missing
    FROM (
        SELECT *, {finite_or_null("coef")} * {value_expr} AS term
        FROM ({source_query}) JOIN linear_models ON model_month = month_end)
    GROUP BY ALL"""


PANEL_SCORES = f"SELECT * EXCLUDE (row_id) FROM ({_stored_model_scores(CLEAN_PANEL)})"

OBSERVATION_SCORES = (
    f"SELECT * EXCLUDE (n_missing) FROM ({_stored_model_scores(OBSERVATIONS)})"
)
