"""Row normalization and feature selection by univariate F statistic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    get,
    isnotnull,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from factorloom.functions.values import (
    all_not_null,
    name_array,
    number_array,
    sum_terms,
)
from factorloom.operators.folds import FOLD_KEY, get_training_rows

# Number of features selected per model.
N_FEATURES = 10
# Squared correlations at or above this threshold are treated as 1 to allow for floating-point error.
PERFECT_FIT_THRESHOLD = 1 - 1e-14
# Correlations are rounded to this many decimals for ranking, so that summation order cannot break a tie.
TIE_DECIMALS = 12


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.where(all_not_null(features))


def normalize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """L2-normalize each row's non-null features and add the original ``norm``. All-zero rows stay zero."""
    sum_of_squares = sum_terms(
        f"coalesce(`{name}` * `{name}`, 0d)" for name in features
    )
    df_with_norm = df.withColumn("norm", sqrt(sum_of_squares))
    return df_with_norm.withColumns(
        {name: expr(f"`{name}` / if(norm = 0, 1, norm)") for name in features}
    )


def _moments(df: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute the count, means, second central moments and ranges of each feature (x) and the label (y)."""
    labelled_df = df.where(isnotnull("label"))
    long_df = labelled_df.select(
        *by, "label", posexplode(number_array(features)).alias("position", "value")
    )
    moments = long_df.groupBy(*by, "position").agg(
        count("*").alias("n"),
        avg("value").alias("x"),
        avg("label").alias("y"),
        var_pop("value").alias("xx"),
        var_pop("label").alias("yy"),
        covar_pop("value", "label").alias("xy"),
        F.min("value").alias("x_min"),
        F.max("value").alias("x_max"),
        F.min("label").alias("y_min"),
        F.max("label").alias("y_max"),
    )
    return moments.withColumn("feature", get(name_array(features), "position"))


def _merge_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge monthly ``_moments`` results into pooled moments per group and feature."""
    window = Window.partitionBy(*by, "feature")
    centered_means = {
        mean_col: col(mean_col)
        - F.sum(col("n") * col(mean_col)).over(window) / F.sum("n").over(window)
        for mean_col in ("x", "y")
    }
    return (
        moments.withColumns(centered_means)
        .groupBy(*by, "feature")
        .agg(
            F.sum("n").alias("n"),
            *[
                expr(f"sum(n * ({a}{b} + {a} * {b})) / sum(n)").alias(a + b)
                for a, b in ("xx", "yy", "xy")
            ],
            *[F.min(name).alias(name) for name in ("x_min", "y_min")],
            *[F.max(name).alias(name) for name in ("x_max", "y_max")],
        )
    )


def _rank_features(moments: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Rank features by descending F statistic, nulls last, breaking ties by descending name."""
    is_defined = expr(
        "n >= 3 and x_min < x_max and y_min < y_max and xx > 0 and yy > 0"
    )
    correlation = expr("greatest(-1d, least(1d, try_divide(xy, sqrt(xx) * sqrt(yy))))")
    r2 = col("r") * col("r")
    f_score = when(r2 >= PERFECT_FIT_THRESHOLD, float("inf")).otherwise(
        try_divide((col("n") - 2) * r2, 1 - r2)
    )
    scored_df = moments.withColumn("r", when(is_defined, correlation)).withColumn(
        "f_score", f_score
    )
    abs_correlation = F.round(F.abs("r"), TIE_DECIMALS)
    sorted_scores = sort_array(
        collect_list(struct(abs_correlation, "feature", "r", "f_score")), asc=False
    )
    ranking = scored_df.groupBy(*by).agg(sorted_scores.alias("scores"))
    return ranking.selectExpr(
        *by, "posexplode(scores) as (position, score)"
    ).selectExpr(
        *by,
        "score.feature",
        "score.r",
        "score.f_score",
        "position + 1 as feature_rank",
        f"position < {k} as selected",
    )


def compute_feature_scores(
    df: DataFrame, features: Sequence[str], k: int = N_FEATURES
) -> DataFrame:
    """Compute each feature's label correlation ``r``, ``f_score``, ``feature_rank`` and ``selected`` flag."""
    feature_names_df = df.sparkSession.range(1).select(
        explode(name_array(features)).alias("feature")
    )
    return _rank_features(
        feature_names_df.join(_moments(df, features, []), "feature", "left"), [], k
    )


def compute_fold_feature_scores(
    df: DataFrame, folds: DataFrame, features: Sequence[str], k: int = N_FEATURES
) -> DataFrame:
    """Like ``compute_feature_scores``, on each fold's training rows. Monthly moments are computed once and shared."""
    monthly_moments = _moments(df, features, ["month_end"])
    return _rank_features(
        _merge_moments(
            get_training_rows(monthly_moments, folds.select(*FOLD_KEY)), FOLD_KEY
        ),
        FOLD_KEY,
        k,
    )


def get_selected_features(scores: DataFrame) -> list[str]:
    """Return the sorted names of the features selected by ``compute_feature_scores``."""
    return sorted(
        row.feature for row in scores.where("selected").select("feature").collect()
    )
