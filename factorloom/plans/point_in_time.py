"""Point-in-time backtest of the linear strategy, without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

from factorloom.operators import (
    features,
    folds,
    holdings,
    imputation,
    linear,
    panel,
    performance,
    ranking,
)
from factorloom.operators.folds import FOLD_KEY
from factorloom.plans.panels import TARGET
from factorloom.plans.study import STRATEGY_KEY, rank_within_folds
from factorloom.session import materialize
from factorloom.sources.inputs import read_input, read_returns
from factorloom.sources.tables import OutputFolder


def point_in_time_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a backtest using within-month imputation, per-fold feature selection and next-month returns.

    Writes each month's ``features`` and ``holdings``, and the ``returns`` with their cumulative growth.
    """
    out = OutputFolder.at(spark, out_dir)
    feed_df = read_input(spark, data_dir, "factor_panel")
    panel_df = panel.with_label(panel.histories(feed_df), TARGET, contiguous=True)
    panel_df = panel.drop_empty_columns(materialize(panel_df.drop("row_id", TARGET)))
    feature_cols = panel.get_value_columns(panel_df)
    first_month = panel_df.agg(F.min("month_end")).first()[0]
    imputed_df = imputation.impute(panel_df, feature_cols, within_month=True)
    normalized_df = features.filter_complete_rows(
        materialize(features.normalize(imputed_df, feature_cols)), feature_cols
    )

    folds_df = folds.build_trailing_folds(
        normalized_df, [folds.TRAIN_MONTHS], first_month
    )
    selected_features_df = out.write(
        "features",
        features.compute_fold_feature_scores(
            normalized_df, folds_df, feature_cols
        ).where("selected"),
    )
    fold_features_df = selected_features_df.groupBy(*FOLD_KEY).agg(
        collect_list("feature").alias("chosen")
    )
    picks_df = ranking.select_top(
        rank_within_folds(
            linear.forecast_linear(normalized_df, fold_features_df, feature_cols)
        )
    )

    strategy_picks_df = picks_df.withColumn("strategy", lit("point_in_time"))
    holdings_df = out.write(
        "holdings", holdings.deduplicate_holdings(strategy_picks_df, STRATEGY_KEY)
    )
    monthly_df = holdings.compute_monthly_results(
        holdings_df, read_returns(spark, data_dir), STRATEGY_KEY, return_lag=1
    )
    growth_df = performance.with_monthly_growth(monthly_df, STRATEGY_KEY)
    return out.write(
        "returns", growth_df.select("month_end", "n_held", "ret", "growth")
    )
