"""Jobs that rank forecasts from external strategies, select holdings and evaluate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit

from factorloom.operators import forecasts, holdings, performance, ranking, turnover
from factorloom.operators.skew import count_rows_per_group, top_per_group
from factorloom.session import materialize
from factorloom.sources import matrices
from factorloom.sources.inputs import read_input, read_returns
from factorloom.sources.tables import OutputFolder

STRATEGY_KEY = ("strategy_id",)
STRATEGY_MONTH_KEY = ("strategy_id", "month_end")
SCORE_COLUMNS = (*STRATEGY_MONTH_KEY, "security_id", "asset_id", "score", "outcome")
RETURN_LAGS = (0, 1)
PREVIEW_MONTHS = 5


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = forecasts.clean_scores(read_input(spark, data_dir, "model_scores"))
    return scores_df.where(isnotnull("score")).select(*SCORE_COLUMNS)


def _select_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.select_top(score_percentiles(spark, data_dir))


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each strategy's valid forecasts into percentile buckets 1 to 100 within each month."""
    return ranking.with_percentile(
        _scores(spark, data_dir), STRATEGY_MONTH_KEY, "score"
    )


def top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each strategy's equal-weighted monthly holdings from the assets above the 70th percentile."""
    grouped_scores = _select_top_scores(spark, data_dir).groupBy(
        *STRATEGY_MONTH_KEY, "asset_id"
    )
    holdings_df = materialize(grouped_scores.agg(F.max("score").alias("best_score")))
    return holdings.with_equal_weights(holdings_df, STRATEGY_KEY).drop("n_held")


def approx_top_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select roughly the top 30% using an approximate quantile threshold to avoid sorting large universes.

    Returns each month's threshold and exact counts, and writes ``selected_assets``.
    """
    scores_df = _scores(spark, data_dir)
    thresholds_df = ranking.estimate_thresholds(scores_df, STRATEGY_MONTH_KEY, "score")
    selected_df = ranking.select_above_threshold(
        scores_df, thresholds_df, STRATEGY_MONTH_KEY, "score"
    )
    assets_df = count_rows_per_group(
        selected_df, [*STRATEGY_MONTH_KEY, "asset_id"], "n_rows"
    )
    counts_df = (
        OutputFolder.at(spark, out_dir)
        .write("selected_assets", assets_df)
        .groupBy(*STRATEGY_MONTH_KEY)
        .agg(F.sum("n_rows").alias("n_selected"), count("*").alias("n_assets"))
    )
    return thresholds_df.join(counts_df, list(STRATEGY_MONTH_KEY), "left").fillna(
        0, ["n_selected", "n_assets"]
    )


def score_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error metrics per strategy and month."""
    return forecasts.compute_error_metrics(
        _scores(spark, data_dir), STRATEGY_MONTH_KEY, "outcome", "score"
    )


def selected_outcome_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the mean realised outcome of each strategy's selection, its monthly change and cumulative growth.

    Writes each strategy's first five months to ``preview``.
    """
    monthly_df = materialize(
        performance.compute_mean_value_growth(
            _select_top_scores(spark, data_dir), STRATEGY_KEY, "outcome"
        )
    )
    preview_df = top_per_group(
        monthly_df, STRATEGY_KEY, ["month_end"], PREVIEW_MONTHS, "month_no"
    )
    OutputFolder.at(spark, out_dir).write(
        "preview", preview_df.sortWithinPartitions(*STRATEGY_MONTH_KEY)
    )
    return monthly_df


def carry_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected rows, with up to four randomly sampled exits moved to the next rebalance month."""
    carried_forward_df = turnover.carry_forward_exits(
        materialize(_select_top_scores(spark, data_dir)), STRATEGY_KEY
    )
    return carried_forward_df.select(*SCORE_COLUMNS, "new_month")


def export_prediction_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each strategy's month-by-asset outcomes from ``carry_leavers`` to ``prediction_matrices``.

    Returns the populated cells.
    """
    cells_df = matrices.build_carried_cells(
        carry_leavers(spark, data_dir), STRATEGY_KEY, "outcome"
    )
    written_df = matrices.write_matrices(
        cells_df, STRATEGY_KEY, OutputFolder.at(spark, out_dir), "prediction_matrices"
    )
    return written_df.select(
        *STRATEGY_MONTH_KEY, "asset_id", "cell_value", "month_label"
    )


def held_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts for assets held by any portfolio in the same month."""
    scores_df = forecasts.clean_scores(read_input(spark, data_dir, "model_scores"))
    held_scores_df = holdings.filter_to_held_assets(
        scores_df,
        holdings.explode_pick_lists(read_input(spark, data_dir, "pick_lists")),
    )
    return held_scores_df.select(
        *STRATEGY_MONTH_KEY, "security_id", "asset_id", "score"
    )


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all strategies at once against both same-month and next-month returns."""
    holdings_df = holdings.deduplicate_holdings(
        _select_top_scores(spark, data_dir), STRATEGY_KEY
    )
    lagged_df = holdings_df.withColumn("return_lag", explode(lit(list(RETURN_LAGS))))
    returns_df = read_returns(spark, data_dir)
    group_cols = [*STRATEGY_KEY, "return_lag"]
    return holdings.backtest(lagged_df, returns_df, group_cols, col("return_lag")).drop(
        "n_returns"
    )


def compare_growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each strategy's outcome and realised growth curves for the months present in both."""
    selected_df = materialize(
        _select_top_scores(spark, data_dir).select(
            *STRATEGY_MONTH_KEY, "asset_id", "outcome"
        )
    )
    outcome_growth_df = performance.compute_mean_value_growth(
        selected_df, STRATEGY_KEY, "outcome"
    )
    holdings_df = holdings.deduplicate_holdings(selected_df, STRATEGY_KEY)
    backtest_df = holdings.backtest(
        holdings_df, read_returns(spark, data_dir), STRATEGY_KEY
    )
    return outcome_growth_df.selectExpr(
        *STRATEGY_MONTH_KEY, "growth as outcome_growth"
    ).join(
        backtest_df.selectExpr(*STRATEGY_MONTH_KEY, "growth as realised_growth"),
        list(STRATEGY_MONTH_KEY),
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each strategy's performance across percentile cutoffs for stock selection."""
    return forecasts.sweep_cutoffs(
        score_percentiles(spark, data_dir), read_returns(spark, data_dir), STRATEGY_KEY
    )


def score_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-month return per strategy and decile to check whether higher scores outperform."""
    ranked_df = score_percentiles(spark, data_dir)
    return forecasts.compute_decile_returns(
        ranked_df, read_returns(spark, data_dir), STRATEGY_KEY
    )


def score_forecast_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly forecast IC: the correlation between score percentiles and next-month returns."""
    return forecasts.forecast_ic(
        score_percentiles(spark, data_dir), read_returns(spark, data_dir), STRATEGY_KEY
    )
