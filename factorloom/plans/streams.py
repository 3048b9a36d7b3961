"""Incremental jobs that process data received since the last run, update a table and return its rows.

Reusing an ``out_dir`` resumes from the previous run. For a long-running query, call the
functions in ``factorloom.streaming`` and call ``start`` on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import holdings
from factorloom.plans.settings import STANDARD_FILES, FileSettings
from factorloom.sources.inputs import read_input, stream_input
from factorloom.sources.tables import OutputFolder
from factorloom.streaming import monitors, panels


def stream_factor_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FileSettings = STANDARD_FILES,
) -> DataFrame:
    """Ingest factor exports incrementally. A late-arriving older file does not overwrite a newer correction."""
    lines_stream = stream_input(spark, data_dir, "factor_lines")
    return panels.live_factor_files(
        lines_stream, OutputFolder.at(spark, out_dir), settings.layout
    ).catch_up()


def stream_panel_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and restated rows into the clean panel, tracking the version count per key."""
    factor_stream = stream_input(spark, data_dir, "factor_panel")
    return panels.live_panel(factor_stream, OutputFolder.at(spark, out_dir)).catch_up()


def stream_forward_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each security and month once its next return score arrives, updating labels for late rows."""
    factor_stream = stream_input(spark, data_dir, "factor_panel")
    return panels.live_labels(factor_stream, OutputFolder.at(spark, out_dir)).catch_up()


def stream_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming factor rows with the supplied linear models for their month."""
    factor_stream = stream_input(spark, data_dir, "factor_panel")
    terms = read_input(spark, data_dir, "linear_models")
    return panels.live_model_scores(
        factor_stream, terms, OutputFolder.at(spark, out_dir)
    ).catch_up()


def stream_portfolio_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each portfolio's monthly return as realised returns arrive."""
    picks_df = holdings.explode_pick_lists(read_input(spark, data_dir, "pick_lists"))
    holdings_df = holdings.deduplicate_holdings(picks_df, ["portfolio_id"])
    returns_stream = stream_input(spark, data_dir, "asset_returns")
    out = OutputFolder.at(spark, out_dir)
    return (
        monitors.live_portfolio_returns(returns_stream, holdings_df, out)
        .catch_up()
        .drop("total")
    )


def stream_drawdown_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the current and maximum drawdown of each series as returns arrive."""
    returns_stream = stream_input(spark, data_dir, "series_returns")
    state_df = monitors.live_drawdowns(
        returns_stream, OutputFolder.at(spark, out_dir)
    ).catch_up()
    return state_df.select(
        "series_id", "n", "last_date", "last_drawdown", "peak_ret", "max_drawdown"
    )


def stream_score_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each strategy's cumulative forecast error metrics as scored outcomes arrive."""
    scores_stream = stream_input(spark, data_dir, "model_scores")
    errors_df = monitors.live_score_errors(
        scores_stream, OutputFolder.at(spark, out_dir)
    ).catch_up()
    return errors_df.select("strategy_id", "n", "last_date", "mae", "mse", "r2")
