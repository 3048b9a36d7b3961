"""Test every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from factorloom.plans import (
    ingest,
    ingest_sql,
    models,
    models_sql,
    panels,
    panels_sql,
    portfolios,
    portfolios_sql,
    scores,
    scores_sql,
    series,
    series_sql,
    streams,
    upkeep,
)
from tests.support import (
    SMALL_BLOCKS_CONF,
    assert_same_rows,
    precompute_job_runs,
    settings,
    sql,
)

REFERENCE_SQL_BY_JOB = {
    ingest.load_factor_files: ingest_sql.FACTOR_ROWS,
    ingest.load_return_matrix: ingest_sql.RETURN_CELLS,
    ingest.load_stock_months: ingest_sql.STOCK_MONTHS,
    ingest.load_benchmarks: series_sql.BENCHMARK_SERIES,
    ingest.repair_factor_lines: ingest_sql.REPAIRED_LINES,
    ingest.audit_factor_files: ingest_sql.FACTOR_FILE_AUDIT,
    ingest.date_format_report: ingest_sql.DATE_FORMATS_BY_FILE,
    panels.clean_panel: panels_sql.CLEAN_PANEL,
    panels.panel_key_violations: panels_sql.KEY_VIOLATIONS,
    panels.drop_empty_columns: panels_sql.COLUMN_PROFILE,
    panels.return_coverage: panels_sql.RETURN_COVERAGE,
    panels.universe_size: panels_sql.UNIVERSE_SIZE,
    panels.forward_labels: panels_sql.FORWARD_LABELS,
    panels.target_histogram: panels_sql.LABEL_HISTOGRAM,
    panels.backfill_factors: panels_sql.BACKFILLED_FACTORS,
    models.normalize_features: models_sql.NORMALIZED_FEATURES,
    models.select_features: models_sql.FEATURE_SCORES,
    models.select_features_per_fold: models_sql.FOLD_FEATURES,
    models.holdout_split: models_sql.HOLDOUT_SPLIT,
    models.fold_calendar: models_sql.FOLD_CALENDAR,
    models.score_stored_models: models_sql.PANEL_SCORES,
    scores.score_percentiles: scores_sql.SCORE_PERCENTILES,
    scores.top_holdings: scores_sql.TOP_HOLDINGS,
    scores.score_error_metrics: scores_sql.MONTHLY_ERRORS,
    scores.selected_outcome_growth: scores_sql.OUTCOME_GROWTH,
    scores.held_scores: scores_sql.HELD_SCORES,
    scores.score_backtest: scores_sql.SCORE_BACKTEST,
    scores.compare_growth_curves: scores_sql.GROWTH_CURVES,
    scores.cutoff_sweep: scores_sql.CUTOFF_SWEEP,
    scores.score_decile_returns: scores_sql.DECILE_RETURNS,
    scores.score_forecast_ic: scores_sql.FORECAST_IC,
    portfolios.equal_weights: portfolios_sql.EQUAL_WEIGHTS,
    portfolios.export_weight_matrix: portfolios_sql.WEIGHT_CELLS,
    portfolios.holding_returns: portfolios_sql.HOLDING_RETURNS,
    portfolios.portfolio_returns: portfolios_sql.PORTFOLIO_RETURNS,
    portfolios.evaluate_portfolios: portfolios_sql.PORTFOLIO_SUMMARY,
    portfolios.period_total_summary: portfolios_sql.PERIOD_TOTAL_SUMMARY,
    portfolios.portfolio_vs_benchmark: portfolios_sql.BENCHMARK_COMPARISON,
    portfolios.holding_changes: portfolios_sql.HOLDING_CHANGES,
    portfolios.turnover_counts: portfolios_sql.TURNOVER_COUNTS,
    series.series_growth: series_sql.SERIES_GROWTH,
    series.series_drawdowns: series_sql.SERIES_DRAWDOWNS,
    series.max_drawdowns: series_sql.MAX_DRAWDOWNS,
    series.series_percentiles: series_sql.SERIES_PERCENTILES,
    series.series_ic: series_sql.SERIES_IC,
    series.benchmark_report: series_sql.BENCHMARK_REPORT,
    upkeep.merge_panel_deliveries: panels_sql.DELIVERY_REPORT,
    streams.stream_factor_files: ingest_sql.FACTOR_ROWS,
    streams.stream_panel_upsert: panels_sql.VERSIONED_PANEL,
    streams.stream_forward_labels: panels_sql.RETURN_LABELS,
    streams.stream_model_scoring: models_sql.OBSERVATION_SCORES,
    streams.stream_portfolio_returns: portfolios_sql.MEAN_RETURNS,
    streams.stream_drawdown_monitor: series_sql.LATEST_DRAWDOWNS,
    streams.stream_score_errors: scores_sql.OVERALL_ERRORS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return precompute_job_runs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with settings(spark, SMALL_BLOCKS_CONF):
        return precompute_job_runs(request, spark, awkward_dir)


@parametrize_jobs
def test_matches_sql_on_sample_tables(sample_runs, sample_dir, job):
    assert_same_rows(
        sample_runs[job].result(), sql(REFERENCE_SQL_BY_JOB[job], sample_dir)
    )


@parametrize_jobs
def test_matches_sql_on_invalid_rows_and_hot_keys(awkward_runs, awkward_dir, job):
    expected = sql(REFERENCE_SQL_BY_JOB[job], awkward_dir)
    assert len(expected) > 0
    assert_same_rows(awkward_runs[job].result(), expected)
