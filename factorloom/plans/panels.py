"""Jobs that validate, label and impute the typed factor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from factorloom.operators import holdings, imputation, panel
from factorloom.operators.panel import PANEL_KEY
from factorloom.session import materialize
from factorloom.sources.inputs import PANEL_VALUE_COLUMNS, read_input, read_returns
from factorloom.sources.tables import OutputFolder

TARGET = "ret_score"
FEATURES = tuple(name for name in PANEL_VALUE_COLUMNS if name != TARGET)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the last delivered row per security and month end, adding asset IDs and normalising nulls."""
    return panel.build_clean_panel(read_input(spark, data_dir, "factor_panel"))


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.histories(read_input(spark, data_dir, "factor_panel"))


def panel_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows excluded from the clean panel, with the reason for each."""
    return panel.find_key_violations(read_input(spark, data_dir, "factor_panel"))


def drop_empty_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the non-missing values in each numeric column and write ``feed`` without the empty columns."""
    feed_df = read_input(spark, data_dir, "factor_panel")
    profile_df = materialize(panel.profile_columns(feed_df))
    empty_cols = [row.column_name for row in profile_df.where("dropped").collect()]
    OutputFolder.at(spark, out_dir).write("feed", feed_df.drop(*empty_cols))
    return profile_df


def return_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's assets with a valid realised return in each month."""
    observations_df = panel.extract_observations(
        read_input(spark, data_dir, "factor_panel")
    )
    return holdings.compute_return_coverage(
        observations_df, read_returns(spark, data_dir)
    )


def universe_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct securities and assets in each month of the panel."""
    return panel.compute_universe_size(
        panel.extract_observations(read_input(spark, data_dir, "factor_panel"))
    )


def approx_universe_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct asset count for each month and its trailing twelve-month window."""
    return panel.estimate_universe_size(
        panel.extract_observations(read_input(spark, data_dir, "factor_panel"))
    )


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each security and month with its next observed value of each target."""
    return panel.build_forward_labels(_read_histories(spark, data_dir))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of the labels for each target."""
    return panel.compute_label_histogram(forward_labels(spark, data_dir))


def backfill_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each security's missing factors with the next non-null value."""
    return panel.backfill(_read_histories(spark, data_dir), FEATURES).selectExpr(
        *PANEL_KEY, "n_filled", *FEATURES
    )


def _build_labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows that have a forward return score, dropping features that are null in all of them."""
    return panel.drop_empty_columns(
        materialize(panel.labelled(_read_histories(spark, data_dir), TARGET))
    )


def _get_feature_columns(df: DataFrame) -> list[str]:
    return panel.get_value_columns(df.drop(TARGET))


def _impute(df: DataFrame, within_month: bool, out: OutputFolder) -> DataFrame:
    feature_cols = _get_feature_columns(df)
    imputed_df = imputation.find_nearest_donors(df, feature_cols, within_month)
    imputed_df = materialize(imputed_df.select(*PANEL_KEY, "feature", "filled"))
    out.write(
        "filled_panel", imputation.fill_missing_values(df, imputed_df, feature_cols)
    )
    return imputed_df


def knn_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing factors in the labelled panel from the two nearest neighbours across all months.

    Returns the imputed values and writes the imputed panel to ``filled_panel``.
    """
    labelled_df = _build_labelled_panel(spark, data_dir)
    return _impute(labelled_df, False, OutputFolder.at(spark, out_dir))


def knn_impute_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing factors from the two nearest neighbours in the same month to avoid look-ahead bias.

    Returns the imputed values and writes the imputed panel to ``filled_panel``.
    """
    panel_df = panel.drop_empty_columns(materialize(clean_panel(spark, data_dir)))
    return _impute(panel_df, True, OutputFolder.at(spark, out_dir))


def approx_knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a much cheaper, approximate version of ``knn_impute``, returning imputed values and their donors."""
    labelled_df = _build_labelled_panel(spark, data_dir)
    imputed_df = imputation.find_nearest_donors(
        labelled_df,
        _get_feature_columns(labelled_df),
        approximation=imputation.DEFAULT_APPROXIMATION,
    )
    donor_cols = [
        get("donors", index)[field].alias(f"donor{index + 1}_{suffix}")
        for index in range(imputation.N_DONORS)
        for field, suffix in zip(PANEL_KEY, ["id", "month"])
    ]
    return imputed_df.select(*PANEL_KEY, "feature", *donor_cols, "filled")
