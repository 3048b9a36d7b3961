"""Feature selection, model training and diagnostics jobs that run on the complete rows of the factor feed."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from factorloom.functions.values import sum_terms
from factorloom.operators import features, folds, forest, inference, linear, panel, svr
from factorloom.operators.folds import FOLD_KEY
from factorloom.operators.forecasts import compute_error_metrics
from factorloom.operators.panel import PANEL_KEY
from factorloom.plans.panels import FEATURES, TARGET, clean_panel
from factorloom.plans.settings import HOLDOUT_MODELS
from factorloom.session import run_concurrently, materialize
from factorloom.sources.inputs import read_input
from factorloom.sources.tables import OutputFolder

SWEEP_MONTHS = (3, 6, 12, 24)


class ModelInputs:
    """Model inputs derived from a factor feed. Each property is computed lazily and cached.

    Rows are stored as Parquet sorted by month, so each step reads only the columns and months it needs.
    """

    def __init__(self, feed: DataFrame):
        labelled = panel.labelled(panel.histories(feed), TARGET).drop("row_id", TARGET)
        columns = panel.get_value_columns(labelled)
        non_null_counts = Observation()
        scaled = features.normalize(labelled, columns)
        # Store a per-row non-null count so later steps can check completeness without reading every feature.
        scaled = scaled.withColumn(
            "n_known", sum_terms(f"int(isnotnull(`{name}`))" for name in columns)
        )
        scaled = scaled.sortWithinPartitions("month_end").observe(
            non_null_counts, *[F.count(name).alias(name) for name in columns]
        )
        # Normalised values rarely repeat, so dictionary encoding and compression do not help.
        writer = scaled.write.options(
            **{"parquet.enable.dictionary": False, "compression": "none"}
        )
        path = (
            OutputFolder.at(feed.sparkSession, None)
            .table("model_rows")
            .publish(writer.parquet)
        )
        stored = feed.sparkSession.read.schema(scaled.schema).parquet(path)
        self.candidates = [name for name, count in non_null_counts.get.items() if count]
        is_complete = col("n_known") == len(self.candidates)
        self.rows = stored.where(is_complete).drop(
            "n_known", *set(columns).difference(self.candidates)
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ModelInputs:
        return cls(read_input(spark, data_dir, "factor_panel"))

    @cached_property
    def features(self) -> list[str]:
        return features.get_selected_features(
            features.compute_feature_scores(self.rows, self.candidates)
        )

    @cached_property
    def folds(self) -> DataFrame:
        return folds.build_walk_forward_folds(self.rows)

    @cached_property
    def holdouts(self) -> DataFrame:
        return folds.build_holdout_folds(self.rows)

    def _with_features(self, step: Callable[[], DataFrame]) -> list:
        """Run ``step`` concurrently with feature selection, and return its result and the selected features."""
        return run_concurrently(self.rows.sparkSession, [step, lambda: self.features])

    @cached_property
    def holdout_months(self) -> DataFrame:
        rows, feature_names = self._with_features(
            lambda: folds.filter_to_fold_months(self.rows, self.holdouts)
        )
        return rows.select(*PANEL_KEY, "label", *feature_names)

    @cached_property
    def holdout_rows(self) -> DataFrame:
        return folds.assign_rows_to_folds(self.holdout_months, self.holdouts).select(
            *FOLD_KEY, *PANEL_KEY, "role", "label", *self.features
        )

    @cached_property
    def linear_models(self) -> DataFrame:
        return linear.fit_linear(self.rows, *self._with_features(lambda: self.folds))

    @cached_property
    def fits(self) -> DataFrame:
        return inference.fit_with_intercept(
            self.rows, *self._with_features(lambda: self.folds)
        )


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input rows: complete, labelled rows with each feature vector scaled to unit norm."""
    return panel.pad_missing_columns(
        ModelInputs.read(spark, data_dir).rows,
        [*PANEL_KEY, "asset_id", "label", "norm"],
        FEATURES,
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every factor against the label by its F statistic, and flag the top ten."""
    inputs = ModelInputs.read(spark, data_dir)
    return features.compute_feature_scores(inputs.rows, inputs.candidates)


def select_features_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten factors in each fold's training window, to show how the selection drifts."""
    inputs = ModelInputs.read(spark, data_dir)
    scores = features.compute_fold_feature_scores(
        inputs.rows, inputs.folds, inputs.candidates
    )
    return scores.where("selected").select(
        "train_start", "feature", "f_score", "feature_rank"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to hold-out splits of two training months followed by one test month."""
    inputs = ModelInputs.read(spark, data_dir)
    return folds.assign_rows_to_folds(inputs.rows, inputs.holdouts).select(
        "train_start", *PANEL_KEY, "role", "label"
    )


def fold_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the walk-forward folds (twelve training months and one test month each) with their row counts."""
    return ModelInputs.read(spark, data_dir).folds


def ols_fold_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear model without an intercept per fold and return its coefficients. Writes ``linear_models``."""
    inputs = ModelInputs.read(spark, data_dir)
    out = OutputFolder.at(spark, out_dir)
    models = out.write("linear_models", inputs.linear_models)
    return linear.explode_coefficients(models).select(
        "train_start", "feature", "test_month", "coef"
    )


def _predict_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = ModelInputs.read(spark, data_dir)
    return linear.predict_linear(inputs.rows, inputs.linear_models, inputs.features)


def ols_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fold's test month with that fold's linear model."""
    return _predict_folds(spark, data_dir).select(
        "train_start", *PANEL_KEY, "label", "prediction"
    )


def ols_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's out-of-sample error metrics per fold."""
    return compute_error_metrics(
        _predict_folds(spark, data_dir), FOLD_KEY, "label", "prediction"
    )


def rolling_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factor's coefficient by test month, with its rolling mean over twelve models."""
    terms = linear.explode_coefficients(
        ModelInputs.read(spark, data_dir).linear_models.where("is_final")
    )
    return linear.with_rolling_mean(terms.select("test_month", "feature", "coef"))


def ols_term_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-term standard errors, t tests and 95% confidence intervals for each fold's model with intercept."""
    return inference.compute_term_inference(
        ModelInputs.read(spark, data_dir).fits
    ).drop("test_month")


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's factor coefficients with 95% margins of error and p-values to four decimal places."""
    terms = inference.compute_term_inference(ModelInputs.read(spark, data_dir).fits)
    return inference.format_coefficient_table(terms).drop("test_month")


def ols_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-sample goodness-of-fit statistics for each fold's model with intercept."""
    return inference.compute_fit_statistics(
        ModelInputs.read(spark, data_dir).fits
    ).drop("test_month")


def ols_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each fold's training residuals for normality and serial correlation."""
    inputs = ModelInputs.read(spark, data_dir)
    return inference.compute_residual_diagnostics(
        inputs.rows, inputs.fits, inputs.features
    ).drop("test_month")


def training_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-sample error of linear models trained on 3, 6, 12 and 24 trailing months."""
    inputs = ModelInputs.read(spark, data_dir)
    sweep_folds = folds.build_trailing_folds(inputs.rows, SWEEP_MONTHS)
    predictions = linear.forecast_linear(inputs.rows, sweep_folds, inputs.features)
    group_keys = ["train_months", "test_month", "n_train", "n_test"]
    return compute_error_metrics(predictions, group_keys, "label", "prediction").drop(
        "n"
    )


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the clean panel's unscaled rows with every supplied linear model for the same month."""
    terms = read_input(spark, data_dir, "linear_models")
    scored = linear.score_with_stored_models(clean_panel(spark, data_dir), terms)
    return scored.select("model_name", *PANEL_KEY, "prediction", "n_missing")


def persist_forests(
    fitted: forest.ForestModels, out: OutputFolder
) -> forest.ForestModels:
    writes = [
        partial(out.write, f"forest_{name}", rows)
        for name, rows in fitted.tables.items()
    ]
    return forest.ForestModels(*run_concurrently(out.spark, writes))


def forest_holdout_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a random forest to each hold-out split and score its training and test rows.

    Writes ``forest_scales``, ``forest_trunks`` and ``forest_branches``.
    """
    inputs = ModelInputs.read(spark, data_dir)
    out = OutputFolder.at(spark, out_dir)
    fitted = forest.fit_forests(inputs.holdout_months, inputs.holdouts, inputs.features)
    scored = forest.score_forests(inputs.holdout_rows, persist_forests(fitted, out))
    return scored.select("train_start", *PANEL_KEY, "role", "label", "prediction")


def forest_out_of_bag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute out-of-bag predictions for each hold-out split's training rows.

    Out-of-bag error separates overfitting from drift: its gap to the training error measures overfitting, and
    its gap to the test error measures drift in the test month. Writes all three errors, by ``role``, to
    ``forest_errors``, along with the tables written by ``forest_holdout_fit``.
    """
    inputs = ModelInputs.read(spark, data_dir)
    out = OutputFolder.at(spark, out_dir)
    forests = persist_forests(
        forest.fit_forests(inputs.holdout_months, inputs.holdouts, inputs.features), out
    )
    train_rows = inputs.holdout_rows.where(col("role") == "train").withColumn(
        "role", lit("out_of_bag")
    )
    steps = [
        lambda: materialize(forest.score_forests(train_rows, forests, out_of_bag=True)),
        lambda: forest.score_forests(inputs.holdout_rows, forests),
    ]
    oob_scored, scored = run_concurrently(spark, steps)
    out.write(
        "forest_errors",
        compute_error_metrics(
            scored.unionByName(oob_scored),
            ["train_start", "role"],
            "label",
            "prediction",
        ),
    )
    return oob_scored.select("train_start", *PANEL_KEY, "label", "prediction")


def svr_holdout_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a support vector regression to each hold-out split and score its training and test rows.

    Writes ``svr_models``.
    """
    inputs = ModelInputs.read(spark, data_dir)
    out = OutputFolder.at(spark, out_dir)
    models = out.write(
        "svr_models",
        svr.fit_svr(
            inputs.holdout_months,
            inputs.holdouts,
            inputs.features,
            svr.HOLDOUT_SVR_SETTINGS,
        ),
    )
    scored = svr.score_svr(inputs.holdout_rows, models)
    return scored.select(
        "train_start", *PANEL_KEY, "role", "label", "gamma", "prediction"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of the linear, random forest and SVR models on the same hold-out splits."""
    inputs = ModelInputs.read(spark, data_dir)
    forecast_args = inputs.holdout_months, inputs.holdouts, inputs.features
    forecasts = run_concurrently(
        spark,
        [partial(forecast, *forecast_args) for forecast in HOLDOUT_MODELS.values()],
    )
    tagged_forecasts = [
        rows.withColumn("model", lit(name))
        for name, rows in zip(HOLDOUT_MODELS, forecasts)
    ]
    predictions = reduce(DataFrame.unionByName, tagged_forecasts)
    errors = compute_error_metrics(
        predictions,
        ["train_start", "model", "n_train", "n_test"],
        "label",
        "prediction",
    )
    rank = row_number().over(Window.partitionBy("train_start").orderBy("mse", "model"))
    return errors.drop("n").withColumn("mse_rank", rank)
