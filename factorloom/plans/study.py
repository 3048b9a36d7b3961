"""Stock selection pipeline, from raw vendor files to four backtested strategies.

Each strategy refits its model on a rolling twelve-month window, holds the next month's top 30% in
equal weights, and earns the returns dated that month. Imputation and feature selection run once over
all months, which introduces look-ahead bias; the ``point_in_time`` variant avoids it.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from factorloom.operators import (
    features,
    folds,
    holdings,
    inference,
    linear,
    panel,
    performance,
    ranking,
    turnover,
)
from factorloom.operators.folds import FOLD_KEY
from factorloom.operators.forecasts import compute_error_metrics
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.skew import repartition_unless_skewed
from factorloom.plans.ingest import ingest_factors, ingest_returns
from factorloom.plans.series import report_benchmarks
from factorloom.plans.settings import IMPUTERS, MODELS, STANDARD_STUDY, StudySettings
from factorloom.session import Result, run_concurrently, materialize
from factorloom.sources import factor_files, matrices
from factorloom.sources.exports import is_exported
from factorloom.sources.factor_files import DELIVERY_ORDER
from factorloom.sources.inputs import TEXT_INPUTS, read_input
from factorloom.sources.tables import OutputFolder

STRATEGY_KEY = ("strategy",)
CTEF_HOLDOUT_SETTINGS = StudySettings(
    target="ctef", holdout_start=folds.HOLDOUT_STARTS[1]
)


@dataclass(frozen=True)
class Strategy:
    """A ``target`` and the name of the ``model`` that forecasts it."""

    name: str
    target: str
    model: str
    exports_matrices: bool = False


OLS_RETURN = Strategy("ols_return", "ret_score", "ols")
OLS_CTEF = Strategy("ols_ctef", "ctef", "ols")
FOREST = Strategy("forest", "ret_score", "forest", exports_matrices=True)
SVR = Strategy("svr", "ret_score", "svr", exports_matrices=True)
STRATEGIES = (OLS_RETURN, OLS_CTEF, FOREST, SVR)


@dataclass(frozen=True)
class PreparedPanel:
    """The labelled, imputed and normalized panel for one target, with its selected features."""

    rows: DataFrame
    features: list[str]

    @property
    def model_rows(self) -> DataFrame:
        return self.rows.select(*PANEL_KEY, "asset_id", "label", *self.features)


@dataclass(frozen=True)
class FitSummary:
    """Output tables for a linear fit: one row per term, one of fit statistics and one of residual diagnostics."""

    terms: DataFrame
    statistics: DataFrame
    diagnostics: DataFrame


@dataclass(frozen=True)
class Backtest:
    """Output tables for a strategy: predictions, monthly returns and a one-row summary."""

    predictions: DataFrame
    months: DataFrame
    summary: DataFrame


def rank_within_folds(predictions_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop the feature columns from scored test rows and add each row's ``percentile`` within its fold."""
    df = materialize(
        predictions_df.select(
            *FOLD_KEY, *PANEL_KEY, "asset_id", "label", "prediction", *extra_cols
        )
    )
    return ranking.with_percentile(df, FOLD_KEY, "prediction")


class Study:
    """The study's pipeline stages. Each is computed once, on first use, and stored in ``out``.

    ``read`` loads an input by name: ``factor_lines``, ``return_lines`` or ``bench_rows``.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        out: OutputFolder,
        settings: StudySettings = STANDARD_STUDY,
    ):
        self.read = read
        self.out = out
        self.settings = settings
        self.layout = settings.layout
        self._results, self._locks = {}, {}

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        settings: StudySettings,
        resume: bool = False,
    ) -> Study:
        read = partial(read_input, spark, data_dir, benchmarks=settings.benchmarks)
        return cls(read, OutputFolder.at(spark, out_dir, resume), settings)

    def under(self, settings: StudySettings) -> Study:
        """Return a copy that shares this study's prepared panels but uses ``settings`` for splits and holdings."""
        study_copy = copy(self)
        study_copy.settings = settings
        return study_copy

    def _once(self, cache_key: str, compute: Callable[[], Result]) -> Result:
        """Memoize a shared stage. Strategies run concurrently, so the first caller computes it while others block."""
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = compute()
            return self._results[cache_key]

    def input(self, name: str) -> DataFrame:
        return self._once(name, partial(self.read, name))

    def check_inputs(self) -> None:
        """Record row counts and checksums for the inputs and settings, and raise if they differ on resume."""
        agg_exprs = "count(*) as n_rows", "bit_xor(xxhash64(*)) as checksum"
        inputs = {name: self.input(name) for name in TEXT_INPUTS}
        inputs["settings"] = self.out.spark.range(1).select(
            lit(repr(self.settings)).alias("settings")
        )
        checksum_dfs = [
            df.selectExpr(f"'{name}' as input", *agg_exprs)
            for name, df in inputs.items()
        ]
        current_df = materialize(reduce(DataFrame.unionByName, checksum_dfs))
        changed = set(current_df.collect()) - set(
            self.out.write("inputs", current_df).collect()
        )
        if changed:
            names = ", ".join(sorted(row.input for row in changed))
            raise ValueError(
                f"{self.out.path} holds a study of other {names}; use a new folder."
            )

    def audit(self) -> DataFrame:
        """Write ``factor_file_audit``, with line counts by outcome for each factor file."""
        headers_df = factor_files.parse_headers(self.input("factor_lines"), self.layout)
        return self.out.write(
            "factor_file_audit",
            lambda: factor_files.audit(self._parsed_lines(), headers_df),
        )

    def _parsed_lines(self) -> DataFrame:
        return self._once(
            "parsed",
            lambda: ingest_factors(self.input("factor_lines"), self.out, self.layout),
        )

    def factors(self) -> DataFrame:
        """Return the typed panel, partitioned so that deduplication and labelling share a shuffle."""

        def load() -> DataFrame:
            valid_df = repartition_unless_skewed(
                self._parsed_lines().where(isnull("reason")), ["security_id"]
            )
            return factor_files.build_typed_panel(valid_df, self.layout).drop(
                *DELIVERY_ORDER
            )

        return self._once("factors", load)

    def returns(self) -> DataFrame:
        return self._once(
            "returns",
            lambda: ingest_returns(self.input("return_lines"), self.out, self.settings),
        )

    def histories(self) -> DataFrame:
        """Return the typed panel with ``next_<target>`` labels, shuffled and checkpointed once for all targets."""

        def add_label(df: DataFrame, target: str) -> DataFrame:
            return panel.with_label(df, target).withColumnRenamed(
                "label", f"next_{target}"
            )

        return self._once(
            "histories",
            lambda: materialize(reduce(add_label, panel.TARGETS, self.factors())),
        )

    def labelled(self, target: str) -> DataFrame:
        """Return the rows that have a label for ``target``, with their raw feature values."""

        def select_labelled() -> DataFrame:
            df = self.histories().select(
                *self.factors().drop(target).columns,
                col(f"next_{target}").alias("label"),
            )
            return panel.drop_empty_columns(df.where(isnotnull("label")))

        return self._once(f"labelled {target}", select_labelled)

    def scaled(self, target: str, imputed_df: DataFrame | None = None) -> DataFrame:
        """Impute, normalize and write labelled rows to ``<target>/panel``. The first call may supply ``imputed_df``."""

        def impute_and_scale() -> DataFrame:
            df = self.labelled(target)
            value_cols = panel.get_value_columns(df)
            df = (
                IMPUTERS[self.settings.filling](df, value_cols)
                if imputed_df is None
                else imputed_df
            )
            return features.normalize(df, value_cols).drop("norm")

        return self._once(
            f"scaled {target}",
            partial((self.out / target).write, "panel", impute_and_scale),
        )

    def prepared(self, target: str) -> PreparedPanel:
        """Write ``<target>/panel`` and ``<target>/features``."""
        out = self.out / target

        def prepare() -> PreparedPanel:
            df = self.scaled(target)
            selected_df = features.compute_feature_scores(
                df, panel.get_value_columns(df)
            ).where("selected")
            return PreparedPanel(
                df, features.get_selected_features(out.write("features", selected_df))
            )

        return self._once(target, prepare)

    def holdout_split(self, df: DataFrame) -> DataFrame:
        return folds.build_holdout_folds(
            df, [self.settings.holdout_start], self.settings.holdout_months
        )

    def walk_forward(self, df: DataFrame) -> DataFrame:
        return folds.build_walk_forward_folds(
            df, self.settings.start, self.settings.end
        )

    def fit_summary(self, split_df: DataFrame, out: OutputFolder) -> FitSummary:
        """Fit a linear model with an intercept on the training split and write its three summary tables to ``out``."""
        data = self.prepared(self.settings.target)
        fit = inference.fit_with_intercept(data.rows, split_df, data.features)
        steps = [
            lambda: out.write("terms", inference.compute_term_inference(fit)),
            lambda: out.write("fit_statistics", inference.compute_fit_statistics(fit)),
            lambda: out.write(
                "residual_diagnostics",
                inference.compute_residual_diagnostics(data.rows, fit, data.features),
            ),
        ]
        return FitSummary(*run_concurrently(out.spark, steps))

    def holdout(self) -> DataFrame:
        """Write the test error metrics and full summary of one linear fit under ``holdout``."""
        data = self.prepared(self.settings.target)
        out = self.out / "holdout"

        def build_report() -> DataFrame:
            split_df = self.holdout_split(data.rows)
            forecast = partial(
                linear.forecast_linear, data.rows, split_df, data.features
            )
            predictions_df, summary = run_concurrently(
                out.spark, [forecast, partial(self.fit_summary, split_df, out)]
            )
            errors_df = compute_error_metrics(
                predictions_df, FOLD_KEY, "label", "prediction"
            ).drop("n")
            fit_stats_df = summary.statistics.selectExpr(
                *FOLD_KEY, "r2 as fit_r2", "adj_r2", "f_stat", "f_p_value"
            )
            return split_df.join(errors_df, list(FOLD_KEY), "left").join(
                fit_stats_df, list(FOLD_KEY), "left"
            )

        return out.write("report", build_report).drop("train_start")

    def with_picks(
        self, df: DataFrame, strategy: Strategy, *extra_cols: str
    ) -> DataFrame:
        """Apply ``rank_within_folds`` to scored rows, then add the ``strategy`` name and a ``held`` flag."""
        is_held = zeroifnull("percentile") > self.settings.cutoff
        return rank_within_folds(df, *extra_cols).withColumns(
            {"held": is_held, "strategy": lit(strategy.name)}
        )

    def predictions(self, strategy: Strategy) -> DataFrame:
        """Write the final folds' scored test rows to ``<strategy>/predictions``. Warn if there are no folds."""

        def get_final_folds() -> DataFrame:
            return self.walk_forward(self.scaled(strategy.target)).where("is_final")

        def predict() -> DataFrame:
            data, folds_df = run_concurrently(
                self.out.spark,
                [partial(self.prepared, strategy.target), get_final_folds],
            )
            if folds_df.isEmpty():
                date_range = f"between {self.settings.start} and {self.settings.end}"
                warnings.warn(
                    f"{strategy.name} has no folds: no training can start {date_range}.",
                    stacklevel=2,
                )
            return self.with_picks(
                MODELS[strategy.model](data.model_rows, folds_df, data.features),
                strategy,
            )

        return (self.out / strategy.name).write("predictions", predict)

    def backtest(self, strategy: Strategy) -> Backtest:
        """Backtest a strategy and write the results under its name."""
        out = self.out / strategy.name
        predictions_df, returns_df = run_concurrently(
            out.spark, [partial(self.predictions, strategy), self.returns]
        )
        picks_df = predictions_df.where("held")
        held = out.write(
            "holdings", holdings.deduplicate_holdings(picks_df, STRATEGY_KEY)
        )

        def write_performance() -> Backtest:
            monthly_df = out.write(
                "returns",
                holdings.backtest(
                    held, returns_df, STRATEGY_KEY, self.settings.return_lag
                ),
            )
            summary_df = out.write(
                "information_coefficient",
                performance.summarize_performance(monthly_df, STRATEGY_KEY),
            )
            return Backtest(predictions_df, monthly_df, summary_df)

        exports = (
            _get_pending_exports(picks_df, held, out)
            if strategy.exports_matrices
            else []
        )
        return run_concurrently(out.spark, [write_performance, *exports])[0]

    def summarize(self, strategy: Strategy) -> DataFrame:
        """Return a one-row summary of a strategy's backtest, even if it had no folds."""
        result = self.backtest(strategy)
        combined_df = result.predictions.select("month_end").unionByName(
            result.summary, allowMissingColumns=True
        )
        return combined_df.agg(
            lit(strategy.name).alias("strategy"),
            lit(strategy.target).alias("target"),
            count_distinct("month_end").alias("n_folds"),
            F.min("month_end").alias("first_month"),
            F.max("month_end").alias("last_month"),
            *[F.max(name).alias(name) for name in ("final_growth", "ic", "p_value")],
        )

    def run(self, strategies: Sequence[Strategy] = STRATEGIES) -> DataFrame:
        """Run all stages, then write and return the ``summary`` table with one row per strategy."""
        self.check_inputs()
        reports = [
            self.audit,
            self.holdout,
            partial(report_benchmarks, self.input("bench_rows"), self.out),
        ]
        backtests = [partial(self.summarize, strategy) for strategy in strategies]
        summaries = run_concurrently(self.out.spark, backtests + reports)[
            : len(backtests)
        ]
        return self.out.write("summary", reduce(DataFrame.unionByName, summaries))


def _get_pending_exports(
    picks_df: DataFrame, held: DataFrame, out: OutputFolder
) -> list[Callable[[], DataFrame]]:
    """Return callables that write a strategy's CSV matrices, skipping completed exports on resume."""
    cells = {
        "weight_matrices": matrices.build_weight_cells(
            holdings.with_equal_weights(held, STRATEGY_KEY)
        ),
        "prediction_matrices": matrices.build_carried_cells(
            turnover.carry_forward_exits(picks_df, STRATEGY_KEY), STRATEGY_KEY, "label"
        ),
    }
    pending = [name for name in cells if not (out.resume and is_exported(out, name))]
    return [
        partial(matrices.write_matrices, cells[name], STRATEGY_KEY, out, name)
        for name in pending
    ]


def prepare_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Build the model-ready panel for both targets from raw factor files: label, impute and normalize.

    Writes each target's ``panel`` and ten ``features``, and ``rejected_factor_lines``.
    """
    study = Study.at(spark, data_dir, out_dir, settings)

    def prepare(target: str) -> DataFrame:
        df = study.prepared(target).rows.withColumn("target", lit(target))
        return panel.pad_missing_columns(
            df, ["target", *PANEL_KEY, "asset_id", "label"], list(study.layout.numbers)
        )

    panels = run_concurrently(
        spark, [partial(prepare, target) for target in panel.TARGETS]
    )
    return reduce(DataFrame.unionByName, panels)


def holdout_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Return one row of test errors and fit statistics for a linear model fitted to two months of raw data.

    Writes the fit's ``terms``, ``fit_statistics`` and ``residual_diagnostics`` under ``holdout``.
    """
    return Study.at(spark, data_dir, out_dir, settings).holdout()


def _fit_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: StudySettings
) -> FitSummary:
    study = Study.at(spark, data_dir, out_dir, settings)
    return study.fit_summary(
        study.holdout_split(study.scaled(settings.target)), study.out / "holdout"
    )


def holdout_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Return the terms of the ``holdout_report`` model, with standard errors, t-tests and 95% confidence intervals."""
    return _fit_holdout(spark, data_dir, out_dir, settings).terms.drop(*FOLD_KEY)


def ctef_fit_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = CTEF_HOLDOUT_SETTINGS,
) -> DataFrame:
    """Return the full summary of a hold-out fit. The target defaults to the next earnings forecast score.

    The result has one row per term, joined with the fit statistics and residual diagnostics. Writes ``terms``,
    ``fit_statistics`` and ``residual_diagnostics`` under ``holdout``.
    """
    summary = _fit_holdout(spark, data_dir, out_dir, settings)
    fit_stats_df = summary.statistics.join(
        summary.diagnostics.drop("n"), list(FOLD_KEY)
    )
    columns = [
        *summary.terms.drop(*FOLD_KEY).columns,
        *fit_stats_df.drop("train_start").columns,
    ]
    return summary.terms.join(broadcast(fit_stats_df), list(FOLD_KEY)).select(columns)


def walk_forward_picks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Fit a linear model per fold from raw factor files and select the top 30% of each fold's test month.

    Writes each test month's model to ``linear_models``, along with ``picks`` and the final folds' ``holdings``.
    """
    study = Study.at(spark, data_dir, out_dir, settings)
    data = study.prepared(settings.target)
    out = study.out
    models_df = linear.fit_linear(
        data.rows, study.walk_forward(data.rows), data.features
    )
    out.write("linear_models", models_df.where("is_final"))
    ranked_df = rank_within_folds(
        linear.predict_linear(data.rows, models_df, data.features), "is_final"
    )
    columns = [
        "train_start",
        *PANEL_KEY,
        "asset_id",
        "label",
        "prediction",
        "percentile",
        "is_final",
    ]
    picks_df = out.write(
        "picks", ranking.select_top(ranked_df, settings.cutoff).select(*columns)
    )
    out.write("holdings", holdings.deduplicate_holdings(picks_df.where("is_final"), []))
    return picks_df


def _build_monthly_report(result: Backtest) -> DataFrame:
    monthly_df = result.months.join(result.summary, "strategy")
    return monthly_df.select(
        "month_end", "n_held", "ret", "growth", "ic", "t_stat", "p_value"
    )


def _build_prediction_report(result: Backtest) -> DataFrame:
    monthly_df = broadcast(result.months)
    joined_df = result.predictions.join(monthly_df, ["strategy", "month_end"], "left")
    return joined_df.select(
        *PANEL_KEY, "asset_id", "label", "prediction", "held", "ret", "growth"
    )


def ols_return_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Report monthly returns, cumulative growth and the information coefficient of the OLS return score strategy.

    Writes its predictions, holdings, returns and information coefficient under ``ols_return``.
    """
    return _build_monthly_report(
        Study.at(spark, data_dir, out_dir, settings).backtest(OLS_RETURN)
    )


def ols_growth_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Compare the compounded mean label of the OLS strategy's picks with their realised growth."""
    result = Study.at(spark, data_dir, out_dir, settings).backtest(OLS_RETURN)
    labels_df = performance.compute_mean_value_growth(
        result.predictions.where("held"), STRATEGY_KEY, "label"
    )
    realised_df = result.months.selectExpr("month_end", "growth as realised_growth")
    return labels_df.selectExpr(
        "month_end", "mean_label", "growth as label_growth"
    ).join(realised_df, "month_end")


def ols_ctef_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Like ``ols_return_backtest``, but predicts the next earnings forecast score and writes under ``ols_ctef``."""
    return _build_monthly_report(
        Study.at(spark, data_dir, out_dir, settings).backtest(OLS_CTEF)
    )


def forest_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Return each random forest prediction with its ``held`` flag and that month's portfolio performance.

    Writes the same tables as ``ols_return_backtest``, plus both CSV matrices, under ``forest``.
    """
    return _build_prediction_report(
        Study.at(spark, data_dir, out_dir, settings).backtest(FOREST)
    )


def svr_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Like ``forest_backtest``, but uses support vector regression and writes under ``svr``."""
    return _build_prediction_report(
        Study.at(spark, data_dir, out_dir, settings).backtest(SVR)
    )


def run_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = STANDARD_STUDY,
) -> DataFrame:
    """Run the benchmark report, the hold-out report and all four backtests, returning one row per strategy.

    Rerunning with the same ``out_dir`` resumes after the last completed table.
    """
    return Study.at(spark, data_dir, out_dir, settings, resume=True).run()
