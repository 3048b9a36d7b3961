"""Support vector regression (SVR) with a Gaussian kernel, trained for all folds at once.

A model is a weighted sum of kernels centred on *landmarks* sampled from its training rows (Williams
and Seeger, 2001), fitted to all training rows. It minimises the primal SVR objective with damped
Newton steps on a smoothed loss (Chapelle, 2007). Each step is one pass over cached row blocks shared
by overlapping folds. Only model-sized partial sums are shuffled, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline_outer,
    sort_array,
    struct,
    var_pop,
    year,
)

from factorloom.functions.kernels import (
    OptimizerState,
    Kernel,
    newton_step,
    partial_sums,
)
from factorloom.functions.values import deterministic_uniform, name_array, number_array
from factorloom.operators.blocks import (
    CogroupedTables,
    first_value,
    sort_block,
    columns_to_matrix,
    per_group,
    round_robin_partition_id,
)
from factorloom.operators.folds import (
    FOLD_KEY,
    FOLD_SCHEMA,
    filter_to_training_months,
    get_test_rows,
    get_training_rows,
)
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.skew import (
    count_rows_per_group,
    sample_per_group,
    top_per_group,
)
from factorloom.session import block_rows, get_shuffle_partitions

MODEL_SCHEMA = (
    f"{FOLD_SCHEMA}, gamma double, landmarks array<double>, weights array<double>"
)
BLOCK_KEY = ("year", "shard")
BLOCK_TASK_KEY = (*BLOCK_KEY, "task")
ROW_ORDER = ("month_end", "ticket")
# Maximum number of shards per year whose partial sums are merged by a single task.
FAN_IN = 32

Fold = tuple[date, date]


@dataclass(frozen=True)
class SvrSettings:
    """SVR hyperparameters and solver settings.

    ``cost`` and ``epsilon`` define the model; more landmarks improve the kernel approximation.
    A fit converges when the relative change in its objective over one pass is below ``tolerance``.
    An error is raised if it has not converged after ``max_passes``.
    """

    cost: float = 1.0
    epsilon: float = 0.1
    n_landmarks: int = 128
    seed: int = 42
    tolerance: float = 3e-4
    max_passes: int = 200


DEFAULT_SVR_SETTINGS = SvrSettings()
# Hold-out runs fit a few models rather than hundreds, so they can afford a more accurate approximation.
HOLDOUT_SVR_SETTINGS = SvrSettings(n_landmarks=512, tolerance=1e-4)


def _compute_fold_moments(
    rows: DataFrame, folds: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each fold's training label mean and variance, and the pooled variance of all its feature values."""
    moments = ", ".join(
        f"struct(avg(`{name}`) as x, var_pop(`{name}`) as xx)" for name in features
    )
    monthly_stats = rows.groupBy("month_end").agg(
        count("*").alias("n"),
        avg("label").alias("y"),
        var_pop("label").alias("yy"),
        expr(f"array({moments})")
        .cast("array<struct<x: double, xx: double>>")
        .alias("moments"),
    )
    monthly_stats = monthly_stats.select(
        "month_end", "n", "y", "yy", inline_outer("moments")
    )

    def pooled_variance(mean: str, variance: str):
        between_variance = (
            f"sum(n * {mean} * {mean}) / sum(n) - pow(sum(n * {mean}) / sum(n), 2)"
        )
        clamped_variance = (
            f"if(min({mean}) < max({mean}), greatest({between_variance}, 0), 0)"
        )
        return expr(f"zeroifnull(sum(n * {variance}) / sum(n) + {clamped_variance})")

    return (
        get_training_rows(monthly_stats, folds)
        .groupBy(*FOLD_KEY)
        .agg(
            expr("sum(n * y) / sum(n)").alias("label_mean"),
            pooled_variance("y", "yy").alias("label_variance"),
            pooled_variance("x", "xx").alias("feature_variance"),
        )
    )


def _sample_landmarks(
    points: DataFrame, folds: DataFrame, settings: SvrSettings
) -> DataFrame:
    """Randomly sample distinct training points for each fold from a per-month candidate sample."""
    keyed_points = points.withColumn(
        "ticket", deterministic_uniform(settings.seed, *PANEL_KEY)
    )
    month_counts = broadcast(count_rows_per_group(points, ["month_end"]))
    candidates = sample_per_group(
        keyed_points, ["month_end"], col("ticket"), settings.n_landmarks, month_counts
    )
    distinct = (
        get_training_rows(candidates, folds)
        .groupBy(*FOLD_KEY, "point")
        .agg(F.min("ticket").alias("ticket"))
    )
    sampled = top_per_group(
        distinct, FOLD_KEY, ["ticket", "point"], settings.n_landmarks
    )
    landmarks = sort_array(collect_list(struct("rank", "point")))["point"]
    return sampled.groupBy(*FOLD_KEY).agg(landmarks.alias("landmarks"))


def _round_for_determinism(aggregate: float) -> float:
    """Round off the digits that depend on summation order, so that initialisation is reproducible."""
    return float(f"{aggregate:.11g}")


def _initialize_models(
    rows: DataFrame, folds: DataFrame, features: Sequence[str], settings: SvrSettings
) -> dict[Fold, tuple[Kernel, OptimizerState]]:
    """Initialise each fold's model to predict its mean label.

    Collecting to the driver is safe: model size is fixed, and the calendar bounds the number of folds.
    """
    points = rows.select(*PANEL_KEY, "label", number_array(features).alias("point"))
    models = {}
    for fold in (
        _sample_landmarks(points, folds, settings)
        .join(_compute_fold_moments(rows, folds, features), list(FOLD_KEY))
        .collect()
    ):
        gamma = (
            1 / (len(features) * fold.feature_variance)
            if fold.feature_variance > 0
            else 1.0
        )
        weights = np.append(
            np.zeros(len(fold.landmarks)), _round_for_determinism(fold.label_mean)
        )
        models[fold.train_start, fold.test_month] = (
            Kernel(_round_for_determinism(gamma), np.array(fold.landmarks)),
            OptimizerState(
                weights,
                smoothing=_round_for_determinism(math.sqrt(fold.label_variance)) / 2,
            ),
        )
    return models


def _run_newton_pass(
    blocks: DataFrame,
    n_shards: int,
    features: Sequence[str],
    models: dict[Fold, tuple[Kernel, OptimizerState]],
    settings: SvrSettings,
) -> DataFrame:
    """Compute each model's ``objective`` and ``mean_error`` at its trial weights, and its next Newton ``step``."""

    def compute_block_sums(block: pa.Table):
        block = sort_block(block, ROW_ORDER)
        months = block["month_end"].to_numpy()
        labels = block["label"].to_numpy()
        points = columns_to_matrix(block, features)
        sums = {}
        for fold, model in models.items():
            train_slice = slice(*np.searchsorted(months, np.array(fold, months.dtype)))
            if train_slice.start < train_slice.stop:
                sums[fold] = partial_sums(
                    points[train_slice], labels[train_slice], *model, settings.epsilon
                ).tobytes()
        return (
            dict(zip(FOLD_KEY, zip(*sums)), sums=list(sums.values())) if sums else None
        )

    def sum_partials(partials: pa.Table) -> np.ndarray:
        return sum(
            np.frombuffer(packed.as_buffer())
            for packed in sort_block(partials, BLOCK_KEY)["sums"]
        )

    def merge_shards(partials: pa.Table):
        return {
            "shard": [first_value(partials, "bundle")],
            "sums": [sum_partials(partials).tobytes()],
        }

    def solve_newton_step(partials: pa.Table):
        kernel, state = models[tuple(first_value(partials, name) for name in FOLD_KEY)]
        objective, mean_error, step = newton_step(
            sum_partials(partials), kernel, state.trial, settings.cost
        )
        return {"objective": [objective], "mean_error": [mean_error], "step": [step]}

    partials = per_group(
        blocks, BLOCK_TASK_KEY, compute_block_sums, f"{FOLD_SCHEMA}, sums binary"
    ).drop("task")
    while n_shards > FAN_IN:
        bucketed = partials.withColumn("bundle", expr(f"shard div {FAN_IN}"))
        partials = per_group(
            bucketed,
            [*FOLD_KEY, "year", "bundle"],
            merge_shards,
            "shard long, sums binary",
        ).drop("bundle")
        n_shards = math.ceil(n_shards / FAN_IN)
    return per_group(
        partials,
        FOLD_KEY,
        solve_newton_step,
        "objective double, mean_error double, step array<double>",
    )


def fit_svr(
    rows: DataFrame,
    folds: DataFrame,
    features: Sequence[str],
    settings: SvrSettings = DEFAULT_SVR_SETTINGS,
) -> DataFrame:
    """Fit a model for each fold with training rows, returning ``gamma``, ``landmarks``, ``weights`` and ``features``."""
    spark = rows.sparkSession
    rows = filter_to_training_months(rows, folds)
    models = unconverged = _initialize_models(
        rows, folds.select(*FOLD_KEY), features, settings
    )

    n_shards = math.ceil(
        (folds.agg(F.max("n_train")).first()[0] or 1) / block_rows(spark)
    )
    random_key = deterministic_uniform(settings.seed + 1, *PANEL_KEY)
    block_columns = [
        year("month_end").alias("year"),
        floor(random_key * n_shards).alias("shard"),
    ]
    blocks = rows.select(
        *block_columns, "month_end", random_key.alias("ticket"), "label", *features
    )
    n_tasks = get_shuffle_partitions(spark)
    blocks = blocks.withColumn("task", round_robin_partition_id(BLOCK_KEY, n_tasks))
    # Unlike a checkpoint, a cache preserves the partitioning; lost partitions are recomputed from ``rows``.
    blocks = (
        blocks.repartitionById(n_tasks, "task")
        .sortWithinPartitions(*BLOCK_TASK_KEY, *ROW_ORDER)
        .persist()
    )
    try:
        for _ in range(settings.max_passes):
            if not unconverged:
                break
            for result in _run_newton_pass(
                blocks, n_shards, features, unconverged, settings
            ).collect():
                _, state = models[result.train_start, result.test_month]
                state.advance(
                    result.objective,
                    result.mean_error,
                    np.array(result.step),
                    settings.tolerance,
                )
            unconverged = {
                fold: model for fold, model in models.items() if not model[1].done
            }
    finally:
        blocks.unpersist()
    if unconverged:
        raise RuntimeError(
            f"{len(unconverged)} support-vector fits did not converge in {settings.max_passes} passes."
        )

    columns = {
        "train_start": [start for start, _ in models],
        "test_month": [month for _, month in models],
        "gamma": [kernel.gamma for kernel, _ in models.values()],
        "landmarks": [kernel.landmarks.ravel() for kernel, _ in models.values()],
        "weights": [state.best for _, state in models.values()],
    }
    fitted = spark.createDataFrame(pa.table(columns), MODEL_SCHEMA)
    return fitted.withColumn("features", name_array(features))


def score_svr(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``gamma`` and ``prediction`` to rows keyed by fold. Rows whose fold has no model are dropped."""

    def score_block(block: pa.Table, model: pa.Table) -> pa.Table | None:
        if not model.num_rows:
            return None
        gamma = first_value(model, "gamma")
        features = first_value(model, "features")
        landmarks, weights = (
            model[name][0].values.to_numpy() for name in ("landmarks", "weights")
        )
        kernel = Kernel(gamma, landmarks.reshape(len(weights) - 1, len(features)))
        block = block.append_column("gamma", pa.repeat(gamma, len(block)))
        return block.append_column(
            "prediction", [kernel.predict(columns_to_matrix(block, features), weights)]
        )

    cogrouped = CogroupedTables(rows, models, FOLD_KEY).split_left(PANEL_KEY)
    scored = cogrouped.extend_left(score_block, "gamma double, prediction double")
    return scored.selectExpr(*rows.columns, "gamma", "prediction")


def forecast_svr(
    rows: DataFrame,
    folds: DataFrame,
    features: Sequence[str],
    settings: SvrSettings = DEFAULT_SVR_SETTINGS,
) -> DataFrame:
    """Fit every fold and score its test month."""
    return score_svr(
        get_test_rows(rows, folds), fit_svr(rows, folds, features, settings)
    ).drop("gamma")
