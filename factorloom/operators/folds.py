"""Time-based train/test folds over calendar months.

A fold trains on the months from ``train_start`` (inclusive) to ``test_month`` (exclusive) and is
tested on ``test_month``. Fold tables have a few rows per calendar month regardless of the number
of stocks, so they and small per-fold aggregates are always safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from factorloom.functions.dates import advance_month_ends, month_index, shift_months
from factorloom.session import materialize

FOLD_KEY = ("train_start", "test_month")
FOLD_SCHEMA = "train_start date, test_month date"

# Study defaults: walk-forward folds start strictly between the study dates and train for twelve
# months; hold-out folds start at two fixed month ends and train for two months.
STUDY_START = date(2003, 10, 1)
STUDY_END = date(2019, 1, 1)
TRAIN_MONTHS = 12
HOLDOUT_STARTS = (date(2002, 12, 31), date(2004, 9, 30))
HOLDOUT_MONTHS = 2


def _build_calendar(df: DataFrame) -> DataFrame:
    """Return a single row with ``last_month`` and a ``months`` array of per-month row counts."""
    counts = df.groupBy("month_end").agg(
        count("label").alias("n_labelled"), count("*").alias("n_rows")
    )
    months = collect_list(struct(*counts.columns))
    return counts.agg(months.alias("months"), F.max("month_end").alias("last_month"))


def _with_train_test_counts(folds: DataFrame) -> DataFrame:
    """Replace the calendar columns with each fold's ``n_train`` and ``n_test`` row counts."""

    def sum_counts(count_field: str, condition: str) -> Column:
        return expr(
            f"aggregate(months, 0L, (n, m) -> n + if({condition}, m.{count_field}, 0))"
        )

    n_train = sum_counts(
        "n_labelled", "m.month_end >= train_start and m.month_end < test_month"
    )
    n_test = sum_counts("n_rows", "m.month_end = test_month")
    return folds.withColumns({"n_train": n_train, "n_test": n_test}).drop(
        "months", "last_month"
    )


def _build_folds_from_starts(
    df: DataFrame, train_starts: Column, train_months: int
) -> DataFrame:
    """Build one fold per start date, capping the test month at the last month of the data."""
    folds = _build_calendar(df).withColumn("train_start", explode(train_starts))
    test_month = least(advance_month_ends("train_start", train_months), "last_month")
    return _with_train_test_counts(folds.withColumn("test_month", test_month))


def build_holdout_folds(
    df: DataFrame,
    train_starts: Sequence[date] = HOLDOUT_STARTS,
    train_months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Build one fold per start date, including folds with no rows."""
    return materialize(
        _build_folds_from_starts(df, lit(list(train_starts)), train_months)
    )


def build_walk_forward_folds(
    df: DataFrame,
    start: date = STUDY_START,
    end: date = STUDY_END,
    train_months: int = TRAIN_MONTHS,
    keep_short: bool = True,
) -> DataFrame:
    """Build one fold per month of data strictly between ``start`` and ``end``, if it has test rows.

    The bounds apply to ``train_start``. Folds truncated by the end of the data are all tested on its
    last month, or dropped if ``keep_short`` is False. ``is_final`` flags the fold with the latest
    start for each test month, which determines the portfolio holdings.
    """
    train_start = col("train_start")
    folds = _build_folds_from_starts(df, col("months.month_end"), train_months)
    folds = folds.where(
        (train_start > start) & (train_start < end) & (train_start < col("test_month"))
    ).where("n_test > 0")
    if not keep_short:
        folds = folds.where(
            col("test_month") == shift_months(train_start, train_months)
        )
    is_final = train_start == F.max(train_start).over(Window.partitionBy("test_month"))
    return materialize(folds.withColumn("is_final", is_final))


def build_trailing_folds(
    df: DataFrame, window_lengths: Sequence[int], first_month: date | None = None
) -> DataFrame:
    """Build one fold per test month and window length, trained on the immediately preceding months.

    All lengths share the same test months, starting ``max(window_lengths)`` months after ``first_month``
    (by default, the first month in ``df``). Folds without labelled training rows are dropped.
    """
    start_month = (
        array_min("months.month_end") if first_month is None else lit(first_month)
    )
    folds = (
        _build_calendar(df)
        .withColumn("test_month", explode("months.month_end"))
        .where(col("test_month") >= shift_months(start_month, max(window_lengths)))
        .withColumn("train_months", explode(lit(list(window_lengths))))
        .withColumn("train_start", shift_months("test_month", -col("train_months")))
    )
    return materialize(_with_train_test_counts(folds).where("n_train > 0"))


def build_latest_fold(df: DataFrame, train_months: int = TRAIN_MONTHS) -> DataFrame:
    """Build the fold tested on the last month in ``df``, provided it has labelled training rows."""
    fold_bounds = {
        "train_start": shift_months("last_month", -train_months),
        "test_month": col("last_month"),
    }
    return materialize(
        _with_train_test_counts(_build_calendar(df).withColumns(fold_bounds)).where(
            "n_train > 0"
        )
    )


def explode_fold_months(folds: DataFrame) -> DataFrame:
    """Explode each fold into one row per ``month_end``, with a ``role`` of ``train`` or ``test``."""
    train_months = greatest(
        month_index("test_month") - month_index("train_start"), lit(0)
    )
    months_before_test = col("_age")
    role = when(months_before_test == 0, "test").otherwise("train")
    fold_months = folds.withColumn("_age", explode(sequence(lit(0), train_months)))
    return fold_months.withColumns(
        {"month_end": shift_months("test_month", -months_before_test), "role": role}
    ).drop("_age")


def filter_to_fold_months(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Filter to the months used by any fold, with predicate pushdown. The calendar bounds the collected list."""
    months = (
        explode_fold_months(folds.select(*FOLD_KEY))
        .agg(collect_set("month_end"))
        .first()[0]
    )
    return df.where(col("month_end").isin(sorted(months)))


def assign_rows_to_folds(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Join each row to every fold that uses it, adding the fold's columns and the row's ``role``."""
    return df.join(broadcast(explode_fold_months(folds)), "month_end")


def get_training_rows(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Return each row once per fold that trains on its month."""
    return assign_rows_to_folds(df, folds).where(col("role") == "train").drop("role")


def filter_to_training_months(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Filter to labelled rows in any fold's training months, without duplicating them per fold."""
    months = (
        explode_fold_months(folds.select(*FOLD_KEY))
        .where(col("role") == "train")
        .select("month_end")
    )
    return df.where(isnotnull("label")).join(
        broadcast(months), "month_end", "left_semi"
    )


def get_test_rows(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Return each row once per fold that is tested on its month."""
    return df.join(
        broadcast(folds.withColumn("month_end", col("test_month"))), "month_end"
    )
