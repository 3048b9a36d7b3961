"""Change detection: classify incoming rows against stored rows and identify outdated models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from factorloom.operators.folds import get_training_rows
from factorloom.operators.panel import PANEL_KEY

CHANGE_TYPES = ("inserted", "updated", "stale")


def filter_to_matching_months(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Filter stored rows to the months in ``incoming_df``, using a predicate that allows Parquet file skipping."""
    months = incoming_df.agg(collect_set("month_end")).first()[0]
    return stored_df.where(col("month_end").isin(months))


def filter_to_matching_keys(
    stored_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter stored rows to the keys in ``incoming_df``. ``key_cols`` must include the month."""
    return filter_to_matching_months(stored_df, incoming_df).join(
        incoming_df.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )


def classify_changes(
    incoming_df: DataFrame, stored_df: DataFrame, precedence_cols: Sequence[str]
) -> DataFrame:
    """Add an ``effect`` column marking each incoming panel row as ``inserted``, ``updated`` or ``stale``.

    A stored row is replaced only by one that ranks strictly higher on ``precedence_cols``, so upserts are
    idempotent and independent of arrival order.
    """
    stored_versions = filter_to_matching_months(stored_df, incoming_df).select(
        *PANEL_KEY, struct(*precedence_cols).alias("stored")
    )
    change_type = (
        when(isnull("stored"), "inserted")
        .when(struct(*precedence_cols) > col("stored"), "updated")
        .otherwise("stale")
    )
    return (
        incoming_df.join(stored_versions, list(PANEL_KEY), "left")
        .withColumn("effect", change_type)
        .drop("stored")
    )


def filter_changed_rows(classified_df: DataFrame) -> DataFrame:
    """Return the inserted and updated rows from the output of ``classify_changes``."""
    return classified_df.where(col("effect") != "stale").drop("effect")


def with_fingerprint(
    folds: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a ``fingerprint`` of each fold's training inputs that is independent of row order."""
    monthly_digests = df.groupBy("month_end").agg(
        bit_xor(xxhash64(*PANEL_KEY, "label", *features)).alias("digest")
    )
    fingerprint = concat_ws(
        ":", lit(",".join(features)), "n_train", F.hex(bit_xor("digest"))
    )
    return (
        get_training_rows(monthly_digests, folds)
        .groupBy(*folds.columns)
        .agg(fingerprint.alias("fingerprint"))
    )
