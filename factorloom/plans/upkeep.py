"""Jobs that incrementally update a stored panel and its models as late and restated rows arrive."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from factorloom.operators import changes, linear, panel
from factorloom.operators.panel import PANEL_KEY
from factorloom.plans.models import ModelInputs
from factorloom.session import run_concurrently, materialize
from factorloom.sources.inputs import read_input
from factorloom.sources.tables import OutputFolder, Table

# Start date of each feed delivery after the first.
DELIVERY_STARTS = (date(2018, 1, 1), date(2019, 1, 1), date(2020, 1, 1))


def merge_delivery(df: DataFrame, number: int, out: OutputFolder) -> None:
    """Upsert one delivery into ``panel``, logging its counts to ``deliveries`` and invalid rows to ``rejected_rows``.

    The panel is updated last and atomically, so a run interrupted at any point can be safely retried.
    """
    batch_id = f"delivery{number}"
    incoming_df = panel.build_clean_panel(df)
    rejected_df = panel.find_missing_key_rows(df)
    table = out.table("panel", incoming_df.schema, PANEL_KEY)
    if table.has_applied(batch_id):
        return
    stored_df = table.read()
    n_rows, n_rejected, n_existing = run_concurrently(
        out.spark, [df.count, rejected_df.count, stored_df.count]
    )
    diff_df = materialize(changes.classify_changes(incoming_df, stored_df, ["row_id"]))
    change_counts = [
        count_if(col("effect") == effect).alias(f"n_{effect}")
        for effect in changes.CHANGE_TYPES
    ]
    report_df = diff_df.agg(*change_counts).select(
        lit(number).alias("delivery"),
        lit(n_rows).cast("long").alias("n_rows"),
        lit(n_rejected).cast("long").alias("n_rejected"),
        "*",
        (col("n_inserted") + n_existing).alias("n_stored"),
    )
    out.table("rejected_rows").append(rejected_df, batch_id)
    out.table("deliveries").append(report_df, batch_id)
    table.upsert(changes.filter_changed_rows(diff_df), batch_id)


def merge_panel_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored ``panel`` one delivery at a time, and return row counts per delivery.

    Rerunning with the same ``out_dir`` skips deliveries that have already been applied.
    """
    out = OutputFolder.at(spark, out_dir)
    feed_df = read_input(spark, data_dir, "factor_panel")
    for number, (start, end) in enumerate(pairwise([None, *DELIVERY_STARTS, None])):
        remaining_df = feed_df.where(col("loaded_on") >= start) if start else feed_df
        merge_delivery(
            remaining_df.where(col("loaded_on") < end) if end else remaining_df,
            number,
            out,
        )
    return out.table("deliveries").read()


def refresh_models(feed_df: DataFrame, table: Table) -> DataFrame:
    """Sync a table of per-fold linear models with the feed, fitting only new or changed folds.

    Returns each fold's ``action``: ``added``, ``refitted`` or ``kept``. If no fold changed, nothing
    is written.
    """
    data = ModelInputs(feed_df)
    current_df = materialize(
        changes.with_fingerprint(data.folds, data.rows, data.features)
    )
    if not table.exists():
        table.write(linear.fit_linear(data.rows, current_df, data.features))
        return current_df.select("train_start", lit("added").alias("action"))

    stored_df = table.read()
    fold = struct(*current_df.columns)
    action = (
        when(isnull("before"), "added")
        .when(col("before.fingerprint") != col("fingerprint"), "refitted")
        .otherwise("kept")
    )
    previous_df = stored_df.select(
        "train_start", fold.alias("before"), "features", "coefs"
    )
    diff_df = materialize(
        current_df.join(previous_df, "train_start", "left").withColumn("action", action)
    )
    stale_df = diff_df.where("action != 'kept'").select(*current_df.columns)
    # Fold metadata can change even when the model does not: the fold may no longer be final.
    metadata_updates_df = (
        diff_df.where("action = 'kept'")
        .where(col("before") != fold)
        .select(*stored_df.columns)
    )
    upserts_df = linear.fit_linear(data.rows, stale_df, data.features).unionByName(
        metadata_updates_df
    )
    deletes_df = stored_df.join(diff_df, "train_start", "left_anti")
    if not (upserts_df.isEmpty() and deletes_df.isEmpty()):
        table.upsert(upserts_df, removed=deletes_df)
    return diff_df.select("train_start", "action")


def refresh_fold_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh ``linear_models`` from the full feed and return the coefficients with each fold's ``action``.

    If the table does not exist, it is first initialized from the feed's first delivery.
    """
    table = OutputFolder.at(spark, out_dir).table("linear_models", key=["train_start"])
    feed_df = read_input(spark, data_dir, "factor_panel")
    if not table.exists():
        refresh_models(feed_df.where(col("loaded_on") < DELIVERY_STARTS[0]), table)
    actions_df = refresh_models(feed_df, table)
    terms_df = linear.explode_coefficients(table.read()).join(actions_df, "train_start")
    return terms_df.select("train_start", "feature", "test_month", "coef", "action")
