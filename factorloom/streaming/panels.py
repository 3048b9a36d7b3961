"""Streaming panels, labels and model scores, updated as factor deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from factorloom.operators import changes, linear, panel
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.skew import latest_per_key
from factorloom.session import materialize
from factorloom.sources import factor_files
from factorloom.sources.factor_files import (
    DELIVERY_ORDER,
    STANDARD_LAYOUT,
    FactorLayout,
)
from factorloom.sources.tables import OutputFolder
from factorloom.streaming.live_table import LiveTable

LABEL_SCHEMA = "security_id string, month_end date, label double, label_month date"


def live_factor_files(
    lines: DataFrame, out: OutputFolder, layout: FactorLayout = STANDARD_LAYOUT
) -> LiveTable:
    """Maintain ``factors``, the typed panel parsed from factor file lines, and ``rejected_factor_lines``.

    Lines that arrive before their file's header are buffered in ``waiting_lines`` until it is in ``headers``,
    unless they are too short for any header. The buffer is written last, so a batch retried after a partial
    failure sees the same pending lines.
    """
    factors = out.table("factors", layout.panel_schema, PANEL_KEY)
    rejected = out.table("rejected_factor_lines")
    headers = out.table("headers", lines.schema)
    pending = out.table("waiting_lines", lines.schema)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        if pending.has_applied(batch_label):
            return
        headers.append(factor_files.get_header_lines(batch), batch_label)
        parsed_headers = factor_files.parse_headers(headers.read(), layout)
        body = factor_files.get_body_lines(batch).unionByName(pending.read())
        parsed = materialize(factor_files.parse_lines(body, parsed_headers, layout))
        can_validate = col("has_header") | (col("reason") == "short")
        rejected.append(
            factor_files.get_rejected_lines(parsed.where(can_validate)), batch_label
        )
        incoming = materialize(factor_files.build_typed_panel(parsed, layout))
        factors.upsert(
            changes.filter_changed_rows(
                changes.classify_changes(incoming, factors.read(), DELIVERY_ORDER)
            ),
            batch_label,
        )
        pending.write(parsed.where(~can_validate).select(*lines.columns), batch_label)

    return LiveTable.fed_by(lines, factors, process_batch)


def live_panel(feed: DataFrame, out: OutputFolder) -> LiveTable:
    """Maintain ``panel``, the latest row and ``n_versions`` per security and month, and ``rejected_rows``."""
    value_cols = panel.get_value_columns(feed)

    def extract_versions(df: DataFrame) -> DataFrame:
        return panel.extract_observations(df).selectExpr(
            *PANEL_KEY, "row_id", "1L as n_versions", *value_cols
        )

    table = out.table("panel", extract_versions(feed).schema, PANEL_KEY)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        if table.has_applied(batch_label):
            return
        out.table("rejected_rows").append(
            panel.find_missing_key_rows(batch), batch_label
        )
        incoming = extract_versions(batch)
        existing = changes.filter_to_matching_keys(table.read(), incoming, PANEL_KEY)
        merged = (
            incoming.unionByName(existing)
            .groupBy(*PANEL_KEY)
            .agg(
                F.max("row_id").alias("row_id"),
                F.sum("n_versions").alias("n_versions"),
                max_by(struct(*value_cols), "row_id").alias("latest"),
            )
        )
        table.upsert(
            merged.select(*PANEL_KEY, "row_id", "n_versions", "latest.*"), batch_label
        )

    return LiveTable.fed_by(feed, table, process_batch)


def live_labels(
    feed: DataFrame, out: OutputFolder, target: str = "ret_score"
) -> LiveTable:
    """Maintain ``labels``, the next value of ``target`` for each security and month, as soon as it is available.

    Target values are stored in ``observations``. Each security in a batch is relabelled from the observation
    preceding its earliest month in that batch. Only inserted, updated or deleted labels are written.
    """
    feed = feed.select("row_id", "security_id", "obs_date", target)
    observations = out.table(
        "observations", panel.extract_observations(feed).schema, PANEL_KEY
    )
    labels = out.table("labels", StructType.fromDDL(LABEL_SCHEMA), PANEL_KEY)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        incoming = materialize(panel.build_clean_panel(batch))
        classified = changes.classify_changes(incoming, observations.read(), ["row_id"])
        observations.upsert(changes.filter_changed_rows(classified), batch_label)
        start_months = incoming.groupBy("security_id").agg(
            F.min("month_end").alias("since")
        )
        # Use a literal for the batch's first month so that predicate pushdown can skip earlier months.
        first_month = lit(incoming.agg(F.min("month_end")).first()[0])
        history = observations.read().join(start_months, "security_id")
        preceding_rows = latest_per_key(
            history.where("month_end < since"), ["security_id"], ["month_end"]
        )
        affected = (
            history.where(col("month_end") >= first_month)
            .where("month_end >= since")
            .unionByName(preceding_rows)
        )
        recent_labels = labels.read().where(col("label_month") >= first_month)
        old_labels = (
            recent_labels.join(start_months, "security_id")
            .where("label_month >= since")
            .drop("since")
        )
        new_labels = materialize(
            panel.build_forward_labels(affected, [target]).select(*old_labels.columns)
        )
        changed = new_labels.join(old_labels, old_labels.columns, "left_anti")
        deleted = old_labels.join(new_labels, list(PANEL_KEY), "left_anti")
        labels.upsert(changed, batch_label, removed=deleted)

    return LiveTable.fed_by(feed, labels, process_batch)


def live_model_scores(
    feed: DataFrame, model_terms: DataFrame, out: OutputFolder
) -> LiveTable:
    """Maintain ``predictions`` by scoring every row, including redeliveries, with each stored model for its month."""
    scored = linear.score_with_stored_models(
        panel.extract_observations(feed), model_terms
    )
    predictions = scored.select("row_id", "model_name", *PANEL_KEY, "prediction")
    table = out.table("predictions", predictions.schema)
    return LiveTable.fed_by(predictions, table, table.append)
