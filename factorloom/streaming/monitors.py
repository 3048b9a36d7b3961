"""Streaming portfolio returns, drawdowns and forecast errors, updated as results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, isnotnull, lit, struct, try_divide
from pyspark.sql.types import StructType

from factorloom.operators import changes, forecasts, holdings, performance
from factorloom.operators.skew import OrderedGroups, broadcast_if_small, join_skew_aware
from factorloom.session import materialize
from factorloom.sources.tables import OutputFolder
from factorloom.streaming.live_table import LiveTable

RETURN_SCHEMA = (
    "portfolio_id long, month_end date, n_returns long, total double, ret double"
)
DRAWDOWN_SCHEMA = """series_id long, n long, last_date date, last_row_id long, last_drawdown double,
    peak_ret double, max_drawdown double"""


def live_portfolio_returns(
    asset_returns: DataFrame, holdings_df: DataFrame, out: OutputFolder
) -> LiveTable:
    """Maintain ``portfolio_returns``, the running mean return for each portfolio and month in ``holdings_df``."""
    key = ["portfolio_id", "month_end"]
    table = out.table("portfolio_returns", StructType.fromDDL(RETURN_SCHEMA), key)
    holdings_df = materialize(holdings_df)

    def process_batch(returns: DataFrame, batch_label: str) -> None:
        if table.has_applied(batch_label):
            return
        monthly_results = holdings.compute_monthly_results(
            changes.filter_to_matching_months(holdings_df, returns),
            returns,
            ["portfolio_id"],
        )
        batch_totals = materialize(
            monthly_results.where("matched").select(*key, "n_returns", "total")
        )
        combined = batch_totals.unionByName(
            changes.filter_to_matching_keys(table.read(), batch_totals, key).drop("ret")
        )
        totals = combined.groupBy(*key).agg(
            F.sum("n_returns").alias("n_returns"), F.sum("total").alias("total")
        )
        table.upsert(
            totals.withColumn("ret", try_divide("total", "n_returns")), batch_label
        )

    return LiveTable.fed_by(
        holdings.clean_asset_returns(asset_returns), table, process_batch
    )


def _update_drawdown_state(
    batch: DataFrame, state: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the updated drawdown state for each series in a batch.

    If all of a series' new rows follow its stored ones, its history is summarized by one row holding its peak.
    Only series with late-arriving rows are recomputed from their full history.
    """
    earliest = batch.groupBy("series_id").agg(
        F.min(struct("ret_date", "row_id")).alias("earliest")
    )
    is_late = expr("earliest < struct(last_date as ret_date, last_row_id as row_id)")
    affected_state = materialize(
        state.join(earliest, "series_id").withColumn("is_late", is_late)
    )
    late_series = affected_state.where("is_late").select("series_id")
    if not late_series.isEmpty():
        batch = batch.unionByName(
            join_skew_aware(
                history, broadcast_if_small(late_series), ["series_id"], "left_semi"
            )
        )
    summary_rows = affected_state.where("not is_late").selectExpr(
        "series_id",
        "last_date as ret_date",
        "last_row_id as row_id",
        "peak_ret as ret",
        "n",
        "max_drawdown",
    )
    combined = batch.withColumn("n", lit(1)).unionByName(
        summary_rows, allowMissingColumns=True
    )

    drawdowns = performance.with_drawdown(
        OrderedGroups.of(combined, ["series_id"], ["ret_date", "row_id"])
    )
    latest = F.max(struct("ret_date", "row_id", "drawdown"))
    return drawdowns.rows.groupBy("series_id").agg(
        F.sum("n").alias("n"),
        latest["ret_date"].alias("last_date"),
        latest["row_id"].alias("last_row_id"),
        latest["drawdown"].alias("last_drawdown"),
        F.max("ret").alias("peak_ret"),
        F.max(greatest("drawdown", "max_drawdown")).alias("max_drawdown"),
    )


def live_drawdowns(series_returns: DataFrame, out: OutputFolder) -> LiveTable:
    """Maintain each series' current and maximum drawdown in ``drawdowns``, and its returns in ``history``."""
    returns = performance.clean_series_returns(series_returns).where(isnotnull("ret"))
    history = out.table("history", returns.schema)
    table = out.table("drawdowns", StructType.fromDDL(DRAWDOWN_SCHEMA), ["series_id"])

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        if not table.has_applied(batch_label):
            table.upsert(
                _update_drawdown_state(batch, table.read(), history.read()), batch_label
            )
        history.append(batch, batch_label)

    return LiveTable.fed_by(returns, table, process_batch)


def live_score_errors(model_scores: DataFrame, out: OutputFolder) -> LiveTable:
    """Maintain ``score_errors``, each strategy's error metrics over all forecasts. State is one row per strategy."""
    scores = forecasts.clean_scores(model_scores)
    last_date = F.max("score_date").alias("last_date")
    errors = forecasts.compute_error_metrics(
        scores, ["strategy_id"], "outcome", "score", last_date
    )
    table = out.table("score_errors", errors.schema, ["strategy_id"])
    return LiveTable.fed_by(errors, table, table.upsert, mode="update")
