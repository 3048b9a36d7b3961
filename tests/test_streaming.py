"""Test that streaming jobs match batch results with out-of-order input and after mid-batch failures."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from factorloom.plans import ingest_sql, panels_sql, series_sql, streams
from factorloom.sources.inputs import stream_input
from factorloom.sources.tables import OutputFolder
from factorloom.streaming import panels
from tests import made_up
from tests.support import assert_same_rows, sql, inject_write_failure, stored
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB

# Each job's source table, then the tables that get an injected write failure in the second and third micro-batch.
STREAMS = {
    streams.stream_factor_files: ("factor_lines", "factors", "waiting_lines"),
    streams.stream_panel_upsert: ("factor_panel", "rejected_rows", "panel"),
    streams.stream_forward_labels: ("factor_panel", "observations", "labels"),
    streams.stream_model_scoring: ("factor_panel", "predictions"),
    streams.stream_portfolio_returns: ("asset_returns", "portfolio_returns"),
    streams.stream_drawdown_monitor: ("series_returns", "history", "drawdowns"),
    streams.stream_score_errors: ("model_scores", "score_errors"),
}
UNLOADED_LINES_SQL = f"({ingest_sql.FACTOR_LINE_STATUSES}) WHERE problem != 'skipped'"
CAN_VALIDATE_PREDICATE = "(names IS NOT NULL OR problem = 'short')"
SIDE_OUTPUT_SQL = {
    streams.stream_factor_files: {
        "rejected_factor_lines": f"file_id, line_no, fate reason FROM {UNLOADED_LINES_SQL} AND {CAN_VALIDATE_PREDICATE}",
        "waiting_lines": f"file_id, line_no, line FROM {UNLOADED_LINES_SQL} AND NOT {CAN_VALIDATE_PREDICATE}",
    },
    streams.stream_panel_upsert: {
        "rejected_rows": f"row_id, problem FROM ({panels_sql.KEY_VIOLATIONS}) WHERE winner_row_id IS NULL",
    },
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_matches_batch_with_out_of_order_input_failures_and_replay(
    spark, tmp_path, monkeypatch, job
):
    (source, *failing_tables), tables = (
        STREAMS[job],
        made_up.generate_edge_case_tables(),
    )
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    rows = tables.pop(source)
    random.Random(5).shuffle(rows)
    for name, static_rows in tables.items():
        made_up.write_parquet(data_dir / f"{name}.parquet", name, static_rows)

    for batch_id in range(3):
        made_up.write_parquet(
            data_dir / f"{source}.parquet" / f"{batch_id}.parquet",
            source,
            rows[batch_id::3],
        )
        if 0 < batch_id <= len(failing_tables):
            inject_write_failure(
                monkeypatch, failing_tables[batch_id - 1], f"batch{batch_id}"
            )
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(spark, str(data_dir), out_dir)
        job(spark, str(data_dir), out_dir)
    # Delete the last commit log entry so Spark replays that batch against tables that already contain it.
    for commit_file in out_dir.glob("*/_progress/commits/*2*"):
        commit_file.unlink()

    assert_same_rows(
        job(spark, str(data_dir), out_dir), sql(REFERENCE_SQL_BY_JOB[job], data_dir)
    )
    for name, select_body in SIDE_OUTPUT_SQL.get(job, {}).items():
        expected = sql(f"SELECT {select_body}", data_dir)
        assert_same_rows(stored(spark, out_dir, name)[list(expected)], expected)


def test_drawdowns_resume_from_previous_peak_with_in_order_input(
    spark, tmp_path, small_blocks
):
    rows = sorted(
        made_up.generate_edge_case_tables()["series_returns"],
        key=lambda row: (row[2] or date.min, row[0]),
    )
    for start in range(0, len(rows), 250):
        batch_path = tmp_path / f"series_returns.parquet/{start}.parquet"
        made_up.write_parquet(batch_path, "series_returns", rows[start : start + 250])
        drawdowns = streams.stream_drawdown_monitor(
            spark, str(tmp_path), tmp_path / "out"
        )
        assert_same_rows(drawdowns, sql(series_sql.LATEST_DRAWDOWNS, tmp_path))


def test_running_query_updates_and_retracts_labels(spark, tmp_path):
    (tmp_path / "factor_panel.parquet").mkdir()
    feed = stream_input(spark, str(tmp_path), "factor_panel")
    label_stream = panels.live_labels(feed, OutputFolder.at(spark, tmp_path / "out"))
    query = label_stream.start("100 milliseconds")

    def ingest_and_get_labels(row_id, month, score):
        row = (row_id, date(2020, 1, 1), "ALPHA_1", date(2004, month, 15), score)
        made_up.write_parquet(tmp_path / "arriving", "factor_panel", [row])
        (tmp_path / "arriving").rename(
            tmp_path / f"factor_panel.parquet/{row_id}.parquet"
        )
        query.processAllAvailable()
        return {
            row.month_end.month: row.label
            for row in label_stream.table.read().collect()
        }

    try:
        assert ingest_and_get_labels(1, 1, 10.0) == {}
        assert ingest_and_get_labels(2, 4, 40.0) == {1: 40.0}
        assert ingest_and_get_labels(3, 2, 20.0) == {1: 20.0, 2: 40.0}
        assert ingest_and_get_labels(4, 2, None) == {2: 40.0}
    finally:
        query.stop()
