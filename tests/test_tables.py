"""Tests for stored tables: atomic writes, upserts, and resuming interrupted merges."""

import pytest
from pyspark.sql.functions import lit

from factorloom.plans import panels_sql, upkeep
from factorloom.sources import tables
from factorloom.sources.inputs import read_input
from factorloom.sources.tables import OutputFolder
from tests.support import Stopped, assert_same_rows, sql, inject_write_failure, stored


def test_incomplete_write_is_ignored_and_no_files_are_deleted(
    spark, tmp_path, monkeypatch
):
    table = OutputFolder.at(spark, tmp_path).table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    inject_write_failure(monkeypatch, "numbers")
    with pytest.raises(Stopped):
        table.write(spark.range(4))
    assert table.read().count() == 3
    files_before = set(tmp_path.rglob("*"))
    table.write(spark.range(5))
    assert table.read().count() == 5 and files_before < set(tmp_path.rglob("*"))


def test_upserts_and_deletes_apply_in_order_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table, expected = OutputFolder.at(spark, tmp_path).table("steps", key=["id"]), {}
    for step, (start_id, deleted_id) in enumerate(
        [(0, 9), (2, 0), (0, 4), (3, 1), (1, 5)]
    ):
        updates_df = spark.range(start_id, start_id + 3).select(
            lit(step).alias("step"), "id"
        )
        table.upsert(
            updates_df, f"step{step}", removed=spark.range(deleted_id, deleted_id + 1)
        )
        expected |= dict.fromkeys(range(start_id, start_id + 3), step)
        expected.pop(deleted_id, None)
        assert sorted(table.read().collect()) == sorted(
            (step, key) for key, step in expected.items()
        )
    assert len(list(tmp_path.glob("steps/*-full-*"))) == 2
    assert table.has_applied("step1") and not table.has_applied("step5")


def test_interrupted_merge_resumes_and_replay_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inject_write_failure(monkeypatch, "panel", "delivery2")
    with pytest.raises(Stopped):
        upkeep.merge_panel_deliveries(spark, awkward_dir, tmp_path)
    report = sql(panels_sql.DELIVERY_REPORT, awkward_dir)
    assert (
        len(stored(spark, tmp_path, "panel"))
        == report.set_index("delivery").n_stored[1]
    )

    assert_same_rows(
        upkeep.merge_panel_deliveries(spark, awkward_dir, tmp_path), report
    )
    assert len(stored(spark, tmp_path, "rejected_rows")) == report.n_rejected.sum()

    replayed_df = read_input(spark, awkward_dir, "factor_panel").where(
        "year(loaded_on) < 2018"
    )
    upkeep.merge_delivery(replayed_df, 4, OutputFolder.at(spark, tmp_path))
    assert_same_rows(
        stored(spark, tmp_path, "panel"), sql(panels_sql.CLEAN_PANEL, awkward_dir)
    )
