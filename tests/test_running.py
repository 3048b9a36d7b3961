"""Test job execution: the CLI, cluster configuration and query plan efficiency."""

from types import SimpleNamespace

import pytest

from factorloom import __main__ as command_line
from factorloom import session
from factorloom.plans import models, panels, series, series_sql
from factorloom.sources.tables import OutputFolder
from tests.support import assert_same_rows, sql, stored


def test_cli_writes_job_tables_and_result(spark, tiny_dir, tmp_path, capsys):
    command_line.main(["benchmark_report", "--data", tiny_dir, "--out", str(tmp_path)])
    assert "max_drawdown" in capsys.readouterr().out
    for name in ("result", "benchmark_report"):
        assert_same_rows(
            stored(spark, tmp_path, name), sql(series_sql.BENCHMARK_REPORT, tiny_dir)
        )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(command_line.JOBS) <= set(capsys.readouterr().out.split())


def test_output_defaults_to_checkpoint_dir(spark):
    assert OutputFolder.at(spark, None).path.startswith(
        session.get_checkpoint_dir(spark)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_forward_labels_prune_feature_columns_and_shuffle_once(spark, tiny_dir, capsys):
    panels.forward_labels(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "IsNotNull(obs_date)" in plan
        and "WindowGroupLimit" in plan
        and "f01" not in plan
    )
    assert plan.count(") Exchange") == 1


def test_holdout_scan_pushes_down_month_filter_and_prunes_columns(
    spark, tiny_dir, capsys
):
    inputs = models.ModelInputs.read(spark, tiny_dir)
    inputs.holdout_months.explain("formatted")
    plan = capsys.readouterr().out
    assert "In(month_end" in plan
    assert {name for name in inputs.candidates if f"{name}:double" in plan} == set(
        inputs.features
    )


def test_max_drawdowns_uses_single_shuffle(spark, tiny_dir, capsys):
    series.max_drawdowns(spark, tiny_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
