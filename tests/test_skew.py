"""Test that skewed groups are split across tasks and that sketches stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from factorloom.functions.values import deterministic_uniform
from factorloom.operators import ranking, skew
from factorloom.operators.blocks import CogroupedTables
from factorloom.plans import panels, panels_sql, scores, scores_sql
from factorloom.session import BLOCK_ROWS_CONF, BROADCAST_BYTES_CONF
from tests import brute_force
from tests.support import assert_same_rows, to_pandas, settings, sql, stored


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame where half the rows have key 0 and half of those share the same value."""
    df = spark.range(40000, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 997) as key",
        "double(if(id % 4 = 0, 7, hash(id) % 5000)) as value",
    )
    with settings(spark, {BLOCK_ROWS_CONF: 1000}):
        yield df


def test_running_totals_split_skewed_group_into_bounded_slices(lopsided):
    groups = skew.OrderedGroups.of(lopsided, ["key"], ["id"])
    assert (
        skew.count_rows_per_group(groups.sliced_rows, ["key", skew.SLICE_COL], "n")
        .agg(F.max("n"))
        .first()[0]
        < 2000
    )
    totals = groups.running("total", skew.SUM, col("value")).running(
        "peak", skew.MAX, col("total")
    )
    expected = to_pandas(lopsided).sort_values("id")
    expected["total"] = expected.groupby("key").value.cumsum()
    expected["peak"] = expected.groupby("key").total.cummax()
    assert_same_rows(totals.rows.select(*expected), expected)


def test_percentiles_handle_skewed_group_with_many_ties(lopsided):
    expected = to_pandas(lopsided)
    expected["percentile"] = expected.groupby("key").value.transform(
        brute_force.percentiles
    )
    assert_same_rows(
        ranking.with_percentile(lopsided, ["key"], "value").select(*expected), expected
    )


def test_ten_distinct_values_span_full_percentile_range(spark):
    ranked_df = ranking.with_percentile(
        spark.range(10).withColumn("key", lit(1)), ["key"], "id"
    )
    assert sorted(to_pandas(ranked_df).percentile) == [
        1,
        12,
        23,
        34,
        45,
        56,
        67,
        78,
        89,
        100,
    ]


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, lopsided, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, skew_join_conf):
        joined_df = skew.join_skew_aware(
            lopsided, skew.count_rows_per_group(lopsided, ["key"]), ["key"]
        )
        assert len(joined_df.collect()) == 40000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_broadcasts_only_tables_below_size_threshold(spark, lopsided):
    with settings(spark, {BROADCAST_BYTES_CONF: 10000}):
        small_df = lopsided.where("id < 10")
        assert (
            skew.broadcast_if_small(lopsided) is lopsided
            and skew.broadcast_if_small(small_df) is not small_df
        )


def test_cogroup_splits_skewed_group_before_apply(lopsided):
    cogrouped = CogroupedTables(
        lopsided, lopsided.select("key").distinct(), ["key"]
    ).split_left(["id"])
    sizes = to_pandas(
        cogrouped.apply(lambda left, right: {"n": [len(left) * len(right)]}, "n long")
    )
    assert sizes.n.sum() == 40000 and sizes.n.max() < 1200


def test_approximate_thresholds_are_within_error_bounds_and_counts_are_exact(
    spark, awkward_dir, tmp_path
):
    actual = to_pandas(scores.approx_top_selection(spark, awkward_dir, tmp_path))
    rows = sql(scores_sql.SCORE_PERCENTILES, awkward_dir).merge(actual, how="left")
    for _, group in rows.groupby(["strategy_id", "month_end"]):
        n, threshold, n_selected, n_assets = group[
            ["n", "threshold", "n_selected", "n_assets"]
        ].iloc[0]
        assert n == len(group) and threshold in set(group.score)
        assert (group.score < threshold).sum() <= 0.71 * n and (
            group.score <= threshold
        ).sum() >= 0.69 * n
        selected_ids = group.asset_id[group.score > threshold]
        assert (n_selected, n_assets) == (len(selected_ids), selected_ids.nunique())
    selected = rows[rows.score > rows.threshold][
        ["strategy_id", "month_end", "asset_id"]
    ].drop_duplicates()
    assert_same_rows(
        stored(spark, tmp_path, "selected_assets")[list(selected)], selected
    )


def test_approximate_universe_sizes_are_within_error_bounds(spark, sample_dir):
    rows = sql(panels_sql.OBSERVATIONS, sample_dir)
    actual = to_pandas(panels.approx_universe_size(spark, sample_dir))
    assert sorted(actual.month_end) == sorted(set(rows.month_end))
    for column, lookback_months in {"n_assets": 0, "n_assets_12m": 11}.items():
        window_starts = [
            brute_force.add_months(month, -lookback_months)
            for month in actual.month_end
        ]
        window_masks = map(rows.month_end.between, window_starts, actual.month_end)
        exact = np.array([rows.asset_id[mask].nunique() for mask in window_masks])
        assert (np.abs(actual[column] - exact) <= np.maximum(2, 0.05 * exact)).all()


def test_sample_per_group_selects_rows_with_lowest_random_keys(spark):
    df = (
        spark.range(5003)
        .selectExpr("id", "id < 5000 as is_hot")
        .withColumn("lot", deterministic_uniform(1, "id"))
    )
    expected = df.toPandas().sort_values("lot").groupby("is_hot").head(20)
    assert {
        row.id for row in skew.sample_per_group(df, ["is_hot"], df.lot, 20).collect()
    } == set(expected.id)


def test_few_expensive_groups_run_in_separate_tasks(spark):
    df = spark.range(160).selectExpr("7 as region", "id % 16 as part")
    cogrouped = CogroupedTables(df, df, ["region", "part"]).in_turn()
    pair_counts = cogrouped.apply(
        lambda left, right: {"n_pairs": [len(left) * len(right)]}, "n_pairs long"
    )
    pair_counts = to_pandas(pair_counts.withColumn("task", spark_partition_id()))
    assert list(pair_counts) == ["region", "part", "n_pairs", "task"]
    assert pair_counts.task.nunique() == len(pair_counts) == 16 and set(
        pair_counts.n_pairs
    ) == {100}
