"""Tests for turnover cap sampling: exact sample sizes, uniformity, and reproducibility."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from factorloom.operators import turnover
from factorloom.plans import panels_sql, portfolios, portfolios_sql, scores, scores_sql
from tests.support import assert_same_rows, to_pandas, sql

REBALANCE_KEY = ["portfolio_id", "month_end"]


@pytest.fixture(scope="module")
def swaps(spark, awkward_dir):
    return to_pandas(portfolios.sample_holding_changes(spark, awkward_dir))


def test_samples_exact_entry_and_exit_counts_without_replacement(awkward_dir, swaps):
    expected = [
        (row.portfolio_id, row.month_end, move, draw_no + 1)
        for row in sql(portfolios_sql.TURNOVER_COUNTS, awkward_dir).itertuples()
        for move in ("enter", "leave")
        for draw_no in range(row.n_swaps)
    ]
    columns = [*REBALANCE_KEY, "move", "draw_no"]
    assert_same_rows(swaps[columns], pd.DataFrame(expected, columns=columns))
    changes = sql(portfolios_sql.HOLDING_CHANGES, awkward_dir)
    matched_swaps = swaps.drop(columns="draw_no").drop_duplicates().merge(changes)
    assert len(matched_swaps) == len(swaps)


def test_capped_holdings_and_returns_are_consistent_with_sampled_swaps(
    spark, awkward_dir, swaps
):
    moves = sql(portfolios_sql.REBALANCE_MOVES, awkward_dir).merge(swaps, how="left")
    moves["held"] = (moves.move == "enter") == moves.draw_no.notna()
    capped_df = portfolios.capped_rebalance(spark, awkward_dir)
    assert_same_rows(capped_df, moves[[*REBALANCE_KEY, "asset_id", "move", "held"]])

    returns = sql(panels_sql.MONTHLY_ASSET_RETURNS, awkward_dir)
    expected = {}
    for name, holdings in {
        "uncapped": moves[moves.move != "leave"],
        "capped": moves[moves.held],
    }.items():
        expected[f"n_{name}"] = holdings.groupby(REBALANCE_KEY).size()
        expected[f"{name}_ret"] = (
            holdings.merge(returns).groupby(REBALANCE_KEY).ret.mean()
        )
    actual = portfolios.capped_rebalance_returns(spark, awkward_dir)
    assert_same_rows(actual, pd.DataFrame(expected).reset_index())


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    assets_by_month = {date(2004, 1, 31): "ABCDEFGH", date(2004, 4, 30): "IJKLMNOP"}
    rows = [
        (owner, month, asset)
        for owner in range(2000)
        for month in assets_by_month
        for asset in assets_by_month[month]
    ]
    holdings_df = spark.createDataFrame(
        rows, "owner int, month_end date, asset_id string"
    )

    def draw_sample(df, seed):
        return to_pandas(
            turnover.sample_swaps(
                turnover.compute_rebalance_moves(df, ["owner"]), ["owner"], seed=seed
            )
        )

    sampled = draw_sample(holdings_df, 1)
    assert np.abs(sampled.asset_id.value_counts() - 1000).max() < 90
    assert (
        sampled[sampled.move == "enter"]
        .groupby("owner")
        .asset_id.agg(frozenset)
        .nunique()
        == 70
    )
    assert_same_rows(draw_sample(holdings_df.repartition(3), 1), sampled)
    assert len(draw_sample(holdings_df, 2).merge(sampled)) < len(sampled) / 4


def test_all_rows_of_sampled_exits_carry_forward_to_next_rebalance(
    spark, awkward_dir, small_blocks
):
    carried = to_pandas(scores.carry_leavers(spark, awkward_dir))
    selected = sql(scores_sql.SCORE_PERCENTILES, awkward_dir).query("percentile > 70")
    assert_same_rows(
        carried.drop(columns="new_month"), selected.drop(columns="percentile")
    )
    for _, strategy_rows in carried.groupby("strategy_id"):
        assets = strategy_rows.groupby("month_end").asset_id.agg(set)
        for month, next_rebalance in zip(
            assets.index, [*assets.index[1:], assets.index[-1]]
        ):
            exits = assets[month] - assets[next_rebalance]
            entries = assets[next_rebalance] - assets[month]
            month_rows = strategy_rows[strategy_rows.month_end == month]
            carried_assets = set(month_rows.asset_id[month_rows.new_month != month])
            assert carried_assets <= exits and len(carried_assets) == min(
                4, len(exits), len(entries)
            )
            assert (
                month_rows.new_month[month_rows.asset_id.isin(carried_assets)]
                == next_rebalance
            ).all()
