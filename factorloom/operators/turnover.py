"""Portfolio turnover between consecutive rebalances, and turnover caps.

A portfolio rebalances in each month in which it has holdings. Every rebalance after the first is
compared with the previous one, regardless of the gap. The previous holdings are always the uncapped
selection, so rebalances are independent and can all be computed at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from factorloom.functions.values import deterministic_uniform
from factorloom.operators import holdings
from factorloom.operators.skew import join_skew_aware, top_per_group

# Maximum number of holdings that can be replaced in one rebalance.
MAX_SWAPS = 4
SEED = 42


def build_rebalance_calendar(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each portfolio's distinct months with the previous (``before``) and next (``after``), skipping gaps."""
    window = Window.partitionBy(*by).orderBy("month_end")
    adjacent_months = {
        "before": lag("month_end").over(window),
        "after": lead("month_end").over(window),
    }
    return rows.select(*by, "month_end").distinct().withColumns(adjacent_months)


def compute_rebalance_moves(
    selected: DataFrame, by: Sequence[str], months: DataFrame | None = None
) -> DataFrame:
    """Return one row per rebalance (``prev_month`` to ``month_end``) and asset held before or after it.

    Each selected row, duplicate or not, counts as an entry in the rebalance ending in its month and an exit
    in the one starting there. ``move`` is ``enter``, ``leave``, or ``stay`` for an asset with both. Each
    portfolio's rebalance months come from ``months`` if provided, otherwise from ``selected``.
    """
    calendar = build_rebalance_calendar(selected if months is None else months, by)
    stack_expr = "stack(2, before, month_end, true, month_end, after, false) as (prev_month, month_end, enters)"
    stacked = join_skew_aware(
        selected, calendar, [*by, "month_end"], "left"
    ).selectExpr(*by, "asset_id", stack_expr)
    move = (
        when(bool_and("enters"), "enter")
        .when(bool_or("enters"), "stay")
        .otherwise("leave")
    )
    rebalance_rows = stacked.dropna(subset=["prev_month", "month_end"])
    return rebalance_rows.groupBy(*by, "month_end", "asset_id", "prev_month").agg(
        move.alias("move")
    )


def filter_holding_changes(moves: DataFrame) -> DataFrame:
    """Keep only entries and exits."""
    return moves.where(col("move") != "stay")


def count_turnover(
    moves: DataFrame, by: Sequence[str], max_swaps: int = MAX_SWAPS
) -> DataFrame:
    """Count each rebalance's moves by type, and the swaps allowed under the cap."""
    move_types = {"n_entrants": "enter", "n_leavers": "leave", "n_stayers": "stay"}
    counts = moves.groupBy(*by, "month_end", "prev_month").agg(
        *[
            count_if(col("move") == move).alias(name)
            for name, move in move_types.items()
        ]
    )
    return counts.withColumn(
        "n_swaps", least(lit(max_swaps), "n_entrants", "n_leavers").cast("int")
    )


def sample_swaps(
    moves: DataFrame, by: Sequence[str], max_swaps: int = MAX_SWAPS, seed: int = SEED
) -> DataFrame:
    """Randomly sample an equal number of entries and exits per rebalance, up to ``max_swaps`` of each."""
    rebalance_key = [*by, "month_end"]
    random_order = [deterministic_uniform(seed, *rebalance_key, "asset_id"), "asset_id"]
    sampled = top_per_group(
        filter_holding_changes(moves),
        [*rebalance_key, "move"],
        random_order,
        max_swaps,
        "draw_no",
    )
    # A swap needs both an entry and an exit with the same draw_no, so drop unpaired rows.
    n_sides = count("*").over(Window.partitionBy(*rebalance_key, "draw_no"))
    return sampled.withColumn("sides", n_sides).where("sides = 2").drop("sides")


def apply_turnover_cap(
    moves: DataFrame, by: Sequence[str], max_swaps: int = MAX_SWAPS, seed: int = SEED
) -> DataFrame:
    """Add ``held``: whether the asset is held after a rebalance that executes only the sampled swaps."""
    swaps = sample_swaps(moves, by, max_swaps, seed).drop("move")
    joined = moves.join(swaps, [*by, "month_end", "asset_id", "prev_month"], "left")
    is_swapped = isnotnull("draw_no")
    is_held = when(col("move") == "enter", is_swapped).otherwise(~is_swapped)
    return joined.withColumn("held", is_held).drop("draw_no")


def compute_turnover_cap_cost(
    capped: DataFrame, returns: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compare uncapped and capped portfolio size and return per rebalance, given ``apply_turnover_cap`` output."""
    is_selected = "move != 'leave'"
    return (
        holdings.with_return_totals(capped, returns)
        .groupBy(*by, "month_end")
        .agg(
            count_if(expr(is_selected)).alias("n_uncapped"),
            holdings.mean_return(is_selected).alias("uncapped_ret"),
            count_if("held").alias("n_capped"),
            holdings.mean_return("held").alias("capped_ret"),
        )
    )


def carry_forward_exits(
    selected: DataFrame, by: Sequence[str], max_swaps: int = MAX_SWAPS, seed: int = SEED
) -> DataFrame:
    """Add ``new_month``: the next rebalance month for sampled exits, otherwise ``month_end``."""
    moves = compute_rebalance_moves(selected, by)
    swaps = sample_swaps(moves, by, max_swaps, seed)
    exits = swaps.where(col("move") == "leave").selectExpr(
        *by, "asset_id", "prev_month as month_end", "month_end as new_month"
    )
    joined = join_skew_aware(selected, exits, [*by, "month_end", "asset_id"], "left")
    return joined.withColumn("new_month", coalesce("new_month", "month_end"))
