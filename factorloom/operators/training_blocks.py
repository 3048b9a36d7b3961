"""Binned training rows for all folds, stored in blocks of consecutive months.

Each row is stored once, regardless of how many folds and trees use it. Each block is a single record of
packed arrays in its own partition, so scanning the blocks needs no shuffle or per-row deserialisation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, element_at, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.functions.trees import MAX_LABEL, to_sortable_codes
from factorloom.operators.blocks import per_group, stack_arrays
from factorloom.operators.folds import FOLD_KEY
from factorloom.session import (
    block_rows,
    run_concurrently,
    materialize,
    get_shuffle_partitions,
)

# Sample size for the quantile bin edges. Bins only give the split search a starting point and do not affect results.
QUANTILE_ROWS = 2000
PACKED_DTYPES = {
    "ticket": np.int64,
    "month": "datetime64[D]",
    "label": float,
    "codes": np.int32,
    "bins": np.uint8,
}


class Fold(NamedTuple):
    """A fold's date bounds, training row count and training label range."""

    train_start: date
    test_month: date
    n_train: int
    low: float
    high: float


class FoldRows(NamedTuple):
    """A fold's training rows within one block. ``codes`` and ``bins`` have one row per feature."""

    tickets: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    bins: np.ndarray


def _collect_training_folds(calendar: list, monthly_stats: list) -> list[Fold]:
    """Build a ``Fold`` for each calendar entry with training rows, from monthly row counts and label ranges."""
    folds = []
    for start, end in sorted(set(calendar)):
        if train_stats := [
            month[1:] for month in monthly_stats if start <= month.month_end < end
        ]:
            counts, min_labels, max_labels = zip(*train_stats)
            folds.append(
                Fold(start, end, sum(counts), min(min_labels), max(max_labels))
            )
    return folds


def _partition_into_blocks(points: DataFrame, monthly_stats: list) -> DataFrame:
    """Partition rows into evenly sized ``block`` ranges in month order, so a skewed month spans several blocks."""
    spark = points.sparkSession
    counts = [month.n for month in monthly_stats]
    n_blocks = max(
        get_shuffle_partitions(spark), math.ceil(sum(counts) / block_rows(spark))
    )
    month_index = array_position(
        lit([month.month_end for month in monthly_stats]), col("month_end")
    ).cast("int")
    end_offset, n_rows = (
        element_at(lit(np.array(values, np.int64)), month_index)
        for values in (np.cumsum(counts), counts)
    )
    block_id = (end_offset - 1 - pmod("ticket", n_rows)) / math.ceil(
        sum(counts) / n_blocks
    )
    return points.withColumn("block", block_id.cast("int")).repartitionById(
        n_blocks, "block"
    )


@dataclass(frozen=True)
class TrainingBlocks:
    """The ``stored`` blocks, the ``folds`` that train on them, and each feature's bin ``edges`` as sortable codes."""

    stored: DataFrame
    folds: list[Fold]
    edges: np.ndarray

    @classmethod
    def store(
        cls, points: DataFrame, folds: DataFrame, n_bins: int
    ) -> TrainingBlocks | None:
        """Bin, pack and materialise ``points``, or return None if it is empty.

        Expects the columns ``month_end``, ``ticket``, ``point`` and ``label``.
        """
        monthly_df = points.groupBy("month_end").agg(
            count("*").alias("n"), F.min("label"), F.max("label")
        )
        sample_df = points.orderBy("ticket").limit(QUANTILE_ROWS).select("point")
        # Both collects are safe because the calendar bounds the number of folds and months.
        actions = [
            folds.select(*FOLD_KEY).collect,
            monthly_df.collect,
            sample_df.toArrow,
        ]
        calendar, monthly_stats, sample = run_concurrently(points.sparkSession, actions)
        if not monthly_stats:
            return None
        sorted_codes = np.sort(to_sortable_codes(stack_arrays(sample["point"]).T))
        edges = sorted_codes[:, np.arange(1, n_bins) * sample.num_rows // n_bins]

        def pack_block(block: pa.Table):
            block = block.sort_by("month_end")
            codes = to_sortable_codes(stack_arrays(block["point"]).T)
            bins = np.array(list(map(np.searchsorted, edges, codes)), np.uint8)
            arrays = [
                *(block[name].to_numpy() for name in ("ticket", "month_end", "label")),
                codes,
                bins,
            ]
            return {
                name: [values.tobytes()] for name, values in zip(PACKED_DTYPES, arrays)
            }

        packed_schema = ", ".join(f"{name} binary" for name in PACKED_DTYPES)
        packed = per_group(
            _partition_into_blocks(points, sorted(monthly_stats)),
            ["block"],
            pack_block,
            packed_schema,
        )
        return cls(
            materialize(packed.drop("block")),
            _collect_training_folds(calendar, monthly_stats),
            edges,
        )

    def scan(
        self,
        fold_ids: Sequence[int],
        func: Callable[[int, FoldRows], Iterator],
        schema_ddl: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's training rows for each fold in ``fold_ids``, without a shuffle.

        Labels are quantised to integers from 0 to ``MAX_LABEL`` over the fold's label range.
        """
        schema = StructType.fromDDL(schema_ddl)
        folds = {fold_id: self.folds[fold_id] for fold_id in fold_ids}
        arrow_schema = to_arrow_schema(schema)

        def scan_partition(batches):
            for block in (block for batch in batches for block in batch.to_pylist()):
                random_keys, months, labels, *feature_arrays = map(
                    np.frombuffer, block.values(), PACKED_DTYPES.values()
                )
                for fold_id, fold in folds.items():
                    train_slice = slice(
                        *np.searchsorted(months, np.array(fold[:2], months.dtype))
                    )
                    if train_slice.start < train_slice.stop:
                        scaled_labels = (labels[train_slice] - fold.low) / (
                            fold.high - fold.low or 1
                        )
                        codes, bins = (
                            values.reshape(-1, len(random_keys))[:, train_slice]
                            for values in feature_arrays
                        )
                        rows = FoldRows(
                            random_keys[train_slice],
                            np.rint(scaled_labels * MAX_LABEL).astype(np.int64),
                            codes,
                            bins,
                        )
                        yield from (
                            pa.record_batch(result, schema=arrow_schema)
                            for result in func(fold_id, rows)
                        )

        return self.stored.mapInArrow(scan_partition, schema)
