"""Apply NumPy functions to bounded blocks of rows, for linear algebra that Spark SQL does not support."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from factorloom.operators.skew import (
    GROUP_SIZE_COL,
    broadcast_if_small,
    count_rows_per_group,
    join_skew_aware,
)
from factorloom.session import block_rows, materialize, get_shuffle_partitions

SALT_COLUMN = "_salt"
TASKS_PER_PARTITION = 4
# Prime, so that multiplying by it only permutes the partition IDs.
ROUND_ROBIN_STRIDE = 1009

Columns = Mapping[str, Sequence] | None


def columns_to_matrix(
    block: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Convert the given columns to a 2D NumPy array, with nulls as NaN."""
    matrix = np.empty((block.num_rows, len(columns)))
    for i, name in enumerate(columns):
        matrix[:, i] = block[name].to_numpy(zero_copy_only=False)
    return matrix


def stack_arrays(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix with one row per array and nulls as NaN."""
    values = pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), -1 if len(arrays) else 1)


def sort_block(block: pa.Table, sort_cols: Sequence[str]) -> pa.Table:
    """Sort a block to make tie-breaking and sums deterministic, since rows reach a task in any order."""
    return block.sort_by([(name, "ascending") for name in sort_cols])


def first_value(block: pa.Table, col_name: str):
    """Return the value of a column that is constant within the block."""
    return block[col_name][0].as_py()


def group_in_small_partitions(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by key for compute-heavy work, where Spark's size-based partitioning gives too few tasks."""
    return rows.repartition(
        TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), *by
    )


def round_robin_partition_id(by: Sequence[str], n_partitions: int) -> Column:
    """Map consecutive integer keys to partition IDs round-robin. Hashing distributes a few groups unevenly."""
    partition_id = lit(0).cast("long")
    for name in by:
        partition_id = pmod(
            partition_id * ROUND_ROBIN_STRIDE + col(name), lit(n_partitions)
        )
    return partition_id.cast("int")


def _result_schema(
    rows: DataFrame, passthrough_cols: Sequence[str], returns: str
) -> StructType:
    fields = [
        StructField(name, rows.schema[name].dataType) for name in passthrough_cols
    ]
    return StructType(fields + StructType.fromDDL(returns).fields).toNullable()


def _build_result_table(
    key: Sequence[pa.Scalar], columns: Columns, schema: pa.Schema
) -> pa.Table:
    if columns is None:
        return schema.empty_table()
    n_rows = len(next(iter(columns.values())))
    key_columns = {
        name: pa.repeat(value, n_rows) for name, value in zip(schema.names, key)
    }
    return pa.table({**key_columns, **columns}, schema=schema)


def per_group(
    rows: DataFrame,
    by: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    returns: str,
) -> DataFrame:
    """Apply ``compute`` to each group. The caller must ensure that groups fit in memory.

    ``compute`` returns the columns in the DDL schema ``returns``, or None. The group key is prepended.
    """
    schema = _result_schema(rows, by, returns)
    arrow_schema = to_arrow_schema(schema)

    def apply(key, block):
        return _build_result_table(key, compute(block), arrow_schema)

    return rows.groupBy(*by).applyInArrow(apply, schema)


@dataclass(frozen=True)
class CogroupedTables:
    """Two DataFrames cogrouped by key for processing in NumPy, such as rows to score and their model."""

    left: DataFrame
    right: DataFrame
    by: Sequence[str]

    def split_left(
        self, id_cols: Sequence[str], max_group_size: int | None = None, weight: int = 1
    ) -> CogroupedTables:
        """Salt oversized left groups by a hash of ``id_cols``, replicating the right group for each salt.

        ``max_group_size`` is a known upper bound; if it fits in one block, counting the groups is skipped.
        A row that expands to ``weight`` rows counts that many times towards the block size limit.
        """
        max_rows = max(1, block_rows(self.left.sparkSession) // weight)
        if max_group_size is not None and max_group_size <= max_rows:
            return self
        oversized = materialize(
            count_rows_per_group(self.left, self.by).where(
                col(GROUP_SIZE_COL) > max_rows
            )
        )
        if oversized.isEmpty():
            return self
        oversized = broadcast_if_small(oversized)
        left, right = (
            join_skew_aware(side, oversized, self.by, "left")
            for side in (self.left, self.right)
        )
        salt_col = f"{SALT_COLUMN}{len(self.by)}"
        n_salts = coalesce(ceil(col(GROUP_SIZE_COL) / max_rows), lit(1))
        left = left.withColumn(salt_col, pmod(xxhash64(*self.by, *id_cols), n_salts))
        right = right.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
        return CogroupedTables(
            left.drop(GROUP_SIZE_COL), right.drop(GROUP_SIZE_COL), [*self.by, salt_col]
        )

    def split_right(
        self, id_cols: Sequence[str], max_group_size: int | None = None
    ) -> CogroupedTables:
        swapped = CogroupedTables(self.right, self.left, self.by).split_left(
            id_cols, max_group_size
        )
        return CogroupedTables(swapped.right, swapped.left, swapped.by)

    def in_small_tasks(self) -> CogroupedTables:
        return CogroupedTables(
            group_in_small_partitions(self.left, self.by),
            group_in_small_partitions(self.right, self.by),
            self.by,
        )

    def in_turn(self) -> CogroupedTables:
        """Like ``in_small_tasks``, but distribute groups round-robin. Keys must be consecutive integers."""
        n_partitions = TASKS_PER_PARTITION * get_shuffle_partitions(
            self.left.sparkSession
        )
        partition_col = f"{SALT_COLUMN}{len(self.by)}"
        sides = (
            side.withColumn(
                partition_col, round_robin_partition_id(self.by, n_partitions)
            )
            for side in (self.left, self.right)
        )
        return CogroupedTables(
            *(side.repartitionById(n_partitions, partition_col) for side in sides),
            [*self.by, partition_col],
        )

    def apply(
        self, compute: Callable[[pa.Table, pa.Table], Columns], returns: str
    ) -> DataFrame:
        """Apply ``compute`` as in ``per_group`` to each key that has rows on both sides."""
        schema = _result_schema(self.left, self.by, returns)
        arrow_schema = to_arrow_schema(schema)

        def apply(key, left, right):
            columns = compute(left, right) if left.num_rows and right.num_rows else None
            return _build_result_table(key, columns, arrow_schema)

        return self._cogrouped(apply, schema)

    def extend_left(
        self,
        compute: Callable[[pa.Table, pa.Table], pa.Table | None],
        added_schema: str,
    ) -> DataFrame:
        """Apply ``compute`` to each non-empty left block, even if its right group is empty.

        ``compute`` returns rows of the left block with the columns of ``added_schema`` appended, or None.
        """
        schema = _result_schema(self.left, self.left.columns, added_schema)
        arrow_schema = to_arrow_schema(schema)

        def extend(left, right):
            extended = compute(left, right) if left.num_rows else None
            return (
                arrow_schema.empty_table()
                if extended is None
                else extended.cast(arrow_schema)
            )

        return self._cogrouped(extend, schema)

    def _cogrouped(self, func: Callable, schema: StructType) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        left, right = (
            side.toDF(*side.columns).groupBy(*self.by)
            for side in (self.left, self.right)
        )
        salt_cols = [name for name in self.by if name.startswith(SALT_COLUMN)]
        return left.cogroup(right).applyInArrow(func, schema).drop(*salt_cols)
