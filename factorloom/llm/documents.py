"""Shared helpers for corpus operators: processing text in size-limited blocks, and building row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.llm.ragged import lengths_to_offsets
from factorloom.session import materialize, get_shuffle_partitions

BLOCK_BYTES = 2**21
BLOCK_DOCUMENTS = 2**13
PARTITIONS_PER_TASK = 16
NULL_ID_SENTINEL = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def id_sort_key(id_column: str = "doc_id") -> Column:
    return coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL))


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build a key that sorts by id, with a hash of ``content_columns`` as a tiebreaker for duplicate or null ids."""
    fingerprint = xxhash64(
        *(part for name in content_columns or ["text"] for part in (isnull(name), name))
    )
    return struct(id_sort_key(id_column).alias("id"), fingerprint.alias("content"))


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame, since the shuffle partition count is sized for the full corpus."""
    spark = df.sparkSession
    return df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(spark) // PARTITIONS_PER_TASK,
        )
    )


def coalesce_and_materialize(df: DataFrame) -> DataFrame:
    """Coalesce and materialize a small DataFrame. Its last stage also runs in fewer tasks, so it should be cheap."""
    return materialize(coalesce_partitions(df))


def _block_slices(
    texts: pa.Array, max_bytes: int, max_documents: int
) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_documents)
        yield slice(start, end)
        start = end


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield ``results``, then release unused Arrow memory. Reused workers would otherwise stay at peak usage."""
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_column(
    make_transform: Callable[[], Callable[[pa.StringArray], pa.Array]],
    return_type: str,
    max_bytes: int = BLOCK_BYTES,
    max_documents: int = BLOCK_DOCUMENTS,
) -> Column:
    """Compute a column from ``text`` in blocks with an Arrow UDF. A text over ``max_bytes`` gets its own block.

    Each task calls ``make_transform`` once and applies the returned function to every block.
    """

    def transform_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for block_slice in _block_slices(texts, max_bytes, max_documents):
                yield transform(texts[block_slice].cast(pa.string()))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(transform_blocks(batches))

    return arrow_udf(process_partition, return_type)(sanitized_text())


def map_text_blocks(
    docs: DataFrame,
    extra_columns: Iterable[Column | str],
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema_ddl: str,
    max_bytes: int = BLOCK_BYTES,
    max_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Apply ``transform`` to each partition's blocks of ``text`` and ``extra_columns``, and return its output rows."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_blocks(batches):
        for batch in batches:
            for block_slice in _block_slices(batch["text"], max_bytes, max_documents):
                yield batch[block_slice].set_column(
                    0, "text", batch["text"][block_slice].cast(pa.string())
                )

    def process_partition(batches):
        return _release_memory_after(
            pa.record_batch(columns, schema=arrow_schema)
            for columns in transform(iter_blocks(batches))
        )

    return docs.select(sanitized_text().alias("text"), *extra_columns).mapInArrow(
        process_partition, schema
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
