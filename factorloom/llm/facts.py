"""Join small per-document attributes, such as keep/drop flags, back to documents while shuffling minimal text.

Attributes are broadcast if their measured size allows. Otherwise a Bloom filter of their keys is broadcast, and
only the documents that pass it are shuffled for the join. If the filter would be too saturated to be selective,
all documents are shuffled. All three strategies return the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, struct, xxhash64

from factorloom.operators.skew import fits_broadcast, join_skew_aware
from factorloom.session import get_broadcast_threshold, materialize

# A key sets this many bits, all in one 64-bit word of the filter.
BITS_PER_KEY = 4
# Keys per word, giving false-positive rates of about 0.5% and 55% respectively.
ROOMY_LOAD, FULL_LOAD = 4, 32
# Size of one filter word when stored as a row of a broadcast table.
WORD_BYTES = 32


def with_bloom_filter_flag(
    df: DataFrame, attributes: DataFrame, n_words: int
) -> DataFrame:
    """Add a ``passes`` column that is true for every ``row`` key in ``attributes``, plus some false positives."""
    bit_exprs = (
        f"shiftleft(1L, hash(row, {hash_index}) & 63)"
        for hash_index in range(BITS_PER_KEY)
    )
    bloom_columns = {
        "word": pmod(xxhash64("row"), lit(n_words)),
        "mask": expr(" | ".join(bit_exprs)),
    }
    bloom_filter = (
        attributes.select("row")
        .withColumns(bloom_columns)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
    )
    probed = df.withColumns(bloom_columns).join(
        broadcast(materialize(bloom_filter)), "word", "left"
    )
    return probed.select(*df.columns, expr("(bits & mask) <=> mask").alias("passes"))


def join_document_attributes(
    docs: DataFrame, join_key: Column, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to materialized ``attributes``, matching ``join_key`` to their unique ``row`` column.

    ``how`` is ``left`` or ``inner``. Document columns are nested in a ``doc`` struct to avoid name collisions.
    """
    keyed_docs = docs.select(join_key.alias("row"), struct("*").alias("doc"))
    if fits_broadcast(attributes):
        return join_skew_aware(keyed_docs, broadcast(attributes), ["row"], how)
    n_keys = attributes.count()
    n_words = min(
        math.ceil(n_keys / ROOMY_LOAD),
        get_broadcast_threshold(docs.sparkSession) // WORD_BYTES,
    )
    if n_keys > FULL_LOAD * n_words:
        return join_skew_aware(keyed_docs, attributes, ["row"], how)
    keyed_docs = with_bloom_filter_flag(keyed_docs, attributes, n_words)
    joined = join_skew_aware(
        keyed_docs.where("passes").drop("passes"), attributes, ["row"], how
    )
    if how == "inner":
        return joined
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in attributes.drop("row").schema
    }
    return joined.unionByName(
        keyed_docs.where("NOT passes").drop("passes").withColumns(null_columns)
    )
