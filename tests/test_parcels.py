"""Test that rows round-trip through Arrow serialization and are returned in batches of bounded size."""

import pyarrow as pa
import pytest

from factorloom.functions.parcels import rebatch, packed, unpack_batches


@pytest.mark.parametrize("sizes", [[], [0], [7], [8], [3, 0, 30, 1, 6]])
def test_payloads_of_any_size_deserialize_into_bounded_batches(sizes):
    tables = [pa.table({"n": pa.array(range(size), pa.int64())}) for size in sizes]
    batches = list(
        rebatch(unpack_batches(pa.array(map(packed, tables), pa.binary())), 8)
    )
    assert all(0 < len(batch) <= 8 for batch in batches)
    assert [n for batch in batches for n in batch["n"].to_pylist()] == [
        n for size in sizes for n in range(size)
    ]


def test_rebatch_consumes_input_lazily():
    batches = iter([pa.record_batch({"n": [n, n]}) for n in range(5)])
    assert len(next(rebatch(batches, 3))) == 3 and len(list(batches)) == 3
