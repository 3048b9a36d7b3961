"""Pack rows into compressed Arrow IPC payloads, which Spark shuffles and sorts far more cheaply than single rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def unpack_batches(payloads: Iterable[pa.BinaryScalar]) -> Iterator[pa.RecordBatch]:
    """Yield record batches from ``packed`` payloads, deserializing one payload at a time."""
    for payload in payloads:
        yield from pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows. The last table may be smaller, but is never empty."""
    buffer, remaining = [], n_rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, remaining)]
            ).combine_chunks()
            batch = batch.slice(remaining)
            buffer = []
            remaining = n_rows
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < n_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()
