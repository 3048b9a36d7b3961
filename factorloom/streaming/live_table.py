"""A table together with the streaming query that maintains it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from factorloom.sources.tables import Table


@dataclass(frozen=True)
class LiveTable:
    table: Table
    writer: DataStreamWriter

    @classmethod
    def fed_by(
        cls,
        stream: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> LiveTable:
        """Create a live table that calls ``process_batch`` with each micro-batch and a label stable across replays."""
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{table.path}/_progress"
        )
        return cls(
            table,
            writer.foreachBatch(
                lambda batch, batch_id: process_batch(batch, f"batch{batch_id}")
            ),
        )

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that updates the table every ``interval`` until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table's contents."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.table.read()
