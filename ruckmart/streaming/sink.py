"""Streaming sinks that write to warehouse tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ruckmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LiveTable:
    """A warehouse table maintained by calling `apply` on each micro-batch of the `changes` stream.

    Spark replays an uncommitted micro-batch after a restart, so `apply` must be idempotent. Upserts of absolute
    values meet this requirement.
    """

    warehouse: Warehouse
    name: str
    changes: DataFrame
    apply: Callable[[DataFrame], object]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` (e.g. `"1 minute"`) or with `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.warehouse.root}/{self.name}/stream")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, wait for the query to finish, and return the table."""
        self.start().awaitTermination()
        return self.warehouse[self.name]


def build_upsert_table(
    warehouse: Warehouse, name: str, changes: DataFrame, key_columns: Sequence[str]
) -> LiveTable:
    """Build a live table that upserts the latest value for each group of a streaming aggregation."""
    return LiveTable(
        warehouse,
        name,
        changes,
        lambda batch_df: warehouse.upsert(name, batch_df, key_columns),
    )
