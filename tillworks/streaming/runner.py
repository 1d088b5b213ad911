"""Start a streaming query whose micro-batches are published to a warehouse."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.schemas import TableSpec
from tillworks.sources.tables import stream_table
from tillworks.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings. ``every`` is a processing-time interval such as "15 minutes", or None for ``availableNow``."""

    every: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. An interrupted batch is replayed with the same IDs on restart."""

    rows: DataFrame
    query_id: str
    batch_id: int

    @property
    def label(self) -> str:
        return f"{self.query_id}/{self.batch_id}"


def start_stream(
    warehouse: Warehouse,
    name: str,
    source: TableSpec,
    batch_handler: Callable[[MicroBatch], object],
    trigger_config: Pace,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Stream a landed table to ``batch_handler``, resuming from the stream's checkpoint in the warehouse."""
    # The query ID is stable for the life of the checkpoint. The first batch can begin before start() returns.
    query_id: Future[str] = Future()
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        transform(
            stream_table(
                warehouse.spark,
                warehouse.source_dir,
                source,
                trigger_config.files_per_batch,
            )
        )
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: batch_handler(
                MicroBatch(batch_df, query_id.result(), batch_id)
            )
        )
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    return query
