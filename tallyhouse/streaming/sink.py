"""Exactly-once micro-batch writes to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.fingerprints import fingerprint
from tallyhouse.sources.files import ConcurrentWriteError
from tallyhouse.sources.scratch import passing_scratch
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import DraftWarehouse, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. After a failure, Spark replays it with the same batch ID and rows."""

    stream: str
    number: int
    rows: DataFrame
    restarts: int = 0
    """Number of times the stream has been reset with `reset_stream`."""

    @property
    def receipt(self) -> dict[str, list[int]]:
        """Commit metadata that marks this batch as applied to a table."""
        return {f"last_batch_of_{self.stream}": [self.restarts, self.number]}

    def claims(self, table: Table) -> bool:
        """Ensure `table` holds only earlier batches; return False if this one is already applied.

        A stream reads its source from the beginning, so its first batch drops any existing table.
        Later batches cannot tell what another job has changed, so they raise
        `ConcurrentWriteError` if one has written to the table since the previous batch.
        """
        ((marker_key, batch_position),) = self.receipt.items()
        if table.fresh_notes().get(marker_key, []) >= batch_position:
            return False
        if self.number == 0:
            table.drop_if_exists()
        elif marker_key not in table.fresh_notes():
            raise ConcurrentWriteError(
                f"another job has written {table.path} since the last batch of this stream;"
                f" to take the table back, start the stream {self.stream} over"
            )
        return True


def reset_stream(warehouse: Warehouse, name: str) -> None:
    """Reset the stream so that its next run reprocesses the source and overwrites its tables."""
    warehouse.record(f"streams/{name}").write({})


def _get_reset_count(warehouse: Warehouse, name: str) -> int:
    return warehouse.record(f"streams/{name}").latest()[0]


def require_unchanged_lookup(
    warehouse: Warehouse, name: str, lookup_df: DataFrame
) -> None:
    """Raise if the lookup has changed, since resuming would mix old and new classifications."""
    lookup_record = warehouse.record(
        f"stream_lookups/{name}/{_get_reset_count(warehouse, name)}"
    )
    current_fingerprint = {"lookup": fingerprint(lookup_df)}
    if not lookup_record.read():
        lookup_record.write(current_fingerprint)
    elif lookup_record.read() != current_fingerprint:
        raise ValueError(
            f"the lookup has changed; start the stream {name} over to apply it"
        )


def create_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Warehouse, MicroBatch], None],
) -> DataStreamWriter:
    """Create a writer that calls `apply_batch` on each micro-batch.

    Set a trigger and start it, or pass it to `run_available_now`. Readers see a batch's changes
    only once all are written. The checkpoint is stored in the warehouse because batch IDs are only
    meaningful together with its tables.
    """
    reset_count = _get_reset_count(warehouse, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = DraftWarehouse(warehouse)
        with passing_scratch(warehouse.spark):
            apply_batch(draft, MicroBatch(name, batch_id, batch_df, reset_count))
        draft.publish()

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}/{reset_count}")
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
