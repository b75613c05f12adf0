"""Base classes for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterhouse.model import INPUT_SCHEMAS
from rosterhouse.operators.conform import union_all
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.lake import Lake


class StreamJob(ABC):
    """Incrementally applies a stream to lake tables, which can be read at any time.

    Late data is always accepted, so there is no watermark and the state is as large as the result.
    It is therefore stored in tables. Spark checkpoints the files in each micro-batch and replays
    the same batch after a restart; writes are tagged with the batch label to make them idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.spark = lake.spark

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch, batch_id: self.apply(batch, f"{self.name}-{batch_id}")
            )
            .option("checkpointLocation", self.lake.stream_progress(self.name))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start().awaitTermination()


class InboxJob(StreamJob):
    """A streaming job that reads Parquet files from ``{inbox}/{input table}/``.

    ``reads`` maps the input tables to the columns that the job uses.
    """

    reads: Mapping[str, Sequence[str]]

    def __init__(self, lake: Lake, inbox: str) -> None:
        super().__init__(lake)
        self.inbox = inbox

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def source(self) -> DataFrame:
        """Return the union of all input streams, filling missing columns with null."""
        return union_all(
            self._watch(name).select(*columns) for name, columns in self.reads.items()
        )

    def _watch(self, table: str) -> DataFrame:
        folder = f"{self.inbox}/{table}"
        FileSystemClient(self.spark).make_folder(folder)
        return self.spark.readStream.schema(INPUT_SCHEMAS[table]).parquet(folder)
