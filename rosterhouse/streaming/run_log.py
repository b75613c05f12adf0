"""Scheduler monitoring from a stream of run-log pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterhouse.plans import run_log
from rosterhouse.runtime import checkpoint
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.tables import UpsertTable
from rosterhouse.streaming.job import InboxJob


class TaskDurations(InboxJob):
    """Aggregates run counts, failures and durations per task and hour.

    The running totals are only one row per task and hour, so they are kept in Spark's state store
    and each batch emits just the updated rows. On upsert, the row with more runs is the newer one.
    """

    name = "task_durations"
    reads = {"task_log_pages": ["task_instances"]}
    output_mode = "update"

    def __init__(self, lake: Lake, inbox: str) -> None:
        super().__init__(lake, inbox)
        table = lake.table(f"live/{self.name}", self.source().schema)
        self._hours = UpsertTable(
            table, ["window_start", *run_log.TASK_KEY], [-col("runs")]
        )

    def source(self) -> DataFrame:
        return run_log.hourly_summary(run_log.finished_runs(super().source()))

    def apply(self, batch: DataFrame, label: str) -> None:
        # State only advances if the batch is evaluated, so force it even if a retry skips the write.
        self._hours.upsert(checkpoint(batch), label)

    def result(self) -> DataFrame:
        return self._hours.read()
