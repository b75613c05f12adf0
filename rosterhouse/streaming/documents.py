"""Streaming ingestion of raw documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from rosterhouse.functions import json_values, paths
from rosterhouse.model import BIGINT, STRING, struct_type
from rosterhouse.operators.conform import union_all
from rosterhouse.runtime import checkpoint, map_concurrently
from rosterhouse.sources.lake import Lake
from rosterhouse.streaming.job import InboxJob

# Maps each output table to the target values routed to it.
_TARGETS_BY_OUTPUT = {
    "clan": ["clan"],
    "member": ["member"],
    "quarantine": ["bad_path", "bad_data"],
}
_LANDING_SCHEMA = struct_type(write_seq=BIGINT, path=STRING, data=STRING, target=STRING)


class DocumentLanding(InboxJob):
    """Appends the first document for each path, unchanged, to one of three ``outputs``.

    These are ``clan``, ``member`` and ``quarantine``, where ``target`` holds the rejection reason.
    Files must arrive in ``write_seq`` order, as they do from an append-only collection.

    Paths are deduplicated in Spark's state store, so a batch never reads earlier output.
    """

    name = "document_landing"
    reads = {"raw_documents": ["write_seq", "path", "data"]}

    def __init__(self, lake: Lake, inbox: str) -> None:
        super().__init__(lake, inbox)
        self.outputs = {
            name: lake.table(f"live/documents/{name}", _LANDING_SCHEMA)
            for name in _TARGETS_BY_OUTPUT
        }

    def source(self) -> DataFrame:
        """Return the documents, plus a marker row with a null ``write_seq`` for each new path."""
        documents = super().source()
        return union_all([documents, documents.select("path").dropDuplicates()])

    def apply(self, batch: DataFrame, label: str) -> None:
        kind = paths.document_kind("path")
        target = (
            when((paths.segment_count("path") != 3) | kind.isNull(), "bad_path")
            .when(~json_values.is_object(json_values.parse_variant("data")), "bad_data")
            .otherwise(kind)
        )
        first_per_path = batch.groupBy("path").agg(
            expr("min_by(struct(write_seq, data), write_seq) AS first"),
            expr("any(write_seq IS NULL) AS is_new"),
        )
        new_documents = first_per_path.where("is_new").select("path", "first.*")
        routed = checkpoint(
            new_documents.withColumn("target", target).to(_LANDING_SCHEMA)
        )

        def write_output(name: str) -> None:
            self.outputs[name].append(
                routed.where(col("target").isin(_TARGETS_BY_OUTPUT[name])), label
            )

        map_concurrently(self.spark, write_output, _TARGETS_BY_OUTPUT)

    def result(self) -> DataFrame:
        documents = union_all(output.read() for output in self.outputs.values())
        return documents.select("path", "write_seq", "target")
