"""A schemaless collection of JSON documents addressed by path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, monotonically_increasing_id, nullif, to_json
from pyspark.sql.types import StructType

from rosterhouse.functions import json_values
from rosterhouse.model import DOCUMENT, VARIANT, struct_type
from rosterhouse.operators.ids import get_max_id
from rosterhouse.sources.tables import Table

_STORAGE_SCHEMA = StructType([*DOCUMENT, *struct_type(document=VARIANT)])


class DocumentCollection:
    """A collection of documents (``write_seq``, ``path``, ``data``), parsed once on write.

    Documents are stored as variants, so queries do not reparse JSON. ``data`` still round-trips
    exactly: the original text is retained if it is malformed or the variant serializes differently.

    ``write_seq`` is the document ID. The same path can be written more than once, and later writes
    get higher IDs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, _STORAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self.parsed().drop("document")

    def parsed(self) -> DataFrame:
        """Read the documents with the ``document`` variant column, null for malformed JSON."""
        return _with_json_text(self.table.read())

    def restore(self, documents_df: DataFrame) -> None:
        """Overwrite the collection with ``documents_df``, preserving its existing IDs."""
        self.table.replace(_to_storage_format(documents_df))

    def append(self, documents_df: DataFrame) -> DataFrame:
        """Append rows with ``path`` and either ``data`` or ``document``, and return them with IDs.

        IDs increase across writes, so the maximum is read from the latest non-empty write only.
        Each task assigns IDs to its own rows, which avoids a shuffle.
        """
        max_ids = (
            get_max_id(_with_json_text(part), "write_seq")
            for part in self.table.parts()
        )
        last_id = next(filter(None, max_ids), 0)
        write_seq = monotonically_increasing_id() + (last_id + 1)
        self.table.append(
            _to_storage_format(documents_df.withColumn("write_seq", write_seq))
        )
        return _with_json_text(next(self.table.parts())).drop("document")

    def delete(self, condition: Column) -> int:
        """Delete the documents matching ``condition`` and return the number deleted.

        The condition can use ``path`` and ``document``. The rewrite is skipped if no rows match.
        """
        stored_df = self.table.read()
        match_count = stored_df.where(condition).count()
        if match_count:
            self.table.replace(stored_df.where(~condition.eqNullSafe(True)))
        return match_count


def _to_storage_format(documents_df: DataFrame) -> DataFrame:
    document = coalesce("document", json_values.parse_variant("data"))
    parsed_df = documents_df.to(_STORAGE_SCHEMA).withColumn("document", document)
    return parsed_df.withColumn("data", nullif("data", to_json("document")))


def _with_json_text(stored_df: DataFrame) -> DataFrame:
    return stored_df.withColumn("data", coalesce("data", to_json("document")))
