"""Flat raw tables, partitioned by ``run_date`` so that a write only replaces affected dates."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

from rosterhouse.operators import flatten
from rosterhouse.operators.conform import conform_to_schema
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.tables import Manifest, StoredTable

# Partition by a copy of run_date so that run_date itself stays in the data files.
_PARTITION_COLUMN = "run_date_folder"


class WideTable(StoredTable):
    """A flat table partitioned by a non-null ``run_date``.

    A ``condition`` is a SQL predicate on the stored columns. Its ``:name`` parameters are bound
    from ``params``, so values are never interpolated into the SQL.
    """

    def dates(self) -> list[date]:
        """Return the sorted run dates that have rows, without reading any data files."""
        return sorted(map(_parse_partition_date, self.versions.latest().folders))

    def row_counts(self) -> dict[date, int]:
        """Return the row count for each run date."""
        return _count_by_date(self.read())

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the partitions for the given run dates, without listing any others."""
        latest = self.versions.latest()
        return self._scan(
            latest,
            [name for name in latest.folders if _parse_partition_date(name) in dates],
        )

    def replace_dates(self, rows: DataFrame, emptied: Collection[date] = ()) -> None:
        """Overwrite the date partitions in ``rows``, and drop any others listed in ``emptied``.

        A missing table is created with the schema of ``rows``. Otherwise the rows are conformed to
        the table schema: extra columns are dropped and missing ones are null.
        """
        base = self.versions.latest()
        schema = self._layout(base) if base.version else rows.schema
        folder = self.versions.new_folder(base)
        output_df = conform_to_schema(rows, schema).withColumn(
            _PARTITION_COLUMN,
            coalesce("run_date", raise_error("a row has no run_date")),
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        names = FileSystemClient(self.spark).subfolders(f"{self.path}/{folder}")
        partitions = [
            f"{folder}/{name}" for name in names if name.startswith(_PARTITION_COLUMN)
        ]
        self._swap(
            base,
            {*emptied, *map(_parse_partition_date, partitions)},
            partitions,
            schema,
        )

    def find(
        self,
        run_date: date | None = None,
        condition: str | None = None,
        params: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Return the rows matching the run date and condition, with JSON columns decoded."""
        rows = self._marked(run_date, condition, params)
        return flatten.decode_columns(rows.where("_matches").drop("_matches"))

    def delete(
        self,
        run_date: date | None = None,
        condition: str | None = None,
        params: Mapping[str, Any] | None = None,
    ) -> dict[date, int]:
        """Delete the rows that ``find`` would match and return the deleted row count per date.

        With no date or condition, all rows are deleted. Rows where the condition is null are kept.
        Without a condition, whole partitions are dropped and no data is rewritten.
        """
        rows = self._marked(run_date, condition, params)
        counts = _count_by_date(rows.where("_matches"))
        if counts and condition is None:
            base = self.versions.latest()
            self._swap(base, counts, [], self._layout(base))
        elif counts:
            affected_df = _flag_matches(self.read_dates(counts), condition, params)
            self.replace_dates(
                affected_df.where("_matches IS NOT TRUE"), emptied=counts
            )
        return counts

    def _marked(
        self,
        run_date: date | None,
        condition: str | None,
        params: Mapping[str, Any] | None,
    ) -> DataFrame:
        rows = self.read() if run_date is None else self.read_dates([run_date])
        return _flag_matches(rows, "true" if condition is None else condition, params)

    def _swap(
        self,
        base: Manifest,
        removed_dates: Collection[date],
        new_folders: list[str],
        schema: StructType,
    ) -> None:
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_date(folder) not in removed_dates
        ]
        self.versions.publish(base, retained + new_folders, schema)


def _count_by_date(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy("run_date").count().collect())


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _flag_matches(
    rows: DataFrame, condition: str, params: Mapping[str, Any] | None
) -> DataFrame:
    """Add a ``_matches`` column with the result of evaluating ``condition``."""
    escaped_condition = condition.replace("{", "{{").replace("}", "}}")
    return rows.sparkSession.sql(
        f"SELECT *, ({escaped_condition}) AS _matches FROM {{rows}}",
        dict(params or {}),
        rows=rows,
    )
