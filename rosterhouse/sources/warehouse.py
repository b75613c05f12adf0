"""Storage and merge operations for the seven warehouse tables."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    expr,
    isnull,
    xxhash64,
)
from pyspark.sql.types import StructType

from rosterhouse.model import STRING, TABLES, TableSpec, struct_type
from rosterhouse.operators import constraints, scd
from rosterhouse.operators.ids import get_max_id
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.operators.partitions import spread
from rosterhouse.runtime import create_literal_df, materialize
from rosterhouse.sources.bucketed import BucketedTable
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.tables import HistoryTable, Table, ManifestLog

# Beyond a week of hourly merges, reading the change logs is no cheaper than a full table scan.
_LONGEST_BACKLOG = 168
# Upper bound on the size of one key during the count aggregation.
_KEY_BYTES = 200


class TableState(NamedTuple):
    """Identifies a committed version of a warehouse table."""

    edition: int
    version: int


class ChangeBacklog(NamedTuple):
    """Per-table ``changes`` since an earlier state, and the maximum ``merges`` of any table."""

    changes: dict[str, DataFrame]
    merges: int


class Warehouse:
    """The warehouse tables, each with the change log of its last merge.

    ``adopted`` provides seed tables from a previous warehouse. Each is a read-only fallback for
    the stored table until its first merge.

    A merge commits a table atomically, so a version is never closed without its successor. It
    rewrites only open versions, or the buckets of changed players, and raises ``QualityError`` on
    null or duplicate keys. Merging the same rows again is a no-op. A merge with the same ``label``
    as the previous one is a retry, and only completes the remaining steps.

    To replace all seven tables atomically, they are written as a new *edition*. Subsequent merges
    apply to that edition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        adopted: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.editions = ManifestLog(spark, f"{path}/editions")
        self._adopted = dict(adopted or {})
        self._tables: dict[str, Table | BucketedTable] = {}

    def stored(self, name: str) -> Table | BucketedTable:
        spec = TABLES[name]
        path = f"{self._home()}/{name}"
        if path not in self._tables:
            self._tables[path] = _table(self.spark, path, spec)
        return self._tables[path]

    def change_log(self, name: str) -> Table:
        return Table(self.spark, f"{self._home()}/changes/{name}")

    def quarantine(self, name: str) -> Table:
        """Return the table of rows that failed constraints, each with the violated ``rule``."""
        schema = StructType([*TABLES[name].stored_schema, *struct_type(rule=STRING)])
        return Table(self.spark, f"{self._home()}/quarantine/{name}", schema)

    def held(self, name: str) -> Table:
        """Return the changes withheld by the last screened merge, with the violated ``rule``."""
        schema = StructType(
            [*TABLES[name].schema, *struct_type(change_type=STRING, rule=STRING)]
        )
        return Table(self.spark, f"{self._home()}/held/{name}", schema)

    def read(self, name: str) -> DataFrame:
        """Read a table with all row versions. A missing table is empty; other errors propagate."""
        if self._stands_in(name):
            return self._adopted[name].to(TABLES[name].stored_schema)
        return self.stored(name).read()

    def read_all(self) -> dict[str, DataFrame]:
        """Read all seven tables from the same edition, keyed by name."""
        edition = Warehouse(self.spark, self._home(), self._adopted)
        return {name: edition.read(name) for name in TABLES}

    def read_active(self, name: str, last_closed: int = 0) -> DataFrame:
        """Read a table, skipping files of versions closed before the ``last_closed`` merges."""
        if TABLES[name].keeps_history and not self._stands_in(name):
            return self.stored(name).read_active(last_closed)
        return self.read(name)

    def read_within(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Read the active rows that match ``lookup_keys``, pruning buckets where possible."""
        join_keys = broadcast_if_small(lookup_keys)
        if TABLES[name].bucket_key in lookup_keys.columns and not self._stands_in(name):
            table = self.stored(name)
            rows = table.read_buckets(table.buckets_of(join_keys))
        else:
            rows = self.read_active(name)
        return rows.join(join_keys, lookup_keys.columns, "left_semi")

    def known_keys(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Return the values of the single-column ``lookup_keys`` that exist in any row version.

        Closed versions are read only if some keys are missing from the active rows.
        """

        def find_matching_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
            matched_df = rows.join(broadcast_if_small(keys), keys.columns, "left_semi")
            return matched_df.select(keys.columns).distinct()

        lookup_keys = materialize(lookup_keys)
        found = find_matching_keys(self.read_active(name), lookup_keys)
        if not TABLES[name].keeps_history or self._stands_in(name):
            return found
        found = materialize(found)
        missing = lookup_keys.join(found, lookup_keys.columns, "left_anti")
        return (
            found
            if missing.isEmpty()
            else found.union(find_matching_keys(self.read(name), missing))
        )

    def current(self, name: str) -> DataFrame:
        """Return the business columns of the current row for each key."""
        spec, rows = TABLES[name], self.read_active(name)
        if spec.keeps_history:
            rows = scd.current_versions(rows, spec.keys)
        return rows.select(*spec.schema.names)

    def changes(self, name: str) -> DataFrame:
        """Return the last merge's new, changed and rejected rows, tagged with ``change_type``."""
        return self.change_log(name).read()

    def rejected(self, name: str) -> DataFrame:
        """Return the changes the last merge rejected for not being newer than the open version."""
        return self.changes(name).where(col("change_type") == scd.REJECTED)

    def state(self, name: str) -> TableState:
        edition = self.editions.latest()
        table = self.stored(name).versions.latest()
        return TableState(edition.version, table.version)

    def changes_since(self, name: str, baseline: TableState) -> DataFrame | None:
        """Return the rows inserted or updated between ``baseline`` and the current state.

        A key has one row per merge that changed it, and ``log_file`` orders those chronologically.
        Returns ``None`` if anything other than a merge happened in between (such as a repair or a
        new edition), if a merge's change log has expired, or if there were too many merges.
        """
        fields = [
            field for field in TABLES[name].stored_schema if field.name != "end_date"
        ]
        schema = StructType(
            [*fields, *struct_type(change_type=STRING, changed_columns=STRING)]
        )
        current = self.state(name)
        versions = self.stored(name).versions
        if current == baseline:
            return create_literal_df(self.spark, [], schema.add("log_file", STRING))
        new_versions = range(baseline.version + 1, current.version + 1)
        is_recent = (
            current.edition == baseline.edition
            and 0 < len(new_versions) <= _LONGEST_BACKLOG
        )
        if not (baseline.version and is_recent):
            return None
        log_dir = self.change_log(name).path
        log_paths = [
            f"{log_dir}/{versions.numbered(version).label}" for version in new_versions
        ]
        if not all(map(FileSystemClient(self.spark).exists, log_paths)):
            return None
        changes = self.spark.read.schema(schema).parquet(*log_paths)
        return scd.accepted_changes(
            changes.withColumn("log_file", col("_metadata.file_path"))
        )

    def backlog(self, states_json: str | None) -> ChangeBacklog | None:
        """Return the changes since the per-table states in ``states_json``, or None if unknown."""
        baselines = {
            name: TableState(*state)
            for name, state in json.loads(states_json or "{}").items()
        }
        changes = {
            name: self.changes_since(name, state) for name, state in baselines.items()
        }
        if not changes or any(rows is None for rows in changes.values()):
            return None
        return ChangeBacklog(
            changes,
            max(self.state(n).version - baselines[n].version for n in baselines),
        )

    def find_changes(
        self,
        name: str,
        incoming: DataFrame,
        snapshot_ts: datetime | None = None,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the changes that ``merge`` would detect, without writing anything."""
        spec = TABLES[name]
        incoming = incoming.to(spec.schema)
        existing = (
            self.read_active(name) if within is None else self.read_within(name, within)
        )
        if spec.bucket_key and self.stored(name).exists():
            return scd.diff_aligned(
                self.stored(name).aligned(incoming), existing, spec.keys
            )
        if not spec.keeps_history:
            return scd.diff(incoming, existing, spec.keys)
        if snapshot_ts is None:
            raise ValueError(
                f"{name} keeps history, so a merge needs the time of its snapshot"
            )
        return scd.history_changes(existing, incoming, spec.keys, snapshot_ts)

    def with_changes(self, name: str, changes: DataFrame) -> DataFrame:
        """Return the full table with ``changes`` applied, without validating or writing it."""
        spec, existing = TABLES[name], self.read(name)
        if spec.keeps_history:
            return scd.apply_history_changes(
                existing, changes, spec.keys, self._last_id(name)
            )
        if spec.bucket_key and self.stored(name).exists():
            aligned_changes = self.stored(name).aligned(
                changes.select(spec.schema.names)
            )
            return scd.overlay_aligned(existing, aligned_changes, spec.keys)
        return scd.upsert(existing, changes, spec.keys)

    def merge(
        self,
        name: str,
        incoming: DataFrame,
        snapshot_ts: datetime | None = None,
        label: str | None = None,
        within: DataFrame | None = None,
    ) -> None:
        """Merge ``incoming``, which has one row per key. History tables require ``snapshot_ts``.

        ``within`` limits the comparison to matching stored rows, such as the players in a load.
        Every incoming key must match one of its rows.
        """
        self._apply(
            TABLES[name], self.find_changes(name, incoming, snapshot_ts, within), label
        )

    def apply_changes(self, name: str, changes: DataFrame) -> None:
        """Merge a subset of the ``find_changes`` output. The table must not have changed since."""
        self._apply(TABLES[name], changes, None)

    def merge_observed(
        self, name: str, observations: DataFrame, label: str | None = None
    ) -> None:
        """Merge multiple snapshots in one pass, given one row per key and ``start_date``."""
        spec = TABLES[name]
        changes = scd.observed_changes(self.read_active(name), observations, spec.keys)
        self._apply(spec, changes, label)

    def add(self, name: str, rows: DataFrame) -> None:
        """Insert rows whose keys are known not to conflict. Versions keep dates but get new ids."""
        spec = TABLES[name]
        columns = [
            *spec.schema.names,
            *(["start_date", "end_date"] if spec.keeps_history else []),
        ]
        change_exprs = f"'{scd.NEW}' AS change_type", "string(NULL) AS changed_columns"
        self._apply(spec, rows.selectExpr(*columns, *change_exprs), None)

    def end_versions(self, name: str, end_dates: DataFrame) -> None:
        """Close open versions with the ``end_date`` from ``end_dates``, matching on ``id``."""
        self.stored(name).replace_active(
            scd.end_versions(self.read_active(name), end_dates)
        )

    def restore(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must already include any ids and dates."""
        table = self.stored(name)
        rows = rows.to(TABLES[name].stored_schema)
        if TABLES[name].keeps_history:
            table.replace_active(scd.open_versions(rows), scd.closed_versions(rows))
        else:
            table.replace(rows)

    @contextmanager
    def next_edition(self, label: str | None = None) -> Iterator["Warehouse"]:
        """Yield an empty warehouse that atomically replaces this one if the block succeeds."""
        base = self.editions.latest()
        folder = self.editions.new_folder(base)
        yield Warehouse(self.spark, f"{self.editions.path}/{folder}")
        self.editions.publish(base, [folder], label=label)

    def _home(self) -> str:
        return next(iter(self.editions.folders()), self.path)

    def _stands_in(self, name: str) -> bool:
        return name in self._adopted and not self.stored(name).exists()

    def _last_id(self, name: str) -> int:
        """Return the maximum id, which belongs to a version the last merge left open or closed."""
        return get_max_id(self.read_active(name, last_closed=1))

    def _apply(self, spec: TableSpec, changes: DataFrame, label: str | None) -> None:
        """Apply changes with the smallest write: a no-op, an append or a mutable-row rewrite."""
        table = self.stored(spec.name)
        log = self.change_log(spec.name)
        changes = log.replace(changes, label)
        # Label the new table version with the change log folder that produced it.
        (log_folder,) = log.versions.latest().folders
        change_types = _validate_change_types(changes, spec)
        needs_rewrite = self._stands_in(spec.name) or scd.CHANGED in change_types
        if not needs_rewrite and scd.NEW not in change_types:
            table.create()
        elif spec.keeps_history and needs_rewrite:
            active = self.read_active(spec.name)
            last_id = self._last_id(spec.name)
            rows = scd.apply_history_changes(active, changes, spec.keys, last_id)
            table.replace_active(
                scd.open_versions(rows), scd.closed_versions(rows), log_folder
            )
        elif spec.keeps_history:
            columns = spec.stored_schema.names
            last_id = self._last_id(spec.name)
            table.append(
                scd.build_new_versions(changes, spec.keys, columns, last_id), log_folder
            )
        elif spec.bucket_key and table.exists():
            buckets = table.buckets_of(changes)
            aligned_changes = table.aligned(changes.select(spec.schema.names))
            rows = scd.upsert_aligned(
                table.read_buckets(buckets), aligned_changes, spec.keys
            )
            table.replace_buckets(rows, buckets, log_folder)
        elif needs_rewrite:
            table.replace(self.with_changes(spec.name, changes), log_folder)
        else:
            write = table.append if table.exists() else table.replace
            write(changes.select(spec.schema.names), log_folder)


def _table(spark: SparkSession, path: str, spec: TableSpec) -> Table | BucketedTable:
    if spec.bucket_key:
        return BucketedTable(spark, path, spec.bucket_key, spec.keys, spec.schema)
    return (HistoryTable if spec.keeps_history else Table)(
        spark, path, spec.stored_schema
    )


def _validate_change_types(changes: DataFrame, spec: TableSpec) -> set[str]:
    """Check ``changes`` for null or duplicate keys and return its distinct change types.

    Keys are wide, so their hashes are counted first. Only potential violations are compared in full.
    """
    key_columns = [*spec.keys, "start_date"] if spec.keeps_history else list(spec.keys)
    null_checks = {
        f"not_null_{n}": isnull(n) for n in key_columns if n not in spec.nullable_keys
    }
    keys = changes.select(
        "change_type", *key_columns, xxhash64(*key_columns).alias("_digest")
    )
    has_null_key = array_contains(array(*null_checks.values()), True).alias("_lacking")
    hashes = spread(
        keys.select("change_type", "_digest", has_null_key), ["_digest"], _KEY_BYTES
    )
    counts = hashes.groupBy(hashes.columns).count()
    is_candidate = expr("count > 1 OR _lacking")
    candidates_by_type = dict(
        counts.groupBy("change_type").agg(count_if(is_candidate)).collect()
    )
    if any(candidates_by_type.values()):
        candidates = keys.join(
            counts.where(is_candidate).hint("merge"), "_digest", "left_semi"
        )
        key_counts = candidates.groupBy("change_type", "_digest", *key_columns).count()
        rules = {"primary_key": col("count") > 1} | null_checks
        totals = key_counts.agg(
            *(count_if(c).alias(rule) for rule, c in rules.items())
        ).first()
        if violations := {rule: n for rule, n in totals.asDict().items() if n}:
            raise constraints.QualityError(spec.name, violations)
    return set(candidates_by_type)
