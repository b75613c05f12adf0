"""Change detection and merges for Type 1 and Type 2 slowly changing dimensions (SCD).

A history table has one row per version, with an ``id``, valid from ``start_date`` (inclusive) to
``end_date`` (exclusive). All comparisons are null-safe. Keys missing from the incoming rows are
left unchanged, because absence from a crawl does not imply deletion.

Detecting and applying changes are separate steps, so that a job can store the changes as an audit
trail, count them, and skip writing a table that has none.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from rosterhouse.functions.times import OPEN_END_DATE, to_utc_date
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.dedup import keep_last
from rosterhouse.operators.ids import with_surrogate_ids
from rosterhouse.operators.joins import broadcast_if_small, join_null_safe, join_summary
from rosterhouse.operators.ordering import with_neighbours

# Values of the change_type column.
NEW = "new"
CHANGED = "changed"
REJECTED = "rejected"


def open_versions(history: DataFrame) -> DataFrame:
    """Return the versions that are still valid. A null ``end_date`` is corrupt, not open."""
    return history.where(_is_open())


def closed_versions(history: DataFrame) -> DataFrame:
    """Return the versions that are not open. Merges never modify these."""
    return history.where(~_is_open())


def open_versions_for(history: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the open versions that match a row of ``lookup_keys`` on all of its columns."""
    return join_summary(
        open_versions(history), lookup_keys.distinct(), lookup_keys.columns, "left_semi"
    )


def current_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one open version per key, keeping the highest id if a corrupt table has several."""
    return keep_last(open_versions(history), keys, ["id"])


def diff(incoming: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the incoming rows that are new or differ from the current row for their key.

    Adds ``change_type`` and, for changed rows, the comma-separated ``changed_columns``. Both inputs
    must have at most one row per key.
    """
    value_columns = _values(incoming, keys)
    return _classify_changes(
        _join_stored_row(incoming, current, keys, value_columns), value_columns
    ).drop("_stored")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into a Type 1 table, replacing matching rows and inserting new ones."""
    unchanged = join_null_safe(
        target, broadcast_if_small(changes.select(*keys)), keys, "left_anti"
    )
    return unchanged.unionByName(changes.select(*target.columns))


def diff_aligned(
    incoming: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``diff``, but avoids a shuffle if the inputs are co-partitioned on a subset of ``keys``.

    A join would shuffle both on the full key. A union preserves their partitioning, and the window
    only requires that rows with the same key are in the same partition.
    """
    value_columns = _values(incoming, keys)
    stored = current.select(*keys, struct(*value_columns).alias("_own"))
    stored_row = first("_own", ignorenulls=True).over(Window.partitionBy(*keys))
    paired = (
        union_all([incoming, stored])
        .withColumn("_stored", stored_row)
        .where("_own IS NULL")
    )
    return _classify_changes(paired, value_columns).drop("_own", "_stored")


def upsert_aligned(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``upsert``, but avoids a shuffle for any number of changes; see ``diff_aligned``."""
    combined = union_all(
        [changes.select(*target.columns, lit(True).alias("_is_change")), target]
    )
    return keep_last(combined, keys, ["_is_change"], keep=target.columns)


def overlay_aligned(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``upsert_aligned``, but keeps duplicate keys so constraint checks can detect them."""
    combined = union_all(
        [changes.select(*target.columns, lit(True).alias("_is_change")), target]
    )
    flagged = combined.withColumn(
        "_has_change", F.max("_is_change").over(Window.partitionBy(*keys))
    )
    return flagged.where("_is_change <=> _has_change").select(target.columns)


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row-level changes between two states of a table with one row per key.

    ``change_type`` is ``insert``, ``update`` or ``delete``. Inserts and updates have the new
    values, and deletes have the old ones.
    """
    value_struct = struct(*_values(after, keys))
    sides = [
        before.select(*keys, value_struct.alias("old")),
        after.select(*keys, value_struct.alias("new")),
    ]
    paired = (
        union_all(sides)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in ("old", "new")))
    )
    change_type = (
        "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change_type"
    )
    changed = paired.where("NOT old <=> new")
    return changed.selectExpr(*keys, change_type, "inline(array(coalesce(new, old)))")


def history_changes(
    history: DataFrame, incoming: DataFrame, keys: Sequence[str], snapshot_ts: datetime
) -> DataFrame:
    """Return the versions that a snapshot taken at ``snapshot_ts`` would open; see ``diff``.

    A change at or before the start of the current version is marked as rejected, because applying
    it would create an empty or reversed interval. Its ``blocked_by`` column holds that version.
    """
    value_columns = _values(incoming, keys)
    versions = incoming.withColumns(
        {"start_date": lit(snapshot_ts), "end_date": lit(OPEN_END_DATE)}
    )
    return _classify_versions(
        _join_current_version(versions, history, keys, value_columns), value_columns
    )


def observed_changes(
    history: DataFrame, observations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``history_changes``, but processes observations from many snapshots in one pass.

    ``observations`` has one row per key and ``start_date``. Each is compared with the previous
    observation, or with the current version if no earlier observation was accepted.
    """
    value_columns = _values(observations, [*keys, "start_date"])
    ordered = with_neighbours(observations, keys, "start_date", value_columns).drop(
        "following"
    )
    previous_was_applied = col("previous").isNotNull() & (
        col("_since").isNull() | (col("previous.start_date") > col("_since"))
    )
    paired = _join_current_version(ordered, history, keys, value_columns).withColumn(
        "_stored", when(previous_was_applied, col("previous")).otherwise(col("_stored"))
    )
    return _end_at_next_start(
        _classify_versions(paired.drop("previous"), value_columns), keys
    )


def accepted_changes(changes: DataFrame) -> DataFrame:
    """Filter out rejected changes."""
    return changes.where(col("change_type") != REJECTED)


def rejected_values(
    changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot rejected changes to one row per differing column, with values cast to strings."""
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col("blocked_by")[name].cast("string").alias("stored_value"),
            col(name).cast("string").alias("incoming_value"),
        )
        for name in value_columns
    )
    rejected = changes.where(col("change_type") == REJECTED)
    unpivoted = rejected.select(
        *keys, "blocked_by", "start_date", inline(array(*comparisons))
    )
    return unpivoted.where("NOT stored_value <=> incoming_value").selectExpr(
        *keys,
        "column_name",
        "blocked_by.id AS stored_id",
        "blocked_by.start_date AS stored_start",
        "start_date AS change_ts",
        "stored_value",
        "incoming_value",
    )


def build_new_versions(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str], after_id: int
) -> DataFrame:
    """Convert accepted ``changes`` to history rows with ``columns`` and ids above ``after_id``."""
    return with_surrogate_ids(
        accepted_changes(changes), [*keys, "start_date"], after_id
    ).select(*columns)


def apply_history_changes(
    history: DataFrame, changes: DataFrame, keys: Sequence[str], after_id: int
) -> DataFrame:
    """Return the full history with superseded versions closed and new versions appended.

    ``after_id`` is the maximum id in ``history``. Closed versions, which make up most of a
    long-lived table, pass through without a shuffle.
    """
    close_times = (
        accepted_changes(changes)
        .groupBy(*keys)
        .agg(F.min("start_date").alias("_closed_at"))
    )
    previously_open = (
        join_null_safe(open_versions(history), close_times, keys, "left")
        .withColumn("end_date", coalesce("_closed_at", "end_date"))
        .drop("_closed_at")
    )
    new_versions = build_new_versions(changes, keys, history.columns, after_id)
    return (
        closed_versions(history).unionByName(previously_open).unionByName(new_versions)
    )


def end_versions(history: DataFrame, end_dates: DataFrame) -> DataFrame:
    """Close the versions listed by ``id`` in ``end_dates``, without opening new ones."""
    updates = broadcast_if_small(end_dates.selectExpr("id", "end_date AS _ended"))
    joined = history.join(updates, "id", "left")
    return joined.withColumn("end_date", coalesce("_ended", "end_date")).select(
        history.columns
    )


def to_versions(
    observations: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Convert one row per key and ``start_date`` into contiguous versions, leaving the last open.

    Rows whose ``tracked_columns`` are unchanged from the previous row are dropped.
    """
    is_changed = col("previous").isNull() | (
        _changed_column_names(tracked_columns, "previous") != ""
    )
    version_starts = with_neighbours(
        observations, keys, "start_date", tracked_columns
    ).where(is_changed)
    return _end_at_next_start(version_starts.drop("previous", "following"), keys)


def repair_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild a corrupt history from its start dates and values, ignoring stored end dates.

    Deduplicates on key and ``start_date``, keeping the highest id. Ids are preserved.
    """
    tracked_columns = _values(history, [*keys, "id", "start_date", "end_date"])
    version_starts = keep_last(history.drop("end_date"), [*keys, "start_date"], ["id"])
    return to_versions(version_starts, keys, tracked_columns).select(*history.columns)


def daily_versions(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Build numbered versions at daily grain from each key's last snapshot per UTC day.

    Only changes to ``tracked_columns`` create a version. The windows run on one row per key and day.
    """
    dated = snapshots.select(
        *keys,
        *tracked_columns,
        time_column,
        to_utc_date(time_column).alias("start_date"),
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    next_start = lead("start_date").over(window)
    return (
        keep_last(dated, [*keys, "start_date"], [time_column])
        .withColumn("_before", lag(struct(*tracked_columns)).over(window))
        .where(
            col("_before").isNull()
            | (_changed_column_names(tracked_columns, "_before") != "")
        )
        .select(
            *keys,
            row_number().over(window).alias("version"),
            *tracked_columns,
            "start_date",
            coalesce(next_start, lit(OPEN_END_DATE.date())).alias("end_date"),
            next_start.isNull().alias("is_current"),
        )
    )


def _is_open() -> Column:
    return col("end_date").eqNullSafe(lit(OPEN_END_DATE))


def _values(rows: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in exclude]


def _changed_column_names(columns: Sequence[str], struct_column: str) -> Column:
    """Return the comma-separated names of the ``columns`` that differ from ``struct_column``."""
    return concat_ws(
        ",",
        *(
            when(expr(f"NOT `{name}` <=> {struct_column}.`{name}`"), name)
            for name in columns
        ),
    )


def _join_stored_row(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    stored_columns: Sequence[str],
) -> DataFrame:
    """Add the stored row as the struct ``_stored``, which is null only for unmatched keys."""
    stored_structs = stored.select(
        *keys, struct(*(stored_columns or keys)).alias("_stored")
    )
    # Use a sort-merge join: both sides are full tables, even if their compressed files look small.
    return join_null_safe(rows, stored_structs.hint("merge"), keys, "left")


def _join_current_version(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    stored_columns = ["id", "start_date", *value_columns]
    current = col("_stored")
    return _join_stored_row(
        rows, current_versions(history, keys), keys, stored_columns
    ).withColumns(
        {
            "_current": current,
            "_stored": current.dropFields("id"),
            "_since": current.start_date,
        }
    )


def _classify_changes(paired: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    is_new = col("_stored").isNull()
    changed_columns = _changed_column_names(value_columns, "_stored")
    return paired.where(is_new | (changed_columns != "")).withColumns(
        {
            "change_type": when(is_new, NEW).otherwise(CHANGED),
            "changed_columns": when(~is_new, changed_columns),
        }
    )


def _classify_versions(paired: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    is_stale = col("start_date") <= col("_since")
    change_type = when(is_stale, REJECTED).otherwise(col("change_type"))
    status_columns = {
        "change_type": change_type,
        "blocked_by": when(is_stale, col("_current")),
    }
    return (
        _classify_changes(paired, value_columns)
        .withColumns(status_columns)
        .drop("_current", "_stored", "_since")
    )


def _end_at_next_start(version_starts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        with_neighbours(version_starts, keys, "start_date")
        .withColumn("end_date", coalesce("following.start_date", lit(OPEN_END_DATE)))
        .drop("previous", "following")
    )
