"""Export and import raw snapshots using a store with one Parquet object per clan and member.

The document ``{clan}/{stamp}/{name}.json`` maps to the object ``{clan}/{stamp}/{name}.parquet``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, expr, regexp_replace, xxhash64

from rosterhouse.functions import json_values, paths
from rosterhouse.model import SNAPSHOT_KEY, Snapshots
from rosterhouse.operators.dedup import keep_last
from rosterhouse.operators.entity_objects import from_parquet, to_parquet
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.plans import crawl, snapshots
from rosterhouse.runtime import materialize
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.objects import ObjectStore

_ENTITY_KEY = [*SNAPSHOT_KEY, "tag"]


def export_documents(documents_df: DataFrame, store: ObjectStore) -> int:
    """Write the latest document for each ``.json`` path as an object and return the object count.

    A document that cannot be converted is written as an empty object, so the failure is visible.
    """
    latest_df = keep_last(
        documents_df.where(col("path").endswith(".json")), ["path"], ["write_seq"]
    )
    key = regexp_replace("path", r"json\z", "parquet").alias("key")
    return store.put(latest_df.select(key, to_parquet("data").alias("content")))


def import_objects(objects_df: DataFrame, lake: Lake) -> DataFrame:
    """Load clan and member objects, given as ``key`` and ``content`` rows, into the raw store.

    Returns the ``imported_objects`` report, which has a ``status`` for each ``object_key``:
    ``clan`` or ``member``, with the snapshot and tag it was stored under, or else ``bad_path`` or
    ``unreadable``. Invalid objects do not fail the job, and reimporting creates no duplicates.
    """
    decoded_df = materialize(_decode_objects(objects_df))
    valid_df = decoded_df.where("status IN ('clan', 'member')")
    label = (
        f"objects-{valid_df.agg(bit_xor(xxhash64('object_key', 'data'))).first()[0]}"
    )
    if lake.raw.versions.latest().label != label:
        entities_df = valid_df.select(
            col("status").alias("kind"),
            *_ENTITY_KEY,
            col("snapshot_ts").alias("landed_at"),
            json_values.fields(
                json_values.parse_variant("data", as_written=True)
            ).alias("fields"),
            json_values.has_lossy_numbers("data").alias("is_fragile"),
        )
        lake.raw.write(
            _drop_stored_orphan_members(crawl.to_snapshots(entities_df), lake), label
        )
    return lake.report("imported_objects").replace(decoded_df.drop("data"))


def with_stored_values(report_df: DataFrame, lake: Lake) -> DataFrame:
    """Enrich an import report with ``name``, ``points`` and ``item_count`` from the raw store."""
    inventory_df = snapshots.inventory(lake.raw.read()).withColumnRenamed(
        "kind", "status"
    )
    enriched_df = report_df.join(inventory_df, ["status", *_ENTITY_KEY], "left")
    return enriched_df.select(*report_df.columns, "name", "points", "item_count")


def _decode_objects(objects_df: DataFrame) -> DataFrame:
    """Decode objects into ``object_key``, ``status`` and, if valid, entity key and JSON ``data``."""
    parsed_path = paths.parse_entity_path("key", extension="parquet")
    parsed_df = objects_df.select("key", parsed_path.alias("address"), "content")
    data = from_parquet(expr("if(address IS NULL, NULL, content)"))
    return parsed_df.withColumn("data", data).selectExpr(
        "key AS object_key",
        "if(address IS NULL, 'bad_path', if(data IS NULL, 'unreadable', address.kind)) AS status",
        *(f"if(data IS NULL, NULL, address.{name}) AS {name}" for name in _ENTITY_KEY),
        "data",
    )


def _drop_stored_orphan_members(incoming: Snapshots, lake: Lake) -> Snapshots:
    """Drop members that have no incoming clan record and are already stored.

    Only a clan record replaces a stored snapshot, so these members would otherwise be duplicated.
    """
    if not lake.raw.last_load():
        return incoming
    snapshot_keys_df = broadcast_if_small(incoming.clans.select(SNAPSHOT_KEY))
    orphans_df = incoming.members.select(_ENTITY_KEY).join(
        snapshot_keys_df, SNAPSHOT_KEY, "left_anti"
    )
    stored_df = snapshots.members_of(lake.raw.read().members, orphans_df)
    stored_keys_df = broadcast_if_small(stored_df.select(_ENTITY_KEY))
    return incoming._replace(
        members=incoming.members.join(stored_keys_df, _ENTITY_KEY, "left_anti")
    )
