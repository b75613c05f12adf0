"""Load the icon store from fetched wiki pages and images, and publish images as files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, length, sha2, substring

from rosterhouse.operators import scd
from rosterhouse.plans import icons
from rosterhouse.runtime import checkpoint, run_concurrently
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.object_sink import write_objects
from rosterhouse.sources.objects import ObjectStore


def store_icons(
    inputs: InputTables, lake: Lake, object_store: ObjectStore | None = None
) -> DataFrame:
    """Upsert one image per troop, level and file, and return all stored icons.

    Icons are matched by key; other stored icons are unchanged. Images that could not be fetched
    are listed in the ``unfetched_images`` report.

    Merges link to any icon listed in the icon store, so when ``object_store`` is given, the objects
    are published there before the icon store is updated.
    """
    listings_df = inputs.read("wiki_categories")
    images_df = inputs.read("wiki_images")
    manifest_df = checkpoint(
        icons.build_manifest(listings_df, inputs.read_spread("wiki_pages"))
    )
    objects_df = icons.icon_objects(manifest_df, images_df)
    if lake.icons.exists():
        objects_df = scd.upsert(lake.icons.read(), objects_df, ["key"])
    if object_store:
        objects_df = checkpoint(objects_df)
        object_store.put(objects_df)
    stored_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.icons.replace(objects_df),
        lambda: lake.report("unfetched_images").replace(
            icons.find_unfetched_icons(manifest_df, images_df)
        ),
    )
    return stored_df


def publish_icons(
    inputs: InputTables, lake: Lake, folder: str | None = None
) -> ObjectStore:
    """Write each icon as an object under its key, then link the stored camps to those keys.

    Objects are written to ``folder`` if given, otherwise to the lake. The job is idempotent.
    """
    object_store = ObjectStore(lake.spark, folder) if folder else lake.objects("icons")
    store_icons(inputs, lake, object_store)
    update_warehouse_icon_links(lake)
    return object_store


def with_icon_links(
    player_camp_df: DataFrame, item_df: DataFrame, lake: Lake
) -> DataFrame:
    """Link ``player_camp_df`` to the lake's icon keys, if the icon store exists."""
    if not lake.icons.exists():
        return player_camp_df
    return icons.link_icons(
        player_camp_df, item_df, lake.icons.read().selectExpr("key AS icon_key")
    )


def update_warehouse_icon_links(lake: Lake) -> None:
    """Link existing camp rows to the stored icons. Later merges link their own rows."""
    warehouse = lake.warehouse
    if warehouse.stored("player_camp").exists():
        linked_df = with_icon_links(
            warehouse.read("player_camp"), warehouse.read("item"), lake
        )
        warehouse.merge("player_camp", linked_df)


def export_images(images_df: DataFrame, folder: str) -> int:
    """Write each non-empty image to a file named by the hash of its ``url`` and return the count.

    URLs make poor file names. The hash's first hex digit shards the files across 16 folders.
    """
    digest = sha2("url", 256)
    key = format_string("%s/%s.bin", substring(digest, 1, 1), digest)
    return write_objects(
        images_df.where(length("content") > 0).withColumn("key", key), folder
    )
