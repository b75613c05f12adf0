"""Queries that extract, store and publish troop icons from a fan wiki."""

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.jobs.icons import export_images, publish_icons, store_icons
from rosterhouse.model import ITEM_LISTS
from rosterhouse.operators.captions import extract_captioned_images
from rosterhouse.plans import icons, normalize, snapshots
from rosterhouse.runtime import map_concurrently, new_scratch_path
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.objects import read_objects


def troop_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed wiki articles on permanent troops and heroes, with their slugs and URLs."""
    return icons.troop_titles(InputTables(spark, data_dir).read("wiki_categories"))


def page_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the images of each article's subject that have a level caption."""
    return extract_captioned_images(
        InputTables(spark, data_dir).read_spread("wiki_pages")
    )


def icon_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each troop and level to its source image and object key."""
    inputs = InputTables(spark, data_dir)
    return icons.build_manifest(
        inputs.read("wiki_categories"), inputs.read_spread("wiki_pages")
    )


def icon_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the icon store and return each object's source URL, size and checksum."""
    stored_icons = store_icons(InputTables(spark, data_dir), Lake.scratch(spark))
    return icons.fingerprint_objects(stored_icons).selectExpr(
        "key AS icon_key", "url", "byte_count", "sha256"
    )


def camp_icon_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's items, linked to the icon for their level where one exists."""
    inputs = InputTables(spark, data_dir)
    members = snapshots.latest_rosters(inputs.snapshots(), *ITEM_LISTS)
    icon_images = icons.select_icon_images(
        icon_manifest(spark, data_dir), inputs.read("wiki_images")
    )
    return icons.link_icons(
        normalize.player_camp(members), normalize.item(members), icon_images
    )


def icon_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish icon objects, link ``player_camp`` rows to them and report each icon's usage."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    members = snapshots.latest_rosters(inputs.snapshots(), *ITEM_LISTS)
    builders = {"player_camp": normalize.player_camp, "item": normalize.item}
    map_concurrently(
        spark,
        lambda name: lake.warehouse.restore(name, builders[name](members)),
        builders,
    )
    published_icons = publish_icons(inputs, lake)
    return icons.link_usage(published_icons.read(), lake.warehouse.read("player_camp"))


def binary_object_read(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Export fetched images, read them back and return each file's size, checksum and PNG flag."""
    export_dir = new_scratch_path(spark, "images")
    export_images(InputTables(spark, data_dir).read_spread("wiki_images"), export_dir)
    objects = icons.fingerprint_objects(read_objects(spark, export_dir, prefix))
    return objects.selectExpr("key AS object_key", "byte_count", "sha256", "is_png")
