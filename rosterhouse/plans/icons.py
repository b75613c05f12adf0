"""Extract one icon per troop and level from a fan wiki's listings, articles and images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, posexplode, sha2, substring

from rosterhouse.functions import paths, text
from rosterhouse.operators.captions import extract_captioned_images
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.dedup import keep_last
from rosterhouse.operators.ranges import explode_range

WIKI_URL = "https://wiki.example/wiki/"

# The wiki categories that list troops and heroes.
CATEGORIES = (
    "Category:Elixir Troops",
    "Category:Dark Elixir Troops",
    "Category:Super Troops",
    "Category:Heroes",
)
# Title keywords that identify articles about temporary units.
TEMPORARY_WORDS = (
    "Temporary",
    "Event",
    "Seasonal",
    "Obstacle",
    "Party",
    "Pumpkin",
    "Royal Ghost",
    "Santa",
    "Ice Wizard",
    "Giant Skeleton",
)
# The magic bytes at the start of every PNG file.
PNG_SIGNATURE = bytes.fromhex("89504E470D0A1A0A")


def troop_titles(listings: DataFrame, wiki_url: str = WIKI_URL) -> DataFrame:
    """Return listed articles on permanent troops and heroes. Drops subpages but keeps duplicates."""
    entries = (
        listings.where(col("category").isin(*CATEGORIES))
        .select(
            "listing_id", posexplode("categorymembers.title").alias("position", "title")
        )
        .where(
            ~text.lower_case("title").rlike("|".join(["/", *TEMPORARY_WORDS]).lower())
        )
    )
    return entries.withColumns(
        {"slug": text.slug("title"), "page_url": text.page_url(lit(wiki_url), "title")}
    )


def build_manifest(
    listings: DataFrame, pages: DataFrame, lenient: bool = False
) -> DataFrame:
    """Build a manifest with one row per image and level, and the ``icon_key`` to store it under.

    Only pages with a listed title are parsed. See ``parse_level_range`` for ``lenient``.
    """
    troop_pages = pages.join(
        troop_titles(listings).select("title").distinct(), "title", "left_semi"
    )
    level_range = text.parse_level_range("caption", lenient)
    images = explode_range(
        extract_captioned_images(troop_pages), *level_range, "level", spread=True
    )
    images = images.select("title", "position", col("level").cast("int"), "url")
    return images.withColumn(
        "icon_key", paths.icon_key(text.slug("title"), "level", "url")
    )


def find_unfetched_icons(icon_manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Return the manifest rows with no fetched content."""
    return icon_manifest.join(_fetched_urls(images), "url", "left_anti")


def select_icon_images(icon_manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Select one fetched image ``url`` per ``icon_key``, keeping the last by title and position."""
    fetched = icon_manifest.join(_fetched_urls(images), "url", "left_semi")
    return keep_last(fetched, ["icon_key"], ["title", "position"], keep=["url"])


def icon_objects(icon_manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Return each icon's ``key``, ``url`` and ``content``, joining content after deduplication."""
    selected_images = select_icon_images(icon_manifest, images).join(images, "url")
    return selected_images.selectExpr("icon_key AS key", "url", "content")


def fingerprint_objects(objects: DataFrame) -> DataFrame:
    """Replace the ``content`` column with ``byte_count``, ``sha256`` and ``is_png``."""
    return objects.withColumns(
        {
            "byte_count": length("content").cast("bigint"),
            "sha256": sha2("content", 256),
            "is_png": substring("content", 1, len(PNG_SIGNATURE)) == lit(PNG_SIGNATURE),
        }
    ).drop("content")


def link_icons(
    player_camp: DataFrame, item: DataFrame, icon_keys: DataFrame
) -> DataFrame:
    """Set ``icon_link`` in ``player_camp`` to the smallest ``icon_key`` for each item and level."""
    icons_by_level = icon_keys.groupBy(
        paths.segment("icon_key", 1).alias("slug"),
        paths.segment("icon_key", 2).cast("int").alias("level"),
    ).agg(F.min("icon_key").alias("icon_link"))
    item_slugs = item.select(
        col("id").alias("item_id"), text.slug("name").alias("slug")
    )
    links = item_slugs.join(icons_by_level, "slug").drop("slug")
    linked = player_camp.drop("icon_link").join(links, ["item_id", "level"], "left")
    return linked.select(*player_camp.columns)


def link_usage(objects: DataFrame, player_camp: DataFrame) -> DataFrame:
    """Return ``byte_count``, ``sha256`` and ``linked_rows`` in ``player_camp`` per ``icon_key``.

    The result always includes a null-key row that counts the unlinked rows. Dangling links have a
    null ``byte_count``.
    """
    link_counts = player_camp.groupBy(col("icon_link").alias("key")).count()
    unlinked_count = link_counts.where("key IS NULL").agg(F.sum("count").alias("count"))
    usage = fingerprint_objects(objects).join(
        link_counts.where("key IS NOT NULL"), "key", "full"
    )
    return union_all([usage, unlinked_count]).selectExpr(
        "key AS icon_key", "byte_count", "sha256", "coalesce(count, 0) AS linked_rows"
    )


def _fetched_urls(images: DataFrame) -> DataFrame:
    return images.where("content IS NOT NULL").select("url")
