"""Clan and player progression. Uses raw snapshots because the warehouse overwrites levels.

Exploding the full history yields tens of rows per member row, nearly all unchanged from the
previous hour. These plans therefore hash-aggregate first and sort only the much smaller result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    try_divide,
    unix_micros,
)

from rosterhouse.functions.times import to_utc_date
from rosterhouse.model import SNAPSHOT_KEY
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.dedup import keep_first, keep_last
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.operators.ordering import with_neighbours, with_rank
from rosterhouse.plans.normalize import achievement_entries, item_entries
from rosterhouse.runtime import checkpoint

# Items use a composite key here, whereas the warehouse keys them by name alone.
_ITEM_KEY = ["type", "village", "name"]
_PLAYER_ITEM_KEY = ["tag", "name", "type", "village"]


def clan_daily_trend(clans: DataFrame) -> DataFrame:
    """Return each clan's end-of-day metrics, gains since its previous observed day, and rank."""
    dated = clans.withColumn("run_date", to_utc_date("snapshot_ts"))
    metrics = ["war_wins", "clan_points"]
    daily = keep_last(dated, ["clan_tag", "run_date"], ["snapshot_ts"], keep=metrics)
    window = Window.partitionBy("clan_tag").orderBy("run_date")
    wins, points = (
        col(name).cast("bigint") - lag(name).over(window) for name in metrics
    )
    gains = daily.select(
        "clan_tag",
        "run_date",
        *metrics,
        wins.alias("wins_gained"),
        points.alias("points_gained"),
    )
    return with_rank(gains, ["run_date"], "clan_points", "points_rank")


def player_activity_ranking(members: DataFrame) -> DataFrame:
    """Rank players by the stars gained between their first and last snapshots."""
    achievement_arrays = members.groupBy("tag", "clan_tag", "achievements").agg(
        F.min("snapshot_ts").alias("first_seen"),
        (-unix_micros(F.max("snapshot_ts"))).alias("age"),
    )
    gain = expr("""bigint(min_by(stars, struct(age, clan_tag, position)))
           - min_by(stars, struct(first_seen, clan_tag, position)) AS gain""")
    players = (
        achievement_entries(achievement_arrays, ["clan_tag", "first_seen", "age"])
        .where("stars IS NOT NULL")
        .groupBy("tag", "name")
        .agg(gain)
        .groupBy("tag")
        .agg(
            F.sum("gain").alias("stars_gained"),
            expr("count_if(gain > 0) AS achievements_advanced"),
        )
    )
    return with_rank(players, [], "stars_gained", "activity_rank")


def daily_upgrades(members: DataFrame) -> DataFrame:
    """Count ``upgrades``, ``levels_gained`` and distinct upgrading players per UTC day and item.

    Observations are aggregated to one first-seen/last-seen interval per player, item and level.
    Non-overlapping intervals are enough to derive the upgrades. Individual observations are only
    compared where intervals overlap, such as when a level decreases or two rosters conflict.
    """
    intervals = (
        _item_observations(members)
        .groupBy(*_PLAYER_ITEM_KEY, "level")
        .agg(
            F.min("snapshot_ts").alias("snapshot_ts"),
            F.max("snapshot_ts").alias("last_seen"),
        )
    )
    player_item_window = Window.partitionBy(_PLAYER_ITEM_KEY)
    ordered_window = player_item_window.orderBy("snapshot_ts")
    level_changes = checkpoint(
        intervals.select(
            *_PLAYER_ITEM_KEY,
            "snapshot_ts",
            (col("level").cast("bigint") - lag("level").over(ordered_window)).alias(
                "rise"
            ),
            (lag("last_seen").over(ordered_window) >= col("snapshot_ts")).alias(
                "overlaps"
            ),
        )
        .where("rise IS NOT NULL")
        .withColumn("tangled", F.max("overlaps").over(player_item_window))
    )
    overlapping_keys = broadcast_if_small(
        level_changes.where("tangled").select(_PLAYER_ITEM_KEY).distinct()
    )
    return (
        union_all(
            [
                level_changes.where("NOT tangled"),
                _consecutive_level_gains(members, overlapping_keys),
            ]
        )
        .where("rise > 0")
        .groupBy(to_utc_date("snapshot_ts").alias("run_date"), *_ITEM_KEY)
        .agg(
            count("*").alias("upgrades"),
            F.sum("rise").alias("levels_gained"),
            count_distinct("tag").alias("players"),
        )
    )


def _item_observations(members: DataFrame) -> DataFrame:
    return item_entries(members, SNAPSHOT_KEY).dropna(subset=["village", "level"])


def _consecutive_level_gains(members: DataFrame, player_items: DataFrame) -> DataFrame:
    """Compute the level delta (``rise``) between consecutive observations of ``player_items``."""
    holders = members.join(player_items.select("tag"), "tag", "left_semi")
    observations = _item_observations(holders).join(
        player_items, _PLAYER_ITEM_KEY, "left_semi"
    )
    deduped = keep_first(
        observations,
        [*_PLAYER_ITEM_KEY, "snapshot_ts"],
        ["clan_tag", "position"],
        ["level"],
    )
    ordered = with_neighbours(deduped, _PLAYER_ITEM_KEY, "snapshot_ts", ["level"])
    return ordered.selectExpr(
        *_PLAYER_ITEM_KEY, "snapshot_ts", "bigint(level) - previous.level AS rise"
    )


def clan_strength(members: DataFrame) -> DataFrame:
    """Compute the total item level, completion ratio and rank per village and clan."""
    entries = item_entries(members).dropna(subset=["village", "level", "max_level"])
    deduped = keep_first(
        entries, ["tag", "clan_tag", *_ITEM_KEY], ["position"], ["level", "max_level"]
    )
    clans = deduped.groupBy("village", "clan_tag").agg(
        count_distinct("tag").alias("players"),
        F.sum("level").alias("level_sum"),
        try_divide(F.sum("level"), F.sum("max_level")).alias("completion"),
    )
    return with_rank(clans, ["village"], "level_sum", "strength_rank")


def item_name_collisions(members: DataFrame) -> DataFrame:
    """Find distinct items that share a name, and thus a warehouse id, and count their holders.

    A first pass finds the few colliding names, so distinct players are only counted for those.
    """
    entries = item_entries(members, carry=[]).where("village IS NOT NULL")
    names = entries.groupBy("name").agg(
        count_distinct("type", "village").alias("variants")
    )
    return (
        entries.join(broadcast_if_small(names.where("variants > 1")), "name")
        .groupBy("name", "type", "village", "variants")
        .agg(
            count_distinct("tag").alias("players"),
            F.max("max_level").alias("max_level"),
        )
    )


def estimate_item_holders(members: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct holders of each item per UTC day and overall (period ``all``).

    Only HyperLogLog sketches of ``2**precision`` buckets are shuffled, not player rows. Daily
    sketches are merged for the overall estimate. The default has a standard error of 0.8%.
    """
    dated = members.withColumn("day", to_utc_date("snapshot_ts"))
    daily_sketches = (
        item_entries(dated, carry=["day"])
        .where("village IS NOT NULL")
        .groupBy("name", "type", "village", "day")
        .agg(
            hll_sketch_agg("tag", precision).alias("holders"),
            F.max("level").alias("level"),
        )
    )
    return (
        daily_sketches.withColumn("period", expr("explode(array(string(day), 'all'))"))
        .groupBy(*_ITEM_KEY, "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("holders")).alias("unique_players"),
            F.max("level").alias("max_level"),
        )
    )
