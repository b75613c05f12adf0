"""Build the three marts from the warehouse, and the dashboard metrics from the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, try_divide

from rosterhouse.functions.numbers import exact_mean
from rosterhouse.operators.joins import join_summary
from rosterhouse.operators.ordering import exact_quantiles
from rosterhouse.operators.scd import open_versions

_BOX_PLOT_QUANTILES = {"low": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "high": 1.0}


def clan_activity(clan: DataFrame) -> DataFrame:
    """Return war wins and points for each open clan version."""
    return open_versions(clan).selectExpr(
        "tag AS clan_tag", "name AS clan_name", "start_date", "war_wins", "clan_points"
    )


def clan_stats(
    player_camp: DataFrame, item: DataFrame, player: DataFrame, clan: DataFrame
) -> DataFrame:
    """Compute level statistics per known clan and item, over open player versions.

    The large camp table is joined once, without fan-out. Clan history is only an existence check,
    each player's open versions collapse to one weighted row, and item names are joined after
    aggregation. A player has one row per item, so a sum replaces a distinct count of players.
    """
    memberships = (
        open_versions(player)
        .groupBy(col("tag").alias("player_id"), col("clan_id").alias("clan_tag"))
        .agg(count("*").alias("versions"), count_distinct("start_date").alias("starts"))
    )
    known_clans = clan.selectExpr("tag AS clan_tag").distinct()
    memberships = join_summary(memberships, known_clans, ["clan_tag"], "left_semi")
    mean_level = exact_mean(
        expr("sum(level * versions)"),
        expr("sum(versions) FILTER (WHERE level IS NOT NULL)"),
    )
    # A clan's members are spread across partitions, so map-side aggregation would save little.
    levels = (
        _join_players(player_camp, memberships)
        .repartition("clan_tag", "item_id")
        .groupBy("clan_tag", "item_id")
        .agg(
            mean_level.alias("avg_level"),
            F.max("level").alias("max_level"),
            F.min("level").alias("min_level"),
            F.sum("starts").alias("unique_players"),
        )
    )
    items = item.selectExpr(
        "id AS item_id", "name AS troop_name", "type AS troop_type", "village"
    )
    return levels.join(items, "item_id").select(
        "clan_tag",
        "troop_name",
        "troop_type",
        "village",
        "avg_level",
        "max_level",
        "min_level",
        "unique_players",
    )


def player_activity(
    player_achievement: DataFrame, achievement: DataFrame, player: DataFrame
) -> DataFrame:
    """Return progress on each achievement, per open player version."""
    players = open_versions(player).selectExpr(
        "tag AS player_id", "name AS player_name", "start_date"
    )
    names = achievement.selectExpr("id AS achievement_id", "name AS achievement_name")
    return (
        _join_players(player_achievement, players)
        .join(names, "achievement_id")
        .selectExpr(
            "player_id AS player_tag",
            "player_name",
            "achievement_id",
            "achievement_name",
            "start_date",
            "progress",
        )
    )


def achievement_progress(player_activity_mart: DataFrame) -> DataFrame:
    """Compute mean progress per achievement."""
    return player_activity_mart.groupBy("achievement_name").agg(
        avg("progress").alias("avg_progress"), count("*").alias("row_count")
    )


def strength_box_plot(
    clan_stats_mart: DataFrame,
    village: str | None = None,
    troop_type: str | None = None,
) -> DataFrame:
    """Compute min, max and quartiles of clan average levels per item type, including outliers."""
    filtered = _filter_mart(clan_stats_mart, village, troop_type)
    return exact_quantiles(filtered, ["troop_type"], "avg_level", _BOX_PLOT_QUANTILES)


def mean_strength(
    clan_stats_mart: DataFrame,
    village: str | None = None,
    troop_type: str | None = None,
) -> DataFrame:
    """Compute the mean of clan average levels per item type, not weighted by clan size."""
    mean = try_divide(F.sum("avg_level").cast("double"), count("avg_level"))
    return (
        _filter_mart(clan_stats_mart, village, troop_type)
        .groupBy("troop_type")
        .agg(mean.alias("mean_level"), count_distinct("clan_tag").alias("clan_count"))
    )


def war_wins(clan_activity_mart: DataFrame) -> DataFrame:
    """Sum war wins per clan name, combining clans that share a name."""
    return clan_activity_mart.groupBy("clan_name").agg(
        F.sum("war_wins").alias("war_wins"),
        count_distinct("clan_tag").alias("clan_count"),
    )


def average_clan_size(clan: DataFrame) -> DataFrame:
    """Return one row with the mean declared size of open clan versions and the clan count."""
    return open_versions(clan).agg(
        avg("members_count").alias("avg_members"),
        count_distinct("tag").alias("clan_count"),
    )


def _join_players(entries: DataFrame, players: DataFrame) -> DataFrame:
    """Shuffle hash join to ``players``, so ``entries`` is streamed, never sorted or broadcast."""
    return entries.join(players.hint("shuffle_hash"), "player_id")


def _filter_mart(
    mart: DataFrame, village: str | None, troop_type: str | None
) -> DataFrame:
    for column, value in (("village", village), ("troop_type", troop_type)):
        if value is not None:
            mart = mart.where(col(column) == value)
    return mart
