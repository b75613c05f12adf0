"""SQL equivalents of the queries in ``queries.normalized``."""

from rosterhouse.queries.common_sql import (
    LATEST_RUN_TS,
    LATEST_MEMBER_SNAPSHOTS,
    achievement_entries,
    item_entries,
)

_ITEMS = item_entries(LATEST_MEMBER_SNAPSHOTS)
_ACHIEVEMENTS = achievement_entries(LATEST_MEMBER_SNAPSHOTS)

NORM_CLAN = """
    SELECT clan_tag AS tag, name, members AS members_count, war_wins, clan_level, clan_points
    FROM clan_snapshots
    QUALIFY row_number() OVER (PARTITION BY clan_tag ORDER BY snapshot_ts DESC) = 1"""

NORM_PLAYER = f"""
    SELECT tag, name, town_hall_level AS townhall_level, clan_tag AS clan_id, league.id AS league_id
    FROM {LATEST_MEMBER_SNAPSHOTS} QUALIFY row_number() OVER (PARTITION BY tag ORDER BY clan_tag) = 1"""

NORM_LEAGUE = f"""
    SELECT DISTINCT league.id AS id, league.name AS name
    FROM {LATEST_MEMBER_SNAPSHOTS} WHERE league.id IS NOT NULL"""

NORM_ACHIEVEMENT = f"""
    SELECT DISTINCT sha256(name) AS id, name, 3 AS max_progress FROM {_ACHIEVEMENTS}"""

NORM_PLAYER_ACHIEVEMENT = f"""
    SELECT sha256(name) AS achievement_id, tag AS player_id, stars AS progress FROM {_ACHIEVEMENTS}
    QUALIFY row_number() OVER (PARTITION BY tag, name ORDER BY clan_tag, place) = 1"""

NORM_PLAYER_CAMP = f"""
    SELECT tag AS player_id, sha256(name) AS item_id, level, 'icon_link' AS icon_link FROM {_ITEMS}
    QUALIFY row_number() OVER (PARTITION BY tag, name ORDER BY clan_tag, list_number, place) = 1"""

NORM_ITEM = f"""
    SELECT sha256(name) AS id, name, type, village, max_level FROM {_ITEMS}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY clan_tag, tag, list_number, place) = 1"""

NORMALIZE_SNAPSHOT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {LATEST_RUN_TS} AS snapshot_ts,
               (SELECT count(*) FROM {source_sql}) AS rows_split,
               (SELECT count(*) FROM ({deduplicated_sql})) AS rows_written"""
    for table, source_sql, deduplicated_sql in (
        ("clan", f"({NORM_CLAN})", NORM_CLAN),
        ("player", LATEST_MEMBER_SNAPSHOTS, NORM_PLAYER),
        (
            "league",
            f"{LATEST_MEMBER_SNAPSHOTS} WHERE league.id IS NOT NULL",
            NORM_LEAGUE,
        ),
        ("achievement", _ACHIEVEMENTS, NORM_ACHIEVEMENT),
        ("player_achievement", _ACHIEVEMENTS, NORM_PLAYER_ACHIEVEMENT),
        ("player_camp", _ITEMS, NORM_PLAYER_CAMP),
        ("item", _ITEMS, NORM_ITEM),
    )
)
