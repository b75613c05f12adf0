"""Reference SQL for the queries in ``queries.snapshots``."""

from rosterhouse.queries.common_sql import (
    LATEST_RUN_TS,
    LATEST_MEMBER_SNAPSHOTS,
    utc_date,
)

_RUN_DATE = utc_date("snapshot_ts")
_WIDE_MEMBERS_CTE = (
    f"flat AS (SELECT DISTINCT *, {_RUN_DATE} AS run_date FROM player_snapshots)"
)

LATEST_MEMBERS = f"""
    SELECT clan_tag, tag, snapshot_ts, name, town_hall_level, trophies, league.id AS league_id,
           (coalesce(len(troops), 0) + coalesce(len(heroes), 0) + coalesce(len(spells), 0))::INT
               AS item_count
    FROM {LATEST_MEMBER_SNAPSHOTS}"""

CLAN_FRESHNESS = f"""
    SELECT clan_tag, count(DISTINCT snapshot_ts) AS snapshots, max(snapshot_ts) AS newest_ts,
           (epoch_us({LATEST_RUN_TS}) - epoch_us(newest_ts)) / 3.6e9 AS hours_behind
    FROM clan_snapshots GROUP BY clan_tag"""

TOP_PLAYER_FROM_WIDE_TABLES = f"""
    SELECT clan_tag, {_RUN_DATE} AS run_date, name, trophies FROM {LATEST_MEMBER_SNAPSHOTS}
    QUALIFY row_number() OVER (PARTITION BY clan_tag ORDER BY trophies DESC NULLS LAST, tag) = 1"""

TOP_PLAYER_PER_CLAN = (
    f"SELECT clan_tag, name, trophies FROM ({TOP_PLAYER_FROM_WIDE_TABLES})"
)

SNAPSHOT_RETENTION = f"""
    WITH closing AS (
        SELECT clan_tag, max(snapshot_ts) AS snapshot_ts, true AS closes
        FROM clan_snapshots GROUP BY clan_tag, {_RUN_DATE}),
    marked AS (
        SELECT *, closes OR snapshot_ts > {LATEST_RUN_TS} - INTERVAL 24 HOUR AS kept
        FROM (SELECT 'clan_snapshots' AS table_name, clan_tag, snapshot_ts, '' AS tag
              FROM clan_snapshots
              UNION ALL SELECT 'player_snapshots', clan_tag, snapshot_ts, tag FROM player_snapshots)
        LEFT JOIN closing USING (clan_tag, snapshot_ts))
    SELECT table_name, {_RUN_DATE} AS run_date, count(*) AS rows_before,
           count(DISTINCT (clan_tag, snapshot_ts, tag)) FILTER (WHERE kept) AS rows_kept,
           count(DISTINCT (clan_tag, snapshot_ts)) FILTER (WHERE kept) AS snapshots_kept
    FROM marked GROUP BY ALL"""

WIDE_TABLE_FIND = f"""
    WITH {_WIDE_MEMBERS_CTE}
    SELECT clan_tag, snapshot_ts, tag, name, trophies, league.id AS league_id,
           league.name AS league_name, len(heroes)::INT AS hero_count,
           list_sum([hero.level FOR hero IN heroes])::BIGINT AS hero_levels
    FROM flat WHERE run_date = (SELECT max(run_date) FROM flat) AND trophies >= 3000"""

WIDE_TABLE_DELETE = f"""
    WITH {_WIDE_MEMBERS_CTE},
    marked AS (SELECT *, run_date = (SELECT min(run_date) FROM flat) AS is_first FROM flat)
    SELECT run_date, count(*) AS rows_before, count(*) FILTER (WHERE is_first) AS deleted_by_date,
           count(*) FILTER (WHERE NOT is_first AND trophies < 1500) AS deleted_by_condition,
           rows_before - deleted_by_date - deleted_by_condition AS rows_after
    FROM marked GROUP BY run_date"""
