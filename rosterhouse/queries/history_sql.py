"""SQL equivalents of the queries in ``queries.history``."""

from rosterhouse.queries.common_sql import (
    LATEST_RUN_TS,
    MEMBERS_AT_EACH_RUN,
    LATEST_MEMBER_SNAPSHOTS,
    OPEN_END,
    item_entries,
    utc_date,
    format_utc_timestamp,
)
from rosterhouse.queries.normalized_sql import NORM_CLAN, NORM_PLAYER

_CLAN_VALUES = "name, members_count, war_wins, clan_level, clan_points"
_PLAYER_VALUES = "name, townhall_level, clan_id, league_id"

_MEMBERS_AT_EACH_DAY_END = f"""(
    SELECT * FROM {MEMBERS_AT_EACH_RUN}
    WHERE run_ts IN (
        SELECT max(snapshot_ts) FROM clan_snapshots GROUP BY {utc_date("snapshot_ts")}))"""


def _current(table: str) -> str:
    return f"""(SELECT * FROM {table} WHERE end_date = {OPEN_END}
                QUALIFY row_number() OVER (PARTITION BY tag ORDER BY id DESC) = 1)"""


def merge_outcomes(target_table: str, source_sql: str, tracked_columns: str) -> str:
    """Build SQL that labels each source row with its merge ``outcome`` at the latest run."""
    return f"""
        SELECT i.* EXCLUDE (state),
               CASE WHEN c.tag IS NULL THEN 'inserted'
                    WHEN i.state IS NOT DISTINCT FROM c.state THEN 'unchanged'
                    WHEN c.start_date >= {LATEST_RUN_TS} THEN 'rejected' ELSE 'changed' END AS outcome
        FROM (SELECT *, struct_pack({tracked_columns}) AS state FROM ({source_sql})) i
        LEFT JOIN (SELECT *, struct_pack({tracked_columns}) AS state FROM {_current(target_table)}) c
        USING (tag)"""


def _scd2_merge_sql(target_table: str, source_sql: str, tracked_columns: str) -> str:
    end_date_expr = f"if(end_date = {OPEN_END} AND tag IN (SELECT tag FROM added), {LATEST_RUN_TS}, end_date)"
    return f"""
        WITH added AS (
            FROM ({merge_outcomes(target_table, source_sql, tracked_columns)})
            WHERE outcome IN ('inserted', 'changed'))
        SELECT tag, id AS stored_id, {tracked_columns}, start_date, {format_utc_timestamp(end_date_expr)} AS end_date
        FROM {target_table}
        UNION ALL SELECT tag, NULL, {tracked_columns}, {LATEST_RUN_TS}, {format_utc_timestamp(OPEN_END)} FROM added"""


def _versions(source_sql: str, tracked_columns: str) -> str:
    return f"""
        SELECT *, {format_utc_timestamp(f"lead(start_date, 1, {OPEN_END}) OVER later")} AS end_date
        FROM (FROM ({source_sql})
              WINDOW earlier AS (PARTITION BY tag ORDER BY start_date)
              QUALIFY struct_pack({tracked_columns})
                  IS DISTINCT FROM lag(struct_pack({tracked_columns})) OVER earlier)
        WINDOW later AS (PARTITION BY tag ORDER BY start_date)"""


PLAYER_DIFF = f"""
    SELECT tag, if(c.id IS NULL, 'new', 'changed') AS change_type, i.* EXCLUDE (tag),
           if(c.id IS NULL, NULL, concat_ws(',',
               if(i.name IS DISTINCT FROM c.name, 'name', NULL),
               if(i.townhall_level IS DISTINCT FROM c.townhall_level, 'townhall_level', NULL),
               if(i.clan_id IS DISTINCT FROM c.clan_id, 'clan_id', NULL),
               if(i.league_id IS DISTINCT FROM c.league_id, 'league_id', NULL))) AS changed_columns
    FROM ({NORM_PLAYER}) i LEFT JOIN {_current("stored_players")} c USING (tag)
    WHERE changed_columns IS DISTINCT FROM ''"""

CURRENT_VERSIONS_BY_KEYS = f"""
    SELECT s.* EXCLUDE (end_date)
    FROM stored_players s SEMI JOIN player_snapshots p ON p.tag = s.tag AND p.clan_tag = s.clan_id
    WHERE end_date = {OPEN_END}"""

SCD2_MERGE_CLANS = _scd2_merge_sql("stored_clans", NORM_CLAN, _CLAN_VALUES)

SCD2_MERGE_PLAYERS = _scd2_merge_sql("stored_players", NORM_PLAYER, _PLAYER_VALUES)

REJECTED_CHANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, tag, '{column}' AS column_name, c.id AS stored_id,
               start_date AS stored_start, {LATEST_RUN_TS} AS change_ts,
               c.{column}::VARCHAR AS stored_value, i.{column}::VARCHAR AS incoming_value
        FROM ({source_sql}) i JOIN {_current(f"stored_{table}s")} c USING (tag)
        WHERE start_date >= {LATEST_RUN_TS} AND stored_value IS DISTINCT FROM incoming_value"""
    for table, source_sql, tracked_columns in (
        ("clan", NORM_CLAN, _CLAN_VALUES),
        ("player", NORM_PLAYER, _PLAYER_VALUES),
    )
    for column in tracked_columns.split(", ")
)

CLOSE_DEPARTED_PLAYERS = f"""
    WITH complete AS (
        FROM clan_snapshots c
        WHERE members = (SELECT count(DISTINCT tag) FROM player_snapshots p
                         WHERE p.clan_tag = c.clan_tag AND p.snapshot_ts = c.snapshot_ts)),
    absent AS (
        SELECT id AS stored_id, tag, clan_id, start_date,
               (SELECT max(snapshot_ts) FROM player_snapshots p WHERE p.tag = s.tag) AS last_seen_at
        FROM stored_players s
        WHERE end_date = {OPEN_END} AND tag NOT IN (SELECT tag FROM {LATEST_MEMBER_SNAPSHOTS}))
    SELECT absent.*, min(snapshot_ts) AS left_at
    FROM absent JOIN complete ON clan_tag = clan_id
    WHERE snapshot_ts > start_date AND (last_seen_at IS NULL OR snapshot_ts > last_seen_at)
    GROUP BY ALL"""

SCD1_MERGE_PLAYER_CAMP = f"""
    SELECT tag AS player_id, sha256(name) AS item_id, level, 'icon_link' AS icon_link
    FROM {item_entries(_MEMBERS_AT_EACH_DAY_END)}
    QUALIFY row_number() OVER (
        PARTITION BY tag, name ORDER BY run_ts DESC, clan_tag, list_number, place) = 1"""

SCD1_INSERT_LEAGUES = f"""
    SELECT league.id AS id, league.name AS name, {utc_date("min(run_ts)")} AS first_load
    FROM {_MEMBERS_AT_EACH_DAY_END} WHERE league.id IS NOT NULL GROUP BY league.id, league.name"""

SCD2_VERSIONED_DAILY = f"""
    WITH days AS (
        SELECT clan_tag AS tag, name, members AS members_count, clan_level,
               {utc_date("snapshot_ts")} AS start_date,
               struct_pack(name, members, clan_level) AS state
        FROM clan_snapshots
        QUALIFY row_number() OVER (PARTITION BY tag, start_date ORDER BY snapshot_ts DESC) = 1),
    starts AS (
        FROM days
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tag ORDER BY start_date))
    SELECT tag, (row_number() OVER w)::INT AS version, name, members_count, clan_level, start_date,
           coalesce((lead(start_date) OVER w)::VARCHAR, '9999-12-31') AS end_date,
           lead(start_date) OVER w IS NULL AS is_current
    FROM starts WINDOW w AS (PARTITION BY tag ORDER BY start_date)"""

BACKFILL_CLAN_HISTORY = _versions(
    """SELECT DISTINCT clan_tag AS tag, name, members AS members_count, war_wins, clan_level,
              clan_points, snapshot_ts AS start_date
       FROM clan_snapshots""",
    _CLAN_VALUES,
)

BACKFILL_PLAYER_HISTORY = _versions(
    f"""SELECT tag, name, town_hall_level AS townhall_level, clan_tag AS clan_id,
               league.id AS league_id, run_ts AS start_date
        FROM {MEMBERS_AT_EACH_RUN}
        QUALIFY row_number() OVER (PARTITION BY tag, run_ts ORDER BY clan_tag) = 1""",
    _PLAYER_VALUES,
)

SCD2_HISTORY_REPAIR = _versions(
    """SELECT * EXCLUDE (end_date) FROM stored_players
       QUALIFY id = max(id) OVER (PARTITION BY tag, start_date)""",
    _PLAYER_VALUES,
)

PLAYER_CLAN_TIMELINE = f"""
    SELECT p.id AS player_version, c.id AS clan_version, p.tag AS player_tag, c.tag AS clan_tag,
           townhall_level, clan_level, war_wins, greatest(p.start_date, c.start_date) AS start_date,
           {format_utc_timestamp("least(p.end_date, c.end_date)")} AS end_date
    FROM stored_players p JOIN stored_clans c ON p.clan_id = c.tag
    WHERE p.start_date < p.end_date AND c.start_date < c.end_date
      AND p.start_date < c.end_date AND c.start_date < p.end_date"""

# The two merged tables as CTEs named clan and player. Existing versions keep their stored_id, and
# new versions get ids above the existing maximum.
MERGED_HISTORIES = ", ".join(
    f"""{table} AS MATERIALIZED (
        SELECT coalesce(stored_id, ifnull(max(stored_id) OVER (), 0) + row_number() OVER ()) AS id,
               * REPLACE (if(end_date = '9999-12-31 00:00:00', {OPEN_END},
                             coalesce(nullif(stored_end, {OPEN_END}),
                                      if(end_date IS NULL, NULL, {LATEST_RUN_TS}))) AS end_date)
        FROM ({merge_sql})
        LEFT JOIN (SELECT id AS stored_id, end_date AS stored_end FROM stored_{table}s)
        USING (stored_id))"""
    for table, merge_sql in (("clan", SCD2_MERGE_CLANS), ("player", SCD2_MERGE_PLAYERS))
)
