"""SQL equivalents of the queries in ``queries.marts``."""

from rosterhouse.queries.common_sql import (
    OPEN_END,
    json_integer,
    json_array,
    json_string,
)
from rosterhouse.queries.history_sql import SCD2_MERGE_PLAYERS
from rosterhouse.queries.ingest_sql import CRAWL_CTES
from rosterhouse.queries.normalized_sql import (
    NORM_ACHIEVEMENT,
    NORM_ITEM,
    NORM_PLAYER_ACHIEVEMENT,
    NORM_PLAYER_CAMP,
)

MART_CLAN_ACTIVITY = f"""
    SELECT tag AS clan_tag, name AS clan_name, start_date, war_wins, clan_points
    FROM stored_clans WHERE end_date = {OPEN_END}"""

# Round the average to two decimals with integer arithmetic, as doubles round some ties incorrectly.
MART_CLAN_STATS = f"""
    SELECT p.clan_id AS clan_tag, i.name AS troop_name, i.type AS troop_type, i.village,
           ((sign(sum(level)) * ((200 * abs(sum(level)) + count(level))
               // nullif(2 * count(level), 0)))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_level,
           max(level) AS max_level, min(level) AS min_level,
           count(DISTINCT (p.tag, p.start_date)) AS unique_players
    FROM ({NORM_PLAYER_CAMP}) camp
    JOIN stored_players p ON p.tag = camp.player_id AND p.end_date = {OPEN_END}
    JOIN ({NORM_ITEM}) i ON i.id = camp.item_id
    WHERE p.clan_id IN (SELECT tag FROM stored_clans)
    GROUP BY p.clan_id, i.name, i.type, i.village"""

MART_PLAYER_ACTIVITY = f"""
    SELECT p.tag AS player_tag, p.name AS player_name, achievement_id, a.name AS achievement_name,
           p.start_date, progress
    FROM ({NORM_PLAYER_ACHIEVEMENT})
    JOIN stored_players p ON p.tag = player_id AND p.end_date = {OPEN_END}
    JOIN ({NORM_ACHIEVEMENT}) a ON a.id = achievement_id"""

DASH_ACHIEVEMENT_PROGRESS = f"""
    SELECT achievement_name, avg(progress) AS avg_progress, count(*) AS row_count
    FROM ({MART_PLAYER_ACTIVITY}) GROUP BY ALL"""

DASH_HOME_STRENGTH_BOX = f"""
    SELECT troop_type, count(*) AS row_count, min(level) AS low, quantile_cont(level, 0.25) AS q1,
           quantile_cont(level, 0.5) AS median, quantile_cont(level, 0.75) AS q3, max(level) AS high
    FROM (SELECT *, avg_level::DOUBLE AS level FROM ({MART_CLAN_STATS}))
    WHERE village = 'home' AND level IS NOT NULL GROUP BY ALL"""

DASH_BUILDER_STRENGTH = f"""
    SELECT troop_type, avg(avg_level)::DOUBLE AS mean_level, count(DISTINCT clan_tag) AS clan_count
    FROM ({MART_CLAN_STATS}) WHERE village = 'builderBase' GROUP BY ALL"""

DASH_WAR_WINS = f"""
    SELECT clan_name, sum(war_wins)::BIGINT AS war_wins, count(DISTINCT clan_tag) AS clan_count
    FROM ({MART_CLAN_ACTIVITY}) GROUP BY ALL"""

DASH_AVG_CLAN_SIZE = f"""
    SELECT avg(members_count) AS avg_members, count(DISTINCT tag) AS clan_count
    FROM stored_clans WHERE end_date = {OPEN_END}"""

_AS_OF_FILTER = """
    WHERE start_date <= '2025-12-01 00:00:00+00' AND end_date > '2025-12-01 00:00:00+00'
    QUALIFY id = max(id) OVER (PARTITION BY tag)"""

ROSTERS_AT_PAST_MOMENT = f"""
    SELECT c.tag AS clan_tag, c.name AS clan_name, war_wins, count(p.tag) AS player_count,
           avg(townhall_level) AS avg_townhall_level
    FROM (FROM stored_clans {_AS_OF_FILTER}) c
    LEFT JOIN (FROM stored_players {_AS_OF_FILTER}) p ON p.clan_id = c.tag
    GROUP BY ALL"""

_CRAWLED_LISTS = ", ".join(
    f"""[struct_pack(name := {json_string("e", "name")}, level := {json_integer("e", "level")},
                     max_level := {json_integer("e", "maxLevel")},
                     village := {json_string("e", "village")})
         FOR e IN {json_array("payload", column)}] AS {column}"""
    for column in ("troops", "heroes", "spells")
)

# Each nested WITH clause shadows the input tables with their state after the next refresh stage.
HOURLY_REFRESH = f"""
    WITH {CRAWL_CTES},
    crawled AS (SELECT clan_tag, run_ts AS snapshot_ts FROM stored WHERE endpoint = 'clan'),
    all_clans AS (SELECT clan_tag, snapshot_ts FROM clan_snapshots UNION FROM crawled),
    all_members AS (
        FROM player_snapshots ANTI JOIN crawled USING (clan_tag, snapshot_ts)
        UNION ALL BY NAME
        SELECT clan_tag, run_ts AS snapshot_ts, request_key AS tag,
               {json_string("payload", "name")} AS name,
               {json_integer("payload", "townHallLevel")} AS town_hall_level,
               struct_pack(id := {json_integer("payload", "league.id", "BIGINT")},
                           name := {json_string("payload", "league.name")}) AS league,
               {_CRAWLED_LISTS}
        FROM stored WHERE endpoint = 'player')
    FROM (
        WITH clan_snapshots AS (FROM all_clans), player_snapshots AS (FROM all_members),
        merged_clans AS (SELECT tag FROM stored_clans UNION SELECT clan_tag FROM all_clans),
        merged_players AS (
            SELECT * REPLACE ((end_date || '+00')::TIMESTAMPTZ AS end_date)
            FROM ({SCD2_MERGE_PLAYERS}))
        FROM (
            WITH stored_clans AS (FROM merged_clans), stored_players AS (FROM merged_players)
            {MART_CLAN_STATS}))"""
