"""Reference SQL for the final results of ``queries.streams``."""

from rosterhouse.queries import history_sql, normalized_sql
from rosterhouse.queries.common_sql import (
    MEMBERS_AT_EACH_RUN,
    LATEST_MEMBER_SNAPSHOTS,
    achievement_entries,
    json_integer,
    json_object,
)
from rosterhouse.queries.ingest_sql import CRAWL_CTES
from rosterhouse.queries.run_log_sql import FINISHED_RUNS

STREAM_NORMALIZE = f"""
    SELECT p.*, coalesce(a.entries, 0) AS achievement_rows, coalesce(c.entries, 0) AS camp_rows,
           level_sum
    FROM ({normalized_sql.NORM_PLAYER}) p
    LEFT JOIN (SELECT player_id AS tag, count(*) AS entries
               FROM ({normalized_sql.NORM_PLAYER_ACHIEVEMENT}) GROUP BY ALL) a USING (tag)
    LEFT JOIN (SELECT player_id AS tag, count(*) AS entries, sum(level)::BIGINT AS level_sum
               FROM ({normalized_sql.NORM_PLAYER_CAMP}) GROUP BY ALL) c USING (tag)"""

STREAM_SCD_MERGE = f"""
    WITH players AS (
        SELECT *, count(*) OVER (PARTITION BY tag) AS versions
        FROM ({history_sql.BACKFILL_PLAYER_HISTORY}) QUALIFY end_date = '9999-12-31 00:00:00'),
    progress AS (
        SELECT tag, name, first(stars ORDER BY run_ts DESC, clan_tag, place) AS stars
        FROM {achievement_entries(MEMBERS_AT_EACH_RUN)} GROUP BY ALL)
    SELECT tag AS player_tag, p.name AS player_name, sha256(a.name) AS achievement_id,
           a.name AS achievement_name, start_date, stars AS progress, versions
    FROM progress a JOIN players p USING (tag)"""

STREAM_LATE_CLAN_HISTORY = history_sql.BACKFILL_CLAN_HISTORY

STREAM_ACHIEVEMENT_UPSERT = f"""
    SELECT sha256(name) AS achievement_id, tag AS player_id, stars AS progress, snapshot_ts
    FROM {achievement_entries("player_snapshots")}
    QUALIFY row_number() OVER (
        PARTITION BY tag, name ORDER BY snapshot_ts DESC, clan_tag, place) = 1"""

STREAM_TOP_PLAYER = f"""
    SELECT clan_tag, snapshot_ts, tag, name, trophies FROM {LATEST_MEMBER_SNAPSHOTS}
    QUALIFY row_number() OVER (PARTITION BY clan_tag ORDER BY trophies DESC NULLS LAST, tag) = 1"""

STREAM_SNAPSHOT_COMPLETENESS = """
    WITH rosters AS (
        SELECT clan_tag, snapshot_ts, list(landed_at ORDER BY landed_at) AS landings
        FROM (SELECT DISTINCT clan_tag, snapshot_ts, tag, landed_at FROM player_snapshots)
        GROUP BY ALL)
    SELECT DISTINCT clan_tag, snapshot_ts, members AS declared,
           coalesce(len(landings), 0) AS landed,
           CASE WHEN members = 0 THEN landed_at
                WHEN members BETWEEN 1 AND landed THEN greatest(landed_at, landings[members]) END
               AS complete_at
    FROM clan_snapshots LEFT JOIN rosters USING (clan_tag, snapshot_ts)"""

STREAM_DOCUMENT_LANDING = f"""
    SELECT path, write_seq,
           CASE WHEN NOT regexp_full_match(path, '[^/]*/[^/]*/(clan_info|member)[^/]*')
                    THEN 'bad_path'
                WHEN {json_object("data")} IS NULL THEN 'bad_data'
                WHEN starts_with(split_part(path, '/', 3), 'member') THEN 'member'
                ELSE 'clan' END AS target
    FROM raw_documents QUALIFY write_seq = min(write_seq) OVER (PARTITION BY path)"""

STREAM_TASK_DURATIONS = f"""
    SELECT to_timestamp(floor(epoch(ended) / 3600) * 3600) AS window_start, dag_id, task_id,
           count(*) AS runs, count(*) FILTER (WHERE state = 'failed') AS failed_runs,
           avg(duration) AS avg_duration, max(duration) AS max_duration
    FROM {FINISHED_RUNS} WHERE ended IS NOT NULL GROUP BY ALL"""

STREAM_CRAWL_ASSEMBLY = f"""
    WITH {CRAWL_CTES},
    outcomes AS (
        SELECT run_ts, count(reason) = 0 AS complete, max(fetched_at) AS last_fetch
        FROM needed LEFT JOIN answers USING (run_ts, endpoint, request_key) GROUP BY run_ts)
    SELECT run_ts, response_count, complete,
           count(*) FILTER (WHERE endpoint = 'clan') AS clan_count,
           count(*) FILTER (WHERE endpoint = 'player') AS member_count,
           (sum({json_integer("payload", "trophies")}) FILTER (WHERE endpoint = 'player'))::BIGINT
               AS trophy_sum,
           if(complete, last_fetch, NULL) AS completed_at
    FROM (SELECT run_ts, count(*) AS response_count FROM api_responses GROUP BY run_ts)
    JOIN outcomes USING (run_ts) LEFT JOIN stored USING (run_ts) GROUP BY ALL"""
