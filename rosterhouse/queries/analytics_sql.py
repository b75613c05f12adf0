"""Reference SQL for ``queries.analytics``, including exact baselines for approximate queries."""

from rosterhouse.queries.common_sql import (
    LATEST_MEMBER_SNAPSHOTS,
    achievement_entries,
    item_entries,
    utc_date,
)

_ALL_ITEMS = item_entries("player_snapshots")

CLAN_TRANSFERS = """
    SELECT tag, snapshot_ts AS seen_at, lag(clan_tag) OVER w AS from_clan, clan_tag AS to_clan,
           lag(snapshot_ts) OVER w AS last_seen_at, trophies
    FROM (FROM player_snapshots
          QUALIFY row_number() OVER (PARTITION BY tag, snapshot_ts ORDER BY clan_tag) = 1)
    WINDOW w AS (PARTITION BY tag ORDER BY snapshot_ts)
    QUALIFY from_clan <> to_clan"""

ROSTER_TURNOVER = """
    WITH rosters AS (
        SELECT clan_tag, snapshot_ts, list_distinct(list(tag)) AS tags
        FROM clan_snapshots LEFT JOIN player_snapshots USING (clan_tag, snapshot_ts) GROUP BY ALL),
    paired AS (
        SELECT *, lag(snapshot_ts) OVER w AS previous_ts, len(lag(tags) OVER w) AS previous_size,
               len(list_intersect(tags, lag(tags) OVER w)) AS stayed
        FROM rosters WINDOW w AS (PARTITION BY clan_tag ORDER BY snapshot_ts))
    SELECT clan_tag, snapshot_ts, previous_ts, len(tags) - stayed AS joined,
           previous_size - stayed AS departed, stayed
    FROM paired WHERE previous_ts IS NOT NULL"""

CLAN_FAMILIES = """
    WITH RECURSIVE memberships AS (SELECT DISTINCT tag, clan_tag FROM player_snapshots),
    links AS (
        SELECT DISTINCT a.clan_tag AS here, b.clan_tag AS there
        FROM memberships a JOIN memberships b USING (tag)),
    reached AS (
        SELECT here AS clan_tag, there FROM links
        UNION SELECT r.clan_tag, l.there FROM reached r JOIN links l ON l.here = r.there),
    families AS (SELECT clan_tag, min(there) AS family FROM reached GROUP BY ALL)
    FROM families JOIN (
        SELECT family, count(DISTINCT clan_tag) AS family_clans,
               count(DISTINCT tag) AS family_players
        FROM families JOIN memberships USING (clan_tag) GROUP BY ALL) USING (family)"""

CLAN_DAILY_TREND = f"""
    SELECT clan_tag, run_date, war_wins, clan_points,
           war_wins::BIGINT - lag(war_wins) OVER w AS wins_gained,
           clan_points::BIGINT - lag(clan_points) OVER w AS points_gained,
           if(clan_points IS NULL, NULL,
              rank() OVER (PARTITION BY run_date ORDER BY clan_points DESC NULLS LAST))
               AS points_rank
    FROM (SELECT *, {utc_date("snapshot_ts")} AS run_date FROM clan_snapshots
          QUALIFY row_number() OVER (PARTITION BY clan_tag, run_date ORDER BY snapshot_ts DESC) = 1)
    WINDOW w AS (PARTITION BY clan_tag ORDER BY run_date)"""

MOST_ACTIVE_PLAYERS = f"""
    WITH counting AS (
        FROM {achievement_entries("player_snapshots")} WHERE stars IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY tag, name, snapshot_ts ORDER BY clan_tag, place) = 1),
    gains AS (
        SELECT tag, arg_max(stars, snapshot_ts)::BIGINT - arg_min(stars, snapshot_ts) AS gain
        FROM counting GROUP BY tag, name)
    SELECT tag, sum(gain)::BIGINT AS stars_gained,
           count(*) FILTER (WHERE gain > 0) AS achievements_advanced,
           rank() OVER (ORDER BY sum(gain) DESC) AS activity_rank
    FROM gains GROUP BY tag"""

CAMP_UPGRADES = f"""
    WITH counting AS (
        FROM {_ALL_ITEMS} WHERE village IS NOT NULL AND level IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY tag, type, village, name, snapshot_ts ORDER BY clan_tag, place) = 1),
    rises AS (
        SELECT *, level::BIGINT - lag(level) OVER (
            PARTITION BY tag, type, village, name ORDER BY snapshot_ts) AS rise
        FROM counting)
    SELECT {utc_date("snapshot_ts")} AS run_date, type, village, name, count(*) AS upgrades,
           sum(rise)::BIGINT AS levels_gained, count(DISTINCT tag) AS players
    FROM rises WHERE rise > 0 GROUP BY ALL"""

CLAN_STRENGTH_RANKING = f"""
    SELECT village, clan_tag, count(DISTINCT tag) AS players, sum(level)::BIGINT AS level_sum,
           sum(level) / nullif(sum(max_level), 0) AS completion,
           rank() OVER (PARTITION BY village ORDER BY sum(level) DESC) AS strength_rank
    FROM (FROM {item_entries(LATEST_MEMBER_SNAPSHOTS)}
          WHERE village IS NOT NULL AND level IS NOT NULL AND max_level IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY clan_tag, tag, type, village, name ORDER BY place) = 1)
    GROUP BY village, clan_tag"""

ITEM_NAME_COLLISIONS = f"""
    SELECT name, type, village, count(*) OVER (PARTITION BY name) AS variants,
           count(DISTINCT tag) AS players, max(max_level) AS max_level
    FROM {_ALL_ITEMS} WHERE village IS NOT NULL GROUP BY name, type, village QUALIFY variants > 1"""

EXACT_ITEM_PLAYERS = f"""
    SELECT type, village, name, coalesce(day, 'all') AS period,
           count(DISTINCT tag) AS unique_players, max(level) AS max_level
    FROM (SELECT *, {utc_date("snapshot_ts")}::VARCHAR AS day FROM {_ALL_ITEMS})
    WHERE village IS NOT NULL GROUP BY type, village, name, ROLLUP (day)"""
