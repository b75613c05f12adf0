"""Reference SQL for the queries in ``queries.run_log``."""

from rosterhouse.queries.common_sql import utc_date


def _parse_timestamp(column: str) -> str:
    has_timezone = rf"regexp_matches({column}, '\d:\d\d(\.\d+)?(Z|[+-][\d:]+)$')"
    return f"CASE WHEN {has_timezone} THEN TRY_CAST({column} AS TIMESTAMPTZ) END"


FINISHED_RUNS = f"""(
    SELECT *, {_parse_timestamp("start_date")} AS started, {_parse_timestamp("end_date")} AS ended
    FROM (SELECT unnest(task_instances, recursive := true) FROM task_log_pages)
    WHERE dag_id IS NOT NULL AND task_id <> 'fetch_metrics' AND end_date IS NOT NULL
      AND isfinite(duration))"""

_PERCENTILES = ", ".join(
    f"quantile_cont(duration, 0.{percentile}) AS p{percentile}"
    for percentile in (25, 50, 75, 90, 95, 99)
)

TASK_DURATION_PERCENTILES = f"""
    SELECT dag_id, task_id, {_PERCENTILES} FROM {FINISHED_RUNS}
    WHERE started > (SELECT max(fetched_at) FROM task_log_pages) - INTERVAL 24 HOUR GROUP BY ALL"""

TASK_PERCENTILES_DAILY = f"""
    WITH days AS (
        SELECT {utc_date("started")} AS run_date, dag_id, task_id, count(*) AS runs, {_PERCENTILES}
        FROM {FINISHED_RUNS} WHERE started IS NOT NULL GROUP BY ALL)
    SELECT d.*, d.p50 / nullif(b.p50, 0) AS p50_ratio
    FROM days d LEFT JOIN days b
      ON b.dag_id = d.dag_id AND b.task_id = d.task_id AND b.run_date = d.run_date - 1"""

STORE_SPEED_COMPARISON = f"""
    SELECT store, count(*) FILTER (WHERE task_id = 'save_raw') AS load_runs,
           median(duration) FILTER (WHERE task_id = 'save_raw') AS load_seconds,
           count(*) FILTER (WHERE task_id = 'load_raw') AS read_runs,
           median(duration) FILTER (WHERE task_id = 'load_raw') AS read_seconds
    FROM unnest(['objects', 'documents', 'tables']) stores(store)
    LEFT JOIN {FINISHED_RUNS} ON dag_id = store || if(task_id = 'save_raw', '_ingest', '_report')
    GROUP BY store"""
