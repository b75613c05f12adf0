"""Task duration metrics computed from the scheduler's paginated run log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    try_divide,
    unix_date,
    window,
)

from rosterhouse.functions.numbers import is_finite
from rosterhouse.functions.times import parse_iso_timestamp, to_utc_date
from rosterhouse.model import STRING, struct_type
from rosterhouse.operators.ordering import exact_quantiles
from rosterhouse.runtime import create_literal_df

# The task that collects these metrics; it is excluded from them.
METRICS_TASK = "fetch_metrics"
PERCENTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
}
RAW_STORES = ("objects", "documents", "tables")

TASK_KEY = ["dag_id", "task_id"]


def finished_runs(pages: DataFrame) -> DataFrame:
    """Return log entries with a task key, an end date and a finite duration, in any state."""
    return (
        pages.select(explode("task_instances").alias("entry"))
        .select("entry.*")
        .dropna(subset=[*TASK_KEY, "end_date"])
        .where(is_finite("duration") & (col("task_id") != METRICS_TASK))
    )


def duration_percentiles(runs: DataFrame, started_after: datetime) -> DataFrame:
    """Compute exact duration percentiles per task for runs started after the given timestamp."""
    recent_runs = runs.where(parse_iso_timestamp("start_date") > lit(started_after))
    return exact_quantiles(recent_runs, TASK_KEY, "duration", PERCENTILES).drop(
        "row_count"
    )


def daily_percentiles(runs: DataFrame) -> DataFrame:
    """Compute exact percentiles per task and UTC day, with the median's day-over-day ratio."""
    dated_runs = runs.withColumn(
        "run_date", to_utc_date(parse_iso_timestamp("start_date"))
    )
    daily_stats = exact_quantiles(
        dated_runs, ["run_date", *TASK_KEY], "duration", PERCENTILES
    )
    previous_day_window = (
        Window.partitionBy(*TASK_KEY)
        .orderBy(unix_date("run_date"))
        .rangeBetween(-1, -1)
    )
    return (
        daily_stats.where("run_date IS NOT NULL")
        .withColumnRenamed("row_count", "runs")
        .withColumn(
            "p50_ratio", try_divide("p50", F.max("p50").over(previous_day_window))
        )
    )


def approximate_percentiles(runs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles per task using mergeable sketches, in one pass with bounded memory."""
    estimates = percentile_approx(
        "duration", list(PERCENTILES.values()), round(1 / rank_error)
    )
    task_stats = runs.groupBy(*TASK_KEY).agg(
        count("*").alias("runs"), estimates.alias("estimates")
    )
    columns = (
        col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return task_stats.select(*TASK_KEY, "runs", *columns)


def hourly_summary(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, failures and durations by task and UTC hour of completion.

    ``runs`` may be a streaming DataFrame.
    """
    hourly_window = window(parse_iso_timestamp("end_date"), "1 hour").alias("hour")
    summary = runs.groupBy(hourly_window, *TASK_KEY).agg(
        count("*").alias("runs"),
        count_if(col("state") == "failed").alias("failed_runs"),
        avg("duration").alias("avg_duration"),
        F.max("duration").alias("max_duration"),
    )
    return summary.select(col("hour.start").alias("window_start"), "*").drop("hour")


def store_duration_stats(runs: DataFrame) -> DataFrame:
    """Return the run count and median duration in seconds of each raw store's loads and reads."""
    steps = create_literal_df(
        runs.sparkSession,
        [
            (store, step, f"{store}_{dag}", task)
            for store in RAW_STORES
            for step, dag, task in (
                ("load", "ingest", "save_raw"),
                ("read", "report", "load_raw"),
            )
        ],
        struct_type(store=STRING, step=STRING, dag_id=STRING, task_id=STRING),
    )
    # Safe to broadcast: the lookup table has six rows regardless of log size.
    store_runs = runs.join(broadcast(steps), TASK_KEY, "left_semi")
    medians = exact_quantiles(store_runs, TASK_KEY, "duration", {"median": 0.5})
    return (
        steps.join(medians, TASK_KEY, "left")
        .fillna({"row_count": 0})
        .groupBy("store")
        .pivot("step", ["load", "read"])
        .agg(F.max("row_count").alias("runs"), F.max("median").alias("seconds"))
    )
