"""Task duration queries over the scheduler's run log."""

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.jobs.metrics import save_task_percentiles
from rosterhouse.plans import run_log
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles per task over the log's last 24 hours and save them as JSON."""
    pages_df = InputTables(spark, data_dir).read("task_log_pages")
    return save_task_percentiles(pages_df, Lake.scratch(spark))


def task_percentiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles per task, with the day-over-day ratio of the median."""
    return run_log.daily_percentiles(_read_finished_runs(spark, data_dir))


def approx_task_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per task over the full log."""
    return run_log.approximate_percentiles(_read_finished_runs(spark, data_dir))


def store_speed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median logged load and read durations for each of the three raw stores."""
    return run_log.store_duration_stats(_read_finished_runs(spark, data_dir))


def _read_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.finished_runs(InputTables(spark, data_dir).read("task_log_pages"))
