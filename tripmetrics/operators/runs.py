"""Reports on the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import percentage, rounded_ratio
from tripmetrics.functions.text import matches_name

SUCCESS, FAILED = "SUCCESS", "FAILED"


def recent_runs(run_logs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest runs of any status, newest first."""
    return run_logs.orderBy(*_newest_first()).limit(limit)


def failed_runs(run_logs: DataFrame) -> DataFrame:
    """Return all failed runs, newest first. Status matching ignores case, accents and trailing spaces."""
    return run_logs.filter(matches_name("status", FAILED)).orderBy(*_newest_first())


def run_health(run_logs: DataFrame) -> DataFrame:
    """Report failures per run start date, along with the records loaded and throughput of successful runs."""
    is_success = matches_name("status", SUCCESS)
    failure_count = F.count_if(matches_name("status", FAILED))
    records = F.col("records_loaded")
    seconds = F.col("execution_time_seconds")
    is_measured = is_success & records.isNotNull() & seconds.isNotNull()
    throughput = rounded_ratio(
        F.sum(F.when(is_measured, records)), F.sum(F.when(is_measured, seconds)), 15
    )
    return run_logs.groupBy(F.to_date("execution_date").alias("run_date")).agg(
        F.count("*").alias("runs"),
        failure_count.alias("failed_runs"),
        percentage(failure_count, F.count("*")).alias("failed_pct"),
        F.coalesce(F.sum(F.when(is_success, records)), F.lit(0)).alias(
            "records_loaded"
        ),
        throughput.alias("records_per_second"),
        F.max(seconds).alias("longest_seconds"),
    )


def _newest_first() -> list[Column]:
    """Return newest-first sort keys. ``log_id`` breaks ties, which also lets a sort split tied runs across tasks."""
    return [F.desc("execution_date"), F.desc("log_id")]
