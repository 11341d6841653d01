"""Queries over the routing job's runs: status, history, capacity and failures."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.run_table import RunTable
from tallyweir.operators import capacity, failures, runs
from tallyweir.sinks.parquet import store
from tallyweir.sources.history import load_runs_with_counts, load_runs
from tallyweir.sources.increments import split_by_time
from tallyweir.sources.tables import METRIC_SAMPLES, RUN_STATUSES, RUN_SUBMISSIONS
from tallyweir.workspace import new_scratch_path


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the most recently created run, per deployment and overall."""
    submissions = RUN_SUBMISSIONS.load(spark, data_dir)
    return runs.get_latest_deployment_status(
        submissions, RUN_STATUSES.load(spark, data_dir)
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each submitted run with its name, state, duration and counts."""
    return runs.summarize_runs(load_runs_with_counts(spark, data_dir))


def run_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert status changes in two incremental loads into a table of each run's latest state."""
    table = RunTable(spark, new_scratch_path(spark, "run-table"))
    for increment in split_by_time(RUN_STATUSES.load(spark, data_dir), "changed_ts", 2):
        table.upsert(increment)
    return table.read()


def run_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's state history with validity intervals."""
    state_history = runs.build_state_history(RUN_STATUSES.load(spark, data_dir))
    return store(state_history, new_scratch_path(spark, "state-history"))


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished runs with no activity for ten minutes."""
    tables = (RUN_SUBMISSIONS, RUN_STATUSES, METRIC_SAMPLES)
    return runs.find_stuck_runs(*[table.load(spark, data_dir) for table in tables])


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare releases by failed runs, invalid records and median duration."""
    return runs.compare_releases(load_runs_with_counts(spark, data_dir))


def running_jobs_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running jobs at each step using the run history instead of scraped metrics."""
    return capacity.count_running_jobs(RUN_STATUSES.load(spark, data_dir))


def slot_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's peak demand for task slots."""
    return capacity.compute_slot_demand(load_runs(spark, data_dir))


def schedule_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes with missed or duplicate scheduled submissions."""
    return capacity.find_schedule_faults(RUN_SUBMISSIONS.load(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs by release and error type."""
    submissions = RUN_SUBMISSIONS.load(spark, data_dir)
    return failures.count_failure_causes(
        submissions, RUN_STATUSES.load(spark, data_dir)
    )


def recovery_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the checkpoint and savepoint from which each failed or canceled run could resume."""
    return failures.find_recovery_points(RUN_STATUSES.load(spark, data_dir))


def rerun_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's rerun lineage back to the original submission."""
    return failures.trace_rerun_lineage(load_runs(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs into incidents."""
    return failures.group_failure_incidents(load_runs(spark, data_dir))
