"""Queries for the error dashboard and its underlying counter time series."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.dashboard import (
    build_dashboard_from_records,
    build_dashboard_from_samples,
)
from tallyweir.operators import dashboard, routing, series
from tallyweir.operators.labels import LabelMatcher, Panel, range_query, with_run_labels
from tallyweir.operators.runs import with_release_and_state
from tallyweir.sinks.parquet import store
from tallyweir.sources.tables import (
    INPUT_RECORDS,
    METRIC_SAMPLES,
    RUN_STATUSES,
    RUN_SUBMISSIONS,
)
from tallyweir.workspace import new_scratch_path

RELEASE_PANELS = {
    "release_errors": Panel(
        series.ERROR_COUNTER,
        [LabelMatcher("submitted_by", "!=", "manual")],
        by=["jar_version"],
    ),
    "manual_errors": Panel(
        series.ERROR_COUNTER,
        [LabelMatcher("submitted_by", "=", "manual")],
        by=["deployment", "job_id"],
    ),
    "task_successes": Panel(
        series.SUCCESS_COUNTER,
        [LabelMatcher("jar_version", "=~", "2[.][34][.][0-9]+")],
        by=["jar_version", "task_id"],
    ),
}


def error_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels and return the totals panel."""
    samples = METRIC_SAMPLES.load(spark, data_dir)
    return build_dashboard_from_samples(
        samples, new_scratch_path(spark, "dashboard")
    ).totals


def records_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals panel from raw records: route, count, sample and sum."""
    records = INPUT_RECORDS.load(spark, data_dir)
    return build_dashboard_from_records(records, new_scratch_path(spark, "dashboard"))


def dashboard_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and sum errors and successes at each step by release, submitter and task labels."""
    samples = METRIC_SAMPLES.load(spark, data_dir)
    labelled_samples = with_run_labels(samples, RUN_SUBMISSIONS.load(spark, data_dir))
    return range_query(labelled_samples, RELEASE_PANELS)


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each error counter at each step."""
    samples = METRIC_SAMPLES.load(spark, data_dir)
    return dashboard.build_error_points(
        dashboard.build_value_spans(samples, [series.ERROR_COUNTER])
    )


def error_occurred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps at which an error counter is above zero."""
    return dashboard.filter_positive_errors(error_summary(spark, data_dir))


def error_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gauge reading and colour for each 5-minute range."""
    samples = METRIC_SAMPLES.load(spark, data_dir)
    return dashboard.compute_gauge_readings(
        dashboard.build_value_spans(samples, [series.ERROR_COUNTER])
    )


def error_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which a deployment was in the alert (red) state."""
    return dashboard.find_alert_episodes(error_summary(spark, data_dir))


def error_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all error counters at each step."""
    return dashboard.sum_metric_series(
        METRIC_SAMPLES.load(spark, data_dir), series.ERROR_COUNTER
    )


def success_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all success counters at each step."""
    return dashboard.sum_metric_series(
        METRIC_SAMPLES.load(spark, data_dir), series.SUCCESS_COUNTER
    )


def running_jobs_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the scraped running-job counts across all deployments at each step."""
    return dashboard.sum_metric_series(
        METRIC_SAMPLES.load(spark, data_dir), series.RUNNING_JOBS
    )


def counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the samples that an ideal scraper would collect from each task's counters."""
    validated = routing.validate_records(INPUT_RECORDS.load(spark, data_dir))
    return series.unpivot_counters(series.sample_counters(validated))


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in successes and errors per series and minute, handling counter resets."""
    return series.compute_counter_increase(METRIC_SAMPLES.load(spark, data_dir))


def error_ratio_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's ratio of failed records over the trailing 5 and 60 minutes."""
    return series.compute_rolling_error_ratio(METRIC_SAMPLES.load(spark, data_dir))


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scraped counters with the records that each task processed."""
    counters = routing.count_outcomes(
        routing.validate_records(INPUT_RECORDS.load(spark, data_dir))
    )
    return series.reconcile_counters(counters, METRIC_SAMPLES.load(spark, data_dir))


def errors_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that reported errors, enriched with their run's release and state."""
    error_series = series.erring_series(METRIC_SAMPLES.load(spark, data_dir))
    submissions = RUN_SUBMISSIONS.load(spark, data_dir)
    return with_release_and_state(
        error_series, submissions, RUN_STATUSES.load(spark, data_dir)
    )


def metrics_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to 5-minute resolution and write it for long-range dashboards."""
    downsampled = series.downsample(METRIC_SAMPLES.load(spark, data_dir))
    return store(downsampled, new_scratch_path(spark, "downsampled"))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed scrapes and flag the gaps that left the dashboard without data."""
    return series.find_scrape_gaps(METRIC_SAMPLES.load(spark, data_dir))
