"""Queries that run each streaming job to completion over the stored input tables."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyweir.sinks.http import Endpoint
from tallyweir.sources.tables import (
    BRIDGE_REQUESTS,
    INPUT_RECORDS,
    METRIC_SAMPLES,
    RUN_STATUSES,
    RUN_SUBMISSIONS,
    TOPIC_MESSAGES,
)
from tallyweir.streaming import activity, alerts
from tallyweir.streaming.publishing import read_published_lines
from tallyweir.streaming.routing import ErrorsByRelease, OutcomeCounters
from tallyweir.streaming.runner import RunMode, StreamSettings
from tallyweir.streaming.totals import BridgeTotalsJob, TotalsJob
from tallyweir.workspace import new_scratch_path


def windowed_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and publish each user's total per 5-second window as JSON."""
    job, _ = _run_totals_job(spark, data_dir)
    return job.published().select("window_start", "user_name", "total", "json_line")


def json_result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals job and read the published JSON lines back from its output directory."""
    job, _ = _run_totals_job(spark, data_dir)
    return read_published_lines(spark, job.output)


def deliver_totals_http(spark: SparkSession, data_dir: str) -> DataFrame:
    """POST each window total to ``SINK_ENDPOINT``, if set, and return the delivery receipts."""
    url = os.environ.get("SINK_ENDPOINT")
    job, settings = _run_totals_job(spark, data_dir)
    job.deliver(Endpoint(url) if url else None, settings)
    return job.receipts()


def bridge_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bridge request envelopes and publish 5-second window totals of their events."""
    job = BridgeTotalsJob(spark, new_scratch_path(spark, "bridge-totals"))
    settings = _drain_settings(spark)
    job.run(BRIDGE_REQUESTS.stream(spark, data_dir), settings)
    return job.totals()


def stream_event_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time window totals, excluding late and future-dated events."""
    job = activity.EventTimeTotals(spark, new_scratch_path(spark, "event-time-totals"))
    job.run(TOPIC_MESSAGES.stream(spark, data_dir), _drain_settings(spark))
    return job.results.read()


def stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total over a one-minute window that slides every 15 seconds."""
    job = activity.SlidingTotals(spark, new_scratch_path(spark, "sliding-totals"))
    job.run(TOPIC_MESSAGES.stream(spark, data_dir), _drain_settings(spark))
    return job.results.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total per session window, with a five-minute inactivity gap."""
    job = activity.UserSessions(spark, new_scratch_path(spark, "sessions"))
    job.run(TOPIC_MESSAGES.stream(spark, data_dir), _drain_settings(spark))
    return job.results.read()


def stream_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window totals after deduplicating producer retries."""
    job = activity.DeduplicatedTotals(
        spark, new_scratch_path(spark, "retry-free-totals")
    )
    job.run(TOPIC_MESSAGES.stream(spark, data_dir), _drain_settings(spark))
    return job.results.read()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running total per window and write the latest totals to a serving table."""
    job = activity.RunningTotals(spark, new_scratch_path(spark, "running-totals"))
    job.run(TOPIC_MESSAGES.stream(spark, data_dir), _drain_settings(spark))
    return job.history.read().drop("events")


def stream_stalled_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for partitions with no messages for more than 30 minutes."""
    job = alerts.StalledPartitions(spark, new_scratch_path(spark, "stalls"))
    job.run(TOPIC_MESSAGES.stream(spark, data_dir), _drain_settings(spark))
    return job.results.read()


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an error counter increases."""
    job = alerts.ErrorAlerts(spark, new_scratch_path(spark, "error-alerts"))
    job.run(METRIC_SAMPLES.stream(spark, data_dir), _drain_settings(spark))
    return job.results.read()


def stream_run_start_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's delay from submission to start, marking it overdue after two minutes."""
    job = alerts.RunStartDelays(spark, new_scratch_path(spark, "start-delays"))
    submissions = RUN_SUBMISSIONS.stream(spark, data_dir)
    job.run(submissions, RUN_STATUSES.stream(spark, data_dir), _drain_settings(spark))
    return job.results.read()


def stream_outcome_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a table of valid and invalid record counts per run and task."""
    job = OutcomeCounters(spark, new_scratch_path(spark, "counters"))
    job.run(INPUT_RECORDS.stream(spark, data_dir), _drain_settings(spark))
    return job.results.read()


def stream_errors_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid records per minute, deployment and release."""
    job = ErrorsByRelease(spark, new_scratch_path(spark, "errors-by-release"))
    submissions = RUN_SUBMISSIONS.load(spark, data_dir)
    job.run(INPUT_RECORDS.stream(spark, data_dir), submissions, _drain_settings(spark))
    return job.shares()


def _drain_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(new_scratch_path(spark, "checkpoint"), RunMode.DRAIN)


def _run_totals_job(
    spark: SparkSession, data_dir: str
) -> tuple[TotalsJob, StreamSettings]:
    job = TotalsJob(spark, new_scratch_path(spark, "totals"))
    settings = _drain_settings(spark)
    job.run(TOPIC_MESSAGES.stream(spark, data_dir), settings)
    return job, settings
