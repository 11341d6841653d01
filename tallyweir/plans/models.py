"""Queries for prediction, clustering and log template mining."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.models import log_templates as templates
from tallyweir.models import run_duration, run_failure, segments, traffic
from tallyweir.operators.decode import decode_valid_events
from tallyweir.plans.logs import log_entries
from tallyweir.sources.history import load_runs_with_counts
from tallyweir.sources.tables import RUN_STATUSES, TOPIC_MESSAGES
from tallyweir.workspace import materialize, new_scratch_path


def run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the failure model, then score the held-out runs with the saved model."""
    runs = materialize(
        run_failure.label_runs(load_runs_with_counts(spark, data_dir)), "runs"
    )
    model_path = new_scratch_path(spark, "failure-model")
    run_failure.train_failure_model(runs.where("NOT held_out"), model_path)
    scored = run_failure.score_runs(runs.where("held_out"), model_path)
    return scored.select("job_id", "failed", "score")


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit run duration against records per task for each release."""
    return run_duration.fit_duration_model(load_runs_with_counts(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each partition's hourly message count for the latest day from the earlier days."""
    return traffic.backtest_last_day(TOPIC_MESSAGES.load(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the frequency, volume and timing of their events."""
    events = decode_valid_events(TOPIC_MESSAGES.load(spark, data_dir))
    return segments.segment_users(segments.build_user_profiles(events))


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from log and failure messages, count their occurrences and flag new ones."""
    log_texts = templates.extract_log_texts(log_entries(spark, data_dir))
    failure_messages = templates.distinct_failure_messages(
        RUN_STATUSES.load(spark, data_dir)
    )
    return templates.mine_log_templates(log_texts.union(failure_messages))
