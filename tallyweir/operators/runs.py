"""Run history of the routing job, built from submissions and status changes.

Statuses and records are aggregated to one row per run before joining, so a run with a large
number of either does not cause join skew.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.numbers import zero_if_null
from tallyweir.functions.text import run_name
from tallyweir.functions.time import MILLISECOND, SECOND, elapsed_units, shift_timestamp
from tallyweir.operators.ordered import (
    Ordering,
    exact_median,
    with_lag,
    with_running_aggregates,
)

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
CANCELED = "CANCELED"
FINAL_STATES = (FINISHED, FAILED, CANCELED)

RUN_SCHEMA = (
    "job_id string, resource_version bigint, state string, job_name string, "
    "start_ts timestamp, end_ts timestamp, duration_ms bigint"
)

_VERSIONS_PER_BLOCK = 1_000_000
_MILLIS_PER_BLOCK = 100_000


def task_slots() -> Column:
    """Return a submission's requested task count; null or non-positive parallelism gives 1."""
    return F.greatest("parallelism", F.lit(1)).cast("bigint")


def newest_version(df: DataFrame) -> DataFrame:
    """Deduplicate by ``job_id``, keeping the row with the highest ``resource_version``."""
    value_columns = [name for name in df.columns if name != "job_id"]
    latest_row = F.max_by(F.struct(*value_columns), "resource_version").alias("newest")
    return df.groupBy("job_id").agg(latest_row).select("job_id", "newest.*")


def get_latest_run_states(statuses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest status of each run, with parsed timestamps; see ``RUN_SCHEMA``.

    Times arrive as epoch-millisecond strings and may be placeholders. If a run in a final state
    has no valid update time, its end time falls back to when that status was stored.
    ``extra_columns`` lists additional status columns to include.
    """
    end_ts_expr = f"coalesce({_reported_time_expr('update_time')}, changed_ts)"
    parsed = statuses.selectExpr(
        "job_id",
        "resource_version",
        "job_status.state",
        "job_status.job_name",
        f"{_reported_time_expr('start_time')} AS start_ts",
        f"if(job_status.state IN {FINAL_STATES}, {end_ts_expr}, NULL) AS end_ts",
        *extra_columns,
    )
    return newest_version(parsed).withColumn(
        "duration_ms", elapsed_units("start_ts", "end_ts", MILLISECOND)
    )


def join_submissions_with_status(
    submissions: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Left join each submission to its latest state and times, which are null without a status."""
    return submissions.join(get_latest_run_states(statuses), "job_id", "left")


def with_release_and_state(
    df: DataFrame, submissions: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Add the ``jar_version`` and ``state`` of each row's run; either may be null.

    Submissions and statuses are joined first because Spark can split a skewed partition in a
    single join, but not in a chain of joins.
    """
    runs = submissions.join(get_latest_run_states(statuses), "job_id", "full")
    return df.join(
        runs.select("job_id", "jar_version", "state"), "job_id", "left"
    ).select(*df.columns, "jar_version", "state")


def with_record_counts(runs: DataFrame, counters: DataFrame) -> DataFrame:
    """Add ``success_count`` and ``error_count`` from per-run counters, defaulting to 0."""
    return runs.join(counters, "job_id", "left").select(
        *runs.columns,
        zero_if_null("success_counter").alias("success_count"),
        zero_if_null("error_counter").alias("error_count"),
    )


def summarize_runs(runs_with_counts: DataFrame) -> DataFrame:
    """Return an operational summary of each run: name, state, duration and record counts."""
    return runs_with_counts.select(
        "job_id",
        "deployment",
        run_name("created_ts").alias("run_name"),
        "state",
        "duration_ms",
        "success_count",
        "error_count",
    )


def get_latest_deployment_status(
    submissions: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return the status of each deployment's newest run; ``is_newest`` flags the newest overall."""
    latest_submission = F.max(F.struct("created_ts", "job_id"))
    newest_job_id = submissions.agg(latest_submission["job_id"]).scalar()
    latest_runs = (
        submissions.groupBy("deployment")
        .agg(latest_submission.alias("it"))
        .select("deployment", "it.*")
    )
    # Statuses include stack traces, so filter to the selected runs before aggregating.
    statuses = statuses.join(latest_runs, "job_id", "left_semi")
    latest_states = get_latest_run_states(
        statuses, "job_status.checkpoint_path", "error_text"
    )
    return latest_runs.join(latest_states, "job_id", "left").select(
        "deployment",
        "job_id",
        "created_ts",
        (F.col("job_id") == newest_job_id).alias("is_newest"),
        "state",
        "job_name",
        "start_ts",
        "end_ts",
        "checkpoint_path",
        "error_text",
    )


def build_state_history(statuses: DataFrame) -> DataFrame:
    """Return each run's sequence of states, with the validity period of each (SCD Type 2)."""
    ordering = Ordering(["job_id"], "resource_version", _VERSIONS_PER_BLOCK)
    changes = statuses.select(
        "job_id", "resource_version", "changed_ts", "job_status.state"
    )
    changes = with_lag(
        changes.distinct(),
        ordering,
        previous_version="resource_version",
        previous_state="state",
    ).withColumn(
        "opens", F.expr("int(previous_version IS NULL OR NOT state <=> previous_state)")
    )
    numbered_changes = with_running_aggregates(
        changes, ordering, own_period=(F.sum, "opens")
    )

    # A status that starts a period also ends the previous one, so explode it into both.
    periods_expr = "sequence(greatest(own_period - opens, 1), own_period)"
    return (
        numbered_changes.selectExpr("*", f"explode({periods_expr}) AS period")
        .groupBy("job_id", F.expr("int(period) AS period_no"))
        .agg(
            F.expr("max(if(period = own_period, state, NULL)) AS state"),
            F.expr(
                "max(if(period = own_period AND opens = 1, changed_ts, NULL)) AS from_ts"
            ),
            F.expr("max(if(period < own_period, changed_ts, NULL)) AS to_ts"),
            F.expr("count_if(period = own_period) AS versions"),
        )
        .withColumn("held_ms", elapsed_units("from_ts", "to_ts", MILLISECOND))
    )


def find_stuck_runs(
    submissions: DataFrame,
    statuses: DataFrame,
    samples: DataFrame,
    idle_timeout: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return runs that are not in a final state and have been idle longer than ``idle_timeout``.

    A status change or a scraped value counts as activity. The latest status change across all
    runs is used as the current time.
    """
    now = statuses.agg(F.max("changed_ts")).scalar()
    last_activity = (
        statuses.selectExpr("job_id", "changed_ts AS sign_ts")
        .union(
            samples.dropna(subset=["job_id", "sample_value"]).select(
                "job_id", "sample_ts"
            )
        )
        .groupBy("job_id")
        .agg(F.max("sign_ts").alias("sign_ts"))
    )
    return (
        join_submissions_with_status(submissions, statuses)
        .where(f"state IS NULL OR state NOT IN {FINAL_STATES}")
        .join(last_activity, "job_id", "left")
        .withColumn("last_seen_ts", F.greatest("created_ts", "sign_ts"))
        .select("job_id", "deployment", "state", "last_seen_ts")
        .where(shift_timestamp("last_seen_ts", idle_timeout) < now)
        .withColumn("silent_s", elapsed_units("last_seen_ts", now, SECOND))
    )


def compare_releases(runs_with_counts: DataFrame) -> DataFrame:
    """Return failures, error records and median duration of finished runs per ``jar_version``."""
    finished_runs = runs_with_counts.where(F.col("state") == FINISHED)
    medians = exact_median(
        finished_runs, ["jar_version"], "duration_ms", _MILLIS_PER_BLOCK
    )
    release_stats = runs_with_counts.groupBy("jar_version").agg(
        F.count("*").alias("runs"),
        F.expr(f"count_if(state = '{FINISHED}') AS finished"),
        F.expr(f"count_if(state = '{FAILED}') AS failed"),
        F.expr("sum(success_count + error_count) AS records"),
        F.sum("error_count").alias("error_records"),
    )
    medians = medians.withColumnRenamed("jar_version", "release")
    return release_stats.join(
        medians, F.expr("jar_version <=> release"), "left"
    ).selectExpr(
        "jar_version",
        "runs",
        "finished",
        "failed",
        "try_divide(failed, finished + failed) AS failure_share",
        "records",
        "error_records",
        "median AS median_duration_ms",
    )


def _reported_time_expr(field: str) -> str:
    field_path = f"job_status.{field}"
    return rf"if({field_path} RLIKE r'\A[0-9]{{1,13}}\z', timestamp_millis(bigint({field_path})), NULL)"
