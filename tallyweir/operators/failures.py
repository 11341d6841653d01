"""Analysis of failed runs: failure causes, recovery points, rerun lineage and incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.time import period_index, shift_timestamp
from tallyweir.operators.graph import connected_components, find_roots
from tallyweir.operators.groups import with_group_aggregates
from tallyweir.operators.runs import CANCELED, FAILED, FINISHED, get_latest_run_states
from tallyweir.workspace import materialize

INCIDENT_GAP = timedelta(minutes=2)


def count_failure_causes(submissions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count failed runs per release and ``cause``, the exception class that starts the error text.

    The cause is null if the latest status has no such text.
    """
    cause_expr = r"regexp_substr(error_text, r'\A[\w$.]++(?=:|\n|\z)') AS cause"
    return (
        get_latest_run_states(statuses, cause_expr)
        .where(F.col("state") == FAILED)
        .join(submissions, "job_id", "left")
        .groupBy("jar_version", "cause")
        .agg(
            F.count("*").alias("runs"),
            F.min("end_ts").alias("first_failure_ts"),
            F.max("end_ts").alias("last_failure_ts"),
            F.max_by("job_id", F.struct("end_ts", "job_id")).alias("last_job_id"),
        )
    )


def find_recovery_points(statuses: DataFrame) -> DataFrame:
    """Return the latest checkpoint and savepoint reported by each failed or canceled run.

    The final status often contains neither, so earlier statuses are searched too.
    """

    def latest_non_null(expr: str) -> Column:
        return F.expr(f"max_by({expr}, if({expr} IS NULL, NULL, resource_version))")

    savepoint_expr = "try_element_at(job_status.savepoint_history, -1)"
    return (
        statuses.groupBy("job_id")
        .agg(
            F.max_by("job_status.state", "resource_version").alias("state"),
            latest_non_null("job_status.checkpoint_path").alias("checkpoint_path"),
            latest_non_null(savepoint_expr).alias("savepoint_path"),
        )
        .where(F.col("state").isin(FAILED, CANCELED))
    )


def trace_rerun_lineage(runs: DataFrame) -> DataFrame:
    """Trace each submitted run to its root run, and flag whether any run with that root finished.

    A run whose rerun chain contains a cycle has no root and gets nulls.
    """
    runs = materialize(runs.select("job_id", "rerun_of", "state"), "runs")
    links = (
        runs.selectExpr("job_id AS node", "rerun_of AS parent")
        .where("parent IS NOT NULL")
        .join(runs.selectExpr("job_id AS parent"), "parent", "left_semi")
    )
    lineage = runs.join(find_roots(links), F.expr("job_id = node"), "left").selectExpr(
        "job_id",
        "state",
        "if(node IS NULL, job_id, root) AS root_job_id",
        "if(node IS NULL, 0, int(depth)) AS depth",
    )
    return with_group_aggregates(
        lineage,
        ["root_job_id"],
        spread_by="job_id",
        family_runs=(F.sum, F.lit(1)),
        family_finished=(F.max, F.col("state").eqNullSafe(FINISHED)),
    ).drop("state")


def group_failure_incidents(
    runs: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Group failed runs that are linked by a rerun, or by ending within ``gap`` in a deployment.

    One ordered scan sessionizes each deployment's failures into bursts, so the connected components
    step only has to handle reruns that link different bursts.
    """
    failed = runs.where(F.col("state") == FAILED)
    failed = failed.select("job_id", "rerun_of", "deployment", "end_ts")
    failed = materialize(_with_burst_id(materialize(failed, "failed"), gap), "bursts")
    burst_edges = (
        failed.selectExpr("rerun_of AS job_id", "burst AS a")
        .join(failed.selectExpr("job_id", "burst AS b"), "job_id")
        .select("a", "b")
    )
    labelled = failed.join(
        connected_components(burst_edges), F.expr("burst = node"), "left"
    )
    labelled = labelled.selectExpr(
        "job_id", "end_ts", "coalesce(component, burst) AS incident"
    )
    return with_group_aggregates(
        labelled,
        ["incident"],
        spread_by="job_id",
        incident_id=(F.min, "job_id"),
        incident_runs=(F.sum, F.lit(1)),
        first_failure_ts=(F.min, "end_ts"),
        last_failure_ts=(F.max, "end_ts"),
    ).drop("incident", "end_ts")


def _with_burst_id(failed: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``burst``, a session ID for a deployment's consecutive failures at most ``gap`` apart."""
    # Failures in the same period of length ``gap`` are always linked, so only periods are sorted.
    failed = failed.withColumn("period", period_index("end_ts", gap))
    window = Window.partitionBy("deployment").orderBy("period")
    within_gap = F.col("first_ts") <= shift_timestamp(
        F.lag("last_ts").over(window), gap
    )
    bursts = (
        failed.groupBy("deployment", "period")
        .agg(F.min("end_ts").alias("first_ts"), F.max("end_ts").alias("last_ts"))
        .withColumn("opening", F.when(within_gap, None).otherwise(F.col("period")))
        .withColumn(
            "burst", F.concat_ws("/", F.max("opening").over(window), "deployment")
        )
    )
    return failed.join(bursts, ["deployment", "period"]).select(
        "job_id", "rerun_of", "end_ts", "burst"
    )
