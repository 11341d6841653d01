"""Run concurrency and submission schedule analysis.

Concurrency is computed with a sweep line: each run emits a positive delta at its start and a
negative delta at its end, and a running sum gives the concurrency in between. This avoids a
self-join of the runs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    ceil_time,
    elapsed_units,
    floor_time,
    shift_timestamp,
)
from tallyweir.operators.ordered import (
    Ordering,
    explode_steps,
    with_lead,
    with_running_aggregates,
)
from tallyweir.operators.runs import get_latest_run_states, task_slots
from tallyweir.operators.series import SCRAPE_INTERVAL

SLOTS_PER_WORKER = 2
SCHEDULED_SUBMITTER = "cron"


def count_running_jobs(
    statuses: DataFrame, step: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Count running jobs at each time step covered by ``statuses``. Idle steps are omitted."""
    first_step = statuses.agg(ceil_time(F.min("changed_ts"), step)).scalar()
    end_step_exclusive = statuses.agg(
        shift_timestamp(floor_time(F.max("changed_ts"), step), step)
    ).scalar()
    deltas = (
        get_latest_run_states(statuses)
        .where("start_ts IS NOT NULL")
        .select(
            F.greatest(ceil_time("start_ts", step), first_step).alias("from_step"),
            F.least(ceil_time("end_ts", step), end_step_exclusive).alias("to_step"),
        )
        .where("from_step < to_step")
        .selectExpr("stack(2, from_step, 1, to_step, -1) AS (changed_at, change)")
        .groupBy("changed_at")
        .agg(F.sum("change").alias("change"))
    )
    ordering = Ordering([], "changed_at", DAY)
    concurrency = with_running_aggregates(
        deltas, ordering, running_jobs=(F.sum, "change")
    )
    busy_intervals = with_lead(concurrency, ordering, next_change="changed_at").where(
        "running_jobs > 0"
    )
    return explode_steps(
        busy_intervals, F.col("changed_at"), shift_timestamp("next_change", -step), step
    ).select("step_ts", "running_jobs")


def compute_slot_demand(
    runs: DataFrame, slots_per_worker: int = SLOTS_PER_WORKER
) -> DataFrame:
    """Return each deployment's peak concurrent task slots and the number of workers required."""
    deltas = (
        runs.where("duration_ms > 0")
        .withColumn("slots", task_slots())
        .selectExpr("*", "stack(2, start_ts, 1, end_ts, -1) AS (instant, sign)")
        .groupBy("deployment", "instant")
        .agg(
            F.expr("sum(sign * slots) AS slot_change"),
            F.expr("sum(sign) AS run_change"),
            F.expr("count_if(sign = 1) AS started"),
            F.expr("sum(if(sign = 1, slots * duration_ms, 0)) AS slot_ms"),
        )
    )
    concurrency = with_running_aggregates(
        deltas,
        Ordering(["deployment"], "instant", HOUR),
        slots_held=(F.sum, "slot_change"),
        runs_active=(F.sum, "run_change"),
    )
    return concurrency.groupBy("deployment").agg(
        F.sum("started").alias("runs"),
        F.max("slots_held").alias("peak_slots"),
        F.expr("min_by(instant, (-slots_held, instant)) AS peak_ts"),
        F.max("runs_active").alias("peak_runs"),
        F.expr(
            f"(max(slots_held) + {slots_per_worker - 1}) DIV {slots_per_worker} AS workers"
        ),
        F.sum("slot_ms").alias("slot_ms"),
    )


def find_schedule_faults(submissions: DataFrame) -> DataFrame:
    """Find schedule gaps (``missed``) and minutes with duplicate submissions (``doubled``)."""
    deployment_window = Window.partitionBy("deployment").orderBy("minute")
    # Aggregate first, so each window partition has at most one row per minute regardless of run count.
    minute_counts = (
        submissions.where(F.col("submitted_by") == SCHEDULED_SUBMITTER)
        .groupBy("deployment", floor_time("created_ts", MINUTE).alias("minute"))
        .count()
        .withColumn("previous", F.lag("minute").over(deployment_window))
    )
    expected_minute = shift_timestamp("previous", MINUTE)
    faults = F.stack(
        F.lit(2),
        *(
            expected_minute,
            F.lit("missed"),
            elapsed_units(expected_minute, "minute", MINUTE),
        ),
        *(F.col("minute"), F.lit("doubled"), F.col("count") - 1),
    )
    return minute_counts.select(
        "deployment", faults.alias("from_minute", "kind", "amount")
    ).where("amount > 0")
