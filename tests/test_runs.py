import pytest
from pyspark.sql import functions as F

from tallyweir.functions.text import run_name
from tallyweir.operators import capacity, failures, runs
from tallyweir.sources.tables import RUN_STATUSES, RUN_SUBMISSIONS
from tests.support import DAY_S, collect_sorted, status


def make_submission(
    job_id, created_ts, deployment="east", parallelism=1, rerun_of=None
):
    return (
        job_id,
        "resource",
        deployment,
        created_ts,
        "cron",
        parallelism,
        "1.0",
        rerun_of,
    )


@pytest.fixture
def history(table):
    def build(submissions, statuses):
        submissions_df = table(RUN_SUBMISSIONS, submissions)
        return runs.join_submissions_with_status(
            submissions_df, table(RUN_STATUSES, statuses)
        )

    return build


def test_run_name_includes_submission_time_in_utc(table):
    submissions_df = table("created_ts timestamp", [(DAY_S - 0.5,)])
    assert collect_sorted(
        submissions_df.select(run_name(F.col("created_ts"), "Run at "))
    ) == [("Run at Mon Jan 06 23:59:59 UTC 2025",)]


def test_latest_state_uses_highest_version_and_ignores_placeholder_timestamps(table):
    statuses = [
        status(2, "done", 5, "FINISHED", 1, 78.155),
        status(1, "done", 99, "RUNNING", 1, 2),
        status(3, "vague", 50, "FAILED", "-1", ""),
        status(4, "cleared", 1, "FINISHED", 0, 1),
        (5, "cleared", 2, None, None),
    ]
    latest_df = runs.get_latest_run_states(table(RUN_STATUSES, statuses))
    assert collect_sorted(
        latest_df, "job_id", "state", "start_ts", "end_ts", "duration_ms"
    ) == [
        ("cleared", None, None, None, None),
        ("done", "FINISHED", 1, 78.155, 77155),
        ("vague", "FAILED", None, 50, None),
    ]


def test_deployment_status_does_not_fall_back_to_older_run(table):
    submissions = [
        make_submission("a", 0),
        make_submission("b", 60),
        make_submission("c", 60, "west"),
    ]
    statuses = [status(1, "a", 9, "FINISHED"), status(2, "c", 61, "RUNNING")]
    latest_df = runs.get_latest_deployment_status(
        table(RUN_SUBMISSIONS, submissions), table(RUN_STATUSES, statuses)
    )
    assert collect_sorted(latest_df, "deployment", "job_id", "is_newest", "state") == [
        ("east", "b", False, None),
        ("west", "c", True, "RUNNING"),
    ]


def test_reentered_state_starts_new_period(table):
    states = ["RUNNING", "RUNNING", None, None, "RUNNING"]
    changes = [
        status(i * 700_000, "a", i * 10, state) for i, state in enumerate(states)
    ]
    assert collect_sorted(
        runs.build_state_history(table(RUN_STATUSES, changes * 2))
    ) == [
        ("a", 1, "RUNNING", 0, 20, 2, 20_000),
        ("a", 2, None, 20, 40, 2, 20_000),
        ("a", 3, "RUNNING", 40, None, 1, None),
    ]


def test_unfinished_run_counts_as_running_until_last_step(table):
    statuses = [
        status(1, "a", 0, "FINISHED", 0, 10),
        status(2, "b", 27, "RUNNING", 16, 16),
    ]
    running_df = capacity.count_running_jobs(table(RUN_STATUSES, statuses))
    assert collect_sorted(running_df) == [(0, 1), (5, 1), (20, 1), (25, 1)]


def test_back_to_back_runs_do_not_overlap(history):
    run_specs = {"a": (0, 10, 3), "b": (10, 20, 1), "c": (15, 20, None)}
    history_df = history(
        [
            make_submission(job_id, 0, parallelism=tasks)
            for job_id, (_, _, tasks) in run_specs.items()
        ],
        [
            status(1, job_id, 0, "FINISHED", start, end)
            for job_id, (start, end, _) in run_specs.items()
        ],
    )
    assert collect_sorted(capacity.compute_slot_demand(history_df)) == [
        ("east", 3, 3, 0, 2, 2, 45_000)
    ]


def test_detects_missed_and_duplicate_submissions_across_midnight(table):
    created_times = [DAY_S - 120, DAY_S - 61, DAY_S + 120]
    submissions_df = table(
        RUN_SUBMISSIONS, [make_submission(str(ts), ts) for ts in created_times]
    )
    assert collect_sorted(capacity.find_schedule_faults(submissions_df)) == [
        ("east", DAY_S - 120, "doubled", 1),
        ("east", DAY_S - 60, "missed", 3),
    ]


def test_incidents_link_failures_by_time_and_rerun_but_not_via_successful_runs(history):
    end_times = {"a": 0, "b": 120, "c": 240.001, "d": 9000, "e": 9999}
    submissions = [make_submission(job_id, 0) for job_id in "abc"]
    submissions += [
        make_submission("d", 0, "west", rerun_of="b"),
        make_submission("ok", 0, rerun_of="c"),
    ]
    submissions += [make_submission("e", 0, rerun_of="ok")]
    statuses = [
        status(1, job_id, 0, "FAILED", 0, end) for job_id, end in end_times.items()
    ]
    incidents_df = failures.group_failure_incidents(
        history(submissions, [*statuses, status(1, "ok", 0, "FINISHED", 0, 200)])
    )
    assert collect_sorted(incidents_df, "job_id", "incident_id", "incident_runs") == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "c", 1),
        ("d", "a", 3),
        ("e", "e", 1),
    ]
