import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyweir.filesystem import FileSystem
from tallyweir.functions.transforms import affordable_units, make_fallible_transform
from tallyweir.jobs.routing import RoutingJob, Run, route_by_rules
from tallyweir.operators import routing
from tallyweir.sources.objects import read_objects
from tallyweir.sources.records import records_from_text, records_from_values
from tallyweir.sources.tables import INPUT_RECORDS
from tests.support import HOUR_S, collect_sorted

TEXTS = ["valid1", "valid2", "INVALID", "valid3"]


@pytest.fixture
def records(table):
    def build(texts, read_ts=0):
        rows = [
            (record_id, "run", 0, read_ts, text) for record_id, text in enumerate(texts)
        ]
        return table(INPUT_RECORDS, rows)

    return build


def read_part_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("part-*")}


def test_run_writes_lines_counters_audit_log_and_status(spark, tmp_path):
    job = RoutingJob(spark, str(tmp_path))
    run_id = job.run(records_from_values(spark, TEXTS, job_id="demo"))

    assert collect_sorted(job.lines(), "route", "line") == [
        ("data", "Processed: valid1"),
        ("data", "Processed: valid2"),
        ("data", "Processed: valid3"),
        ("errors", "Invalid Row: INVALID"),
    ]
    assert collect_sorted(job.counters()) == [("demo", 0, 3, 1, run_id)]
    assert collect_sorted(job.audit(), "record_id", "level", "message")[1:3] == [
        (1, "INFO", "Row 'valid2' processed successfully"),
        (2, "ERROR", "Processing Row 'INVALID' failed"),
    ]
    status = job.runs().first()
    assert (status.state, status.success_count, status.error_count) == (
        "FINISHED",
        3,
        1,
    )
    assert status.start_ts <= status.end_ts and " UTC 20" in status.run_name


def test_lines_are_written_verbatim_and_partitioned_by_route_and_hour(
    spark, records, tmp_path
):
    texts = ["é\r", "", None, "a\nb"]
    run_id = RoutingJob(spark, str(tmp_path)).run(records(texts, read_ts=HOUR_S - 1e-6))
    lines_by_partition = {
        str(path.parent.relative_to(tmp_path / "lines")): Counter(
            content.decode().split("\n")
        )
        for path, content in read_part_files(tmp_path / "lines").items()
    }
    assert lines_by_partition == {
        f"route=data/run_id={run_id}/bucket=2025-01-06--00": Counter(
            ["Processed: é\r", "Processed: ", "Processed: a", "b", ""]
        ),
        f"route=errors/run_id={run_id}/bucket=2025-01-06--00": Counter(
            ["Invalid Row: null", ""]
        ),
    }


def test_second_run_appends_files_and_resets_counters(spark, records, tmp_path):
    job = RoutingJob(spark, str(tmp_path))
    first_id = job.run(records(TEXTS))
    files_before = read_part_files(tmp_path)
    second_id = job.run(records(TEXTS))

    assert files_before.items() < read_part_files(tmp_path).items()
    assert job.lines().count() == 8
    assert collect_sorted(job.runs(), "run_id", "success_count") == sorted(
        [(first_id, 3), (second_id, 3)]
    )


def test_failed_run_records_status_and_writes_no_lines(spark, records, tmp_path):
    job = RoutingJob(
        spark, str(tmp_path), routing.RoutingPolicy(lambda text: text.cast("int") > 0)
    )
    with pytest.raises(PySparkException):
        job.run(records(["1", "not a number"]))
    assert collect_sorted(job.runs(), "state", "success_count") == [("FAILED", None)]
    assert job.lines().count() == 0


def test_concurrent_runs_publish_all_lines(spark, sample_dir, tmp_path):
    job = RoutingJob(spark, str(tmp_path))
    records_df = INPUT_RECORDS.load(spark, sample_dir)
    with ThreadPoolExecutor(2) as pool:
        run_ids = list(pool.map(job.run, [records_df] * 2))
    line_count = records_df.selectExpr(
        "sum(size(split(coalesce(record_text, ''), '\\n')))"
    ).first()[0]
    run_counts_df = job.line_counts().groupBy("run_id").sum("lines")
    assert collect_sorted(run_counts_df) == sorted(
        (run_id, line_count) for run_id in run_ids
    )
    assert collect_sorted(job.runs(), "state") == [("FINISHED",)] * 2


def test_uncommitted_run_has_status_but_no_visible_output(spark, records, tmp_path):
    job = RoutingJob(spark, str(tmp_path))
    finished_id = job.run(records(TEXTS))
    with pytest.raises(KeyboardInterrupt), job.submit() as run:
        run.write(records(TEXTS))
        assert dict(collect_sorted(job.runs(), "run_id", "state"))[run.id] == "RUNNING"
        assert job.lines().count() == job.audit().count() == 4
        raise KeyboardInterrupt
    assert dict(collect_sorted(job.runs(), "run_id", "state")) == {
        finished_id: "FINISHED",
        run.id: "FAILED",
    }
    assert not [path for path in read_part_files(tmp_path) if run.id in str(path)]


@pytest.mark.parametrize("step", range(1, 7))
def test_output_is_atomic_when_run_is_killed(
    spark, records, tmp_path, monkeypatch, step
):
    """A run records its start, writes four directories and records its end. A kill skips rollback."""
    job = RoutingJob(spark, str(tmp_path))
    remaining_steps = iter(range(step))
    (tmp_path / "lines").mkdir()

    def inject_crash(func):
        def wrapper(*args, **kwargs):
            if next(remaining_steps, None) is None:
                raise SystemExit
            return func(*args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        for cls, method_name in (
            (Run, "_new_folder"),
            (Run, "withdraw"),
            (RoutingJob, "_record"),
        ):
            patch.setattr(cls, method_name, inject_crash(getattr(cls, method_name)))
        patch.delattr(FileSystem, "move")
        job.run(records(TEXTS))
        raise SystemExit

    files_df = read_objects(spark, str(tmp_path / "lines"))
    visible_counts = [
        df.count() for df in (job.lines(), job.audit(), job.counters(), files_df)
    ]
    expected = ("FINISHED", [4, 4, 1, 2]) if step == 6 else ("RUNNING", [0, 0, 0, 0])
    assert (job.runs().first().state, visible_counts) == expected


def test_failed_transform_routes_record_to_errors(spark, records, tmp_path):
    policy = routing.RoutingPolicy(
        on_success=affordable_units,
        on_error=lambda text: F.when(
            text.contains(";"), F.substring_index(text, ";", 1)
        ),
    )
    job = RoutingJob(spark, str(tmp_path), policy)
    job.run(records(["tea;10;3.33", "free;10;0.00", "no order", "INVALID", None]))
    assert collect_sorted(job.audit(), "record_id", "failed_at", "message") == [
        (0, None, "Row 'tea;10;3.33' processed successfully"),
        (1, "transform", "Processing Row 'free;10;0.00' failed"),
        (2, "transform", "Processing Row 'no order' failed"),
        (3, "validation", "Processing Row 'INVALID' failed"),
        (4, "validation", "Processing Row 'null' failed"),
    ]
    error_lines = [
        f"Invalid Row: {text}" for text in ("INVALID", "free", "no order", "null")
    ]
    assert [line for _, line in collect_sorted(job.lines(), "route", "line")] == [
        "Processed: tea;3",
        *error_lines,
    ]
    assert collect_sorted(job.counters(), "success_counter", "error_counter") == [
        (1, 4)
    ]


def test_nondeterministic_transform_counts_each_record_once(spark, records, tmp_path):
    def flaky_transform(text: str) -> float:
        if text == "INVALID":
            raise SystemExit("a refused record must not be transformed")
        return int(text) / random.randrange(2)

    job = RoutingJob(
        spark,
        str(tmp_path),
        routing.RoutingPolicy(on_success=make_fallible_transform(flaky_transform)),
    )
    job.run(records([*map(str, range(200)), "INVALID"]))
    success_ids = [
        record_id
        for (record_id,) in collect_sorted(
            job.audit().where("level = 'INFO'"), "record_id"
        )
    ]
    expected = [
        f"Processed: {n}.0" if n in success_ids else f"Invalid Row: {n}"
        for n in range(200)
    ]
    assert collect_sorted(job.lines(), "line") == sorted(
        zip([*expected, "Invalid Row: INVALID"])
    )
    counters = collect_sorted(job.counters(), "success_counter", "error_counter")
    assert (
        counters == [(len(success_ids), 201 - len(success_ids))]
        and 0 < len(success_ids) < 200
    )


def test_unexpected_exception_type_fails_run(spark, records, tmp_path):
    policy = routing.RoutingPolicy(
        on_success=make_fallible_transform(int, errors=(KeyError,))
    )
    with pytest.raises(PySparkException):
        RoutingJob(spark, str(tmp_path), policy).run(records(["no number"]))


def test_only_exact_marker_and_null_are_invalid(records):
    texts = ["INVALID", None, "invalid", "INVALID ", ""]
    routes = collect_sorted(
        routing.validate_records(records(texts)), "record_id", "route"
    )
    assert [route for _, route in routes] == [
        "errors",
        "errors",
        "data",
        "data",
        "data",
    ]


def test_policy_sets_validation_rule_and_prefixes(records):
    policy = routing.RoutingPolicy(lambda text: text.try_cast("int") > 0, "+ ", "- ")
    routed_df = routing.route_records(records(["5", "-5", "five"]), policy)
    assert collect_sorted(routed_df, "route", "line") == [
        ("data", "+ 5"),
        ("errors", "- -5"),
        ("errors", "- five"),
    ]


def test_route_by_rules_applies_custom_rules_and_partitions_by_route(
    spark, records, tmp_path
):
    rules = {
        "long": lambda text: F.length(text) > 3,
        "shouting": lambda text: text.rlike("[A-Z]"),
    }
    routed_df = route_by_rules(
        records(["ok", "LOUD", "INVALID", "Hi"]), str(tmp_path / "out"), rules
    )
    assert collect_sorted(
        routed_df, "record_id", "route", "failed_rules", "rerouted"
    ) == [
        (0, "data", "", False),
        (1, "errors", "long,shouting", True),
        (2, "errors", "long,shouting", False),
        (3, "errors", "shouting", True),
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "route=errors")).count() == 3


def test_text_source_reads_one_record_per_line(spark, tmp_path):
    (tmp_path / "records.txt").write_bytes(b"a\r\n\nINVALID")
    records_df = records_from_text(spark, str(tmp_path), job_id="text")
    assert collect_sorted(records_df, "record_text") == [("",), ("INVALID",), ("a\r",)]
