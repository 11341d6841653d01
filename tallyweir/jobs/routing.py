"""The routing job: validate records, write each to the data or errors route, and count them."""

import json
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyweir.filesystem import FileSystem
from tallyweir.functions.text import run_name
from tallyweir.operators import routing
from tallyweir.operators.runs import FAILED, FINISHED, RUNNING
from tallyweir.session import empty_dataframe
from tallyweir.sinks.lines import FOLDER, read_lines, write_route
from tallyweir.sinks.parquet import store
from tallyweir.sinks.run_folders import (
    finished_folders,
    run_folder,
    status_folder,
    status_path,
)

_STATUS_SCHEMA = (
    "run_id string, state string, start_us bigint, end_us bigint, success_count bigint, "
    "error_count bigint, error_text string"
)


class Run:
    """An in-progress run of the routing job."""

    def __init__(self, spark: SparkSession, output: str, policy: routing.RoutingPolicy):
        self.id = uuid.uuid4().hex
        self.start_us = time.time_ns() // 1000
        self.counts = {"success_count": 0, "error_count": 0}
        self._files = FileSystem(spark, output)
        self._output = output
        self._policy = policy
        self._folders: list[str] = []

    def write(self, records: DataFrame) -> None:
        """Write the audit log, counters and lines, which readers skip until the run commits.

        Each record is processed once to produce the audit log, and the other outputs are derived
        from the stored log. This keeps all three consistent even if a transform fails
        intermittently.
        """
        validated = routing.validate_records(records, self._policy)
        audit = store(
            routing.build_audit_trail(validated, *routing.OUTCOME_COLUMNS),
            self._new_folder("audit"),
        )
        routed = routing.route_audit_entries(audit, self._policy)
        observation = Observation()
        counters = routing.count_outcomes(routed).observe(
            observation,
            F.expr("coalesce(sum(success_counter), 0) AS success_count"),
            F.expr("coalesce(sum(error_counter), 0) AS error_count"),
        )
        counters.write.parquet(self._new_folder("counters"))
        self.counts = observation.get
        for route, count_key in (
            (routing.DATA_ROUTE, "success_count"),
            (routing.ERROR_ROUTE, "error_count"),
        ):
            if self.counts[count_key]:
                write_route(routed, route, self._new_folder(f"lines/route={route}"))

    def withdraw(self) -> None:
        """Roll back the run by deleting its output directories."""
        for folder in self._folders:
            self._files.remove_folder(folder)

    def _new_folder(self, relative_path: str) -> str:
        self._folders.append(run_folder(f"{self._output}/{relative_path}", self.id))
        return self._folders[-1]


class RoutingJob:
    """Manages runs that share an output location. Runs may be concurrent, even across applications.

    Under its own run ID, each run writes its ``lines`` per route, its ``counters`` per source run
    and task, and its ``audit`` log. The output becomes visible atomically when the run is marked
    finished. A run killed before then has no visible output and stays in ``runs`` as running.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        policy: routing.RoutingPolicy = routing.DEFAULT_POLICY,
    ):
        self.spark = spark
        self.output = output
        self.policy = policy

    def run(self, records: DataFrame) -> str:
        """Process ``records`` and return the run ID."""
        with self.submit() as run:
            run.write(records)
        return run.id

    @contextmanager
    def submit(self) -> Iterator[Run]:
        """Start a run that commits when the block exits, or rolls back if the block raises."""
        run = Run(self.spark, self.output, self.policy)
        self._record(run, RUNNING)
        try:
            yield run
        except BaseException as error:
            run.withdraw()
            self._record(
                run, FAILED, end_us=time.time_ns() // 1000, error_text=str(error)
            )
            raise
        self._record(run, FINISHED, end_us=time.time_ns() // 1000, **run.counts)

    def lines(self) -> DataFrame:
        return read_lines(self.spark, f"{self.output}/lines")

    def line_counts(self) -> DataFrame:
        """Count the ``lines`` and ``bytes`` in the visible files, per run and output directory."""
        run_id = F.regexp_extract("file_path", "/run_id=([^/]*)/[^/]*/[^/]*$", 1).alias(
            "run_id"
        )
        return (
            self.lines()
            .groupBy("file_path", *FOLDER)
            .agg(
                F.count("*").alias("lines"),
                F.sum(F.octet_length("line") + 1).alias("bytes"),
            )
            .groupBy(run_id, *FOLDER)
            .agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"))
        )

    def counters(self) -> DataFrame:
        return self._read("counters", routing.COUNTERS_SCHEMA)

    def audit(self) -> DataFrame:
        """Return the audit log, with the failed step (``failed_at``) and transform ``result``."""
        return self._read(
            "audit", f"{routing.AUDIT_SCHEMA}, failed_at string, result string"
        )

    def runs(self) -> DataFrame:
        """Return the latest status of each run."""
        statuses = self.spark.read.schema(_STATUS_SCHEMA).json(
            status_folder(self.output)
        )
        latest_status = F.max_by(F.struct("*"), F.col("end_us").isNotNull()).alias(
            "status"
        )
        start_ts = F.timestamp_micros("status.start_us")
        return (
            statuses.groupBy("run_id")
            .agg(latest_status)
            .select(
                run_name(start_ts).alias("run_name"),
                "status.state",
                start_ts.alias("start_ts"),
                F.timestamp_micros("status.end_us").alias("end_ts"),
                "status.success_count",
                "status.error_count",
                "status.error_text",
                "run_id",
            )
        )

    def _record(self, run: Run, state: str, **details: int | str) -> None:
        status = {"run_id": run.id, "state": state, "start_us": run.start_us, **details}
        path = status_path(self.output, run.id, state)
        FileSystem(self.spark, path).publish_text(path, json.dumps(status))

    def _read(self, table: str, schema: str) -> DataFrame:
        root = f"{self.output}/{table}"
        schema = f"{schema}, run_id string"
        if folders := finished_folders(self.spark, self.output, [root]):
            return (
                self.spark.read.schema(schema)
                .option("basePath", root)
                .parquet(*folders)
            )
        return empty_dataframe(self.spark, schema)


def route_by_rules(
    records: DataFrame,
    output: str,
    rules: Mapping[str, routing.Rule] = routing.STRICT_RULES,
) -> DataFrame:
    """Write records and their failed rules to ``route=data`` and ``route=errors``; return both."""
    validated = routing.apply_rules(records, rules)
    validated.write.partitionBy("route").parquet(output)
    return records.sparkSession.read.schema(validated.schema).parquet(output)
