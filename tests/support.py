"""Helpers for building test tables and comparing results. Times are seconds since ``BASE_TIME``."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.sources.tables import FILES_PER_BATCH, InputTable

# Midnight UTC on a Monday.
BASE_TIME = datetime(2025, 1, 6, tzinfo=timezone.utc)
HOUR_S = 3600
DAY_S = 24 * HOUR_S


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def epoch_millis(seconds: float) -> str:
    return str(round(timestamp_at(seconds).timestamp() * 1000))


def make_payload(user: str, counter: int) -> bytes:
    return json.dumps(
        {"user": user, "counter": counter}, separators=(",", ":")
    ).encode()


def make_messages(
    *arrivals: tuple[float, bytes | None], first_offset: int = 0
) -> list[tuple]:
    """Build rows for a single topic partition from (arrival time, payload) pairs."""
    return [
        (offset, 0, arrived_at, None, None, payload)
        for offset, (arrived_at, payload) in enumerate(arrivals, first_offset)
    ]


def status(
    version, job_id, changed_at, state, started_at=None, updated_at=None, error=None
) -> tuple:
    """Build a status changelog row. Times given as strings are stored unchanged."""
    start_time, update_time = (
        time if time is None or isinstance(time, str) else epoch_millis(time)
        for time in (started_at, updated_at)
    )
    document = {"state": state, "start_time": start_time, "update_time": update_time}
    return version, job_id, changed_at, document, error


def write_rows(path: str, schema: str, rows: Sequence[tuple]) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = []
    for index, field in enumerate(arrow_schema):
        values = [row[index] for row in rows]
        if pa.types.is_timestamp(field.type):
            values = [
                None if value is None else timestamp_at(value) for value in values
            ]
        columns.append(pa.array(values, field.type))
    pq.write_table(pa.table(columns, schema=arrow_schema), path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    if not any(pa.types.is_floating(field.type) for field in actual.schema):
        left, right = Counter(_to_tuples(actual)), Counter(_to_tuples(expected))
        assert (left - right, right - left) == ({}, {})
        return
    assert actual.num_rows == expected.num_rows
    for left, right in zip(
        sort_rows(_to_tuples(actual)), sort_rows(_to_tuples(expected))
    ):
        assert left == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in right
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class StreamInputDir:
    """Input directory for a file stream source. Each ``deliver`` call adds one Parquet file."""

    def __init__(self, spark: SparkSession, source: InputTable, folder: Path):
        self.spark = spark
        self.source = source
        self.folder = folder

    def deliver(self, rows: Sequence[tuple]) -> None:
        name = f"{len(list(self.folder.iterdir())):04d}.parquet"
        # Write to a hidden file and rename it so a running query never reads a partial file.
        temp_path = self.folder / f".{name}"
        write_rows(str(temp_path), self.source.schema, rows)
        temp_path.rename(self.folder / name)

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        return self.source.read_stream(self.spark, str(self.folder), files_per_batch)


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalize(value):
        return (
            (value - BASE_TIME).total_seconds()
            if isinstance(value, datetime)
            else value
        )

    return list(zip(*[map(normalize, column.to_pylist()) for column in table.columns]))
