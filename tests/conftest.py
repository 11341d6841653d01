import os
from pathlib import Path

import pytest

from tallyweir.session import build_session
from tallyweir.sources.tables import InputTable
from tests import awkward_tables
from tests.support import StreamInputDir, write_rows


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use an unusual time zone and default charset to catch results that depend on either.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    session = build_session("tallyweir tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward_tables.build().items():
        write_rows(table.path_in(str(data_dir)), table.schema, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in awkward_tables.build():
        write_rows(table.path_in(str(data_dir)), table.schema, [])
    return str(data_dir)


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that round-trips rows through Parquet so Spark treats them as real input."""

    def create_df(schema: InputTable | str, rows):
        schema = schema.schema if isinstance(schema, InputTable) else schema
        path = str(tmp_path_factory.mktemp("table") / "rows.parquet")
        write_rows(path, schema, rows)
        return spark.read.schema(schema).parquet(path)

    return create_df


@pytest.fixture
def inbox(spark, tmp_path_factory):
    """Return a factory for directories where tests write streaming input files."""
    return lambda source: StreamInputDir(
        spark, source, tmp_path_factory.mktemp("inbox")
    )
