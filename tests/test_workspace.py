from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tallyweir import workspace
from tallyweir.session import default_settings
from tests.support import collect_sorted


def make_fake_session(master: str, conf: dict[str, str]):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_path_is_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_path(session, "stage").startswith(
        "hdfs:///shared/stage-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://host:7077"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_session(master, {}))


def test_staging_dir_is_deleted_on_context_exit(spark):
    with workspace.staged(spark.range(3), "numbers") as staged_df:
        assert collect_sorted(staged_df) == [(0,), (1,), (2,)]
        staging_dir = Path(urlsplit(staged_df.inputFiles()[0]).path).parent
    assert not staging_dir.exists()


def test_default_settings_preserve_session_overrides_and_reset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [spark.conf.get(key) for key in defaults] == ["8", "0"]
