"""Staged commits that add a complete set of files to a shared directory exactly once."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tallyweir.filesystem import FileSystem

_COMMIT_MARKER = ".committed"
_MAX_CONCURRENT_MOVES = 16


class StagedFiles:
    """One writer's staged files, identified by a ``name`` that is unique within ``location``.

    Write files under the staging directory ``folder``, using the layout they should have in
    ``location``. The staging directory is hidden from readers. A commit writes a commit marker
    before moving the files, so after a crash a writer with the same name can call :meth:`finish`
    to complete the moves.
    """

    def __init__(self, spark: SparkSession, location: str, name: str):
        self._files = FileSystem(spark, location)
        self._location = location
        self._name = name
        self._draft = f"{name}-{uuid.uuid4().hex}"
        self._moved: list[str] = []
        self.folder = f"{location}/_staging/{self._draft}"

    @property
    def _record(self) -> str:
        return f"{self._location}/_staging/{self._name}{_COMMIT_MARKER}"

    def is_committed(self) -> bool:
        return self._files.exists(self._record)

    def commit(self, name: str | None = None) -> None:
        """Commit the files. Pass ``name`` to override the initial name if it depends on the data."""
        self._name = name or self._name
        self._files.publish_text(self._record, self._draft)
        self.finish()
        self._files.remove_folder(self.folder)

    def finish(self) -> None:
        """Move any committed files still in staging, renaming ``part-0`` to ``part-<name>-0``."""
        staging_dir = f"{self._location}/_staging/{self._files.read_text(self._record)}"

        def move_file(relative_path: str) -> None:
            target_path = f"{self._location}/{relative_path.replace('/part-', f'/part-{self._name}-')}"
            self._files.move(f"{staging_dir}/{relative_path}", target_path)
            self._moved.append(target_path)

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_file, self._files.data_files(staging_dir)))

    def withdraw(self) -> None:
        """Roll back by deleting this instance's staging directory and any files it has moved."""
        for path in [self.folder, *self._moved]:
            self._files.remove_folder(path)


def list_committed_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names under which files were committed to ``location``."""
    names = FileSystem(spark, location).names(f"{location}/_staging")
    return [
        name.removesuffix(_COMMIT_MARKER)
        for name in names
        if name.endswith(_COMMIT_MARKER)
    ]
