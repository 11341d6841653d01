"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the file system of ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(self._configuration)

    def setting(self, key: str) -> str | None:
        return self._configuration.get(key)

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, as Spark reports file names."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def resolved(self, path: str) -> str:
        """Resolve an existing ``path`` through any mount table to its physical location."""
        return self._hadoop.resolvePath(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        ]

    def data_files(self, directory: str) -> list[str]:
        """Recursively list file paths relative to ``directory``, skipping hidden entries."""
        paths = []
        for status in (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        ):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            child_paths = (
                self.data_files(f"{directory}/{name}") if status.isDirectory() else None
            )
            paths += (
                [name]
                if child_paths is None
                else [f"{name}/{path}" for path in child_paths]
            )
        return paths

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        self.make_folder(target.rpartition("/")[0])
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` instead of overwriting."""
        parent_dir = path.rpartition("/")[0]
        temp_path = self._path(f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove_folder(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
