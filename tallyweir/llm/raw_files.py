"""Raw file I/O for Python tasks, including random-access reads that Spark's readers lack.

Python tasks cannot call the Hadoop FileSystem API, so a directory is first resolved through the
Spark session and then opened with Arrow using the session's credentials and endpoint. This supports
local and mounted disks, HDFS, S3, Google Cloud Storage and Azure, including behind a mount table.
"""

from dataclasses import dataclass, field
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from tallyweir.filesystem import FileSystem

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class RawFolder:
    """A serializable directory handle that can be sent to executors."""

    uri: str
    s3_options: tuple[tuple[str, str], ...] = field(default=(), repr=False)

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> "RawFolder":
        """Resolve the existing directory at ``location`` using the session's configuration."""
        fs = FileSystem(spark, location)
        uri = fs.resolved(location)
        if not uri.startswith("s3a://"):
            return cls(uri)
        bucket_prefix = f"fs.s3a.bucket.{urlsplit(uri).netloc}"
        options = {
            option: fs.setting(f"{bucket_prefix}.{name}")
            or fs.setting(f"fs.s3a.{name}")
            for name, option in _S3_SETTINGS.items()
        }
        return cls(
            uri.replace("s3a", "s3", 1),
            tuple(item for item in options.items() if item[1]),
        )

    def create(self, name: str) -> pa.NativeFile:
        fs, path = self._locate()
        return fs.open_output_stream(f"{path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        fs, path = self._locate()
        return fs.open_input_file(f"{path}/{name}")

    def _locate(self) -> tuple[pyarrow.fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return pyarrow.fs.LocalFileSystem(), self.uri.removeprefix("file:")
        if self.s3_options:
            return pyarrow.fs.S3FileSystem(
                **dict(self.s3_options)
            ), self.uri.removeprefix("s3://")
        return pyarrow.fs.FileSystem.from_uri(self.uri)


@dataclass(frozen=True)
class FileBackedArray:
    """An array of ``count`` values at byte offset ``start`` of an open file.

    Indexing reads only the requested elements.
    """

    file: pa.NativeFile
    start: int
    dtype: np.dtype
    count: int

    @property
    def end(self) -> int:
        return self.start + self.count * self.dtype.itemsize

    def whole(self) -> np.ndarray:
        return self._read(0, self.count)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return np.array(
            [self._read(i % self.count, 1)[0] for i in indices.tolist()], self.dtype
        )

    def _read(self, start_idx: int, count: int) -> np.ndarray:
        itemsize = self.dtype.itemsize
        return np.frombuffer(
            self.file.read_at(count * itemsize, self.start + start_idx * itemsize),
            self.dtype,
        )
