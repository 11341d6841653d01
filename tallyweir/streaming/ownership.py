"""Keep a stream's output consistent with its checkpoint.

Sinks detect a replayed batch by its id. If a checkpoint is lost, cleared or restored from a
backup, batch ids are reused and new input would be mistaken for a replay. Each output therefore
records the query that owns it and that query's latest batch id, and rejects any other query.
"""

import json

from pyspark.sql import SparkSession

from tallyweir.filesystem import FileSystem

NO_BATCH = -1


class CheckpointMismatch(RuntimeError):
    """Raised when the output does not match the current state of the checkpoint."""


class OutputClaim:
    """Tracks ownership of the ``output`` directory by the query that uses ``checkpoint``."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self._output = output
        self._checkpoint = checkpoint
        self._written = FileSystem(spark, output)
        self._saved = FileSystem(spark, checkpoint)
        self._last_note: str | None = None

    def query_id(self) -> str | None:
        """Return the id Spark assigned on the query's first start, or None if it never started."""
        path = f"{self._checkpoint}/metadata"
        return (
            json.loads(self._saved.read_text(path))["id"]
            if self._saved.exists(path)
            else None
        )

    def verify(self) -> None:
        """Raise :class:`CheckpointMismatch` unless the query can safely resume on the output."""
        filenames = self._written.names(f"{self._output}/_stream")
        markers = [name.split("_") for name in filenames if not name.startswith(".")]
        # Spark's built-in file sink keeps its own metadata log of batches.
        last_logged = _last_batch_id(
            self._written.names(f"{self._output}/_spark_metadata")
        )
        last_written = max([last_logged, *[int(batch_id) for _, batch_id in markers]])
        last_planned = _last_batch_id(self._saved.names(f"{self._checkpoint}/offsets"))
        if last_written > last_planned or {owner for owner, _ in markers} - {
            self.query_id()
        }:
            raise CheckpointMismatch(
                f"{self._output} holds batches that the checkpoint {self._checkpoint} does not "
                "know. Restore the checkpoint that wrote them, or start with a new output."
            )

    def note(self, batch_id: int = NO_BATCH) -> str:
        """Write a marker file for the batch about to be written, and return the query id."""
        query_id = self.query_id()
        path = f"{self._output}/_stream/{query_id}_{batch_id}"
        if not self._written.exists(path):
            self._written.publish_text(path, "")
            if self._last_note:
                self._written.remove_folder(self._last_note)
            self._last_note = path
        return query_id


def _last_batch_id(log_filenames: list[str]) -> int:
    stems = [name.removesuffix(".compact") for name in log_filenames]
    return max((int(stem) for stem in stems if stem.isdigit()), default=NO_BATCH)
