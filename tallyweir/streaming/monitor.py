"""Export metrics from the library's own streaming queries to the dashboard.

The counts come from Spark's progress events, so no input is re-read. The monitor keeps two
counters per running job, and writes each scrape as one small file without launching a Spark job.
"""

import logging
import threading
import time
import uuid
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from tallyweir.filesystem import FileSystem
from tallyweir.functions.time import MINUTE, micros_to_datetime
from tallyweir.operators.series import COUNTERS, RUNNING_JOBS, SCRAPE_INTERVAL
from tallyweir.sinks.parquet import read_if_exists
from tallyweir.sources.tables import METRIC_SAMPLES
from tallyweir.streaming.ownership import NO_BATCH
from tallyweir.streaming.runner import OUTCOMES

_log = logging.getLogger(__name__)


@dataclass
class _QueryRunState:
    job_id: str
    counts: Counter = field(default_factory=Counter)
    batch_id: int = NO_BATCH


class StreamMonitor(StreamingQueryListener):
    """Context manager that samples the named queries started in a session while it is active.

    Each start of a job is a separate run, whose ``job_id`` combines the job name and Spark's run
    id. Its two counters start at 0 and end with a null sample when it stops or fails. Samples are
    taken at the interval ``every``, even while jobs are idle, and on each start and termination.
    They follow the ``metric_samples`` schema. Use a distinct ``deployment`` for each application.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deployment: str,
        every: timedelta = SCRAPE_INTERVAL,
    ):
        self.folder = folder
        self.deployment = deployment
        self.every = every
        self._session = spark
        self._files = FileSystem(spark, folder)
        self._schema = to_arrow_schema(StructType.fromDDL(METRIC_SAMPLES.schema))
        self._runs: dict[str, _QueryRunState] = {}
        self._last_us = 0
        self._changed = threading.Condition()
        self._closed = threading.Event()
        self._timer = threading.Thread(target=self._sample_regularly, daemon=True)

    def __enter__(self) -> "StreamMonitor":
        self.sample()
        self._session.streams.addListener(self)
        self._timer.start()
        return self

    def __exit__(self, *_) -> None:
        """Wait for pending termination events, then end every series with a null sample."""
        self._closed.set()
        self._timer.join()
        active_ids = {query.runId for query in self._session.streams.active}
        with self._changed:
            self._changed.wait_for(
                lambda: self._runs.keys() <= active_ids, MINUTE.total_seconds()
            )
        self._session.streams.removeListener(self)
        with self._changed:
            self._store([], ended=self._runs.values(), is_last=True)

    def sample(self) -> datetime:
        """Write a sample of every series immediately and return its timestamp."""
        with self._changed:
            return self._store(self._runs.values())

    def settle(self, *queries: StreamingQuery, timeout: timedelta = MINUTE) -> datetime:
        """Wait until the listener has caught up with ``queries``, then call :meth:`sample`."""
        stopped_ids = {query.runId for query in queries if not query.isActive}
        batch_ids = {
            query.runId: [p.batchId for p in query.recentProgress if p.numInputRows]
            for query in queries
        }

        def is_caught_up() -> bool:
            return all(
                run_id not in stopped_ids
                and run.batch_id >= max(batch_ids.get(run_id) or [NO_BATCH])
                for run_id, run in self._runs.items()
            )

        with self._changed:
            if not self._changed.wait_for(is_caught_up, timeout.total_seconds()):
                raise TimeoutError(
                    f"Spark has not reported on the queries after {timeout}"
                )
            return self.sample()

    def samples(self) -> DataFrame:
        return read_if_exists(self._session, self.folder, METRIC_SAMPLES.schema)

    def onQueryStarted(self, event) -> None:
        if event.name:
            with self._changed:
                self._runs[str(event.runId)] = _QueryRunState(
                    f"{event.name}-{event.runId}"
                )
                self.sample()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        with self._changed:
            if run := self._runs.get(str(progress.runId)):
                if outcomes := progress.observedMetrics.get(OUTCOMES):
                    run.counts.update(outcomes.asDict())
                if progress.numInputRows:
                    run.batch_id = progress.batchId
                self._changed.notify_all()

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            if run := self._runs.pop(str(event.runId), None):
                self._changed.notify_all()
                self._store([*self._runs.values(), run])
                self._store(self._runs.values(), ended=[run])

    def _sample_regularly(self) -> None:
        while not self._closed.wait(self.every.total_seconds()):
            try:
                self.sample()
            except Exception:
                _log.exception(
                    "A sample was not stored; the next one will hold its counts"
                )

    def _store(
        self,
        running: Collection[_QueryRunState],
        ended: Collection[_QueryRunState] = (),
        is_last: bool = False,
    ) -> datetime:
        """Write one scrape with a unique timestamp. A null value marks the end of a series."""
        now_us = self._last_us = max(time.time_ns() // 1000, self._last_us + 1)
        values = {(RUNNING_JOBS, None, None): None if is_last else len(running)}
        values |= {
            (name, run.job_id, 0): run.counts[name]
            for run in running
            for name in COUNTERS
        }
        values |= {(name, run.job_id, 0): None for run in ended for name in COUNTERS}
        rows = [
            (name, self.deployment, *task_key, now_us, value)
            for (name, *task_key), value in values.items()
        ]
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=self._schema), buffer
        )
        path = f"{self.folder}/part-{now_us}-{uuid.uuid4().hex}.parquet"
        self._files.publish(path, buffer.getvalue().to_pybytes())
        return micros_to_datetime(now_us)
