"""Successive deployments of the totals job, which all publish to one output location."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.operators.totals import WINDOW
from tallyweir.sinks.http import Endpoint
from tallyweir.streaming.consumer_group import get_latest_offsets
from tallyweir.streaming.runner import StreamSettings
from tallyweir.streaming.totals import TotalsJob


@dataclass(frozen=True)
class Deployment:
    """A single deployment of the totals job. Restarting with the same ``number`` resumes it.

    A new number starts with empty state, so windows left open by the previous deployment are never
    published. It also skips the backlog. This is automatic for the live topic; for a directory of
    messages, a consumer ``group`` starts at each partition's latest offset. ``not_before`` filters
    messages by arrival time.
    """

    output: str
    number: int = 1
    window: timedelta = WINDOW
    not_before: datetime | None = None
    wall_clock: bool = False
    endpoint: Endpoint | None = None
    group: str | None = None

    def job(self, spark: SparkSession) -> TotalsJob:
        return TotalsJob(
            spark, self.output, self.window, deployment=self.number, group=self.group
        )

    def start(
        self,
        messages: DataFrame,
        settings: StreamSettings,
        backlog: DataFrame | None = None,
    ) -> list[StreamingQuery]:
        """Aggregate ``messages``, publish the JSON lines and post them to the endpoint, if set.

        ``backlog`` is the topic's current content. It is read only on a group's first start.
        """
        if self.not_before:
            messages = messages.where(F.col("arrived_ts") >= self.not_before)
        job = self.job(messages.sparkSession)
        if job.group and backlog is not None:
            job.group.start_at(get_latest_offsets(backlog))
        queries = [job.run(messages, settings, self.wall_clock)]
        if self.endpoint:
            queries.append(job.deliver(self.endpoint, settings))
        return queries
