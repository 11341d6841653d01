"""Sliding-window, session, event-time, cumulative and deduplicated aggregations of topic events.

Each job takes a stream of messages and drops those that fail to decode.

None of the jobs uses a watermark. Each micro-batch updates the stored results it affects, so they
are correct for all input so far, regardless of arrival order. Derived results are committed before
the state they depend on, so a batch replayed after a failure starts from the same state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.time import MINUTE, floor_time, period_index, shift_timestamp
from tallyweir.operators.decode import MESSAGE_ID_COLUMNS, decode_valid_events
from tallyweir.operators.totals import WINDOW, is_late, compute_window_totals
from tallyweir.sinks.deltas import PartialAggregates, RetractableRows, add_part
from tallyweir.sinks.table import Load, Table
from tallyweir.sources.increments import TimeSpan
from tallyweir.streaming.runner import StreamSettings, for_each_batch, for_each_period
from tallyweir.streaming.timelines import timeline_changes

_WINDOW_KEYS_SCHEMA = "window_start timestamp, user_name string"
_MEASURES_SCHEMA = "total bigint, events bigint"


class SlidingTotals:
    """Per-user totals over sliding windows of size ``length`` that advance by ``slide``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: timedelta = MINUTE,
        slide: timedelta = timedelta(seconds=15),
    ):
        if length % slide:
            raise ValueError("The length must be a multiple of the slide")
        self.output = output
        self.length = length
        self.slide = slide
        self.results = PartialAggregates(
            spark, output, _WINDOW_KEYS_SCHEMA, _MEASURES_SCHEMA
        )

    def run(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return for_each_batch(
            _decode_events(messages), self.output, settings, self._add
        )

    def _add(self, events: DataFrame, load: Load) -> None:
        """Pre-aggregate per slide interval, then explode only those sums into their windows."""
        starts = [
            shift_timestamp("window_start", -n * self.slide)
            for n in range(self.length // self.slide)
        ]
        slide_totals = compute_window_totals(events, self.slide)
        self.results.add(
            slide_totals.withColumn("window_start", F.explode(F.array(starts))), load
        )


class UserSessions:
    """Per-user session totals. A session ends after more than ``gap`` of inactivity."""

    def __init__(
        self, spark: SparkSession, output: str, gap: timedelta = timedelta(minutes=5)
    ):
        self.output, self.gap = output, gap
        self.results = RetractableRows(
            spark,
            output,
            f"user_name string, session_start timestamp, last_event_ts timestamp, {_MEASURES_SCHEMA}",
        )

    def run(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return for_each_period(
            _decode_events(messages), self.output, settings, self._add
        )

    def _add(self, events: DataFrame, load: Load, span: TimeSpan) -> None:
        """Merge the batch's partial sessions with the stored sessions they extend or connect."""
        # A user's events within one gap-sized time bucket always share a session. Pre-aggregating
        # leaves one row per bucket to sort, regardless of how many events the user sends.
        partial_sessions = events.groupBy(
            "user_name", period_index("arrived_ts", self.gap)
        ).agg(
            F.min("arrived_ts").alias("session_start"),
            F.max("arrived_ts").alias("last_event_ts"),
            F.sum("counter").alias("total"),
            F.count("*").alias("events"),
        )
        lookup_span = span.widened(self.gap, self.gap)
        existing = self.results.read().where(
            lookup_span.overlaps("session_start", "last_event_ts")
        )
        existing = existing.join(
            events.select("user_name").distinct(), "user_name", "left_semi"
        )

        user_window = Window.partitionBy("user_name").orderBy(
            "session_start", "last_event_ts"
        )
        previous_end = F.max("last_event_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            partial_sessions.select(existing.columns)
            .union(existing)
            .withColumn(
                "opens",
                F.col("session_start") > shift_timestamp(previous_end, self.gap),
            )
            .withColumn("session", F.count_if("opens").over(user_window))
            .groupBy("user_name", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("last_event_ts").alias("last_event_ts"),
                *[F.sum(name).alias(name) for name in ("total", "events")],
            )
        )
        self.results.revise(existing, sessions, load)


class EventTimeTotals:
    """Event-time window totals based on the producer timestamp, with outliers quarantined.

    An event is ``late`` if it arrives ``tolerance`` or more after its window ends, and ``ahead``
    if its event time exceeds its arrival time by more than ``tolerance``. The label depends only
    on the event's own two timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: timedelta = WINDOW,
        tolerance: timedelta = MINUTE,
    ):
        self.output = output
        self.window = window
        self.tolerance = tolerance
        self.results = PartialAggregates(
            spark, f"{output}/totals", _WINDOW_KEYS_SCHEMA, _MEASURES_SCHEMA
        )
        self.set_aside = Table(
            spark,
            f"{output}/set_aside",
            "partition_no bigint, offset_no bigint, arrived_ts timestamp, sent_ts timestamp, "
            "user_name string, counter int, label string",
        )

    def run(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        events = _decode_events(messages, *MESSAGE_ID_COLUMNS, "sent_ts")
        return for_each_batch(events, self.output, settings, self._add)

    def _add(self, events: DataFrame, load: Load) -> None:
        event_ts = F.coalesce("sent_ts", "arrived_ts")
        label = F.when(is_late(event_ts, self.tolerance, self.window), "late").when(
            event_ts > shift_timestamp("arrived_ts", self.tolerance), "ahead"
        )
        labelled_events = events.withColumn("label", label)
        valid_events = labelled_events.where("label IS NULL")
        self.results.add(
            compute_window_totals(valid_events, self.window, time=event_ts), load
        )
        add_part(self.set_aside, labelled_events.where("label IS NOT NULL"), load)


class RunningTotals:
    """Cumulative totals: one ``history`` row per window and user, one ``serving`` row per user.

    The sums are held in keyed state, so a batch appends deltas to both tables without reading them.
    """

    def __init__(self, spark: SparkSession, output: str, window: timedelta = WINDOW):
        self.output, self.window = output, window
        self.history = RetractableRows(
            spark,
            f"{output}/history",
            f"{_WINDOW_KEYS_SCHEMA}, {_MEASURES_SCHEMA}, running_total bigint, running_events bigint",
        )
        self.serving = PartialAggregates(
            spark, f"{output}/serving", "user_name string", _MEASURES_SCHEMA
        )

    def run(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        measures = {"running_total": F.col("counter"), "running_events": F.lit(1)}
        events = _decode_events(messages).withColumns(
            {"window_start": floor_time("arrived_ts", self.window), **measures}
        )
        changes = timeline_changes(
            events, ["user_name"], "window_start", [*measures], cumulative=True
        )
        return for_each_batch(changes, self.output, settings, self._add)

    def _add(self, changes: DataFrame, load: Load) -> None:
        measures = ("total", "events")
        deltas = changes.selectExpr(
            "*",
            *[
                f"running_{c} - zeroifnull(previous_running_{c}) AS {c}"
                for c in measures
            ],
        )
        self.history.add(deltas, load)
        self.serving.add(
            deltas.withColumns({c: F.expr(f"weight * {c}") for c in measures}), load
        )


class DeduplicatedTotals:
    """Window totals with producer retries deduplicated.

    Events with the same payload, key and send time are duplicates. An event is a retry if the
    previous duplicate arrived at most ``horizon`` earlier, so a chain of retries can be any length.
    Events without a send time are never deduplicated.
    """

    # Hash the deduplication key to keep state small. The length prefix makes the boundary between
    # the message key and the payload unambiguous.
    _TWIN = """
        unhex(left(sha2(concat(
            binary(concat(unix_micros(sent_ts), '/', coalesce(octet_length(msg_key), -1), '/')),
            binary(coalesce(msg_key, '')),
            payload
        ), 256), 32)) AS twin"""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: timedelta = WINDOW,
        horizon: timedelta = timedelta(minutes=10),
    ):
        if horizon < window:
            raise ValueError("The horizon must cover at least one window")
        self.output = output
        self.window = window
        self.horizon = horizon
        self.results = PartialAggregates(
            spark,
            f"{output}/totals",
            _WINDOW_KEYS_SCHEMA,
            f"{_MEASURES_SCHEMA}, retries bigint",
        )
        self._twins = PartialAggregates(
            spark,
            f"{output}/twins",
            f"twin binary, {_WINDOW_KEYS_SCHEMA}, counter int",
            "copies bigint, first_ts timestamp, last_ts timestamp",
            first_ts=F.min,
            last_ts=F.max,
        )

    def run(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return for_each_period(
            _decode_events(messages, self._TWIN), self.output, settings, self._add
        )

    def _add(self, events: DataFrame, load: Load, span: TimeSpan) -> None:
        """Reclassify duplicates near the batch's time range and append the resulting deltas."""
        incoming = events.select(
            "twin",
            floor_time("arrived_ts", self.window).alias("window_start"),
            "user_name",
            "counter",
            F.lit(1).alias("copies"),
            F.col("arrived_ts").alias("first_ts"),
            F.col("arrived_ts").alias("last_ts"),
        )
        keyed_events = incoming.where("twin IS NOT NULL")
        margin = self.horizon + 2 * self.window
        in_range = span.widened(margin, margin).covers("window_start")
        existing = self._twins.read().where(in_range)
        existing = existing.join(
            keyed_events.select("twin").distinct(), "twin", "left_semi"
        )
        deltas = (
            self._judged(self._twins.combine(keyed_events.union(existing)), sign=1)
            .union(self._judged(existing, sign=-1))
            .union(
                incoming.where("twin IS NULL").selectExpr(
                    *self.results.keys, "counter", "1", "0"
                )
            )
        )
        self.results.add(deltas, load)
        self._twins.add(keyed_events, load)

    def _judged(self, duplicate_groups: DataFrame, sign: int) -> DataFrame:
        """Classify events as originals or retries and return their measures multiplied by ``sign``.

        Within a window, every duplicate after the first is a retry. The first is also a retry if
        the previous duplicate arrived within the horizon.
        """
        # Duplicates are pre-aggregated to one row per window, regardless of how many there are.
        previous_ts = F.lag("last_ts").over(
            Window.partitionBy("twin").orderBy("window_start")
        )
        is_retry = F.col("first_ts") <= shift_timestamp(previous_ts, self.horizon)
        return duplicate_groups.withColumn(
            "originals", F.when(is_retry, 0).otherwise(1)
        ).selectExpr(
            *self.results.keys,
            f"{sign}L * originals * counter AS total",
            f"{sign}L * originals AS events",
            f"{sign}L * (copies - originals) AS retries",
        )


def _decode_events(messages: DataFrame, *extra_exprs: str) -> DataFrame:
    return decode_valid_events(messages).selectExpr(
        "arrived_ts", "user_name", "counter", *extra_exprs
    )
