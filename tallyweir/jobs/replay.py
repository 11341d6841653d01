"""Window totals that can be corrected by replaying the quarantine or reprocessing the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.text import format_correction_json, format_total_json
from tallyweir.functions.time import floor_time
from tallyweir.operators.decode import (
    DEFAULT_FIELDS,
    MESSAGE_ID_COLUMNS,
    OK,
    EventFields,
    decode_valid_events,
    decode_messages,
    recover_misnamed_fields,
)
from tallyweir.operators.totals import WINDOW, compute_window_totals
from tallyweir.sinks.deltas import PartialAggregates, add_part
from tallyweir.sinks.parquet import store
from tallyweir.sinks.staging import StagedFiles
from tallyweir.sinks.table import Load, Table
from tallyweir.sources.tables import TOPIC_MESSAGES
from tallyweir.workspace import staged

_REPLAY_WRITER_ID = "replay"
_KEY_COLUMNS = ["window_start", "user_name"]
_DISCREPANCY_SCHEMA = (
    "window_start timestamp, user_name string, old_total bigint, missing_total bigint, "
    "missing_events bigint, json_line string"
)


def decode_for_totals(
    messages: DataFrame, fields: EventFields = DEFAULT_FIELDS
) -> DataFrame:
    """Decode messages, keeping the message ID, send time, key and payload only for rejects."""
    is_reject = F.col("reason") != OK
    reject_only_columns = (*MESSAGE_ID_COLUMNS, "sent_ts", "msg_key", "payload")
    return decode_messages(messages, fields=fields).withColumns(
        {name: F.when(is_reject, F.col(name)) for name in reject_only_columns}
    )


class CorrectableTotals:
    """Stored window totals, with a quarantine table and a ledger of recovered messages.

    Loads, replays and repairs all append partial aggregates to the same totals, one writer at a
    time. In each total, ``original_total`` comes from valid events and the remainder from
    ``recovered`` messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: timedelta = WINDOW,
        fields: EventFields = DEFAULT_FIELDS,
    ):
        self.spark = spark
        self.path = path
        self.window = window
        self.fields = fields
        self.quarantine = Table(
            spark, f"{path}/quarantine", f"{TOPIC_MESSAGES.schema}, reason string"
        )
        self.totals = PartialAggregates(
            spark,
            f"{path}/totals",
            "window_start timestamp, user_name string",
            "total bigint, events bigint, original_total bigint, recovered bigint, revision bigint",
            revision=F.max,
        )
        self.ledger = Table(
            spark,
            f"{path}/recovered",
            "partition_no bigint, offset_no bigint, arrived_ts timestamp, user_name string, "
            "counter int, replay_no int",
        )

    def load(self, messages: DataFrame, load: Load | None = None) -> None:
        """Load new messages, adding valid events to the totals and quarantining the rest."""
        with staged(decode_for_totals(messages, self.fields), "decoded") as decoded:
            self.add(decoded, load)

    def add(self, decoded: DataFrame, load: Load | None = None) -> None:
        """Like :meth:`load`, for messages that are already decoded."""
        self.add_totals(
            compute_window_totals(decoded.where(F.col("reason") == OK), self.window),
            load,
        )
        add_part(self.quarantine, decoded.where(F.col("reason") != OK), load)

    def add_totals(self, totals: DataFrame, load: Load | None = None) -> None:
        """Add ``total`` and ``events`` per window and user, such as totals published elsewhere."""
        self._add(
            totals.selectExpr("*", "total AS original_total", "0L AS recovered"), load
        )

    def replay(self) -> None:
        """Add recoverable quarantined messages to the totals of their original arrival windows.

        A replay first writes the recovered messages to the ledger under its replay number, then
        applies all ledger entries not yet in the totals. If it fails, the next replay completes it.
        """
        replay_no = (self.ledger.position(_REPLAY_WRITER_ID) or 0) + 1
        replay_load = Load(_REPLAY_WRITER_ID, replay_no)
        unrecovered = self.quarantine.read().join(
            self.ledger.read(), list(MESSAGE_ID_COLUMNS), "left_anti"
        )
        recovered = recover_misnamed_fields(unrecovered, self.fields)
        self.ledger.append(
            recovered.withColumn("replay_no", F.lit(replay_no)), replay_load
        )

        last_merged_no = self.totals.parts.position(_REPLAY_WRITER_ID) or 0
        unmerged = self.ledger.read().where(f"replay_no > {last_merged_no}")
        corrections = compute_window_totals(unmerged, self.window)
        self._add(
            corrections.selectExpr(
                "*", "bigint(NULL) AS original_total", "events AS recovered"
            ),
            replay_load,
        )

    def repair(self, messages: DataFrame) -> DataFrame:
        """Reconcile the totals of the windows in ``messages`` and return the corrected rows.

        Each discrepancy is labeled 'missing' or 'wrong' and written as a line to the
        ``corrections`` directory. Discrepancies are committed before the totals change, so the next
        repair completes an interrupted one. Amounts recovered by replays are preserved on top of
        the recomputed totals.
        """
        revision = self.totals.parts.version() + 1
        staged_files = StagedFiles(self.spark, self.path, f"repair-{revision}")
        if staged_files.is_committed():
            staged_files.finish()
        else:
            discrepancies = store(
                self._faults(messages), f"{staged_files.folder}/repairs/{revision}"
            )
            discrepancies.select("json_line").write.text(
                f"{staged_files.folder}/corrections"
            )
            staged_files.commit()
        discrepancies = self.spark.read.schema(_DISCREPANCY_SCHEMA).parquet(
            f"{self.path}/repairs/{revision}"
        )
        deltas = discrepancies.selectExpr(
            *_KEY_COLUMNS, "missing_total AS total", "missing_events AS events"
        )
        self.add_totals(deltas)
        return (
            discrepancies.join(self.totals.read(), _KEY_COLUMNS)
            .selectExpr(
                *_KEY_COLUMNS,
                "if(old_total IS NULL, 'missing', 'wrong') AS fault",
                "old_total",
                "total AS new_total",
                "events",
            )
            .withColumn(
                "json_line", format_total_json(F.col("user_name"), F.col("new_total"))
            )
        )

    def corrections(self) -> DataFrame:
        """Return the totals changed by replays; ``old_total`` is null for rows they created."""
        return (
            self.totals.read()
            .where("recovered > 0")
            .selectExpr(
                *_KEY_COLUMNS,
                "original_total AS old_total",
                "recovered",
                "total AS new_total",
            )
        )

    def quarantine_report(self) -> DataFrame:
        """Return each reject with its hex-encoded payload and, if recovered, its window total."""
        recovered = self.ledger.read().select(
            *MESSAGE_ID_COLUMNS,
            "replay_no",
            "user_name",
            "counter",
            floor_time("arrived_ts", self.window).alias("window_start"),
        )
        recovered_with_totals = recovered.join(
            self.totals.read(), _KEY_COLUMNS
        ).selectExpr(
            *MESSAGE_ID_COLUMNS,
            "replay_no",
            "user_name",
            "counter",
            "total AS window_total",
        )
        rejects = self.quarantine.read().selectExpr(
            *MESSAGE_ID_COLUMNS, "reason", "hex(payload) AS payload_hex"
        )
        return rejects.join(recovered_with_totals, list(MESSAGE_ID_COLUMNS), "left")

    def _faults(self, messages: DataFrame) -> DataFrame:
        expected = compute_window_totals(
            decode_valid_events(messages, fields=self.fields), self.window
        )
        stored = self.totals.read().selectExpr(
            *_KEY_COLUMNS,
            "total AS old_total",
            "original_total",
            "events - recovered AS original_events",
        )
        new_total = F.coalesce("old_total", F.lit(0)) + F.col("missing_total")
        return (
            expected.join(stored, _KEY_COLUMNS, "left")
            .where("NOT total <=> original_total")
            .selectExpr(
                *_KEY_COLUMNS,
                "old_total",
                "total - coalesce(original_total, 0) AS missing_total",
                "events - coalesce(original_events, 0) AS missing_events",
            )
            .withColumn(
                "json_line",
                format_correction_json(*map(F.col, _KEY_COLUMNS), new_total),
            )
        )

    def _add(self, deltas: DataFrame, load: Load | None) -> None:
        self.totals.add(
            deltas.withColumn("revision", F.lit(self.totals.parts.version() + 1)), load
        )
