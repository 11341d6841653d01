"""Keyed state for streams whose results depend on the order of each key's rows.

Each key has a timeline in Spark's state store, with one entry of integers per timestamp. A batch
accesses only the keys it contains and reads only their latest page of entries. For late data, it
reads back to the key's earliest new row. No rows are dropped, and reads per batch do not grow with
the history. Tasks pre-aggregate by key and timestamp in bounded chunks before the shuffle, so even
a hot key sends at most one entry per timestamp per chunk.

A call from Spark into Python costs more than processing a short timeline, so keys are hashed into
shards and one call handles all of a batch's keys in a shard. Calls from Python to the state store
are similarly expensive, so the latest entries of a shard's keys are stored in size-bounded groups.
"""

import sys
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Ship this module's code with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# State is keyed by shard, so a checkpoint can only be resumed with the same shard count.
_SHARDS = 4096
_ENTRIES_PER_PAGE = 32
_HEADS_PER_GROUP = 128
# A Python worker uses a few hundred bytes per buffered row and retains that memory while idle.
_ROWS_COMBINED_AT_ONCE = 1 << 16
_CHANGES_PER_ROW = 1 << 12


def timeline_changes(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Sequence[str],
    cumulative: bool,
) -> DataFrame:
    """Return the entries each micro-batch inserts (``weight`` 1) and retracts (``weight`` -1).

    If ``cumulative``, rows are increments and each entry holds the running totals at its timestamp.
    Otherwise rows are readings and the maximum per timestamp is used, so duplicates have no effect.
    Timestamps and measures must not be null; null keys compare equal.

    Each entry contains the keys, timestamp and measures, the preceding entry's values as
    ``previous_<name>`` (null for a key's first entry), and the key's earliest timestamp as
    ``first_<time>``. A weighted sum of any value derived from these rows gives the current result.
    """
    agg_func = np.add if cumulative else np.maximum
    value_cols = [time, *measures]
    projected_df = df.select(
        F.to_json(F.struct(*keys)).alias("key"),
        F.unix_micros(time),
        *[F.col(name).cast("bigint") for name in measures],
    )
    changes_df = (
        projected_df.mapInArrow(
            lambda batches: _pre_aggregate_batches(batches, agg_func),
            "key string, entries binary",
        )
        .withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(_SHARDS)))
        .groupBy("shard")
        .transformWithState(
            _TimelineProcessor(len(value_cols), agg_func),
            "key string, numbers array<bigint>",
            "Append",
            "None",
        )
    )

    output_cols = [
        *value_cols,
        *[f"previous_{name}" for name in value_cols],
        f"first_{time}",
        "weight",
    ]
    field_exprs = ", ".join(
        f"numbers[at + {i}] AS {name}" for i, name in enumerate(output_cols)
    )
    unpack_expr = f"transform(sequence(0, size(numbers) - 1, {len(output_cols)}), at -> ({field_exprs}))"
    changes_df = changes_df.withColumn(
        "key", F.from_json("key", df.select(*keys).schema)
    )
    entries_df = changes_df.selectExpr("key.*", f"inline({unpack_expr})")
    has_previous = F.col(time) > F.col(f"first_{time}")
    previous_cols = {
        f"previous_{name}": F.when(has_previous, F.col(f"previous_{name}"))
        for name in value_cols
    }
    timestamp_cols = {
        name: F.timestamp_micros(name)
        for name in (time, f"previous_{time}", f"first_{time}")
    }
    return entries_df.withColumns(previous_cols).withColumns(timestamp_cols)


class _TimelineProcessor(StatefulProcessor):
    """Maintain a paged timeline for each key in a shard.

    A key's head holds its latest entries, its first timestamp and the count of earlier full pages.
    Heads are grouped by the prefix of the key's digest. An oversized group is split across longer
    prefixes and left empty to mark the split.

    All keys in a shard are processed together: each array row is a key index followed by an entry.
    """

    def __init__(self, width: int, agg_func: np.ufunc):
        self._width, self._combine = width, agg_func

    def init(self, handle: StatefulProcessorHandle) -> None:
        heads_schema = (
            "pages array<bigint>, firsts array<bigint>, entries array<binary>"
        )
        self._groups = handle.getMapState(
            "heads", "prefix string", f"names array<string>, {heads_schema}"
        )
        self._pages = handle.getMapState(
            "pages", "name string, page bigint", "entries binary"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        names, new_rows = self._gathered(rows)
        min_times = new_rows[~_matches_previous_key(new_rows), 1].tolist()
        groups = dict(self._groups_of(names))
        heads = {
            name: head for group in groups.values() for name, head in group.items()
        }
        page_counts, first_times, loaded_entries = zip(
            *map(self._opened, names, map(heads.get, names), min_times)
        )
        old_rows = self._numbered(range(len(names)), loaded_entries)
        merged = self._merged(old_rows, new_rows)
        new_first_times = np.minimum(first_times, min_times)
        for name, *timeline in zip(
            names,
            page_counts,
            new_first_times.tolist(),
            _split_by_key(merged, len(names)),
        ):
            heads[name] = self._store_pages(name, *timeline)
        for prefix, group in groups.items():
            self._store_group(prefix, list(group), heads)

        changes = _diff_rows(
            _with_previous_and_first_time(old_rows, first_times),
            _with_previous_and_first_time(merged, new_first_times),
        )
        for name, key_changes in zip(names, _split_by_key(changes, len(names))):
            for start in range(0, len(key_changes), _CHANGES_PER_ROW):
                yield Row(
                    key=name,
                    numbers=key_changes[start : start + _CHANGES_PER_ROW].ravel(),
                )

    def _gathered(self, rows: Iterator[Row]) -> tuple[list[str], np.ndarray]:
        """Return the keys and entries from all tasks, aggregating incrementally to limit memory."""

        def aggregate_buffer() -> np.ndarray:
            return _aggregate_by_key_and_time(
                np.vstack([aggregated, self._numbered(key_indices, buffer)]),
                self._combine,
            )

        index_by_key, aggregated = {}, self._numbered([], [])
        key_indices, buffer, buffered_count = [], [], 0
        for row in rows:
            key_indices.append(index_by_key.setdefault(row.key, len(index_by_key)))
            buffer.append(row.entries)
            buffered_count += len(buffer[-1]) // (8 * self._width)
            if buffered_count > max(_ROWS_COMBINED_AT_ONCE, len(aggregated)):
                aggregated = aggregate_buffer()
                key_indices, buffer, buffered_count = [], [], 0
        return list(index_by_key), aggregate_buffer()

    def _groups_of(
        self, names: list[str], prefix: str = ""
    ) -> Iterator[tuple[str, dict]]:
        """Yield the prefix and all heads of each group for these keys. New keys map to None."""
        stored = self._groups.getValue((prefix,)) or ()
        if stored and not stored[0]:
            for child_prefix, child_names in _split_by_digest_prefix(
                names, prefix
            ).items():
                yield from self._groups_of(child_names, child_prefix)
        else:
            yield prefix, dict.fromkeys(names) | {
                name: head for name, *head in zip(*stored)
            }

    def _store_group(
        self, prefix: str, names: list[str], heads: dict[str, Sequence]
    ) -> None:
        if len(names) > _HEADS_PER_GROUP:
            for child_prefix, child_names in _split_by_digest_prefix(
                names, prefix
            ).items():
                self._store_group(child_prefix, child_names, heads)
            names = []
        fields = [[heads[name][i] for name in names] for i in range(3)]
        self._groups.updateValue((prefix,), (names, *fields))

    def _opened(
        self, name: str, head: Sequence | None, since: int
    ) -> tuple[int, int, bytes]:
        """Return a key's unread page count, its first timestamp and the entries after those pages.

        Pages are loaded back to an entry before ``since``. That entry is not modified and
        summarizes all earlier history.
        """
        page_count, first_time, *loaded_pages = head or (0, since, b"")
        while page_count and np.frombuffer(loaded_pages[-1], np.int64)[0] >= since:
            page_count -= 1
            loaded_pages.append(self._pages.getValue((name, page_count))[0])
        return page_count, first_time, b"".join(loaded_pages[::-1])

    def _store_pages(
        self, name: str, page_count: int, first: int, entries: np.ndarray
    ) -> tuple:
        """Write the full pages to the state store and return the key's new head."""
        offsets = range(0, len(entries), _ENTRIES_PER_PAGE)
        *full_pages, head = (
            entries[start : start + _ENTRIES_PER_PAGE].tobytes() for start in offsets
        )
        for page_index, page_bytes in enumerate(full_pages, page_count):
            self._pages.updateValue((name, page_index), (page_bytes,))
        return page_count + len(full_pages), first, head

    def _merged(self, old_rows: np.ndarray, new_rows: np.ndarray) -> np.ndarray:
        rows = np.vstack([old_rows, new_rows])
        if self._combine is not np.add:
            return _aggregate_by_key_and_time(rows, self._combine)
        non_first_indices = np.flatnonzero(_matches_previous_key(old_rows))
        rows[non_first_indices, 2:] -= old_rows[non_first_indices - 1, 2:]
        merged = _aggregate_by_key_and_time(rows, np.add)
        running_totals = np.cumsum(merged[:, 2:], axis=0)
        preceding_key_totals = (running_totals - merged[:, 2:])[
            ~_matches_previous_key(merged)
        ]
        merged[:, 2:] = running_totals - preceding_key_totals[merged[:, 0]]
        return merged

    def _numbered(
        self, numbers: Sequence[int], packed_entries: Sequence[bytes]
    ) -> np.ndarray:
        entries = np.frombuffer(b"".join(packed_entries), np.int64).reshape(
            -1, self._width
        )
        entry_counts = [len(chunk) // (8 * self._width) for chunk in packed_entries]
        return np.column_stack(
            [np.repeat(np.array(numbers, np.int64), entry_counts), entries]
        )


def _pre_aggregate_batches(
    batches: Iterator[pa.RecordBatch], agg_func: np.ufunc
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's rows in chunks, emitting one row of packed entries per key per chunk."""

    def aggregate_chunk(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        key_col, *value_cols = pa.Table.from_batches(buffer).columns
        key_col = key_col.combine_chunks().dictionary_encode()
        rows = np.column_stack(
            [column.to_numpy() for column in (key_col.indices, *value_cols)]
        )
        rows = _aggregate_by_key_and_time(rows, agg_func)
        entries = [
            key_rows.tobytes()
            for key_rows in _split_by_key(rows, len(key_col.dictionary))
        ]
        return pa.record_batch({"key": key_col.dictionary, "entries": entries})

    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_COMBINED_AT_ONCE:
            yield aggregate_chunk(buffer)
            buffer = []
    if buffer:
        yield aggregate_chunk(buffer)


def _split_by_digest_prefix(names: list[str], prefix: str) -> dict[str, list[str]]:
    """Group keys by a digest prefix one hex digit longer than ``prefix``."""
    names_by_prefix = {}
    for name in names:
        names_by_prefix.setdefault(
            sha256(name.encode()).hexdigest()[: len(prefix) + 1], []
        ).append(name)
    return names_by_prefix


def _aggregate_by_key_and_time(rows: np.ndarray, agg_func: np.ufunc) -> np.ndarray:
    """Aggregate to one row per key and timestamp, sorted in ascending order."""
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    group_starts = np.flatnonzero(
        np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
    )
    return np.hstack(
        [rows[group_starts, :2], agg_func.reduceat(rows[:, 2:], group_starts)]
    )


def _matches_previous_key(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that have the same key as the preceding row."""
    return np.diff(rows[:, 0], prepend=-1) == 0


def _split_by_key(rows: np.ndarray, num_keys: int) -> Iterator[np.ndarray]:
    """Yield each key's rows without the key index column."""
    bounds = np.searchsorted(rows[:, 0], np.arange(num_keys + 1)).tolist()
    return (rows[start:end, 1:] for start, end in pairwise(bounds))


def _with_previous_and_first_time(
    rows: np.ndarray, first_times: Sequence[int]
) -> np.ndarray:
    """Append to each entry its predecessor (or itself, if none) and its key's first timestamp."""
    previous = rows[np.arange(len(rows)) - _matches_previous_key(rows), 1:]
    return np.column_stack([rows, previous, np.take(first_times, rows[:, 0])])


def _diff_rows(old_rows: np.ndarray, new_rows: np.ndarray) -> np.ndarray:
    """Return the symmetric difference with weights (-1 old, 1 new), sorted by key and timestamp."""
    rows = np.vstack([old_rows, new_rows])
    order = np.lexsort((rows[:, 1], rows[:, 0]))
    rows = rows[order]
    differs_from_next = (rows[1:] != rows[:-1]).any(axis=1)
    is_unmatched = np.append(True, differs_from_next) & np.append(
        differs_from_next, True
    )
    return np.column_stack([rows, np.where(order < len(old_rows), -1, 1)])[is_unmatched]
