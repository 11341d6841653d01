"""Token ids stored in raw binary shards, with an index for constant-time document lookup.

A store is a directory with this layout::

    ids-<n>-<m>-<attempt>.bin  token ids for one key range, as raw little-endian integers
    index-<n>-<attempt>.bin    index for one hash partition: a minimal perfect hash function, and
                               one slot per key with a fingerprint, shard, offset and length
    manifest.json              the token id dtype, the shards in key order, and the index files

Tasks write the files directly, using names unique to each task attempt. The manifest is written
last and lists only files from attempts that Spark committed, so executor loss or speculative
execution cannot corrupt a store. See ``raw_files`` for how tasks access the storage location.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.filesystem import FileSystem
from tallyweir.llm.hashing import mix64
from tallyweir.llm.perfect_hash import PerfectHash
from tallyweir.llm.raw_files import RawFolder, FileBackedArray
from tallyweir.llm.shipping import ship_library
from tallyweir.llm.texts import (
    to_binary_array,
    sizes_to_bounds,
    iter_chunks,
    sanitize_text,
)
from tallyweir.llm.tokenization import TOKEN_ID_DTYPE, Vocabulary
from tallyweir.workspace import staged

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)
_IDS_PER_BATCH = 1 << 21
# Index file header: the slot count, followed by the zero-padded sizes of the hash levels.
_HEADER_DTYPE = np.dtype([("slots", "<i8"), ("level_words", "<i8", 63)])


@dataclass(frozen=True)
class TokenStore:
    """A reader for a token store. ``shard_starts[i]`` is the number of ids before shard ``i``."""

    folder: RawFolder
    id_type: str
    shard_files: list[str]
    shard_starts: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "TokenStore":
        manifest = json.loads(
            FileSystem(spark, location).read_text(f"{location}/manifest.json")
        )
        return cls(RawFolder.of(spark, location), **manifest)

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found.

        Reads less than a kilobyte of the index and does not need Spark, so it can be called from a
        data loader.
        """
        keys = np.array([key], np.int64)
        _, slots = self._find(
            int(_hash_partition(keys, len(self.index_files))[0]), keys
        )
        if not len(slots):
            return None
        with self.folder.open(self.shard_files[slots["shard"][0]]) as shard:
            return self._ids_at(shard, int(slots["offset"][0]), int(slots["length"][0]))

    def fetch(self, keys: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return one row per distinct stored key in ``keys``; null and unknown keys are dropped.

        The columns are ``key``, ``start`` (the token count of all preceding documents),
        ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Keys are repartitioned by
        index partition and then by shard, so each task opens few files and reads them sequentially.
        """
        ship_library(keys.sparkSession)
        lookup_keys_df = keys.select(F.col(key).cast("bigint").alias("key")).dropna()
        return (
            _with_index_part(lookup_keys_df, len(self.index_files))
            .distinct()
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                self._locate, "key bigint, shard bigint, offset bigint, length bigint"
            )
            # These rows are small but reference large documents, so AQE must not coalesce them.
            .repartition(max(len(self.shard_files), 1), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._load, "key bigint, start bigint, n_tokens bigint, ids binary"
            )
            .withColumnRenamed("key", key)
        )

    def _find(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in an index partition, and their slots."""
        if self.index_files[partition_id] is None:
            return keys[:0], np.empty(0, _SLOT_DTYPE)
        unsigned_keys = keys.view(np.uint64)
        if len(keys) > 1:
            perfect_hash, slots = _load_index(
                self.folder, self.index_files[partition_id]
            )
            candidate_slots = slots[perfect_hash.slots(unsigned_keys)]
        else:
            with self.folder.open(self.index_files[partition_id]) as index_file:
                perfect_hash, slots = _open_index(index_file)
                candidate_slots = slots[perfect_hash.slots(unsigned_keys)]
        # Fingerprints are collision-free, so an unknown key never produces a false positive.
        is_match = candidate_slots["fingerprint"] == mix64(unsigned_keys)
        return keys[is_match], candidate_slots[is_match]

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, run in _runs(batch, batch["part"].to_numpy()):
                keys, slots = self._find(partition_id, run["key"].to_numpy())
                locations = {
                    name: slots[name].astype(np.int64) for name in _SLOT_DTYPE.names[1:]
                }
                yield pa.record_batch({"key": keys, **locations})

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, run in _runs(batch, batch["shard"].to_numpy()):
                with self.folder.open(self.shard_files[shard_id]) as shard:
                    # Fetch documents that start in the same block of the shard with a single read.
                    for _, locations in _runs(
                        run, run["offset"].to_numpy() // _IDS_PER_BATCH
                    ):
                        yield self._documents(
                            shard, self.shard_starts[shard_id], locations
                        )

    def _documents(
        self, shard: pa.NativeFile, shard_start: int, locations: pa.RecordBatch
    ):
        offsets = locations["offset"].to_numpy()
        lengths = locations["length"].to_numpy()
        base_offset = int(offsets[0])
        block = self._ids_at(
            shard, base_offset, int(offsets[-1] + lengths[-1]) - base_offset
        )
        ids = np.concatenate(
            [block[pos : pos + n] for pos, n in zip(offsets - base_offset, lengths)]
        )
        return pa.record_batch(
            {
                "key": locations["key"],
                "start": offsets + shard_start,
                "n_tokens": lengths,
                "ids": to_binary_array(
                    ids.astype(TOKEN_ID_DTYPE),
                    sizes_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize,
                ),
            }
        )

    def _ids_at(self, shard: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard.read_at(length * itemsize, offset * itemsize), self.id_type
        )


def write_token_store(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    keys_per_part: int = 1 << 18,
    ids_per_shard: int = 1 << 27,
) -> TokenStore:
    """Tokenize all documents and write them to a new directory, sorted by an integer key.

    Documents are range-partitioned by key, using the larger of the input partition count and the
    default parallelism. Each range is split into shards of at most ``ids_per_shard`` ids plus one
    additional document. An empty or null text is stored as just the end-of-text id. Rows with a
    null key cannot be looked up and are dropped. Duplicate keys are resolved by keeping the text
    that sorts first.
    """
    spark = docs.sparkSession
    ship_library(spark)
    fs = FileSystem(spark, location)
    if fs.exists(location):
        raise FileExistsError(location)
    fs.make_folder(location)
    folder = RawFolder.of(spark, location)
    id_type = "<u2" if vocabulary.size() <= 1 << 16 else "<u4"

    texts_df = docs.select(
        F.col(key).cast("bigint").alias("key"), sanitize_text(text).alias("text")
    )
    num_ranges = max(
        texts_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    locations_df = (
        texts_df.where("key IS NOT NULL")
        .repartitionByRange(num_ranges, "key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(
            lambda batches: _write_shards(
                batches, folder, vocabulary, id_type, ids_per_shard
            ),
            "key bigint, file string, offset bigint, length bigint",
        )
    )
    with staged(locations_df, "catalog") as catalog_df:
        shard_stats_df = catalog_df.groupBy("file").agg(
            F.min("key"), F.sum("length"), F.count("*")
        )
        shards = sorted(shard_stats_df.collect(), key=lambda shard: shard[1])
        shard_id_by_file = {
            shard.file: shard_id for shard_id, shard in enumerate(shards)
        }
        num_partitions = max(
            -(-sum(shard[3] for shard in shards) // keys_per_part), len(shards), 1
        )

        def write_partition(entries: pa.Table) -> pa.Table:
            return _write_index_part(entries, folder, shard_id_by_file)

        grouped_entries = _with_index_part(catalog_df, num_partitions).groupBy("part")
        index_files = dict(
            grouped_entries.applyInArrow(
                write_partition, "part bigint, file string"
            ).collect()
        )

    manifest = {
        "id_type": id_type,
        "shard_files": list(shard_id_by_file),
        "shard_starts": list(accumulate((shard[2] for shard in shards), initial=0)),
        "index_files": [
            index_files.get(partition_id) for partition_id in range(num_partitions)
        ],
    }
    fs.publish_text(f"{location}/manifest.json", json.dumps(manifest))
    return TokenStore(folder, **manifest)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: RawFolder,
    vocabulary: Vocabulary,
    id_type: str,
    ids_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    encoded_runs = _encode_batches(batches, vocabulary, ids_per_shard)
    for shard_number, shard_runs in groupby(encoded_runs, lambda run: run[0]):
        file_name = _shard_file_name(
            f"ids-{TaskContext.get().partitionId():06d}", shard_number
        )
        ids_written = 0
        with folder.create(file_name) as shard:
            for _, keys, lengths, ids in shard_runs:
                shard.write(ids.astype(id_type))
                locations = {
                    "offset": ids_written + sizes_to_bounds(lengths)[:-1],
                    "length": lengths,
                }
                yield pa.record_batch(
                    {"key": keys, "file": pa.repeat(file_name, len(keys)), **locations}
                )
                ids_written += len(ids)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, ids_per_shard: int
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Deduplicate sorted documents by key and tokenize them.

    Yields ``(shard_number, keys, lengths, ids)`` for runs of documents that start in the same shard.
    """
    token_offset, last_key = 0, None
    for batch in batches:
        keys = batch["key"].to_numpy()
        is_new_key = np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
        batch = batch if is_new_key.all() else batch.filter(is_new_key)
        last_key = keys[-1]
        row_offset = 0
        for texts in filter(len, iter_chunks(batch["text"])):
            ids, bounds = vocabulary.encode(texts)
            keys = batch["key"].slice(row_offset, len(texts))
            spans = pa.record_batch(
                {"key": keys, "start": bounds[:-1], "end": bounds[1:]}
            )
            for shard_number, run in _runs(
                spans, (token_offset + bounds[:-1]) // ids_per_shard
            ):
                starts = run["start"].to_numpy()
                ends = run["end"].to_numpy()
                yield shard_number, run["key"], ends - starts, ids[starts[0] : ends[-1]]
            token_offset = token_offset + len(ids)
            row_offset = row_offset + len(texts)


def _write_index_part(
    entries: pa.Table, folder: RawFolder, shard_id_by_file: dict[str, int]
) -> pa.Table:
    keys = entries["key"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    slots = np.empty(len(keys), _SLOT_DTYPE)
    slot_indices = perfect_hash.slots(keys)
    slots["fingerprint"][slot_indices] = mix64(keys)
    slots["shard"][slot_indices] = [
        shard_id_by_file[shard_file] for shard_file in entries["file"].to_pylist()
    ]
    slots["offset"][slot_indices] = entries["offset"].to_numpy()
    slots["length"][slot_indices] = entries["length"].to_numpy()
    partition_id = entries["part"][0].as_py()
    file_name = _shard_file_name("index", partition_id)
    header = np.zeros(1, _HEADER_DTYPE)
    header["slots"] = len(slots)
    header["level_words"][0, : len(perfect_hash.level_words)] = perfect_hash.level_words
    with folder.create(file_name) as index_file:
        for section in (
            header,
            perfect_hash.words,
            perfect_hash.marks_before.astype("<i8"),
            slots,
        ):
            index_file.write(section.tobytes())
    return pa.table({"part": [partition_id], "file": [file_name]})


def _open_index(index_file: pa.NativeFile) -> tuple[PerfectHash, FileBackedArray]:
    """Return an index partition's perfect hash and slots, both read lazily from the open file."""
    [header] = FileBackedArray(index_file, 0, _HEADER_DTYPE, 1).whole()
    level_words = np.trim_zeros(header["level_words"])
    words = FileBackedArray(
        index_file, _HEADER_DTYPE.itemsize, np.dtype("<u8"), int(level_words.sum())
    )
    rank_table = FileBackedArray(index_file, words.end, np.dtype("<i8"), words.count)
    slots = FileBackedArray(
        index_file, rank_table.end, _SLOT_DTYPE, int(header["slots"])
    )
    return PerfectHash(words, rank_table, level_words), slots


@lru_cache(maxsize=2)
def _load_index(folder: RawFolder, file_name: str) -> tuple[PerfectHash, np.ndarray]:
    with folder.open(file_name) as index_file:
        lazy_hash, slots = _open_index(index_file)
        words = lazy_hash.words.whole()
        rank_table = lazy_hash.marks_before.whole()
        return PerfectHash(words, rank_table, lazy_hash.level_words), slots.whole()


def _hash_partition(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64), seed=-1) % np.uint64(num_partitions)).astype(
        np.int64
    )


def _with_index_part(df: DataFrame, num_partitions: int) -> DataFrame:
    @F.arrow_udf("bigint")
    def assign_partition(keys: pa.Array) -> pa.Array:
        return pa.array(_hash_partition(keys.to_numpy(), num_partitions))

    return df.withColumn("part", assign_partition("key"))


def _runs(
    batch: pa.RecordBatch, values: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(value, batch slice)`` for each run of consecutive equal ``values``."""
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)]
    ):
        yield int(values[start]), batch.slice(start, end - start)


def _shard_file_name(prefix: str, number: int) -> str:
    return f"{prefix}-{number:06d}-{TaskContext.get().taskAttemptId()}.bin"
