"""Input table definitions and their batch and streaming Parquet readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyweir.filesystem import FileSystem

# Progress is checkpointed after each micro-batch, so this limits reprocessing after a failure.
FILES_PER_BATCH = 256


@dataclass(frozen=True)
class InputTable:
    """A table with an explicit schema, stored as a single Parquet file or a directory of them."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def read_stream(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int = FILES_PER_BATCH,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the files as a stream, oldest first.

        ``bytes_per_batch`` overrides ``files_per_batch``. Files are never split across
        micro-batches, and each micro-batch contains at least one file.
        """
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
        if bytes_per_batch:
            rate_limit = {"maxBytesPerTrigger": bytes_per_batch}
        reader = spark.readStream.schema(self.schema).options(**rate_limit)
        if FileSystem(spark, path).is_file(path):
            # The file source requires a directory or a glob, so match the single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``, the directory containing all input tables."""
        return self.read(spark, self.path_in(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the table from ``data_dir``, the directory containing all input tables."""
        return self.read_stream(spark, self.path_in(data_dir), files_per_batch)


# One row per Kafka message, keyed by partition and offset.
TOPIC_MESSAGES = InputTable(
    "topic_messages",
    "offset_no bigint, partition_no bigint, arrived_ts timestamp, sent_ts timestamp, "
    "msg_key string, payload binary",
)

# POST requests to the topic's HTTP bridge. A request may be delivered more than once.
BRIDGE_REQUESTS = InputTable(
    "bridge_requests",
    "request_id bigint, received_ts timestamp, topic string, body string",
)

# Offsets committed by consumer groups; next_offset is null once a commit has expired.
CONSUMER_COMMITS = InputTable(
    "consumer_commits",
    "partition_no bigint, group_name string, committed_ts timestamp, next_offset bigint",
)

# Input text records for each run of the routing job.
INPUT_RECORDS = InputTable(
    "input_records",
    "record_id bigint, job_id string, task_id bigint, read_ts timestamp, record_text string",
)

# One row per submitted run of the routing job.
RUN_SUBMISSIONS = InputTable(
    "run_submissions",
    "job_id string, resource_name string, deployment string, created_ts timestamp, "
    "submitted_by string, parallelism int, jar_version string, rerun_of string",
)

# Changelog of run status documents. May contain duplicate and out-of-order rows.
RUN_STATUSES = InputTable(
    "run_statuses",
    "resource_version bigint, job_id string, changed_ts timestamp, "
    "job_status struct<job_name: string, state: string, start_time: string, "
    "update_time: string, checkpoint_path: string, savepoint_history: array<string>>, "
    "error_text string",
)

# Scraped counters and gauges. A null value marks the end of a series. May contain duplicates.
METRIC_SAMPLES = InputTable(
    "metric_samples",
    "metric string, deployment string, job_id string, task_id bigint, sample_ts timestamp, "
    "sample_value bigint",
)

# Keys and contents of the objects in the routing job's output store.
SINK_OBJECTS = InputTable(
    "sink_objects", "object_key string, modified_ts timestamp, object_text string"
)

# Worker console logs, one row per line. May contain duplicates.
TASK_LOGS = InputTable("task_logs", "pod string, line_no bigint, log_line string")
