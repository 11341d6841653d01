"""Kafka streaming source. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class KeyStore:
    location: str
    password: str | None = field(default=None, repr=False)


@dataclass(frozen=True)
class TopicSettings:
    """Kafka source settings: topic, consumer group, and truststore and keystore for mutual TLS."""

    bootstrap_servers: str
    topic: str
    group_id: str | None = None
    security_protocol: str | None = None
    store_type: str | None = None
    trust_store: KeyStore | None = None
    key_store: KeyStore | None = None
    messages_per_batch: int = 100_000_000

    @classmethod
    def from_environment(cls, env: Mapping[str, str]) -> "TopicSettings":
        missing = [name for name in ("KAFKA_BOOTSTRAP", "TOPIC") if not env.get(name)]
        if missing:
            raise ValueError(f"Missing environment variables: {', '.join(missing)}")

        def get_store(location_var: str, *password_vars: str) -> KeyStore | None:
            password = next((env[name] for name in password_vars if name in env), None)
            return (
                KeyStore(env[location_var], password) if env.get(location_var) else None
            )

        return cls(
            bootstrap_servers=env["KAFKA_BOOTSTRAP"],
            topic=env["TOPIC"],
            group_id=env.get("GROUP_ID"),
            security_protocol=env.get("SECURITY_PROTOCOL"),
            store_type=env.get("STORE_TYPE"),
            # Also accept the misspelled password variable, which existing deployments use.
            trust_store=get_store(
                "TRUST_STORE_LOCATION", "TRUST_STORE_PASSWORD", "TRUST_STRORE_PASSWORD"
            ),
            key_store=get_store("KEY_STORE_LOCATION", "KEY_STORE_PASSWORD"),
            messages_per_batch=int(
                env.get("MESSAGES_PER_BATCH", cls.messages_per_batch)
            ),
        )

    def options(self) -> dict[str, str]:
        """Return Spark's Kafka source options. A query without a checkpoint skips the backlog."""
        options = {
            "subscribe": self.topic,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.group.id": self.group_id,
            "kafka.security.protocol": self.security_protocol,
        }
        for kind, store in (
            ("truststore", self.trust_store),
            ("keystore", self.key_store),
        ):
            if store:
                options[f"kafka.ssl.{kind}.type"] = self.store_type
                options[f"kafka.ssl.{kind}.location"] = store.location
                options[f"kafka.ssl.{kind}.password"] = store.password
        return {name: value for name, value in options.items() if value}


def read_topic(spark: SparkSession, settings: TopicSettings) -> DataFrame:
    """Read the Kafka topic as a stream with the ``topic_messages`` schema."""
    return as_topic_messages(
        spark.readStream.format("kafka").options(**settings.options()).load()
    )


def as_topic_messages(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the ``topic_messages`` schema.

    A Kafka record has a single timestamp. With ``LogAppendTime`` it is the arrival time. With
    ``CreateTime`` it is the producer's send time, and processing time is used as the arrival time.
    """
    is_log_append_time = "timestampType = 1"
    return kafka_df.selectExpr(
        "offset AS offset_no",
        "bigint(partition) AS partition_no",
        f"if({is_log_append_time}, timestamp, current_timestamp()) AS arrived_ts",
        "if(timestampType = 0, timestamp, NULL) AS sent_ts",
        "make_valid_utf8(string(key)) AS msg_key",
        "value AS payload",
    )
