"""Tests for the Kafka source settings and record schema. All passwords are dummy values."""

import pytest

from tallyweir.sources.kafka import TopicSettings, as_topic_messages
from tallyweir.sources.tables import TOPIC_MESSAGES
from tests.support import collect_sorted

PLAINTEXT_ENV = {"KAFKA_BOOTSTRAP": "broker.invalid:9093", "TOPIC": "counters"}
MUTUAL_TLS_ENV = PLAINTEXT_ENV | {
    "GROUP_ID": "totals",
    "MESSAGES_PER_BATCH": "5000",
    "SECURITY_PROTOCOL": "SSL",
    "STORE_TYPE": "PKCS12",
    "TRUST_STORE_LOCATION": "/certs/ca.p12",
    "TRUST_STRORE_PASSWORD": "made-up-trust",
    "KEY_STORE_LOCATION": "/certs/user.p12",
    "KEY_STORE_PASSWORD": "made-up-key",
}


def test_mutual_tls_is_configured_from_environment():
    assert TopicSettings.from_environment(MUTUAL_TLS_ENV).options() == {
        "subscribe": "counters",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5000",
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.group.id": "totals",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "PKCS12",
        "kafka.ssl.truststore.location": "/certs/ca.p12",
        "kafka.ssl.truststore.password": "made-up-trust",
        "kafka.ssl.keystore.type": "PKCS12",
        "kafka.ssl.keystore.location": "/certs/user.p12",
        "kafka.ssl.keystore.password": "made-up-key",
    }


def test_settings_repr_hides_passwords():
    assert "made-up" not in repr(TopicSettings.from_environment(MUTUAL_TLS_ENV))


def test_only_broker_and_topic_are_required():
    assert len(TopicSettings.from_environment(PLAINTEXT_ENV).options()) == 4
    with pytest.raises(ValueError, match="KAFKA_BOOTSTRAP, TOPIC"):
        TopicSettings.from_environment({"TOPIC": ""})


def test_record_timestamp_is_arrival_time_only_for_log_append_time(table):
    records_df = table(
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
        [
            (b"ada", b"{}", "counters", 3, 10, 5, 1),
            (None, None, "counters", 3, 11, 5, 0),
        ],
    )
    messages_df = as_topic_messages(records_df)
    assert messages_df.dtypes == table(TOPIC_MESSAGES, []).dtypes
    log_append_time_row, create_time_row = collect_sorted(messages_df)
    assert log_append_time_row == (10, 3, 5, None, "ada", b"{}")
    assert create_time_row[2] > 5 and create_time_row[3:] == (5, None, None)
