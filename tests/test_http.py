"""Tests for the HTTP sink, using a fake connection that opens no sockets."""

import json
import sys
import uuid
from dataclasses import dataclass, field
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tallyweir.sinks.http import Endpoint, deliver_totals
from tallyweir.sources.tables import TOPIC_MESSAGES
from tallyweir.streaming.runner import RunMode, StreamSettings
from tallyweir.streaming.totals import TotalsJob
from tests.support import make_payload, make_messages, collect_sorted

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://totals.invalid/v1/totals?source=test"


@dataclass
class FakeReceiver:
    """Fake HTTP connection that records accepted requests on disk.

    Replays the status codes and exceptions in ``script`` first, then responds with 422 to
    negative totals and 204 to everything else.
    """

    folder: Path
    script: list = field(default_factory=list)

    def request(self, method, target, body, headers):
        self.status = (
            self.script.pop(0) if self.script else 422 if b":-" in body else 204
        )
        if isinstance(self.status, Exception):
            raise self.status
        if self.status == 204:
            post = [method, target, body.decode(), headers["Idempotency-Key"]]
            (self.folder / uuid.uuid4().hex).write_text(json.dumps(post))

    def getresponse(self):
        return SimpleNamespace(status=self.status, read=bytes)

    def close(self):
        pass

    def posts(self) -> list[list[str]]:
        return sorted(json.loads(path.read_text()) for path in self.folder.iterdir())


@pytest.fixture
def receiver(tmp_path_factory):
    return FakeReceiver(tmp_path_factory.mktemp("received"))


def test_each_total_is_posted_once_across_restarts(spark, inbox, receiver, tmp_path):
    topic = inbox(TOPIC_MESSAGES)
    job = TotalsJob(spark, str(tmp_path / "output"))
    topic.deliver(
        make_messages(
            (0, make_payload("é", 3)),
            (1, make_payload("é", 5)),
            (5, make_payload("b", -1)),
        )
    )
    settings = StreamSettings(str(tmp_path / "checkpoint"), RunMode.DRAIN)
    job.run(topic.stream(), settings)
    for _ in range(2):
        job.deliver(Endpoint(URL, connect=lambda url, timeout: receiver), settings)

    assert [post[:3] for post in receiver.posts()] == [
        ["POST", "/v1/totals?source=test", '{"user":"é","total":8}']
    ]
    assert collect_sorted(job.receipts(), "user_name", "outcome", "http_status") == [
        ("b", "refused", 422),
        ("é", "delivered", 204),
    ]


def test_idempotency_key_is_unique_per_window_user_and_correction(table):
    totals = [
        (0, "a", 1, False),
        (0, "a", 2, False),
        (5, "a", 1, False),
        (0, "b", 1, False),
    ]
    corrections = [(0, "a", 3, True), (0, "a", 4, True)]
    schema = "window_start timestamp, user_name string, revision bigint, is_correction boolean"
    published_df = table(schema, totals + corrections).selectExpr(
        "*", "'{}' AS json_line"
    )
    receipts_df = deliver_totals(published_df, endpoint=None)
    assert receipts_df.select("idempotency_key").distinct().count() == 3 + len(
        corrections
    )
    assert set(collect_sorted(receipts_df, "outcome", "http_status")) == {
        ("not_sent", None)
    }


def test_post_retries_on_transient_errors(receiver):
    receiver.script = [503, ConnectionResetError(), 429]
    assert Endpoint(URL, first_pause_s=0).post(receiver, "{}", "key") == 204
    assert len(receiver.posts()) == 1


def test_post_raises_when_retries_are_exhausted(receiver):
    receiver.script = [503] * 3
    with pytest.raises(ConnectionError, match="503"):
        Endpoint(URL, attempts=3, first_pause_s=0).post(receiver, "{}", "key")


def test_rejects_unsupported_url_scheme():
    with pytest.raises(ValueError):
        Endpoint("file:///etc/hosts")
