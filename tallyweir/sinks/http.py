"""HTTP sink that posts window totals to an endpoint from the executors."""

import http.client
import sys
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERED = "delivered"
REFUSED = "refused"
NOT_SENT = "not_sent"

RECEIPT_SCHEMA = (
    "window_start timestamp, user_name string, json_line string, idempotency_key string, "
    "outcome string, http_status int"
)

_RETRYABLE_STATUSES = frozenset({408, 429, *range(500, 600)})

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_connection(url: str, timeout: float) -> http.client.HTTPConnection:
    parsed_url = urlsplit(url)
    connection_cls = (
        http.client.HTTPSConnection
        if parsed_url.scheme == "https"
        else http.client.HTTPConnection
    )
    return connection_cls(parsed_url.netloc, timeout=timeout)


@dataclass(frozen=True)
class Endpoint:
    """HTTP destination for totals. ``connections`` is the number of tasks that post concurrently."""

    url: str
    connections: int = 8
    attempts: int = 5
    first_pause_s: float = 0.5
    timeout_s: float = 10.0
    connect: Callable[[str, float], http.client.HTTPConnection] = open_connection

    def __post_init__(self):
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError("The endpoint must be an http or https URL")

    def post(
        self, connection: http.client.HTTPConnection, body: str, idempotency_key: str
    ) -> int:
        """POST one total and return the status, retrying transient errors with exponential backoff."""
        parsed_url = urlsplit(self.url)
        target = (parsed_url.path or "/") + (
            f"?{parsed_url.query}" if parsed_url.query else ""
        )
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": idempotency_key,
        }
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_s * 2 ** (attempt - 1))
            try:
                connection.request("POST", target, body.encode(), headers)
                response = connection.getresponse()
                response.read()
            except (OSError, http.client.HTTPException) as error:
                last_error = repr(error)
                connection.close()
            else:
                if response.status not in _RETRYABLE_STATUSES:
                    return response.status
                last_error = f"status {response.status}"
        raise ConnectionError(
            f"{parsed_url.hostname} failed {self.attempts} times: {last_error}"
        )


def deliver_totals(totals: DataFrame, endpoint: Endpoint | None) -> DataFrame:
    """POST each published ``json_line`` and return one receipt per row. Also supports streams.

    Requests are sent when the result is evaluated, so write it out exactly once. A total that the
    endpoint rejects is marked as refused and does not block the others. An outage fails the task,
    and Spark's task retry resends its totals. The receiver can deduplicate on ``Idempotency-Key``,
    which is derived only from the window and user, plus the revision for corrections. If
    ``endpoint`` is None, nothing is sent.
    """
    revision = F.when(F.col("is_correction"), F.concat(F.lit("r"), "revision"))
    natural_key = F.concat_ws(
        "/", revision, F.unix_micros("window_start").cast("string"), "user_name"
    )
    requests = totals.select(
        "window_start",
        "user_name",
        "json_line",
        F.sha2(natural_key, 256).alias("idempotency_key"),
    )
    if endpoint is None:
        return requests.selectExpr(
            "*", f"'{NOT_SENT}' AS outcome", "int(NULL) AS http_status"
        )

    @F.pandas_udf("int")
    def post_batches(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        with closing(endpoint.connect(endpoint.url, endpoint.timeout_s)) as connection:
            for bodies, keys in batches:
                statuses = [
                    endpoint.post(connection, *request) for request in zip(bodies, keys)
                ]
                yield pd.Series(statuses, dtype="int32")

    return (
        requests.repartition(endpoint.connections, "idempotency_key")
        .withColumn(
            "http_status",
            post_batches.asNondeterministic()("json_line", "idempotency_key"),
        )
        .selectExpr(
            *requests.columns,
            f"if(http_status BETWEEN 200 AND 299, '{DELIVERED}', '{REFUSED}') AS outcome",
            "http_status",
        )
    )
