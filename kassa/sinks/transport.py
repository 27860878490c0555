"""Network transports: publishing messages to Kafka and posting bulk bodies to a search index.

Both take DataFrames built by :mod:`kassa.operators.documents` and write from
the executors, one connection per partition; nothing passes through the
driver. They need a reachable broker or index and the Kafka connector on the
classpath.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from kassa import schema as S


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = S.TOPIC) -> None:
    """Write (key, value) messages to the topic; the broker partitions them by key."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def write_messages(messages: DataFrame, folder: str) -> None:
    """Offline publishing: append messages with their positions as Parquet files that the file stream source reads."""
    messages.select(*S.MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(folder)


def http_bulk(index_url: str, timeout_seconds: float = 30.0) -> Callable[[str], tuple[int, str]]:
    """A function that posts one bulk body to ``<index_url>/_bulk`` and returns the reply's status and text."""
    endpoint = index_url.rstrip("/") + "/_bulk"

    def send(body: str) -> tuple[int, str]:
        request = urllib.request.Request(endpoint, data=body.encode(), method="POST", headers={"Content-Type": "application/x-ndjson"})
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as reply:
                return reply.status, reply.read().decode()
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal.read().decode(errors="replace")
        except OSError as failure:
            return 503, str(failure)

    return send


def request_lines(request) -> list[str]:
    """The lines of one request in a bulk body: the action, and the document unless it is to be deleted."""
    action = json.dumps({request["operation"]: {"_index": S.INDEX_NAME, "_id": request["id"]}})
    return [action] if request["operation"] == "delete" else [action, request["source"]]


def send_requests(requests: DataFrame, send: Callable[[str], tuple[int, str]], per_body: int = 1000, retries: int = 5, pause_seconds: float = 1.0) -> DataFrame:
    """Send index and delete requests (``id``, ``operation``, ``source``) and return those refused: ``id``, ``status``, ``reason``.

    Each partition sends bodies of ``per_body`` requests. What the index is too busy for
    (status 429 or 5xx) is sent again after a pause that doubles each time; other
    refusals are final. Deleting a document that is gone is no refusal. The requests are
    sent when the result is first used, and again should a task be repeated, which is harmless.
    """
    def outcome(waiting: list, status: int, reply: str) -> list[tuple[int, str]]:
        """Status and reason of each request of one body."""
        if status >= 300:
            return [(status, reply)] * len(waiting)
        items = [next(iter(item.values())) for item in json.loads(reply)["items"]]
        return [(item["status"], json.dumps(item.get("error"))) for item in items]

    def deliver(waiting: list) -> Iterator[tuple[str, int, str]]:
        for attempt in range(retries + 1):
            results = outcome(waiting, *send("".join(f"{line}\n" for r in waiting for line in request_lines(r))))
            again = []
            for request, (status, reason) in zip(waiting, results):
                if (status == 429 or status >= 500) and attempt < retries:
                    again.append(request)
                elif status >= 300 and not (status == 404 and request["operation"] == "delete"):
                    yield request["id"], status, reason
            if not again:
                return
            waiting = again
            time.sleep(pause_seconds * 2 ** attempt)

    def partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.to_dict("records")
            for start in range(0, len(rows), per_body):
                yield pd.DataFrame(deliver(rows[start:start + per_body]), columns=["id", "status", "reason"])

    return requests.select("id", "operation", "source").mapInPandas(partition, "id string, status int, reason string")
