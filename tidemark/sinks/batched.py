"""At-least-once delivery of rows to an outside collector in batches.

The caller supplies ``connect``: a function returning a client with
``send(list_of_events)`` and ``close()``.  Each task opens its own client,
sends full batches as they fill, reconnects and retries a failed batch, flushes
the last partial batch, and raises when retries run out.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tidemark.session import send_by_value, ship_package


def _deliver_partition(rows: Iterable, connect: Callable, to_event: Callable, batch_size: int,
                       retries: int, wait_s: float) -> None:
    client = connect()

    def send(batch):
        nonlocal client
        for attempt in range(retries + 1):
            try:
                client.send(batch)
                return
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(wait_s)
                try:
                    client.close()
                except Exception:
                    pass
                client = connect()

    batch = []
    try:
        for row in rows:
            ev = to_event(row)
            if ev is None:
                continue
            batch.append(ev)
            if len(batch) >= batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)
    finally:
        client.close()


def deliver_in_batches(df: DataFrame, connect: Callable, to_event: Callable, batch_size: int = 100,
                       retries: int = 3, wait_s: float = 1.0) -> None:
    """Send every row of ``df`` (mapped by ``to_event``; None drops a row) in batches."""
    ship_package(df.sparkSession)
    df.foreachPartition(lambda rows: _deliver_partition(rows, connect, to_event, batch_size, retries, wait_s))


def _collector_format(connect: Callable, to_event: Callable, batch_size: int, retries: int, wait_s: float) -> type:
    """A Spark data source whose stream writer delivers to the collector."""
    from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage

    class Writer(DataSourceStreamWriter):
        def write(self, rows):
            _deliver_partition(rows, connect, to_event, batch_size, retries, wait_s)
            return WriterCommitMessage()

        def commit(self, messages, batchId) -> None:
            """All tasks have delivered their last batch; Spark now records the micro-batch in the checkpoint."""

        def abort(self, messages, batchId) -> None:
            """The micro-batch isn't recorded, so the next start sends it again."""

    class Collector(DataSource):
        @classmethod
        def name(cls) -> str:
            return "tidemark_collector"

        def streamWriter(self, schema, overwrite):
            return Writer()

    return Collector


def deliver_stream(stream: DataFrame, connect: Callable, to_event: Callable, checkpoint: str,
                   batch_size: int = 100, retries: int = 3, wait_s: float = 1.0, trigger: dict | None = None):
    """Deliver a stream; returns the StreamingQuery.

    A micro-batch counts as delivered when every task has sent its last,
    possibly unfilled batch.  After a stop or a failure the next start goes on
    with the first micro-batch that isn't: no event is lost, and only events of
    that micro-batch can reach the collector twice.  A batch that stays
    undelivered after its retries fails the query.
    """
    ship_package(stream.sparkSession)
    stream.sparkSession.dataSource.register(_collector_format(connect, to_event, batch_size, retries, wait_s))
    w = stream.writeStream.format("tidemark_collector").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


class FolderCollector:
    """A collector that stores each delivered batch as one JSON-lines file in a folder.

    Stands in for a remote collector where none is reachable; every batch gets
    a unique file, so retries never overwrite delivered data.
    """

    def __init__(self, folder: str):
        self.folder = folder.removeprefix("file://")

    def send(self, batch):
        import json
        import os
        import uuid
        os.makedirs(self.folder, exist_ok=True)
        tmp = os.path.join(self.folder, f".{uuid.uuid4().hex}.tmp")
        with open(tmp, "w") as f:
            for ev in batch:
                f.write(json.dumps(ev) + "\n")
        os.replace(tmp, os.path.join(self.folder, f"batch-{uuid.uuid4().hex}.json"))

    def close(self):
        pass


send_by_value(__name__)
