"""Copy removal on streams and delivery to a collector that may fail or be stopped."""

import json
import os

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tidemark.sinks.batched import FolderCollector, deliver_stream
from tidemark.sources.topic import Topic


def _land(spark, folder, rows, schema, turn):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if os.path.getmtime(path) > 1_800_000_000 or turn == 0:
            os.utime(path, (1_700_000_000 + 10 * turn,) * 2)


def _run(stream, out, checkpoint):
    (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


class _Dying(FolderCollector):
    """Refuses every batch after the first two of a connection."""

    sent = 0

    def send(self, batch):
        self.sent += 1
        if self.sent > 2:
            raise ConnectionError
        super().send(batch)


def test_stopped_delivery_loses_nothing_and_repeats_one_micro_batch(spark, tmp_path):
    land, held, ck = (str(tmp_path / x) for x in ("land", "held", "ck"))
    for turn in range(3):
        _land(spark, land, [(i,) for i in range(100 * turn, 100 * turn + (25 if turn == 0 else 95))], "i long", turn)
    stream = lambda: spark.readStream.schema("i long").option("maxFilesPerTrigger", 1).parquet(land)
    start = lambda client, **more: deliver_stream(stream(), lambda: client(held), lambda r: {"i": r.i}, ck, batch_size=20, wait_s=0.01,
                                                  trigger={"availableNow": True}, **more)
    with pytest.raises(StreamingQueryException):
        start(_Dying, retries=0).awaitTermination()
    before = [json.loads(x)["i"] for f in os.listdir(held) for x in open(os.path.join(held, f))]
    assert sorted(before) == [*range(25), *range(100, 140)]  # the second micro-batch got stuck half-way
    start(FolderCollector).awaitTermination()
    after = [json.loads(x)["i"] for f in os.listdir(held) for x in open(os.path.join(held, f))]
    assert set(after) == {*range(25), *range(100, 195), *range(200, 295)}
    assert sorted(x for x in set(after) if after.count(x) > 1) == list(range(100, 140))


def test_a_run_overrides_the_topics_options():
    topic = Topic("/t", None, "p", "o", "at", options={"maxFilesPerTrigger": 1, "mergeSchema": "true"})
    assert topic.options_of({}) == {"maxfilespertrigger": 1, "mergeschema": "true"}
    assert topic.options_of({"MAXFILESPERTRIGGER": 5, "mergeschema": None}) == {"maxfilespertrigger": 5}
