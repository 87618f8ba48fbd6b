"""Resources opened once per task, batched fetches, overlaps in blocks, running values of equal times, and feeds of different pace."""

import os
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.resources import fetch_many, map_with_resource
from tidemark.operators.sequence import time_chunk, with_running
from tidemark.operators.serving import bitmap_overlap, block_overlaps
from tidemark.streaming.activity import hourly_activity


class Noted:
    """Writes a file for every opening, call and closing."""

    def __init__(self, folder):
        self.folder, self.calls = folder, 0
        self.note("open")

    def note(self, what):
        open(os.path.join(self.folder, f"{what}-{os.getpid()}-{random.random()}"), "w").close()

    def get_many(self, keys):
        self.note(f"call-{len(keys)}")
        return {k: {"half": k // 2} for k in keys if k % 3}

    def close(self):
        self.note("close")


def _notes(folder):
    return Counter(f.split("-")[0] for f in os.listdir(folder))


def test_a_resource_is_opened_and_closed_once_per_task(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 3).union(spark.range(0))  # the last partitions are empty

    def add(resource, batches, folder, bad):
        for b in batches:
            if (b["id"] == bad).any():
                raise ValueError("made to fail")
            yield b + 1

    for bad, name in ((-1, "good"), (10, "failed")):
        folder = tmp_path / name
        folder.mkdir()
        out = map_with_resource(rows, lambda folder, bad: Noted(folder), add, "id long", folder=str(folder), bad=bad)
        if bad < 0:
            assert out.agg(F.sum("id")).first()[0] == sum(range(1, 5001)) and _notes(folder) == {"open": 3, "close": 3}
        else:
            with pytest.raises(PythonException):
                out.coalesce(1).collect()
            notes = _notes(folder)
            assert notes["open"] == notes["close"] >= 1


def test_many_keys_take_few_calls(spark, tmp_path):
    folder = str(tmp_path)
    got = fetch_many(spark.range(0, 2000, 1, 4), "id", lambda: Noted(folder), T.StructType([T.StructField("half", T.LongType())]), 150,
                     store_partition=F.pmod("id", F.lit(5)))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [(i, i % 3 > 0, i // 2 if i % 3 else None) for i in range(2000)]
    notes = _notes(folder)
    assert notes["call"] <= 2000 // 150 + notes["open"] and notes["open"] == notes["close"] <= 5


def test_overlaps_in_blocks_of_groups(spark):
    rng = random.Random(2)
    rows = {(rng.randrange(40), rng.choice([rng.randrange(60), 40_000 + rng.randrange(30)])) for _ in range(900)}
    df = spark.createDataFrame(sorted(rows), "g int, m long")
    sets = {g: {m for x, m in rows if x == g} for g in range(40)}
    want = sorted((a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), len(sets[a] | sets[b]))
                  for a in range(40) for b in range(a + 1, 40) if sets[a] & sets[b])
    for block in (64, 8, 1):
        assert sorted(map(tuple, bitmap_overlap(df, "g", "m", block).collect())) == want
    # No task emits more than the pairs between its two blocks, in either of the two buckets of members.
    of = lambda c: F.pmod(F.xxhash64(c), F.lit(5))
    most = df.select("g").distinct().groupBy(of("g")).count().agg(F.max("count")).first()[0]
    emitted = block_overlaps(df, "g", "m", 8)[1]
    per_task = emitted.groupBy(F.least(of("group_a"), of("group_b")), F.greatest(of("group_a"), of("group_b"))).count().collect()
    assert len(per_task) > 10 and max(r["count"] for r in per_task) <= 2 * most ** 2


@pytest.mark.parametrize("exclusive", [False, True])
def test_rows_of_equal_time_share_running_values(spark, exclusive):
    rng = random.Random(5)
    rows = [(0 if rng.random() < 0.8 else 1, rng.randrange(0, 500, 20), rng.choice([None, 1, 5]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, ms long, v int, i int")
    aggs = [("n", "count", None), ("total", "sum", "v"), ("top", "max", "v")]
    got = with_running(df, ["k"], ["ms"], aggs, chunk=time_chunk("ms", 100), exclusive=exclusive, ties=True)
    for r in got.collect():
        seen = [v for k, ms, v, _ in rows if k == r.k and (ms < r.ms or ms == r.ms and not exclusive)]
        some = [v for v in seen if v is not None]
        assert (r.n, r.total, r.top) == (len(seen), sum(some) if some else None, max(some, default=None))


def test_a_slow_feed_holds_the_hours_open(spark, tmp_path):
    hour, start = 3_600_000, 1_717_372_800_000
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for name, per_turn in (("fast", 6), ("slow", 1)):  # the fast feed is hours ahead after every turn
        for turn in range(4):
            folder = str(tmp_path / name)
            before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
            rows = [(start + (turn * per_turn + i) * hour + m * 60_000,) for i in range(per_turn) for m in range(0, 60, 20)]
            spark.createDataFrame(rows, "ms long").coalesce(1).write.mode("append").parquet(folder)
            for f in set(os.listdir(folder)) - before:
                os.utime(os.path.join(folder, f), (1_700_000_000 + 10 * turn,) * 2)
    feed = lambda n: (spark.readStream.schema("ms long").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / n)), "ms")
    (hourly_activity({n: feed(n) for n in ("fast", "slow")}).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", ck).trigger(availableNow=True).start().awaitTermination())
    got = {(r.feed, (int(r.hour.timestamp()) * 1000 - start) // hour): r.rows for r in spark.read.parquet(out).collect()}
    assert got == {(f, h): 3 for f in ("fast", "slow") for h in range(3)}  # hour 3 isn't over in the slow feed
