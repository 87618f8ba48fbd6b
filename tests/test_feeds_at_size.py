"""Memory and state that must not grow with a table."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidemark.plans.behavior import hot_items_from


@pytest.mark.parametrize("chunk", ["20000", "3600000"])
def test_hot_items_across_stretches_of_time(spark, chunk):
    rnd = random.Random(8)
    rows = [(i % 3, i, rnd.choice([1, 1, 2, 3, None]), rnd.choice([None, *[rnd.randrange(-4_000_000, 8_000_000) for _ in range(9)]])) for i in range(900)]
    rows += [(0, 900 + i, 1, t) for i, t in enumerate((3_600_000, 3_599_999, 3_870_000, 3_869_999, 0, -1))]  # where stretches meet
    table = spark.createDataFrame(rows + rows[::7], "src_partition int, src_offset long, item_id long, ts_ms long")  # some come twice
    spark.conf.set("tidemark.sequence.chunkMs", chunk)
    got = hot_items_from(table).select(F.unix_millis("window_start"), F.unix_millis("window_end"), "item_id", "pv").collect()
    spark.conf.unset("tidemark.sequence.chunkMs")
    want = Counter((start, start + 300_000, item) for _, _, item, t in rows if item and t is not None
                   for start in range(t // 30_000 * 30_000 - 270_000, t + 1, 30_000))
    assert sorted(map(tuple, got)) == sorted((*k, n) for k, n in want.items())
