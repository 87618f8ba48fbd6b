"""Keys that fit a task are handled whole, and only the busy ones in chunks."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.joins import asof_scan_join
from tidemark.operators.lookup import lookup_with_reload
from tidemark.operators.sequence import busy_keys, time_chunk, with_busy_apart, with_running
from tidemark.plans.weblogs import request_ttl_counter
from tidemark.sources.feeds import behavior_once
from tidemark.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def messages(spark):
    """Messages of a busy item, of many others and of none; every tenth comes twice."""
    rnd = random.Random(4)
    rows = [(i % 3, i, rnd.choice([1, 1, *range(2, 40), None]), rnd.randrange(0, 2_000_000)) for i in range(3000)]
    return spark.createDataFrame(rows + rows[::10], "src_partition int, src_offset long, item_id long, ts_ms long")


@pytest.fixture(scope="module")
def versions(spark):
    rows = [(k % 45, k, 1000 * 40_000 * (k // 10), f"v{k}", k % 7 == 0) for k in range(400)]
    return spark.createDataFrame(rows, "item_id long, s long, at long, title string, deleted boolean")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_busy_keys(spark, messages):
    assert busy_keys(messages, "item_id", tasks=30) == [1]
    assert busy_keys(messages, "item_id", tasks=1) == busy_keys(messages.limit(0), "item_id", tasks=30) == []


@pytest.mark.parametrize("tasks", [1, 30])
def test_every_key_is_handled_once(messages, tasks):
    def count(rows, whole):
        return with_running(rows, ["item_id"], ["ts_ms", "src_offset"], [("n", "count", None)],
                            chunk=None if whole else time_chunk("ts_ms", 50_000))
    once = messages.dropDuplicates(["src_offset"])
    assert _rows(with_busy_apart(count, "item_id", once, tasks=tasks)) == _rows(count(once, True))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_versions_of_whole_keys(messages, versions, how):
    left = messages.dropDuplicates(["src_offset"]).withColumn("us", F.when(F.col("src_offset") % 50 > 0, F.col("ts_ms") * 1000))
    whole, chunked = (asof_scan_join(left, versions, ["item_id"], ["item_id"], "us", "at", ["s"], ["title", "s"], how=how, chunk=c, prefix="p_")
                      for c in (None, 300_000_000))
    assert whole.columns == chunked.columns
    assert _rows(whole) == _rows(chunked)


def test_lookup_moves_messages_once(messages, versions):
    def serve(rows, states, whole):
        once = behavior_once(rows, *["item_id"] * whole, tasks=4)
        return lookup_with_reload(once, states.repartition(4, "item_id"), "item_id", "ts_ms", ["src_partition", "src_offset"], "at", "s",
                                  ["title"], 300_000, whole)
    known = messages.where("item_id IS NOT NULL")
    whole = serve(known, versions, True)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # messages and versions
    want = _rows(serve(known, versions, False))
    assert len(want) == known.dropDuplicates(["src_offset"]).count()
    assert _rows(whole) == want == _rows(with_busy_apart(serve, "item_id", known, versions, tasks=30))


@pytest.mark.parametrize("busy", [0, 700])
def test_requests_counted_by_address(spark, tmp_path, busy):
    """Invented log lines: some twice, some without a dotted address, and ``busy`` ones of one address in several hours."""
    rnd = random.Random(6)
    lines = [(rnd.choice([*[f"10.0.0.{k}" for k in range(60)], " 10.0.0.1 ", "-", "", "a.b", None]), rnd.randrange(0, 60_000)) for _ in range(900)]
    lines += [("10.9.9.9", rnd.choice([3_590_000, 7_190_000]) + rnd.randrange(0, 20_000)) for _ in range(busy)]
    lines += lines[::9]
    (spark.createDataFrame(lines, "ip string, event_time long")
     .selectExpr("ip", "1L user_id", "event_time", "'GET' method", "'/' url", "1L ip_num").to(SCHEMAS["web_logs"]).write.parquet(f"{tmp_path}/web_logs.parquet"))
    got = request_ttl_counter(spark, str(tmp_path))
    if not busy:
        assert got._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    want, last = [], {}
    for ip, t in sorted((ip.strip(), t) for ip, t in lines if ip and ip.strip().startswith("10.")):
        before, n = last.get(ip, (None, 0))
        last[ip] = t, n + 1 if before is not None and t - before < 1000 else 1
        want.append((ip, t, last[ip][1]))
    assert _rows(got) == sorted(want, key=str)
