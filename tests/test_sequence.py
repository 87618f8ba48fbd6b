"""Chunked per-key scans agree with plain windows, including a hot key spread
over many chunks, equal times, null keys and keys with a single row."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.joins import asof_join, interval_join
from tidemark.operators.sequence import positions, time_chunk, with_lags, with_running


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(7)
    rows = []
    seq = 0
    for _ in range(3000):  # one hot key holding most rows, spread over many chunks
        seq += 1
        rows.append(("hot", rnd.randrange(0, 50_000), rnd.randrange(-50, 50), seq))
    for k in range(40):
        for _ in range(rnd.randrange(1, 6)):
            seq += 1
            rows.append((f"k{k}", rnd.randrange(0, 50_000), rnd.randrange(-50, 50), seq))
    for _ in range(5):
        seq += 1
        rows.append((None, rnd.randrange(0, 50_000), rnd.randrange(-50, 50), seq))
    rows.append(("late", None, 1, seq + 1))
    rows.append(("late", 5, None, seq + 2))
    return spark.createDataFrame(rows, "k string, t long, v int, seq long")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("lead", [False, True])
def test_lags_match_window(events, lead):
    got = with_lags(events, ["k"], ["t", "seq"], ["v", "seq"], n=3, chunk=time_chunk("t", 1000), lead=lead)
    sfx = "_next" if lead else "_prev"
    w = Window.partitionBy("k").orderBy(*(
        [F.col("t").desc_nulls_last(), F.col("seq").desc_nulls_last()] if lead else
        [F.col("t").asc_nulls_first(), F.col("seq").asc_nulls_first()]))
    want = events.select("*", *[F.lag(c, i).over(w).alias(f"{c}{sfx}{i}") for i in (1, 2, 3) for c in ("v", "seq")])
    cols = ["seq"] + [f"{c}{sfx}{i}" for i in (1, 2, 3) for c in ("v", "seq")]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("exclusive", [False, True])
def test_running_match_window(events, exclusive):
    aggs = [("s", "sum", "v"), ("n", "count", None), ("mx", "max", "v"), ("mn", "min", "v")]
    got = with_running(events, ["k"], ["t", "seq"], aggs, chunk=time_chunk("t", 700), exclusive=exclusive)
    want = with_running(events, ["k"], ["t", "seq"], aggs, chunk=None, exclusive=exclusive)
    cols = ["seq", "s", "n", "mx", "mn"]
    assert _rows(got, cols) == _rows(want, cols)


def test_positions_are_consecutive(events):
    p = positions(events, ["k"], ["t", "seq"], num_partitions=7)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "seq")
    want = events.select("seq", F.row_number().over(w).alias("position"))
    assert _rows(p, ["seq", "position"]) == _rows(want, ["seq", "position"])


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_of_many_rows_with_other_columns(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    rows = spark.range(2_000_000).select((F.col("id") % 3).alias("k"), F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("t"),
                                         F.col("id").alias("seq"), F.sha1(F.col("id").cast("string")).alias("other"))
    groups = positions(rows, ["k"], ["t", "seq"], num_partitions=24).groupBy("k").agg(
        F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.min("position").alias("a"), F.max("position").alias("b")).collect()
    spark.conf.set("spark.sql.exchange.reuse", "true")
    assert sum(g.n for g in groups) == 2_000_000 and all((g.d, g.a, g.b) == (g.n, 1, g.n) for g in groups)


def test_asof_join_with_a_left_row_far_in_the_future(spark):
    left = spark.createDataFrame([(1, "k7", 253_402_300_799_000_000), (2, "k7", 5)], "id long, k string, t long")
    versions = spark.range(2000).select(F.concat(F.lit("k"), F.col("id")).alias("k"), F.lit(1).alias("t"), F.col("id").alias("s"))
    for limit in (0, 10_000):
        got = asof_join(left, versions, ["k"], ["k"], "t", "t", ["s"], ["s"], chunk=3_600_000_000, broadcast_limit=limit)
        assert sorted((r.id, r.s) for r in got.collect()) == [(1, 7), (2, 7)]


@pytest.mark.parametrize("limit", [0, 10_000])
def test_asof_join_matches_brute_force(spark, limit):
    rnd = random.Random(3)
    left = spark.createDataFrame([(i, rnd.choice(["a", "b", "hot", None]), rnd.randrange(0, 20_000)) for i in range(800)]
                                 + [(9999, "a", None)], "id long, k string, t long")
    versions = [(rnd.choice(["a", "hot", "c"]), rnd.randrange(0, 20_000), i, rnd.randrange(100)) for i in range(120)]
    versions += [("hot", 5000, 1000, 1), ("hot", 5000, 1001, 2)]  # equal times: the larger seq wins
    right = spark.createDataFrame(versions, "k string, t long, s long, val int")
    got = asof_join(left, right, ["k"], ["k"], "t", "t", ["s"], ["val", "s"], chunk=1000, broadcast_limit=limit)
    want = []
    for i, k, t in left.collect():
        cands = [v for v in versions if k is not None and t is not None and v[0] == k and v[1] <= t]
        best = max(cands, key=lambda v: (v[1], v[2])) if cands else None
        want.append((i, best[3] if best else None, best[2] if best else None))
    assert sorted((tuple(r) for r in got.select("id", "val", "s").collect()), key=str) == sorted(want, key=str)


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(5)
    left = [(i, rnd.choice([1, 2, 3]), rnd.randrange(0, 100_000)) for i in range(300)]
    right = [(j, rnd.choice([1, 2, 3, None]), rnd.randrange(0, 100_000)) for j in range(300)]
    l = spark.createDataFrame(left, "a long, u long, lt long")
    r = spark.createDataFrame(right, "b long, u long, rt long")
    got = interval_join(l, r, ["u"], "lt", "rt", -3000, 6000)
    want = sorted((a, b) for a, u, lt in left for b, u2, rt in right if u == u2 and lt - 3000 <= rt < lt + 6000)
    assert sorted(tuple(x) for x in got.select("a", "b").collect()) == want


@pytest.mark.parametrize("width", [700, 5000])
def test_segments_match_window(events, width):
    from tidemark.operators.sequence import with_segments

    def gap(p, c):
        return c["t"] - p["t"] > 40

    got = with_segments(events, ["k"], ["t", "seq"], ["t", "v"], gap, chunk=time_chunk("t", width), name="seg")
    want = with_segments(events, ["k"], ["t", "seq"], ["t", "v"], gap, chunk=None, name="seg")
    cols = ["seq", "seg", "_start", "t_prev1", "v_prev1"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("chunk", ["500", "3600000", "whole keys"])
def test_lookup_reloads_as_a_cache_does(spark, chunk):
    from tidemark.operators.lookup import lookup_with_reload
    rnd = random.Random(9)
    rows = [(i, rnd.choice("abc"), rnd.randrange(0, 4000) + 9000 * rnd.randrange(2)) for i in range(600)]
    versions = [(k, -1, -(1 << 62), f"{k}0", False) for k in "ab"]
    versions += [(rnd.choice("abc"), s, 1000 * rnd.randrange(0, 14000), f"v{s}", rnd.random() < 0.3) for s in range(40)]
    whole = chunk == "whole keys"
    spark.conf.set("tidemark.sequence.chunkMs", "500" if whole else chunk)
    got = lookup_with_reload(spark.createDataFrame(rows, "id long, k string, t long"),
                             spark.createDataFrame(versions, "k string, s long, at long, title string, deleted boolean"),
                             "k", "t", ["id"], "at", "s", ["title"], 300, whole).collect()
    spark.conf.unset("tidemark.sequence.chunkMs")
    want, held = {}, {}
    for i, k, t in sorted(rows, key=lambda r: (r[2], r[0])):
        if k not in held or t >= held[k][0] + 300:
            known = [v for v in versions if v[0] == k and v[2] <= t * 1000]
            state = max(known, key=lambda v: v[1], default=None)
            held.pop(k, None)
            if state and not state[4]:
                held[k] = (t, state[3])
        want[i] = held.get(k, (None, None))
    assert {r.id: (r.loaded_ms, r.title) for r in got} == want
