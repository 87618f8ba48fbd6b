"""Streaming jobs whose keys share state buckets give the rows of plain per-key rules."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from tidemark.sources.tables import SCHEMAS, read_stream
from tidemark.streaming import frames, patterns, sessions

T0 = 1_717_372_800_000
AT = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)


def _stream(spark, table, files):
    """Made-up rows as a stream of one file for each batch."""
    land = os.path.join(tempfile.mkdtemp(prefix="tidemark-buckets-"), "land")
    for i, rows in enumerate(files):
        known = set(os.listdir(land)) if i else set()
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(land)
        for f in set(os.listdir(land)) - known:
            os.utime(os.path.join(land, f), (1_700_000_000 + 10 * i,) * 2)
    return read_stream(spark, land, table, 1), os.path.join(land, "..", "out"), os.path.join(land, "..", "ck")


def _row(table, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[table])


def test_open_orders_share_buckets(spark):
    lines, want = [], {}
    for i in range(600):
        lines.append(_row("order_events", order_id=f"o{i}", status="create", ts_ms=T0 + i, recv_seq=2 * i))
        wait = (10_000, 30_000, None)[i % 3]  # paid in time, too late, never
        if wait:
            lines.append(_row("order_events", order_id=f"o{i}", status=" PAY", tx_id=f"t{i}", ts_ms=T0 + i + wait, recv_seq=2 * i + 1))
        want[f"o{i}"] = ("paid", T0 + i + wait, f"t{i}") if i % 3 == 0 else ("timeout", None, None)
    end = [[_row("order_events", order_id="end", status="create", ts_ms=T0 + k * 7_200_000, recv_seq=5000 + k)] for k in (1, 2)]
    stream, out, ck = _stream(spark, "order_events", [lines[:500], lines[500:]])
    patterns.start_payment_timeouts(stream, out, ck, trigger={"availableNow": True}).awaitTermination()
    assert 0 < spark.read.format("statestore").option("stateVarName", "open").load(ck).count() <= frames.BUCKETS
    stream, out, ck = _stream(spark, "order_events", [lines[:500], lines[500:], *end])
    patterns.start_payment_timeouts(stream, out, ck, trigger={"availableNow": True}).awaitTermination()
    for _ in range(2):  # reading again gives the same columns
        got = patterns.read_outcomes(spark, out)
        assert got.columns == patterns.OUTCOMES.fieldNames() and "batch_id" not in got.columns
    assert {r.order_id: (r.outcome, r.pay_ms, r.tx_id) for r in got.where("order_id <> 'end'").collect()} == want


def test_sessions_of_users_that_share_buckets(spark):
    rng, hits = random.Random(5), []
    for u in range(400):
        hits += [(T0 + rng.randrange(7_200_000), u, f"/p{rng.randrange(3)}") for _ in range(6)]
    want = set()
    for u in range(400):
        mine = sorted(h for h in hits if h[1] == u)
        for i, h in enumerate(mine):
            if i == 0 or h[0] - mine[i - 1][0] > 1_800_000:
                open_ = []
            open_.append(h)
            if i + 1 == len(mine) or mine[i + 1][0] - h[0] > 1_800_000:
                want.add((u, open_[0][0], len(open_), len({x[2] for x in open_})))
    hits.sort()
    rows = [_row("web_logs", event_time=t, user_id=u, method="GET", url=url) for t, u, url in hits]
    end = [[_row("web_logs", event_time=T0 + k * 36_000_000, user_id=-1, method="GET", url="/")] for k in (1, 2)]
    stream, out, ck = _stream(spark, "web_logs", [rows[:1200], rows[1200:], *end])
    sessions.start_user_sessions(stream, out, ck, trigger={"availableNow": True}).awaitTermination()
    got = sessions.read_sessions(spark, out).where("user_id >= 0").select("user_id", F.unix_millis("session_start"), "hits", "pages")
    assert sorted(map(tuple, got.collect())) == sorted(want)
