"""Keyed streams record lines that come too late: results and late lines account for every line."""

import os

from tidemark.functions.columns import MINUTE_MS
from tidemark.sources.tables import SCHEMAS, read_stream
from tidemark.streaming import patterns, sessions, withdrawals

T0 = 1_717_372_800_000


def _land(spark, folder, turns, name):
    for i, rows in enumerate(turns):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)
        for f in set(os.listdir(folder)) - before:
            os.utime(os.path.join(folder, f), (1_700_000_000 + 10 * i,) * 2)


def test_sessions_and_late_lines_account_for_every_line(spark, tmp_path):
    land, out, ck = (str(tmp_path / x) for x in ("land", "out", "ck"))
    hit = lambda user, minute, url="/a": ("1.1.1.1", user, T0 + minute * MINUTE_MS, "GET", url, None)
    turns = [[hit(1, 0), hit(1, 30, "/b"), hit(1, 61), hit(2, 5), hit(None, 5)],
             [hit(1, 50), hit(1, 51), hit(2, 20), hit(3, 200)],  # the watermark is at 51
             [hit(1, 40, "/c"), hit(2, 189), hit(2, 190), hit(3, 205)],  # and now at 190
             [hit(9, 900)], [hit(9, 2000)]]
    _land(spark, land, turns, "web_logs")
    sessions.start_user_sessions(read_stream(spark, land, "web_logs", 1), out, ck, delay="10 minutes",
                                 trigger={"availableNow": True}).awaitTermination()
    at = lambda t: (t.timestamp() * 1000 - T0) / MINUTE_MS
    got = sorted((r.user_id, at(r.session_start), at(r.session_end), r.hits, r.pages) for r in sessions.read_sessions(spark, out).collect())
    assert got == [(1, 0, 91, 4, 2), (2, 5, 35, 1, 1), (2, 190, 220, 1, 1), (3, 200, 235, 2, 1), (9, 900, 930, 1, 1)]
    late = sessions.read_late_lines(spark, out).count()
    lines = sum(r[1] is not None for rows in turns for r in rows)
    assert sum(r[3] for r in got) + late + 1 == lines  # the last line's session is still open


def test_payments_and_late_lines_account_for_every_line(spark, tmp_path):
    land, out, ck = (str(tmp_path / x) for x in ("land", "out", "ck"))
    seq = iter(range(1, 100))
    line = lambda order, status, second: (order, 1, status, f"t{order}" if status == "pay" else None, None, "USD", T0 + second * 1000, next(seq))
    turns = [[line("a", "create", 0), line("b", "create", 1), line("b", "pay", 10)],
             [line("a", "pay", 20), line("x", "create", 600)],
             [line("c", "create", 100), line("b", "pay", 12), line("x", "pay", 620), line("d", "create", 595)],
             [line("z", "create", 5000)], [line("z", "create", 9000)]]
    _land(spark, land, turns, "order_events")
    patterns.start_payment_timeouts(read_stream(spark, land, "order_events", 1), out, ck, delay="30 seconds",
                                    trigger={"availableNow": True}).awaitTermination()
    got = {(r.order_id, r.create_ms): r.outcome for r in patterns.read_outcomes(spark, out).collect()}
    assert got == {("a", T0): "paid", ("b", T0 + 1000): "paid", ("x", T0 + 600_000): "paid", ("d", T0 + 595_000): "timeout",
                   ("z", T0 + 5_000_000): "timeout"}
    late = sorted((r.order_id, r.status, (r.ts_ms - T0) // 1000, r.tx_id) for r in patterns.read_late_lines(spark, out).collect())
    assert late == [("b", "pay", 12, "tb"), ("c", "create", 100, None)]


def test_late_payments_withdraw_timeouts(spark, tmp_path):
    land, out, ck = (str(tmp_path / x) for x in ("land", "out", "ck"))
    seq = iter(range(1, 100))
    line = lambda order, status, second, tx=None: (order, 1, status, tx, None, "USD", T0 + second * 1000, next(seq))
    turns = [[line("a", "create", 0), line("b", "create", 0), line("c", "create", 1), line("c", "pay", 5, "c1")],
             [line("a", " Pay", 29, "a1"), line("x", "create", 35), line("b", "pay", 20, "b1"), line("b", "pay", 10, "b2")],
             [line("c", "pay", 6, "c2"), line("a", "pay", 28, "a2"), line("e", "pay", 3, "e1"), line("e", "create", 3), line("d", "create", 2)],
             [line("d", "pay", 2, "d1"), line("x", "pay", 65, "x1")]]
    _land(spark, land, turns, "order_events")
    withdrawals.start_arrival_log(read_stream(spark, land, "order_events", 1), out, ck, trigger={"availableNow": True}).awaitTermination()
    log = withdrawals.read_arrival_log(spark, out)
    assert log.count() == next(seq) - 1
    got = sorted((r.order_id, r.pay_seq, (r.pay_ms - T0) // 1000, (r.watermark_ms - T0) // 1000) for r in withdrawals.withdrawn_timeouts(log).collect())
    # a and c were paid in view of the log; b's first payment came when the log was 35 s on; d's create was late itself.
    assert got == [("b", 7, 20, 30)]
