"""Laws of the jobs whose result is not fixed row by row."""

from collections import Counter

import duckdb

from tests.support import data_dir
from tidemark.plans import behavior, serving, weblogs


def test_unique_ids_keep_every_row(spark):
    base = data_dir("odd")
    df = behavior.behavior_unique_ids(spark, base)
    rows = df.collect()
    assert len({r.row_id for r in rows}) == len(rows)
    want = Counter(duckdb.sql(f"select src_partition, src_offset, item_id from '{base}/user_behavior.parquet'").fetchall())
    assert Counter((r.src_partition, r.src_offset, r.item_id) for r in rows) == want


def test_skew_sample_is_repeatable_and_within_bounds(spark):
    base = data_dir("sf0.01")
    a = {r.item_id: r.sampled for r in behavior.item_skew_sample(spark, base).collect()}
    b = {r.item_id: r.sampled for r in behavior.item_skew_sample(spark, base).collect()}
    assert a == b
    exact = dict(duckdb.sql(f"select item_id, count(*) from '{base}/user_behavior.parquet' group by 1").fetchall())
    for item, s in a.items():
        n = exact[item]
        assert abs(s / 0.1 - n) <= 6 * (n * 0.9 / 0.1) ** 0.5 + 10
    top = max(exact, key=exact.get)
    assert max(a, key=a.get) == top


def test_uv_sketch_error_bound(spark):
    base = data_dir("sf0.01")
    exact = dict(duckdb.sql(f"select item_id, count(distinct user_id) from '{base}/user_behavior.parquet' "
                            "where user_id is not null and item_id is not null group by 1").fetchall())
    got = {r.item_id: r.users_estimate for r in serving.item_uv_sketch(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[i] - exact[i]) <= max(3, 0.04 * exact[i]) for i in exact)


def test_routes_partition_the_log(spark):
    base = data_dir("odd")
    rows = weblogs.route_web_logs(spark, base).collect()
    n = duckdb.sql(f"select count(*) from '{base}/web_logs.parquet'").fetchall()[0][0]
    by_route = Counter(r.route for r in rows)
    assert by_route["all"] == n
    assert by_route["api"] + by_route["static"] + by_route["page"] == n


def test_latency_percentiles_within_rank_error(spark):
    import math

    from tidemark.plans import orders
    base = data_dir("sf0.01")
    got = orders.order_pay_latency_percentiles(spark, base).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    delays = {}
    rows = con.sql(f"""
        WITH o AS (SELECT order_id, lower(trim(status)) AS status, tx_id, amount, currency, user_id, ts_ms,
                          min(recv_seq) AS recv_seq
                   FROM '{base}/order_events.parquet' WHERE lower(trim(status)) IN ('create', 'pay')
                   GROUP BY ALL),
        m AS (SELECT c.ts_ms AS c_ms, p.ts_ms AS p_ms, upper(trim(p.currency)) AS cur,
                     row_number() OVER (PARTITION BY c.order_id, c.recv_seq ORDER BY p.ts_ms, p.recv_seq) AS rn
              FROM o c JOIN o p ON p.order_id = c.order_id AND p.status = 'pay'
               AND (p.ts_ms > c.ts_ms OR (p.ts_ms = c.ts_ms AND p.recv_seq > c.recv_seq))
              WHERE c.status = 'create')
        SELECT CAST(epoch_ms(c_ms) AS DATE), cur, p_ms - c_ms FROM m WHERE rn = 1""").fetchall()
    for day, cur, dly in rows:
        delays.setdefault((day, cur), []).append(dly)
    assert {(r.day, r.currency) for r in got} == set(delays)
    for r in got:
        xs = sorted(delays[(r.day, r.currency)])
        assert r.pays == len(xs)
        for p, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            want_rank = max(1, math.ceil(p * len(xs)))
            lo, hi = xs.index(v) + 1, len(xs) - xs[::-1].index(v)
            slack = max(1, len(xs) / 10_000)
            assert lo - slack <= want_rank <= hi + slack


def test_skew_sample_does_not_depend_on_file_splits(spark):
    base, name = data_dir("sf0.01"), "spark.sql.files.maxPartitionBytes"
    before, found = spark.conf.get(name), []
    for size in ("64k", "128m"):
        spark.conf.set(name, size)
        found.append(sorted(map(tuple, behavior.item_skew_sample(spark, base).collect())))
    spark.conf.set(name, before)
    assert found[0] == found[1]


def test_numbers_are_trimmed_of_all_white_space(spark):
    from tidemark.functions.columns import digits_to_long, int_text
    df = spark.createDataFrame([("\t12 \n", 0), (" -7\r", 1), ("1 2", 2), ("", 3), (None, 4)], "x string, i int")
    got = [tuple(r) for r in df.orderBy("i").select(digits_to_long("x"), int_text("x")).collect()]
    assert got == [(12, 12), (None, -7), (None, None), (None, None), (None, None)]
