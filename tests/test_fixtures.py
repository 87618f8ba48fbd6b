"""Small hand-built inputs with known results: sample jobs of the shop's stream
processing, keyed-table cases and boundary cases (all rows are made up here)."""

import datetime as dt

from tidemark.functions.columns import long_to_ipv4
from tidemark.operators.changes import aggregate_changelog, changelog_to_table
from tidemark.operators.joins import asof_join
from tidemark.operators.lake import LakeLayout, snapshot
from tidemark.operators.serving import bitmap_overlap, latest_values
from tidemark.plans.behavior import pv_uv_from
from tidemark.plans.orders import login_failures_from, payment_timeout_matches
from tidemark.plans.sensors import jump_alerts_from
from tidemark.sources.tables import SCHEMAS


def test_order_pay_timeout(spark):
    rows = [("1", 7, "create", None, None, None, 1599406700000, 1), ("2", 7, "create", None, None, None, 1599406700000, 2),
            ("1", 7, "pay", "t1", None, None, 1599406740000, 3), ("2", 7, "pay", "t2", None, None, 1599406710000, 4)]
    got = payment_timeout_matches(spark.createDataFrame(rows, SCHEMAS["order_events"])).collect()
    by = {r.order_id: r for r in got}
    assert by["2"].outcome == "paid" and by["2"].tx_id == "t2"
    assert by["1"].outcome == "timeout" and by["1"].deadline_ms == 1599406730000


def test_visits_pv_uv(spark):
    at = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    rows = [(u, 1, 1, "pv", 1717372800000 + i, 0, i, at) for i, u in enumerate([1, 2, 3, 1, 2, 1, 3])]
    r = pv_uv_from(spark.createDataFrame(rows, SCHEMAS["user_behavior"])).collect()
    assert [(x.pv, x.uv) for x in r] == [(7, 3)]


def test_running_sum_changelog(spark):
    df = spark.createDataFrame([("Alice", 1, 12), ("Alice", 2, 2), ("Bob", 3, 12)], "name string, seq long, score int")
    got = sorted((r.name, r.seq, r.op, r.total) for r in aggregate_changelog(df, ["name"], ["seq"], "score",
                                                                             total_type="bigint").collect())
    assert got == [("Alice", 1, "+I", 12), ("Alice", 2, "+U", 14), ("Alice", 2, "-U", 12), ("Bob", 3, "+I", 12)]


def test_upsert_changelog_folds_to_table(spark):
    df = spark.createDataFrame([("+I", "a", 12, 1), ("+U", "b", 11, 2), ("-U", "c", 13, 3), ("-D", "a", 12, 4)],
                               "op string, name string, age int, seq long")
    got = [tuple(r) for r in changelog_to_table(df, ["name"], ["seq"], ["age"]).collect()]
    assert got == [("b", 11, 2)]


def test_latest_rates(spark):
    df = spark.createDataFrame([("US Dollar", 102, 1), ("Euro", 114, 2), ("Yen", 1, 3), ("Euro", 116, 4), ("Euro", 119, 5)],
                               "currency string, rate long, seq long")
    got = {r.currency: r.rate for r in latest_values(df, ["currency"], ["rate"], ["seq"]).collect()}
    assert got == {"US Dollar": 102, "Euro": 119, "Yen": 1}


def test_id_set_overlap(spark):
    df = spark.createDataFrame([(1, i) for i in (1, 2, 3, 1000)] + [(2, i) for i in (1, 2, 3, 4)], "grp int, id long")
    r = bitmap_overlap(df, "grp", "id").collect()
    assert [(x.group_a, x.group_b, x.both, x.either) for x in r] == [(1, 2, 3, 5)]


def test_address_from_number(spark):
    df = spark.createDataFrame([(3658223799,), (3658223799 + (7 << 40),)], "n long")
    assert {r.a for r in df.select(long_to_ipv4("n").alias("a")).collect()} == {"218.12.16.183"}


def _lake_base():
    d = dt.date(2021, 9, 10)
    base = [(1, "20210901"), (2, "20210902"), (3, "20210903"), (1, "20210904"), (2, "20210904"), (3, "20210904"),
            (4, "20210904")]
    return [("c1", "bulk_insert", i, k, f"u{k}", 20, d, d, p) for i, (k, p) in enumerate(base)]


def _lake(spark, rows):
    return snapshot(spark.createDataFrame(rows, SCHEMAS["user_writes"]), LakeLayout(),
                    value_cols=["name", "age", "create_time", "update_time"])


def test_lake_cases(spark):
    d = dt.date(2021, 9, 10)
    base = _lake_base()
    up = [("c2", "upsert", i, k, f"new{k}", 30, d, d, p) for i, (k, p) in
          enumerate([(1, "20210901"), (2, "20210902"), (3, "20210903")])]
    t = _lake(spark, base + up).collect()
    assert len(t) == 7 and sum(r.name.startswith("new") for r in t) == 3
    dl = [("c2", "delete", 0, 2, None, None, None, None, "20210902"), ("c2", "delete", 1, 3, None, None, None, None, "20210903")]
    assert _lake(spark, base + dl).count() == 5
    ow = [("c2", "insert_overwrite", i, k, "o", 1, d, d, "20210904") for i, k in enumerate([2, 3])]
    assert _lake(spark, base + ow).count() == 5
    ot = [("c2", "insert_overwrite_table", i, k, "t", 1, d, d, p) for i, (k, p) in
          enumerate([(2, "20210902"), (3, "20210903")])]
    assert _lake(spark, base + ot).count() == 2


def _logins(spark, events):
    return spark.createDataFrame([("u", st, int(t * 1000), "ip", i) for i, (t, st) in enumerate(events)],
                                 SCHEMAS["logins"])


def test_login_failure_boundaries(spark):
    got = login_failures_from(_logins(spark, [(0, "fail"), (1, "fail"), (2, "fail"), (4, "fail")])).collect()
    assert sorted((r.first_fail_ms, r.second_fail_ms) for r in got) == [(0, 1000), (1000, 2000)]
    assert login_failures_from(_logins(spark, [(0, "fail"), (0.5, "success"), (1, "fail")])).count() == 0


def test_jump_alert_boundary(spark):
    df = spark.createDataFrame([("s", i, i * 1000, v) for i, v in enumerate([0, 10, 21])],
                               "sensor_id string, recv_seq long, ts_ms long, temp int")
    assert [r.temperature for r in jump_alerts_from(df).collect()] == [21]


def test_temporal_join_left(spark):
    versions = spark.createDataFrame([("k", 10, 1, "v10"), ("k", 20, 2, "v20")], "k string, t long, s long, v string")
    rows = spark.createDataFrame([("k", 5, 1), ("k", 10, 2), ("k", 25, 3)], "k string, t long, id long")
    for limit in (0, 100):
        got = asof_join(rows, versions, ["k"], ["k"], "t", "t", ["s"], ["v"], broadcast_limit=limit)
        assert sorted((r.id, r.v) for r in got.collect()) == [(1, None), (2, "v10"), (3, "v20")]


def test_sql_functions_match_the_dataframe_jobs(spark):
    from collections import Counter

    from tests.support import data_dir
    from tidemark.functions.sql import register_functions
    from tidemark.plans.text import document_word_count
    from tidemark.plans.weblogs import url_path_segments
    base = data_dir("odd")
    register_functions(spark)
    spark.read.parquet(f"{base}/web_logs.parquet").createOrReplaceTempView("logs_for_sql")
    via_sql = spark.sql("SELECT l.url, s.position, s.segment FROM logs_for_sql l, LATERAL path_segments(l.url) s")
    assert Counter(map(tuple, via_sql.collect())) == Counter(map(tuple, url_path_segments(spark, base).collect()))
    spark.read.parquet(f"{base}/documents.parquet").createOrReplaceTempView("docs_for_sql")
    words = spark.sql("SELECT t.token, count(*) AS count FROM docs_for_sql d, LATERAL tokens(d.text) t GROUP BY t.token")
    assert Counter(map(tuple, words.collect())) == Counter(map(tuple, document_word_count(spark, base).collect()))
    r = spark.sql("SELECT ipv4_of(3658223799) a, int_or_null(' -12 ') b, digits_or_null('1.7e12') c, "
                  "utc_day(86400000) d").collect()[0]
    assert (r.a, r.b, r.c, str(r.d)) == ("218.12.16.183", -12, None, "1970-01-02")
