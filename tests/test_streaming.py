"""Streaming forms over small landed files: restarts neither lose nor repeat rows."""

import datetime as dt
import json
import os
import tempfile
from pyspark.sql import functions as F
from tidemark.plans.changes import replicated_orders
from tidemark.sources.tables import SCHEMAS, read_stream
from tidemark.streaming import replicate


def _land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _behavior_rows(start, n, late=False):
    base = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(start, start + n):
        ts = 1717372800000 + i * 7_000 - (3_600_000 if late and i % 5 == 0 else 0)
        rows.append((i % 9, 4000017 if i % 3 == 0 else 4000000 + i % 4, 1, " PV ", ts, 0, i,
                     base + dt.timedelta(seconds=i)))
    return rows


def _msg(part, off, op, before, after):
    img = lambda n, q: None if n is None else {"order_number": n, "order_date": "2024-06-03", "purchaser": 1,
                                               "quantity": q, "product_id": 9}
    value = json.dumps({"before": img(*before) if before else None, "after": img(*after) if after else None,
                        "op": op, "ts_ms": 1000 + off, "source": {"snapshot": "false", "file": "f", "pos": off}})
    return (part, off, json.dumps({"order_number": (after or before)[0]}), value,
            dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=off))


def test_replication_stream_matches_batch_and_ignores_replays(spark):
    d = tempfile.mkdtemp(prefix="tidemark-repl-")
    land, target, ck, quarantine = (os.path.join(d, x) for x in ("land", "target", "ck", "bad"))
    schema = SCHEMAS["cdc_order_messages"]
    b1 = [_msg(0, 0, "r", None, (1, 5)), _msg(0, 1, "r", None, (2, 1)), _msg(0, 2, "u", (1, 5), (1, 6))]
    b2 = [_msg(0, 3, "d", (2, 1), None), (0, 4, '{"order_number": 2}', None, b1[0][4]),
          (0, 5, '{"order_number": 3}', '{"before": null, "after": {"order_', b1[0][4]), _msg(0, 6, "c", None, (3, 2))]
    b3 = b1 + [_msg(0, 7, "c", None, (2, 9))]  # a replay of the first batch, then a re-insert
    for rows in (b1, b2, b3):
        _land(spark, land, rows, schema, "cdc")
        q = replicate.start_replication(read_stream(spark, land, "cdc_order_messages", 1), target, ck, quarantine,
                                        trigger={"availableNow": True})
        q.awaitTermination()
    got = replicate.read_replica(spark, target)
    want = replicated_orders(spark.createDataFrame(b1 + b2 + b3, schema))
    cols = ["order_number", "quantity", "last_offset"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    assert sorted(r.order_number for r in got.collect()) == [1, 2, 3]
    assert spark.read.parquet(quarantine).where(F.col("topic_offset") == 5).count() == 1


def test_lake_commits_replayed_through_history(spark):
    from tests.support import data_dir
    from tidemark.operators.lake import LakeLayout, snapshot
    from tidemark.sinks import lake_table
    from tidemark.sources.tables import read_table
    d = tempfile.mkdtemp(prefix="tidemark-lake-")
    history, root = os.path.join(d, "history"), os.path.join(d, "table")
    writes = read_table(spark, data_dir("sf0.001"), "user_writes")
    commits = [r[0] for r in writes.select("commit_time", "write_op").distinct().orderBy("commit_time").collect()]
    ops = dict(writes.select("commit_time", "write_op").distinct().collect())
    cols = ["write_seq", "id", "name", "age", "create_time", "update_time", "partition_path"]
    for c in commits[:12]:
        lake_table.append_commit(writes.where(F.col("commit_time") == c).select(*cols), history, c, ops[c])
    lake_table.append_commit(writes.where(F.col("commit_time") == commits[3]).select(*cols), history, commits[3],
                             ops[commits[3]])  # a retried commit changes nothing
    schema = ("write_seq bigint, id bigint, name string, age int, create_time date, update_time date, "
              "partition_path string, write_op string")
    hist = lake_table.read_history(spark, history, schema)
    values = ["name", "age", "create_time", "update_time"]
    path = lake_table.materialize(hist, root, values)
    assert lake_table.latest_version(spark, root) == path
    got = spark.read.schema("id bigint, name string, age int, create_time date, update_time date, "
                            "commit_time string, partition_path string").parquet(path)
    want = snapshot(writes, LakeLayout(), as_of=commits[11], value_cols=values)
    cols_out = ["partition_path", "id", "name", "age", "create_time", "update_time", "commit_time"]
    assert sorted(map(tuple, got.select(*cols_out).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols_out).collect()), key=str)


def test_tailing_commits_resumes_after_stop(spark):
    from tests.support import data_dir
    from tidemark.operators.lake import LakeLayout, commit_changes
    from tidemark.sources.tables import read_table
    from tidemark.streaming import tail
    d = tempfile.mkdtemp(prefix="tidemark-tail-")
    land, out, ck = (os.path.join(d, x) for x in ("land", "out", "ck"))
    writes = read_table(spark, data_dir("sf0.001"), "user_writes")
    commits = [r[0] for r in writes.select("commit_time").distinct().orderBy("commit_time").collect()]
    start = commits[4]
    values = ["name", "age", "update_time"]
    for group in (commits[:8], commits[8:16], commits[16:]):
        for c in group:  # every third commit comes in two files, which may fall into two micro-batches
            rows = writes.where(F.col("commit_time") == c)
            for half in (0, 1):
                part = rows.where(F.col("write_seq") % 2 == half) if c in commits[::3] else rows if half else None
                if part is not None:
                    part.coalesce(1).write.mode("append").parquet(land)
        q = tail.start_tail(spark.readStream.schema(SCHEMAS["user_writes"]).option("maxFilesPerTrigger", 3).parquet(land),
                            out, ck, start, values, trigger={"availableNow": True})
        q.awaitTermination()
    got = tail.read_tail(spark, out, {"name": "string", "age": "int", "update_time": "date"})
    want = commit_changes(writes, LakeLayout(), start, values)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(*got.columns).collect()), key=str)


def test_pv_uv_stream_matches_batch(spark):
    from tests.support import data_dir
    from tidemark.plans.behavior import pv_uv
    from tidemark.sources.tables import read_table
    from tidemark.streaming import traffic
    d = tempfile.mkdtemp(prefix="tidemark-pvuv-")
    land, out, ck = (os.path.join(d, x) for x in ("land", "out", "ck"))
    b = read_table(spark, data_dir("sf0.001"), "user_behavior")
    # Files reach the landing folder in broker-time order, as a topic delivers them.
    b.repartitionByRange(3, "ingest_ts").sortWithinPartitions("ingest_ts").write.parquet(land)
    for i, f in enumerate(sorted(p for p in os.listdir(land) if p.startswith("part-"))):
        os.utime(os.path.join(land, f), (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    q = traffic.start_pv_uv(read_stream(spark, land, "user_behavior", 1), out, ck, trigger={"availableNow": True})
    q.awaitTermination()
    got = traffic.read_pv_uv(spark, out)
    want = pv_uv(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_create_pay_pairs_stream_matches_batch(spark):
    from tests.support import data_dir
    from tidemark.plans.orders import order_create_pay_pairs
    from tidemark.sources.tables import read_table
    from tidemark.streaming.joins import create_pay_pairs_stream
    d = tempfile.mkdtemp(prefix="tidemark-pairs-")
    land, out, ck = (os.path.join(d, x) for x in ("land", "out", "ck"))
    o = read_table(spark, data_dir("sf0.001"), "order_events")
    o.repartition(4).write.parquet(land)
    q = (create_pay_pairs_stream(read_stream(spark, land, "order_events", 1)).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.schema("order_id string, create_seq bigint, pay_seq bigint, delay_ms bigint").parquet(out)
    want = order_create_pay_pairs(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_generated_rows_are_repeatable(spark):
    from tidemark.sources.generate import generate_rows
    fields = {"id": {"kind": "sequence", "start": 1}, "n": {"kind": "range", "min": 10, "max": 20, "type": "int"},
              "c": {"kind": "choice", "values": ["a", "b"]}}
    a = generate_rows(spark, fields, 1000, partitions=3).collect()
    b = generate_rows(spark, fields, 1000, partitions=7).collect()
    assert sorted(a) == sorted(b) and len(a) == 1000
    assert all(10 <= r.n <= 20 and r.c in ("a", "b") for r in a)
    assert sorted(r.id for r in a) == list(range(1, 1001))


def test_replica_rewrites_only_changed_buckets(spark):
    d = tempfile.mkdtemp(prefix="tidemark-buckets-")
    target, bad = os.path.join(d, "copy"), os.path.join(d, "bad")
    first = [_msg(0, i, "c", None, (i, 1)) for i in range(300)]
    second = [_msg(0, 400, "u", (7, 1), (7, 2)), _msg(0, 401, "d", (8, 1), None)]
    for i, rows in enumerate((first, second)):
        replicate.merge_changes(spark, spark.createDataFrame(rows, SCHEMAS["cdc_order_messages"]), target, i, bad)
    again = [n for n in os.listdir(os.path.join(target, "v=1")) if n.startswith("bucket=")]
    assert 1 <= len(again) <= 2 < len(os.listdir(os.path.join(target, "v=0")))
    got = {r.order_number: r.quantity for r in replicate.read_replica(spark, target).collect()}
    assert got == {i: 2 if i == 7 else 1 for i in range(300) if i != 8}
