"""Sinks and sources round-trip their rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks import batched, files
from tidemark.sources.http import poll_json


def _tmp():
    return tempfile.mkdtemp(prefix="tidemark-io-")


def test_text_by_day_round_trip(spark):
    rows = [("2024-06-03", "a,b"), ("2024-06-03", "a,b"), ("2024-06-04", "é,,x")]
    df = spark.createDataFrame(rows, "day string, line string")
    path = os.path.join(_tmp(), "out")
    files.write_text_by_day(df, path, max_records_per_file=1)
    back = files.read_text_by_day(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert {p for p in os.listdir(path) if p.startswith("day=")} == {"day=2024-06-03", "day=2024-06-04"}


def test_compaction_keeps_rows_and_sorts_files(spark):
    df = spark.createDataFrame([(i % 7, 100 - i) for i in range(100)] + [(None, 1), (3, None)], "item long, ts long")
    version = files.compact_files(df, _tmp(), ["item", "ts"], target_rows=30)
    back = spark.read.parquet(version)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    for f in os.listdir(version):
        if f.endswith(".parquet"):
            part = [tuple(r) for r in spark.read.parquet(os.path.join(version, f)).collect()]
            assert len(part) <= 30
            key = [(a is not None, a or 0, b is not None, b or 0) for a, b in part]
            assert key == sorted(key)


class _Flaky:
    """A collector that fails on every other send, to exercise reconnects."""
    calls = 0

    def __init__(self, folder):
        self.inner = batched.FolderCollector(folder)

    def send(self, batch):
        type(self).calls += 1
        if type(self).calls % 2 == 0:
            raise ConnectionError("made-up failure for the test")
        self.inner.send(batch)

    def close(self):
        pass


def test_batched_delivery_retries_and_flushes(spark):
    folder = os.path.join(_tmp(), "events")
    df = spark.range(0, 1005, numPartitions=3).withColumn("v", F.when(F.col("id") == 7, None).otherwise(F.col("id")))
    batched.deliver_in_batches(df, lambda: _Flaky(folder), lambda r: None if r["v"] is None else {"id": r["id"]},
                               batch_size=100, retries=3, wait_s=0.0)
    got = spark.read.schema("id long").json(folder)
    assert got.count() == 1004 and got.distinct().count() == 1004


def test_poll_json_decodes_arrays_and_objects(spark):
    d = _tmp()
    with open(os.path.join(d, "a.json"), "w") as f:
        f.write('[{"id": 1, "name": "x", "ok": true, "n": 5}, {"id": 2, "name": "y", "ok": false, "n": 6}]')
    with open(os.path.join(d, "b.json"), "w") as f:
        f.write('{"id": 3, "name": "z", "ok": true, "n": 7}')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("ok", T.BooleanType()), T.StructField("n", T.LongType())])
    req = spark.createDataFrame([("file://" + os.path.join(d, "a.json"),)], "url string")
    assert sorted(r.id for r in poll_json(req, schema).collect()) == [1, 2]
    req = spark.createDataFrame([("file://" + os.path.join(d, "b.json"),), ("file:///nope/missing.json",)], "url string")
    rows = {r.url[-12:]: (r.id, r.error) for r in poll_json(req, schema, is_array=False).collect()}
    assert rows == {req.first().url[-12:]: (3, None), "missing.json": (None, "URLError")}
    req = spark.createDataFrame([("file://" + os.path.join(d, "c.json"),)], "url string")
    with open(os.path.join(d, "c.json"), "w") as f:
        f.write("no JSON, made up for the test")
    assert [(r.id, r.error) for r in poll_json(req, schema).collect()] == [(None, "InvalidBody")]


def test_slow_calls_time_out_and_failed_ones_are_tried_again(spark):
    import time

    from tidemark.operators.enrich import bounded_calls, enrich

    began = time.monotonic()
    found = bounded_calls(lambda k: time.sleep(6) if k == "slow" else {"v": k}, ["slow", "a", "slow", "b"], 2, 0.2)
    assert time.monotonic() - began < 1
    assert found == [(None, "timeout"), ({"v": "a"}, "ok"), (None, "timeout"), ({"v": "b"}, "ok")]

    class FailsFirst:
        def __init__(self):
            self.seen = set()

        def __call__(self, key):
            if key not in self.seen:
                self.seen.add(key)
                raise ConnectionError("made-up failure for the test")
            return {"v": key * 2} if key else None

    rows = enrich(spark.createDataFrame([(0,), (3,), (3,), (None,)], "k int"), "k", FailsFirst(),
                  T.StructType([T.StructField("v", T.LongType())]), backoff_s=0.0)
    assert sorted(map(tuple, rows.collect()), key=str) == [(0, None, "missing"), (3, 6, "ok"), (3, 6, "ok"), (None, None, None)]


def test_a_large_day_is_written_by_several_tasks(spark):
    lines = spark.range(200_000).select(F.lit("2024-06-03").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("line"))
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "1m")
    path = os.path.join(_tmp(), "days")
    files.write_text_by_day(lines.repartition(8), path)
    spark.conf.set(advisory, before)
    parts = [f for f in os.listdir(os.path.join(path, "day=2024-06-03")) if f.startswith("part-")]
    assert len(parts) > 1 and files.read_text_by_day(spark, path).count() == 200_000


def test_parse_split_writes_typed_and_quarantine_tables(spark):
    from tests.support import data_dir
    from tidemark.plans import sensors
    d = _tmp()
    parsed = sensors.parse_sensor_readings(spark, data_dir("odd"))
    metrics = sensors.write_parsed_readings(parsed, os.path.join(d, "typed"), os.path.join(d, "bad"))
    typed = spark.read.parquet(os.path.join(d, "typed"))
    bad = spark.read.parquet(os.path.join(d, "bad"))
    assert metrics["valid_rows"] == typed.count() and metrics["invalid_rows"] == bad.count()
    assert bad.where("reason IS NULL").count() == 0


def test_text_files_keep_every_character(spark):
    from tidemark.sinks.exchange import read_exchange, write_exchange
    texts = [None, "", " ", " a ", '"', '""', "a,b", "\\", "\\n", "\\\\N", "\\N", "\n", "a\r\nb", "\\b\\", "é😀\u2028x", "null", "#x", "\t"]
    rows = [(i, t, dt.datetime(1950, 1, 1, 0, 0, 0, i + 1)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, x string, t timestamp")
    path = os.path.join(_tmp(), "files")
    write_exchange(df, path)
    with open(os.path.join(path, "part-extra.csv"), "w") as f:
        f.write('"many","x","2024-01-01T00:00:00.000000Z"\n')
    good, bad = read_exchange(spark, path, df.schema)
    assert sorted(map(tuple, good.collect())) == sorted(map(tuple, df.collect()))
    assert [r[0] for r in bad.collect()] == ['"many","x","2024-01-01T00:00:00.000000Z"']


def test_topic_start_positions(spark):
    from tidemark.sources.topic import read_topic
    schema = T.StructType([T.StructField("src_partition", T.IntegerType()), T.StructField("src_offset", T.LongType()),
                           T.StructField("ingest_ts", T.TimestampType())])
    hour = lambda h: dt.datetime(2024, 6, 3, h, tzinfo=dt.timezone.utc)
    path = os.path.join(_tmp(), "topic")
    rows = [(p, o, hour(o + 3 * p)) for p in (0, 1) for o in range(5)] + [(0, 9, hour(0))]
    spark.createDataFrame(rows, schema).write.json(path)

    def offsets(start):
        out, checkpoint = _tmp(), _tmp()
        stream = read_topic(spark, path, schema, start, file_format="json")
        extra = start == "latest"
        if extra:
            spark.createDataFrame([(0, 10, hour(1)), (2, 0, hour(1))], schema).write.mode("append").json(path)
        stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out).awaitTermination()
        return sorted((r[0], r[1]) for r in spark.read.schema(schema).parquet(out).collect())

    everything = sorted((r[0], r[1]) for r in rows)
    assert offsets("earliest") == everything
    assert offsets({1: 3}) == [(1, 3), (1, 4)]
    assert offsets(hour(4)) == [(0, 4), (0, 9), (1, 1), (1, 2), (1, 3), (1, 4)]
    assert offsets("latest") == [(0, 10), (2, 0)]


def test_delimited_files_and_lines_are_typed_by_position(spark):
    from tidemark.sources.lines import parse_lines, read_csv, read_text_with_offsets
    folder = _tmp()
    with open(os.path.join(folder, "readings.csv"), "w") as f:
        f.write("# made up for the test\ns1;1000;21.5\ns2;oops;3\n\ns3;3000;\n")
    schema = T.StructType([T.StructField("sensor", T.StringType()), T.StructField("ts", T.LongType()), T.StructField("temp", T.DoubleType())])
    rows = [("s1", 1000, 21.5), ("s2", None, 3.0), ("s3", 3000, None)]
    assert sorted(map(tuple, read_csv(spark, folder, schema, sep=";", comment="#").collect())) == rows
    assert sorted(map(tuple, read_csv(spark, folder, schema, sep=";", comment="#", mode="DROPMALFORMED").collect())) == [rows[0], rows[2]]
    offsets = {r.line: r.offset for r in read_text_with_offsets(spark, folder).collect()}
    assert offsets["s1;1000;21.5"] == 23 and offsets["s2;oops;3"] == 36
    stream = spark.readStream.text(folder)
    out, checkpoint = _tmp(), _tmp()
    (parse_lines(stream, "value", schema, sep=";").where("sensor LIKE 's%'").drop("value").writeStream.format("parquet")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out).awaitTermination())
    assert sorted(map(tuple, spark.read.schema(schema).parquet(out).collect())) == rows


def test_sql_functions_return_structs_and_trim(spark):
    from tidemark.functions.sql import register_functions
    register_functions(spark)
    got = spark.sql("SELECT url_parts('/a/b?x=1?y').path AS p, url_parts('/a/b?x=1?y').query AS q, digits_or_null('\\t12 ') AS n, int_or_null(' -3\\n') AS i, int_or_null('1 2') AS bad").first()
    assert tuple(got) == ("/a/b", "x=1?y", 12, -3, None)
    assert spark.sql("SELECT url_parts('/a').query AS q").first().q is None
