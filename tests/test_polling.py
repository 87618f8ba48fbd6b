"""Scheduled polls over file:// addresses: stops, failures and overlapping answers."""

import json

from pyspark.sql import types as T

from tidemark.sources.polling import poll_stream, read_polled, start_polling

ROW = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])


def test_every_poll_is_there_once_after_a_stop(spark, tmp_path):
    pages, out, bad, ck = (tmp_path / x for x in ("pages", "out", "bad", "ck"))
    pages.mkdir()
    first, hour = 1_717_372_800_000, 3_600_000
    for n in range(8):
        rows = [{"id": i, "note": f"seen at {n}"} for i in (n, n + 1)]
        body = {2: json.dumps(rows[0]), 3: "not json", 4: None, 5: "[]"}.get(n, json.dumps(rows))
        if body is not None:
            (pages / f"{first + n * hour}.json").write_text(body)

    def run(last):
        polls = poll_stream(spark, [f"file://{pages}/{{ms}}.json"], first, hour, first + last * hour)
        start_polling(polls, ROW, str(out), str(bad), str(ck), trigger={"availableNow": True}).awaitTermination()

    for last in (3, 3, 7):  # the second start finds nothing new
        run(last)
    polled = spark.read.parquet(str(out)).select("polled_ms", "id").collect()
    poll = lambda r: (r.polled_ms - first) // hour
    assert sorted((poll(r), r.id) for r in polled) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (6, 6), (6, 7), (7, 7), (7, 8)]
    assert sorted((poll(r), r.error) for r in spark.read.parquet(str(bad)).collect()) == [(3, "InvalidBody"), (4, "URLError")]
    once = sorted((r.id, r.note, poll(r)) for r in read_polled(spark, str(out), ROW, ["id"]).collect())
    assert once == [(i, f"seen at {n}", n) for i, n in ((0, 0), (1, 0), (2, 1), (6, 6), (7, 6), (8, 7))]
