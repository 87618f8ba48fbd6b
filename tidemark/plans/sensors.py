"""Jobs over the sensor lines: parsing, alerts, timers, count and time windows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import HOUR_MS, MINUTE_MS, digits_to_long, floor_to, int_text, ms_to_ts
from tidemark.operators.alerts import debounce_firings, delta_firings, rising_alerts
from tidemark.operators.sequence import chunk_width, time_chunk, with_lags, with_running
from tidemark.session import new_work_dir
from tidemark.sources.feeds import valid_readings
from tidemark.sources.tables import read_table

_VALID_CTE = """v AS (SELECT sensor_id, recv_seq, TRY_CAST(trim(ts) AS BIGINT) AS ts_ms,
                     TRY_CAST(trim(temperature) AS INTEGER) AS temp
              FROM sensor_readings
              WHERE regexp_full_match(trim(ts), '[0-9]+') AND regexp_full_match(trim(temperature), '-?[0-9]+')
                AND TRY_CAST(trim(ts) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(temperature) AS INTEGER) IS NOT NULL)"""


def _valid(spark, base_dir) -> DataFrame:
    return valid_readings(read_table(spark, base_dir, "sensor_readings"))


def _hour(spark):
    return time_chunk("ts_ms", chunk_width(spark, HOUR_MS))


def parse_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sensor lines as typed readings, with a reason for each line that does not parse.

    Valid readings are written to a typed table and invalid lines to a quarantine
    table; the result lists both.
    """
    s = read_table(spark, base_dir, "sensor_readings")
    ts, temp = digits_to_long("ts"), int_text("temperature")
    folder = new_work_dir(spark, "readings")
    typed, quarantine = os.path.join(folder, "typed"), os.path.join(folder, "quarantine")
    parsed = s.select("recv_seq", "sensor_id", ts.alias("ts_ms"), temp.alias("temperature"),
                      (ts.isNotNull() & temp.isNotNull()).alias("valid"),
                      F.when(ts.isNull(), "bad_ts").when(temp.isNull(), "bad_temperature").alias("reason"))
    write_parsed_readings(parsed, typed, quarantine)
    good = spark.read.schema(parsed.drop("valid", "reason").schema).parquet(typed)
    bad = spark.read.schema(parsed.drop("valid").schema).parquet(quarantine)
    both = good.withColumns({"valid": F.lit(True), "reason": F.lit(None).cast("string")}).unionByName(bad.withColumn("valid", F.lit(False)))
    return both.select(parsed.columns)


def write_parsed_readings(parsed: DataFrame, typed_path: str, quarantine_path: str) -> dict:
    """Write valid readings to a typed table and invalid lines, with their reason,
    to a quarantine table; returns the valid and invalid counts as metrics."""
    from pyspark.sql import Observation
    obs = Observation("sensor_split")
    watched = parsed.observe(obs, F.count_if(F.col("valid")).alias("valid_rows"),
                             F.count_if(~F.col("valid")).alias("invalid_rows"))
    watched.write.mode("overwrite").partitionBy("valid").parquet(typed_path + "_all")
    both = parsed.sparkSession.read.schema(parsed.schema).parquet(typed_path + "_all")
    both.where("valid").drop("valid", "reason").write.mode("overwrite").parquet(typed_path)
    both.where("NOT valid").drop("valid").write.mode("overwrite").parquet(quarantine_path)
    return obs.get


PARSE_SENSOR_READINGS_SQL = """
WITH p AS (SELECT recv_seq, sensor_id,
                  CASE WHEN regexp_full_match(trim(ts), '[0-9]+') THEN TRY_CAST(trim(ts) AS BIGINT) END AS ts_ms,
                  CASE WHEN regexp_full_match(trim(temperature), '-?[0-9]+')
                       THEN TRY_CAST(trim(temperature) AS INTEGER) END AS temperature
           FROM sensor_readings)
SELECT recv_seq, sensor_id, ts_ms, temperature, ts_ms IS NOT NULL AND temperature IS NOT NULL AS valid,
       CASE WHEN ts_ms IS NULL THEN 'bad_ts' WHEN temperature IS NULL THEN 'bad_temperature' END AS reason
FROM p
"""


def rising_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, an alert when a rise is not followed by an equal or lower reading within 5 s."""
    a = rising_alerts(_valid(spark, base_dir), "sensor_id", "ts_ms", "recv_seq", "temp",
                      chunk_ms=chunk_width(spark, HOUR_MS))
    return a.select("sensor_id", "alert_ms", "armed_seq", F.col("temp").alias("temperature"))


def jump_alerts_from(readings: DataFrame, threshold: int = 10, chunk=None) -> DataFrame:
    """Readings (``sensor_id, recv_seq, ts_ms, temp``) differing from the sensor's previous
    reading by more than ``threshold``; the first reading never alerts."""
    x = with_lags(readings, ["sensor_id"], ["ts_ms", "recv_seq"], ["temp"], chunk=chunk)
    a = x.where(F.abs(F.col("temp") - F.col("temp_prev1")) > threshold)
    return a.select("sensor_id", "recv_seq", "ts_ms", F.col("temp_prev1").alias("previous"),
                    F.col("temp").alias("temperature"))


def jump_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, readings differing from the previous reading by more than 10 degrees."""
    return jump_alerts_from(_valid(spark, base_dir), chunk=_hour(spark))


JUMP_ALERT_SQL = "WITH " + _VALID_CTE + """,
l AS (SELECT *, lag(temp) OVER (PARTITION BY sensor_id ORDER BY ts_ms, recv_seq) AS previous FROM v)
SELECT sensor_id, recv_seq, ts_ms, previous, temp AS temperature FROM l WHERE abs(temp - previous) > 10
"""


def sensor_debounce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debounce timers per sensor: a reading arms a 5 s timer unless one is pending."""
    s = read_table(spark, base_dir, "sensor_readings")
    rows = s.select("sensor_id", "recv_seq", digits_to_long("ts").alias("ts_ms")).where(F.col("ts_ms").isNotNull())
    return debounce_firings(rows, "sensor_id", "ts_ms", "recv_seq", chunk_ms=chunk_width(spark, HOUR_MS))


def temperature_delta_firing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, rows exceeding the last fired reference value by more than 10 degrees."""
    f = delta_firings(_valid(spark, base_dir), "sensor_id", "ts_ms", "recv_seq", "temp")
    return f.select("sensor_id", "recv_seq", "ts_ms", "reference", F.col("temp").alias("temperature"), "max_so_far")


def sensor_first_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's first valid reading attached to all of its readings."""
    v = _valid(spark, base_dir)
    first = v.groupBy("sensor_id").agg(F.min(F.struct("ts_ms", "recv_seq", "temp")).alias("f"))
    return v.join(first, "sensor_id").select(
        "sensor_id", "recv_seq", "ts_ms", F.col("temp").alias("temperature"),
        F.col("f.temp").alias("first_temperature"), F.col("f.ts_ms").alias("first_ms"))


SENSOR_FIRST_READING_SQL = "WITH " + _VALID_CTE + """
SELECT sensor_id, recv_seq, ts_ms, temp AS temperature,
       first_value(temp) OVER w AS first_temperature, first_value(ts_ms) OVER w AS first_ms
FROM v WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, recv_seq)
"""


def sensor_count_windows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Aggregates over every 10 consecutive readings of a sensor; an incomplete tail gives nothing."""
    v = with_running(_valid(spark, base_dir), ["sensor_id"], ["ts_ms", "recv_seq"], [("_rn", "count", None)],
                     chunk=_hour(spark))
    g = v.withColumn("group_no", F.floor((F.col("_rn") - 1) / n).cast("long"))
    pos = F.struct("ts_ms", "recv_seq")
    a = g.groupBy("sensor_id", "group_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("recv_seq", pos).alias("first_seq"),
        F.max_by("recv_seq", pos).alias("last_seq"), F.sum("temp").cast("long").alias("sum_temperature"),
        F.max("temp").alias("max_temperature"))
    return a.where(F.col("_n") == n).drop("_n")


SENSOR_COUNT_WINDOWS_SQL = "WITH " + _VALID_CTE + """,
r AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, recv_seq) - 1) // 10 AS group_no FROM v)
SELECT sensor_id, group_no, arg_min(recv_seq, (ts_ms, recv_seq)) AS first_seq,
       arg_max(recv_seq, (ts_ms, recv_seq)) AS last_seq, sum(temp)::BIGINT AS sum_temperature,
       max(temp) AS max_temperature
FROM r GROUP BY sensor_id, group_no HAVING count(*) = 10
"""


def _in_windows(spark, base_dir, size_ms: int):
    v = _valid(spark, base_dir).withColumn("ws", floor_to("ts_ms", size_ms))
    w = Window.partitionBy("sensor_id", "ws").orderBy("ts_ms", "recv_seq")
    return v, w


def sensor_count_or_time_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within 5 s windows per sensor, batches of 10 readings and the remainder at the window end."""
    v, w = _in_windows(spark, base_dir, 5_000)
    b = v.withColumn("batch_no", F.floor((F.row_number().over(w) - 1) / 10).cast("int"))
    a = b.groupBy("sensor_id", "ws", "batch_no").agg(F.count(F.lit(1)).alias("size"),
                                                     F.sum("temp").cast("long").alias("sum_temperature"))
    return a.select("sensor_id", ms_to_ts("ws").alias("window_start"), "batch_no", "size", "sum_temperature")


SENSOR_COUNT_OR_TIME_BATCHES_SQL = "WITH " + _VALID_CTE + """,
r AS (SELECT *, floor(ts_ms / 5000.0)::BIGINT * 5000 AS ws,
             (row_number() OVER (PARTITION BY sensor_id, floor(ts_ms / 5000.0) ORDER BY ts_ms, recv_seq) - 1) // 10 AS b
      FROM v)
SELECT sensor_id, epoch_ms(ws) AS window_start, b::INTEGER AS batch_no, count(*) AS size,
       sum(temp)::BIGINT AS sum_temperature
FROM r GROUP BY sensor_id, ws, b
"""


def sensor_early_firing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within 5 s windows per sensor, the accumulated result every 10 readings and at the window end."""
    v, w = _in_windows(spark, base_dir, 5_000)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = v.select("sensor_id", "ws", F.row_number().over(w).alias("rn"),
                 F.count(F.lit(1)).over(Window.partitionBy("sensor_id", "ws")).alias("cnt"),
                 F.sum("temp").over(run).cast("long").alias("sum_temperature"))
    fired = x.where((F.col("rn") % 10 == 0) | (F.col("rn") == F.col("cnt")))
    return fired.select("sensor_id", ms_to_ts("ws").alias("window_start"),
                        F.floor((F.col("rn") - 1) / 10).cast("int").alias("firing_no"),
                        F.col("rn").cast("long").alias("count"), "sum_temperature",
                        (F.col("rn") == F.col("cnt")).alias("final"))


SENSOR_EARLY_FIRING_SQL = "WITH " + _VALID_CTE + """,
r AS (SELECT sensor_id, floor(ts_ms / 5000.0)::BIGINT * 5000 AS ws,
             row_number() OVER w AS rn, count(*) OVER (PARTITION BY sensor_id, floor(ts_ms / 5000.0)) AS cnt,
             sum(temp) OVER w AS s
      FROM v WINDOW w AS (PARTITION BY sensor_id, floor(ts_ms / 5000.0) ORDER BY ts_ms, recv_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT sensor_id, epoch_ms(ws) AS window_start, ((rn - 1) // 10)::INTEGER AS firing_no, rn AS count,
       s::BIGINT AS sum_temperature, rn = cnt AS final
FROM r WHERE rn % 10 = 0 OR rn = cnt
"""


def sensor_per_row_firing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading fires its 5 s window and clears it: one output per reading."""
    v, w = _in_windows(spark, base_dir, 5_000)
    return v.select("sensor_id", ms_to_ts("ws").alias("window_start"), "recv_seq", F.col("temp").alias("temperature"),
                    F.row_number().over(w).cast("long").alias("position"))


SENSOR_PER_ROW_FIRING_SQL = "WITH " + _VALID_CTE + """
SELECT sensor_id, epoch_ms(floor(ts_ms / 5000.0)::BIGINT * 5000) AS window_start, recv_seq, temp AS temperature,
       row_number() OVER (PARTITION BY sensor_id, floor(ts_ms / 5000.0) ORDER BY ts_ms, recv_seq) AS position
FROM v
"""


def sensor_evicting_max(spark: SparkSession, base_dir: str, n: int = 5, keep_ms: int = 300_000) -> DataFrame:
    """Every 5 readings of a sensor, the maximum of those within 5 minutes of the newest."""
    v = with_running(_valid(spark, base_dir), ["sensor_id"], ["ts_ms", "recv_seq"], [("_rn", "count", None)],
                     chunk=_hour(spark))
    g = v.withColumn("group_no", F.floor((F.col("_rn") - 1) / n).cast("long"))
    a = g.groupBy("sensor_id", "group_no").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("ts_ms", "recv_seq")).alias("_new"),
        F.collect_list(F.struct("ts_ms", "temp")).alias("_rows"))
    a = a.where(F.col("_n") == n).withColumn(
        "_kept", F.filter("_rows", lambda r: r["ts_ms"] > F.col("_new.ts_ms") - F.lit(keep_ms)))
    return a.select("sensor_id", "group_no", F.col("_new.recv_seq").alias("last_seq"),
                    F.size("_kept").cast("int").alias("kept"),
                    F.array_max(F.transform("_kept", lambda r: r["temp"])).alias("max_temperature"))


SENSOR_EVICTING_MAX_SQL = "WITH " + _VALID_CTE + """,
r AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, recv_seq) - 1) // 5 AS group_no FROM v),
g AS (SELECT *, count(*) OVER (PARTITION BY sensor_id, group_no) AS n,
             max(ts_ms) OVER (PARTITION BY sensor_id, group_no) AS newest,
             arg_max(recv_seq, (ts_ms, recv_seq)) OVER (PARTITION BY sensor_id, group_no) AS last_seq FROM r)
SELECT sensor_id, group_no, last_seq, count(*)::INTEGER AS kept, max(temp) AS max_temperature
FROM g WHERE n = 5 AND ts_ms > newest - 300000 GROUP BY sensor_id, group_no, last_seq
"""


def sensor_window_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings of each 1 s window per sensor, as ordered lists."""
    v = _valid(spark, base_dir).withColumn("ws", floor_to("ts_ms", 1_000))
    g = v.groupBy("sensor_id", "ws").agg(F.sort_array(F.collect_list(F.struct("ts_ms", "recv_seq", "temp"))).alias("l"))
    return g.select("sensor_id", ms_to_ts("ws").alias("window_start"), ms_to_ts(F.col("ws") + 1_000).alias("window_end"),
                    F.transform("l", lambda r: r["temp"]).alias("temperatures"),
                    F.transform("l", lambda r: r["recv_seq"]).alias("seqs"))


SENSOR_WINDOW_LISTS_SQL = "WITH " + _VALID_CTE + """
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 1000) AS window_end,
       list(temp ORDER BY ts_ms, recv_seq) AS temperatures, list(recv_seq ORDER BY ts_ms, recv_seq) AS seqs
FROM (SELECT *, floor(ts_ms / 1000.0)::BIGINT * 1000 AS ws FROM v) GROUP BY sensor_id, ws
"""


def sensor_window_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, maximum and count per sensor and 1-minute tumbling window."""
    v = _valid(spark, base_dir).withColumn("ws", floor_to("ts_ms", MINUTE_MS))
    g = v.groupBy("sensor_id", "ws").agg(F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temperature"),
                                         F.max("temp").alias("max_temperature"))
    return g.select("sensor_id", ms_to_ts("ws").alias("window_start"),
                    ms_to_ts(F.col("ws") + MINUTE_MS).alias("window_end"), "readings", "min_temperature",
                    "max_temperature")


SENSOR_WINDOW_EXTREMES_SQL = "WITH " + _VALID_CTE + """
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, count(*) AS readings,
       min(temp) AS min_temperature, max(temp) AS max_temperature
FROM (SELECT *, floor(ts_ms / 60000.0)::BIGINT * 60000 AS ws FROM v) GROUP BY sensor_id, ws
"""


def sensor_moving_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the maximum over it and the 10 before, and the count over it and the 5 before."""
    x = with_lags(_valid(spark, base_dir), ["sensor_id"], ["ts_ms", "recv_seq"], ["temp"], n=10, chunk=_hour(spark))
    mx = F.greatest(F.col("temp"), *[F.col(f"temp_prev{i}") for i in range(1, 11)])
    cnt = F.lit(1)
    for i in range(1, 6):
        cnt = cnt + F.col(f"temp_prev{i}").isNotNull().cast("int")
    return x.select("sensor_id", "recv_seq", "ts_ms", F.col("temp").alias("temperature"),
                    mx.alias("max_last_11"), cnt.cast("int").alias("count_last_6"))


SENSOR_MOVING_STATS_SQL = "WITH " + _VALID_CTE + """
SELECT sensor_id, recv_seq, ts_ms, temp AS temperature,
       max(temp) OVER (PARTITION BY sensor_id ORDER BY ts_ms, recv_seq ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
         AS max_last_11,
       (count(*) OVER (PARTITION BY sensor_id ORDER BY ts_ms, recv_seq ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))::INTEGER
         AS count_last_6
FROM v
"""


def sensor_range_sum(spark: SparkSession, base_dir: str, range_ms: int = 5_000, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Per reading, the sum and count of the sensor's readings over the last 5 s, bounds included.

    Rows are windowed per (sensor, hour); the readings of an hour's last 5 s are
    copied into the next hour as context rows, so each hour is self-contained.
    """
    chunk_ms = max(chunk_width(spark, chunk_ms), 2 * range_ms)
    v = _valid(spark, base_dir).withColumn("_c", time_chunk("ts_ms", chunk_ms)).withColumn("_own", F.lit(True))
    halo = (v.where(F.col("ts_ms") >= (F.col("_c") + 1) * F.lit(chunk_ms) - F.lit(range_ms))
             .withColumn("_c", F.col("_c") + 1).withColumn("_own", F.lit(False)))
    u = v.unionByName(halo)
    w = Window.partitionBy("sensor_id", "_c").orderBy("ts_ms").rangeBetween(-range_ms, 0)
    x = u.select("sensor_id", "recv_seq", "ts_ms", "_own", F.sum("temp").over(w).cast("long").alias("sum_5s"),
                 F.count(F.lit(1)).over(w).alias("n_5s"))
    return x.where("_own").drop("_own")


SENSOR_RANGE_SUM_SQL = "WITH " + _VALID_CTE + """
SELECT sensor_id, recv_seq, ts_ms,
       sum(temp) OVER w::BIGINT AS sum_5s, count(*) OVER w AS n_5s
FROM v WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms RANGE BETWEEN 5000 PRECEDING AND CURRENT ROW)
"""


def sensor_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest valid temperature of each sensor."""
    return _valid(spark, base_dir).groupBy("sensor_id").agg(F.max("temp").alias("max_temperature"),
                                                            F.min("temp").alias("min_temperature"))


SENSOR_MIN_MAX_SQL = "WITH " + _VALID_CTE + """
SELECT sensor_id, max(temp) AS max_temperature, min(temp) AS min_temperature FROM v GROUP BY sensor_id
"""


def sensor_top2_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two highest readings of each sensor (a local top 2 is kept before the shuffle)."""
    v = _valid(spark, base_dir)
    w = Window.partitionBy("sensor_id").orderBy(F.col("temp").desc(), "ts_ms", "recv_seq")
    r = v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    return r.select("sensor_id", F.col("rank").cast("int"), F.col("temp").alias("temperature"), "recv_seq")


SENSOR_TOP2_READINGS_SQL = "WITH " + _VALID_CTE + """
SELECT sensor_id, rank::INTEGER AS rank, temp AS temperature, recv_seq
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY temp DESC, ts_ms, recv_seq) AS rank FROM v)
WHERE rank <= 2
"""


def sensor_silence_alert(spark: SparkSession, base_dir: str, silence_ms: int = 600_000) -> DataFrame:
    """Sensors that send no valid reading for 10 minutes of event time.

    Every reading re-arms a timer ``silence_ms`` ahead; a timer that is not
    re-armed before it is due fires one alert per silent stretch (a reading at
    exactly the due time comes too late).  After a sensor's last reading its
    timer fires too, with no ``resumed_ms``.
    """
    v = _valid(spark, base_dir)
    x = with_lags(v, ["sensor_id"], ["ts_ms", "recv_seq"], ["ts_ms", "recv_seq"], lead=True, chunk=_hour(spark))
    quiet = x.where(F.col("ts_ms_next1").isNull() | (F.col("ts_ms_next1") - F.col("ts_ms") >= silence_ms))
    return quiet.select("sensor_id", F.col("recv_seq").alias("last_seq"), F.col("ts_ms").alias("last_ms"),
                        (F.col("ts_ms") + silence_ms).alias("alert_ms"), F.col("ts_ms_next1").alias("resumed_ms"))


SENSOR_SILENCE_ALERT_SQL = "WITH " + _VALID_CTE + """,
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, recv_seq) AS next_ms FROM v)
SELECT sensor_id, recv_seq AS last_seq, ts_ms AS last_ms, ts_ms + 600000 AS alert_ms, next_ms AS resumed_ms
FROM n WHERE next_ms IS NULL OR next_ms - ts_ms >= 600000
"""


def sensor_minute_series(spark: SparkSession, base_dir: str, hold_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """One temperature per sensor and full minute: that of the latest reading, as long as it is under ten minutes old.

    Only the last reading before each full minute can count, so the readings are
    thinned out to those before they are spread over the minutes they may fill.
    """
    reading = F.struct("ts_ms", "recv_seq", "temp")
    first = floor_to(F.col("ts_ms") + (MINUTE_MS - 1), MINUTE_MS)
    last = _valid(spark, base_dir).groupBy("sensor_id", first.alias("first")).agg(F.max(reading).alias("r"))
    minutes = F.sequence("first", floor_to(F.col("r.ts_ms") + (hold_ms - 1), MINUTE_MS), F.lit(MINUTE_MS).cast("long"))
    s = last.select("sensor_id", "r", F.explode(minutes).alias("m")).groupBy("sensor_id", "m").agg(F.max("r").alias("r"))
    return s.select("sensor_id", ms_to_ts("m").alias("minute"), F.col("r.temp").alias("temperature"), (F.col("m") - F.col("r.ts_ms")).alias("age_ms"))


SENSOR_MINUTE_SERIES_SQL = "WITH " + _VALID_CTE + """,
m AS (SELECT *, (ts_ms + 59999) // 60000 * 60000 + i * 60000 AS m FROM v, range(10) t(i))
SELECT DISTINCT ON (sensor_id, m) sensor_id, epoch_ms(m) AS minute, temp AS temperature, m - ts_ms AS age_ms
FROM m WHERE m - ts_ms < 600000 ORDER BY sensor_id, m, ts_ms DESC, recv_seq DESC
"""
