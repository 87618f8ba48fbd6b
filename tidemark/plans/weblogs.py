"""Jobs over the web access log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import HOUR_MS, MINUTE_MS, floor_to, long_to_ipv4, ms_to_ts
from tidemark.operators.alerts import ttl_runs
from tidemark.operators.resources import fetch_many
from tidemark.operators.sequence import chunk_width, positions, time_chunk, with_busy_apart, with_running, with_segments
from tidemark.operators.windows import hop_windows
from tidemark.session import enough_tasks, written
from tidemark.sources.feeds import behavior_once
from tidemark.sources.tables import read_table


def _logs(spark, base_dir):
    return read_table(spark, base_dir, "web_logs")


def user_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Sessions per logged-in user, split where the gap to the previous hit exceeds 30 minutes.

    The previous hit and the running session number come from the chunked
    per-key scan, so one very active user does not end up in one task.
    """
    w = _logs(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id", "event_time", "url")
    chunk = time_chunk("event_time", chunk_width(spark, HOUR_MS))
    x = with_segments(w, ["user_id"], ["event_time"], ["event_time"],
                      lambda p, c: c["event_time"] - p["event_time"] > gap_ms, chunk=chunk, name="_session")
    per_url = x.groupBy("user_id", "_session", "url").agg(F.count(F.lit(1)).alias("n"),
                                                          F.min("event_time").alias("lo"),
                                                          F.max("event_time").alias("hi"))
    s = per_url.groupBy("user_id", "_session").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                                   F.sum("n").alias("hits"), F.count("url").alias("pages"))
    return s.select("user_id", ms_to_ts("lo").alias("session_start"), ms_to_ts(F.col("hi") + gap_ms).alias("session_end"),
                    F.col("hits").cast("long"), "pages")


USER_SESSIONS_SQL = """
WITH w AS (SELECT user_id, event_time, url,
                  CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                         OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > 1800000
                       THEN 1 ELSE 0 END AS new
           FROM web_logs WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM w)
SELECT user_id, epoch_ms(min(event_time)) AS session_start, epoch_ms(max(event_time) + 1800000) AS session_end,
       count(*) AS hits, count(DISTINCT url) AS pages
FROM s GROUP BY user_id, sid
"""


def concurrent_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """For every hour, how many sessions are open in it, and the greatest number open at one instant.

    Sessions become changes of the number open, summed per instant.  The running
    sum over all instants goes minute by minute, so no task gets a whole hour.
    """
    sessions = written(user_sessions(spark, base_dir, gap_ms).select(
        F.unix_millis("session_start").alias("lo"), F.unix_millis("session_end").alias("hi")), "sessions")
    spans = F.sequence(floor_to("lo", HOUR_MS), floor_to(F.col("hi") - 1, HOUR_MS), F.lit(HOUR_MS).cast("long"))
    hours = sessions.select(F.explode(spans).alias("hour")).groupBy("hour").agg(F.count("*").alias("sessions"))
    opened, closed = F.struct(F.col("lo").alias("at"), F.lit(1).alias("d")), F.struct(F.col("hi").alias("at"), F.lit(-1).alias("d"))
    changes = (sessions.select(F.inline(F.array(opened, closed)))
               .unionByName(hours.select(F.col("hour").alias("at"), F.lit(0).alias("d")))  # sessions open from before count from here
               .groupBy("at").agg(F.sum("d").alias("d")).withColumn("all", F.lit(0)))
    level = with_running(changes, ["all"], ["at"], [("open", "sum", "d")], chunk=time_chunk("at", chunk_width(spark, MINUTE_MS)))
    peaks = level.groupBy(floor_to("at", HOUR_MS).alias("hour")).agg(F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("top"))
    return hours.join(peaks, "hour").select(ms_to_ts("hour").alias("hour"), "sessions", F.col("top.open").alias("peak"),
                                            ms_to_ts(-F.col("top.before")).alias("peak_at"))


CONCURRENT_SESSIONS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
h AS (SELECT unnest(generate_series(date_trunc('hour', session_start), session_end - INTERVAL 1 MILLISECOND, INTERVAL 1 HOUR)) AS hour,
             session_start FROM s),
n AS (SELECT hour, count(*) AS sessions FROM h GROUP BY hour),
p AS (SELECT DISTINCT hour, greatest(hour, session_start) AS t FROM h),
o AS (SELECT hour, t, count(*) AS open FROM p JOIN s ON session_start <= t AND t < session_end GROUP BY hour, t)
SELECT DISTINCT ON (hour) hour, sessions, open AS peak, t AS peak_at FROM o JOIN n USING (hour) ORDER BY hour, open DESC, t
"""


def page_transitions(spark: SparkSession, base_dir: str, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """How often, and by how many users, one kind of page follows another within a session.

    Sessions are those of :func:`user_sessions`; they lead from ``(start)`` to
    ``(end)``.  A line that starts a session also ends its user's session before.
    """
    parts = F.filter(F.split(F.substring_index("url", "?", 1), "/"), lambda p: p != "")
    page = F.lower(F.coalesce(F.try_element_at(parts, F.lit(1)), F.lit("/")))
    order = ["event_time", "method", "url"]
    lines = _logs(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id", *order, page.alias("page"))
    x = with_segments(lines, ["user_id"], order, ["event_time", "page"], lambda p, c: c["event_time"] - p["event_time"] > gap_ms,
                      chunk=time_chunk("event_time", chunk_width(spark, HOUR_MS)))

    def move(a, b):
        return F.struct(a.alias("from_page"), b.alias("to_page"))
    before, start, end = F.col("page_prev1"), F.lit("(start)"), F.lit("(end)")
    moves = F.when(F.col("_start") == 0, F.array(move(before, F.col("page")))).when(
        before.isNull(), F.array(move(start, F.col("page")))).otherwise(F.array(move(before, end), move(start, F.col("page"))))
    last = lines.groupBy("user_id").agg(F.max_by("page", F.struct(*order)).alias("from_page")).withColumn("to_page", end)
    per_user = x.select("user_id", F.inline(moves)).unionByName(last).groupBy("from_page", "to_page", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count("*").alias("users"))


PAGE_TRANSITIONS_SQL = """
WITH w AS (SELECT user_id, event_time, method, url,
                  lower(coalesce(list_filter(string_split(split_part(url, '?', 1), '/'), lambda x: x <> '')[1], '/')) AS page
           FROM web_logs WHERE user_id IS NOT NULL),
l AS (SELECT user_id, page, event_time - lag(event_time) OVER o AS since, lead(event_time) OVER o - event_time AS till,
             lag(page) OVER o AS before FROM w WINDOW o AS (PARTITION BY user_id ORDER BY event_time, method, url)),
m AS (SELECT user_id, CASE WHEN since <= 1800000 THEN before ELSE '(start)' END AS from_page, page AS to_page FROM l
      UNION ALL SELECT user_id, page, '(end)' FROM l WHERE till IS NULL OR till > 1800000)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users FROM m GROUP BY from_page, to_page
"""


def web_log_line_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access-log line numbered consecutively from 0 in a total order (zip with index).

    Range partitioning plus per-partition offsets; no single-partition window.
    """
    order = ["event_time", "ip", "user_id", "method", "url", "ip_num"]
    p = positions(_logs(spark, base_dir), [], order, name="_pos")
    return p.select((F.col("_pos") - 1).alias("line_no"), *order)


WEB_LOG_LINE_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY event_time NULLS FIRST, ip NULLS FIRST, user_id NULLS FIRST, method NULLS FIRST,
                          url NULLS FIRST, ip_num NULLS FIRST) - 1 AS line_no,
       event_time, ip, user_id, method, url, ip_num
FROM web_logs
"""


def web_log_ip_from_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric addresses rendered as dotted IPv4 text from their low 32 bits, with line counts."""
    g = _logs(spark, base_dir).where(F.col("ip_num").isNotNull()).groupBy("ip_num").agg(F.count(F.lit(1)).alias("lines"))
    return g.select("ip_num", long_to_ipv4("ip_num").alias("address"), "lines")


WEB_LOG_IP_FROM_NUMBER_SQL = """
SELECT ip_num, concat_ws('.', (ip_num >> 24) & 255, (ip_num >> 16) & 255, (ip_num >> 8) & 255, ip_num & 255) AS address,
       count(*) AS lines
FROM web_logs WHERE ip_num IS NOT NULL GROUP BY ip_num
"""

ROUTES = ["all", "api", "static", "write", "page"]


def routed_logs(logs: DataFrame) -> DataFrame:
    """Each line once per route it belongs to; routes overlap and 'all' takes every line."""
    url, m = F.col("url"), F.upper(F.col("method"))
    api, static = url.startswith("/api/"), url.startswith("/static/")
    routes = F.array_compact(F.array(
        F.lit("all"), F.when(api, "api"), F.when(static, "static"),
        F.when(m.isin("POST", "PUT", "DELETE"), "write"),
        F.when(~F.coalesce(api, F.lit(False)) & ~F.coalesce(static, F.lit(False)), "page")))
    return logs.select(F.explode(routes).alias("route"), "event_time", "ip", "method", "url")


def route_web_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-log lines written to one output folder per route (see :func:`routed_logs`), and read back."""
    return written(routed_logs(_logs(spark, base_dir)), "routes", partition_by=("route",))


ROUTE_WEB_LOGS_SQL = """
SELECT 'all' AS route, event_time, ip, method, url FROM web_logs
UNION ALL SELECT 'api', event_time, ip, method, url FROM web_logs WHERE starts_with(url, '/api/')
UNION ALL SELECT 'static', event_time, ip, method, url FROM web_logs WHERE starts_with(url, '/static/')
UNION ALL SELECT 'write', event_time, ip, method, url FROM web_logs WHERE upper(method) IN ('POST', 'PUT', 'DELETE')
UNION ALL SELECT 'page', event_time, ip, method, url FROM web_logs
  WHERE NOT starts_with(url, '/api/') AND NOT starts_with(url, '/static/')
"""


def url_path_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """URL paths split into their non-empty segments, one row per segment (a lateral outer join)."""
    path = F.substring_index(F.col("url"), "?", 1)
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    x = _logs(spark, base_dir).select("url", F.posexplode_outer(segs).alias("p", "segment"))
    return x.select("url", (F.col("p") + 1).cast("int").alias("position"), "segment")


URL_PATH_SEGMENTS_SQL = """
WITH s AS (SELECT url, list_filter(string_split(split_part(url, '?', 1), '/'), lambda x: x <> '') AS segs FROM web_logs)
SELECT url, i::INTEGER AS position, segs[i] AS segment FROM s, range(1, len(segs) + 1) t(i) WHERE len(segs) > 0
UNION ALL SELECT url, NULL, NULL FROM s WHERE len(segs) = 0
"""


def _ip_key(logs: DataFrame, dotted_only: bool) -> DataFrame:
    ip = F.trim(F.col("ip"))
    ok = ip.isNotNull() & (ip != "") & (ip != "-")
    if dotted_only:
        ok = ok & ip.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$")
    return logs.where(ok).withColumn("ip", ip)


def request_ttl_counter(spark: SparkSession, base_dir: str, ttl_ms: int = 1_000) -> DataFrame:
    """Per client address, a counter that restarts when the previous request is 1 s or more earlier.

    A busy address's requests at one instant are counted as one group of ``m`` (their order
    among themselves does not change the result), then expanded back to ``m`` rows.
    """
    logs = _logs(spark, base_dir)
    tasks = enough_tasks(logs)

    def count(requests: DataFrame, whole: bool) -> DataFrame:
        if whole:  # all that follows finds an address in one partition, where nothing is saved by grouping
            chunk_ms, g = None, requests.repartition(tasks, "ip").withColumn("m", F.lit(1))
        else:
            chunk_ms, g = chunk_width(spark, HOUR_MS), requests.groupBy("ip", "event_time").agg(F.count(F.lit(1)).alias("m"))
        x = ttl_runs(g, "ip", "event_time", ttl_ms, chunk_ms=chunk_ms)
        # Rows counted so far in the run: a running sum of the instant groups per (ip, run).
        x = with_running(x, ["ip", "_run"], ["event_time"], [("_upto", "sum", "m")], chunk=chunk_ms and time_chunk("event_time", chunk_ms))
        first = (F.col("_upto") - F.col("m") + 1).cast("long")
        return x.select("ip", "event_time", F.explode(F.sequence(first, first + F.col("m") - 1)).alias("counter"))

    return with_busy_apart(count, "ip", _ip_key(logs, True).select("ip", "event_time"), tasks=tasks)


REQUEST_TTL_COUNTER_SQL = """
WITH g AS (SELECT trim(ip) AS ip, event_time, count(*) AS m FROM web_logs
           WHERE regexp_full_match(trim(ip), '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= 1000
                     THEN 1 ELSE 0 END AS start FROM g WINDOW w AS (PARTITION BY ip ORDER BY event_time)),
r AS (SELECT *, sum(start) OVER (PARTITION BY ip ORDER BY event_time) AS run FROM f),
c AS (SELECT *, sum(m) OVER (PARTITION BY ip, run ORDER BY event_time) AS upto FROM r)
SELECT ip, event_time, (upto - m + k)::BIGINT AS counter FROM c, range(1, m + 1) t(k)
"""


def ip_request_counter_ttl(spark: SparkSession, base_dir: str, ttl_ms: int = 60_000) -> DataFrame:
    """Per client address, a counter whose 60 s expiry each request renews; a long pause resets it."""
    g = (_ip_key(_logs(spark, base_dir), False).groupBy("ip", "event_time")
         .agg(F.count(F.lit(1)).alias("m")))
    x = ttl_runs(g, "ip", "event_time", ttl_ms, chunk_ms=chunk_width(spark, HOUR_MS))
    stats = x.groupBy("ip").agg(F.sum("_start").alias("runs"), F.max("event_time").alias("last_ms"),
                                F.max(F.when(F.col("_start") == 1, F.col("event_time"))).alias("_last_start"))
    tail = (x.join(stats.select("ip", "_last_start"), "ip").where(F.col("event_time") >= F.col("_last_start"))
             .groupBy("ip").agg(F.sum("m").alias("value")))
    return stats.join(tail, "ip").select("ip", F.col("value").cast("long"), "last_ms",
                                         ms_to_ts(F.col("last_ms") + ttl_ms).alias("expires_at"),
                                         F.col("runs").cast("long"))


IP_REQUEST_COUNTER_TTL_SQL = """
WITH g AS (SELECT trim(ip) AS ip, event_time FROM web_logs WHERE trim(ip) <> '' AND trim(ip) <> '-'),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= 60000
                     THEN 1 ELSE 0 END AS start FROM g WINDOW w AS (PARTITION BY ip ORDER BY event_time)),
s AS (SELECT ip, sum(start) AS runs, max(event_time) AS last_ms,
             max(CASE WHEN start = 1 THEN event_time END) AS ls FROM f GROUP BY ip)
SELECT s.ip, count(*) AS value, s.last_ms, epoch_ms(s.last_ms + 60000) AS expires_at, s.runs::BIGINT AS runs
FROM s JOIN g ON g.ip = s.ip AND g.event_time >= s.ls GROUP BY s.ip, s.last_ms, s.runs
"""


def _window_join(spark, base_dir, size_ms: int, slide_ms: int) -> DataFrame:
    b = behavior_once(read_table(spark, base_dir, "user_behavior")).where(
        F.col("ts_ms").isNotNull() & F.col("user_id").isNotNull())
    logs = _logs(spark, base_dir).where(F.col("user_id").isNotNull())
    left = hop_windows(b.select("user_id", "src_partition", "src_offset", "item_id", "ts_ms"), "ts_ms",
                       size_ms, slide_ms, name="_ws")
    right = hop_windows(logs.select("user_id", "event_time", "url"), "event_time", size_ms, slide_ms, name="_ws")
    j = left.join(right, ["user_id", "_ws"])
    return j.select(ms_to_ts("_ws").alias("window_start"), "user_id", "src_partition", "src_offset", "item_id",
                    ms_to_ts("event_time").alias("log_time"), "url")


def behavior_log_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a user's behaviour rows and log lines in the same 1-minute tumbling window."""
    return _window_join(spark, base_dir, MINUTE_MS, MINUTE_MS)


BEHAVIOR_LOG_WINDOW_JOIN_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior WHERE ts_ms IS NOT NULL)
SELECT epoch_ms(floor(b.ts_ms / 60000.0)::BIGINT * 60000) AS window_start, b.user_id, b.src_partition, b.src_offset,
       b.item_id, epoch_ms(l.event_time) AS log_time, l.url
FROM b JOIN web_logs l ON l.user_id = b.user_id AND floor(b.ts_ms / 60000.0) = floor(l.event_time / 60000.0)
"""


def behavior_log_sliding_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same pairs over 2-minute windows sliding by 1 minute, once per shared window."""
    return _window_join(spark, base_dir, 2 * MINUTE_MS, MINUTE_MS)


BEHAVIOR_LOG_SLIDING_JOIN_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior
           WHERE ts_ms IS NOT NULL AND user_id IS NOT NULL),
bw AS (SELECT *, (floor(ts_ms / 60000.0)::BIGINT - i) * 60000 AS ws FROM b, range(2) t(i)),
lw AS (SELECT *, (floor(event_time / 60000.0)::BIGINT - i) * 60000 AS ws FROM web_logs, range(2) t(i)
       WHERE user_id IS NOT NULL)
SELECT epoch_ms(bw.ws) AS window_start, bw.user_id, bw.src_partition, bw.src_offset, bw.item_id,
       epoch_ms(lw.event_time) AS log_time, lw.url
FROM bw JOIN lw ON lw.user_id = bw.user_id AND lw.ws = bw.ws
"""


STORED_TITLE = T.StructType([T.StructField("title", T.StringType())])


def item_page_report(logs: DataFrame, open_store: Callable, batch_size: int = 500) -> DataFrame:
    """Hits and visitors of each product's page, with the title that the key-value store holds.

    ``open_store`` gives a client as :func:`tidemark.operators.resources.fetch_many` takes it.
    """
    parts = F.filter(F.split(F.substring_index("url", "?", 1), "/"), lambda p: p != "")
    number = F.try_element_at(parts, F.lit(2))
    item = F.when(number.rlike("^[0-9]+$"), number.try_cast("long"))
    hits = logs.where(F.lower(F.try_element_at(parts, F.lit(1))) == "item").select(item.alias("item_id"), "user_id").where("item_id is not null")
    # Per user first, so that no task gets all lines of a popular item.
    per_user = hits.groupBy("item_id", "user_id").agg(F.count("*").alias("n"))
    pages = written(per_user.groupBy("item_id").agg(F.sum("n").alias("hits"), F.count("user_id").alias("visitors")), "item_pages")
    titles = fetch_many(pages.select("item_id"), "item_id", open_store, STORED_TITLE, batch_size)
    return pages.join(titles, "item_id").select("item_id", "hits", "visitors", "known", "title")
