"""Jobs over the click-and-purchase behaviour topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import DAY_MS, HOUR_MS, floor_to, lower_trim, ms_to_ts, utc_date
from tidemark.operators.sequence import chunk_width, time_chunk, with_lags, with_running
from tidemark.operators.windows import hop_count, window_bounds, with_stretches
from tidemark.session import enough_tasks, written
from tidemark.sources.feeds import MESSAGE_POSITION, behavior_once
from tidemark.sources.tables import read_table

BEHAVIORS = ["pv", "cart", "fav", "buy"]


def _behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def hot_items_from(messages: DataFrame) -> DataFrame:
    """Page views per item in 5-minute windows sliding by 30 s (every valid row counts).

    Messages move once, to the item and the stretch of time in which their windows start;
    copies are found there and the windows counted.
    """
    stretch_ms = max(chunk_width(messages.sparkSession, HOUR_MS), 600_000)
    valid = messages.where(F.col("ts_ms").isNotNull() & F.col("item_id").isNotNull()).select(
        *MESSAGE_POSITION, "item_id", floor_to("ts_ms", 30_000).alias("ts_ms"))
    once = behavior_once(with_stretches(valid, "ts_ms", 300_000, 30_000, stretch_ms), "item_id", "stretch", tasks=enough_tasks(messages))
    return hop_count(once, "ts_ms", 300_000, 30_000, ["item_id"], stretch_ms=stretch_ms)


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: page-view count per item in every 5-minute window sliding by 30 s."""
    return hot_items_from(_behavior(spark, base_dir))


HOT_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) item_id, ts_ms FROM user_behavior),
w AS (SELECT item_id, (floor(ts_ms / 30000.0)::BIGINT - i) * 30000 AS ws
      FROM b, range(10) t(i) WHERE ts_ms IS NOT NULL AND item_id IS NOT NULL)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, item_id, count(*) AS pv
FROM w GROUP BY ws, item_id
"""


def pv_uv_from(messages: DataFrame, size_ms: int = 300_000) -> DataFrame:
    """Page views and exact distinct visitors per tumbling window, with no grouping key.

    Counting first per (window, user) keeps the distinct count exact while the
    heavy lifting stays in partial aggregates.
    """
    b = behavior_once(messages).where(F.col("ts_ms").isNotNull())
    per_user = (b.select(floor_to("ts_ms", size_ms).alias("ws"), "user_id")
                 .groupBy("ws", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("ws").agg(F.sum("n").alias("pv"), F.count("user_id").alias("uv"))
            .select(*window_bounds("ws", size_ms), "pv", "uv"))


def pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and exact distinct visitors per 5-minute tumbling window, no key."""
    return pv_uv_from(_behavior(spark, base_dir))


PV_UV_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) user_id, ts_ms FROM user_behavior)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, count(*) AS pv,
       count(DISTINCT user_id) AS uv
FROM (SELECT user_id, floor(ts_ms / 300000.0)::BIGINT * 300000 AS ws FROM b WHERE ts_ms IS NOT NULL)
GROUP BY ws
"""


def window_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 items by page views within each 10-minute tumbling window."""
    b = behavior_once(_behavior(spark, base_dir))
    pv = b.where((lower_trim("behavior") == "pv") & F.col("ts_ms").isNotNull() & F.col("item_id").isNotNull())
    counts = (pv.select(floor_to("ts_ms", 600_000).alias("ws"), "item_id")
                .groupBy("ws", "item_id").agg(F.count(F.lit(1)).alias("pv")))
    w = Window.partitionBy("ws").orderBy(F.col("pv").desc(), F.col("item_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    return ranked.select(*window_bounds("ws", 600_000), F.col("rank").cast("int"), "item_id", "pv")


WINDOW_TOP_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior),
c AS (SELECT floor(ts_ms / 600000.0)::BIGINT * 600000 AS ws, item_id, count(*) AS pv FROM b
      WHERE lower(trim(behavior)) = 'pv' AND ts_ms IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY pv DESC, item_id) AS rank FROM c)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 600000) AS window_end, rank::INTEGER AS rank, item_id, pv
FROM r WHERE rank <= 3
"""


def cumulative_daily_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulating windows from UTC midnight growing by one hour up to a day.

    One aggregate per (day, user) gives the user's first hour and rows per hour.
    Each user then adds one row to each of the day's 24 windows, and these are
    summed, so hours without rows still produce their window.
    """
    messages = _behavior(spark, base_dir)
    b = behavior_once(messages).where(F.col("ts_ms").isNotNull())
    day = floor_to("ts_ms", DAY_MS)
    b = b.select("user_id", day.alias("day"), F.floor((F.col("ts_ms") - day) / F.lit(HOUR_MS)).cast("int").alias("h"))
    b = b.repartition(enough_tasks(messages), "day", "user_id")
    per_user = b.groupBy("day", "user_id").agg(F.min("h").alias("first"), *[F.count_if(F.col("h") == h).alias(f"n{h}") for h in range(24)])
    # Running totals of the 24 counts, as an array.
    upto = F.aggregate(F.array(*[F.col(f"n{h}") for h in range(24)]), F.array().cast("array<bigint>"),
                       lambda done, n: F.array_append(done, n + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))
    known = F.col("user_id").isNotNull()
    ends = per_user.select("day", known.alias("known"), "first", F.posexplode(upto).alias("h", "n")).where("n > 0")
    days = ends.groupBy("day", "h").agg(F.sum("n").alias("rows"), F.count_if(F.col("known") & (F.col("first") <= F.col("h"))).alias("users"))
    return days.select(ms_to_ts("day").alias("window_start"), ms_to_ts(F.col("day") + (F.col("h") + 1) * F.lit(HOUR_MS)).alias("window_end"),
                       F.col("rows").cast("long"), F.col("users").cast("long"))


CUMULATIVE_DAILY_TRAFFIC_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) user_id, ts_ms FROM user_behavior),
v AS (SELECT user_id, ts_ms, floor(ts_ms / 86400000.0)::BIGINT * 86400000 AS d FROM b WHERE ts_ms IS NOT NULL),
g AS (SELECT DISTINCT d, k FROM v, range(1, 25) t(k))
SELECT epoch_ms(g.d) AS window_start, epoch_ms(g.d + g.k * 3600000) AS window_end,
       count(v.ts_ms) AS rows, count(DISTINCT v.user_id) AS users
FROM g JOIN v ON v.d = g.d AND v.ts_ms < g.d + g.k * 3600000
GROUP BY g.d, g.k
"""


def daily_category_counts_utc8(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per category and behaviour for each calendar day at UTC+8 (offset tumbling days)."""
    b = behavior_once(_behavior(spark, base_dir))
    v = (b.withColumn("behavior", lower_trim("behavior"))
          .where(F.col("ts_ms").isNotNull() & F.col("category_id").isNotNull() & F.col("behavior").isin(BEHAVIORS)))
    return (v.groupBy(utc_date("ts_ms", 8 * HOUR_MS).alias("day"), "category_id", "behavior")
             .agg(F.count(F.lit(1)).alias("n")))


DAILY_CATEGORY_COUNTS_UTC8_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
SELECT CAST(epoch_ms(ts_ms + 28800000) AS DATE) AS day, category_id, lower(trim(behavior)) AS behavior,
       count(*) AS n
FROM b WHERE ts_ms IS NOT NULL AND category_id IS NOT NULL
  AND lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')
GROUP BY 1, 2, 3
"""


def hourly_behavior_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grouping sets inside each UTC hour; the hour itself is never rolled up."""
    b = behavior_once(_behavior(spark, base_dir)).where(F.col("ts_ms").isNotNull())
    v = b.select(floor_to("ts_ms", HOUR_MS).alias("ws"), "category_id", lower_trim("behavior").alias("behavior"))
    sets = [["ws", "category_id", "behavior"], ["ws", "category_id"], ["ws", "behavior"], ["ws"]]
    g = v.groupingSets(sets, "ws", "category_id", "behavior").agg(
        (F.lit(3) - F.lit(2) * F.grouping("category_id") - F.grouping("behavior")).cast("int")
        .alias("grouping_level"),
        F.count(F.lit(1)).alias("n"))
    return g.select(ms_to_ts("ws").alias("window_start"), "grouping_level", "category_id", "behavior", "n")


HOURLY_BEHAVIOR_SUBTOTALS_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior),
v AS (SELECT floor(ts_ms / 3600000.0)::BIGINT * 3600000 AS ws, category_id, lower(trim(behavior)) AS behavior
      FROM b WHERE ts_ms IS NOT NULL)
SELECT epoch_ms(ws) AS window_start, (3 - GROUPING(category_id, behavior))::INTEGER AS grouping_level,
       category_id, behavior, count(*) AS n
FROM v GROUP BY GROUPING SETS ((ws, category_id, behavior), (ws, category_id), (ws, behavior), (ws))
"""


def late_rows_from(messages: DataFrame, size_ms: int = 300_000, delay_ms: int = 30_000,
                   allowed_ms: int = 5_000, chunk_ms: int = 60_000) -> DataFrame:
    """Rows a tumbling window with a bounded-delay watermark and allowed lateness drops.

    The watermark seen by a row is the largest event time among rows that
    arrived strictly before it, less the delay and 1 ms.  The running maximum
    over arrival order is computed per arrival chunk plus a carried maximum of
    the earlier chunks, so the whole feed is never ordered in one task.
    """
    b = behavior_once(messages).where(F.col("ts_ms").isNotNull())
    b = b.withColumn("_arr_chunk", time_chunk(F.unix_millis("ingest_ts"), chunk_ms))
    seen = with_running(b, [], ["ingest_ts", "src_partition", "src_offset"],
                        [("_max_before", "max", "ts_ms")], chunk="_arr_chunk", exclusive=True)
    ws = floor_to("ts_ms", size_ms)
    wm = F.col("_max_before") - F.lit(delay_ms + 1)
    late = (seen.withColumn("_ws", ws).withColumn("_wm", wm)
                .where(F.col("_wm").isNotNull()
                       & (F.col("_ws") + F.lit(size_ms - 1 + allowed_ms) <= F.col("_wm"))))
    return late.select("src_partition", "src_offset", "item_id", "ts_ms",
                       ms_to_ts("_ws").alias("window_start"), ms_to_ts("_wm").alias("watermark"),
                       (F.col("_wm") - (F.col("_ws") + F.lit(size_ms))).alias("lateness_ms"))


def late_rows_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour rows a 5-minute window (30 s watermark, 5 s lateness) would drop, written to a quarantine table."""
    return written(late_rows_from(_behavior(spark, base_dir), chunk_ms=chunk_width(spark, 60_000)), "late_rows")


LATE_ROWS_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior WHERE ts_ms IS NOT NULL),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY ingest_ts, src_partition, src_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30001 AS wm,
             floor(ts_ms / 300000.0)::BIGINT * 300000 AS ws FROM d)
SELECT src_partition, src_offset, item_id, ts_ms, epoch_ms(ws) AS window_start, epoch_ms(wm) AS watermark,
       wm - (ws + 300000) AS lateness_ms
FROM w WHERE wm IS NOT NULL AND ws + 300000 - 1 + 5000 <= wm
"""


def dedupe_behavior_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every behaviour message once: copies share their topic position."""
    return behavior_once(_behavior(spark, base_dir))


DEDUPE_BEHAVIOR_MESSAGES_SQL = """
SELECT DISTINCT ON (src_partition, src_offset) user_id, item_id, category_id, behavior, ts_ms, src_partition,
       src_offset, ingest_ts::TIMESTAMP AS ingest_ts
FROM user_behavior
"""


def user_set_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set and bag union, intersection and difference of cart users and buy users.

    Each user's multiplicity on both sides is counted in one aggregation, and
    the six results follow from the two counts, so no set operator shuffles the
    inputs again.
    """
    b = behavior_once(_behavior(spark, base_dir)).withColumn("b", lower_trim("behavior"))
    mn = (b.where(F.col("b").isin("cart", "buy")).groupBy("user_id")
           .agg(F.count_if(F.col("b") == "cart").alias("m"), F.count_if(F.col("b") == "buy").alias("n")))
    m, n = F.col("m"), F.col("n")
    ops = F.array(
        F.struct(F.lit("union").alias("op"), F.when(m + n > 0, 1).otherwise(0).cast("long").alias("copies")),
        F.struct(F.lit("union_all").alias("op"), (m + n).cast("long").alias("copies")),
        F.struct(F.lit("intersect").alias("op"), F.when((m > 0) & (n > 0), 1).otherwise(0).cast("long").alias("copies")),
        F.struct(F.lit("intersect_all").alias("op"), F.least(m, n).cast("long").alias("copies")),
        F.struct(F.lit("except").alias("op"), F.when((m > 0) & (n == 0), 1).otherwise(0).cast("long").alias("copies")),
        F.struct(F.lit("except_all").alias("op"), F.greatest(m - n, F.lit(0)).cast("long").alias("copies")),
    )
    return (mn.select("user_id", F.inline(ops)).where(F.col("copies") > 0)
              .select("op", "user_id", "copies"))


USER_SET_OPERATIONS_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) user_id, lower(trim(behavior)) AS b FROM user_behavior),
c AS (SELECT user_id, count(*) FILTER (WHERE b = 'cart') AS m, count(*) FILTER (WHERE b = 'buy') AS n
      FROM b WHERE b IN ('cart', 'buy') GROUP BY user_id),
o AS (SELECT 'union' AS op, user_id, CASE WHEN m + n > 0 THEN 1 ELSE 0 END AS copies FROM c
      UNION ALL SELECT 'union_all', user_id, m + n FROM c
      UNION ALL SELECT 'intersect', user_id, CASE WHEN m > 0 AND n > 0 THEN 1 ELSE 0 END FROM c
      UNION ALL SELECT 'intersect_all', user_id, least(m, n) FROM c
      UNION ALL SELECT 'except', user_id, CASE WHEN m > 0 AND n = 0 THEN 1 ELSE 0 END FROM c
      UNION ALL SELECT 'except_all', user_id, greatest(m - n, 0) FROM c)
SELECT op, user_id, copies::BIGINT AS copies FROM o WHERE copies > 0
"""


def item_skew_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Item frequencies estimated from a repeatable Bernoulli row sample.

    Used to spot hot join keys before a large join: a seeded hash of each
    message's topic position decides whether it is in, so reruns give the same
    sample however the files are split.
    """
    b = _behavior(spark, base_dir)
    draw = F.pmod(F.xxhash64(F.lit(seed), "src_partition", "src_offset"), F.lit(1 << 30))
    s = b.where(draw < int(fraction * (1 << 30))).select("item_id")
    return (s.groupBy("item_id").agg(F.count(F.lit(1)).alias("sampled"))
             .select("item_id", "sampled", (F.col("sampled") / F.lit(fraction)).alias("estimate")))


def behavior_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """A unique 64-bit id per behaviour message row, without any sort or shuffle."""
    b = _behavior(spark, base_dir)
    return b.select(F.monotonically_increasing_id().alias("row_id"), "src_partition", "src_offset", "item_id")


def top_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three most viewed items of every category.

    The rank filter lets Spark keep only the local top 3 per category before
    the window's shuffle.
    """
    b = behavior_once(_behavior(spark, base_dir))
    v = b.where((lower_trim("behavior") == "pv") & F.col("category_id").isNotNull() & F.col("item_id").isNotNull())
    c = v.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("category_id").orderBy(F.col("views").desc(), F.col("item_id").asc())
    return (c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
             .select("category_id", F.col("rank").cast("int"), "item_id", "views"))


TOP_ITEMS_PER_CATEGORY_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior),
c AS (SELECT category_id, item_id, count(*) AS views FROM b
      WHERE lower(trim(behavior)) = 'pv' AND category_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY views DESC, item_id) AS rank FROM c)
SELECT category_id, rank::INTEGER AS rank, item_id, views FROM r WHERE rank <= 3
"""


def _buys(spark: SparkSession, base_dir: str) -> DataFrame:
    b = behavior_once(_behavior(spark, base_dir))
    return b.where(lower_trim("behavior") == "buy")


def daily_distinct_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct buyers and buys per category and UTC day (two-level aggregation)."""
    v = _buys(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("category_id").isNotNull()
                                     & F.col("ts_ms").isNotNull())
    per_user = (v.groupBy(utc_date("ts_ms").alias("day"), "category_id", "user_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("day", "category_id").agg(F.count(F.lit(1)).alias("buyers"),
                                                       F.sum("n").alias("buys"))


DAILY_DISTINCT_BUYERS_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, category_id, count(DISTINCT user_id) AS buyers, count(*) AS buys
FROM b WHERE lower(trim(behavior)) = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL
  AND ts_ms IS NOT NULL
GROUP BY 1, 2
"""


def top_items_overall(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most bought items; a per-partition top-k merged once."""
    v = _buys(spark, base_dir).where(F.col("item_id").isNotNull())
    c = v.groupBy("item_id").agg(F.count(F.lit(1)).alias("buys"))
    top = c.orderBy(F.col("buys").desc(), F.col("item_id").asc()).limit(n)
    w = Window.orderBy(F.col("buys").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "buys")


TOP_ITEMS_OVERALL_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior),
c AS (SELECT item_id, count(*) AS buys FROM b WHERE lower(trim(behavior)) = 'buy' AND item_id IS NOT NULL
      GROUP BY item_id)
SELECT rank::INTEGER AS rank, item_id, buys
FROM (SELECT *, row_number() OVER (ORDER BY buys DESC, item_id) AS rank FROM c) WHERE rank <= 10
"""


def busy_categories(spark: SparkSession, base_dir: str, threshold: int = 100) -> DataFrame:
    """Categories with at least ``threshold`` buys, with their distinct buyers."""
    v = _buys(spark, base_dir).where(F.col("category_id").isNotNull())
    per_user = v.groupBy("category_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("category_id")
                    .agg(F.sum("n").alias("buys"), F.count("user_id").alias("buyers"))
                    .where(F.col("buys") >= threshold))


BUSY_CATEGORIES_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
SELECT category_id, count(*) AS buys, count(DISTINCT user_id) AS buyers
FROM b WHERE lower(trim(behavior)) = 'buy' AND category_id IS NOT NULL
GROUP BY category_id HAVING count(*) >= 100
"""


def daily_behavior_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and category, distinct users who viewed, carted and bought, and
    the share of viewers who bought (null without viewers).

    Users are first reduced to one row per (day, category, user) with flags, so
    the distinct counts are plain sums after one partial aggregation.
    """
    b = behavior_once(_behavior(spark, base_dir)).withColumn("b", lower_trim("behavior"))
    v = b.where(F.col("ts_ms").isNotNull() & F.col("category_id").isNotNull() & F.col("user_id").isNotNull())
    per_user = v.groupBy(utc_date("ts_ms").alias("day"), "category_id", "user_id").agg(
        *[F.max((F.col("b") == x).cast("int")).alias(x) for x in ("pv", "cart", "buy")])
    g = per_user.groupBy("day", "category_id").agg(F.sum("pv").alias("viewers"), F.sum("cart").alias("carters"),
                                                  F.sum("buy").alias("buyers"))
    return g.select("day", "category_id", F.col("viewers").cast("long"), F.col("carters").cast("long"),
                    F.col("buyers").cast("long"),
                    F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")).alias("view_to_buy"))


DAILY_BEHAVIOR_FUNNEL_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, category_id,
       count(DISTINCT user_id) FILTER (WHERE lower(trim(behavior)) = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE lower(trim(behavior)) = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE lower(trim(behavior)) = 'buy') AS buyers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE lower(trim(behavior)) = 'pv') > 0
            THEN count(DISTINCT user_id) FILTER (WHERE lower(trim(behavior)) = 'buy')
                 / count(DISTINCT user_id) FILTER (WHERE lower(trim(behavior)) = 'pv') END AS view_to_buy
FROM b WHERE ts_ms IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
"""


def hourly_category_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct visitors and page views per category and UTC hour (tumbling hours)."""
    b = behavior_once(_behavior(spark, base_dir)).where(F.col("ts_ms").isNotNull() & F.col("category_id").isNotNull())
    per_user = (b.select(floor_to("ts_ms", HOUR_MS).alias("ws"), "category_id", "user_id")
                 .groupBy("ws", "category_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    g = per_user.groupBy("ws", "category_id").agg(F.sum("n").alias("rows"), F.count("user_id").alias("uv"))
    return g.select(ms_to_ts("ws").alias("window_start"), "category_id", "rows", "uv")


HOURLY_CATEGORY_UV_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
SELECT epoch_ms(floor(ts_ms / 3600000.0)::BIGINT * 3600000) AS window_start, category_id, count(*) AS rows,
       count(DISTINCT user_id) AS uv
FROM b WHERE ts_ms IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2
"""


def item_daily_pv_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per item and UTC day with the change from the item's previous active day.

    The previous day comes from a window over one item's days, a handful of rows
    per item however many views it has.
    """
    b = behavior_once(_behavior(spark, base_dir))
    v = b.where((lower_trim("behavior") == "pv") & F.col("ts_ms").isNotNull() & F.col("item_id").isNotNull())
    daily = v.groupBy("item_id", utc_date("ts_ms").alias("day")).agg(F.count(F.lit(1)).alias("pv"))
    w = Window.partitionBy("item_id").orderBy("day")
    return daily.select("item_id", "day", "pv", F.lag("day").over(w).alias("previous_day"),
                        (F.col("pv") - F.lag("pv").over(w)).alias("change"))


ITEM_DAILY_PV_CHANGE_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior),
d AS (SELECT item_id, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS pv FROM b
      WHERE lower(trim(behavior)) = 'pv' AND ts_ms IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2)
SELECT item_id, day, pv, lag(day) OVER w AS previous_day, pv - lag(pv) OVER w AS change
FROM d WINDOW w AS (PARTITION BY item_id ORDER BY day)
"""


def hot_items_top_n_sliding(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The top 3 items by page views (every valid row counts, as in hot_items) of every
    5-minute window sliding by 30 s, ties to the smaller item id.

    The rank filter lets Spark keep a local top 3 per window before the shuffle.
    """
    counts = hot_items(spark, base_dir)
    w = Window.partitionBy("window_start").orderBy(F.col("pv").desc(), F.col("item_id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "item_id", "pv")


HOT_ITEMS_TOP_N_SLIDING_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) item_id, ts_ms FROM user_behavior),
w AS (SELECT item_id, (floor(ts_ms / 30000.0)::BIGINT - i) * 30000 AS ws
      FROM b, range(10) t(i) WHERE ts_ms IS NOT NULL AND item_id IS NOT NULL),
c AS (SELECT ws, item_id, count(*) AS pv FROM w GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY pv DESC, item_id) AS rank FROM c)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, rank::INTEGER AS rank, item_id, pv
FROM r WHERE rank <= 3
"""


def cart_abandonment(spark: SparkSession, base_dir: str, within_ms: int = 86_400_000) -> DataFrame:
    """Cart messages the same user did not follow with any message on that item
    (view, cart, favourite or buy) within 24 hours; abandoned at cart time + 24 h.

    The next message of each (user, item) comes from the chunked per-key scan.
    """
    from tidemark.operators.patterns import next_rows
    from tidemark.operators.sequence import chunk_width
    b = behavior_once(_behavior(spark, base_dir)).withColumn("b", lower_trim("behavior"))
    v = b.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts_ms").isNotNull()
                & F.col("b").isin(BEHAVIORS))
    order = ["ts_ms", "src_partition", "src_offset"]
    n = next_rows(v.select("user_id", "item_id", "b", *order), ["user_id", "item_id"], order, ["ts_ms"],
                  chunk=time_chunk("ts_ms", chunk_width(spark, DAY_MS)))
    lost = n.where((F.col("b") == "cart") & (F.col("ts_ms_next1").isNull()
                                             | (F.col("ts_ms_next1") - F.col("ts_ms") >= within_ms)))
    return lost.select("user_id", "item_id", "src_partition", "src_offset", F.col("ts_ms").alias("cart_ms"),
                       ms_to_ts(F.col("ts_ms") + within_ms).alias("abandoned_at"))


CART_ABANDONMENT_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior),
v AS (SELECT user_id, item_id, lower(trim(behavior)) AS b, ts_ms, src_partition, src_offset FROM b
      WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL
        AND lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY user_id, item_id ORDER BY ts_ms, src_partition, src_offset) AS nxt FROM v)
SELECT user_id, item_id, src_partition, src_offset, ts_ms AS cart_ms, epoch_ms(ts_ms + 86400000) AS abandoned_at
FROM n WHERE b = 'cart' AND (nxt IS NULL OR nxt - ts_ms >= 86400000)
"""


def next_bought_items(spark: SparkSession, base_dir: str, places: int = 5) -> DataFrame:
    """For each item, the items that its buyers most often buy next.

    Steps are counted before they are ranked, and the rank filter keeps only each
    task's best few before the window's shuffle, so a popular item costs little.
    """
    buys = _behavior(spark, base_dir).where((lower_trim("behavior") == "buy") & F.col("user_id").isNotNull()
                                            & F.col("item_id").isNotNull() & F.col("ts_ms").isNotNull())
    b = behavior_once(buys).select("user_id", "item_id", "ts_ms", "src_partition", "src_offset")
    x = with_lags(b, ["user_id"], ["ts_ms", "src_partition", "src_offset"], ["item_id"], chunk=time_chunk("ts_ms", chunk_width(spark, DAY_MS)))
    steps = (x.where(F.col("item_id_prev1") != F.col("item_id"))
             .groupBy(F.col("item_id_prev1").alias("item_id"), F.col("item_id").alias("next_item_id")).agg(F.count("*").alias("steps")))
    w = Window.partitionBy("item_id").orderBy(F.col("steps").desc(), "next_item_id")
    return (steps.withColumn("place", F.row_number().over(w)).where(F.col("place") <= places)
            .select("item_id", "place", "next_item_id", "steps"))


NEXT_BOUGHT_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior
           WHERE lower(trim(behavior)) = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL),
n AS (SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY ts_ms, src_partition, src_offset) AS next_item_id FROM b),
c AS (SELECT item_id, next_item_id, count(*) AS steps FROM n WHERE next_item_id <> item_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS place FROM c)
SELECT item_id, place::INTEGER AS place, next_item_id, steps FROM r WHERE place <= 5
"""
