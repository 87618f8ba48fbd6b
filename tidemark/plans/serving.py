"""Serving aggregates over the behaviour feed and the order log."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import DAY_MS, csv_field, lower_trim, ms_to_ts, upper_trim
from tidemark.operators import serving
from tidemark.operators.sequence import chunk_width, time_chunk
from tidemark.session import new_work_dir
from tidemark.sinks.batched import FolderCollector, deliver_in_batches
from tidemark.sources.feeds import behavior_once, orders_once, payments
from tidemark.sources.tables import read_table

BEHAVIORS = ["pv", "cart", "fav", "buy"]
# End of the feed's span: the as-of time at which expiring keys are judged alive.
SPAN_END_MS = int(dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _behavior(spark, base_dir):
    return behavior_once(read_table(spark, base_dir, "user_behavior")).withColumn("behavior", lower_trim("behavior"))


def _buys(spark, base_dir):
    b = _behavior(spark, base_dir)
    return b.where((F.col("behavior") == "buy") & F.col("category_id").isNotNull() & F.col("item_id").isNotNull())


def item_popularity_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category board, each item's score: one point per buy."""
    return serving.leaderboard_add(_buys(spark, base_dir), ["category_id"], "item_id")


ITEM_POPULARITY_BOARD_SQL = """
SELECT category_id, item_id, count(*) AS score
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
WHERE lower(trim(behavior)) = 'buy' AND category_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY category_id, item_id
"""


def item_board_without_deleted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popularity board without members whose products were deleted."""
    board = serving.leaderboard_add(_buys(spark, base_dir), ["category_id"], "item_id")
    m = read_table(spark, base_dir, "product_mutations").where(upper_trim("op") == "DELETE")
    return serving.leaderboard_remove(board, m, "item_id").select("category_id", "item_id", "score")


ITEM_BOARD_WITHOUT_DELETED_SQL = """
SELECT category_id, item_id, count(*) AS score
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
WHERE lower(trim(behavior)) = 'buy' AND category_id IS NOT NULL AND item_id IS NOT NULL
  AND item_id NOT IN (SELECT item_id FROM product_mutations WHERE upper(trim(op)) = 'DELETE' AND item_id IS NOT NULL)
GROUP BY category_id, item_id
"""


def user_behavior_fields(spark: SparkSession, base_dir: str, ttl_ms: int = DAY_MS) -> DataFrame:
    """Per user hash of behaviour to the latest item; the whole hash expires a day after its last write."""
    b = _behavior(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                                         & F.col("ts_ms").isNotNull() & F.col("behavior").isin(BEHAVIORS))
    fields = serving.latest_values(b, ["user_id", "behavior"], ["item_id"], ["ts_ms", "src_partition", "src_offset"])
    last = b.groupBy("user_id").agg(F.max("ts_ms").alias("_last"))
    alive = last.where(F.col("_last") + ttl_ms > SPAN_END_MS)
    return fields.join(alive, "user_id").select("user_id", F.col("behavior").alias("field"), "item_id",
                                                ms_to_ts(F.col("_last") + ttl_ms).alias("expires_at"))


USER_BEHAVIOR_FIELDS_SQL = """
WITH b AS (SELECT * FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL
             AND lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')),
f AS (SELECT user_id, lower(trim(behavior)) AS field, arg_max(item_id, (ts_ms, src_partition, src_offset)) AS item_id
      FROM b GROUP BY 1, 2),
l AS (SELECT user_id, max(ts_ms) AS last FROM b GROUP BY 1)
SELECT f.user_id, f.field, f.item_id, epoch_ms(l.last + 86400000) AS expires_at
FROM f JOIN l ON l.user_id = f.user_id WHERE l.last + 86400000 > 1717977600000
"""


def category_behavior_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category hash of behaviour type to a message counter."""
    b = _behavior(spark, base_dir).where(F.col("category_id").isNotNull() & F.col("behavior").isin(BEHAVIORS))
    return serving.field_counters(b, ["category_id"], "behavior").withColumnRenamed("behavior", "field")


CATEGORY_BEHAVIOR_COUNTERS_SQL = """
SELECT category_id, lower(trim(behavior)) AS field, count(*) AS value
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
WHERE category_id IS NOT NULL AND lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')
GROUP BY 1, 2
"""


def open_order_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, creations minus payments."""
    o = orders_once(read_table(spark, base_dir, "order_events").withColumn("status", lower_trim("status"))
                    .where(F.col("status").isin("create", "pay")))
    return serving.counters(o, ["user_id"], F.when(F.col("status") == "create", 1).otherwise(-1)).withColumn(
        "value", F.col("value").cast("long"))


OPEN_ORDER_COUNTER_SQL = """
SELECT user_id, sum(CASE WHEN status = 'create' THEN 1 ELSE -1 END)::BIGINT AS value
FROM (SELECT DISTINCT order_id, user_id, lower(trim(status)) AS status, tx_id, amount, currency, ts_ms
      FROM order_events WHERE lower(trim(status)) IN ('create', 'pay'))
GROUP BY user_id
"""


def category_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users active in both categories of each pair, by bitmap intersection."""
    b = read_table(spark, base_dir, "user_behavior").where(F.col("user_id").isNotNull() & F.col("category_id").isNotNull())
    o = serving.bitmap_overlap(b.select("category_id", "user_id"), "category_id", "user_id")
    return o.select(F.col("group_a").alias("category_a"), F.col("group_b").alias("category_b"),
                    F.col("size_a").alias("users_a"), F.col("size_b").alias("users_b"), "both", "either")


CATEGORY_AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT category_id, user_id FROM user_behavior WHERE user_id IS NOT NULL AND category_id IS NOT NULL),
n AS (SELECT category_id, count(*) AS users FROM a GROUP BY 1),
p AS (SELECT x.category_id AS ca, y.category_id AS cb, count(*) AS nboth
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.category_id < y.category_id GROUP BY 1, 2)
SELECT ca AS category_a, cb AS category_b, na.users AS users_a, nb.users AS users_b, nboth AS "both",
       na.users + nb.users - nboth AS either
FROM p JOIN n na ON na.category_id = ca JOIN n nb ON nb.category_id = cb
"""


def _touches(spark, base_dir):
    return _behavior(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                                            & F.col("ts_ms").isNotNull())


def user_last_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last item each user touched, delivered to a key-value store in batches of absolute values.

    The store keeps its batches in the job's work folder.  A value sent again
    after a failure is the same, so keys are read back once.
    """
    latest = serving.latest_values(_touches(spark, base_dir), ["user_id"], ["item_id", "ts_ms"],
                                   ["ts_ms", "src_partition", "src_offset"])
    store = os.path.join(new_work_dir(spark, "last_items"), "store")
    deliver_in_batches(latest, lambda: FolderCollector(store), lambda r: r.asDict(), batch_size=1000)
    return spark.read.schema("user_id long, item_id long, ts_ms long").json(store).dropDuplicates(["user_id"])


USER_LAST_ITEM_SQL = """
SELECT user_id, arg_max(item_id, (ts_ms, src_partition, src_offset)) AS item_id, max(ts_ms) AS ts_ms
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY user_id
"""


def user_last_item_ttl(spark: SparkSession, base_dir: str, ttl_ms: int = 3_600_000) -> DataFrame:
    """Last item per user with a one-hour expiry, keys still alive at the end of the span."""
    v = serving.expiring_values(_touches(spark, base_dir), ["user_id"], ["item_id"],
                                ["ts_ms", "src_partition", "src_offset"], "ts_ms", ttl_ms, SPAN_END_MS)
    return v.select("user_id", "item_id", "expires_at")


USER_LAST_ITEM_TTL_SQL = """
SELECT user_id, arg_max(item_id, (ts_ms, src_partition, src_offset)) AS item_id,
       epoch_ms(max(ts_ms) + 3600000) AS expires_at
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY user_id HAVING max(ts_ms) + 3600000 > 1717977600000
"""


def user_cart_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, items added to cart in event order, one row per list member."""
    c = _touches(spark, base_dir).where(F.col("behavior") == "cart")
    return serving.ordered_lists(c, ["user_id"], "item_id", ["ts_ms", "src_partition", "src_offset"],
                                 chunk=time_chunk("ts_ms", chunk_width(spark, DAY_MS)))


USER_CART_LISTS_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, src_partition, src_offset)::INTEGER AS position,
       item_id
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
WHERE lower(trim(behavior)) = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL
"""


def item_buyer_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item, the distinct users who bought it."""
    b = read_table(spark, base_dir, "user_behavior").where(
        (lower_trim("behavior") == "buy") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return serving.member_sets(b, ["item_id"], "user_id")


ITEM_BUYER_SETS_SQL = """
SELECT DISTINCT item_id, user_id FROM user_behavior
WHERE lower(trim(behavior)) = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
"""


def item_uv_sketch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct visitors per item from mergeable sketches (one per topic partition, merged)."""
    b = read_table(spark, base_dir, "user_behavior").where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return serving.approx_distinct(b, ["item_id"], "user_id", slices=["src_partition"], name="users_estimate")


def category_buy_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buy message published once to the channel of its category."""
    b = _behavior(spark, base_dir).where((F.col("behavior") == "buy") & F.col("category_id").isNotNull())
    msg = F.concat_ws(",", csv_field("user_id"), csv_field("item_id"), csv_field("ts_ms"))
    return serving.channel_feed(b, F.concat(F.lit("category:"), F.col("category_id").cast("string")), msg,
                                ["src_partition", "src_offset"])


CATEGORY_BUY_FEED_SQL = """
SELECT 'category:' || category_id AS channel, src_partition, src_offset,
       coalesce(CAST(user_id AS VARCHAR), '') || ',' || coalesce(CAST(item_id AS VARCHAR), '') || ','
         || coalesce(CAST(ts_ms AS VARCHAR), '') AS message
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
WHERE lower(trim(behavior)) = 'buy' AND category_id IS NOT NULL
"""


def currency_spend_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per currency board, each user's latest payment amount as score, ranked."""
    p = payments(read_table(spark, base_dir, "order_events"), once=False).where(
        F.col("amount").isNotNull() & F.col("currency").isNotNull()).withColumn("currency", upper_trim("currency"))
    latest = serving.latest_values(p, ["currency", "user_id"], ["amount"], ["ts_ms", "recv_seq"])
    board = latest.select(F.col("currency").alias("board"), "user_id", F.col("amount").alias("score"))
    return serving.ranked(board, ["board"], [-F.col("score"), F.col("user_id")]).select("board", "user_id", "score", "rank")


CURRENCY_SPEND_BOARD_SQL = """
WITH l AS (SELECT upper(trim(currency)) AS board, user_id, arg_max(amount, (ts_ms, recv_seq)) AS score
           FROM order_events WHERE lower(trim(status)) = 'pay' AND amount IS NOT NULL AND currency IS NOT NULL
           GROUP BY 1, 2)
SELECT board, user_id, score, row_number() OVER (PARTITION BY board ORDER BY score DESC, user_id)::INTEGER AS rank FROM l
"""
