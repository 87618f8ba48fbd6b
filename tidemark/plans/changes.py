"""Jobs over the change-data topic of the source order table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import changelog_to_table, decode_changes
from tidemark.operators.lake import LakeLayout
from tidemark.operators.sequence import with_lags, with_running
from tidemark.session import new_work_dir, written
from tidemark.sinks import lake_table
from tidemark.sources.tables import read_table

ORDER_IMAGE = T.StructType([
    T.StructField("order_number", T.LongType()), T.StructField("order_date", T.StringType()),
    T.StructField("purchaser", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
])
ORDER_COLUMNS = [f.name for f in ORDER_IMAGE.fields]
POSITION = ["topic_partition", "topic_offset"]


def decoded_order_changes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Change rows of the order table and the malformed messages, from topic messages
    (redelivered copies, which share their position, counted once)."""
    return decode_changes(messages.dropDuplicates(POSITION), "msg_value", ORDER_IMAGE, POSITION)


def decode_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed +I / -U / +U / -D change rows decoded from the order table's change topic.

    Malformed messages go to a quarantine table with their topic position.
    """
    changes, malformed = decoded_order_changes(read_table(spark, base_dir, "cdc_order_messages"))
    written(malformed, "malformed_changes")
    return changes


_ENVELOPES_CTE = """
m AS (SELECT DISTINCT ON (topic_partition, topic_offset) topic_partition, topic_offset,
             CASE WHEN json_valid(msg_value) THEN msg_value END AS j
      FROM cdc_order_messages WHERE msg_value IS NOT NULL),
e AS (SELECT topic_partition, topic_offset, j->>'$.op' AS op, j->'$.before' AS b, j->'$.after' AS a,
             CAST(j->>'$.ts_ms' AS BIGINT) AS ts
      FROM m WHERE json_type(j) = 'OBJECT'),
g AS (SELECT * FROM e WHERE (op IN ('r', 'c') AND json_type(a) = 'OBJECT')
        OR (op = 'u' AND json_type(a) = 'OBJECT' AND json_type(b) = 'OBJECT')
        OR (op = 'd' AND json_type(b) = 'OBJECT')),
c AS (SELECT topic_partition, topic_offset, 0 AS change_no, '+I' AS op, a AS img, ts, op = 'r' AS snapshot
      FROM g WHERE op IN ('r', 'c')
      UNION ALL SELECT topic_partition, topic_offset, 0, '-U', b, ts, false FROM g WHERE op = 'u'
      UNION ALL SELECT topic_partition, topic_offset, 1, '+U', a, ts, false FROM g WHERE op = 'u'
      UNION ALL SELECT topic_partition, topic_offset, 0, '-D', b, ts, false FROM g WHERE op = 'd')"""

DECODE_ORDER_CHANGES_SQL = "WITH " + _ENVELOPES_CTE + """
SELECT topic_partition, topic_offset, change_no::INTEGER AS change_no, op,
       CAST(img->>'$.order_number' AS BIGINT) AS order_number, img->>'$.order_date' AS order_date,
       CAST(img->>'$.purchaser' AS BIGINT) AS purchaser, CAST(img->>'$.quantity' AS INTEGER) AS quantity,
       CAST(img->>'$.product_id' AS BIGINT) AS product_id, ts AS event_ms, snapshot
FROM c
"""


def replicated_orders(messages: DataFrame) -> DataFrame:
    """The source order table as its change topic leaves it: per order number the
    latest change by topic offset wins and a delete removes the row."""
    changes, _ = decoded_order_changes(messages)
    t = changelog_to_table(changes, ["order_number"], ["topic_offset", "change_no"], ORDER_COLUMNS[1:])
    return t.select("order_number", *ORDER_COLUMNS[1:], F.col("topic_offset").alias("last_offset"))


def replicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed copy of the source order table after all changes (snapshot, then live changes)."""
    return replicated_orders(read_table(spark, base_dir, "cdc_order_messages"))


REPLICATE_ORDERS_SQL = "WITH " + _ENVELOPES_CTE + """,
k AS (SELECT CAST(img->>'$.order_number' AS BIGINT) AS order_number, op, img, topic_offset, change_no FROM c
      WHERE op <> '-U'),
l AS (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY topic_offset DESC, change_no DESC) AS rn FROM k)
SELECT order_number, img->>'$.order_date' AS order_date, CAST(img->>'$.purchaser' AS BIGINT) AS purchaser,
       CAST(img->>'$.quantity' AS INTEGER) AS quantity, CAST(img->>'$.product_id' AS BIGINT) AS product_id,
       topic_offset AS last_offset
FROM l WHERE rn = 1 AND op <> '-D'
"""


OFFSETS_PER_CHUNK = 100_000  # topic positions whose changes one task takes for a key


def _messages_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per effective message of the order topic: what it leaves of its order."""
    changes, _ = decoded_order_changes(read_table(spark, base_dir, "cdc_order_messages"))
    return changes.where(F.col("op") != "-U").withColumn("chunk", F.floor(F.col("topic_offset") / OFFSETS_PER_CHUNK).cast("long"))


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every order of the source table, with the times from and to which it held."""
    m = _messages_in_order(spark, base_dir).withColumn("starts", F.when(F.col("op") != "-D", 1))
    n = with_lags(m, ["order_number"], ["topic_offset"], ["event_ms", "topic_offset"], chunk="chunk", lead=True)
    v = with_running(n, ["order_number"], ["topic_offset"], [("version_no", "count", "starts")], chunk="chunk").where("starts = 1")
    return v.select("order_number", F.col("version_no").cast("int").alias("version_no"), *ORDER_COLUMNS[1:],
                    F.col("event_ms").alias("valid_from"), F.col("event_ms_next1").alias("valid_to"),
                    F.col("topic_offset_next1").isNull().alias("is_current"))


ORDER_HISTORY_SQL = "WITH " + _ENVELOPES_CTE + """,
k AS (SELECT CAST(img->>'$.order_number' AS BIGINT) AS order_number, op, img, ts, topic_offset FROM c WHERE op <> '-U'),
n AS (SELECT *, lead(ts) OVER w AS next_ts, lead(topic_offset) OVER w AS next_offset,
             count(*) FILTER (WHERE op <> '-D') OVER w AS version_no
      FROM k WINDOW w AS (PARTITION BY order_number ORDER BY topic_offset))
SELECT order_number, CAST(version_no AS INTEGER) AS version_no, img->>'$.order_date' AS order_date,
       CAST(img->>'$.purchaser' AS BIGINT) AS purchaser, CAST(img->>'$.quantity' AS INTEGER) AS quantity,
       CAST(img->>'$.product_id' AS BIGINT) AS product_id, ts AS valid_from, next_ts AS valid_to, next_offset IS NULL AS is_current
FROM n WHERE op <> '-D'
"""


def product_order_totals_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders and quantity per product after each message that touches it, as an upsert changelog.

    A message takes the order's stored row from its product and adds the new one
    to its own; running sums of those steps give the totals.  The last state of
    every product, deletes included, is written as a table keyed by product.
    """
    m = _messages_in_order(spark, base_dir)
    cols = ["op", "product_id", "quantity"]
    b = with_lags(m, ["order_number"], ["topic_offset"], cols, chunk="chunk")
    step = lambda held, product, quantity, sign: F.when(held & F.col(product).isNotNull(), F.struct(
        F.col(product).alias("product_id"), F.lit(sign).alias("n"), (F.coalesce(quantity, F.lit(0)).cast("long") * sign).alias("q")))
    steps = F.array_compact(F.array(step(F.col("op_prev1") != "-D", "product_id_prev1", "quantity_prev1", -1),
                                    step(F.col("op") != "-D", "product_id", "quantity", 1)))
    touched = (b.select("topic_partition", "topic_offset", "chunk", F.explode(steps).alias("s"))
               .groupBy("s.product_id", "topic_partition", "topic_offset", "chunk").agg(F.sum("s.n").alias("n"), F.sum("s.q").alias("q")))
    r = with_running(touched, ["product_id"], ["topic_offset", "topic_partition"], [("orders", "sum", "n"), ("quantity", "sum", "q")], chunk="chunk")
    op = F.when(F.col("orders") - F.col("n") == 0, "+I").when(F.col("orders") == 0, "-D").otherwise("+U")
    log = written(r.select("product_id", "topic_partition", "topic_offset", op.alias("op"), "orders", "quantity"), "product_totals_log")
    place = F.struct("topic_offset", "topic_partition")
    written(log.groupBy("product_id").agg(F.max_by(F.struct("op", "orders", "quantity"), place).alias("s")).select("product_id", "s.*"),
            "product_totals")
    return log


PRODUCT_ORDER_TOTALS_CHANGELOG_SQL = "WITH " + _ENVELOPES_CTE + """,
k AS (SELECT CAST(img->>'$.order_number' AS BIGINT) AS order_number, op, topic_partition, topic_offset,
             CAST(img->>'$.product_id' AS BIGINT) AS p, coalesce(CAST(img->>'$.quantity' AS BIGINT), 0) AS q FROM c WHERE op <> '-U'),
b AS (SELECT *, lag(op) OVER w AS op0, lag(p) OVER w AS p0, lag(q) OVER w AS q0 FROM k WINDOW w AS (PARTITION BY order_number ORDER BY topic_offset)),
s AS (SELECT topic_partition, topic_offset, p AS product_id, 1 AS n, q FROM b WHERE op <> '-D' AND p IS NOT NULL
      UNION ALL SELECT topic_partition, topic_offset, p0, -1, -q0 FROM b WHERE op0 <> '-D' AND p0 IS NOT NULL),
t AS (SELECT product_id, topic_partition, topic_offset, sum(n) AS n, sum(q) AS q FROM s GROUP BY ALL),
r AS (SELECT *, sum(n) OVER w AS orders, sum(q) OVER w AS quantity FROM t
      WINDOW w AS (PARTITION BY product_id ORDER BY topic_offset, topic_partition))
SELECT product_id, topic_partition, topic_offset, CASE WHEN orders - n = 0 THEN '+I' WHEN orders = 0 THEN '-D' ELSE '+U' END AS op,
       CAST(orders AS BIGINT) AS orders, CAST(quantity AS BIGINT) AS quantity FROM r
"""


ORDER_LAKE = LakeLayout(key="order_number", partition="shard", precombine="topic_offset", commit="commit_hour", op="write_op", seq="write_seq")
ORDER_ROWS = ("order_number long, shard int, topic_offset long, order_date string, purchaser long, quantity int, product_id long, "
              "deleted boolean, write_op string, write_seq long")


def hourly_order_commits(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that each UTC hour's change messages write to a versioned order table, and the malformed messages.

    A commit's name is its hour's number since 1970.
    A removed order is written as deleted, with its topic offset, so that the
    newest message decides whichever hour it came in.
    """
    changes, malformed = decoded_order_changes(messages)
    hours = messages.select(*POSITION, F.floor(F.unix_seconds("msg_ts") / 3600).cast("string").alias("commit_hour")).dropDuplicates(POSITION)
    rows = changes.where("op != '-U'").join(hours, POSITION).withColumn("deleted", F.col("op") == "-D")
    newest = rows.groupBy("commit_hour", "order_number").agg(
        F.max_by(F.struct("topic_offset", *ORDER_COLUMNS[1:], "deleted"), F.struct("topic_offset", "change_no")).alias("r"))
    return newest.select("commit_hour", "order_number", F.lit(0).alias("shard"), "r.*", F.lit("upsert").alias("write_op"),
                         F.col("order_number").alias("write_seq")), malformed


def order_lake_versions(spark: SparkSession, base_dir: str, keep: int = 10) -> DataFrame:
    """The order topic loaded into a versioned table, one commit an hour, and a report on the versions that stay readable."""
    rows, malformed = hourly_order_commits(read_table(spark, base_dir, "cdc_order_messages"))
    written(malformed, "malformed_changes")
    work = new_work_dir(spark, "order_lake")
    history, folded = os.path.join(work, "history"), os.path.join(work, "folded")
    rows.hint("rebalance", "commit_hour").write.partitionBy("commit_hour").parquet(history)
    values = [*ORDER_COLUMNS[1:], "topic_offset", "deleted"]
    lake_table.fold_history(spark, history, folded, ORDER_ROWS, values, keep=keep, layout=ORDER_LAKE)
    return version_report(lake_table.read_folded(spark, history, folded, ORDER_ROWS, layout=ORDER_LAKE),
                          lake_table.commits_of(spark, history, ORDER_LAKE)[-keep - 1:], keep)


def version_report(rows: DataFrame, commits: list[str], keep: int) -> DataFrame:
    """Orders, quantity, and orders added and removed, for each of the last ``keep`` of ``commits``.

    ``commits`` may start with the one before those.  All versions are counted in
    one pass: for each order, its newest row as of each commit.
    """
    state = F.struct("topic_offset", (~F.col("deleted")).alias("there"), "quantity")
    as_of = [F.max(F.when(F.col("commit_hour") <= c, state)).alias(f"v{i}") for i, c in enumerate(commits)]
    orders = rows.groupBy("order_number").agg(*as_of) if commits else rows.select("order_number")
    there = lambda i: F.coalesce(F.col(f"v{i}.there"), F.lit(False)) if i >= 0 else F.lit(False)
    first = max(0, len(commits) - keep)
    counts = [F.struct(F.lit(c).alias("commit"), there(i).alias("now"), there(i - 1).alias("before"), F.col(f"v{i}.quantity").alias("quantity"))
              for i, c in enumerate(commits) if i >= first]
    if not counts:
        return rows.sparkSession.createDataFrame([], "commit_hour timestamp, orders long, quantity long, added long, removed long")
    one = lambda c: F.coalesce(F.sum(c.cast("long")), F.lit(0))
    v = orders.select(F.explode(F.array(*counts)).alias("v")).select("v.*")
    return v.groupBy(F.timestamp_seconds(F.col("commit").cast("long") * 3600).alias("commit_hour")).agg(
        one(F.col("now")).alias("orders"), one(F.when(F.col("now"), F.col("quantity"))).alias("quantity"),
        one(F.col("now") & ~F.col("before")).alias("added"), one(F.col("before") & ~F.col("now")).alias("removed"))


ORDER_LAKE_VERSIONS_SQL = "WITH " + _ENVELOPES_CTE + """,
t AS (SELECT DISTINCT topic_partition, topic_offset, date_trunc('hour', msg_ts::TIMESTAMP) AS h FROM cdc_order_messages),
k AS (SELECT CAST(img->>'$.order_number' AS BIGINT) AS id, op, CAST(img->>'$.quantity' AS INTEGER) AS q, topic_offset, h
      FROM c JOIN t USING (topic_partition, topic_offset) WHERE op <> '-U'),
hours AS (SELECT h AS v, lag(h) OVER (ORDER BY h) AS earlier, row_number() OVER (ORDER BY h DESC) AS place FROM (SELECT DISTINCT h FROM k)),
wanted AS (SELECT v FROM hours WHERE place <= 11),
s AS (SELECT v, id, arg_max(op, topic_offset) <> '-D' AS there, arg_max(struct_pack(q := q), topic_offset).q AS q
      FROM k JOIN wanted ON h <= v GROUP BY v, id)
SELECT a.v AS commit_hour, count(*) FILTER (WHERE a.there) AS orders, coalesce(sum(a.q) FILTER (WHERE a.there), 0)::BIGINT AS quantity,
       count(*) FILTER (WHERE a.there AND NOT coalesce(b.there, false)) AS added,
       count(*) FILTER (WHERE NOT a.there AND coalesce(b.there, false)) AS removed
FROM hours JOIN s a USING (v) LEFT JOIN s b ON b.v = hours.earlier AND b.id = a.id
WHERE place <= 10 GROUP BY a.v
"""
