"""Reports that put several feeds of the shop side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import local_date, lower_trim, upper_trim, utc_date
from tidemark.operators.sequence import positions
from tidemark.plans.changes import REPLICATE_ORDERS_SQL, replicated_orders
from tidemark.plans.orders import ORDER_VALUE_IN_BASE_CURRENCY_SQL, valued_payments
from tidemark.session import enough_tasks, written
from tidemark.sources.feeds import behavior_once
from tidemark.sources.tables import read_table


def daily_shop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic, payments in the common currency unit and failed logins of every UTC day.

    Each feed is reduced to a few figures per day first; the feeds then meet in one small aggregate.
    """
    b = behavior_once(read_table(spark, base_dir, "user_behavior")).where(F.col("ts_ms").isNotNull())
    visits = (b.groupBy(utc_date("ts_ms").alias("day"), "user_id").agg(F.count_if(lower_trim("behavior") == "pv").alias("views"))
              .groupBy("day").agg(F.sum("views").alias("views"), F.count("user_id").alias("visitors")))
    p = valued_payments(spark, base_dir)
    paid = p.groupBy(utc_date("ts_ms").alias("day")).agg(
        F.count("*").alias("payments"), F.count_distinct("user_id").alias("payers"), F.sum("converted").alias("revenue"))
    lg = read_table(spark, base_dir, "logins").groupBy(utc_date("event_ms").alias("day")).agg(
        F.count_if(lower_trim("login_status") == "fail").alias("failed_logins"))
    both = visits.unionByName(paid, allowMissingColumns=True).unionByName(lg, allowMissingColumns=True)
    figures = {"views": "long", "visitors": "long", "payments": "long", "payers": "long", "revenue": "decimal(38,4)", "failed_logins": "long"}
    return both.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in figures.items()])


DAILY_SHOP_REPORT_SQL = f"""
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) CAST(epoch_ms(ts_ms) AS DATE) AS day, user_id, lower(trim(behavior)) AS b
           FROM user_behavior WHERE ts_ms IS NOT NULL),
v AS (SELECT day, count(*) FILTER (WHERE b = 'pv') AS views, count(DISTINCT user_id) AS visitors FROM b GROUP BY day),
p AS (SELECT CAST(epoch_ms(o.ts_ms) AS DATE) AS day, count(*) AS payments, count(DISTINCT user_id) AS payers, sum(converted) AS revenue
      FROM ({ORDER_VALUE_IN_BASE_CURRENCY_SQL}) c JOIN order_events o USING (recv_seq) GROUP BY 1),
l AS (SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, count(*) FILTER (WHERE lower(trim(login_status)) = 'fail') AS failed
      FROM logins GROUP BY 1)
SELECT day, coalesce(views, 0) AS views, coalesce(visitors, 0) AS visitors, coalesce(payments, 0) AS payments,
       coalesce(payers, 0) AS payers, CAST(coalesce(revenue, 0) AS DECIMAL(38,4)) AS revenue, coalesce(failed, 0) AS failed_logins
FROM v FULL JOIN p USING (day) FULL JOIN l USING (day)
"""


def catalogue_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, quantity and value of every catalogue product, products never ordered included.

    Orders of products that the catalogue doesn't have are written to a separate table.
    """
    orders = replicated_orders(read_table(spark, base_dir, "cdc_order_messages"))
    products = read_table(spark, base_dir, "product_dim").select("item_id", "title", "price")
    written(orders.join(products, F.col("product_id") == F.col("item_id"), "left_anti"), "orders_of_unknown_products")
    totals = orders.groupBy("product_id").agg(F.count("*").alias("n"), F.sum("quantity").alias("q"))
    quantity = F.coalesce("q", F.lit(0)).cast("long")
    return totals.join(products, F.col("product_id") == F.col("item_id"), "right").select(
        "item_id", "title", "price", F.coalesce("n", F.lit(0)).cast("long").alias("orders"), quantity.alias("quantity"),
        (quantity.cast("decimal(19,0)") * F.col("price")).cast("decimal(30,2)").alias("value"))


CATALOGUE_ORDER_REPORT_SQL = f"""
WITH t AS (SELECT product_id, count(*) AS n, coalesce(sum(quantity), 0) AS q FROM ({REPLICATE_ORDERS_SQL}) GROUP BY product_id)
SELECT item_id, title, price, coalesce(n, 0) AS orders, CAST(coalesce(q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(q, 0) * price AS DECIMAL(30,2)) AS value
FROM product_dim LEFT JOIN t ON t.product_id = item_id
"""


def order_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each order is settled, unpaid, paid again, paid without an order or paid differently."""
    o = read_table(spark, base_dir, "order_events").withColumn("status", lower_trim("status")).withColumn("currency", upper_trim("currency"))
    lines = o.where(F.col("status").isin("create", "pay")).groupBy(*[c for c in o.columns if c != "recv_seq"]).agg(
        F.min("recv_seq").alias("recv_seq"))
    create, order = F.col("status") == "create", F.struct("ts_ms", "recv_seq")
    first = lambda kind: F.min(F.when(kind, F.struct(order.alias("o"), F.struct("amount", "currency").alias("v"))))["v"]
    g = lines.groupBy("order_id").agg(
        F.count_if(create).alias("creates"), F.count_if(~create).alias("payments"), first(create).alias("c"), first(~create).alias("p"),
        F.sum(F.when(~create, F.col("amount"))).cast("decimal(22,2)").alias("paid"))
    same = F.col("c.amount").eqNullSafe(F.col("p.amount")) & F.col("c.currency").eqNullSafe(F.col("p.currency"))
    state = (F.when(F.col("creates") == 0, "no_create").when(F.col("payments") == 0, "unpaid").when(F.col("payments") > 1, "paid_again")
             .when(~same, "differs").otherwise("settled"))
    return g.select("order_id", "creates", "payments", F.col("c.amount").alias("ordered"), "paid", state.alias("state"))


ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, user_id, lower(trim(status)) AS status, tx_id, amount, upper(trim(currency)) AS currency, ts_ms,
                  min(recv_seq) AS recv_seq
           FROM order_events WHERE lower(trim(status)) IN ('create', 'pay') GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY order_id, status ORDER BY ts_ms, recv_seq) AS rn FROM l),
g AS (SELECT order_id, count(*) FILTER (WHERE status = 'create') AS creates, count(*) FILTER (WHERE status = 'pay') AS payments,
             sum(amount) FILTER (WHERE status = 'pay') AS paid FROM l GROUP BY order_id)
SELECT g.order_id, creates, payments, c.amount AS ordered, CAST(paid AS DECIMAL(22,2)) AS paid,
       CASE WHEN creates = 0 THEN 'no_create' WHEN payments = 0 THEN 'unpaid' WHEN payments > 1 THEN 'paid_again'
            WHEN c.amount IS DISTINCT FROM p.amount OR c.currency IS DISTINCT FROM p.currency THEN 'differs' ELSE 'settled' END AS state
FROM g LEFT JOIN n c ON c.order_id = g.order_id AND c.status = 'create' AND c.rn = 1
LEFT JOIN n p ON p.order_id = g.order_id AND p.status = 'pay' AND p.rn = 1
"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active again on each later day."""
    b = read_table(spark, base_dir, "user_behavior").where(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())
    days = b.groupBy("user_id").agg(F.collect_set(utc_date("ts_ms")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    g = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count("*").alias("users"))
    sizes = g.where("day_no = 0").select("cohort_day", F.col("users").alias("size"))
    return g.join(sizes, "cohort_day").select("cohort_day", "day_no", "users", (F.col("users") / F.col("size")).alias("share"))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(epoch_ms(ts_ms) AS DATE) AS day FROM user_behavior WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM d),
g AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS users FROM c GROUP BY ALL)
SELECT *, users / first_value(users) OVER (PARTITION BY cohort_day ORDER BY day_no) AS share FROM g
"""


def recently_viewed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the viewed items with the newest view first, each item once."""
    b = read_table(spark, base_dir, "user_behavior").where(
        (lower_trim("behavior") == "pv") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts_ms").isNotNull())
    last = b.groupBy("user_id", "item_id").agg(F.max(F.struct("ts_ms", "src_partition", "src_offset")).alias("v"))
    newest_first = last.select("user_id", "item_id", F.col("v.ts_ms").alias("viewed_ms"), (-F.col("v.ts_ms")).alias("o1"),
                               (-F.col("v.src_partition")).alias("o2"), (-F.col("v.src_offset")).alias("o3"))
    placed = positions(newest_first, ["user_id"], ["o1", "o2", "o3"])
    return placed.select("user_id", F.col("position").cast("int").alias("position"), "item_id", "viewed_ms")


RECENTLY_VIEWED_ITEMS_SQL = """
WITH l AS (SELECT user_id, item_id, max((ts_ms, src_partition, src_offset)) AS v, max(ts_ms) AS viewed_ms FROM user_behavior
           WHERE lower(trim(behavior)) = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY v DESC) AS INTEGER) AS position, item_id, viewed_ms FROM l
"""

OFFICE_ZONES = ("UTC", "Asia/Shanghai", "Australia/Darwin")


def traffic_by_local_day(spark: SparkSession, base_dir: str, zones: tuple[str, ...] = OFFICE_ZONES) -> DataFrame:
    """Page views and visitors per calendar day of each time zone, whatever the session's own zone."""
    messages = read_table(spark, base_dir, "user_behavior")
    b = behavior_once(messages).where((lower_trim("behavior") == "pv") & F.col("ts_ms").isNotNull())
    b = b.repartition(enough_tasks(messages), "user_id")
    days = F.explode(F.array(*[F.struct(F.lit(z).alias("zone"), local_date("ts_ms", z).alias("day")) for z in zones]))
    per_user = b.select("user_id", days.alias("d")).groupBy("d.zone", "d.day", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("zone", "day").agg(F.sum("n").alias("views"), F.count("user_id").alias("visitors"))


TRAFFIC_BY_LOCAL_DAY_SQL = """
WITH b AS (SELECT DISTINCT ON (src_partition, src_offset) user_id, epoch_ms(ts_ms) AS t FROM user_behavior
           WHERE lower(trim(behavior)) = 'pv' AND ts_ms IS NOT NULL)
SELECT zone, CAST(timezone(zone, timezone('UTC', t)) AS DATE) AS day, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM b, (VALUES ('UTC'), ('Asia/Shanghai'), ('Australia/Darwin')) z(zone) GROUP BY ALL
"""
