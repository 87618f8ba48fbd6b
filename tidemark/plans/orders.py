"""Jobs over the order log, order status flow, login feed and exchange rates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import DAY_MS, HOUR_MS, lower_trim, upper_trim, utc_date
from tidemark.operators.changes import aggregate_changelog
from tidemark.operators.joins import asof_join, interval_join
from tidemark.operators.patterns import first_following, next_rows
from tidemark.operators.sequence import chunk_width, time_chunk, with_recent, with_running
from tidemark.session import new_work_dir, written
from tidemark.sinks import topic
from tidemark.sources.feeds import behavior_once, orders_once, payments, with_status
from tidemark.sources.tables import SCHEMAS, read_table, table_path
from tidemark.sources.topic import read_topic, taken_in


def _orders(spark, base_dir):
    return read_table(spark, base_dir, "order_events")


def _day_chunk(spark, c: str):
    return time_chunk(c, chunk_width(spark, DAY_MS))


def user_running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of each user's payments, one output row per payment row."""
    p = payments(_orders(spark, base_dir), once=False)
    r = with_running(p, ["user_id"], ["ts_ms", "recv_seq"], [("running_total", "sum", "amount")],
                     chunk=_day_chunk(spark, "ts_ms"))
    return r.select("recv_seq", "user_id", "ts_ms", "amount", F.col("running_total").cast("decimal(22,2)"))


USER_RUNNING_SPEND_SQL = """
SELECT recv_seq, user_id, ts_ms, amount,
       CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY ts_ms, recv_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total
FROM order_events WHERE lower(trim(status)) = 'pay'
"""


def user_order_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the number of order creations and their ids joined in time order."""
    c = _orders(spark, base_dir).where(lower_trim("status") == "create")
    g = c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("creates"),
        F.sort_array(F.collect_list(F.struct("ts_ms", "recv_seq", "order_id"))).alias("_l"))
    return g.select("user_id", "creates", F.array_join(F.transform("_l", lambda x: x["order_id"]), ",").alias("order_ids"))


USER_ORDER_TRAIL_SQL = """
SELECT user_id, count(*) AS creates, string_agg(order_id, ',' ORDER BY ts_ms, recv_seq) AS order_ids
FROM order_events WHERE lower(trim(status)) = 'create' GROUP BY user_id
"""


# Rate version tables are counted, and broadcast up to this many rows.
RATE_BROADCAST_LIMIT = 100_000


def _rates(spark, base_dir):
    r = read_table(spark, base_dir, "currency_rates").dropDuplicates(["change_seq"])
    return r.withColumn("currency", upper_trim("currency")).withColumn("_t", F.unix_micros("update_time"))


def orders_with_latest_usd_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order-log row with the latest US dollar rate known at its time.

    The rate is a control value shared by all rows: an as-of join on a constant
    key, which the chunked scan spreads over time ranges.
    """
    o = _orders(spark, base_dir).withColumn("_k", F.lit(0)).withColumn("_t", F.col("ts_ms") * F.lit(1000))
    usd = (_rates(spark, base_dir).where((F.col("currency") == "USD") & F.col("conversion_rate").isNotNull())
           .withColumn("_k", F.lit(0)).select("_k", "_t", "change_seq", "conversion_rate", "update_time"))
    j = asof_join(o, usd, ["_k"], ["_k"], "_t", "_t", ["change_seq"], ["conversion_rate", "update_time"],
                  chunk=chunk_width(spark, HOUR_MS) * 1000, broadcast_limit=RATE_BROADCAST_LIMIT)
    return j.select("recv_seq", "order_id", "ts_ms", F.col("conversion_rate").alias("usd_rate"),
                    F.col("update_time").alias("usd_rate_time"))


ORDERS_WITH_LATEST_USD_RATE_SQL = """
WITH usd AS (SELECT DISTINCT ON (change_seq) conversion_rate, update_time::TIMESTAMP AS ut, change_seq
             FROM currency_rates WHERE upper(trim(currency)) = 'USD' AND conversion_rate IS NOT NULL),
m AS (SELECT o.recv_seq, u.conversion_rate, u.ut,
             row_number() OVER (PARTITION BY o.recv_seq ORDER BY u.ut DESC, u.change_seq DESC) AS rn
      FROM order_events o JOIN usd u ON u.ut <= epoch_ms(o.ts_ms))
SELECT o.recv_seq, o.order_id, o.ts_ms, m.conversion_rate AS usd_rate, m.ut AS usd_rate_time
FROM order_events o LEFT JOIN m ON m.recv_seq = o.recv_seq AND m.rn = 1
"""


def unified_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The login feed and the order log merged into one stream, each with its own transform."""
    lg = read_table(spark, base_dir, "logins")
    uid = F.when(F.col("user_id").rlike("^[0-9]+$"), F.expr("try_cast(user_id AS bigint)"))
    a = lg.select(F.lit("login").alias("side"), F.col("recv_seq").alias("seq"), uid.alias("user_id"),
                  F.concat(F.lit("login_"), F.coalesce(lower_trim("login_status"), F.lit(""))).alias("kind"),
                  F.col("event_ms").alias("at_ms"))
    o = _orders(spark, base_dir)
    b = o.select(F.lit("order").alias("side"), F.col("recv_seq").alias("seq"), "user_id",
                 F.concat(F.lit("order_"), F.coalesce(lower_trim("status"), F.lit(""))).alias("kind"),
                 F.col("ts_ms").alias("at_ms"))
    return a.unionByName(b)


UNIFIED_USER_ACTIVITY_SQL = """
SELECT 'login' AS side, recv_seq AS seq,
       CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
       'login_' || coalesce(lower(trim(login_status)), '') AS kind, event_ms AS at_ms
FROM logins
UNION ALL
SELECT 'order', recv_seq, user_id, 'order_' || coalesce(lower(trim(status)), ''), ts_ms FROM order_events
"""


def order_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and amounts for every combination of currency and status, with all subtotals."""
    o = _orders(spark, base_dir).select(upper_trim("currency").alias("currency"),
                                        upper_trim("status").alias("status"), "amount")
    g = o.cube("currency", "status").agg(
        (F.lit(3) - F.lit(2) * F.grouping("currency") - F.grouping("status")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
    return g.select("level", "currency", "status", "rows", "amount")


ORDER_CUBE_SQL = """
SELECT (3 - GROUPING(currency, status))::INTEGER AS level, currency, status, count(*) AS rows,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM (SELECT upper(trim(currency)) AS currency, upper(trim(status)) AS status, amount FROM order_events)
GROUP BY CUBE (currency, status)
"""


def order_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per UTC day and currency, with day subtotals and a grand total."""
    p = payments(_orders(spark, base_dir), once=False).select(
        utc_date("ts_ms").alias("day"), upper_trim("currency").alias("currency"), "amount")
    g = p.rollup("day", "currency").agg(
        (F.lit(2) - F.grouping("day") - F.grouping("currency")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("pays"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
    return g.select("level", "day", "currency", "pays", "amount")


ORDER_DAILY_ROLLUP_SQL = """
SELECT (2 - GROUPING(day) - GROUPING(currency))::INTEGER AS level, day, currency, count(*) AS pays,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM (SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, upper(trim(currency)) AS currency, amount
      FROM order_events WHERE lower(trim(status)) = 'pay')
GROUP BY ROLLUP (day, currency)
"""


def user_spend_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running paid total per user as a retract changelog: +I, then -U old / +U new."""
    p = payments(_orders(spark, base_dir)).where(F.col("amount").isNotNull())
    c = aggregate_changelog(p.select("user_id", "recv_seq", "ts_ms", "amount"), ["user_id"], ["ts_ms", "recv_seq"],
                            "amount", chunk=_day_chunk(spark, "ts_ms"))
    return c.select("user_id", F.col("recv_seq").alias("pay_seq"), "op", "total")


USER_SPEND_CHANGELOG_SQL = """
WITH p AS (SELECT order_id, user_id, status, tx_id, amount, currency, ts_ms, min(recv_seq) AS recv_seq
           FROM order_events WHERE lower(trim(status)) = 'pay' AND amount IS NOT NULL
           GROUP BY order_id, user_id, status, tx_id, amount, currency, ts_ms),
r AS (SELECT user_id, recv_seq, amount,
             sum(amount) OVER w AS total, row_number() OVER w AS n
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_id, recv_seq AS pay_seq, '+I' AS op, CAST(total AS DECIMAL(22,2)) AS total FROM r WHERE n = 1
UNION ALL SELECT user_id, recv_seq, '-U', CAST(total - amount AS DECIMAL(22,2)) FROM r WHERE n > 1
UNION ALL SELECT user_id, recv_seq, '+U', CAST(total AS DECIMAL(22,2)) FROM r WHERE n > 1
"""


def _priced_payments(spark, base_dir):
    p = payments(_orders(spark, base_dir)).where(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    return p.withColumn("currency", upper_trim("currency")).withColumn("_t", F.col("ts_ms") * F.lit(1000))


def _converted(j: DataFrame, with_time: bool = True) -> DataFrame:
    cols = ["recv_seq"] + (["order_id"] if with_time else []) + ["currency", "amount",
                                                                 F.col("conversion_rate").alias("rate")]
    if with_time:
        cols.append(F.col("update_time").alias("rate_time"))
    cols.append((F.col("amount") * F.col("conversion_rate")).cast("decimal(38,4)").alias("converted"))
    return j.select(*cols)


def valued_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with the rate version valid at their event time and the ``converted`` amount (as-of join)."""
    p = _priced_payments(spark, base_dir)
    v = _rates(spark, base_dir).select("currency", "_t", "change_seq", "conversion_rate", "update_time")
    j = asof_join(p, v, ["currency"], ["currency"], "_t", "_t", ["change_seq"],
                  ["conversion_rate", "update_time", "change_seq"], how="inner", broadcast_limit=RATE_BROADCAST_LIMIT)
    return j.withColumn("converted", (F.col("amount") * F.col("conversion_rate")).cast("decimal(38,4)"))


def order_value_in_base_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment converted with the rate version valid at its event time."""
    return _converted(valued_payments(spark, base_dir))


_PAYMENTS_CTE = """
p AS (SELECT order_id, user_id, status, tx_id, amount, upper(trim(currency)) AS currency, ts_ms,
             min(recv_seq) AS recv_seq
      FROM order_events WHERE lower(trim(status)) = 'pay' AND amount IS NOT NULL AND currency IS NOT NULL
      GROUP BY order_id, user_id, status, tx_id, amount, upper(trim(currency)), ts_ms),
v AS (SELECT DISTINCT ON (change_seq) upper(trim(currency)) AS currency, conversion_rate,
             update_time::TIMESTAMP AS ut, change_seq FROM currency_rates)"""

ORDER_VALUE_IN_BASE_CURRENCY_SQL = "WITH " + _PAYMENTS_CTE + """,
m AS (SELECT p.*, v.conversion_rate, v.ut,
             row_number() OVER (PARTITION BY p.recv_seq ORDER BY v.ut DESC, v.change_seq DESC) AS rn
      FROM p JOIN v ON v.currency = p.currency AND v.ut <= epoch_ms(p.ts_ms))
SELECT recv_seq, order_id, currency, amount, conversion_rate AS rate, ut AS rate_time,
       CAST(amount * conversion_rate AS DECIMAL(38,4)) AS converted
FROM m WHERE rn = 1
"""


def order_value_latest_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment converted with the newest known rate of its currency."""
    p = _priced_payments(spark, base_dir)
    newest = (_rates(spark, base_dir).groupBy("currency")
              .agg(F.max_by("conversion_rate", F.struct("update_time", "change_seq")).alias("conversion_rate")))
    j = p.join(newest, "currency")
    return _converted(j, with_time=False)


ORDER_VALUE_LATEST_RATE_SQL = "WITH " + _PAYMENTS_CTE + """,
n AS (SELECT currency, conversion_rate AS rate
      FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY ut DESC, change_seq DESC) AS rn FROM v)
      WHERE rn = 1)
SELECT p.recv_seq, p.currency, p.amount, n.rate, CAST(p.amount * n.rate AS DECIMAL(38,4)) AS converted
FROM p JOIN n ON n.currency = p.currency
"""


def order_rate_broadcast_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments enriched from a rate update stream: last write wins, updates without a rate ignored."""
    p = _priced_payments(spark, base_dir)
    v = (_rates(spark, base_dir).where(F.col("conversion_rate").isNotNull())
         .select("currency", "_t", "change_seq", "conversion_rate", "update_time"))
    j = asof_join(p, v, ["currency"], ["currency"], "_t", "_t", ["change_seq"], ["conversion_rate"], how="inner",
                  chunk=chunk_width(spark, HOUR_MS) * 1000, broadcast_limit=RATE_BROADCAST_LIMIT)
    return _converted(j, with_time=False)


ORDER_RATE_BROADCAST_JOIN_SQL = "WITH " + _PAYMENTS_CTE + """,
m AS (SELECT p.*, v.conversion_rate,
             row_number() OVER (PARTITION BY p.recv_seq ORDER BY v.ut DESC, v.change_seq DESC) AS rn
      FROM p JOIN v ON v.currency = p.currency AND v.ut <= epoch_ms(p.ts_ms) AND v.conversion_rate IS NOT NULL)
SELECT recv_seq, currency, amount, conversion_rate AS rate,
       CAST(amount * conversion_rate AS DECIMAL(38,4)) AS converted
FROM m WHERE rn = 1
"""


def pay_buy_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment with the same user's buy clicks from 5 minutes before to 10 minutes after."""
    p = payments(_orders(spark, base_dir)).select(F.col("recv_seq").alias("pay_seq"), "user_id",
                                                  F.col("ts_ms").alias("pay_ms"))
    b = behavior_once(read_table(spark, base_dir, "user_behavior"))
    b = b.where((lower_trim("behavior") == "buy") & F.col("ts_ms").isNotNull()).select(
        "src_partition", "src_offset", "user_id", F.col("ts_ms").alias("buy_ms"), "item_id")
    j = interval_join(p, b, ["user_id"], "pay_ms", "buy_ms", -300_000, 600_000)
    return j.select("pay_seq", "src_partition", "src_offset", "user_id", "pay_ms", "buy_ms", "item_id")


PAY_BUY_INTERVAL_JOIN_SQL = """
WITH p AS (SELECT order_id, user_id, status, tx_id, amount, currency, ts_ms, min(recv_seq) AS recv_seq
           FROM order_events WHERE lower(trim(status)) = 'pay'
           GROUP BY order_id, user_id, status, tx_id, amount, currency, ts_ms),
b AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
SELECT p.recv_seq AS pay_seq, b.src_partition, b.src_offset, p.user_id, p.ts_ms AS pay_ms, b.ts_ms AS buy_ms,
       b.item_id
FROM p JOIN b ON b.user_id = p.user_id AND lower(trim(b.behavior)) = 'buy' AND b.ts_ms IS NOT NULL
 AND p.ts_ms - 300000 <= b.ts_ms AND b.ts_ms < p.ts_ms + 600000
"""


def pay_with_last_login(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment with the same user's latest login at or before the payment time."""
    p = payments(_orders(spark, base_dir), once=False).withColumn("_uid", F.col("user_id").cast("string"))
    lg = read_table(spark, base_dir, "logins").select(
        F.col("user_id").alias("_uid"), F.col("event_ms").alias("login_ms"), F.col("ip").alias("login_ip"),
        lower_trim("login_status").alias("login_status"), F.col("recv_seq").alias("_lseq"))
    j = asof_join(p, lg, ["_uid"], ["_uid"], "ts_ms", "login_ms", ["_lseq"],
                  ["login_ms", "login_ip", "login_status"], chunk=chunk_width(spark, DAY_MS))
    return j.select(F.col("recv_seq").alias("pay_seq"), "user_id", F.col("ts_ms").alias("pay_ms"),
                    "login_ms", "login_ip", "login_status")


PAY_WITH_LAST_LOGIN_SQL = """
WITH p AS (SELECT * FROM order_events WHERE lower(trim(status)) = 'pay'),
m AS (SELECT p.recv_seq, l.event_ms, l.ip, lower(trim(l.login_status)) AS st,
             row_number() OVER (PARTITION BY p.recv_seq ORDER BY l.event_ms DESC, l.recv_seq DESC) AS rn
      FROM p JOIN logins l ON l.user_id = CAST(p.user_id AS VARCHAR) AND l.event_ms <= p.ts_ms)
SELECT p.recv_seq AS pay_seq, p.user_id, p.ts_ms AS pay_ms, m.event_ms AS login_ms, m.ip AS login_ip,
       m.st AS login_status
FROM p LEFT JOIN m ON m.recv_seq = p.recv_seq AND m.rn = 1
"""


def order_create_pay_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (create, pay) pair of one order id, whatever their times."""
    o = _orders(spark, base_dir).withColumn("s", lower_trim("status"))
    c = o.where(F.col("s") == "create").select("order_id", F.col("recv_seq").alias("create_seq"),
                                                F.col("ts_ms").alias("c_ms"))
    p = o.where(F.col("s") == "pay").select("order_id", F.col("recv_seq").alias("pay_seq"),
                                             F.col("ts_ms").alias("p_ms"))
    return c.join(p, "order_id").select("order_id", "create_seq", "pay_seq",
                                        (F.col("p_ms") - F.col("c_ms")).alias("delay_ms"))


ORDER_CREATE_PAY_PAIRS_SQL = """
SELECT c.order_id, c.recv_seq AS create_seq, p.recv_seq AS pay_seq, p.ts_ms - c.ts_ms AS delay_ms
FROM order_events c JOIN order_events p ON c.order_id = p.order_id
WHERE lower(trim(c.status)) = 'create' AND lower(trim(p.status)) = 'pay'
"""


def user_activity_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, behaviour rows and payments side by side, keeping one-sided users."""
    b = (behavior_once(read_table(spark, base_dir, "user_behavior")).where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("behavior_rows")))
    p = (payments(_orders(spark, base_dir), once=False).where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("pays"),
                                 F.sum("amount").cast("decimal(22,2)").alias("paid_amount")))
    j = b.join(p, "user_id", "full")
    return j.select("user_id", F.coalesce("behavior_rows", F.lit(0)).alias("behavior_rows"),
                    F.coalesce("pays", F.lit(0)).alias("pays"), "paid_amount")


USER_ACTIVITY_COGROUP_SQL = """
WITH b AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
           WHERE user_id IS NOT NULL GROUP BY user_id),
p AS (SELECT user_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(22,2)) AS amt FROM order_events
      WHERE lower(trim(status)) = 'pay' AND user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(b.user_id, p.user_id) AS user_id, coalesce(b.n, 0) AS behavior_rows, coalesce(p.n, 0) AS pays,
       p.amt AS paid_amount
FROM b FULL JOIN p ON b.user_id = p.user_id
"""


def behavior_of_paying_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour messages of users with at least one payment (a semi join)."""
    b = behavior_once(read_table(spark, base_dir, "user_behavior"))
    payers = payments(_orders(spark, base_dir), once=False).select("user_id")
    return b.join(payers, "user_id", "left_semi").select("src_partition", "src_offset", "user_id", "item_id", "ts_ms")


BEHAVIOR_OF_PAYING_USERS_SQL = """
SELECT src_partition, src_offset, user_id, item_id, ts_ms
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior)
WHERE user_id IN (SELECT user_id FROM order_events WHERE lower(trim(status)) = 'pay')
"""


def payment_timeout_matches(order_events: DataFrame, within_ms: int = 30_000, chunk_ms: int = DAY_MS) -> DataFrame:
    """For every order creation, whether a payment of the order follows in time, and the first such payment.

    Orders are searched per stretch of ``chunk_ms``, so that even an order id
    with a large share of the log is spread over tasks.  Only payments within
    ``within_ms`` matter: those at the start of a stretch are also given to the
    one before.
    """
    o = orders_once(order_events.withColumn("status", lower_trim("status")).where(
        F.col("status").isin("create", "pay")))
    size = max(chunk_ms, within_ms)
    own, before = time_chunk("ts_ms", size), time_chunk(F.col("ts_ms") - within_ms, size)
    is_pay = F.col("status") == "pay"
    placed = o.withColumn("_part", F.explode(F.when(is_pay & (before < own), F.array(before, own)).otherwise(F.array(own))))
    later = Window.partitionBy("order_id", "_part").orderBy("ts_ms", "recv_seq").rowsBetween(1, Window.unboundedFollowing)
    m = placed.withColumn("_pay", F.first(F.when(is_pay, F.struct("ts_ms", "tx_id")), ignorenulls=True).over(later))
    c = m.where(F.col("status") == "create")
    paid = F.col("_pay").isNotNull() & (F.col("_pay.ts_ms") - F.col("ts_ms") < within_ms)
    return c.select("order_id", F.col("recv_seq").alias("create_seq"), F.col("ts_ms").alias("create_ms"),
                    F.when(paid, "paid").otherwise("timeout").alias("outcome"),
                    F.when(paid, F.col("_pay.ts_ms")).alias("pay_ms"),
                    F.when(paid, F.col("_pay.tx_id")).alias("tx_id"),
                    (F.col("ts_ms") + F.lit(within_ms)).alias("deadline_ms"))


def order_payment_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every order creation, whether a payment follows within 30 s, else a timeout row."""
    return payment_timeout_matches(_orders(spark, base_dir), chunk_ms=chunk_width(spark, DAY_MS))


ORDER_PAYMENT_TIMEOUT_SQL = """
WITH o AS (SELECT order_id, user_id, lower(trim(status)) AS status, tx_id, amount, currency, ts_ms,
                  min(recv_seq) AS recv_seq
           FROM order_events WHERE lower(trim(status)) IN ('create', 'pay')
           GROUP BY order_id, user_id, lower(trim(status)), tx_id, amount, currency, ts_ms),
m AS (SELECT c.order_id, c.recv_seq, c.ts_ms, p.ts_ms AS pay_ms, p.tx_id,
             row_number() OVER (PARTITION BY c.recv_seq ORDER BY p.ts_ms, p.recv_seq) AS rn
      FROM o c LEFT JOIN o p ON p.order_id = c.order_id AND p.status = 'pay'
       AND (p.ts_ms > c.ts_ms OR (p.ts_ms = c.ts_ms AND p.recv_seq > c.recv_seq))
      WHERE c.status = 'create')
SELECT order_id, recv_seq AS create_seq, ts_ms AS create_ms,
       CASE WHEN pay_ms - ts_ms < 30000 THEN 'paid' ELSE 'timeout' END AS outcome,
       CASE WHEN pay_ms - ts_ms < 30000 THEN pay_ms END AS pay_ms,
       CASE WHEN pay_ms - ts_ms < 30000 THEN tx_id END AS tx_id, ts_ms + 30000 AS deadline_ms
FROM m WHERE rn = 1
"""


def payment_timeouts_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment timeouts published as comma-separated messages keyed by order id, read back.

    Without a broker the topic is a folder of files with the message columns.
    """
    t = order_payment_timeout(spark, base_dir).where(F.col("outcome") == "timeout")
    target = os.path.join(new_work_dir(spark, "timeouts_topic"), "payment_timeouts")
    topic.write_messages(topic.to_messages(t, "order_id", ["order_id", "create_ms", "deadline_ms"]), target)
    return topic.read_messages(spark, target)


PAYMENT_TIMEOUTS_TO_TOPIC_SQL = ORDER_PAYMENT_TIMEOUT_SQL[:ORDER_PAYMENT_TIMEOUT_SQL.index("SELECT order_id, recv_seq AS create_seq")] + """
SELECT order_id AS key, order_id || ',' || ts_ms || ',' || (ts_ms + 30000) AS value
FROM m WHERE rn = 1 AND NOT coalesce(pay_ms - ts_ms < 30000, false)
"""


def order_funnel(spark: SparkSession, base_dir: str, within_ms: int = 30_000) -> DataFrame:
    """Order flows passing statuses 1, 2, 3 in adjacent events within 30 s, as success or timeout."""
    s = read_table(spark, base_dir, "order_status").where(F.col("status").isNotNull())
    n = next_rows(s, ["user_id"], ["ts", "recv_seq"], ["status", "ts"], n=2, chunk=_day_chunk(spark, "ts"))
    r0 = n.where(F.col("status") == 1)
    dl = F.col("ts") + F.lit(within_ms)
    s1, t1, s2, t2 = F.col("status_next1"), F.col("ts_next1"), F.col("status_next2"), F.col("ts_next2")
    step1_ok = F.coalesce((s1 == 2) & (t1 < dl), F.lit(False))
    step2_ok = F.coalesce((s2 == 3) & (t2 < dl), F.lit(False))
    success = step1_ok & step2_ok
    # First failing step: a missing or late row is a timeout; an early wrong status gives nothing.
    fail1_timeout = t1.isNull() | (t1 >= dl)
    fail2_timeout = t2.isNull() | (t2 >= dl)
    timeout = (~step1_ok & fail1_timeout) | (step1_ok & ~step2_ok & fail2_timeout)
    out = r0.where(success | timeout)
    return out.select("user_id", F.col("recv_seq").alias("start_seq"), F.col("ts").alias("start_ms"),
                      F.when(success, "success").otherwise("timeout").alias("outcome"),
                      F.when(success, t2).otherwise(dl).alias("end_ms"))


ORDER_FUNNEL_SQL = """
WITH s AS (SELECT *, lead(status, 1) OVER w AS s1, lead(ts, 1) OVER w AS t1, lead(status, 2) OVER w AS s2,
                  lead(ts, 2) OVER w AS t2
           FROM order_status WHERE status IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, recv_seq)),
c AS (SELECT *, ts + 30000 AS dl FROM s WHERE status = 1),
e AS (SELECT *, (s1 = 2 AND t1 < dl) AS ok1, (s2 = 3 AND t2 < dl) AS ok2 FROM c),
f AS (SELECT *, coalesce(ok1 AND ok2, false) AS success,
             (NOT coalesce(ok1, false) AND (t1 IS NULL OR t1 >= dl))
             OR (coalesce(ok1, false) AND NOT coalesce(ok2, false) AND (t2 IS NULL OR t2 >= dl)) AS timeout FROM e)
SELECT user_id, recv_seq AS start_seq, ts AS start_ms, CASE WHEN success THEN 'success' ELSE 'timeout' END AS outcome,
       CASE WHEN success THEN t2 ELSE dl END AS end_ms
FROM f WHERE success OR timeout
"""


def fraud_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """A payment under 1.00 immediately followed by one over 500.00 within a minute."""
    p = payments(_orders(spark, base_dir)).where(F.col("amount").isNotNull())
    n = next_rows(p, ["user_id"], ["ts_ms", "recv_seq"], ["amount", "ts_ms", "recv_seq"],
                  chunk=_day_chunk(spark, "ts_ms"))
    m = n.where((F.col("amount") < 1) & (F.col("amount_next1") > 500)
                & (F.col("ts_ms_next1") - F.col("ts_ms") < 60_000))
    return m.select("user_id", F.col("recv_seq").alias("small_seq"), F.col("recv_seq_next1").alias("large_seq"),
                    F.col("amount").alias("small_amount"), F.col("amount_next1").alias("large_amount"),
                    F.col("ts_ms").alias("small_ms"), F.col("ts_ms_next1").alias("large_ms"))


FRAUD_ALERT_SQL = """
WITH p AS (SELECT order_id, user_id, status, tx_id, amount, currency, ts_ms, min(recv_seq) AS recv_seq
           FROM order_events WHERE lower(trim(status)) = 'pay' AND amount IS NOT NULL
           GROUP BY order_id, user_id, status, tx_id, amount, currency, ts_ms),
n AS (SELECT *, lead(amount) OVER w AS a2, lead(ts_ms) OVER w AS t2, lead(recv_seq) OVER w AS s2
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, recv_seq))
SELECT user_id, recv_seq AS small_seq, s2 AS large_seq, amount AS small_amount, a2 AS large_amount,
       ts_ms AS small_ms, t2 AS large_ms
FROM n WHERE amount < 1 AND a2 > 500 AND t2 - ts_ms < 60000
"""


def login_failures_from(logins: DataFrame, within_ms: int = 2_000, chunk=None) -> DataFrame:
    """Two adjacent failed logins of one user less than ``within_ms`` apart; rows whose
    status is neither fail nor success are ignored, a success breaks adjacency."""
    lg = logins.withColumn("st", lower_trim("login_status"))
    v = lg.where(F.col("st").isin("fail", "success"))
    n = next_rows(v, ["user_id"], ["event_ms", "recv_seq"], ["st", "event_ms", "recv_seq"], chunk=chunk)
    m = n.where((F.col("st") == "fail") & (F.col("st_next1") == "fail")
                & (F.col("event_ms_next1") - F.col("event_ms") < within_ms))
    return m.select("user_id", F.col("recv_seq").alias("first_seq"), F.col("recv_seq_next1").alias("second_seq"),
                    F.col("event_ms").alias("first_fail_ms"), F.col("event_ms_next1").alias("second_fail_ms"))


def login_failures(spark: SparkSession, base_dir: str, within_ms: int = 2_000) -> DataFrame:
    """Two adjacent failed logins of one user less than 2 s apart, written to an alert table."""
    alerts = login_failures_from(read_table(spark, base_dir, "logins"), within_ms, chunk=_day_chunk(spark, "event_ms"))
    return written(alerts, "login_alerts")


LOGIN_FAILURES_SQL = """
WITH v AS (SELECT *, lower(trim(login_status)) AS st FROM logins WHERE lower(trim(login_status)) IN ('fail', 'success')),
n AS (SELECT *, lead(st) OVER w AS st2, lead(event_ms) OVER w AS t2, lead(recv_seq) OVER w AS s2
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, recv_seq))
SELECT user_id, recv_seq AS first_seq, s2 AS second_seq, event_ms AS first_fail_ms, t2 AS second_fail_ms
FROM n WHERE st = 'fail' AND st2 = 'fail' AND t2 - event_ms < 2000
"""


def latest_login_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's most recent login line (deduplication by key, map-side partial max)."""
    lg = read_table(spark, base_dir, "logins")
    g = lg.groupBy("user_id").agg(F.max_by(F.struct("event_ms", "login_status", "ip", "recv_seq"),
                                           F.struct("event_ms", "recv_seq")).alias("r"))
    return g.select("user_id", "r.event_ms", lower_trim("r.login_status").alias("login_status"), "r.ip", "r.recv_seq")


LATEST_LOGIN_PER_USER_SQL = """
SELECT user_id, event_ms, lower(trim(login_status)) AS login_status, ip, recv_seq
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ms DESC, recv_seq DESC) AS rn FROM logins)
WHERE rn = 1
"""


def login_failure_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login attempts, failures and failure share per UTC hour (status trimmed and lower-cased)."""
    lg = read_table(spark, base_dir, "logins").withColumn("st", lower_trim("login_status"))
    v = lg.where(F.col("st").isin("fail", "success"))
    g = v.groupBy((F.floor(F.col("event_ms") / 3_600_000) * 3_600_000).cast("long").alias("hs")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("st") == "fail").alias("failures"))
    return g.select(F.timestamp_millis("hs").alias("hour_start"), "attempts", "failures",
                    (F.col("failures") / F.col("attempts")).alias("failure_share"))


LOGIN_FAILURE_RATE_HOURLY_SQL = """
SELECT epoch_ms(floor(event_ms / 3600000.0)::BIGINT * 3600000) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(login_status)) = 'fail') AS failures,
       count(*) FILTER (WHERE lower(trim(login_status)) = 'fail') / count(*) AS failure_share
FROM logins WHERE lower(trim(login_status)) IN ('fail', 'success') GROUP BY 1
"""


def order_pay_latency_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of creation and payment currency, how long orders took to be paid:
    the count and approximate 50th, 90th and 99th percentiles of the delay from a
    creation to the first later payment of the order.

    Percentiles come from a mergeable sketch (partial aggregation), with rank
    error at most ``1 / accuracy`` of each group's size.
    """
    o = orders_once(_orders(spark, base_dir).withColumn("status", lower_trim("status"))
                    .where(F.col("status").isin("create", "pay")))
    m = first_following(o, ["order_id"], [F.col("ts_ms"), F.col("recv_seq")], F.col("status") == "pay",
                        ["ts_ms", "currency"], name="_pay", chunk=_day_chunk(spark, "ts_ms"))
    c = m.where((F.col("status") == "create") & F.col("_pay").isNotNull())
    d = c.select(utc_date("ts_ms").alias("day"), upper_trim("_pay.currency").alias("currency"),
                 (F.col("_pay.ts_ms") - F.col("ts_ms")).alias("delay_ms"))
    g = d.groupBy("day", "currency").agg(
        F.count(F.lit(1)).alias("pays"),
        F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return g.select("day", "currency", "pays", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p90_ms"),
                    F.col("_p")[2].alias("p99_ms"))


def risk_features(order_events: DataFrame, logins: DataFrame, minute_ms: int = 60_000) -> DataFrame:
    """For every payment, what its user had done by then: earlier payments, payments within a minute, failed logins.

    Payments of equal time don't count as earlier than each other.  Failed logins
    are those since the last success.
    """
    spark = order_events.sparkSession
    chunk = lambda c: time_chunk(c, chunk_width(spark, HOUR_MS))
    pays = orders_once(with_status(order_events).where("status = 'pay'")).select("recv_seq", "user_id", "ts_ms", "amount")
    known = pays.where(F.col("user_id").isNotNull())
    tried = logins.select(F.col("user_id").alias("user"), F.col("event_ms").alias("ms"), "recv_seq", F.lit(0).alias("pay"),
                          lower_trim("login_status").alias("status")).where(F.col("status").isin("fail", "success"))
    paid = known.select(F.col("user_id").cast("string").alias("user"), F.col("ts_ms").alias("ms"), "recv_seq", F.lit(1).alias("pay"),
                        F.lit("pay").alias("status"), "user_id", "amount")
    both = tried.unionByName(paid, allowMissingColumns=True).withColumn("fail", (F.col("status") == "fail").cast("long"))
    order = ["ms", "pay", "recv_seq"]
    fails = with_running(both, ["user"], order, [("fails", "sum", "fail")], chunk=chunk("ms"))
    fails = fails.withColumn("settled", F.when(F.col("status") == "success", F.col("fails")))
    since = with_running(fails, ["user"], order, [("before", "max", "settled")], chunk=chunk("ms")).where("pay = 1").select(
        "recv_seq", "user_id", F.col("ms").alias("ts_ms"), "amount",
        (F.col("fails") - F.coalesce("before", F.lit(0))).cast("long").alias("failed_logins"))
    earlier = with_running(since, ["user_id"], ["ts_ms"], [("earlier", "count", None), ("highest_earlier", "max", "amount")],
                           chunk=chunk("ts_ms"), exclusive=True, ties=True)
    full = with_recent(earlier, ["user_id"], "ts_ms", minute_ms - 1, {"last_minute": F.count(F.lit(1))}, chunk_width(spark, HOUR_MS))
    columns = ["recv_seq", "user_id", "ts_ms", "amount", "earlier", "highest_earlier", "last_minute", "failed_logins"]
    unknown = pays.where(F.col("user_id").isNull()).withColumns({
        "earlier": F.lit(0).cast("long"), "highest_earlier": F.lit(None).cast("decimal(12,2)"), "last_minute": F.lit(1).cast("long"),
        "failed_logins": F.lit(0).cast("long")})
    return full.select(*columns).unionByName(unknown.select(*columns))


def payment_risk_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts about each payment's user as they stood at that moment, for a fraud check.

    Both feeds are taken in as streams to their end before they are combined, so
    the slower one loses nothing.
    """
    feeds = [taken_in(read_topic(spark, table_path(base_dir, n), SCHEMAS[n]), n) for n in ("order_events", "logins")]
    return risk_features(*feeds)


PAYMENT_RISK_FEATURES_SQL = """
WITH p AS (SELECT min(recv_seq) AS recv_seq, user_id, ts_ms, amount FROM order_events WHERE lower(trim(status)) = 'pay'
           GROUP BY order_id, user_id, tx_id, amount, currency, ts_ms),
l AS (SELECT user_id, event_ms, recv_seq, lower(trim(login_status)) AS s FROM logins WHERE lower(trim(login_status)) IN ('fail', 'success')),
e AS (SELECT p.recv_seq, count(*) FILTER (WHERE q.ts_ms < p.ts_ms) AS earlier, max(q.amount) FILTER (WHERE q.ts_ms < p.ts_ms) AS highest,
             count(*) FILTER (WHERE q.ts_ms BETWEEN p.ts_ms - 59999 AND p.ts_ms) AS recent
      FROM p JOIN p q ON q.user_id = p.user_id GROUP BY p.recv_seq),
f AS (SELECT p.recv_seq, list(s ORDER BY event_ms DESC, l.recv_seq DESC) AS tried
      FROM p JOIN l ON l.user_id = CAST(p.user_id AS VARCHAR) AND l.event_ms <= p.ts_ms GROUP BY p.recv_seq)
SELECT recv_seq, user_id, ts_ms, amount, coalesce(earlier, 0) AS earlier, highest AS highest_earlier, coalesce(recent, 1) AS last_minute,
       coalesce(CASE WHEN list_contains(tried, 'success') THEN list_position(tried, 'success') - 1 ELSE len(tried) END, 0) AS failed_logins
FROM p LEFT JOIN e USING (recv_seq) LEFT JOIN f USING (recv_seq)
"""
