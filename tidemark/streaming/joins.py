"""Stream-stream join of order creations and payments by order id.

Both sides come from one order-log stream.  There is no time bound, so each
side's rows stay in join state and every (create, pay) pair is emitted once,
whatever the order of arrival; bound the state with watermarks and a time
condition when the feed allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import lower_trim


def create_pay_pairs_stream(order_events: DataFrame) -> DataFrame:
    o = order_events.withColumn("_s", lower_trim("status"))
    c = o.where(F.col("_s") == "create").select("order_id", F.col("recv_seq").alias("create_seq"),
                                                 F.col("ts_ms").alias("c_ms"))
    p = o.where(F.col("_s") == "pay").select(F.col("order_id").alias("_pay_order"), F.col("recv_seq").alias("pay_seq"),
                                              F.col("ts_ms").alias("p_ms"))
    j = c.join(p, F.col("order_id") == F.col("_pay_order"))
    return j.select("order_id", "create_seq", "pay_seq", (F.col("p_ms") - F.col("c_ms")).alias("delay_ms"))
