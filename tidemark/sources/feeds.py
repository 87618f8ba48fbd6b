"""Cleaning rules shared by the jobs of each feed.

Each function takes the raw feed DataFrame (batch or stream) and applies one
documented rule, so the jobs state their inputs in one line each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import digits_to_long, int_text, lower_trim
from tidemark.session import enough_tasks
from tidemark.streaming.copies import first_copies

MESSAGE_POSITION = ["src_partition", "src_offset"]


def behavior_once(df: DataFrame, *together: str, tasks: int | None = None) -> DataFrame:
    """One row per behaviour message of a stored table: redelivered copies share their topic position.

    Few messages have copies, so nothing is gained by looking for them before the shuffle.
    Copies are the same message and equal in every column, so they also meet where
    rows with equal ``together`` columns go; a job that groups by these next needs no
    other shuffle.
    """
    return df.repartition(tasks or enough_tasks(df), *(together or MESSAGE_POSITION)).dropDuplicates([*together, *MESSAGE_POSITION])


def behavior_once_streaming(df: DataFrame) -> DataFrame:
    """Streaming form of :func:`behavior_once`, exact however late a copy or a whole topic partition comes."""
    return first_copies(df, *MESSAGE_POSITION)


def with_behavior(df: DataFrame, name: str = "behavior") -> DataFrame:
    """Behaviour text trimmed and lower-cased."""
    return df.withColumn(name, lower_trim("behavior"))


def orders_once(df: DataFrame) -> DataFrame:
    """Order-log lines that were sent twice (equal but for ``recv_seq``) as one line,
    keeping the smallest ``recv_seq``."""
    others = [c for c in df.columns if c != "recv_seq"]
    return df.groupBy(*others).agg(F.min("recv_seq").alias("recv_seq")).select(*df.columns)


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", lower_trim("status"))


def payments(order_events: DataFrame, once: bool = True) -> DataFrame:
    """Rows of the order log whose status is 'pay' (after trim and lower-case)."""
    pays = order_events.where(lower_trim("status") == "pay")
    return orders_once(pays) if once else pays


def parsed_readings(sensor_readings: DataFrame) -> DataFrame:
    """Sensor lines with ``ts_ms`` and ``temp`` parsed (null where the text is invalid)."""
    return (sensor_readings
            .withColumn("ts_ms", digits_to_long("ts"))
            .withColumn("temp", int_text("temperature")))


def valid_readings(sensor_readings: DataFrame) -> DataFrame:
    """Readings whose time is digits and whose temperature is an integer."""
    p = parsed_readings(sensor_readings)
    return (p.where(F.col("ts_ms").isNotNull() & F.col("temp").isNotNull())
             .select("sensor_id", "recv_seq", "ts_ms", "temp"))
