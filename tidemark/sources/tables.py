"""Declared schemas of the shop's raw feeds and a reader that applies them.

Schemas are declared rather than inferred so that a job reads the same types
whatever files it meets, and so that a streaming read of a landing folder gets
the same columns as a batch read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS, _D = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(("user_id", _L), ("item_id", _L), ("category_id", _I), ("behavior", _S),
                             ("ts_ms", _L), ("src_partition", _I), ("src_offset", _L), ("ingest_ts", _TS)),
    "web_logs": _schema(("ip", _S), ("user_id", _L), ("event_time", _L), ("method", _S), ("url", _S),
                        ("ip_num", _L)),
    "logins": _schema(("user_id", _S), ("login_status", _S), ("event_ms", _L), ("ip", _S), ("recv_seq", _L)),
    "order_events": _schema(("order_id", _S), ("user_id", _L), ("status", _S), ("tx_id", _S),
                            ("amount", T.DecimalType(12, 2)), ("currency", _S), ("ts_ms", _L),
                            ("recv_seq", _L)),
    "order_status": _schema(("user_id", _S), ("status", _I), ("ts", _L), ("recv_seq", _L)),
    "sensor_readings": _schema(("sensor_id", _S), ("ts", _S), ("temperature", _S), ("recv_seq", _L)),
    "currency_rates": _schema(("currency", _S), ("conversion_rate", T.DecimalType(32, 2)),
                              ("update_time", _TS), ("change_seq", _L)),
    "product_dim": _schema(("item_id", _L), ("category_id", _I), ("title", _S), ("brand", _S),
                           ("price", T.DecimalType(10, 2)), ("updated_at", _TS)),
    "product_mutations": _schema(("mutation_seq", _L), ("op", _S), ("item_id", _L), ("payload", _S),
                                 ("mutated_at", _TS)),
    "cdc_order_messages": _schema(("topic_partition", _I), ("topic_offset", _L), ("msg_key", _S),
                                  ("msg_value", _S), ("msg_ts", _TS)),
    "user_writes": _schema(("commit_time", _S), ("write_op", _S), ("write_seq", _L), ("id", _L),
                           ("name", _S), ("age", _I), ("create_time", _D), ("update_time", _D),
                           ("partition_path", _S)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed of ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files of feed ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
