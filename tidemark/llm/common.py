"""Reading corpus tables; ``stored`` keeps intermediate tables in the shared work folder."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import written as stored

__all__ = ["WORD", "free_name", "read_corpus", "small_side", "stored"]

# Words are runs of characters other than the ASCII space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder; the path may lie in any store that Spark reads."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer form of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_side(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark a stored table for broadcast when it is counted to hold at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df
