r"""Tables as comma-separated text files that come back without loss.

Line breaks and backslashes in texts are written as ``\n``, ``\r`` and ``\b``
after a backslash, so every row is one line and files stay splittable; ``\N``
stands for null, and every field is quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "", "encoding": "UTF-8", "lineSep": "\n",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
CODES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))
REJECTED = "rejected_line"


def _coded(c: Column) -> Column:
    for plain, code in CODES:
        c = F.replace(c, F.lit(plain), F.lit(code))
    return c


def _plain(c: Column) -> Column:
    for plain, code in reversed(CODES):
        c = F.replace(c, F.lit(code), F.lit(plain))
    return c


def write_exchange(df: DataFrame, path: str) -> None:
    """Write ``df`` as text files with a quoted field for each column."""
    texts = {f.name: _coded(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df.withColumns(texts).write.options(**OPTIONS | {"quoteAll": "true", "emptyValue": '""'}).csv(path)


def read_exchange(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows of such files, and the lines that don't fit ``schema`` (column ``rejected_line``)."""
    from tidemark.session import written

    wide = T.StructType([*schema.fields, T.StructField(REJECTED, T.StringType())])
    read = spark.read.schema(wide).options(**OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=REJECTED).csv(path)
    rows = written(read, "exchange")
    texts = {f.name: _plain(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return (rows.where(F.col(REJECTED).isNull()).drop(REJECTED).withColumns(texts),
            rows.where(F.col(REJECTED).isNotNull()).select(REJECTED))
