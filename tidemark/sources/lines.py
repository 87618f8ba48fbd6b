"""Delimited text: files scanned with a declared schema, and line columns of a
stream (socket or topic bodies) parsed into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", mode: str = "PERMISSIVE",
             comment: str | None = None, header: bool = False) -> DataFrame:
    """Scan delimited files typed by position with a declared schema.

    ``mode`` decides what a malformed line does (PERMISSIVE nulls it,
    DROPMALFORMED drops it, FAILFAST raises); ``comment`` skips lines
    starting with that character.
    """
    r = spark.read.schema(schema).option("sep", sep).option("mode", mode).option("header", str(header).lower())
    if comment:
        r = r.option("comment", comment)
    return r.csv(path)


def parse_lines(lines: DataFrame, value: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Parse a text column of delimited lines into typed columns (batch or stream).

    Fields are trimmed of blanks; a field that does not parse as its type is null.
    """
    ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    parsed = lines.withColumn("_raw", F.from_csv(F.col(value), ddl, {"sep": sep}))
    typed = [F.expr(f"try_cast(trim(_raw.`{f.name}`) AS {f.dataType.simpleString()})").alias(f.name)
             for f in schema.fields]
    return parsed.select(*lines.columns, *typed)


def read_text_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their byte offsets, through Hadoop's text input format."""
    rdd = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return rdd.toDF(["offset", "line"])
