"""File sinks: day-partitioned text, routed outputs, fan-out, compaction and layouts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_by_day(lines: DataFrame, path: str, day: str = "day", line: str = "line",
                      max_records_per_file: int = 1_000_000) -> None:
    """Write a line column as text files in one folder per day value.

    Rows are rebalanced by day: small days share no more tasks than needed, and
    a large day is split over several.  ``maxRecordsPerFile`` rolls files so
    that none grows without bound.
    """
    (lines.select(day, line).hint("rebalance", F.col(day)).write.mode("append").partitionBy(day)
          .option("maxRecordsPerFile", str(max_records_per_file)).text(path))


def read_text_by_day(spark: SparkSession, path: str, day: str = "day") -> DataFrame:
    """Read back day folders as ``(day, line)`` rows with the day kept as text."""
    df = (spark.read.option("basePath", path).schema(f"value string, {day} string").text(path))
    return df.select(F.col(day), F.col("value").alias("line"))


def write_routes(routed: DataFrame, path: str, route: str = "route") -> None:
    """Write each route to its own folder in one pass."""
    routed.write.mode("append").partitionBy(route).parquet(path)


def fan_out(df: DataFrame, targets: dict, path: str, spark: SparkSession) -> dict:
    """Write ``df`` once to the first target, then derive the others from that
    written table, so the input is computed a single time without caching.

    ``targets`` maps a name to a filter Column (None keeps every row); the first
    target must be the unfiltered one.  Returns name to written path.
    """
    names = list(targets)
    first = os.path.join(path, names[0])
    df.write.mode("overwrite").parquet(first)
    out = {names[0]: first}
    written = spark.read.parquet(first)
    for n in names[1:]:
        p = os.path.join(path, n)
        cond = targets[n]
        (written.where(cond) if cond is not None else written).write.mode("overwrite").parquet(p)
        out[n] = p
    return out


def compact_files(df: DataFrame, path: str, sort_by: Sequence[str], target_rows: int = 1_000_000) -> str:
    """Rewrite a table as files of about ``target_rows`` rows clustered by ``sort_by``.

    Rows are range-partitioned and sorted on the sort columns, one partition
    per target file.  The new files go to a fresh version folder; the caller
    switches readers to it only after the write has completed, so the old files
    stay readable until then.  Returns the new version's path.
    """
    n = max(1, -(-df.count() // target_rows))
    sort_cols = [F.col(c).asc_nulls_first() for c in sort_by]
    version = os.path.join(path, f"v-{uuid.uuid4().hex[:12]}")
    (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
       .write.option("maxRecordsPerFile", str(target_rows)).parquet(version))
    return version


def hash_range_layout(df: DataFrame, hash_cols: Sequence[str], buckets: int, range_col: str,
                      bounds: Sequence[tuple], below: str, above: str, missing: str = "none") -> DataFrame:
    """Add ``bucket`` (a hash of ``hash_cols`` modulo ``buckets``) and ``range``
    (the label of the ``[low, high)`` bound holding ``range_col``).

    ``bounds`` lists ``(label, low, high)`` in order; values below the first
    bound get ``below``, at or above the last get ``above``, nulls ``missing``.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in hash_cols]), F.lit(buckets)).cast("int")
    v = F.col(range_col)
    label = F.when(v.isNull(), missing).when(v < F.lit(bounds[0][1]), below)
    for name, low, high in bounds:
        label = label.when((v >= F.lit(low)) & (v < F.lit(high)), name)
    label = label.otherwise(above)
    return df.withColumn("bucket", bucket).withColumn("range", label)


def write_layout(df: DataFrame, path: str) -> None:
    """Write rows into bucket and range folders."""
    df.write.mode("append").partitionBy("bucket", "range").parquet(path)


def start_text_by_day(lines: DataFrame, path: str, checkpoint: str, day: str = "day", line: str = "line",
                      max_records_per_file: int = 1_000_000, trigger: dict | None = None):
    """Streaming form of :func:`write_text_by_day`: every micro-batch's files are
    completed and committed with it, so stopping the stream leaves no partial file."""
    w = (lines.select(day, F.col(line).alias("value")).writeStream.format("text").partitionBy(day)
         .option("path", path).option("checkpointLocation", checkpoint)
         .option("maxRecordsPerFile", str(max_records_per_file)))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
