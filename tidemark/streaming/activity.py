"""Hourly activity counted over feeds that advance at their own pace."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_activity(feeds: dict[str, tuple[DataFrame, str]], delay: str = "0 seconds") -> DataFrame:
    """Rows per feed and UTC hour, each hour written once it is over in every feed.

    ``feeds`` maps a name to a stream and its column of epoch milliseconds.  Every
    feed has a watermark of its own, without delay for feeds in ascending time.
    Spark closes a window by the slowest watermark, so a feed that lags holds the
    hours open and loses nothing.
    """
    policy = "spark.sql.streaming.multipleWatermarkPolicy"
    spark = next(iter(feeds.values()))[0].sparkSession
    if spark.conf.get(policy, "min") != "min":
        raise ValueError(f"{policy} must be min, or feeds that lag lose rows")
    marked = [stream.where(F.col(ms).isNotNull()).select(F.lit(name).alias("feed"), F.timestamp_millis(ms).alias("at"))
              .withWatermark("at", delay) for name, (stream, ms) in feeds.items()]
    rows = reduce(DataFrame.union, marked)
    return rows.groupBy(F.window("at", "1 hour"), "feed").agg(F.count("*").alias("rows")).select(
        F.col("window.start").alias("hour"), "feed", "rows")
