"""Keyed lookups into a changing table, with rows kept for a limited time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import asof_scan_join
from tidemark.operators.sequence import chunk_width, time_chunk, with_running, with_segments
from tidemark.session import ship_package


def lookup_with_reload(rows: DataFrame, versions: DataFrame, key: str, ts_ms: str, order: Sequence[str], at: str, seq: str,
                       cols: Sequence[str], keep_ms: int, whole: bool = False) -> DataFrame:
    """Serve each row the version of its key that a lookup cache would hold.

    ``versions`` has one row per state of a key: ``at`` (epoch microseconds from
    which it can show), ``seq`` (the greatest one that shows counts), ``cols`` and
    ``deleted``.  A row is served what an earlier row of the key loaded less than
    ``keep_ms`` before; otherwise it loads the state at its own time.  A load that
    finds nothing is not kept.  Adds ``cols`` and ``loaded_ms``.

    The state at every row's own time comes from an as-of join.  Which of them
    are loads depends on the rows before, but never across a pause of
    ``keep_ms``: rows are partitioned by key and stretch between pauses, sorted,
    and streamed through a cache that holds one key.  If every key's rows fit a
    task (``whole``), a key stays in one partition from the join to the cache.
    """
    spark = rows.sparkSession
    chunk = None if whole else chunk_width(spark, 3_600_000)
    shown = with_running(versions, [key], [at, seq], [("_before", "max", seq)], exclusive=True)
    shown = shown.where(F.col("_before").isNull() | (F.col(seq) > F.col("_before")))
    own = asof_scan_join(rows.withColumn("_us", F.col(ts_ms) * 1000), shown, [key], [key], "_us", at, [seq], [*cols, "deleted"],
                         chunk=chunk and chunk * 1000).drop("_us")
    cut = with_segments(own, [key], [ts_ms, *order], [ts_ms], lambda p, c: c[ts_ms] - p[ts_ms] >= keep_ms,
                        chunk=chunk and time_chunk(ts_ms, chunk), name="_part")
    cut = cut.withColumn("_found", F.coalesce(~F.col("deleted"), F.lit(False))).select(*rows.columns, *cols, "_part", "_found")
    if whole:  # the stretches have come from a window per key, which leaves its rows together and in this order
        ready = cut.sortWithinPartitions(key, ts_ms, *order)
    else:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ready = cut.repartition(n, key, "_part").sortWithinPartitions(key, "_part", ts_ms, *order)
    ship_package(spark)
    out = ", ".join(f"{c} {t}" for c, t in ready.select(*rows.columns, *cols).dtypes) + ", loaded_ms long"
    return ready.mapInPandas(_cache(key, ts_ms, list(rows.columns), list(cols), keep_ms), out)


def _cache(key: str, ts_ms: str, kept: list[str], cols: list[str], keep_ms: int):
    def run(batches):
        import pandas as pd

        held, loaded, values = None, None, None  # the key and stretch, its load time, and the row loaded
        for b in batches:
            times, served = [], []
            for k, part, t, found, *row in zip(b[key], b["_part"], b[ts_ms], b["_found"], *(b[c] for c in cols)):
                if held != (k, part) or t >= loaded + keep_ms:
                    held, loaded, values = ((k, part), t, row) if found else (None, None, None)
                times.append(loaded)
                served.append(values or [None] * len(cols))
            yield b[kept].assign(**{c: pd.Series([v[i] for v in served], index=b.index, dtype="object") for i, c in enumerate(cols)},
                                 loaded_ms=pd.array(times, dtype="Int64"))
    return run
