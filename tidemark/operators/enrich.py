"""Enrichment by calls to an outside key-value or product service.

Distinct keys (not rows) are looked up, spread over tasks; each task keeps a
bounded number of calls in flight on threads, gives every call a
timeout, retries failed calls, and reports a status per key.  The answers are
joined back to the rows, so a hot key costs one call.
"""

from __future__ import annotations

import itertools
import json
import queue
import threading
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package


def bounded_calls(lookup: Callable, keys: list, max_in_flight: int, timeout_s: float) -> list[tuple]:
    """``(value, status)`` of one call per key, at most ``max_in_flight`` waited for at a time.

    A call that exceeds ``timeout_s`` counts as "timeout" at once; its thread is
    left behind and its late answer ignored.
    """
    done: queue.SimpleQueue = queue.SimpleQueue()
    results: list = [None] * len(keys)
    started: dict[int, float] = {}
    todo = iter(range(len(keys)))

    def call(i: int) -> None:
        try:
            value = lookup(keys[i])
            done.put((i, (value, "missing" if value is None else "ok")))
        except Exception:
            done.put((i, (None, "error")))

    while True:
        for i in itertools.islice(todo, max_in_flight - len(started)):
            started[i] = time.monotonic()
            threading.Thread(target=call, args=(i,), daemon=True).start()
        if not started:
            return results
        oldest = min(started.values())
        try:
            i, answer = done.get(timeout=max(0.0, oldest + timeout_s - time.monotonic()))
            if i in started:
                results[i] = answer
                del started[i]
        except queue.Empty:
            for i in [i for i, t in started.items() if time.monotonic() - t >= timeout_s]:
                results[i] = (None, "timeout")
                del started[i]


def async_lookup(keys: DataFrame, key: str, lookup: Callable, value_schema: T.StructType,
                 max_in_flight: int = 100, timeout_s: float = 1.0, retries: int = 2,
                 backoff_s: float = 0.1, store_partition: Column | None = None) -> DataFrame:
    """Call ``lookup(key) -> dict | None`` for each row of ``keys``; returns
    ``key``, the value fields and ``status`` (ok, missing, timeout or error).

    ``store_partition`` tells which keys the service keeps together; these are
    then asked for by the same task, one after the other.
    """
    if store_partition is not None:
        keys = keys.withColumn("_part", store_partition).repartition("_part").sortWithinPartitions("_part", key)
    out_schema = T.StructType([keys.schema[key], T.StructField("_value", T.StringType()),
                               T.StructField("status", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ks = list(pdf[key])
            answers, left = {}, list(range(len(ks)))
            for attempt in range(retries + 1):
                if attempt:
                    time.sleep(backoff_s * attempt)
                answers.update(zip(left, bounded_calls(lookup, [ks[i] for i in left], max_in_flight, timeout_s)))
                left = [i for i in left if answers[i][1] in ("timeout", "error")]
                if not left:
                    break
            values = [None if answers[i][0] is None else json.dumps(answers[i][0], default=str) for i in range(len(ks))]
            yield pd.DataFrame({key: ks, "_value": values, "status": [answers[i][1] for i in range(len(ks))]})

    ship_package(keys.sparkSession)
    got = keys.select(key).mapInPandas(run, out_schema)
    return got.select(key, F.from_json("_value", value_schema).alias("_v"), "status").select(key, "_v.*", "status")


def enrich(df: DataFrame, key: str, lookup: Callable, value_schema: T.StructType, **kw) -> DataFrame:
    """Rows of ``df`` with the looked-up fields of their key attached."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    answers = async_lookup(keys, key, lookup, value_schema, **kw)
    return df.join(answers, key, "left")
