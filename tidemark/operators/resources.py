"""Python work that needs something opened once per task: a client, a model, a connection."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package


def map_with_resource(df: DataFrame, open_resource: Callable, work: Callable, schema, **parameters) -> DataFrame:
    """Run ``work(resource, batches, **parameters)`` over each partition of ``df``.

    ``work`` gets an iterator of pandas frames and yields frames of ``schema``.
    Each task calls ``open_resource(**parameters)`` once, before its first row,
    and the resource's ``close()`` once: after its last row, or when it fails or
    is cut short.  A task without rows opens nothing.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        resource = open_resource(**parameters)

        def all_batches() -> Iterator[pd.DataFrame]:
            yield first
            yield from batches

        try:
            yield from work(resource, all_batches(), **parameters)
        finally:
            resource.close()

    return df.mapInPandas(run, schema)


def fetch_many(keys: DataFrame, key: str, open_store: Callable, value_schema: T.StructType, batch_size: int = 500,
               store_partition=None) -> DataFrame:
    """Look up distinct, non-null ``keys`` in an outside store, ``batch_size`` of them in one call.

    The client that ``open_store()`` gives has ``get_many(keys) -> dict`` from key
    to a dict of values, which leaves out unknown keys, and ``close()``.
    ``store_partition``, a column, tells which keys the store keeps together;
    these then go to the same task, one after the other.  Returns ``key``,
    ``known`` and the values.  A task makes at most its keys / ``batch_size`` + 1 calls.
    """
    if store_partition is not None:
        keys = keys.withColumn("_part", store_partition).repartition("_part").sortWithinPartitions("_part", key)
    out = T.StructType([keys.schema[key], T.StructField("known", T.BooleanType()), T.StructField("found", T.StringType())])

    def work(store, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def answers(some: list) -> pd.DataFrame:
            got = store.get_many(some)
            return pd.DataFrame({key: some, "known": [k in got for k in some],
                                 "found": [json.dumps(got[k], default=str) if k in got else None for k in some]})

        left: list = []
        for b in batches:
            left += b[key].tolist()
            while len(left) >= batch_size:
                yield answers(left[:batch_size])
                left = left[batch_size:]
        if left:
            yield answers(left)

    found = map_with_resource(keys.select(key), open_store, work, out)
    return found.select(key, "known", F.from_json("found", value_schema).alias("v")).select(key, "known", "v.*")
