"""Polling JSON endpoints: a table of requests in, typed rows out.

Requests are spread over tasks with ``mapInPandas``; each task fetches its
URLs (GET, optional headers, timeout) and the JSON bodies are decoded JVM-side
with ``from_json`` against the caller's schema, one row per array element (or
per object).  :mod:`tidemark.sources.polling` polls on a schedule.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import send_by_value, ship_package, written

_FETCHED = T.StructType([T.StructField("url", T.StringType()), T.StructField("body", T.StringType()),
                         T.StructField("error", T.StringType())])


def http_get(url: str, headers: dict | None = None, timeout_s: float = 60.0) -> str:
    """GET a URL and return the body as text."""
    req = urllib.request.Request(url, headers=headers or {})
    with urllib.request.urlopen(req, timeout=timeout_s) as r:
        return r.read().decode("utf-8")


def fetch_bodies(requests: DataFrame, url_col: str = "url", fetch: Callable | None = None,
                 headers: dict | None = None, timeout_s: float = 60.0) -> DataFrame:
    """Fetch every URL of ``requests``; returns ``url, body, error``."""
    ship_package(requests.sparkSession)
    get = fetch or http_get

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies, errors = [], []
            for u in pdf[url_col]:
                try:
                    bodies.append(get(u, headers, timeout_s))
                    errors.append(None)
                except Exception as e:
                    bodies.append(None)
                    errors.append(type(e).__name__)
            yield pd.DataFrame({"url": pdf[url_col].values, "body": bodies, "error": errors})

    return requests.select(F.col(url_col)).mapInPandas(run, _FETCHED)


def decode_json_rows(fetched: DataFrame, schema: T.StructType, is_array: bool = True) -> DataFrame:
    """Decode bodies into typed rows: one per array element, or one per object.

    ``error`` is null for those.  An endpoint that failed, or whose body is no
    such JSON, gives one row with its error and nulls.
    """
    parsed = fetched.select("url", "error", F.from_json("body", T.ArrayType(schema) if is_array else schema).alias("_got"))
    problem = F.coalesce("error", F.when(F.col("_got").isNull(), "InvalidBody"))
    good = parsed.where(problem.isNull())
    rows = good.select("url", F.inline("_got")) if is_array else good.select("url", "_got.*")
    failed = parsed.where(problem.isNotNull()).select("url", problem.alias("error"))
    return rows.withColumn("error", F.lit(None).cast("string")).unionByName(failed, allowMissingColumns=True)


def poll_json(requests: DataFrame, schema: T.StructType, is_array: bool = True, **fetch_args) -> DataFrame:
    """One poll of every endpoint: decoded rows, and an ``error`` row for each endpoint that failed.

    The bodies are written first, so that every endpoint is asked once.
    """
    return decode_json_rows(written(fetch_bodies(requests, **fetch_args), "bodies"), schema, is_array)


send_by_value(__name__)
