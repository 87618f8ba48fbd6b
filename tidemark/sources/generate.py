"""Seeded synthetic tables for load tests: per-field sequences or value ranges,
a row limit, and a rate-limited streaming form.

Values are hashes of the row number and a per-field seed, so a table is the
same on every run and every executor computes its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _field(row: Column, spec: dict, seed: int) -> Column:
    kind = spec.get("kind", "sequence")
    if kind == "sequence":
        return (F.lit(spec.get("start", 0)) + row).cast(spec.get("type", "bigint"))
    if kind == "range":
        lo, hi = spec["min"], spec["max"]
        v = F.lit(lo) + F.pmod(F.xxhash64(row, F.lit(seed)), F.lit(hi - lo + 1))
        return v.cast(spec.get("type", "bigint"))
    if kind == "choice":
        values = F.array(*[F.lit(x) for x in spec["values"]])
        return F.element_at(values, (F.pmod(F.xxhash64(row, F.lit(seed)), F.lit(len(spec["values"]))) + 1).cast("int"))
    raise ValueError(f"unknown field kind {kind}")


def generate_rows(spark: SparkSession, fields: dict, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` rows with one column per entry of ``fields`` (name -> spec with ``kind``
    ``sequence`` (start), ``range`` (min, max) or ``choice`` (values), and ``type``)."""
    r = spark.range(0, n, numPartitions=partitions)
    return r.select(*[_field(F.col("id"), spec, seed + i).alias(name) for i, (name, spec) in enumerate(fields.items())])


def generate_stream(spark: SparkSession, fields: dict, rows_per_second: int, seed: int = 42) -> DataFrame:
    """The same rows as a stream, ``rows_per_second`` at a time (rate source)."""
    r = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_second).load()
    return r.select(*[_field(F.col("value"), spec, seed + i).alias(name) for i, (name, spec) in enumerate(fields.items())],
                    F.col("timestamp").alias("generated_at"))
