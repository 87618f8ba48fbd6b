"""Jobs over the write batches of the partitioned user table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lake
from tidemark.session import new_work_dir
from tidemark.sinks import lake_table
from tidemark.sources.tables import SCHEMAS, read_table

LAYOUT = lake.LakeLayout()
VALUES = ["name", "age", "create_time", "update_time"]
OUT = ["partition_path", "id", "name", "age", "create_time", "update_time", "commit_time"]


def _writes(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "user_writes")


def _snapshot(spark, base_dir, as_of) -> DataFrame:
    return lake.snapshot(_writes(spark, base_dir), LAYOUT, as_of=as_of, value_cols=VALUES).select(*OUT)


def user_table_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of the user table after every write batch."""
    return _snapshot(spark, base_dir, None)


def write_bulk(rows: DataFrame, path: str, partition: str = "partition_path") -> None:
    """Bulk load: write rows partitioned by ``partition`` without looking up keys; large partitions take several tasks."""
    rows.hint("rebalance", F.col(partition)).write.mode("append").partitionBy(partition).parquet(path)


def lake_bulk_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first write batch loaded into an empty partitioned table, keys not merged."""
    w = _writes(spark, base_dir)
    first = lake.nth_commit(w, LAYOUT, 1)
    rows = lake.written_rows(w.where(F.col("commit_time") == F.lit(first)), LAYOUT)
    cols = ["id", "name", "age", "create_time", "update_time", "write_seq", "partition_path"]
    path = os.path.join(new_work_dir(spark, "bulk_insert"), "users")
    write_bulk(rows.select(*cols), path)
    schema = SCHEMAS["user_writes"]
    read_schema = ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in cols)
    back = spark.read.schema(read_schema).parquet(path)
    return back.select("partition_path", "id", "name", "age", "create_time", "update_time", "write_seq")


def lake_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table after its second commit, an upsert over the bulk load."""
    return _snapshot(spark, base_dir, lake.nth_commit(_writes(spark, base_dir), LAYOUT, 2))


def lake_delete_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table right after its first delete commit."""
    return _snapshot(spark, base_dir, lake.first_commit_of(_writes(spark, base_dir), LAYOUT, "delete"))


def lake_overwrite_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table right after its first partition overwrite."""
    return _snapshot(spark, base_dir, lake.first_commit_of(_writes(spark, base_dir), LAYOUT, "insert_overwrite"))


def lake_overwrite_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table right after the commit that overwrites the whole table."""
    return _snapshot(spark, base_dir,
                     lake.first_commit_of(_writes(spark, base_dir), LAYOUT, "insert_overwrite_table"))


def lake_time_travel(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """The user table as it stood at its 30th commit."""
    return _snapshot(spark, base_dir, lake.nth_commit(_writes(spark, base_dir), LAYOUT, n))


def lake_incremental_read(spark: SparkSession, base_dir: str, begin_n: int = 10, end_n: int = 20) -> DataFrame:
    """Latest form of the rows written after the 10th commit and up to the 20th."""
    w = _writes(spark, base_dir)
    begin, end = lake.nth_commit(w, LAYOUT, begin_n), lake.nth_commit(w, LAYOUT, end_n)
    return lake.incremental(w, LAYOUT, begin, end, value_cols=VALUES).select(*OUT)


def lake_list_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commit times the current rows come from, in order, with row counts."""
    return lake.list_commits(user_table_snapshot(spark, base_dir), LAYOUT)


def lake_compact_history(spark: SparkSession, base_dir: str, retain: int = 10) -> DataFrame:
    """Old history folded into base rows, the last 10 commits kept as changes.

    The write batches are loaded as history with a folder for each commit, and
    folded as :func:`tidemark.sinks.lake_table.fold_history` does after every
    fifth commit; a last fold takes in what has come since.
    """
    history, folded = (os.path.join(new_work_dir(spark, "compact_history"), n) for n in ("history", "folded"))
    w = lake.written_rows(_writes(spark, base_dir), LAYOUT)
    w.repartition("commit_time").write.partitionBy("commit_time").parquet(history)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in w.schema if f.name != "commit_time")
    cutoff = None
    for every in (5, 1):
        cutoff = lake_table.fold_history(spark, history, folded, schema, VALUES, every, retain)
    rows = lake_table.read_folded(spark, history, folded, schema)
    base = F.lit(False) if cutoff is None else F.col("commit_time") <= cutoff
    unless_base = lambda c: F.when(~base, F.col(c)).alias(c)
    return rows.select(F.when(base, "base").otherwise("change").alias("kind"), "commit_time", unless_base("write_op"), unless_base("write_seq"),
                       "partition_path", "id", *VALUES)


def lake_tail_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows written by each commit after the table overwrite, as a tailing reader emits them."""
    w = _writes(spark, base_dir)
    start = lake.first_commit_of(w, LAYOUT, "insert_overwrite_table")
    c = lake.commit_changes(w, LAYOUT, start, ["name", "age", "update_time"])
    return c.select("commit_time", "write_op", "partition_path", "id", "name", "age", "update_time")


def changed_columns(old: DataFrame, new: DataFrame, identity: list[str], columns: list[str]) -> DataFrame:
    """What turns the table ``old`` into ``new``: one row per identity added, removed or changed.

    ``differs`` names the columns that changed; the columns hold the new values.
    """
    o = old.select(*identity, F.struct(*columns).alias("_old"))
    n = new.select(*identity, F.struct(*columns).alias("_new"))
    was, now = F.col("_old"), F.col("_new")
    differs = F.array_compact(F.array(*[F.when(~was[c].eqNullSafe(now[c]), F.lit(c)) for c in columns]))
    change = F.when(was.isNull(), "added").when(now.isNull(), "removed").otherwise("changed")
    both = o.join(n, identity, "full").select(*identity, change.alias("change"), differs.alias("_d"), "_new")
    found = both.where((F.col("change") != "changed") | (F.size("_d") > 0))
    return found.select(*identity, "change", F.when(F.col("change") == "changed", F.col("_d")).otherwise(F.array().cast("array<string>"))
                        .alias("differs"), *[F.col(f"_new.{c}").alias(c) for c in columns])


def lake_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed in the user table since its 30th commit, removed rows included."""
    return changed_columns(lake_time_travel(spark, base_dir), user_table_snapshot(spark, base_dir), ["partition_path", "id"], VALUES)
