"""Storage steps of a keyed, partitioned table kept as plain Parquet.

Every commit appends its written rows to a history table partitioned by commit
time; the readable table is materialized from the history into a new version
folder partitioned by the table's partition column, and readers switch to the
newest complete version.  Nothing is overwritten while it is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage_paths as paths
from tidemark.operators.lake import LakeLayout, snapshot


def append_commit(rows: DataFrame, history: str, commit_time: str, write_op: str,
                  layout: LakeLayout | None = None) -> None:
    """Append one commit's rows (with their per-batch ``seq``) to the history table.

    Rewriting the same commit replaces only that commit's folder, so a retried
    commit is idempotent.
    """
    L = layout or LakeLayout()
    out = rows.withColumn(L.op, F.lit(write_op)).withColumn(L.commit, F.lit(commit_time))
    out.write.mode("overwrite").parquet(os.path.join(history, f"{L.commit}={commit_time}"))


def read_history(spark: SparkSession, history: str, schema: str) -> DataFrame:
    """The history table (``schema`` lists the row columns, without the commit column)."""
    return spark.read.schema(f"{schema}, commit_time string").parquet(history)


def materialize(history: DataFrame, table_root: str, value_cols: list[str], as_of: str | None = None,
                layout: LakeLayout | None = None) -> str:
    """Write the table as of ``as_of`` (latest when None) into a new version folder."""
    L = layout or LakeLayout()
    t = snapshot(history, L, as_of=as_of, value_cols=value_cols)
    version = as_of or history.agg(F.max(L.commit)).first()[0]
    out = os.path.join(table_root, f"v={version}")
    t.hint("rebalance", F.col(L.partition)).write.mode("overwrite").partitionBy(L.partition).parquet(out)
    return out


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    done = [d for d in paths.list_names(spark, table_root)
            if d.startswith("v=") and paths.exists(spark, os.path.join(table_root, d, "_SUCCESS"))]
    return os.path.join(table_root, sorted(done)[-1]) if done else None


def commits_of(spark: SparkSession, history: str, layout: LakeLayout | None = None) -> list[str]:
    """Times of all commits in the history table, in order."""
    prefix = f"{(layout or LakeLayout()).commit}="
    return sorted(n[len(prefix):] for n in paths.list_names(spark, history) if n.startswith(prefix))


def _folds(spark: SparkSession, folded: str) -> list[str]:
    """Commits up to which finished folds reach, in order."""
    return sorted(n[5:] for n in paths.list_names(spark, folded)
                  if n.startswith("upto=") and paths.exists(spark, os.path.join(folded, n, "_SUCCESS")))


def fold_history(spark: SparkSession, history: str, folded: str, schema: str, value_cols: list[str], every: int = 5, keep: int = 10,
                 layout: LakeLayout | None = None) -> str | None:
    """Fold old commits into base rows below ``folded``; call it after every commit.

    The last ``keep`` commits stay as changes, so that each of their versions can
    be read.  A new fold is made when ``every`` or more older commits have come
    since the last one, and starts from that one.  Returns the commit up to which
    history is folded.  Nothing is removed: files of folded commits and earlier
    folds may be deleted once no reader needs versions that old.
    """
    L = layout or LakeLayout()
    done = _folds(spark, folded)
    last = done[-1] if done else None
    old = [c for c in commits_of(spark, history, L)[:-keep or None] if last is None or c > last]
    if len(old) < every:
        return last
    base = snapshot(read_folded(spark, history, folded, schema, old[-1], L), L, value_cols=value_cols)
    rows = base.withColumn(L.op, F.lit("bulk_insert")).withColumn(L.seq, F.monotonically_increasing_id())
    rows.write.mode("overwrite").parquet(os.path.join(folded, f"upto={old[-1]}"))
    return old[-1]


def read_folded(spark: SparkSession, history: str, folded: str, schema: str, as_of: str | None = None,
                layout: LakeLayout | None = None) -> DataFrame:
    """Written rows that give the table as of a commit (the last by default): base rows, then the commits after them."""
    L = layout or LakeLayout()
    schema = f"{schema}, {L.commit} string"
    base = [c for c in _folds(spark, folded) if as_of is None or c <= as_of][-1:]
    later = [os.path.join(history, f"{L.commit}={c}") for c in commits_of(spark, history, L)
             if (not base or c > base[0]) and (as_of is None or c <= as_of)]
    parts = [spark.read.schema(schema).parquet(os.path.join(folded, f"upto={c}")) for c in base]
    if later:
        parts.append(spark.read.schema(schema).option("basePath", history).parquet(*later))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else spark.createDataFrame([], schema)
