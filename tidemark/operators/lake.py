"""Keyed, partitioned table maintenance over a history of write batches.

A table's history is an append-only set of written rows, each carrying its
commit time and write operation (``bulk_insert``, ``upsert``, ``delete``,
``insert_overwrite``, ``insert_overwrite_table``).  The stored table at any
commit is computed from the history without replaying commits one by one:

* a row's identity is ``(partition, key)``;
* inside one commit, rows of an identity reduce to the greatest
  ``(precombine, seq)``, a null precombine lowest;
* an identity is *reset* by the last delete of it, the last overwrite of its
  partition, the last table overwrite, or the last unconditional write of it
  (bulk insert or overwrite rows);
* the stored row is the written row, at or after that reset, with the greatest
  ``(precombine, commit)``: upserts replace when not older, ties go to the newer
  write, and nulls are lowest.

Everything is joins and aggregations keyed by identity or partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import null_lowest

UNCONDITIONAL = ["bulk_insert", "insert_overwrite", "insert_overwrite_table"]


class LakeLayout:
    """Column names of a history table."""

    def __init__(self, key: str = "id", partition: str = "partition_path", precombine: str = "update_time",
                 commit: str = "commit_time", op: str = "write_op", seq: str = "write_seq"):
        self.key, self.partition, self.precombine = key, partition, precombine
        self.commit, self.op, self.seq = commit, op, seq

    @property
    def identity(self) -> list[str]:
        return [self.partition, self.key]


def written_rows(history: DataFrame, layout: LakeLayout) -> DataFrame:
    """History rows with exact repeats (same commit and seq) counted once."""
    return history.dropDuplicates([layout.commit, layout.seq])


def reduce_commits(rows: DataFrame, layout: LakeLayout) -> DataFrame:
    """Per commit and identity, the row with the greatest ``(precombine, seq)``."""
    L = layout
    order = F.struct(null_lowest(L.precombine).alias("p"), F.col(L.seq).alias("s"))
    g = rows.groupBy(L.commit, *L.identity).agg(F.max_by(F.struct(*rows.columns), order).alias("_r"))
    return g.select("_r.*")


def commit_times(history: DataFrame, layout: LakeLayout) -> DataFrame:
    """Distinct commit times (a small table, one row per commit)."""
    return history.select(layout.commit).distinct()


def nth_commit(history: DataFrame, layout: LakeLayout, n: int) -> str | None:
    """The ``n``-th smallest commit time (1-based), or None."""
    rows = commit_times(history, layout).orderBy(layout.commit).limit(n).collect()
    return rows[n - 1][0] if len(rows) >= n else None


def first_commit_of(history: DataFrame, layout: LakeLayout, op: str) -> str | None:
    r = history.where(F.col(layout.op) == op).agg(F.min(layout.commit)).first()
    return r[0] if r else None


def snapshot(history: DataFrame, layout: LakeLayout, as_of: str | None = None,
             value_cols: Sequence[str] | None = None) -> DataFrame:
    """The stored table after all commits up to ``as_of`` (inclusive; all when None).

    Returns the identity, the value columns and the commit time of the write
    that stored each row.
    """
    L = layout
    rows = written_rows(history, L)
    if as_of is not None:
        rows = rows.where(F.col(L.commit) <= F.lit(as_of))
    cols = list(value_cols) if value_cols is not None else [
        c for c in history.columns if c not in {L.commit, L.op, L.seq, L.partition, L.key}]
    red = reduce_commits(rows.select(L.commit, L.op, L.seq, *L.identity, *cols), L)
    writes = red.where(F.col(L.op) != "delete")
    # Resets of an identity: its deletes and its unconditional writes.
    own = (red.where(F.col(L.op).isin("delete", *UNCONDITIONAL))
              .groupBy(*L.identity).agg(F.max(L.commit).alias("_own_reset")))
    # Resets of a whole partition or of the table: few rows, one per overwritten partition.
    part = (rows.where(F.col(L.op) == "insert_overwrite").groupBy(L.partition)
                .agg(F.max(L.commit).alias("_part_reset")))
    # Repeated rows don't change the last table overwrite, so the raw history answers with two columns.
    raw = history if as_of is None else history.where(F.col(L.commit) <= F.lit(as_of))
    table_reset = raw.where(F.col(L.op) == "insert_overwrite_table").agg(F.max(L.commit)).first()[0]
    cand = writes.join(own, L.identity, "left").join(part, L.partition, "left")
    reset = F.greatest(F.col("_own_reset"), F.col("_part_reset"),
                       F.lit(table_reset).cast("string") if table_reset else F.lit(None).cast("string"))
    cand = cand.where(reset.isNull() | (F.col(L.commit) >= reset))
    order = F.struct(null_lowest(L.precombine).alias("p"), F.col(L.commit).alias("c"))
    g = cand.groupBy(*L.identity).agg(F.max_by(F.struct(*cols, L.commit), order).alias("_r"))
    return g.select(*L.identity, *[F.col(f"_r.{c}").alias(c) for c in cols], F.col(f"_r.{L.commit}").alias(L.commit))


def incremental(history: DataFrame, layout: LakeLayout, begin: str, end: str,
                value_cols: Sequence[str] | None = None) -> DataFrame:
    """Latest form of rows written by commits in ``(begin, end]`` that are still
    stored at ``end``."""
    s = snapshot(history, layout, as_of=end, value_cols=value_cols)
    return s.where(F.col(layout.commit) > F.lit(begin))


def list_commits(table: DataFrame, layout: LakeLayout) -> DataFrame:
    """Distinct commit times of a stored table, with their position and row counts."""
    from pyspark.sql import Window
    c = table.groupBy(layout.commit).agg(F.count(F.lit(1)).alias("rows"))
    # One row per commit: the ordering window runs over a handful of rows.
    return c.select(layout.commit, F.row_number().over(Window.orderBy(layout.commit)).cast("int").alias("position"),
                    "rows")


def compact(history: DataFrame, layout: LakeLayout, cutoff: str, value_cols: Sequence[str]) -> DataFrame:
    """Fold history up to ``cutoff`` into base rows and keep later commits as changes.

    Replaying the change rows over the base rows gives the same table as the
    full history.
    """
    L = layout
    base = snapshot(history, L, as_of=cutoff, value_cols=value_cols)
    later = written_rows(history, L).where(F.col(L.commit) > F.lit(cutoff))
    b = base.select(F.lit("base").alias("kind"), L.commit, F.lit(None).cast("string").alias(L.op),
                    F.lit(None).cast("long").alias(L.seq), *L.identity, *value_cols)
    c = later.select(F.lit("change").alias("kind"), L.commit, L.op, L.seq, *L.identity, *value_cols)
    return b.unionByName(c)


def commit_changes(history: DataFrame, layout: LakeLayout, after: str | None,
                   value_cols: Sequence[str]) -> DataFrame:
    """Rows written by each commit after ``after``, reduced per identity within the commit."""
    L = layout
    rows = written_rows(history, L)
    if after is not None:
        rows = rows.where(F.col(L.commit) > F.lit(after))
    red = reduce_commits(rows.select(L.commit, L.op, L.seq, *L.identity, *value_cols), L)
    return red.select(L.commit, L.op, *L.identity, *value_cols)
