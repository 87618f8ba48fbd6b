"""Folding history while commits arrive: the table and its last versions never change."""

from pyspark.sql import functions as F

from tests.support import data_dir
from tidemark.operators.lake import LakeLayout, snapshot
from tidemark.sinks import lake_table
from tidemark.sources.tables import read_table

ROWS = ("write_seq long, id long, name string, age int, create_time date, update_time date, partition_path string, write_op string")
VALUES = ["name", "age", "create_time", "update_time"]


def test_history_folds_every_few_commits_and_keeps_the_last_versions(spark, tmp_path):
    history, folded = str(tmp_path / "history"), str(tmp_path / "folded")
    writes = read_table(spark, data_dir("sf0.001"), "user_writes").persist()
    ops = dict(writes.select("commit_time", "write_op").distinct().collect())
    commits, folds = sorted(ops)[:14], []
    version = lambda rows: sorted(map(tuple, snapshot(rows, LakeLayout(), value_cols=VALUES).collect()), key=str)
    for n, c in enumerate(commits):
        rows = writes.where(F.col("commit_time") == c).drop("commit_time", "write_op")
        lake_table.append_commit(rows, history, c, ops[c])
        folds.append(lake_table.fold_history(spark, history, folded, ROWS, VALUES, every=3, keep=4))
    # Seven commits are there before three of them can be folded; then every third commit folds.
    assert folds == [None] * 6 + [commits[2]] * 3 + [commits[5]] * 3 + [commits[8]] * 2
    for c in commits[-4:]:
        got = version(lake_table.read_folded(spark, history, folded, ROWS, as_of=c))
        assert got == version(writes.where(F.col("commit_time") <= c))
    last = lake_table.read_folded(spark, history, folded, ROWS)
    assert version(last) == version(writes.where(F.col("commit_time") <= commits[-1]))
    assert {r[0] for r in last.where("write_seq < 0 or commit_time > '%s'" % commits[8]).select("commit_time").distinct().collect()} == set(commits[9:])
    writes.unpersist()


def test_an_empty_history_reads_as_an_empty_table(spark, tmp_path):
    history, folded = str(tmp_path / "history"), str(tmp_path / "folded")
    assert lake_table.fold_history(spark, history, folded, ROWS, VALUES) is None
    assert lake_table.read_folded(spark, history, folded, ROWS).count() == 0
