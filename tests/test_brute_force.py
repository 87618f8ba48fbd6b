"""Sequential jobs compared with straightforward one-row-at-a-time versions."""

import math
from collections import Counter

import duckdb
import pytest

from tests import brute
from tests.support import data_dir, norm
from tidemark.plans import lake, products, sensors

DIRS = ["sf0.001", "odd"]


def _got(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _exp(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def _readings(base):
    return duckdb.sql(f"select sensor_id, ts, temperature, recv_seq from '{base}/sensor_readings.parquet'").fetchall()


@pytest.fixture(params=[None, "20000"], ids=["default_chunks", "small_chunks"])
def chunked(spark, request):
    if request.param:
        spark.conf.set("tidemark.sequence.chunkMs", request.param)
    yield
    spark.conf.unset("tidemark.sequence.chunkMs")


@pytest.mark.parametrize("which", DIRS)
def test_rising_alert(spark, which, chunked):
    base = data_dir(which)
    want = brute.rising(brute.valid_rows(_readings(base)))
    assert _got(sensors.rising_alert(spark, base)) == _exp(want.elements())


@pytest.mark.parametrize("which", DIRS)
def test_debounce(spark, which, chunked):
    base = data_dir(which)
    rows = [(s, int(t.strip(" ")), q) for s, t, _, q in _readings(base)
            if t is not None and brute._DIGITS.match(t.strip(" "))]
    assert _got(sensors.sensor_debounce(spark, base)) == _exp(brute.debounce(rows).elements())


@pytest.mark.parametrize("which", DIRS)
def test_delta_firing(spark, which):
    base = data_dir(which)
    want = brute.delta(brute.valid_rows(_readings(base)))
    assert _got(sensors.temperature_delta_firing(spark, base)) == _exp(want.elements())


def test_timers_on_the_documented_example():
    # Made-up readings: (0 s,10), (1,12), (2,11), (3,13), (9,14), (10,1) give one alert at 8 s.
    rows = [("s", t * 1000, v, i) for i, (t, v) in enumerate([(0, 10), (1, 12), (2, 11), (3, 13), (9, 14), (10, 1)])]
    assert list(brute.rising(rows)) == [("s", 8000, 3, 13)]


def _mutation_inputs(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    dim = con.sql(f"select item_id, category_id, title, brand, price, updated_at::TIMESTAMP as updated_at "
                  f"from '{base}/product_dim.parquet'").df().to_dict("records")
    for d in dim:
        for k, v in d.items():
            if isinstance(v, float) and math.isnan(v):
                d[k] = None
    cols = ["mutation_seq", "op", "item_id", "payload", "mutated_at"]
    mut = [dict(zip(cols, r)) for r in con.sql(
        f"select mutation_seq, op, item_id, payload, mutated_at::TIMESTAMP from '{base}/product_mutations.parquet'").fetchall()]
    return dim, mut


@pytest.mark.parametrize("which", DIRS)
def test_product_mutations(spark, which):
    base = data_dir(which)
    dim, mut = _mutation_inputs(base)
    table, rejected = brute.apply_mutations(dim, mut)
    cols = ["item_id", "category_id", "title", "brand", "price", "updated_at"]
    assert _got(products.apply_product_mutations(spark, base)) == _exp(
        tuple(r[c] for c in cols) for r in table.values())
    assert _got(products.rejected_product_mutations(spark, base)) == _exp(rejected)
    want = []
    for m in mut:
        vals, missing, err, _ = brute.conform(m["payload"])
        want.append((m["mutation_seq"], vals["title"], vals["price"], vals["category_id"],
                     tuple(missing) if missing is not None else None, err))
    assert _got(products.conform_mutation_payloads(spark, base)) == _exp(want)


def _writes(base):
    cols = ["commit_time", "write_op", "write_seq", "id", "name", "age", "create_time", "update_time", "partition_path"]
    return [dict(zip(cols, r)) for r in duckdb.sql(f"select {','.join(cols)} from '{base}/user_writes.parquet'").fetchall()]


OUT = ["partition_path", "id", "name", "age", "create_time", "update_time", "commit_time"]


def _table(t):
    return _exp(tuple(v[c] for c in OUT) for v in t.values())


@pytest.mark.parametrize("which", DIRS)
def test_lake_tables(spark, which):
    base = data_dir(which)
    rows = _writes(base)
    commits = [c for c, _ in brute.lake_commits(rows)]
    first_of = {}
    for c, batch in brute.lake_commits(rows):
        first_of.setdefault(batch[0]["write_op"], c)
    assert _got(lake.user_table_snapshot(spark, base)) == _table(brute.lake_apply(rows))
    assert _got(lake.lake_upsert(spark, base)) == _table(brute.lake_apply(rows, commits[1]))
    assert _got(lake.lake_delete_keys(spark, base)) == _table(brute.lake_apply(rows, first_of["delete"]))
    assert _got(lake.lake_overwrite_partitions(spark, base)) == _table(brute.lake_apply(rows, first_of["insert_overwrite"]))
    assert _got(lake.lake_overwrite_table(spark, base)) == _table(
        brute.lake_apply(rows, first_of["insert_overwrite_table"]))
    assert _got(lake.lake_time_travel(spark, base)) == _table(brute.lake_apply(rows, commits[29]))
    t20 = brute.lake_apply(rows, commits[19])
    assert _got(lake.lake_incremental_read(spark, base)) == _table(
        {k: v for k, v in t20.items() if v["commit_time"] > commits[9]})
    current = Counter(v["commit_time"] for v in brute.lake_apply(rows).values())
    assert _got(lake.lake_list_commits(spark, base)) == _exp(
        (c, i + 1, current[c]) for i, c in enumerate(sorted(current)))
    bulk = brute.lake_commits(rows)[0][1]
    cols = ["partition_path", "id", "name", "age", "create_time", "update_time", "write_seq"]
    assert _got(lake.lake_bulk_insert(spark, base)) == _exp(tuple(r[c] for c in cols) for r in bulk)
    start = first_of["insert_overwrite_table"]
    tail = []
    for c, batch in brute.lake_commits(rows):
        if c > start:
            tail += [tuple(r[x] for x in ["commit_time", "write_op", "partition_path", "id", "name", "age",
                                           "update_time"]) for r in brute.lake_reduce(batch).values()]
    assert _got(lake.lake_tail_commits(spark, base)) == _exp(tail)


@pytest.mark.parametrize("which", DIRS)
def test_lake_compaction_replays_to_snapshot(spark, which):
    base = data_dir(which)
    rows = _writes(base)
    comp = [r.asDict() for r in lake.lake_compact_history(spark, base).collect()]
    base_rows = [dict(r, write_op="bulk_insert", write_seq=-1 - i) for i, r in enumerate(comp) if r["kind"] == "base"]
    # Base rows are one commit per original commit time; replay them first, then the changes.
    replay = {}
    for r in base_rows:
        replay[(r["partition_path"], r["id"])] = dict(r)
    changes = [r for r in comp if r["kind"] == "change"]
    table = dict(replay)
    for c, batch in brute.lake_commits(changes):
        partial = brute.lake_apply(batch)
        op = batch[0]["write_op"]
        if op == "insert_overwrite_table":
            table = {}
        elif op == "insert_overwrite":
            parts = {r["partition_path"] for r in batch}
            table = {k: v for k, v in table.items() if k[0] not in parts}
        for k, r in brute.lake_reduce(batch).items():
            if op == "delete":
                table.pop(k, None)
            elif op == "upsert" and k in table and (
                    (r["update_time"] is None and table[k]["update_time"] is not None)
                    or (r["update_time"] is not None and table[k]["update_time"] is not None
                        and r["update_time"] < table[k]["update_time"])):
                continue
            else:
                table[k] = {**r, "commit_time": c}
        del partial
    assert _table(table) == _table(brute.lake_apply(rows))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_version_diff_turns_the_old_version_into_the_new(spark, which):
    base = data_dir(which)
    table = lambda df: {(r.partition_path, r.id): (r.name, r.age, r.create_time, r.update_time) for r in df.collect()}
    old, new = table(lake.lake_time_travel(spark, base)), table(lake.user_table_snapshot(spark, base))
    made = dict(old)
    for r in lake.lake_version_diff(spark, base).collect():
        key, values = (r.partition_path, r.id), (r.name, r.age, r.create_time, r.update_time)
        assert r.change == ("added" if key not in old else "removed" if key not in new else "changed")
        assert r.differs == ([c for c, a, b in zip(lake.VALUES, old[key], values) if a != b] if r.change == "changed" else [])
        assert made.pop(key, None) != values
        if r.change != "removed":
            made[key] = values
    assert made == new
