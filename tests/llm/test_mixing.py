import pytest

from tidemark.llm import mixing

from .samples import EN, documents, odd_texts, prose


def _targets(sizes):
    """Share the total by weights 5, 2, 1; sources at 3 times their size give the excess back to the others."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = {s: rest * weight[s] / sum(weight[x] for x in names if x not in capped) for s in names if s not in capped}
        over = {s for s, t in free.items() if t > 3 * sizes[s]}
        if not over:
            return {s: 3.0 * sizes[s] if s in capped else free[s] for s in names}
        capped |= over


def test_words_come_near_targets(spark):
    sources = [None if i % 9 == 0 else "big" if i % 3 else f"s{i % 5}" for i in range(400)]
    texts = [prose(EN, 1 + i * 7 % 90, i) for i in range(400)]
    texts[:12] = odd_texts()[:6] + odd_texts()[7:] + [None]
    docs = documents(spark, texts, source=sources, unit=["extra"] * 400)
    got = mixing.choose_copies(docs, leaf_rows=40, fan_in=3).toPandas()
    size = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert got["size"].tolist() == [size[i] for i in got["doc_id"]]
    per_source: dict = {}
    for i, s in enumerate(sources):
        per_source[s] = per_source.get(s, 0) + size[i]
    want = _targets(per_source)
    got["taken"] = got["size"] * got["copies"]
    for s, rows in got.groupby(got["source"].fillna("null")):
        s = None if s == "null" else s
        assert set(rows["source_size"]) == {per_source[s]} and rows["target"].iloc[0] == pytest.approx(want[s])
        assert abs(rows["taken"].sum() - want[s]) <= 90
    assert got["copies"].between(0, 3).all()
    again = mixing.choose_copies(docs.repartition(7), leaf_rows=40, fan_in=3).toPandas()
    assert dict(zip(got["doc_id"], got["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_mix_repeats_whole_rows(spark):
    docs = documents(spark, [prose(EN, 20, i) for i in range(60)], source=["a"] * 5 + ["b"] * 55, copies=["extra"] * 60)
    mixed = mixing.mix(docs)
    copies = {r.doc_id: r.copies for r in mixing.choose_copies(docs).collect()}
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: c for i, c in copies.items() if c}


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b c", "d e"], source=["x", "y"])
    assert mixing.choose_copies(docs.union(docs).union(docs)).count() == 6
    assert mixing.choose_copies(docs.limit(0)).count() == 0 and mixing.mix(docs.limit(0)).count() == 0
    blank = documents(spark, [None, ""], source=[None, "x"])
    assert {r.target for r in mixing.choose_copies(blank).collect()} == {0.0}
