import hashlib
import random
from collections import Counter

import pytest

from tidemark.llm import jobs, repeats
from tidemark.llm.suffixes import deep_shallow_order

from .samples import DE, EN, documents, odd_texts, prose


def _expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(gone[i] and not gone[i - 1] for i in range(len(t)))
        out.append((len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def _corpus():
    rng = random.Random(4)
    shared = [prose(EN, 70, 900 + i) for i in range(6)] + [prose(DE, 45, 950)]
    mixed = []
    for i in range(60):
        parts = []
        for j in range(3):
            passage = rng.choice(shared)
            parts += [prose(EN, rng.randint(5, 60), i * 9 + j), passage[rng.randint(0, 90):rng.randint(150, len(passage))]]
        mixed.append(" ".join(parts))
    near = prose(EN, 300, 77).split()
    changed = [" ".join("other" if j % 61 == i else w for j, w in enumerate(near)) for i in range(12)]
    return odd_texts()[:6] + mixed + changed + [prose(EN, 900, 5)] * 3 + ["ab" * 300, "x" * 700, "é" * 150, prose(EN, 60, 1) * 4, "", None]


@pytest.mark.parametrize("length, gram, group_pieces", [(200, 32, 20_000), (200, 32, 3), (40, 8, 50)])
def test_equals_brute_force(spark, length, gram, group_pieces):
    texts = _corpus()
    docs = documents(spark, texts, key=["clash"] * len(texts), spans=["clash"] * len(texts)).repartition(3)
    got = sorted(repeats.remove_repeats(docs, length, gram, group_pieces).collect(), key=lambda r: r.doc_id)
    for r, want in zip(got, _expected(texts, length), strict=True):
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want, r.doc_id
        assert sum(s.b - s.a for s in r.spans) == r.n_removed


def test_parts_of_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 4000)
    text = "".join(random.Random(1).choices("abcdefgh ", k=15000))
    finder, docs = repeats.AnchorFinder(200, 32), documents(spark, [text, text[3000:9000]])
    assert len(finder.power) == 4200
    rows = docs.selectExpr("doc_id as key", "cast(text as binary) as text")
    anchors = repeats._anchors(rows, 200, 32).collect()
    starts = sorted((r.key, i) for r in anchors for i in range(r.first, r.last + 1))
    assert starts == [(0, i) for i in range(15000 - 199)] + [(1, i) for i in range(6000 - 199)]
    at = {(r.key, i): r.at - i for r in anchors for i in range(r.first, r.last + 1)}
    assert all(at[1, i] == at[0, 3000 + i] for i in range(5801))


@pytest.mark.parametrize("shallow", [8, 32])
def test_deep_shallow_order(shallow):
    rng = random.Random(shallow)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))).encode() for _ in range(400)] + [b"", b"a" * 80, b"a" * 79 + b"\0", b"a" * 79]
    texts += [b"same start of all these strings " * 2 + t for t in texts]
    order = deep_shallow_order(texts, shallow)
    assert sorted(order) == list(range(len(texts))) and [texts[i] for i in order] == sorted(texts)


def test_no_rows_and_repeated_rows(spark):
    text = prose(EN, 100, 3)
    same = spark.createDataFrame([(None, text)] * 2 + [(1, prose(EN, 100, 4))], "doc_id long, text string")
    assert repeats.remove_repeats(same.limit(0)).count() == 0
    assert sorted(r.n_removed for r in repeats.remove_repeats(same).collect()) == [0, len(text), len(text)]


def test_job_digests_what_is_left(spark, tmp_path):
    texts = _corpus()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    want = [(i, *w[:3], hashlib.sha256(w[3]).hexdigest()) for i, w in enumerate(_expected(texts, 200))]
    assert sorted(map(tuple, jobs.documents_without_repeats(spark, str(tmp_path)).collect())) == want
