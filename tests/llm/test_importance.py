import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tidemark.llm import importance, jobs
from tidemark.llm.radix import radix_ranked

from .samples import DE, EN, documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected(rows, target, percent=10, least=20, buckets=10_000, longest=1, seed=2024):
    def buckets_of(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(i, *buckets_of(t)) for i, t in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in buckets_of(x)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    out = []
    for i, words, f in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in f)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    fit = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(fit[:len(fit) * percent // 100]):
        r[4] = k + 1
    return sorted(tuple(r[:5]) for r in out)


def _corpus():
    return odd_texts() + [prose(EN if i % 3 else DE, 10 + i, i).capitalize() for i in range(150)] + [prose(EN, 60, 1)] * 20


@pytest.mark.parametrize("options", [{}, {"percent": 60, "least": 1, "buckets": 50, "longest": 3}, {"percent": 100, "least": 0}])
def test_scores_and_ranks_equal_plain_python(spark, options):
    texts, target = _corpus(), [prose(DE, 80, 500 + i) for i in range(20)] + [None, ""]
    docs = documents(spark, texts, score=["clash"] * len(texts), rank=["clash"] * len(texts)).repartition(5)
    wanted = documents(spark, target)
    named = {"least_words" if k == "least" else k: v for k, v in options.items()}
    got = importance.resample(docs, wanted, **named).select("doc_id", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == _expected(list(enumerate(texts)), target, **options)


def test_likeness_decides(spark):
    texts = [prose(DE if i % 5 == 0 else EN, 60, i) for i in range(200)]
    drawn = importance.drawn_documents(documents(spark, texts, key=["kept"] * 200), documents(spark, [prose(DE, 400, 900)]), percent=15)
    assert drawn.columns == ["doc_id", "text", "key"] and drawn.count() == 30
    assert all(r.doc_id % 5 == 0 for r in drawn.collect())


def test_no_rows_and_repeated_rows(spark):
    target = documents(spark, [prose(DE, 50, 1)])
    assert importance.resample(target.limit(0), target).count() == 0
    same = spark.createDataFrame([(None, prose(DE, 50, 1))] * 3 + [(4, prose(EN, 50, 2))] * 3, "doc_id long, text string")
    ranks = [r["rank"] for r in importance.resample(same, target.limit(0), percent=100).collect()]
    assert sorted(ranks) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("digit_bits, block_bits", [(11, 20), (3, 2)])
def test_radix_sort_of_signed_keys_with_ties(spark, digit_bits, block_bits):
    rng = random.Random(3)
    rows = [(rng.choice([-5, 0, 7, -2 ** 63, 2 ** 63 - 1]), rng.randint(-40, 40), i) for i in range(300)]
    frame = spark.createDataFrame(rows, "a long, b long, i long").repartition(6)
    got = radix_ranked(frame, ["a", "b"], "place", digit_bits, block_bits).orderBy("place").collect()
    assert [r.place for r in got] == list(range(1, 301))
    assert [(r.a, r.b) for r in got] == sorted((a, b) for a, b, _ in rows) and len({r.i for r in got}) == 300
    one = radix_ranked(frame.limit(5).selectExpr("1L as a", "i"), ["a"], "place").collect()
    assert sorted(r.place for r in one) == [1, 2, 3, 4, 5]


def test_job_ranks_a_tenth(spark, tmp_path):
    texts, target = _corpus(), [prose(DE, 80, 500 + i) for i in range(20)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, target).write.parquet(str(tmp_path / "benchmark.parquet"))
    got = jobs.target_like_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == _expected(list(enumerate(texts)), target)
