import math
from collections import Counter

import pytest

from tidemark.llm import ngrams

from .samples import EN, documents, odd_texts, prose


def _brute(texts, order, alpha):
    docs = [(t or "").lower().encode().split() for t in texts]
    own = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in docs]
    counts, words = sum(own, Counter()), sum(map(len, docs))
    for w, mine in zip(docs, own):
        others = lambda g: counts[g] - mine[g]
        total = 0.0
        for i in range(len(w)):
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - n + 1:i + 1])
                if n == 1:
                    total += math.log(max(others(gram), 1) / max(words - len(w), 1))
                elif others(gram):
                    total += math.log(others(gram) / others(gram[:-1]))
                    break
                else:
                    total += math.log(alpha)
        yield len(w), total


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_counting_by_hand(spark, order):
    _check_scores(spark, order, block_words=50, part_ngrams=300, row_ngrams=10)


def test_rows_of_the_count_table_grow_no_faster_than_the_corpus():
    for words in (10 ** 9, 10 ** 10, 10 ** 12):
        blocks = words // 10 ** 6
        assert blocks * ngrams._partitions(words, 500_000, 10 ** 6, 2_000) <= words / 2_000


def test_partitions_are_added_up_in_turns():
    import numpy as np
    import pandas as pd
    keys = [np.unique(np.random.default_rng(k).integers(0, 5000, 3000)).astype(np.uint64) for k in range(3)]
    rows = pd.DataFrame({"n": 1, "part": 0, "block": range(3), "size": [len(k) for k in keys],
                         "keys": [ngrams._squeezed(k, 6) for k in keys], "counts": [ngrams._squeezed(k % 7 + 1) for k in keys]})
    want = Counter()
    for k in keys:
        want.update({int(x): int(x) % 7 + 1 for x in k})
    before, ngrams.TURN = ngrams.TURN, 1000
    try:
        got = ngrams._total(rows)
    finally:
        ngrams.TURN = before
    for k, packed in zip(keys, got["totals"]):
        assert [want[int(x)] for x in k] == ngrams._numbers(packed, len(k)).tolist()


def _check_scores(spark, order, **sizes):
    texts = odd_texts() + [prose(EN[:6], 5 + k, k % 12) for k in range(40)]
    docs = documents(spark, texts, block=["extra"] * len(texts)).repartition(3)
    got = {r.doc_id: r for r in ngrams.score_documents(docs, order, **sizes).collect()}
    for i, (n, total) in enumerate(_brute(texts, order, 0.4)):
        assert got[i].n_words == n and got[i].log_score == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_no_rows(spark):
    assert ngrams.score_documents(documents(spark, ["a"]).limit(0)).count() == 0
