from collections import Counter

import numpy as np
import pyspark.sql.functions as F

from tidemark.llm import decontaminate

from .samples import DE, EN, documents, odd_texts, prose


def _items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def _leaks(docs, items):
    return {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items, rank=32).collect()}


def test_copies_and_paraphrases_are_found(spark):
    items = [prose(EN, 15 + 5 * k, 900 + k) for k in range(8)] + [None, "", "one"]
    texts = [prose(EN if k % 3 else DE, 60 + 9 * k, k) for k in range(60)] + odd_texts()
    want = set()
    for k in range(8):
        texts[3 * k] = f"{prose(EN, 70, 50 + k)} {items[k].upper()}, {prose(EN, 40, 70 + k)}"
        words = items[k].split()
        words[1::5] = ["changed"] * len(words[1::5])
        texts[3 * k + 1] = f"{prose(EN, 30, 80 + k)} {' '.join(words)}. {prose(EN, 90, 60 + k)}"
        want |= {(3 * k, k), (3 * k + 1, k)}
    docs = documents(spark, texts, key=["extra"] * len(texts)).repartition(3)
    got = {p for p in _leaks(docs, _items(spark, items)) if p[1] != 10}
    assert got == want
    clean = decontaminate.without_leaks(docs, _items(spark, items[:8]))
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_items_with_their_rarest_words_replaced_are_found(spark):
    texts = [prose(EN if k % 3 else DE, 150, k) for k in range(60)]
    among = Counter(w for t in texts for w in set(t.split()))
    items = []
    for k in range(12):
        words = texts[k].split()[40:80]
        for n, i in enumerate(sorted(range(30), key=lambda i: among[words[i]])[:12]):
            words[i] = f"new{k}x{n}" if k % 2 else texts[59 - k].split()[n]  # made-up words, or another document's
        items.append(" ".join(words))
    assert _leaks(documents(spark, texts), _items(spark, items)) == {(k, k) for k in range(12)}


def test_in_order_equals_the_table_method():
    def table(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
            row = new
        return row[-1]
    for k in range(20):
        a, b = ([ord(c) % 7 for c in prose(EN, 8, s)] for s in (k, k + 99))
        assert decontaminate.common_in_order(a, b) == table(a, b)


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b c"]), _items(spark, ["a b c"])
    assert _leaks(docs, items.limit(0)) == set() and _leaks(docs.limit(0), items) == set()
    assert _leaks(docs.union(docs), items) == {(0, 0)}


def test_the_latent_space_counts_every_document(spark):
    docs = [np.array(d, np.int32) for d in ([0, 1] * 20 + [2], [2, 0, 0], [1] * 17)]
    term = np.array([-1, 0, 1], np.int32)
    code, n = decontaminate.Passages(docs, term).pairs(2)
    half = np.zeros((2, 2))
    half[code // 2, code % 2] = n
    want = np.zeros((2, 2))
    for d in docs:
        for start in range(-decontaminate.STEP, len(d), decontaminate.STEP):
            passage = term[d[max(0, start):start + 2 * decontaminate.STEP]]
            x = np.bincount(passage[passage >= 0], minlength=2)
            want += np.outer(x, x)
    assert (half + half.T == want).all()
    numbered = spark.range(12_000).select("id", "id", F.lit(np.array([1, 2], "<u2").tobytes()).alias("words"))
    code, n = decontaminate._shared_passages(numbered, "<u2", term, 2)
    assert dict(zip(code.tolist(), n.tolist())) == {0: 12_000, 1: 24_000, 3: 12_000}
