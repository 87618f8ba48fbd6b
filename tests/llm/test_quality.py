import re

import numpy as np
import pytest

from tidemark.llm import quality

from .samples import EN, documents, odd_texts, prose


def _brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else set()
    inside = {i + k for i, w in enumerate(windows) if w in many for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_statistics_equal_their_definitions():
    texts = [t for t in odd_texts() if not t or len(t) < 50000] + ["a b c a b c a b", "x\nx\n\ny\nx", "a a a a", prose(EN[:3], 200, 4), "a b\tc\x0ba b c"]
    for t in texts:
        assert quality.text_statistics(t)[:5] == _brute(t), (t or "")[:40]


def _labelled(spark):
    good = [prose(EN, 60 + k, k).replace(" ", ", ", 9) + "." for k in range(300)]
    bad = [" ".join(f"{w}{'#*$%'[i % 4] * 3}" for i, w in enumerate(prose(EN, 60 + k, 900 + k).split())) for k in range(20)]
    docs = documents(spark, good + bad, anomaly=["extra"] * 320)
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 320, 2)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_held_out_junk_is_marked_and_good_documents_stay(spark):
    docs, labels = _labelled(spark)
    kept = {r.doc_id for r in quality.judge_quality(docs, labels).where("kept").collect()}
    odd = set(range(1, 320, 2))
    assert len(kept & odd & set(range(300))) >= 145 and len(kept & set(range(300, 320))) <= 2


def test_documents_odd_in_one_statistic_are_marked(spark):
    rng = np.random.default_rng(2)
    texts = []
    for k in range(800):  # made-up texts that vary much in case and marks; the last 40 are full of separators
        upper, marks = rng.uniform(0, 0.5, 2)
        words = [(w.upper() if rng.random() < upper else w) + ("," if rng.random() < marks else "") for w in prose(EN, 80, k).split()]
        texts.append(" ".join(w + " |" * (k >= 760 and i % 2) for i, w in enumerate(words)))
    labels = spark.createDataFrame([(i, int(i < 760)) for i in range(0, 800, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge_quality(documents(spark, texts), labels).where("kept").collect()}
    assert not kept & set(range(760, 800)) and len(kept) >= 740


def test_rules_and_odd_rows(spark):
    docs, labels = _labelled(spark)
    repeats = " ".join(["one two three four"] * 30)
    got = quality.judge_quality(documents(spark, [*odd_texts(), repeats]), labels).collect()
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got) and got[-1].base_failed
    assert quality.judge_quality(docs.limit(0), labels).count() == 0
    unlabelled = quality.judge_quality(docs, labels.limit(0))
    assert unlabelled.where("kept").count() == 320


def test_forest_isolates_an_outlier():
    rows = np.random.default_rng(1).normal(size=(400, 3))
    rows[7] = 9
    assert quality.IsolationForest(rows).score(rows).argmax() == 7
    assert quality.IsolationForest._expected(2) == pytest.approx(1)
