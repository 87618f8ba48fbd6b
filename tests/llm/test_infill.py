import hashlib
import re

import numpy as np
import pytest

from tidemark.llm import infill, jobs

from .samples import DE, EN, documents, odd_texts, prose

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def _expected(doc, text, seed=7, percent=100, suffix_first=50):
    """The example by plain string work, without chunks."""
    text = text or ""
    lines = LINES.findall(text)
    drawn = hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in infill.MARKERS) or h3 % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def _texts():
    broken = [prose(DE if i % 2 else EN, 40 * i, i).replace(" ", "\n", 3 * i) for i in range(12)]
    long = prose(DE, 30000, 5).replace(" e", "\n") + "\n"
    return odd_texts() + broken + [long, long, "\n" * 5000, "ß\n" * 3000, "ab" * 4000 + "\n<", "has <S> inside\nit", "<", "\r\n\r\n"]


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (40, 90)])
def test_examples_equal_plain_string_work(spark, percent, suffix_first):
    texts = _texts()
    docs = documents(spark, texts, output=["clash"] * len(texts), n=["clash"] * len(texts))
    made = infill.fill_in_middle(docs, percent=percent, suffix_first=suffix_first)
    got = made.withColumn("back", infill.restored(made.output, made.form)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:6] == _expected(r.doc_id, texts[r.doc_id], percent=percent, suffix_first=suffix_first)
        assert r.back == (texts[r.doc_id] or "")


def test_shared_passages_fall_into_equal_chunks():
    shared = prose(EN, 6000, 3).encode()
    cut = lambda t: {t[a:b] for e in [infill.chunk_ends(np.frombuffer(t, np.uint8)).tolist()] for a, b in zip([0, *e], [*e, len(t)])}
    one, other = cut(b"some words first " + shared), cut(prose(DE, 500, 4).encode() + shared + b" and more")
    assert sum(map(len, one & other)) > 0.6 * len(shared)


def test_null_id_and_no_rows(spark):
    row = spark.createDataFrame([(None, "a\nb\n")], "doc_id long, text string")
    assert infill.fill_in_middle(row).first().output == _expected("", "a\nb\n")[-1]
    assert infill.fill_in_middle(row.limit(0)).count() == 0


def test_job_digests_whole_texts(spark, tmp_path):
    texts = _texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in jobs.infill_examples(spark, str(tmp_path)).collect():
        n, form, prefix, middle, output = _expected(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (n, form, prefix, middle, sha(output), sha(texts[r.doc_id] or ""))
