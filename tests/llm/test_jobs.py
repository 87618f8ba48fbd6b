"""The jobs over a corpus folder, compared with plain Python on small rows; texts and personal data are made up here."""

import hashlib
import re
import zlib

import pytest

from tidemark.llm import jobs

from .samples import DE, EN, odd_texts, prose

PERSONAL = ["mail ann@example.org, bob@mail.example.net.", "from 10.0.0.1 and 999.1.1.1 to 192.168.1.20", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
            "call +44 (20) 7946 0958 or +1", "é 😀 x@y.zz 8.8.8.8 +4915112345678"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, some of them twice, and their rows."""
    rows = [(i, t, None, None) for i, t in enumerate(odd_texts() + PERSONAL)]
    rows += [(100 + k, prose(DE if k % 2 else EN, 40, k), "de" if k % 2 else "en", "web") for k in range(120)]
    rows += [rows[3], rows[-1], rows[-1]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def _luhn(digits):
    double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in double) % 10 == 0


def _base_spans(text):
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 16 <= len(d) <= 19 and _luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 8 <= len(d) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text or "")
            if valid(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data_holds_the_base_spans_of_every_row(spark, corpus):
    folder, rows = corpus
    want = []
    for doc_id, text, *_ in rows:
        spans = _base_spans(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        want.append((doc_id, *(sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")), hashlib.sha256(listed.encode()).hexdigest()))
    got = jobs.personal_data(spark, folder).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_languages_are_told_for_every_row_and_held_out_by_id(spark, corpus):
    folder, rows = corpus
    got = jobs.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    text, lang = ({r[0]: r[c] for r in rows} for c in (1, 2))
    assert all(r.lang_pred == "und" for r in got if not any(c.isalpha() for c in text[r.doc_id] or ""))
    unseen = [r.lang_pred == lang[r.doc_id] for r in got if r.held_out and lang[r.doc_id]]
    assert len(unseen) > 10 and sum(unseen) >= 0.9 * len(unseen)
