import re
import time

from tidemark.llm import pii

from .samples import documents, odd_texts


def _luhn(number):
    twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 * (v > 9) for v in twice) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(_digits(m)) <= 15),
}
# Personal data made up for this test; the card and bank numbers are the usual published examples.
MADE_UP = ["a@b.cc_x@d.ee", "a@b.c.", "é x@y.zz😀 1.2.3.4.5.6.7.8 256.1.1.1 0255.001.1.1", "4111 1111 1111 1111", "4111-1111 1111-1112",
           "4111-1111 1111-1111 x +1 (017) 555-7479. ++1 23456789", "1" * 30000, "@@a@b@c.dd", "a" * 50000, "1." * 20000, "x@y.z" * 400,
           "+1 2" * 300, "+12", "a.b@c-d.e-f.g@h.i"]


def _spans(spark, texts):
    rows = pii.find_personal_data(documents(spark, texts, pii=["extra"] * len(texts))).select("doc_id", "pii").collect()
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.pii] for r in rows}


def test_main_kinds_equal_plain_patterns(spark):
    texts = [*odd_texts(), *MADE_UP]
    got = _spans(spark, texts)
    for i, t in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, t or "") if ok(m[0])]
        assert [s for s in got[i] if s[0] in pii.BASE] == want, (t or "")[:40]


def test_validators_and_context(spark):
    got = _spans(spark, ["IBAN DE89 3704 0044 0532 0130 00 ok", "IBAN DE88 3704 0044 0532 0130 00 ok", "my visa 378282246310005",
                         "see 378282246310005", "call 555-123-4567", "part 555-123-4567"])
    assert [got[i] for i in range(6)] == [[("iban", 5, 32)], [], [("short_card", 8, 23)], [], [("local_phone", 5, 17)], []]


def test_context_words_are_whole_words_and_secrets_are_random(spark):
    # All keys here are made up for this test.
    key = "9f3b62c8e07d415aa6b1d0c94e5f7382"
    texts = ["grand hotel 555-123-4567", "Tel. 555-123-4567", "telephone: 555-123-4567", f'token = "{key}"', f"api_key: {key}", f"commit {key}",
             "password = changechangechange", "AKIA" + "Q7ZT2M9XKD4VB6NE", "SECRET=" + "x" * 40]
    got = _spans(spark, texts)
    assert [[s[0] for s in got[i]] for i in range(9)] == [[], ["local_phone"], ["local_phone"], ["secret"], ["secret"], [], [], ["secret"], []]
    assert got[3] == [("secret", 9, 41)]


def test_many_matches_keep_their_places_in_linear_time(spark):
    seconds = []
    for n in (8000, 32000):
        text = " ".join(f"é{i} ab{i}@mail.example" for i in range(n))
        started = time.monotonic()
        got = _spans(spark, [text])[0]
        seconds.append(time.monotonic() - started)
        assert got == [("email", m.start(), m.end()) for m in re.finditer(PLAIN["email"][0], text)]
    assert seconds[1] < 8 * seconds[0] + 2


def test_no_rows(spark):
    assert pii.find_personal_data(documents(spark, ["a"]).limit(0)).count() == 0
