import random
import re

import pytest

from tidemark.llm import licenses

from .samples import EN, documents, odd_texts, prose


def _best(text, notices, least):
    """The best window of each licence, trying every start; the best licence of a line counts."""
    words = [(w, n) for n, line in enumerate((text or "").lower().split("\n")) for w in re.findall(r"[^\W_]+", line)]
    pairs = [f"{a} {b}" for (a, _), (b, _) in zip(words, words[1:])]
    lines = {}
    for name, notice in notices:
        own = re.findall(r"[^\W_]+", notice.lower())
        want = {f"{a} {b}" for a, b in zip(own, own[1:])}
        for i in [i for i, p in enumerate(pairs) if p in want]:
            window = set(pairs[i:i + len(own) - 1])
            dice = 2 * len(window & want) / (len(window) + len(want))
            if dice >= least:
                lines[words[i][1]] = max(lines.get(words[i][1], (0, "")), (dice, name))
    best = {}
    for n, (dice, name) in sorted(lines.items()):
        if dice > best.get(name, (0, 0))[1]:
            best[name] = n, dice
    return {k: (n, round(d, 6)) for k, (n, d) in best.items()}


def _found(docs, *args, **options):
    out = {}
    for r in licenses.find_licenses(docs, *args, **options).collect():
        assert r.license not in out.setdefault(r.doc_id, {})
        out[r.doc_id][r.license] = r.line, round(r.dice, 6)
    return out


def test_notices_anywhere_in_a_text(spark):
    gpl = [n for s, n in licenses.NOTICES if s == "GPL-3.0"][1]
    mit = max((n for s, n in licenses.NOTICES if s == "MIT"), key=len)
    words = gpl.split()
    wrapped = "\n".join(" # " + " ".join(words[i:i + 10]) for i in range(0, len(words), 10))
    texts = [f"{prose(EN, 30, 1)}\nReleased under the  MIT license!\n{prose(EN, 9, 2)}", f"{wrapped}\n{prose(EN, 300, 5)}",
             gpl.replace("version 3", "version 9"), "LICENSED under cc by-nc 4.0", prose(EN, 300, 3), "licensed under the stars",
             f"{prose(EN, 200, 6)} Released under the MIT License. {prose(EN, 100, 7)}", f"{prose(EN, 40, 8)}\n{mit}\n{prose(EN, 40, 9)}",
             f"the license of the software {prose(EN, 5000, 10)} Licensed under CC BY 4.0, {prose(EN, 50, 11)}", *odd_texts()]
    docs = documents(spark, texts, line=["extra"] * len(texts), id=["extra"] * len(texts))
    got = _found(docs.union(docs))
    assert got == {i: b for i, t in enumerate(texts) if (b := _best(t, licenses.NOTICES, 0.8))}
    assert {i: set(v) for i, v in got.items()} == {0: {"MIT"}, 1: {"GPL-3.0"}, 2: {"GPL-3.0"}, 3: {"CC-BY-NC-4.0"}, 6: {"MIT"}, 7: {"MIT"}, 8: {"CC-BY-4.0"}}
    assert got[0]["MIT"] == (1, 1.0) and got[1]["GPL-3.0"] == (0, 1.0) and got[2]["GPL-3.0"][1] < 1


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_equals_trying_every_window(spark, least):
    notices = (("A", "one two three four five six"), ("B", "two three seven eight"), ("C", "six"), ("D", "one two three four nine six"))
    rng = random.Random(1)
    texts = ["".join(rng.choice("one two three four five six seven eight nine ten".split()) + rng.choice("   \n") for _ in range(30)) for _ in range(60)]
    texts += ["one two three four five nine", "zero one two three four five six seven", "six five four", "one two"]
    want = {i: b for i, t in enumerate(texts) if (b := _best(t, notices, least))}
    assert _found(documents(spark, texts), notices, least=least) == want and want


def test_no_rows(spark):
    assert licenses.find_licenses(documents(spark, ["a"]).limit(0)).count() == 0
