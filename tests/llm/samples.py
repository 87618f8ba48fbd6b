"""Small corpora made up for these tests."""

import random

EN = "the of and to in that was for with from this have which they were been their would there what about".split()
DE = "der die und das nicht ist von mit sich auf für eine dem werden aus über nach schön größe zwischen".split()
FR = "les des est que dans pour une sur avec plus été être cette fait très où déjà même leurs après".split()


def prose(words: list[str], n: int, seed: int) -> str:
    """``n`` words: known ones of a language mixed with new ones built from its letters."""
    rng = random.Random(seed)
    letters = "".join(words)
    return " ".join(rng.choice(words) if rng.random() < 0.6 else "".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, white space, repeats, one very long word and one very long text."""
    return [None, "", "  \n\t ", "one", "one two", "x" * 20000, prose(EN, 20000, 1), "same text here again", "same text here again",
            "Ünï çødé\x1c\x85 words　here", "a\n\nb  c \n", "*** | ***"]


def documents(spark, texts, **columns):
    """Rows (``doc_id``, ``text``) and further string columns given as lists."""
    rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in columns))
