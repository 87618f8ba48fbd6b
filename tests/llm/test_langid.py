import pyspark.sql.functions as F

from tidemark.llm import langid

from .samples import DE, EN, FR, documents, odd_texts, prose


def _corpus(spark):
    texts = [prose(w, 5 + 3 * k, 100 * i + k) for k in range(60) for i, w in enumerate((EN, DE, FR))]
    return documents(spark, texts, lang=["en", "de", "fr"] * 60, score=["extra"] * 180)


def test_held_out_accuracy(spark):
    found = langid.identify_languages(_corpus(spark), learn=F.col("doc_id") % 4 != 2)
    held = found.where("doc_id % 4 = 2").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_texts_and_rejection(spark):
    odd = odd_texts()
    docs = _corpus(spark).unionByName(documents(spark, odd, lang=[None] * len(odd), score=[None] * len(odd)).withColumn("doc_id", F.col("doc_id") + 1000))
    got = {r.doc_id - 1000: r for r in langid.identify_languages(docs).where("doc_id >= 1000").collect()}
    for i, t in enumerate(odd):
        letters = any(c.isalpha() for c in t or "")
        assert (got[i].lang_pred == "und") == (not letters) and got[i].rejected >= (not letters)
    assert got[6].lang_pred == "en"
    kept = langid.known_languages(docs)
    assert kept.columns == docs.columns and kept.where("doc_id < 1000").count() == 180


def test_empty_and_unlabelled(spark):
    docs = documents(spark, ["some text", None], lang=[None, None])
    assert langid.identify_languages(docs.limit(0)).count() == 0
    rows = langid.identify_languages(docs).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in rows] == [("und", 0.0, False)] * 2


def test_all_labelled_documents_are_learnt(spark):
    """Scores change with the text of any labelled document, however few give the model its start."""
    def scores(docs):
        found = langid.identify_languages(docs, per_language=2, passage=20)
        return [r.score for r in found.where("doc_id >= 10").orderBy("doc_id").collect()]

    docs = _corpus(spark)
    before = scores(docs)
    for i in range(3):
        other = docs.withColumn("text", F.when(F.col("doc_id") == i, F.reverse("text")).otherwise(F.col("text")))
        assert scores(other) != before
