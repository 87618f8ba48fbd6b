"""The corpus operators applied to the tables of a corpus folder.

Every job is a function ``(spark, base_dir) -> DataFrame`` over whole tables.
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_work_dir

from . import decontaminate, importance, infill, langid, licenses, mixing, ngrams, pii, quality, repeats, simhash, tokens, urls
from .common import read_corpus


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how well it matches."""
    found = decontaminate.find_leaks(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return found.drop("key")


# Parts of host names that known spam sites use; they label URLs for training.
SPAM_NAMES = "casino|pills|bets|spam|adult|ads"
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's URL: by rule, else by trees trained on URLs with known spam names."""
    spam = F.when(F.col("host") != "", F.col("host").rlike(rf"(^|[.-])({SPAM_NAMES})([.-]|$)").cast("int"))
    found = urls.judge_urls(read_corpus(spark, base_dir, "pages").select("page_id", "url"), URL_RULES, spam)
    return found.select("page_id", "host", "path", "rule", "verdict", "blocked")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether the rules and the anomaly score keep it."""
    return quality.judge_quality(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_corpus(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = langid.identify_languages(docs, learn=F.col("doc_id").isNotNull() & ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources at weights 5, 2, 1 takes from each document."""
    chosen = mixing.choose_copies(read_corpus(spark, base_dir, "documents"), weights=(5, 2, 1), most=3.0)
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                         "source", "copies")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints are linked at two or fewer bits."""
    return simhash.near_duplicate_groups(read_corpus(spark, base_dir, "documents"), shingle=3, max_distance=2)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the word pairs of all others."""
    return ngrams.score_documents(read_corpus(spark, base_dir, "documents"), order=2)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in every document, as ``kind:start:end``, and how many of each main kind."""
    found = pii.find_personal_data(read_corpus(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("pii", lambda s: s["kind"])
    count = {f"n_{k}": (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long") for k in pii.BASE}
    base = F.filter("pii", lambda s: s["kind"].isin(*pii.BASE))
    return found.select("doc_id", *(c.alias(n) for n, c in count.items()), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("pii")).alias("spans"))


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokens_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token shards in the session's work folder, and list where each document's ids lie in them."""
    path = f"{new_work_dir(spark, 'tokens')}/shards"
    tokens.write_shards(docs, tokenizer_file(), path)
    return tokens.read_documents(spark, path)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token shards."""
    return tokens_of(spark, read_corpus(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.find_licenses(read_corpus(spark, base_dir, "documents"))


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark's wording, and the rank of the tenth that is drawn."""
    found = importance.resample(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def infill_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the example and of the text rebuilt from it."""
    made = infill.fill_in_middle(read_corpus(spark, base_dir, "documents"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once, as a digest."""
    found = repeats.remove_repeats(read_corpus(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
