"""URL filter: listed rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from .common import stored

FEATURES = ("url_length", "host_length", "depth", "digit_ratio", "hyphens", "labels", "entropy", "parameters", "suffix_size", "suffix_blocked")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (lower-cased in A-Z) and ``path`` of ``url``; both empty without ``://``."""
    rest = F.when(F.contains("url", F.lit("://")), F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
                              "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def rule_of(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule (host and path, verdict) that fits ``host`` or a parent of it and starts ``path``."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        fits.append(F.when(same & F.startswith("path", F.lit(slash + path)), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _entropy(text: Column) -> Column:
    """Bits per character of the characters' own distribution."""
    letters = F.split(text, "")
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)
    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def with_features(pages: DataFrame, labelled: Column) -> DataFrame:
    """Lexical ``FEATURES`` of parsed URLs; ``labelled`` is 1 for blocked, 0 for allowed, else null.

    The last two describe the host's suffix (its last two labels) over all
    pages: how many it has, and the smoothed share of its labelled ones that are
    blocked.
    """
    host, url = F.col("host"), F.coalesce("url", F.lit(""))
    suffix = F.substring_index(host, ".", -2)
    rows = pages.withColumns({
        "label": labelled.cast("double"), "suffix": suffix, "url_length": F.length(url), "host_length": F.length(host),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")), "labels": F.size(F.split(host, r"\.")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.regexp_count(host, F.lit("-")), "entropy": _entropy(host),
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("=")),
    })
    per_suffix = rows.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_size"), (
        (F.coalesce(F.sum("label"), F.lit(0.0)) + 1) / (F.count("label") + 2)).alias("suffix_blocked"))
    return rows.join(per_suffix, "suffix").withColumns({c: F.col(c).cast("double") for c in FEATURES})


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...], labelled: Column, sample: int = 20_000, trees: int = 20,
               seed: int = 13) -> DataFrame:
    """``page_id`` and ``url`` of all ``pages`` with ``host``, ``path``, ``rule`` (null when none fits), ``verdict``
    and ``blocked`` (probability).

    ``verdict`` is the rule's, else that of trees boosted on at most about
    ``sample`` URLs of each label, drawn by a hash.  ``labelled`` may use
    ``url``, ``host`` and ``path``.  When it gives only one label or none, URLs
    without a rule are allowed.  Null URLs are judged as empty ones.
    """
    parsed = with_parts(pages.select("page_id", "url"))
    rows = with_features(parsed.withColumn("fit", rule_of(rules)), labelled)
    sizes = {r.label: r.n for r in parsed.groupBy(labelled.cast("double").alias("label")).agg(F.count("*").alias("n")).collect()}
    verdict = lambda blocked: F.coalesce("fit.verdict", F.when(blocked > 0.5, "block").otherwise("allow"))
    if not (sizes.get(0.0) and sizes.get(1.0)):
        return rows.select(*parsed.columns, F.col("fit.rule").alias("rule"), verdict(F.lit(0.0)).alias("verdict"),
                           F.lit(None).cast("double").alias("blocked"))
    share = F.when(F.col("label") == 1, min(1.0, sample / sizes[1.0])).otherwise(min(1.0, sample / sizes[0.0]))
    drawn = F.pmod(F.xxhash64(F.lit("draw"), "url"), F.lit(1 << 30)) / float(1 << 30) < share
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = stored(rows.where(F.col("label").isNotNull() & drawn).select("label", *FEATURES).orderBy("label", *FEATURES).coalesce(4), "urls")
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=seed).fit(vector.transform(training))
    judged = model.transform(vector.transform(rows)).withColumn("blocked", vector_to_array("probability")[1])
    return judged.select(*parsed.columns, F.col("fit.rule").alias("rule"), verdict(F.col("blocked")).alias("verdict"), "blocked")
