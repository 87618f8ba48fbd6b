import random

import pyspark.sql.functions as F

from tidemark.llm import urls

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _pages(spark, found):
    return spark.createDataFrame([(i, u, "extra", "extra") for i, u in enumerate(found)], "page_id long, url string, host string, label string")


def test_rules_and_parts(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "x://www.example.com/de/#top": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://w.org/fr/a://b.net/": ("w.org", "/fr/a://b.net/", "org/fr/", "allow"),
        "http://org?x": ("org", "", None, "allow"), "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(_pages(spark, cases), RULES, F.lit(None)).collect()}
    assert got == cases


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    name = lambda n: "".join(rng.choices("aeioulnrst", k=n))
    good = [f"https://{name(7)}.com/{name(4)}/{rng.randrange(99)}" for _ in range(200)]
    bad = [f"http://{name(4)}-{name(5)}-{rng.randrange(999)}.com/{name(3)}?a={rng.randrange(9999)}&b={rng.randrange(9999)}" for _ in range(100)]
    pages = _pages(spark, good + bad)
    known = F.when(F.crc32("url") % 3 > 0, F.col("url").startswith("http:").cast("int"))
    rows = urls.judge_urls(pages, (), known, trees=5).where(F.crc32("url") % 3 == 0).collect()
    assert sum((r.verdict == "block") == r.url.startswith("http:") for r in rows) >= 0.95 * len(rows) > 50


def test_no_rows(spark):
    assert urls.judge_urls(_pages(spark, ["a"]).limit(0), RULES, F.lit(1)).count() == 0
