import random

import numpy as np
import pyspark.sql.functions as F
import pytest
from xxhash import xxh64_intdigest

from tidemark.llm import simhash
from tidemark.llm.graph import connected_components

from .samples import EN, documents, odd_texts, prose


def _groups(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def _fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _edited(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    texts = odd_texts()[:6] + odd_texts()[7:]
    texts += [_edited(prose(EN, 400, k), e) for k in range(6) for e in range(12)] + [prose(EN, 30, k) for k in range(20)]
    prints = [_fingerprint(t) for t in texts]
    want = _groups(len(texts), [(i, j) for j in range(len(texts)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 2])
    assert len(set(want)) < len(set(prints)), "some links join different fingerprints"
    docs = documents(spark, texts, fp=["extra"] * len(texts)).repartition(5)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("crowded", [2, 512])
def test_links_span_the_same_groups_in_crowded_buckets(spark, distance, crowded):
    rng = random.Random(5)
    fps = {rng.getrandbits(64) for _ in range(150)}
    for f in list(fps)[:40]:
        for _ in range(6):
            fps |= {f ^ (1 << rng.randrange(64)), f ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))}
    fps = sorted(int(np.uint64(f).astype(np.int64)) for f in fps)
    df = spark.createDataFrame([(f,) for f in fps], "fp long")
    links = [(fps.index(r.a), fps.index(r.b)) for r in simhash.near_links(df, distance, crowded=crowded).collect()]
    near = [(i, j) for j in range(len(fps)) for i in range(j) if ((fps[i] ^ fps[j]) & ((1 << 64) - 1)).bit_count() <= distance]
    assert near and _groups(len(fps), links) == _groups(len(fps), near)


def test_thresholds_obey_the_pigeonhole_sum():
    groups = [list(range(i, 64, 4)) for i in range(4)]
    found = simhash.thresholds([10.0, 10.0, 10.0, 9000.0], np.full(64, 0.5), 100, groups, 2)
    assert sum(found) == 2 - 4 + 1 and found[3] == -1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(200)] + [(5000, 5000), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({got[i] for i in range(301)}) == 1 and len({got[1000 + i] for i in range(201)}) == 1
    assert got[0] != got[1000] and 5000 not in got


def test_empty_and_null_ids(spark):
    docs = documents(spark, ["a b c"])
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    twice = docs.union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert {r.component_id for r in simhash.near_duplicate_groups(twice).collect()} == {0}
    assert simhash.keep_one_of_each(twice.union(docs)).count() == 1
