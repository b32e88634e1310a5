"""Clustering, quality and ranked search against direct versions on small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sunlit.llm import clustering, quality, ranked_search
from sunlit.llm.language import fold

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def nearest(vectors, centroids):
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@pytest.mark.parametrize("k", [1, 2, 7, 40])
def test_search_finds_the_nearest_centroid(k):
    draw = np.random.default_rng(k)
    centroids, vectors = draw.integers(-3, 4, (k, 3)), draw.integers(-4, 5, (500, 3))  # many ties and equal centroids
    found = clustering.Centroids.of(centroids).nearest(vectors)
    assert all((a == b).all() for a, b in zip(found, nearest(vectors, centroids), strict=True))


def test_clusters_like_plain_rounds(spark):
    draw = np.random.default_rng(2)
    vectors = [*np.round(draw.normal(draw.integers(0, 5, 300)[:, None], 0.4, (300, 4)), 3).tolist()]
    odd = [None, [], [1.0, 2.0, 3.0], [1.0, None, 2.0, 3.0], [1.0, math.nan, 2.0, 3.0], [math.inf, 0.0, 0.0, 0.0], [1e300] * 4]
    rows = [(i, v, 0, 0) for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame([*rows, rows[0], (None, vectors[0], 0, 0)],
                                  "vec_id long, embedding array<double>, cluster int, id int").repartition(5)
    found = clustering.cluster_vectors(table, k=6, rounds=3, size=4, scale=10, seed=3).collect()
    ids = [*range(300), 0, None]
    points = np.floor(np.array([*vectors, vectors[0], vectors[0]]) * 10).astype(int)
    drawn = lambda i: "~" if ids[i] is None else hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest()
    centroids = points[sorted(range(302), key=drawn)[:6]]
    for _ in range(3):
        cluster, _ = nearest(points, centroids)
        centroids = np.array([points[cluster == c].sum(axis=0) // max(1, (cluster == c).sum()) if (cluster == c).any()
                              else centroids[c] for c in range(6)])
    cluster, distance = nearest(points, centroids)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    wanted = [(i, c, d, distance[cluster == c].sum(), distance.sum(), names[c])
              for i, c, d in zip(ids, cluster.tolist(), distance.tolist(), strict=True)]
    assert sorted(map(str, map(tuple, found))) == sorted(str((*w[:3], int(w[3]), int(w[4]), w[5])) for w in wanted)
    assert clustering.cluster_vectors(table.where("vec_id >= 300"), size=4).count() == 0
    assert clustering.cluster_vectors(table.where("vec_id in (5, 6)"), size=4).count() == 2


def made_up_text(draw, good):
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 80))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_quality_of_held_out_documents(spark):
    draw = random.Random(4)
    texts = [made_up_text(draw, i % 3 > 0) for i in range(900)]
    odd = [(900, None, 0), (901, "", 0), (902, " \n", 0), (903, "long and plain " * 90_000, 0), (None, "a b", 0)]
    docs = spark.createDataFrame([*((i, t, 0) for i, t in enumerate(texts)), *odd, odd[0]],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([*((i, int(i % 3 > 0)) for i in range(900)), (5, 1 - int(5 % 3 > 0)), (None, 1), (901, None)],
                                   "doc_id long, quality int")
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == 906
    held = [r for r in found if r["held_out"] and (r["doc_id"] or 900) < 900]
    assert len(held) > 200 and np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held]) > 0.98
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in found)
    ids = {r["doc_id"]: r["held_out"] for r in found}
    assert ids == {r["doc_id"]: r["f"] for r in docs.select("doc_id", (fold("doc_id", 3) == 1).alias("f")).collect()}
    assert quality.score_quality(docs.limit(0), labels).count() == 0
    alike = quality.score_quality(docs, labels.limit(0)).select("score").distinct().collect()
    assert [r["score"] for r in alike] == [0.5]


def best_documents(docs, items, k):
    counts = [Counter(TERM.findall((t or "").translate(LOWER))) for _, t in docs]
    lengths = [sum(c.values()) for c in counts]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    having = Counter(t for c in counts for t in c)
    for item, text in items:
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) for t in asked if having[t]}
        scores = [(-sum(asked[t] * w * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n * n_docs // n_terms)))
                        for t, w in weight.items() if c[t]), 2**63 if i is None else i)
                  for c, n, (i, _) in zip(counts, lengths, docs, strict=True)]
        yield from ((item, at, None if i == 2**63 else i, -s) for at, (s, i) in enumerate(sorted(scores)[:k], 1) if s)


def test_ranks_like_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "WINDOW", 64)
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(600)]
    texts += [None, "", "?!", "É é W1 w1-W2_w3", "w1 " * 3000, texts[0], texts[0], texts[0]]
    docs = [*enumerate(texts), (None, texts[0]), (3, texts[3])]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(40)]
    items += [(40, None), (41, "unknownterm"), (42, texts[0]), (None, "w1 w1 É é")]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, item_id int, rank int").repartition(3)
    found = ranked_search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, best_documents(docs, items, 20)))
    assert ranked_search.search_documents(table.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_search.search_documents(table, spark.createDataFrame([], "item_id long, text string")).count() == 0
