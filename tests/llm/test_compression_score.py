"""Scores of byte contexts; all texts are made up for the test."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sunlit.llm import compression_score

SCHEMA = "doc_id long, text string, learn boolean"


def _scores(docs):
    return {r["doc_id"]: r["score"] for r in compression_score.score_documents(docs, F.col("learn")).collect()}


def _contexts(text):
    """Each byte of a text after its contexts, the longest first."""
    start = b"\n\n\n\n\n\n "
    raw = start + b" ".join([*text.lower().encode().split(), b"\n", b""])
    for at in range(len(start), len(raw)):
        yield raw[at], [raw[at - depth:at] for depth in range(6, -1, -1)]


def _direct(learnt, text):
    seen = defaultdict(Counter)
    for other in learnt:
        for byte, contexts in _contexts(other):
            for context in set(contexts):
                seen[context][byte] += 1
    score = 0
    for byte, contexts in _contexts(text):
        ruled = set()
        for context in dict.fromkeys(contexts):
            left = {b: n for b, n in seen[context].items() if b not in ruled}
            if byte in left:
                score += math.log10((left[byte] - 0.5) / sum(left.values()))
                break
            if left:
                score += math.log10(len(left) / 2 / sum(left.values()))
            ruled |= set(seen[context])
        else:
            score -= math.log10(256 - len(ruled))
    return score


@pytest.mark.parametrize("parts", [1, 5])
def test_scores_match_direct_counts(spark, parts):
    draw = random.Random(2)
    words = ["".join(draw.choice("abcé") for _ in range(draw.randint(1, 8))) for _ in range(40)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(30)] + ["xyz ab"]
    docs = spark.createDataFrame([(i, t, i % 3 > 0) for i, t in enumerate(texts)], SCHEMA).repartition(parts)
    learnt = [t for i, t in enumerate(texts) if i % 3]
    assert _scores(docs) == {i: pytest.approx(_direct(learnt, t), rel=1e-5) for i, t in enumerate(texts)}


def test_contexts_seen_once_are_kept(spark):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(250))
             for _ in range(100)]
    found = _scores(spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], SCHEMA))
    assert all(score / len(texts[i]) > -0.5 for i, score in found.items())


def test_word_order_counts(spark):
    docs = spark.createDataFrame([(1, "one two six ten " * 20, True), (2, "one two six ten", False), (3, "ten six two one", False)],
                                 SCHEMA)
    found = _scores(docs)
    assert found[2] > found[3] + 1
