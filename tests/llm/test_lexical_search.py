"""Ranked search against scores by brute force. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cohortspark.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def brute_force(docs, items, k):
    terms = [(i, Counter(TERMS.findall((t or "").translate(LOWER)))) for i, t in docs]
    n = sum(bool(c) for _, c in terms)
    total = sum(c.total() for _, c in terms)
    holders = Counter(t for _, c in terms for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, counts in terms:
            m = 75 + 25 * counts.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in TERMS.findall((text or "").translate(LOWER)))
            scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("aBcdÉé7", k=rng.randint(1, 5))) for _ in range(400)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(400)], k=n))
    docs = [(1, None), (2, ""), (3, "?"), (4, "ab"), (5, text(40_000))] + [(i, text(rng.choice([1, 5, 50, 400]))) for i in range(6, 300)]
    docs += [(i, docs[200][1]) for i in range(300, 340)]  # more copies than ranks
    items = [(i, text(rng.choice([1, 4, 40]))) for i in range(20)] + [(20, None), (21, "..."), (22, "unheardof"), (23, docs[200][1]), (24, "ab AB")]
    return docs, items


@pytest.mark.parametrize("query_bytes", [1 << 20, 500])
def test_ranks_equal_brute_force(spark, corpus, query_bytes):
    docs, items = corpus
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    found = lexical_search.ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"), 20, query_bytes)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, items, 20)


def test_empty_tables(spark, corpus):
    docs, items = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in zip(corpus, ("doc_id", "item_id"), strict=True))
    assert lexical_search.ranked_documents(docs.limit(0), items).isEmpty()
    assert lexical_search.ranked_documents(docs, items.limit(0)).isEmpty()
