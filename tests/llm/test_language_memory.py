"""Learning languages needs little memory outside the executors."""

from __future__ import annotations

import tracemalloc

import numpy as np

from cohortspark.llm import language


def test_fit_holds_only_bits_of_all_ngrams(spark):
    letters = np.array([chr(c) for c in range(0x4E00, 0x5E00)])
    random = np.random.default_rng(1)
    texts = ["".join(random.choice(letters, 600)) for _ in range(300)]  # made-up text, so that nearly every n-gram is new
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    tracemalloc.start()
    model = language.fit(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.languages == ["a", "b"] and len(model.weights) > 150_000
    assert peak < 100 << 20
