"""Benchmark passages in documents against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cohortspark.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})

UPPER = {v: chr(k) for k, v in zip(LOWER, map(ord, LOWER.values()), strict=True)}


def words_of(text):
    return WORDS.findall((text or "").translate(LOWER))


def made_up():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abÉé9", k=rng.randint(1, 6))) for _ in range(60)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 9, 10, 11, 40]))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "?!"), (33, "ab"), (34, items[4][1]), (None, text(12)), (35, "ha " * 15), (4, text(14))]
    docs = [None, "", " . ", "ab", "Ab", "xab abx", "ha " * 5000, text(30_000)]
    for _ in range(120):
        parts = [text(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            words = (rng.choice(items)[1] or "").split(" ")
            parts += [" ".join(words[rng.randint(0, 3):]).translate(UPPER), text(rng.randint(0, 20))]
        docs.append(" ".join(parts))
    return items, docs


@pytest.mark.parametrize("item_bytes", [1 << 20, 700])
def test_hits_equal_brute_force(spark, item_bytes):
    items, docs = made_up()
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(min(1, len(words)), len(words) - 9)):
            if item is not None:
                windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(docs):
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k:k + n])]
        expected[i] = (len(words), hit, sorted(found))
    table = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(docs)], "doc_id long, text string, hits string, items long").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_passages(table, benchmark, item_bytes=item_bytes).collect()
    assert {r.doc_id: (r.n_words, {k for h in r.hits for k in range(h.first, h.last + 1)}, r["items"]) for r in rows} == expected
    assert sum(bool(found) for _, _, found in expected.values()) > 40


def test_digest_of_a_folder(spark, out_dir):
    spark.createDataFrame([(1, "x A b c."), (2, None)], "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(10, "a b"), (9, "b c"), (8, "c d")], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in decontamination.contaminated_documents(spark, out_dir).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found == {1: (4, 3, 2, sha("10,9"), True), 2: (0, 0, 0, sha(""), False)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(docs, items).isEmpty()
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.hits) for r in decontamination.find_passages(some, items).collect()] == [(2, [])]
