"""Shared beginnings of conversations against a tree built by brute force. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cohortspark.llm import prefix_tree


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    full = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 6
        full[c] = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
        for d in range(len(full[c]) + 1):
            members[full[c][:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    sha = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children.get(node, 0), leaves[node], saved[node],
             sha([c for c in m if full[c] == node])) for node, m in members.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = ["é", "yes", "no", "", None, "a longer turn"]
    rows = []
    for c in [*range(0, 40), *range(100, 130), *range(205, 240), 400]:
        shared = rng.random() < 0.4  # the same conversation many times
        for turn in range(3 if shared else rng.randint(1, 9)):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", "shared" if shared else rng.choice(texts)))
    rows += [(7, None, None, "x"), (8, 0, "user", "again"), (8, 0, "user", "again"), (None, 0, "user", "lost"), (300, 0, "user", "long")]
    return rows + [(300, t, "user", str(t % 7)) for t in range(1, 300)] + [(301, t, "user", str(t % 7)) for t in range(300)]


@pytest.mark.parametrize("subtree", [1 << 20, 5])
def test_tree_equals_brute_force(spark, rows, subtree):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = [tuple(r) for r in prefix_tree.shared_beginnings(table, subtree).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_every_key_has_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, (5000, 2)), axis=0).astype(np.uint64)
    slots = prefix_tree.Slots(keys[:4000, 0], keys[:4000, 1])
    found = slots.find(keys[:, 0], keys[:, 1])
    assert sorted(found[:4000]) == list(range(4000)) and (found[4000:] == -1).all()


def test_empty_table(spark):
    assert prefix_tree.shared_beginnings(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
