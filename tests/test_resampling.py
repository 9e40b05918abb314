"""Oversampling against brute force: exact neighbours, counts and interpolation."""

from __future__ import annotations

import time

import numpy as np
import pytest

from cohortspark.operators import resample
from cohortspark.plans import resampling
from cohortspark.plans.training import LAB_MEANS
from tests.helpers import scale_dir


def _brute_knn(ids, feats, k):
    d = np.sqrt(((feats[:, None, :] - feats[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    out = {}
    for i, q in enumerate(ids):
        order = np.lexsort((ids, d[i]))[:k]
        out[q] = (set(ids[order]), d[i][order[-1]])
    return out


def test_neighbours_are_exact(spark):
    rng = np.random.default_rng(3)
    feats = np.round(rng.normal(size=(120, 4)), 1)  # made-up points with ties
    ids = np.arange(120, dtype=np.int64)
    df = spark.createDataFrame([(int(i), [float(x) for x in f]) for i, f in zip(ids, feats)], "id long, f array<double>")
    got = resample.nearest_neighbours(df, df, 5, 4).toPandas()
    want = _brute_knn(ids, feats, 5)
    for q, part in got.groupby("qid"):
        ids_w, kth = want[q]
        assert len(part) == 5
        assert np.all(part.dist.to_numpy() <= kth + 1e-9), q
        strictly_closer = {i for i in ids_w if np.linalg.norm(feats[i] - feats[q]) < kth - 1e-9}
        assert strictly_closer <= set(part.nid), q


def test_neighbours_with_many_copies_match_brute_force(spark):
    rng = np.random.default_rng(11)
    base = np.round(rng.normal(size=(30, 3)), 1)  # made-up points
    # One vector repeated 40 times, another 8 times: copies tie on distance and are ordered by id.
    feats = np.vstack([np.repeat(base[:1], 40, axis=0), base, np.repeat(base[5:6], 8, axis=0)])
    ids = (rng.permutation(len(feats)) * 3).astype(np.int64)
    df = spark.createDataFrame([(int(i), [float(x) for x in f]) for i, f in zip(ids, feats)], "id long, f array<double>")
    queries = df.filter("id % 2 = 0")
    got = resample.nearest_neighbours(df, queries, 5, 3).toPandas()
    d = np.sqrt(((feats[:, None, :] - feats[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    assert set(got.qid) == {int(i) for i in ids if i % 2 == 0}
    for i, q in enumerate(ids):
        if q % 2:
            continue
        want = ids[np.lexsort((ids, d[i]))[:5]]
        part = got[got.qid == q].sort_values("rank")
        assert part.nid.tolist() == want.tolist(), q


def _made_up_labs(spark, n):
    """Made-up rows with 21 features of very different widths, as unscaled lab means have."""
    feats = np.random.default_rng(5).lognormal(size=(n, 21)) * np.logspace(0, 3, 21)
    return feats, spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(feats)], "id long, f array<double>").repartition(8)


def test_neighbours_of_many_features_take_seconds(spark):
    feats, df = _made_up_labs(spark, 6000)
    began = time.monotonic()
    got = resample.nearest_neighbours(df, df, 5, 21).toPandas().sort_values(["qid", "rank"])
    assert time.monotonic() - began < 60
    assert len(got) == 5 * len(feats)
    nearest = got.nid.to_numpy().reshape(-1, 5)
    for q in range(0, len(feats), 97):
        d = np.sqrt(((feats - feats[q]) ** 2).sum(-1))
        d[q] = np.inf
        assert nearest[q].tolist() == np.argsort(d)[:5].tolist(), q


def test_smote_of_many_rows_takes_seconds(spark, monkeypatch):
    monkeypatch.setattr(resample, "VISITORS", 1000)  # so a box's visitors are dealt over several tasks
    feats, df = _made_up_labs(spark, 6000)
    began = time.monotonic()
    synth = resample.smote(df, 7000, 21).toPandas()
    assert time.monotonic() - began < 60
    assert sorted(synth.synthetic_id) == list(range(7000))
    assert synth.parent_id.value_counts().isin([1, 2]).all() and synth.parent_id.nunique() == len(feats)


def test_a_head_of_many_rows_is_filled_up_in_seconds(spark):
    _, df = _made_up_labs(spark, 9000)
    rows = df.selectExpr("id", "f", "int(id % 3 = 0) AS label")
    began = time.monotonic()
    label, parts = resampling.synthetic_rows(rows, resampling.HEAD_RATIOS["t7"], 21, "hybrid")
    assert label == 1 and [p.count() for p in parts] == [900, 900]
    assert time.monotonic() - began < 90


def test_smote_rows_lie_between_parent_and_a_near_neighbour(spark):
    data_dir = scale_dir("sf0.01")
    rows = resampling.labeled_rows(spark, data_dir).toPandas()
    label, m, big = (1, (rows.t2 == 1).sum(), (rows.t2 == 0).sum())
    if m > big:
        label, m, big = 0, big, m
    synth = resampling.smote_oversample(spark, data_dir).toPandas()
    assert len(synth) == big - m
    assert synth.synthetic_id.is_unique
    minority = rows[rows.t2 == label]
    feats = np.stack(minority.f.map(np.array).to_numpy())
    ids = minority.id.to_numpy()
    knn = _brute_knn(ids, feats, 5)
    index = {int(i): n for n, i in enumerate(ids)}
    for _, r in synth.head(60).iterrows():
        x = feats[index[int(r.parent_hadm_id)]]
        s = r[LAB_MEANS].to_numpy(dtype=float)
        ok = False
        for nb in knn[r.parent_hadm_id][0] | set(ids):
            z = feats[index[int(nb)]]
            d = z - x
            if np.allclose(d, 0):
                continue
            u = float(np.dot(s - x, d) / np.dot(d, d))
            if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * d, s, atol=1e-6):
                ok = np.linalg.norm(z - x) <= knn[r.parent_hadm_id][1] + 1e-9
                break
        assert ok, r.synthetic_id


def test_lab_results_are_read_once(spark):
    files = resampling.labeled_rows(spark, scale_dir("sf0.001")).inputFiles()
    assert not [f for f in files if "lab_events" in f]


def test_adasyn_total_and_seed(spark):
    data_dir = scale_dir("sf0.01")
    rows = resampling.labeled_rows(spark, data_dir).toPandas()
    m, big = sorted([(rows.t2 == 1).sum(), (rows.t2 == 0).sum()])
    a = resampling.adasyn_oversample(spark, data_dir).toPandas()
    assert len(a) == big - m
    b = resampling.adasyn_oversample(spark, data_dir).toPandas()
    assert a.sort_values("synthetic_id").reset_index(drop=True).equals(b.sort_values("synthetic_id").reset_index(drop=True))


def test_oversample_heads_keeps_test_rows_out(spark):
    data_dir = scale_dir("sf0.01")
    out = resampling.oversample_heads(spark, data_dir).toPandas()
    originals = out[~out.synthetic]
    assert originals.groupby("head").hadm_id.nunique().nunique() == 1
    assert out[out.synthetic].hadm_id.isna().all()


def test_both_methods_together_fill_the_gap(spark):
    rng = np.random.default_rng(3)
    f = rng.normal(size=(90, 2))  # made-up rows, a fifth of them positive
    rows = spark.createDataFrame([(i, x.tolist(), int(i % 5 == 0)) for i, x in enumerate(f)], "id long, f array<double>, label int")
    label, parts = resampling.synthetic_rows(rows, 1.0, 2, "hybrid")
    assert label == 1 and [p.count() for p in parts] == [27, 27]
    assert resampling.synthetic_rows(rows, 1.0, 2, "none") == (1, [])
    with pytest.raises(ValueError):
        resampling.oversample_heads(spark, "", strategy="both of them")
