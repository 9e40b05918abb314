"""Evaluation jobs over stored scores against DuckDB statements and brute-force fits."""

from __future__ import annotations

import numpy as np
import pytest

from cohortspark.plans import evaluation
from tests.helpers import duck, scale_dir

NAMES = [
    "threshold_sweep", "best_thresholds", "budget_thresholds", "apply_thresholds", "multilabel_report",
    "binary_report", "confusion_counts", "dominant_confusion", "top_k_hit_rate", "top_k_dominant_rate",
    "roc_auc", "average_precision", "brier_score", "prevalence_comparison", "metrics_by_bin",
    "reliability_curve", "pooled_metrics", "ensemble_scores", "top_k_labels", "positive_weights",
]


def _pav(x: np.ndarray, y: np.ndarray, w: np.ndarray):
    """Weighted pool-adjacent-violators over sorted unique x; returns the knots."""
    blocks = []
    for xi, yi, wi in zip(x, y, w):
        blocks.append([yi * wi, wi, [xi]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, ww, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += ww
            blocks[-1][2] += xs
    xs, ys = [], []
    for s, ww, bx in blocks:
        for xi in bx:
            xs.append(xi)
            ys.append(s / ww)
    return np.array(xs), np.array(ys)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_isotonic_matches_brute_force(spark, sf):
    data_dir = scale_dir(sf)
    out = evaluation.isotonic_calibration(spark, data_dir).toPandas()
    rows = duck("SELECT * FROM head_scores WHERE prob IS NOT NULL", data_dir)
    for (model, head), part in out.groupby(["model", "head"]):
        train = rows[(rows["model"] == model) & (rows["head"] == head) & rows.fold.between(1, 4)]
        g = train.groupby("prob").y.agg(["mean", "count"]).sort_index()
        kx, ky = _pav(g.index.to_numpy(), g["mean"].to_numpy(), g["count"].to_numpy().astype(float))
        expected = np.interp(part.prob.to_numpy(), kx, ky)
        assert np.allclose(part.calibrated.to_numpy(), expected, atol=1e-9), (model, head)


def _platt(p: np.ndarray, y: np.ndarray):
    n_pos, n_neg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    a, b = 0.0, np.log((n_neg + 1) / (n_pos + 1))
    for _ in range(100):
        f = a * p + b
        q = 1 / (1 + np.exp(f))
        g = np.array([np.sum((t - q) * p), np.sum(t - q)])
        d = q * (1 - q)
        h = np.array([[np.sum(d * p * p), np.sum(d * p)], [np.sum(d * p), np.sum(d)]])
        step = np.linalg.solve(h + 1e-12 * np.eye(2), g)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-12:
            break
    return a, b


def test_sigmoid_matches_newton(spark):
    data_dir = scale_dir("sf0.01")
    out = evaluation.sigmoid_calibration(spark, data_dir).toPandas()
    rows = duck("SELECT * FROM head_scores WHERE prob IS NOT NULL", data_dir)
    for (model, head), part in out.groupby(["model", "head"]):
        train = rows[(rows["model"] == model) & (rows["head"] == head) & rows.fold.between(1, 4)]
        a, b = _platt(train.prob.to_numpy(), train.y.to_numpy())
        assert abs(part.a.iloc[0] - a) < 1e-4 and abs(part.b.iloc[0] - b) < 1e-4, (model, head, a, b)
        expected = 1 / (1 + np.exp(a * part.prob.to_numpy() + b))
        assert np.allclose(part.calibrated.to_numpy(), expected, atol=1e-5)
