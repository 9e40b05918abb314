"""Trajectory features of short and long series: one shuffle for the short ones, the same features either way."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortspark.operators import ordering


@pytest.fixture
def series(spark):
    # Made-up values: one series holds a third of the rows, others have one to nine, some of them null or equal.
    rng = np.random.default_rng(4)
    stays = [*np.repeat(0, 400), *np.repeat(np.arange(1, 161), 1 + np.arange(160) % 9)]
    values = [None if v < 2 else float(v) for v in rng.integers(0, 40, len(stays))]
    rows = [(1, int(stay), 7, "Heart Rate", int(rng.integers(0, 50)), i, v) for i, (stay, v) in enumerate(zip(stays, values, strict=True))]
    return spark.createDataFrame(rows, "subject_id long, hadm_id long, itemid long, label string, t int, id long, valuenum double")


def test_only_large_groups_are_set_apart(series, monkeypatch):
    assert ordering.split_large_groups(series, ["hadm_id"])[1] is None
    monkeypatch.setattr(ordering, "SMALL_GROUP", 50)
    small, large = ordering.split_large_groups(series, ["hadm_id"])
    assert {r.hadm_id for r in large.select("hadm_id").distinct().collect()} == {0}
    assert small.count() + large.count() == series.count()
