"""The horizon models' training set against features put together from SQL results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortspark import presets
from cohortspark.operators import panel, signals
from cohortspark.plans import training
from tests.helpers import scale_dir

KEYS = ["subject_id", "hadm_id"]


def test_lab_results_and_wide_rows_are_shuffled_once(spark, out_dir, monkeypatch):
    read, ordered = [], []
    values, order = signals.labeled_lab_values, panel.order_panel
    monkeypatch.setattr(signals, "labeled_lab_values", lambda *a, **k: read.append(a) or values(*a, **k))
    monkeypatch.setattr(panel, "order_panel", lambda df, *a: ordered.append(df.columns) or order(df, *a))
    training.horizon_training_set(spark, scale_dir("sf0.001"), out_dir)
    assert len(read) == 1
    assert [set(columns) for columns in ordered] == [{*KEYS, "admittime", *presets.KINETIC_SIGNALS.values()}]
