"""The master table against the panel and trajectory tables it is built from."""

from __future__ import annotations

import numpy as np
import pytest

from cohortspark.functions.columns import safe_name
from cohortspark.plans import cohort
from tests.helpers import scale_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_master_table_is_panel_plus_pivoted_trajectories(spark, sf):
    data_dir = scale_dir(sf)
    master = cohort.master_table(spark, data_dir).toPandas()
    panel = cohort.enriched_panel_frame(spark, data_dir, with_counts=True).toPandas()
    traj = cohort.trajectory_features(spark, data_dir).toPandas()
    assert len(master) == len(panel)
    assert not master.duplicated(["subject_id", "hadm_id"]).any()
    master = master.set_index(["subject_id", "hadm_id"]).sort_index()
    panel = panel.set_index(["subject_id", "hadm_id"]).sort_index()
    for c in ["n_drugs", "Hypertension", "Heart_Rate_mean", "Hemoglobin_max"]:
        if c in panel.columns:
            assert np.allclose(master[c].astype(float), panel[c].astype(float), equal_nan=True), c
    want = traj.groupby(["subject_id", "hadm_id", "domain", "label"])[["mean", "slope", "iqr"]].mean()
    checked = 0
    for (sid, hid, dom, label), row in want.iterrows():
        if (sid, hid) not in master.index:
            continue
        for stat in ["mean", "slope", "iqr"]:
            got = master.loc[(sid, hid), f"{dom}_{stat}_{safe_name(label)}"]
            assert np.isclose(got, row[stat], equal_nan=True, rtol=1e-9, atol=1e-9), (sid, hid, label, stat)
        checked += 1
    assert checked > 0
