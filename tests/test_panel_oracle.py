"""Panel jobs against DuckDB statements, and hand-worked kinetics and horizon-label cases."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortspark.operators import panel


T0 = dt.datetime(2024, 1, 1)


def test_glucose_kinetics_case(spark):
    # Six admissions of one patient; hours and values from a hand-worked case.
    rows = [(1, 10 + i, T0 + dt.timedelta(hours=h), v) for i, (h, v) in
            enumerate([(0, 100.0), (24, 180.0), (48, None), (72, 60.0), (96, 70.0), (96, 90.0)])]
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, admittime timestamp_ntz, Glucose_mean double")
    out = panel.kinetics(df, {"Glucose": "Glucose_mean"}, {"Glucose": (70.0, 180.0)}).orderBy("hadm_id").collect()
    last = [r.Glucose_last for r in out]
    assert last == [None, 100.0, 180.0, None, 60.0, 70.0]
    assert [r.Glucose_delta for r in out] == [None, 80.0, None, None, 10.0, 20.0]
    slope = [None if r.Glucose_slope is None else round(r.Glucose_slope, 6) for r in out]
    assert slope == [None, 3.333333, None, None, 0.416667, None]
    vol = [None if r.Glucose_vol is None else round(r.Glucose_vol, 6) for r in out]
    assert vol == [None, 56.568542, 56.568542, 84.852814, 7.071068, 15.275252]
    assert [r.Glucose_abn_flag for r in out] == [0, 1, 0, 1, 1, 0]
    burden = [None if r.Glucose_abn_burden is None else round(r.Glucose_abn_burden, 6) for r in out]
    assert burden == [None, 0.5, 0.333333, 0.666667, 0.666667, 0.666667]


def test_horizon_label_case(spark):
    # Three admissions of one patient with invented lab means; times in hours from T0.
    def at(h):
        return T0 + dt.timedelta(hours=h)
    rows = [
        (1, 1, at(0), at(24), 0, 0.01, None, None),
        (1, 2, at(48), at(120), 0, 0.04, 2.0, 180.0),
        (1, 3, at(240), at(270), 1, 0.5, None, None),
    ]
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, "
                                     "hospital_expire_flag int, Troponin_mean double, Lactate_mean double, Glucose_mean double")
    out = panel.horizon_labels(df).collect()
    got = {}
    for r in out:
        got.setdefault((r.hadm_id, r.event), {})[r.horizon] = r.y
        got.setdefault((r.hadm_id, "censored"), {})[r.horizon] = int(r.censored)

    def digits(key):
        return "".join(str(got[key][h]) for h in ["24h", "48h", "7d", "30d"])

    expected = {
        1: {"Acute_MI": "0111", "Discharge": "1111", "Death": "0000", "Deterioration": "0000", "censored": "0001"},
        2: {"Acute_MI": "0000", "Discharge": "0011", "Death": "0000", "Deterioration": "1100", "censored": "0001"},
        3: {"Acute_MI": "0000", "Discharge": "0111", "Death": "0111", "Deterioration": "0000", "censored": "1111"},
    }
    for adm, labels in expected.items():
        assert digits((adm, "Heart_Failure")) == "0000"
        for key, want in labels.items():
            assert digits((adm, key)) == want, (adm, key)


def test_strict_validation_fails_on_null_time(spark):
    df = spark.createDataFrame([(1, 1, None, None)], "subject_id long, hadm_id long, admittime timestamp_ntz, "
                                                     "dischtime timestamp_ntz")
    with pytest.raises(ValueError):
        panel.validate_panel(df, strict=True)
