"""Admission-level feature jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from cohortspark.plans import cohort, reference_sql
from tests.helpers import assert_frames_match, duck, scale_dir

ARRAY_COLS = ["drg_codes", "drg_severity_raw", "drg_mortality_raw"]

CASES = [
    ("episode_spine", cohort.episode_spine),
    ("diagnosis_buckets", cohort.diagnosis_buckets),
    ("bucket_totals", cohort.bucket_totals),
    ("episode_bucket_counts", cohort.episode_bucket_counts),
    ("lab_signal_summary", cohort.lab_signal_summary),
    ("vital_signal_summary", cohort.vital_signal_summary),
    ("lab_item_statistics", cohort.lab_item_statistics),
    ("observation_window_summary", cohort.observation_window_summary),
    ("trajectory_features", cohort.trajectory_features),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sf):
    data_dir = scale_dir(sf)
    actual = job(spark, data_dir).toPandas()
    expected = duck(reference_sql(name), data_dir)
    assert_frames_match(actual, expected)
