"""Survival after a diagnosis against SQL, and a small curve worked out by hand."""

from __future__ import annotations

import pytest

from cohortspark.operators.survival import kaplan_meier
from cohortspark.plans import outcomes, reference_sql
from tests.helpers import assert_frames_match, duck, scale_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_matches_reference_sql(spark, sf):
    found = outcomes.survival_by_diagnosis(spark, scale_dir(sf)).toPandas()
    expected = duck(reference_sql("survival_by_diagnosis"), scale_dir(sf))
    assert list(found.columns) == list(expected.columns)
    assert len(found) or sf == "sf0.001"
    assert_frames_match(found, expected)


def test_curve_of_a_small_group(spark):
    # Made-up patients: those who leave alive on a day still count as at risk on it.
    rows = [("a", 1, True), ("a", 1, False), ("a", 3, True), ("a", 5, False), ("b", 2, True), ("c", 9, False)]
    found = kaplan_meier(spark.createDataFrame(rows, "bucket string, day long, died boolean"), "bucket").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 4, 1, 0.75), ("a", 3, 2, 1, 0.375), ("b", 2, 1, 1, 0.0)]
