"""Training-set jobs against DuckDB statements, and properties of the seeded splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import splits
from cohortspark.plans import reference_sql, training
from tests.helpers import assert_frames_match, duck, scale_dir

NAMES = ["multilabel_targets", "export_targets", "class_weights", "class_distribution", "imputation_report",
         "standardize_features", "ordinal_encoding", "one_hot_encoding", "dataset_manifest"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, sf):
    data_dir = scale_dir(sf)
    actual = getattr(training, name)(spark, data_dir).toPandas()
    expected = duck(reference_sql(name), data_dir)
    assert_frames_match(actual, expected)


def test_random_split_exact_and_stable(spark):
    data_dir = scale_dir("sf0.01")
    a = {r.hadm_id: r.split for r in training.random_split(spark, data_dir).collect()}
    n = len(a)
    assert sum(1 for s in a.values() if s == "test") == math.ceil(0.2 * n)
    ids = spark.createDataFrame([(k,) for k in a], "hadm_id long")
    for parts in (1, 3, 16):
        b = {r.hadm_id: r.split for r in splits.random_split(ids.repartition(parts), "hadm_id", 0.2, 42).collect()}
        assert a == b
    other = {r.hadm_id: r.split for r in splits.random_split(ids, "hadm_id", 0.2, 7).collect()}
    assert other != a


def test_stratified_split_quotas(spark):
    rows = training.stratified_split(spark, scale_dir("sf0.01")).toPandas()
    for _, part in rows.groupby("stratum"):
        t = (part.split == "test").sum()
        assert abs(t - 0.2 * len(part)) <= 1
    assert abs((rows.split == "test").sum() - math.ceil(0.2 * len(rows))) <= 1


def test_folds_balanced(spark):
    rows = training.stratified_folds(spark, scale_dir("sf0.01")).toPandas()
    assert set(rows.fold) <= set(range(5))
    for _, part in rows.groupby("stratum"):
        sizes = part.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def test_patient_split_keeps_patients_together(spark):
    rows = training.patient_split(spark, scale_dir("sf0.01")).toPandas()
    assert rows.groupby("subject_id").split.nunique().max() == 1
    assert rows.hadm_id.is_unique


def test_shards_round_trip(spark, out_dir):
    data_dir = scale_dir("sf0.01")
    got = training.write_training_shards(spark, data_dir, out_dir=out_dir, shard_size=50).toPandas()
    for split, part in got.groupby("split"):
        part = part.sort_values("hadm_id")
        assert list(part.position) == list(range(len(part)))
        assert list(part.shard) == [p // 50 for p in range(len(part))]
    back = spark.read.parquet(out_dir).select("hadm_id", "split", F.col("shard").cast("int"), "position").toPandas()
    assert_frames_match(back, got)


def test_codes_of_a_long_vocabulary(spark):
    from cohortspark.operators import prepare

    n = 120_000
    df = spark.range(n).select("id", F.format_string("%06d", "id").alias("code"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("kind"))
    coded = prepare.attach_codes(df, prepare.fit_codes(df, ["code", "kind"]), ["code", "kind"], {"a": -1, "b": None})
    assert coded.filter("code_a = id AND code_b = id").count() == n
    kinds = {tuple(r) for r in coded.select("kind", "kind_a", "kind_b").distinct().collect()}
    assert kinds == {(1, 0, 0), (2, 1, 1), (None, -1, 2)}
