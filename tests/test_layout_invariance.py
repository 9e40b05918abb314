"""Order-sensitive results do not depend on how the input is partitioned or in what order rows
arrive: series positions, trajectories and seeded splits come out the same."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.operators import ordering, splits
from cohortspark.plans import cohort
from tests.helpers import assert_frames_match, scale_dir


def _shuffled(df, parts: int, seed: int):
    return df.repartition(parts).orderBy(F.rand(seed)).repartition(parts + 1)


def test_positions_ignore_layout(spark):
    values = cohort.lab_values(spark, scale_dir("odd"), presets.LABS).select("hadm_id", "labevent_id", "charttime")
    order = [F.col("charttime").asc(), F.col("labevent_id").asc()]
    a = ordering.group_positions(values, ["hadm_id"], order, partitions=3).toPandas()
    b = ordering.group_positions(_shuffled(values, 7, 11), ["hadm_id"], order, partitions=11).toPandas()
    assert_frames_match(b, a, cols=["hadm_id", "labevent_id", "pos", "n"])
    # Positions run 0..n-1 inside every group.
    for _, g in a.groupby("hadm_id"):
        assert sorted(g.pos) == list(range(len(g))) and (g.n == len(g)).all()


def test_stratified_split_ignores_layout(spark):
    targets = cohort.bucket_counts_frame(spark, scale_dir("sf0.01")).select(
        "hadm_id", (F.col("Hypertension") > 0).cast("int").alias("s"))
    a = splits.stratified_split(targets, "hadm_id", F.col("s"), 0.2, 42).select("hadm_id", "split").toPandas()
    b = splits.stratified_split(_shuffled(targets, 6, 5), "hadm_id", F.col("s"), 0.2, 42).select(
        "hadm_id", "split").toPandas()
    assert_frames_match(b, a)
