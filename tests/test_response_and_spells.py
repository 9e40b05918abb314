"""Values around drug orders, spells of abnormal signs and subgroup metrics against SQL; streams in any order and after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortspark.operators.around import values_around
from cohortspark.plans import evaluation, reference_sql, response
from cohortspark.sources.tables import read_table
from cohortspark.streaming import spells
from tests.helpers import assert_frames_match, duck, scale_dir

CASES = [("drug_response", response.drug_response), ("instability_spells", spells.instability_spells),
         ("subgroup_performance", evaluation.subgroup_performance)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize(("name", "job"), CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sf):
    found = job(spark, scale_dir(sf)).toPandas()
    expected = duck(reference_sql(name), scale_dir(sf))
    assert len(found) > 0 or sf == "sf0.001"
    assert list(found.columns) == list(expected.columns)
    assert_frames_match(found, expected)


def test_ties_and_times_around_an_order(spark):
    # Made-up results of one stay: two at the time of the order, two right after it.
    values = spark.createDataFrame([(1, "x", i, t, float(i)) for i, t in [(1, 5), (2, 5), (3, 4), (4, 6), (5, 6), (6, 9)]] + [(1, "y", 7, 6, 7.0)],
                                   "k long, label string, id long, time long, value double")
    times = spark.createDataFrame([(1, "a", 5), (1, "b", 9), (2, "a", 5)], "k long, name string, at long")
    found = {tuple(r) for r in values_around(values, times, ["k"]).select("label", "name", "before_value", "after_value").collect()}
    assert found == {("x", "a", 2.0, 4.0)}


def test_values_are_added_up_before_they_meet_each_time(spark):
    # Made-up series with gaps and ties, and 30 times, some of them equal.
    points = [(i % 2, "xyz"[i % 3], i, None if i % 11 == 0 else i * 7 % 50, float(i)) for i in range(200)]
    times = [(k, f"t{n}", n * 13 % 40) for k in (0, 1) for n in range(30)]
    found = values_around(spark.createDataFrame(points, "k long, label string, id long, time long, value double"),
                          spark.createDataFrame(times, "k long, name string, at long"), ["k"])
    expected = set()
    for k, name, at in times:
        for label in "xyz":
            series = [(t, i, v) for key, x, i, t, v in points if (key, x) == (k, label) and t is not None]
            before, after = [p for p in series if p[0] <= at], [p for p in series if p[0] > at]
            if before and after:
                expected.add((k, label, name, max(before)[2], min(after)[2]))
    assert {tuple(r) for r in found.select("k", "label", "name", "before_value", "after_value").collect()} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("posexplode") < plan.index("Aggregate")


def test_subgroups_add_up(spark):
    found = evaluation.subgroup_performance(spark, scale_dir("odd")).groupBy("model", "head", "attribute").agg(F.sum("n").alias("n"))
    assert found.groupBy("model", "head").agg(F.count_distinct("n").alias("sizes"), F.count("n").alias("attributes")).filter("sizes > 1 OR attributes < 4").isEmpty()


def test_late_readings_join_spells_after_a_restart(spark, out_dir):
    data_dir = scale_dir("odd")
    events, items = read_table(spark, data_dir, "chart_events"), read_table(spark, data_dir, "chart_items")
    expected = duck(reference_sql("instability_spells"), data_dir)
    landing = f"{out_dir}/landing"

    def run():
        spells.start_spell_tracking(spark, landing, items, f"{out_dir}/pieces", f"{out_dir}/checkpoint", files_per_trigger=1).awaitTermination()

    # Every third reading comes in a later run, and the first ones are delivered again with them.
    part = F.pmod(F.xxhash64("subject_id", "charttime", "itemid"), F.lit(3))
    events.filter(part < 2).coalesce(2).write.parquet(landing)
    run()
    events.filter((part == 2) | (part == 0)).coalesce(2).write.mode("append").parquet(landing)
    run()
    assert_frames_match(spells.read_spells(spark, f"{out_dir}/pieces").toPandas(), expected)

    # A batch that was written but not recorded before a stop is written again, not added.
    last = max(os.listdir(f"{out_dir}/checkpoint/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        os.remove(f"{out_dir}/checkpoint/commits/{name}")
    run()
    assert_frames_match(spells.read_spells(spark, f"{out_dir}/pieces").toPandas(), expected)
