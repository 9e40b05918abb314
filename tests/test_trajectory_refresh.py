"""Trajectory features refreshed batch by batch equal one pass over all measurements, in any order and after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortspark.plans import reference_sql
from cohortspark.sources.tables import read_table
from cohortspark.streaming import trajectories
from tests.helpers import assert_frames_match, duck, scale_dir


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_streams_match_reference_sql(spark, sf):
    found = trajectories.trajectory_refresh(spark, scale_dir(sf)).toPandas()
    expected = duck(reference_sql("trajectory_refresh"), scale_dir(sf))
    assert len(found) and list(found.columns) == list(expected.columns)
    assert_frames_match(found, expected)


@pytest.mark.parametrize(("domain", "table", "start"), [("lab", "lab_events", trajectories.start_lab_refresh),
                                                        ("vital", "chart_events", trajectories.start_vital_refresh)])
def test_late_and_repeated_results_after_a_restart(spark, out_dir, domain, table, start):
    data_dir = scale_dir("odd")
    events, items = read_table(spark, data_dir, table), read_table(spark, data_dir, table.replace("events", "items"))
    expected = duck(reference_sql("trajectory_refresh"), data_dir).query("domain == @domain")
    landing, where = f"{out_dir}/landing", (f"{out_dir}/table", f"{out_dir}/checkpoint")

    def run():
        start(spark, landing, items, *where, files_per_trigger=1).awaitTermination()
        return trajectories.read_trajectories(spark, where[0])

    # The later results of every third day come first; the early ones follow, some delivered again.
    part = F.pmod(F.dayofyear("charttime"), F.lit(3))
    events.filter(part > 0).repartition(2).write.parquet(landing)
    run()
    events.filter(part < 2).coalesce(1).write.mode("append").parquet(landing)
    assert_frames_match(run().toPandas(), expected)
    versions = spark.read.parquet(f"{where[0]}/features")

    # Results of one stay leave the features of all others as they were.
    stay = versions.select("subject_id", "hadm_id").first()
    events.filter((F.col("subject_id") == stay[0]) & (F.col("hadm_id") == stay[1])).withColumns(
        {"charttime": F.expr("charttime + INTERVAL 400 DAYS"), **({"labevent_id": -F.col("labevent_id")} if domain == "lab" else {})}
    ).coalesce(1).write.mode("append").parquet(landing)
    run()
    last = max(int(name[6:]) for name in os.listdir(f"{where[0]}/features") if name.startswith("batch="))
    assert {tuple(r) for r in spark.read.parquet(f"{where[0]}/features/batch={last}").select("subject_id", "hadm_id").collect()} == {tuple(stay)}

    # A batch that was written but not recorded before a stop is written again, not added.
    before = trajectories.read_trajectories(spark, where[0]).toPandas()
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{where[1]}/commits/{name}")
    assert_frames_match(run().toPandas(), before)
