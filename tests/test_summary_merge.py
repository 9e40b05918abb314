"""Merging lab summaries batch by batch gives what one pass over all results gives, also after a retry and with results delivered again."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from cohortspark.plans import cohort
from cohortspark.sources.tables import read_table
from tests.helpers import scale_dir


def test_batches_and_a_retry_equal_one_pass(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    events, items = read_table(spark, data_dir, "lab_events"), read_table(spark, data_dir, "lab_items")
    whole = cohort.merge_lab_summaries(spark, f"{tmp_path}/whole", 0, events, items).toPandas()
    for batch in (0, 1, 1, 2):
        again = (F.pmod("labevent_id", F.lit(7)) == 0) & (F.pmod("labevent_id", F.lit(3)) < batch)
        part = events.filter((F.pmod("labevent_id", F.lit(3)) == batch) | again)
        merged = cohort.merge_lab_summaries(spark, f"{tmp_path}/parts", batch, part, items).toPandas()
    keys = ["subject_id", "hadm_id", "label"]
    assert len(whole)
    pd.testing.assert_frame_equal(*(t.sort_values(keys, ignore_index=True) for t in (merged, whole)), rtol=1e-7, atol=1e-7)
