"""The forecast from the first hours: it learns, keeps patients apart and doesn't look past those hours."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortspark.operators import metrics
from cohortspark.plans import first_hours, reference_sql
from cohortspark.sources.tables import read_table
from tests.helpers import assert_frames_match, duck, scale_dir


def test_model_learns(spark, out_dir):
    out = first_hours.first_hours_model(spark, scale_dir("sf0.1"), out_dir).toPandas()
    assert not out.duplicated(["subject_id", "hadm_id", "head"]).any() and (out.groupby("hadm_id").size() == 8).all()
    assert out.prob.between(0, 1).all() and out.threshold.between(0.1, 0.6).all() and out.n_measured.between(0, 28).all()
    assert ((out.prob >= out.threshold).astype(int) == out.pred).all()
    aucs = metrics.roc_auc(spark.createDataFrame(out.assign(model="m")), ["model", "head"], None).toPandas()
    assert aucs.auc.mean() >= 0.6
    assert spark.read.parquet(f"{out_dir}/first_measured").count() == first_hours.spine_frame(spark, scale_dir("sf0.1")).count()


def test_first_values_and_orders_equal_sql(spark, out_dir):
    found = first_hours.first_hours_frame(spark, scale_dir("odd"), f"{out_dir}/measured")
    sql = f"""
    WITH spine AS ({reference_sql("episode_spine")}),
    early AS (SELECT s.subject_id, s.hadm_id, e.valuenum, e.labevent_id, e.charttime, i.label FROM spine s
      JOIN lab_events e USING (subject_id, hadm_id) JOIN lab_items i USING (itemid)
      WHERE e.valuenum IS NOT NULL AND charttime >= admittime AND charttime < admittime + INTERVAL 12 HOURS)
    SELECT subject_id, hadm_id,
      (SELECT valuenum FROM early e WHERE label = 'Sodium' AND e.subject_id = s.subject_id AND e.hadm_id = s.hadm_id ORDER BY charttime, labevent_id LIMIT 1) AS first_Sodium,
      (SELECT valuenum FROM early e WHERE label = 'Lactate' AND e.subject_id = s.subject_id AND e.hadm_id = s.hadm_id ORDER BY charttime, labevent_id LIMIT 1) AS first_Lactate,
      (SELECT count(*) FROM prescription_rows p WHERE p.subject_id = s.subject_id AND p.hadm_id = s.hadm_id
         AND p.starttime < s.admittime + INTERVAL 12 HOURS) > 0 AS ordered
    FROM spine s"""
    expected = duck(sql, scale_dir("odd"))
    flags = F.greatest(*first_hours.presets.DRUG_CLASSES)
    both = found.select("subject_id", "hadm_id", "first_Sodium", "first_Lactate", flags.alias("flag")).toPandas()
    assert_frames_match(both, expected, ["subject_id", "hadm_id", "first_Sodium", "first_Lactate"])
    ordered = expected.set_index(["subject_id", "hadm_id"]).ordered
    assert both.flag.max() == 1 and not (both.set_index(["subject_id", "hadm_id"]).flag.astype(bool) & ~ordered).any()


def test_results_of_all_hours_are_not_shuffled_by_id(spark, capsys):
    data_dir = scale_dir("odd")
    starts = first_hours.spine_frame(spark, data_dir).select("subject_id", "hadm_id", "admittime")
    first_hours.first_measured(spark, data_dir, starts).explain()
    plan = capsys.readouterr().out
    assert "labevent_id" in plan and "hashpartitioning(labevent_id" not in plan


def test_later_measurements_and_orders_change_nothing(spark, out_dir):
    data_dir, cut = scale_dir("odd"), f"{out_dir}/cut"
    starts = first_hours.spine_frame(spark, data_dir).select("subject_id", "hadm_id", "admittime")
    for name, time in (("lab_events", "charttime"), ("chart_events", "charttime"), ("prescription_rows", "starttime")):
        table = read_table(spark, data_dir, name)
        late = F.col(time) >= F.col("_start") + F.expr("INTERVAL 12 HOURS")
        known = table.join(starts.withColumnRenamed("admittime", "_start"), ["subject_id", "hadm_id"], "left")
        if name == "prescription_rows":  # the lines stay, for their admission facts
            changed = known.withColumn("drug", F.when(late, "heparin").otherwise(F.col("drug")))
        else:
            changed = known.filter(F.coalesce(~late, F.lit(True)))
            assert changed.count() < table.count()
        changed.select(table.columns).write.parquet(f"{cut}/{name}.parquet")
    for name in ("lab_items", "chart_items"):
        read_table(spark, data_dir, name).write.parquet(f"{cut}/{name}.parquet")
    whole = first_hours.first_hours_frame(spark, data_dir, f"{out_dir}/a").toPandas()
    assert_frames_match(first_hours.first_hours_frame(spark, cut, f"{out_dir}/b").toPandas(), whole)
