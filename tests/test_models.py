"""Model jobs: schemas, keys, ranges, labels that match the targets, the AUC laws and persistence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import metrics
from cohortspark.plans import modeling
from tests.helpers import scale_dir


def _aucs(df, by):
    return metrics.roc_auc(df.withColumn("model", F.lit("m")), ["model", *by], None).toPandas()


@pytest.fixture(scope="module")
def data_dir():
    return scale_dir("sf0.01")


def test_triage_model_learns(spark):
    data_dir = scale_dir("sf0.1")
    out = modeling.triage_model(spark, data_dir).toPandas()
    assert not out.duplicated(["hadm_id", "head"]).any()
    assert out.prob.between(0, 1).all() and out.threshold.between(0.1, 0.6).all()
    assert ((out.prob >= out.threshold).astype(int) == out.pred).all()
    assert (out.groupby("head").prob.nunique() > 1).all()
    assert _aucs(spark.createDataFrame(out), ["head"]).auc.mean() >= 0.6


def test_blended_families_learn(spark):
    out = modeling.blended_triage_model(spark, scale_dir("sf0.1")).toPandas()
    assert not out.duplicated(["hadm_id", "head"]).any() and (out.groupby("hadm_id").size() == 8).all()
    assert out[["leafwise_prob", "depthwise_prob"]].stack().between(0, 1).all()
    assert np.allclose(out.prob, (out.leafwise_prob + out.depthwise_prob) / 2)
    assert out.leafwise_trees.between(1, 300).all() and out.depthwise_trees.between(1, 300).all()
    assert ((out.prob >= out.threshold).astype(int) == out.pred).all()
    assert _aucs(spark.createDataFrame(out), ["head"]).auc.mean() >= 0.6
    with pytest.raises(ValueError):
        modeling.blended_triage_model(spark, scale_dir("sf0.1"), strategy="more")


def test_saved_heads_score_identically(spark, data_dir):
    out = modeling.save_heads(spark, data_dir).toPandas()
    assert len(out) == 8
    assert (out.max_abs_diff == 0).all() and (out.threshold_diff == 0).all()


def test_cross_calibration_learns(spark):
    out = modeling.cross_calibration(spark, scale_dir("sf0.1")).toPandas()
    assert not out.duplicated(["hadm_id", "head"]).any()
    assert out.prob.between(0, 1).all()
    assert (out.groupby("head").prob.nunique() > 1).all()
    assert _aucs(spark.createDataFrame(out), ["head"]).auc.mean() >= 0.6


def test_diagnostic_folds_learn(spark):
    out = modeling.diagnostic_model_cv(spark, scale_dir("sf0.1")).toPandas()
    aucs = _aucs(spark.createDataFrame(out.assign(head=out.fold * 8 + out["head"])), ["head"])
    assert (aucs.groupby(aucs["head"] // 8).auc.mean() >= 0.6).all()
    assert not out.duplicated(["hadm_id", "head"]).any()
    assert out.groupby("hadm_id").fold.nunique().max() == 1
    assert (out.groupby("hadm_id").size() == 8).all()
    assert out.threshold.between(0.05, 0.95).all()


def test_horizon_model(spark, data_dir, out_dir):
    out = modeling.horizon_model(spark, data_dir, out_dir).toPandas()
    status = spark.read.parquet(f"{out_dir}/status").toPandas()
    assert len(out) > 0, status.to_string()
    assert not out.duplicated(["hadm_id", "event", "horizon"]).any()
    assert out.prob.between(0, 1).all()
    disc = out[out.event == "Discharge"].groupby("horizon").filter(lambda rows: rows.y.value_counts().reindex([0, 1], fill_value=0).min() >= 10)
    assert disc.horizon.nunique() >= 2
    aucs = _aucs(spark.createDataFrame(disc.assign(head=disc.horizon)), ["head"])
    assert (aucs.auc.dropna() >= 0.5).all()
    assert len(status) == 20 and set(status.status) <= {"trained", "skipped", "failed"}


def test_codes_are_learnt_from_the_given_rows_only(spark):
    schema = ", ".join(f"{c} string" for c in modeling.CODED)
    rows = lambda *values: spark.createDataFrame([[v] * len(modeling.CODED) for v in values], schema)
    found = modeling.fit_coding(rows("a", "c"))(rows("b", "c", None)).collect()
    assert [r[f"{modeling.CODED[0]}_code"] for r in found] == [2, 1, 2]


def test_feature_attribution_sums_to_the_margin(spark, data_dir):
    out = modeling.feature_attribution(spark, data_dir).toPandas()
    train, test, feats = modeling._triage_parts(spark, data_dir)
    assert set(out.feature) == set(feats) and (out.groupby("hadm_id").size() == len(feats)).all()
    assert out.hadm_id.nunique() == test.count()
    by_admission = out.groupby("hadm_id").agg(phi=("phi", "sum"), margin=("margin", "first"))
    assert np.ptp(by_admission.margin - by_admission.phi) < 1e-6
