"""Evaluation jobs over stored per-head scores (model, fold, admission, head, label, probability).

Thresholds are tuned on folds 1-4 where a job applies them, so fold 0 is never used to fit what
it is scored with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.operators import calibration, episodes, features, metrics
from cohortspark.sources.tables import read_table

BY = ["model", "head"]
HEADS = presets.SCORE_HEADS


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "head_scores")


def _tuning(s: DataFrame) -> DataFrame:
    return s.filter(F.col("fold").between(1, 4))


def _held_out(s: DataFrame) -> DataFrame:
    return s.filter(F.col("fold") == 0)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro and micro F1 of each model at the shared thresholds 0.3 to 0.7."""
    return metrics.threshold_sweep(scores(spark, data_dir), presets.SWEEP_GRID)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and head, the threshold from 0.10 to 0.60 by 0.05 with the best F1 (lowest on ties)."""
    return metrics.best_thresholds(scores(spark, data_dir), presets.F1_GRID)


def budget_thresholds(spark: SparkSession, data_dir: str, budget: float = 0.1) -> DataFrame:
    """Per model and head, the threshold alerting on a budget share of rows, with its F1."""
    return metrics.budget_thresholds(scores(spark, data_dir), budget)


def apply_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholds tuned on folds 1-4, applied to fold 0 as 0/1 predictions."""
    s = scores(spark, data_dir)
    thr = metrics.best_thresholds(_tuning(s), presets.F1_GRID)
    out = metrics.apply_thresholds(_held_out(s), thr)
    return out.select("score_id", "model", "hadm_id", "head", "y", "prob", "threshold", F.col("pred").cast("int"))


def multilabel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, precision, recall, F1 and support per head and the four averages at 0.5."""
    return metrics.multilabel_report(scores(spark, data_dir), 0.5)


def binary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and head, both classes' precision, recall and F1, accuracy and class averages at 0.5."""
    return metrics.binary_report(scores(spark, data_dir), 0.5)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two counts per model and head at 0.5."""
    return metrics.confusion_counts(scores(spark, data_dir), 0.5)


def dominant_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, dominant true head against best-scored head over all 64 cells."""
    return metrics.dominant_confusion(scores(spark, data_dir), HEADS)


def top_k_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the share of admissions with a true label in the top 1 and top 5 heads."""
    return metrics.top_k_hit_rate(scores(spark, data_dir), HEADS, [1, 5])


def top_k_dominant_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the share of admissions whose dominant head is in the top 1 and top 5."""
    return metrics.top_k_dominant_rate(scores(spark, data_dir), HEADS, [1, 5])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model and head, and the macro mean per model."""
    return metrics.roc_auc(scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per model and head."""
    return metrics.average_precision(scores(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score per model and head, and the mean over heads."""
    return metrics.brier_score(scores(spark, data_dir))


def prevalence_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against predicted positives at 0.5 per model and head."""
    return metrics.prevalence_comparison(scores(spark, data_dir), 0.5)


def metrics_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, head and one of five probability bins: rows and macro precision, recall, F1."""
    return metrics.metrics_by_bin(scores(spark, data_dir), 5, 0.5)


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability and observed rate in ten bins per model and head."""
    return metrics.reliability_curve(scores(spark, data_dir), 10)


def pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All heads of both models pooled, each head predicted with its own best threshold."""
    s = scores(spark, data_dir)
    thr = metrics.best_thresholds(s, presets.F1_GRID)
    return metrics.pooled_metrics(metrics.apply_thresholds(s, thr))


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the model families' probabilities per admission and head."""
    return metrics.ensemble_scores(scores(spark, data_dir))


def top_k_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and admission, the three best-scored heads in rank order."""
    return metrics.top_k_labels(scores(spark, data_dir), HEADS, 3)


def positive_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per head, positives, negatives and the cost weight of a positive."""
    return metrics.positive_weights(scores(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic score-to-outcome maps fitted on folds 1-4 per model and head, applied to fold 0."""
    s = metrics.scored(scores(spark, data_dir))
    cal = calibration.fit_isotonic(_tuning(s), BY)
    return cal.transform(_held_out(s)).select("score_id", "model", "head", "prob", "calibrated")


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt scaling fitted on folds 1-4 per model and head, applied to fold 0."""
    s = metrics.scored(scores(spark, data_dir))
    cal = calibration.fit_platt(_tuning(s), BY)
    return cal.transform(_held_out(s)).select("score_id", "model", "head", "prob", "a", "b", "calibrated")


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrimination, missed cases, false alarms and calibration of each model and head by sex, race and age band.
    All groups share the head's threshold with the best F1."""
    s = scores(spark, data_dir)
    facts = (read_table(spark, data_dir, "prescription_rows").filter("hadm_id IS NOT NULL").groupBy("hadm_id")
             .agg(*[episodes.first_value(c, "rx_row_id").alias(c) for c in ("gender", "race", "anchor_age")])
             .withColumn("age_band", features.bin_values(F.col("anchor_age"))))
    return metrics.group_performance(s.join(facts, "hadm_id", "left"), metrics.best_thresholds(s, presets.F1_GRID), ["gender", "race", "age_band"])
