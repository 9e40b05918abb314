"""Forecasts from what is known of a stay in its first hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.functions.columns import safe_name
from cohortspark.operators import codes, episodes, models, prepare, signals, splits
from cohortspark.operators.signals import KEYS
from cohortspark.plans import modeling
from cohortspark.plans.cohort import classified_frame, lab_values, spine_frame, vital_values
from cohortspark.session import output_path
from cohortspark.sources.sinks import write_and_read
from cohortspark.sources.tables import read_table

HOURS = 12
SIGNALS = [*presets.LABS, *presets.VITALS]
MEASURED = [f"first_{safe_name(label)}" for label in SIGNALS]
FACTS = [*presets.ORDINAL_COLUMNS, "anchor_age"]


def first_measured(spark: SparkSession, data_dir: str, starts: DataFrame, hours: int = HOURS) -> DataFrame:
    """One row per admission of `starts` (keys, admittime): the first value of each lab and vital sign in its first hours, null if none.

    Of results at one time, the lab result with the smaller id and the smaller vital sign count as first. Results delivered
    again change no first value, so they aren't sorted out, which would shuffle the results of all hours.
    """
    labs = lab_values(spark, data_dir, repeats=True).select(*KEYS, "label", "charttime", F.col("labevent_id").cast("double").alias("tie"), "valuenum")
    vitals = vital_values(spark, data_dir, repeats=True).select(*KEYS, "label", "charttime", F.col("valuenum").alias("tie"), "valuenum")
    early = signals.observation_window(labs.unionByName(vitals), starts, hours)
    first = early.groupBy(*KEYS, "label").agg(F.min_by("valuenum", F.struct("charttime", "tie")).alias("value"))
    wide = first.groupBy(*KEYS).pivot("label", SIGNALS).agg(F.first("value"))
    return starts.select(*KEYS).join(wide, KEYS, "left").select(
        *KEYS, *[F.col(f"`{label}`").alias(name) for label, name in zip(SIGNALS, MEASURED, strict=True)])


def early_orders(prescriptions: DataFrame, starts: DataFrame, hours: int = HOURS) -> DataFrame:
    """Per admission with orders before the end of its first hours, a flag for each drug class among them."""
    lines = prescriptions.select(*KEYS, "drug", "starttime").join(starts.select(*KEYS, "admittime"), KEYS)
    lines = lines.filter(F.col("starttime") < F.col("admittime") + F.expr(f"INTERVAL {hours} HOURS"))
    return episodes.keyword_flags(lines, "drug", presets.DRUG_CLASSES).groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in presets.DRUG_CLASSES])


def first_hours_frame(spark: SparkSession, data_dir: str, path: str, hours: int = HOURS) -> DataFrame:
    """Admission facts, early drug orders and first measured values of every admission; the latter are stored under `path`."""
    spine = spine_frame(spark, data_dir).select(*KEYS, "admittime", *FACTS).checkpoint(eager=True)
    measured = write_and_read(first_measured(spark, data_dir, spine.select(*KEYS, "admittime"), hours), path)
    orders = early_orders(read_table(spark, data_dir, "prescription_rows"), spine, hours)
    return spine.join(measured, KEYS).join(orders, KEYS, "left").fillna(0, list(presets.DRUG_CLASSES))


def first_hours_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per admission of held-out patients and diagnosis group: calibrated probability from the first 12 hours alone, threshold and
    prediction, and how many signals had been measured. Writes the first measured values and saves the heads."""
    root = output_path(spark, "first_hours_model", out_dir, data_dir)
    known = first_hours_frame(spark, data_dir, f"{root}/first_measured")
    counts = codes.attach_counts(known, codes.bucket_matrix(classified_frame(spark, data_dir, "stay_diagnoses")))
    frame = counts.select(*known.columns, *prepare.group_labels(counts, presets.MODEL_GROUPS, modeling.HEADS)).checkpoint(eager=True)
    split = splits.entity_split(frame, "subject_id", F.greatest(*modeling.HEADS) == 1, 0.2, modeling.SEED).checkpoint(eager=True)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    coding = modeling.fit_coding(train, presets.ORDINAL_COLUMNS)
    feats = [*[f"{c}_code" for c in presets.ORDINAL_COLUMNS], "anchor_age", *presets.DRUG_CLASSES, *MEASURED]
    heads = modeling.fit_calibrated(coding(train), feats, presets.F1_GRID, keys=tuple(KEYS))
    models.save_heads(spark, heads, f"{root}/heads")
    n_measured = sum((F.col(c).isNotNull().cast("int") for c in MEASURED), F.lit(0))
    scored = modeling.scored_output(heads, coding(test), tuple(KEYS)).join(test.select(*KEYS, n_measured.alias("n_measured")), KEYS)
    return write_and_read(scored.select(*KEYS, modeling.head_index().alias("head"), "y", "prob", "threshold", "pred", "n_measured"), f"{root}/predictions")
