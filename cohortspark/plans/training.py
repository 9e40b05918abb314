"""Training-set jobs: targets, encodings, imputation, scaling, class statistics, seeded splits,
shards, manifests and the three training-set exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.functions.columns import safe_name
from cohortspark.operators import features, prepare, splits
from cohortspark.plans.cohort import (
    KEYS, bucket_counts_frame, enriched_panel_frame, lab_summary_frame, mean_columns, spine_frame)
from cohortspark.operators import panel as panel_ops
from cohortspark.plans.panel import labels_panel_frame
from cohortspark.session import ensure_checkpoint_dir, output_path
from cohortspark.sources.sinks import assign_shards, write_and_read, write_table

SEED = 42
EXPORT_NAMES = list(presets.EXPORT_GROUPS)
LAB_MEANS = mean_columns(presets.LABS)


# ---- targets and class statistics --------------------------------------------------------------

def multilabel_targets_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = bucket_counts_frame(spark, data_dir)
    t = prepare.group_labels(counts, presets.MODEL_GROUPS, prepare.MODEL_TARGETS)
    return counts.select("hadm_id", *t).withColumn("dominant", prepare.dominant_label(prepare.MODEL_TARGETS))


def export_targets_frame(spark: SparkSession, data_dir: str, keys: list[str] = ("hadm_id",)) -> DataFrame:
    counts = bucket_counts_frame(spark, data_dir)
    return counts.select(*keys, *prepare.collapse_labels(presets.EXPORT_GROUPS),
                         *prepare.collapse_labels(presets.EXPORT_GROUPS, bitwise=True))


def multilabel_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight binary model-group targets per admission and the index of the first largest."""
    return multilabel_targets_frame(spark, data_dir)


def export_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight export-group targets per admission, binary and as the bitwise OR of member counts."""
    return export_targets_frame(spark, data_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive admissions per diagnosis bucket, per admission type and overall."""
    return prepare.class_distribution(bucket_counts_frame(spark, data_dir), presets.BUCKETS, "admission_type")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the eight export targets over the sum of class counts."""
    return prepare.class_weights(export_targets_frame(spark, data_dir), EXPORT_NAMES)


# ---- encodings, imputation and scaling ------------------------------------------------------------

def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator column per distinct value of the admission categories, none dropped."""
    return prepare.one_hot(spine_frame(spark, data_dir), presets.CATEGORY_COLUMNS, KEYS)


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted 0-based codes of the admission categories: null -1 (triage) or the last code (diagnostic)."""
    spine = spine_frame(spark, data_dir)
    cols = presets.ORDINAL_COLUMNS
    coded = prepare.attach_codes(spine, prepare.fit_codes(spine, cols), cols, {"triage": -1, "diag": None})
    return coded.select("hadm_id", *[f"{c}_{suffix}" for c in cols for suffix in ("triage", "diag")])


def _summary_double_columns() -> list[str]:
    return [f"{safe_name(lab)}_{s}" for lab in presets.LABS for s in ("min", "max", "mean", "std")]


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab summary column: type, exact median fill value and share of admissions missing."""
    return prepare.imputation_report(lab_summary_frame(spark, data_dir), _summary_double_columns())


def median_imputation_frame(spark: SparkSession, data_dir: str, cols: list[str] = LAB_MEANS) -> DataFrame:
    """The lab summary with each listed column's nulls filled by its exact median (0 if all null)."""
    ensure_checkpoint_dir(spark)
    summary = lab_summary_frame(spark, data_dir).select(*KEYS, *cols).checkpoint(eager=True)  # the medians need it before it is filled
    return prepare.impute(summary, prepare.exact_medians(summary, cols), 0.0)


def standardize_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Z-scores of the 21 lab means with population std; the fitted state is written beside."""
    root = output_path(spark, "standardize_features", out_dir, data_dir)
    summary = write_and_read(lab_summary_frame(spark, data_dir).select(*KEYS, *LAB_MEANS), f"{root}/summary")
    state = write_and_read(prepare.fit_standardizer(summary, LAB_MEANS), f"{root}/state")
    return prepare.apply_standardizer(summary, state, KEYS)


# ---- splits, folds and shards ------------------------------------------------------------------

def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of admissions with exactly ceil(0.2 n) test admissions."""
    return splits.random_split(spine_frame(spark, data_dir).select("hadm_id"), "hadm_id", 0.2, SEED)


def stratified_split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = export_targets_frame(spark, data_dir).select("hadm_id", *EXPORT_NAMES)
    with_stratum = targets.withColumn("stratum", prepare.dominant_label(EXPORT_NAMES))
    return splits.stratified_split(with_stratum, "hadm_id", F.col("stratum"), 0.2, SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split inside each dominant export-target class."""
    return stratified_split_frame(spark, data_dir).select("hadm_id", "stratum", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five seeded folds balanced on the dominant model target."""
    targets = multilabel_targets_frame(spark, data_dir).withColumn("stratum", F.col("dominant"))
    return splits.stratified_folds(targets, "hadm_id", F.col("stratum"), k, SEED).select("hadm_id", "stratum", "fold")


def patient_split_frame(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """The split by patient. `labels` are the horizon labels where a job has them already."""
    if labels is None:
        labels = panel_ops.horizon_labels(labels_panel_frame(spark, data_dir))
    per_adm = labels.groupBy("subject_id", "hadm_id").agg(
        F.max(F.when((F.col("horizon") == "48h") & (F.col("y") == 1), 1).otherwise(0)).alias("_event48"))
    return splits.entity_split(per_adm, "subject_id", F.col("_event48") == 1, 0.2, SEED)


def patient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients split 80/20 within strata of 'any 48-hour event'; a patient's admissions stay together."""
    return patient_split_frame(spark, data_dir).select("subject_id", "hadm_id", F.col("stratum").cast("int"), "split")


def write_training_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          shard_size: int = presets.SHARD_SIZE) -> DataFrame:
    """Consecutive fixed-size shards per split by hadm_id order, written partitioned by split and shard."""
    rows = stratified_split_frame(spark, data_dir).select("hadm_id", "split")
    sharded = assign_shards(rows, "split", "hadm_id", shard_size)
    path = output_path(spark, "write_training_shards", out_dir, data_dir)
    write_table(sharded, path, partition_by=["split", "shard"])
    back = spark.read.parquet(path)
    return back.select("hadm_id", "split", F.col("shard").cast("int"), F.col("position").cast("long"))


def manifest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature positions with scaler state and target positions with class counts and weights."""
    counts = bucket_counts_frame(spark, data_dir)
    state = prepare.fit_standardizer(counts, presets.EXPORT_FEATURES)
    feats = state.select(F.lit("feature").alias("kind"), F.col("position").cast("int"), F.col("column").alias("name"),
                         "mean", "scale", F.lit(None).cast("long").alias("count"),
                         F.lit(None).cast("double").alias("weight"))
    targets = counts.select(*prepare.collapse_labels(presets.EXPORT_GROUPS))
    weights = prepare.class_weights(targets, EXPORT_NAMES).select(
        F.lit("target").alias("kind"), F.col("index").alias("position"), F.col("target").alias("name"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("scale"), "count", "weight")
    return feats.unionByName(weights)


def dataset_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The manifest of the 8-target training set, written as JSON beside the shards."""
    manifest = manifest_frame(spark, data_dir)
    path = output_path(spark, "dataset_manifest", out_dir, data_dir)
    write_table(manifest.coalesce(1), path, fmt="json")
    return spark.read.schema(manifest.schema).json(path)


# ---- training-set exports ------------------------------------------------------------------------

def _export(spark: SparkSession, table: DataFrame, feature_cols: list[str], target_cols: list[str],
            categories: list[str], root: str, stratum_cols: list[str]) -> DataFrame:
    """Encode categories, standardize the features, split 80/20 inside the dominant target and
    write features and targets as arrays in shards partitioned by split and shard."""
    encoded = prepare.one_hot(table, categories, ["hadm_id", *feature_cols, *target_cols])
    onehot_cols = [c for c in encoded.columns if c not in {"hadm_id", *feature_cols, *target_cols}]
    numeric = encoded.withColumns({c: F.col(c).cast("double") for c in feature_cols + onehot_cols})
    state = prepare.fit_standardizer(numeric, feature_cols + onehot_cols)
    scaled = prepare.apply_standardizer(numeric, state, ["hadm_id", *target_cols])
    all_features = feature_cols + onehot_cols
    assembled = scaled.select(
        "hadm_id",
        F.array(*[F.coalesce(F.col(c), F.lit(0.0)).cast("float") for c in all_features]).alias("features"),
        F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("int") for c in target_cols]).alias("targets"),
        prepare.dominant_label(stratum_cols).alias("_stratum"))
    split = splits.stratified_split(assembled, "hadm_id", F.col("_stratum"), 0.2, SEED).drop("_stratum")
    sharded = assign_shards(split, "split", "hadm_id", presets.SHARD_SIZE)
    write_table(sharded, f"{root}/shards", partition_by=["split", "shard"])
    names = spark.createDataFrame([(i, n) for i, n in enumerate(all_features)], "position int, name string")
    write_table(names.join(state.drop("position").withColumnRenamed("column", "name"), "name", "left")
                .select("position", "name", "mean", "scale").coalesce(1), f"{root}/features", fmt="json")
    return spark.read.parquet(f"{root}/shards")


def training_set_triage_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """8-target export: admission features and grouped export targets. In-hospital death, known afterwards only, is no feature."""
    counts = bucket_counts_frame(spark, data_dir)
    table = counts.select("hadm_id", *presets.CATEGORY_COLUMNS, *presets.EXPORT_FEATURES,
                          *prepare.collapse_labels(presets.EXPORT_GROUPS))
    table = features.fill_constants(table, presets.CATEGORY_COLUMNS, "UNKNOWN")
    return _export(spark, table, presets.EXPORT_FEATURES, EXPORT_NAMES,
                   presets.CATEGORY_COLUMNS, output_path(spark, "training_set_triage_export", out_dir, data_dir), EXPORT_NAMES)


def _bucket_flags(df: DataFrame) -> list:
    return [(F.coalesce(F.col(b), F.lit(0)) > 0).cast("int").alias(b) for b in sorted(presets.BUCKETS)]


def training_set_diagnostic_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """19-target export from the lab- and vital-enriched panel; targets are the buckets in name order."""
    panel = write_and_read(enriched_panel_frame(spark, data_dir, with_counts=True),
                           output_path(spark, "training_set_diagnostic_export", out_dir, data_dir) + "/panel")
    means = mean_columns(presets.LABS + presets.VITALS)
    targets = sorted(presets.BUCKETS)
    table = panel.select("hadm_id", *presets.CATEGORY_COLUMNS, *presets.EXPORT_FEATURES, *means, *_bucket_flags(panel))
    table = features.fill_constants(table, presets.CATEGORY_COLUMNS, "UNKNOWN")
    return _export(spark, table, [*presets.EXPORT_FEATURES, *means], targets, presets.CATEGORY_COLUMNS,
                   output_path(spark, "training_set_diagnostic_export", out_dir, data_dir), targets)


def training_set_progression_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """20-target export: in-hospital mortality followed by the 19 buckets in name order."""
    panel = write_and_read(enriched_panel_frame(spark, data_dir, with_counts=True),
                           output_path(spark, "training_set_progression_export", out_dir, data_dir) + "/panel")
    means = mean_columns(presets.LABS + presets.VITALS)
    targets = ["hospital_expire_flag", *sorted(presets.BUCKETS)]
    table = panel.select("hadm_id", *presets.CATEGORY_COLUMNS, *presets.EXPORT_FEATURES, *means,
                         F.coalesce(F.col("hospital_expire_flag"), F.lit(0)).alias("hospital_expire_flag"),
                         *_bucket_flags(panel))
    table = features.fill_constants(table, presets.CATEGORY_COLUMNS, "UNKNOWN")
    return _export(spark, table, [*presets.EXPORT_FEATURES, *means], targets, presets.CATEGORY_COLUMNS,
                   output_path(spark, "training_set_progression_export", out_dir, data_dir), targets)


# ---- the horizon models' training set --------------------------------------------------------------

def horizon_inputs(spark: SparkSession, data_dir: str, path: str, labs: DataFrame | None = None) -> DataFrame:
    """Every admission's panel (stored under `path` first), horizon base features and kinetics without the columns that reveal an outcome."""
    panel = write_and_read(enriched_panel_frame(spark, data_dir, labs=labs), path)
    base = features.horizon_base_features(panel)
    kinetics = panel_ops.kinetics(panel, presets.KINETIC_SIGNALS, presets.BURDEN_RULES).drop("admittime")
    known = features.drop_leakage(panel, ["admittime", "dischtime", "drg_codes", "drg_severity_raw", "drg_mortality_raw", "hospital_expire_flag", "label",
                                          *presets.BUCKETS])
    return features.drop_leakage(known.join(base, "hadm_id").join(kinetics, KEYS), prefixes=["last_"], suffixes=["_abnormal"],
                                 substrings=["time_above", "time_below"], protected=KEYS)


def horizon_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per admission: named features, outcome labels with censoring, and the patient's split.

    Categories become their places among the column's sorted values (age groups by age), null the place after the last. Other nulls
    become the column's median, or stay if it has no value. Fails if an admission has no start. Writes the rows, the features' names,
    and their fill values with missing shares.
    """
    root = output_path(spark, "horizon_training_set", out_dir, data_dir)
    panel_ops.validate_panel(spine_frame(spark, data_dir), strict=True)
    # The features and the labels need the lab summary, the rows and the split need the labels: each is computed once and stored.
    labs = write_and_read(lab_summary_frame(spark, data_dir), f"{root}/labs")
    outcomes = write_and_read(panel_ops.horizon_labels(labels_panel_frame(spark, data_dir, labs)), f"{root}/labels")
    table = horizon_inputs(spark, data_dir, f"{root}/panel", labs)
    by_age = F.array_position(F.array(*[F.lit(name) for _, _, name in presets.AGE_BANDS]), F.col("Age_Group"))
    table = table.withColumn("Age_Group", by_age.cast("string")).checkpoint(eager=True)
    names = sorted(set(table.columns) - set(KEYS))
    texts = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
    numbers = [c for c in names if c not in texts]

    codes = prepare.fit_codes(table, texts)
    missing = table.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in texts]).unpivot([], texts, "column", "missing_pct")
    coded_fills = missing.join(codes.groupBy("column").agg(F.max("size").cast("double").alias("fill_value")), "column", "left")
    fills = write_and_read(prepare.imputation_report(table, numbers).select("column", "fill_value", "missing_pct")
                           .unionByName(coded_fills.fillna(0.0, ["fill_value"])), f"{root}/fills")
    write_table(spark.createDataFrame(list(enumerate(names)), "position int, name string"), f"{root}/features")

    filled = prepare.impute(table, fills.filter(F.col("column").isin(numbers)).withColumnRenamed("fill_value", "median"), None)
    coded = prepare.attach_codes(filled, codes, texts, {"code": None})
    values = [F.struct(F.lit(c).alias("name"), F.col(f"{c}_code" if c in texts else c).cast("double").alias("value")) for c in names]
    outcome = F.struct("event", "horizon", "y", "censored")
    labels = outcomes.groupBy(*KEYS).agg(F.sort_array(F.collect_list(outcome)).alias("labels"))
    split = patient_split_frame(spark, data_dir, outcomes).select(*KEYS, "split")
    # Names are put beside the values after the joins, which would shuffle them with every row.
    rows = coded.join(labels, KEYS).join(split, KEYS).select(*KEYS, F.array(*values).alias("features"), "labels", "split")
    return write_and_read(rows, f"{root}/rows")
