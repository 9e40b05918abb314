"""Model jobs: the triage model, the cross-validated diagnostic model, the horizon model, fold-wise
cross-calibration, persisted heads and Shapley attributions.

All heads of a job, of all its folds, are fitted together; each grows trees until its loss on a holdout hasn't fallen for
a while (BoostParams).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.operators import features, metrics, models, panel as panel_ops, prepare, signals, splits
from cohortspark.operators.boosting import BoostParams, fit_boosted
from cohortspark.plans import resampling
from cohortspark.plans.cohort import bucket_counts_frame, enriched_panel_frame, master_frame, mean_columns
from cohortspark.plans.panel import labels_panel_frame
from cohortspark.session import output_path
from cohortspark.sources.sinks import write_and_read, write_table

SEED = 42
HEADS = prepare.MODEL_TARGETS
PARAMS = BoostParams(trees=300, rate=0.1, depth=3, min_leaf=5, patience=30)
#: For tables of hundreds of features, many of them alike: each tree sees a quarter.
WIDE_PARAMS = BoostParams(trees=300, rate=0.1, depth=3, columns=0.25, min_leaf=5, patience=30)
#: The triage model's two families: leaf-wise and level-wise trees.
LEAFWISE = BoostParams(trees=300, rate=0.05, leaves=31, depth=16, min_leaf=20, l2=0.0, patience=30)
DEPTHWISE = BoostParams(trees=300, rate=0.05, depth=6, subsample=0.8, columns=0.8, l2=1.0, patience=30)
NUMERIC_SPINE = ["anchor_age", "n_drugs", "n_routes", *presets.DRUG_CLASSES]


def head_index(head: str = "head"):
    return F.regexp_extract(F.col(head), r"(\d+)$", 1).cast("int")


CODED = [*presets.ORDINAL_COLUMNS, "Age_Group"]


def fit_coding(rows: DataFrame, columns: list[str] = CODED) -> Callable[[DataFrame], DataFrame]:
    """Category codes learnt from `rows` alone, as a function that adds them as {category}_code to any rows (null or unseen: the last code)."""
    codes = prepare.fit_codes(rows, columns)
    return lambda df: prepare.attach_codes(df, codes, columns, {"code": None})


# ---- triage model ------------------------------------------------------------------------------

def triage_frame(spark: SparkSession, data_dir: str, coded: str = "stay_diagnoses") -> tuple[DataFrame, list[str]]:
    """Categories, admission time in hours, counts and drug flags of every admission (unknown numbers -1) with the eight model-group
    targets, from the diagnoses table `coded`. Also the names of the numbers."""
    counts = bucket_counts_frame(spark, data_dir, coded)
    admit_hours = (F.timestamp_diff("HOUR", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col("admittime"))
                   .cast("double").alias("admit_hours"))
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC_SPINE]
    frame = counts.select("hadm_id", *presets.ORDINAL_COLUMNS, F.coalesce(admit_hours, F.lit(-1.0)).alias("admit_hours"), *numeric,
                          *prepare.group_labels(counts, presets.MODEL_GROUPS, HEADS))
    return frame, ["admit_hours", *NUMERIC_SPINE]


def fit_calibrated(train: DataFrame, feats: list[str], grid: list[float], weighted: bool = False,
                   params: BoostParams = PARAMS, keys: tuple[str, ...] = ("hadm_id",)) -> models.HeadSet:
    """Fit on 80% of the training rows, all rows with the same first key on one side; calibrate and tune thresholds on the other 20%."""
    flagged = models.holdout_flag(train, keys[0])
    heads = models.fit_heads(flagged.filter(~F.col("_holdout")), feats, HEADS, params, weighted)
    hold = models.score_heads(heads, flagged.filter(F.col("_holdout")), list(keys), {h: h for h in HEADS}).checkpoint(eager=True)
    models.calibrate(heads, hold)
    models.tune_thresholds(heads, models.apply_calibration(heads, hold), grid)
    return heads


def _triage_parts(spark: SparkSession, data_dir: str):
    """Training and test admissions with category codes learnt from the training ones, and the features' names."""
    frame, numeric = triage_frame(spark, data_dir)
    split = splits.random_split(frame, "hadm_id", 0.2, SEED).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train")
    coding = fit_coding(train, presets.ORDINAL_COLUMNS)
    return coding(train), coding(split.filter(F.col("split") == "test")), [f"{c}_code" for c in presets.ORDINAL_COLUMNS] + numeric


def scored_output(heads: models.HeadSet, test: DataFrame, keys: tuple[str, ...] = ("hadm_id",)) -> DataFrame:
    """keys, head, y, calibrated prob, threshold and pred of every row and head."""
    scores = models.apply_calibration(heads, models.score_heads(heads, test, list(keys), {h: h for h in HEADS}))
    return models.predict(heads, scores)


def triage_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per held-out admission and group: calibrated probability, tuned threshold and prediction.
    Saves the heads and writes per-head test metrics."""
    train, test, feats = _triage_parts(spark, data_dir)
    heads = fit_calibrated(train, feats, presets.F1_GRID)
    root = output_path(spark, "triage_model", out_dir, data_dir)
    models.save_heads(spark, heads, f"{root}/heads")
    out = scored_output(heads, test).select(
        "hadm_id", head_index().alias("head"), "y", "prob", "threshold", F.col("pred").cast("int"))
    write_table(out, f"{root}/predictions")
    result = spark.read.parquet(f"{root}/predictions")
    report = metrics.binary_report(result.withColumn("model", F.lit("triage")), 0.5, ["model", "head"])
    write_table(report.join(metrics.roc_auc(result.withColumn("model", F.lit("triage")), ["model", "head"], None),
                            ["model", "head"], "left"), f"{root}/test_metrics")
    return result


def blended_triage_model(spark: SparkSession, data_dir: str, strategy: str = "hybrid", out_dir: str | None = None) -> DataFrame:
    """Two boosted families per diagnosis group, each calibrated, and the mean of their probabilities for held-out admissions.

    A fifth of the training admissions is held out first, for stopping, calibration and thresholds. The others are resampled per
    group by `strategy` (none, smote, adasyn or hybrid). Saves both families' heads.
    """
    resampling.check_strategy(strategy)
    train, test, feats = _triage_parts(spark, data_dir)
    flagged = (models.holdout_flag(train, "hadm_id").select("hadm_id", "_holdout", *HEADS, F.array(*[F.col(c).cast("double") for c in feats]).alias("f"))
               .checkpoint(eager=True))
    columns = [F.col("f")[i].alias(c) for i, c in enumerate(feats)]
    hold = flagged.filter("_holdout").select("hadm_id", *HEADS, *columns)

    def training_set(head: str) -> DataFrame:
        rows = flagged.filter(~F.col("_holdout")).select(F.col("hadm_id").alias("id"), "f", F.col(head).alias("label"))
        label, synthetic = resampling.synthetic_rows(rows, resampling.HEAD_RATIOS[head], len(feats), strategy)
        parts = [rows.select("f", "label"), *(p.select("f", F.lit(label).alias("label")) for p in synthetic)]
        held = flagged.filter("_holdout").select("f", F.col(head).alias("label"), F.lit(True).alias("stop"))
        for part in parts:
            held = held.unionByName(part.withColumn("stop", F.lit(False)))
        return held.select(*columns, "label", "stop")

    with ThreadPoolExecutor(max_workers=len(HEADS)) as pool:  # heads are resampled side by side
        sets = list(pool.map(training_set, HEADS))
    root = output_path(spark, "blended_triage_model", out_dir, data_dir)
    labels, keys = {h: h for h in HEADS}, ["hadm_id", "head"]
    families, scored = {"leafwise": LEAFWISE, "depthwise": DEPTHWISE}, {}
    with ThreadPoolExecutor(max_workers=len(families)) as pool:  # a head is grown in one task: both families' tasks run side by side
        fits = list(pool.map(lambda params: fit_boosted(sets, feats, ["label"], F.col("stop"), params), families.values()))
    for family, found in zip(families, fits, strict=True):
        fitted = [f["label"] for f in found]
        heads = models.HeadSet(feats, {h: m for h, m in zip(HEADS, fitted, strict=True) if not isinstance(m, float)},
                               {h: m for h, m in zip(HEADS, fitted, strict=True) if isinstance(m, float)})
        scores = [models.score_heads(heads, df, ["hadm_id"], labels).checkpoint(eager=True) for df in (hold, test)]  # read by several jobs each
        models.calibrate(heads, scores[0])
        models.save_heads(spark, heads, f"{root}/{family}")
        trees = F.create_map(*[F.lit(v) for h in HEADS for v in (h, len(heads.models[h].trees) if h in heads.models else 0)])
        scored[family] = [models.apply_calibration(heads, df).select(
            *keys, "y", F.col("prob").alias(f"{family}_prob"), F.element_at(trees, F.col("head")).alias(f"{family}_trees")) for df in scores]
    blended = [a.join(b.drop("y"), keys).withColumn("prob", (F.col("leafwise_prob") + F.col("depthwise_prob")) / 2)
               for a, b in zip(*scored.values(), strict=True)]
    tuned = models.HeadSet(feats, {})
    models.tune_thresholds(tuned, blended[0], presets.F1_GRID)
    return write_and_read(models.predict(tuned, blended[1]).select(
        "hadm_id", head_index().alias("head"), "y", "leafwise_prob", "depthwise_prob", "prob", "leafwise_trees", "depthwise_trees", "threshold", "pred"),
        f"{root}/predictions")


def save_heads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the triage heads, saves model, calibrator and threshold per head, loads them back and
    scores the held-out admissions with both: one row per head with the largest difference."""
    train, test, feats = _triage_parts(spark, data_dir)
    heads = fit_calibrated(train, feats, presets.F1_GRID)
    path = f"{output_path(spark, 'save_heads', out_dir, data_dir)}/heads"
    models.save_heads(spark, heads, path)
    loaded = models.load_heads(spark, path)
    a = scored_output(heads, test).select("hadm_id", "head", F.col("prob").alias("p1"), "threshold")
    b = scored_output(loaded, test).select("hadm_id", "head", F.col("prob").alias("p2"),
                                            F.col("threshold").alias("t2"))
    both = a.join(b, ["hadm_id", "head"], "inner")
    return both.groupBy("head").agg(F.count(F.lit(1)).alias("n"), F.first("threshold").alias("threshold"),
                                    F.max(F.abs(F.col("p1") - F.col("p2"))).alias("max_abs_diff"),
                                    F.max(F.abs(F.col("threshold") - F.col("t2"))).alias("threshold_diff"))


def cross_calibration(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """A model and an isotonic calibrator per fold of the training rows (fit on the other folds,
    calibrated on the fold); test probability is the mean of the k calibrated probabilities."""
    train, test, feats = _triage_parts(spark, data_dir)
    folded = splits.stratified_folds(train.withColumn("_s", prepare.dominant_label(HEADS)), "hadm_id",
                                     F.col("_s"), k, SEED).checkpoint(eager=True)
    labels = {h: h for h in HEADS}
    fitted = models.fit_head_sets([folded.filter(F.col("fold") != f) for f in range(k)], feats, HEADS, PARAMS)

    def calibrated_test_scores(f: int) -> DataFrame:
        heads = fitted[f]
        models.calibrate(heads, models.score_heads(heads, folded.filter(F.col("fold") == f), ["hadm_id"], labels))
        scored = models.apply_calibration(heads, models.score_heads(heads, test, ["hadm_id"], labels))
        return scored.withColumn("_fold", F.lit(f))

    with ThreadPoolExecutor(max_workers=k) as pool:
        parts = list(pool.map(calibrated_test_scores, range(k)))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    out = allp.groupBy("hadm_id", "head").agg(F.first("y").alias("y"), F.avg("prob").alias("prob"))
    return out.select("hadm_id", head_index().alias("head"), F.col("y").cast("int"), "prob")


# ---- diagnostic model, five folds ----------------------------------------------------------------

def diagnostic_frame(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, list[str]]:
    """Categories, numbers and targets of every admission in the master table, which is stored under `path`
    first, and the names of the numbers: spine, summaries, trajectories and diagnostic features."""
    master = write_and_read(master_frame(spark, data_dir, "stay_diagnoses"), path)
    derived = features.diagnostic_features(master).drop(*presets.CATEGORY_COLUMNS)
    table = master.join(derived, "hadm_id", "inner")
    ratios = ["Non_White_Race", "Polypharmacy_Score", "High_Polypharmacy", "BUN_Creatinine_Ratio", "Shock_Index",
              "Potassium_Sodium_Ratio", "Infection_Severity_Proxy"]
    summaries = signals.summary_columns(presets.LABS + presets.VITALS, ("min", "max", "mean", "std", "abnormal"))
    trajectories = [c for c in master.columns if c.startswith(("lab_", "vital_"))]
    numeric = [*NUMERIC_SPINE, *summaries, *trajectories, *ratios]
    return table.select("hadm_id", *CODED, *[F.col(c).cast("double").alias(c) for c in numeric],
                        *prepare.group_labels(table, presets.MODEL_GROUPS, HEADS)), numeric


def diagnostic_model_cv(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None, params: BoostParams = WIDE_PARAMS) -> DataFrame:
    """Five stratified folds; per fold, category codes, median fills and cost-weighted heads fitted on the
    other folds, thresholds tuned on a holdout of those folds (0.05 to 0.95 by 0.01), predictions for the fold."""
    root = output_path(spark, "diagnostic_model_cv", out_dir, data_dir)
    frame, numeric = diagnostic_frame(spark, data_dir, f"{root}/master")
    feats = [f"{c}_code" for c in CODED] + numeric
    # Sorts and joins copy a row column by column: the hundreds of numbers go through them as one.
    packed = frame.select("hadm_id", *CODED, *HEADS, F.array(*numeric).alias("_numbers"), prepare.dominant_label(HEADS).alias("_s"))
    numbers = [F.col("_numbers")[i].alias(c) for i, c in enumerate(numeric)]
    unpacked = lambda df: df.select("*", *numbers)
    folded = splits.stratified_folds(packed, "hadm_id", F.col("_s"), k, SEED).checkpoint(eager=True)
    labels = {h: h for h in HEADS}
    with ThreadPoolExecutor(max_workers=k) as pool:  # folds are independent: their jobs run side by side
        codings = list(pool.map(lambda f: fit_coding(folded.filter(F.col("fold") != f)), range(k)))
    train = [models.holdout_flag(coding(folded.filter(F.col("fold") != f)), "hadm_id") for f, coding in enumerate(codings)]
    fitted = models.fit_head_sets([unpacked(t.filter(~F.col("_holdout"))) for t in train], feats, HEADS, params, weighted=True)

    def one_fold(f: int) -> DataFrame:
        models.tune_thresholds(fitted[f], models.score_heads(fitted[f], unpacked(train[f].filter("_holdout")), ["hadm_id"], labels), presets.FINE_GRID)
        scored = models.score_heads(fitted[f], unpacked(codings[f](folded.filter(F.col("fold") == f))), ["hadm_id"], labels)
        return models.predict(fitted[f], scored).withColumn("fold", F.lit(f))

    with ThreadPoolExecutor(max_workers=k) as pool:
        parts = list(pool.map(one_fold, range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = out.select(F.col("fold").cast("int"), "hadm_id", head_index().alias("head"), "y", "prob", "threshold",
                        F.col("pred").cast("int"))
    write_table(result, f"{root}/predictions")
    result = spark.read.parquet(f"{root}/predictions")
    predicted = result.select("fold", "head", "y", F.col("pred").cast("double").alias("prob"))
    per_fold = metrics.binary_report(predicted, 0.5, ["fold", "head"])
    write_table(per_fold.select("fold", "head", "precision_1", "recall_1", "f1_1"), f"{root}/fold_metrics")
    return result


# ---- horizon model -------------------------------------------------------------------------------

def horizon_frame(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, list[str], list[str]]:
    """Per admission: categories, numbers of the panel (stored under `path` first), horizon base features and
    kinetics, with one label column per (event, horizon), their censor flags and the patient. Also
    the names of the numbers and of the label columns."""
    panel = write_and_read(enriched_panel_frame(spark, data_dir), path)
    base = features.horizon_base_features(panel)
    kin = panel_ops.kinetics(panel, presets.KINETIC_SIGNALS, presets.BURDEN_RULES)
    labels = panel_ops.horizon_labels(labels_panel_frame(spark, data_dir))
    heads = [f"{e}_{h}" for e in presets.EVENTS for h in presets.HORIZONS]
    wide = labels.groupBy("hadm_id").agg(
        *[F.max(F.when((F.col("event") == e) & (F.col("horizon") == h), F.col("y"))).alias(f"{e}_{h}")
          for e in presets.EVENTS for h in presets.HORIZONS],
        *[F.max(F.when((F.col("event") == e) & (F.col("horizon") == h), F.col("censored").cast("int")))
          .alias(f"c_{e}_{h}") for e in presets.EVENTS for h in presets.HORIZONS])
    kin_cols = [c for c in kin.columns if c not in ("subject_id", "hadm_id", "admittime")]
    base_cols = [c for c in base.columns if c not in ("hadm_id", "Age_Group")]
    means = mean_columns(presets.LABS + presets.VITALS)
    table = (panel.select("subject_id", "hadm_id", *NUMERIC_SPINE, *means, *presets.ORDINAL_COLUMNS)
             .join(base, "hadm_id", "inner").join(kin.drop("subject_id", "admittime"), "hadm_id", "inner")
             .join(wide, "hadm_id", "inner"))
    numeric = [*NUMERIC_SPINE, *means, *base_cols, *kin_cols]
    return table.select("subject_id", "hadm_id", *CODED, *heads, *[f"c_{h}" for h in heads],
                        *[F.col(c).cast("double").alias(c) for c in numeric]), numeric, heads


def horizon_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patients split 80/20 on any 48-hour event; training patients split again for validation.
    Heads with both classes in validation (and training) get a cost-weighted model, an isotonic
    calibrator and a best-F1 threshold; every head gets a status row. Category codes and median fills
    come from the fitted patients; a head whose fit fails leaves the others as they are."""
    root = output_path(spark, "horizon_model", out_dir, data_dir)
    frame, numeric, heads = horizon_frame(spark, data_dir, f"{root}/panel")
    feats = [f"{c}_code" for c in CODED] + numeric
    flag48 = F.greatest(*[F.col(f"{e}_48h") for e in presets.EVENTS]) == 1
    # Both splits are read many times (counts, fits, scoring): keep them in the checkpoint folder.
    split = splits.entity_split(frame, "subject_id", flag48, 0.2, SEED).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train").drop("split", "stratum")
    test = split.filter(F.col("split") == "test")
    inner = splits.entity_split(train, "subject_id", F.lit(False), 0.2, SEED + 1).checkpoint(eager=True)
    fit_rows = inner.filter(F.col("split") == "train")
    val_rows = inner.filter(F.col("split") == "test")
    count_cols = []
    for h in heads:
        count_cols += [F.sum(F.col(h)).alias(f"p_{h}"), F.count(F.col(h)).alias(f"n_{h}")]
    vc, tc = val_rows.agg(*count_cols).first(), fit_rows.agg(*count_cols).first()
    status, eligible = [], []
    for h in heads:
        if all(0 < (r[f"p_{h}"] or 0) < r[f"n_{h}"] for r in (vc, tc)):
            eligible.append(h)
        else:
            status.append((h, "skipped", "one class in training or validation"))
    failed: dict[str, str] = {}
    if eligible:
        prepared = fit_coding(fit_rows)
        head_set = models.fit_heads(prepared(fit_rows), feats, eligible, WIDE_PARAMS, weighted=True, failed=failed)
        eligible = [h for h in eligible if h not in failed]
    status += [(h, "failed", reason) for h, reason in failed.items()] + [(h, "trained", "") for h in eligible]
    write_table(spark.createDataFrame(status, "head string, status string, reason string"), f"{root}/status")
    if not eligible:
        return spark.createDataFrame([], "hadm_id long, event string, horizon string, y int, censored boolean, "
                                         "prob double, threshold double, pred int")
    labels = {h: h for h in eligible}
    val = models.score_heads(head_set, prepared(val_rows), ["hadm_id"], labels)
    models.calibrate(head_set, val)
    models.tune_thresholds(head_set, models.apply_calibration(head_set, val), presets.FINE_GRID)
    models.save_heads(spark, head_set, f"{root}/heads")
    scored = models.predict(head_set, models.apply_calibration(
        head_set, models.score_heads(head_set, prepared(test), ["hadm_id"], labels)))
    cens = test.select("hadm_id", F.explode(F.array(*[F.struct(F.lit(h).alias("head"), F.col(f"c_{h}").alias("c"))
                                                      for h in eligible])).alias("s"))
    cens = cens.select("hadm_id", "s.head", F.col("s.c").cast("boolean").alias("censored"))
    out = scored.join(cens, ["hadm_id", "head"], "left")
    parts = F.split(F.col("head"), "_(?=[0-9]+[hd]$)")
    result = out.select("hadm_id", parts[0].alias("event"), parts[1].alias("horizon"), F.col("y").cast("int"),
                        "censored", "prob", "threshold", F.col("pred").cast("int"))
    write_table(result, f"{root}/predictions")
    result = spark.read.parquet(f"{root}/predictions")
    write_table(metrics.pooled_metrics(result), f"{root}/pooled_metrics")
    return result


# ---- Shapley attributions ------------------------------------------------------------------------

def feature_attribution(spark: SparkSession, data_dir: str, head: str = "t0", out_dir: str | None = None) -> DataFrame:
    """Per held-out admission and feature, the exact Shapley value (phi) of one triage head's log odds, the admission's log odds
    (margin) and the feature's rank by mean absolute value. An admission's values sum to its margin less the
    model's mean. The ranking is written beside."""
    train, test, feats = _triage_parts(spark, data_dir)
    flagged = models.holdout_flag(train, "hadm_id")  # the rows and settings of the triage model's own fit
    heads = models.fit_heads(flagged.filter(~F.col("_holdout")), feats, [head], PARAMS)
    root = output_path(spark, "feature_attribution", out_dir, data_dir)
    phi = write_and_read(models.explain_head(heads, head, test, ["hadm_id"]), f"{root}/values")
    ranking = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    ranked = ranking.withColumn("importance_rank", F.row_number().over(
        Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature"))))
    write_table(ranked, f"{root}/ranking")
    return phi.join(ranked.select("feature", "importance_rank"), "feature", "left").select(
        "hadm_id", "feature", "phi", "importance_rank", "margin")
