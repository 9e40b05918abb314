"""Oversampling jobs over median-imputed lab means with the model-group targets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.operators import resample, splits
from cohortspark.plans.training import LAB_MEANS, SEED, median_imputation_frame, multilabel_targets_frame
from cohortspark.session import ensure_checkpoint_dir

HEAD_RATIOS = {f"t{i}": (0.8 if i == 7 else 1.0) for i in range(len(presets.MODEL_GROUPS))}
MIN_POSITIVES = 6


def labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per admission: hadm_id as id, the 21 imputed lab means as an array, and targets."""
    feats = median_imputation_frame(spark, data_dir).drop("subject_id")
    targets = multilabel_targets_frame(spark, data_dir)
    return (feats.join(targets, "hadm_id", "inner")
            .select(F.col("hadm_id").alias("id"), F.array(*[F.col(c) for c in LAB_MEANS]).alias("f"),
                    *[F.col(t) for t in HEAD_RATIOS]))


def _class_counts(rows: DataFrame, head: str) -> tuple[int, int, int]:
    """(minority label, minority count, majority count) of a head."""
    c = {r[head]: r["count"] for r in rows.groupBy(head).count().collect()}
    pos, neg = c.get(1, 0), c.get(0, 0)
    return (1, pos, neg) if pos <= neg else (0, neg, pos)


def _expand(synth: DataFrame, label: int) -> DataFrame:
    return synth.select("synthetic_id", F.col("parent_id").alias("parent_hadm_id"), F.lit(label).alias("label"),
                        *[F.col("f")[i].alias(c) for i, c in enumerate(LAB_MEANS)])


def smote_oversample(spark: SparkSession, data_dir: str, head: str = "t2", seed: int = SEED) -> DataFrame:
    """Synthetic minority rows for one target: M - m rows between minority admissions and one of
    their five nearest minority neighbours."""
    ensure_checkpoint_dir(spark)
    rows = labeled_rows(spark, data_dir).checkpoint(eager=True).withColumnRenamed(head, "label")
    label, m, big = _class_counts(rows.withColumnRenamed("label", head), head)
    minority = rows.filter(F.col("label") == label).select("id", "f")
    return _expand(resample.smote(minority, big - m, len(LAB_MEANS), 5, seed), label)


def adasyn_oversample(spark: SparkSession, data_dir: str, head: str = "t2", seed: int = SEED) -> DataFrame:
    """Adaptive synthetic minority rows: more for minority admissions surrounded by majority rows."""
    ensure_checkpoint_dir(spark)
    rows = labeled_rows(spark, data_dir).checkpoint(eager=True)
    label, m, big = _class_counts(rows, head)
    synth = resample.adasyn(rows.select("id", "f", F.col(head).alias("label")), label, big - m, len(LAB_MEANS), 5, seed)
    return _expand(synth, label)


STRATEGIES = ("none", "smote", "adasyn", "hybrid")


def check_strategy(strategy: str) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {', '.join(STRATEGIES)}, not {strategy!r}")


def synthetic_rows(rows: DataFrame, ratio: float, dim: int, strategy: str, seed: int = SEED) -> tuple[int, list[DataFrame]]:
    """The minority label of `rows` (id, f, label) and tables of synthetic minority rows (f) that raise its count to ratio times the other's.

    None where there are under six positives. Hybrid makes half of the rows by SMOTE, and the others by ADASYN from all rows so far.
    """
    label, m, big = _class_counts(rows, "label")
    missing = int(min(ratio, 1.0) * big - m)
    if strategy == "none" or (m if label == 1 else big) < MIN_POSITIVES or missing <= 0:
        return label, []
    parts = []
    if strategy in ("smote", "hybrid"):
        minority = rows.filter(F.col("label") == label).select("id", "f")
        parts.append(resample.smote(minority, missing if strategy == "smote" else missing // 2, dim, 5, seed).select("f", "synthetic_id"))
    if strategy == "hybrid":
        parts[0] = parts[0].checkpoint(eager=True)
        rows = rows.unionByName(parts[0].select((-1 - F.col("synthetic_id")).alias("id"), "f", F.lit(label).alias("label")))
        missing -= missing // 2
    if strategy in ("adasyn", "hybrid"):
        parts.append(resample.adasyn(rows, label, missing, dim, 5, seed))
    return label, [p.select("f") for p in parts]


def oversample_heads(spark: SparkSession, data_dir: str, strategy: str = "smote", seed: int = SEED) -> DataFrame:
    """Per target, the training rows plus int(ratio * M - m) synthetic minority rows (ratio 1, or
    0.8 for the last target); a target with under six positives is returned unchanged. Rows held
    out by the 80/20 split never appear."""
    check_strategy(strategy)
    # The split and every head read the rows many times: derive them once, into the checkpoint folder.
    ensure_checkpoint_dir(spark)
    rows = labeled_rows(spark, data_dir).checkpoint(eager=True)
    split = splits.random_split(rows.select("id"), "id", 0.2, seed).filter(F.col("split") == "train")
    train = rows.join(split.select("id"), "id", "left_semi").checkpoint(eager=True)

    def one_head(head: str, ratio: float) -> list[DataFrame]:
        original = train.select(F.lit(head).alias("head"), F.col("id").alias("hadm_id"),
                                F.lit(False).alias("synthetic"), F.col(head).alias("label"),
                                *[F.col("f")[i].alias(c) for i, c in enumerate(LAB_MEANS)])
        label, synthetic = synthetic_rows(train.select("id", "f", F.col(head).alias("label")), ratio, len(LAB_MEANS), strategy, seed)
        return [original, *(part.select(F.lit(head).alias("head"), F.lit(None).cast("long").alias("hadm_id"),
                                        F.lit(True).alias("synthetic"), F.lit(label).alias("label"),
                                        *[F.col("f")[i].alias(c) for i, c in enumerate(LAB_MEANS)]) for part in synthetic)]

    # Heads are independent chains of small jobs; Spark runs the jobs of different heads side by side.
    with ThreadPoolExecutor(max_workers=len(HEAD_RATIOS)) as pool:
        per_head = list(pool.map(lambda hr: one_head(*hr), HEAD_RATIOS.items()))
    parts = [p for ps in per_head for p in ps]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

