"""Jobs from raw hospital tables to admission-level feature tables.

Each job takes a session and the folder holding the tables, and returns its result as a
DataFrame. Jobs that publish a table write it under `out_dir` (by default a folder named for the
job under the session's checkpoint folder), replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.functions.columns import safe_name
from cohortspark.operators import codes, episodes, signals, trajectory
from cohortspark.session import output_path
from cohortspark.sources.sinks import write_and_read, write_table
from cohortspark.sources.tables import read_table

KEYS = ["subject_id", "hadm_id"]


# ---- lazy building blocks shared by the jobs -------------------------------------------------

def spine_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The episode spine: one row per admission with prescription lines."""
    return episodes.collapse_episodes(read_table(spark, data_dir, "prescription_rows"))


def classified_frame(spark: SparkSession, data_dir: str, coded: str = "diagnoses_icd") -> DataFrame:
    return codes.classify_codes(read_table(spark, data_dir, coded))


def bucket_counts_frame(spark: SparkSession, data_dir: str, coded: str = "diagnoses_icd") -> DataFrame:
    counts = codes.bucket_matrix(classified_frame(spark, data_dir, coded))
    return codes.attach_counts(spine_frame(spark, data_dir), counts)


def lab_values(spark: SparkSession, data_dir: str, labels: list[str] = presets.LABS, repeats: bool = False) -> DataFrame:
    return signals.labeled_lab_values(read_table(spark, data_dir, "lab_events"),
                                      read_table(spark, data_dir, "lab_items"), labels, repeats=repeats)


def vital_values(spark: SparkSession, data_dir: str, labels: list[str] = presets.VITALS, repeats: bool = False) -> DataFrame:
    return signals.labeled_vital_values(read_table(spark, data_dir, "chart_events"),
                                        read_table(spark, data_dir, "chart_items"), labels, repeats=repeats)


def lab_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.signal_summary(lab_values(spark, data_dir), presets.LABS, presets.LAB_RANGES)


def vital_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.signal_summary(vital_values(spark, data_dir), presets.VITALS, presets.VITAL_RANGES)


def mean_columns(labels: list[str]) -> list[str]:
    return [f"{safe_name(label)}_mean" for label in labels]


def enriched_panel_frame(spark: SparkSession, data_dir: str, with_counts: bool = False,
                         coded: str = "diagnoses_icd", labs: DataFrame | None = None) -> DataFrame:
    """The spine (optionally with bucket counts) left-joined to lab (`labs` where a job has them already) and vital summaries."""
    base = bucket_counts_frame(spark, data_dir, coded) if with_counts else spine_frame(spark, data_dir)
    return signals.enrich_spine(signals.enrich_spine(base, lab_summary_frame(spark, data_dir) if labs is None else labs),
                                vital_summary_frame(spark, data_dir))


# ---- published jobs ---------------------------------------------------------------------------

def episode_spine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per admission: first non-null demographics, sorted DRG sets, distinct drug and
    route counts and six drug-class flags. Written as a table, replacing earlier output."""
    return write_and_read(spine_frame(spark, data_dir), output_path(spark, "episode_spine", out_dir, data_dir))


def diagnosis_buckets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each coded diagnosis once per matching cardiovascular bucket; also writes the per-bucket
    totals report beside the classified rows."""
    root = output_path(spark, "diagnosis_buckets", out_dir, data_dir)
    classified = write_and_read(classified_frame(spark, data_dir), f"{root}/classified")
    write_table(codes.bucket_totals(classified), f"{root}/bucket_totals")
    return classified


def bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified rows and distinct admissions per bucket, all 19 buckets listed."""
    return codes.bucket_totals(classified_frame(spark, data_dir))


def episode_bucket_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The spine with one count column per bucket (0 where none); written as a table."""
    return write_and_read(bucket_counts_frame(spark, data_dir),
                          output_path(spark, "episode_bucket_counts", out_dir, data_dir))


def lab_signal_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per admission, min, max, mean, sample std and strict abnormal flag of the 21 labs."""
    return write_and_read(lab_summary_frame(spark, data_dir), output_path(spark, "lab_signal_summary", out_dir, data_dir))


def vital_signal_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per admission, min, max, mean, sample std and abnormal flag of the seven vitals. Also
    writes the final panel: the bucket-count spine with lab and vital summaries."""
    root = output_path(spark, "vital_signal_summary", out_dir, data_dir)
    vitals = write_and_read(vital_summary_frame(spark, data_dir), f"{root}/vitals")
    labs = lab_summary_frame(spark, data_dir)
    panel = signals.enrich_spine(signals.enrich_spine(bucket_counts_frame(spark, data_dir), labs), vitals)
    write_table(panel, f"{root}/panel")
    return vitals


def lab_item_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per admission and lab item of the 16 selected labs: last, min, max, mean, sample std, count."""
    values = lab_values(spark, data_dir, presets.ITEM_STAT_LABS)
    stats = signals.item_summary(values)
    return write_and_read(stats, output_path(spark, "lab_item_statistics", out_dir, data_dir))


def observation_window_summary(spark: SparkSession, data_dir: str, hours: float = 12.0) -> DataFrame:
    """Lab and vital summaries over the first hours of each admission (start <= t < start + hours)."""
    spine = spine_frame(spark, data_dir).select(*KEYS, "admittime")
    labs = signals.observation_window(lab_values(spark, data_dir), spine, hours)
    vitals = signals.observation_window(vital_values(spark, data_dir), spine, hours)
    lab_stats = signals.signal_stats_long(labs, KEYS, presets.LAB_RANGES)
    vital_stats = signals.signal_stats_long(vitals, KEYS, presets.VITAL_RANGES)
    return lab_stats.unionByName(vital_stats)


def approx_lab_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of every lab summary column in one aggregate.

    percentile_approx returns a value of the column whose rank error is at most n / accuracy,
    so accuracy 10,000 keeps it within 0.01% of n (the required 1% with room to spare) in fixed
    memory per column.
    """
    summary = lab_summary_frame(spark, data_dir)
    cols = signals.summary_columns(presets.LABS)
    aggs = []
    for c in cols:
        aggs += [F.percentile_approx(c, 0.5, accuracy).alias(f"m_{c}"), F.count(c).alias(f"n_{c}")]
    row = summary.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").cast("double").alias("approx_median"),
                 F.col(f"n_{c}").cast("long").alias("n_values")) for c in cols]))
    return row.select(stacked.alias("r")).select("r.*")


def trajectory_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lab and vital trajectory features, lazily."""
    labs = lab_values(spark, data_dir, presets.TRAJECTORY_LABS)
    vitals = vital_values(spark, data_dir, presets.TRAJECTORY_VITALS)
    lab_traj = trajectory.trajectory_features(labs, ["charttime", "labevent_id"], domain="lab")
    vital_traj = trajectory.trajectory_features(vitals, ["charttime", "valuenum"], domain="vital")
    return lab_traj, vital_traj


def trajectory_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per admission and signal, trajectory features of the time-ordered value series; the lab
    and vital tables are written separately and returned together."""
    root = output_path(spark, "trajectory_features", out_dir, data_dir)
    lab_traj, vital_traj = trajectory_frames(spark, data_dir)
    labs = write_and_read(lab_traj, f"{root}/lab")
    vitals = write_and_read(vital_traj, f"{root}/vital")
    return labs.unionByName(vitals)


TRAJECTORY_STATS = ["min", "max", "mean", "std", "iqr", "netchange", "slope", "trend", "lagged_delta",
                    *presets.FRACTION_FEATURES]


def master_frame(spark: SparkSession, data_dir: str, coded: str = "diagnoses_icd") -> DataFrame:
    """The final panel with trajectory features, its buckets counted from the diagnoses table `coded`."""
    static = enriched_panel_frame(spark, data_dir, with_counts=True, coded=coded)
    lab_traj, vital_traj = trajectory_frames(spark, data_dir)
    return signals.assemble_master(
        static, lab_traj.unionByName(vital_traj),
        {"lab": presets.TRAJECTORY_LABS, "vital": presets.TRAJECTORY_VITALS}, TRAJECTORY_STATS)


def master_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per admission: the final panel (spine, bucket counts, lab and vital summaries)
    with every trajectory feature pivoted wide as {domain}_{stat}_{label}; written as a table."""
    return write_and_read(master_frame(spark, data_dir), output_path(spark, "master_table", out_dir, data_dir))


def merge_lab_summaries(spark: SparkSession, table_path: str, batch: int, new_events: DataFrame,
                        lab_items: DataFrame) -> DataFrame:
    """Merge a new batch's lab summaries into the stored table exactly, without rescanning old values.

    The table keeps one whole state (n, mean, M2, min, max) per batch, in folders states/batch=0, batch=1 and
    so on; the last is current. Batch n is merged with the last state before it, so running it again after a
    failure replaces its own state and counts nothing twice. The results of each batch are kept beside by month of
    charttime. One delivered again has the charttime it had, so a batch is compared with the ids of its own months only.
    The first batch needs no stored table. Returns n, min, max, mean and sample std per admission and lab.
    """
    keys = [*KEYS, "label"]
    month = F.coalesce(F.year("charttime") * 12 + F.month("charttime"), F.lit(0)).alias("month")
    values = signals.labeled_lab_values(new_events, lab_items, presets.LABS).select("labevent_id", *keys, "valuenum", month)
    write_table(values, f"{table_path}/results/batch={batch}", partition_by=["month"])
    results = spark.read.schema(values.withColumn("batch", F.lit(batch)).schema).parquet(f"{table_path}/results")
    new = results.filter(F.col("batch") == batch)
    if batch:
        months = [row.month for row in new.select("month").distinct().collect()]
        counted = results.filter((F.col("batch") < batch) & F.col("month").isin(months))
        new = new.join(counted.select("labevent_id"), "labevent_id", "left_anti")
    state = signals.moment_state(new, keys)
    if batch:
        stored = spark.read.parquet(f"{table_path}/states").filter(F.col("batch") < batch)
        last = stored.agg(F.max("batch")).first()[0]
        state = signals.merge_moment_states(stored.filter(F.col("batch") == last), state, keys)
    return signals.finish_moment_state(write_and_read(state, f"{table_path}/states/batch={batch}"), keys)
