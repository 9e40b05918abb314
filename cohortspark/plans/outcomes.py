"""What becomes of patients after a diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.operators.survival import kaplan_meier
from cohortspark.plans.cohort import bucket_counts_frame


def follow_up(stays: DataFrame, buckets: list[str] = presets.BUCKETS) -> DataFrame:
    """Per patient and diagnosis bucket: day and died, from the first stay with such a diagnosis to the first death in hospital
    after it, or else to the patient's last discharge. A day is a whole 24-hour period."""
    stays = stays.filter("dischtime >= admittime")
    diagnosed = F.explode(F.array_compact(F.array(*[F.when(F.col(b) > 0, F.lit(b)) for b in buckets])))
    entries = stays.select("subject_id", "admittime", diagnosed.alias("bucket")).groupBy("subject_id", "bucket").agg(F.min("admittime").alias("entry"))
    seen = stays.groupBy("subject_id").agg(F.max("dischtime").alias("last"))
    deaths = stays.filter("hospital_expire_flag = 1").select("subject_id", F.col("dischtime").alias("death")).distinct()
    ends = (entries.join(seen, "subject_id").join(deaths, "subject_id", "left").groupBy("subject_id", "bucket", "entry", "last")
            .agg(F.min(F.when(F.col("death") >= F.col("entry"), F.col("death"))).alias("death")))
    return ends.select("subject_id", "bucket", F.expr("extract(DAY FROM coalesce(death, last) - entry)").cast("long").alias("day"),
                       F.col("death").isNotNull().alias("died"))


def survival_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival after the first diagnosis in each cardiovascular bucket."""
    stays = bucket_counts_frame(spark, data_dir).select("subject_id", "admittime", "dischtime", "hospital_expire_flag", *presets.BUCKETS)
    return kaplan_meier(follow_up(stays.checkpoint(eager=True)), "bucket")
