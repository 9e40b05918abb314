"""Classify coded diagnoses into cardiovascular buckets and count them per admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark import presets
from cohortspark.functions.columns import strip_ws

KEYS = ["subject_id", "hadm_id"]


def rule_table(spark: SparkSession, rules: dict[str, dict[str, list]] = presets.DIAGNOSIS_BUCKETS) -> DataFrame:
    """The bucket rules expanded to (icd_version, prefix, bucket): ICD-9 ranges become their
    three-digit codes, ICD-10 prefixes stay. A fixed, small dimension table."""
    rows = []
    for bucket, rule in rules.items():
        for low, high in rule.get("icd9", []):
            rows += [("9", f"{code:03d}", bucket) for code in range(low, high + 1)]
        rows += [("10", prefix, bucket) for prefix in rule.get("icd10", [])]
    schema = T.StructType([T.StructField("_version", T.StringType()), T.StructField("_prefix", T.StringType()),
                           T.StructField("bucket", T.StringType())])
    return spark.createDataFrame(rows, schema)


def classify_codes(facts: DataFrame, rules: dict[str, dict[str, list]] = presets.DIAGNOSIS_BUCKETS) -> DataFrame:
    """One row per diagnosis and matching bucket, as a broadcast equi-join on (version, prefix).

    The code is upper-cased and stripped. ICD-9 matches when its first three characters are
    digits whose integer lies in a range: exactly when they equal one of the expanded three-digit
    codes. ICD-10 matches by prefix; every prefix has three characters. Non-matches vanish,
    repeated rows stay repeated, and icd_code keeps the original text.
    """
    spark = facts.sparkSession
    lengths = {len(p) for r in rules.values() for p in r.get("icd10", [])}
    if lengths - {3}:
        raise ValueError("ICD-10 prefixes must have three characters")
    table = rule_table(spark, rules)
    cleaned = facts.withColumn("_prefix", F.substring(F.upper(strip_ws(F.col("icd_code"))), 1, 3))
    joined = cleaned.join(
        F.broadcast(table),
        (cleaned["icd_version"] == table["_version"]) & (cleaned["_prefix"] == table["_prefix"]),
        "inner",
    )
    return joined.select(*[cleaned[c] for c in facts.columns], table["bucket"])


def bucket_list(spark: SparkSession, buckets: list[str] = presets.BUCKETS) -> DataFrame:
    return spark.createDataFrame([(b,) for b in buckets], "bucket string")


def bucket_totals(classified: DataFrame, buckets: list[str] = presets.BUCKETS) -> DataFrame:
    """Rows and distinct admissions per bucket, listing every bucket (0 when empty)."""
    counts = classified.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("hadm_id").alias("n_admissions"))
    return (F.broadcast(bucket_list(classified.sparkSession, buckets))
            .join(counts, "bucket", "left")
            .select("bucket", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_admissions", F.lit(0)).cast("long").alias("n_admissions")))


def bucket_matrix(classified: DataFrame, keys: list[str] = KEYS, buckets: list[str] = presets.BUCKETS) -> DataFrame:
    """One count column per bucket and admission (a count, not a flag); absent buckets are 0."""
    pivoted = classified.dropna(subset=keys).groupBy(*keys).pivot("bucket", buckets).count()
    return pivoted.select(*keys, *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b) for b in buckets])


def attach_counts(spine: DataFrame, counts: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Left join counts to the spine; the added columns become 0 where the admission has none."""
    added = [c for c in counts.columns if c not in keys]
    joined = spine.join(counts, keys, "left")
    return joined.select(*spine.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in added])
