"""How measurements change with treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.functions.columns import keyword_pattern
from cohortspark.operators import signals
from cohortspark.operators.around import values_around
from cohortspark.sources.tables import read_table


def first_orders(prescriptions: DataFrame) -> DataFrame:
    """subject_id, hadm_id, drug class and its earliest order time in the stay; lines without a key or a start don't count."""
    lines = prescriptions.select(*signals.KEYS, "drug", "starttime").dropna(subset=[*signals.KEYS, "drug", "starttime"])
    ordered = F.array(*[F.when(F.lower("drug").rlike(keyword_pattern(words)), F.lit(name)) for name, words in presets.DRUG_CLASSES.items()])
    return (lines.select(*signals.KEYS, "starttime", F.explode(F.array_compact(ordered)).alias("name"))
            .groupBy(*signals.KEYS, "name").agg(F.min("starttime").alias("at")))


def drug_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay, drug class and lab: the last value before the first order of the class, the first value after it, and the change."""
    labs = signals.labeled_lab_values(read_table(spark, data_dir, "lab_events"), read_table(spark, data_dir, "lab_items"), presets.LABS)
    values = labs.select(*signals.KEYS, "label", F.col("labevent_id").alias("id"), F.col("charttime").alias("time"), F.col("valuenum").alias("value"))
    found = values_around(values, first_orders(read_table(spark, data_dir, "prescription_rows")), signals.KEYS)
    return found.select(*signals.KEYS, F.col("name").alias("drug_class"), "label", F.col("at").alias("order_time"), "before_time", "before_value",
                        "after_time", "after_value", (F.col("after_value") - F.col("before_value")).alias("change"))
