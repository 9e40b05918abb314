"""Spells of abnormal vital signs, followed as readings arrive.

Each batch leaves a small table of what it adds: per stay and half day, the first and last abnormal reading, their number
and which signs they were of. Readings of one half day always belong to one spell, and joining such pieces gives the same spells in any
order, so late readings extend or connect earlier spells whenever they come. A batch repeated after a stop rewrites its own piece.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortspark import presets
from cohortspark.functions.columns import bound_flag
from cohortspark.operators.signals import KEYS, select_signals
from cohortspark.session import output_path
from cohortspark.sources.tables import SCHEMAS, read_table, table_path

#: A spell ends when no abnormal reading follows for so long.
GAP_HOURS = 12


def abnormal_readings(events: DataFrame, items: DataFrame) -> DataFrame:
    """The charted rows whose value is outside its sign's bounds, each once however often it is delivered; sign is a bit per label."""
    rule, sign = F.lit(0), F.lit(0)
    for i, (label, (low, high)) in enumerate(presets.VITAL_RANGES.items()):
        rule = F.when(F.col("label") == label, bound_flag(F.col("valuenum"), low, high, inclusive=False)).otherwise(rule)
        sign = F.when(F.col("label") == label, 1 << i).otherwise(sign)
    labels = select_signals(items, presets.VITALS).select("itemid", "label")
    abnormal = events.dropna(subset=KEYS).join(labels, "itemid").filter(rule == 1).withColumn("sign", sign)
    return abnormal.dropDuplicates(events.columns)


def pieces(readings: DataFrame) -> DataFrame:
    """Per stay and half day: first, last, n and signs of rows (first, last, n, signs) that begin in it."""
    half_day = F.floor(F.unix_micros(F.col("first").cast("timestamp")) / (GAP_HOURS * 3_600_000_000))
    return readings.groupBy(*KEYS, half_day.alias("half_day")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.bit_or("signs").alias("signs")).drop("half_day")


def start_spell_tracking(spark: SparkSession, source: str, items: DataFrame, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1000) -> StreamingQuery:
    """Follow the Parquet files of `source` until those present are processed, going on from checkpoint_dir."""
    stream = spark.readStream.schema(SCHEMAS["chart_events"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    def add(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(*KEYS, F.col("charttime").alias("first"), F.col("charttime").alias("last"), F.lit(1).cast("long").alias("n"), F.col("sign").alias("signs"))
        pieces(found).write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))

    return (abnormal_readings(stream, items).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_spells(spark: SparkSession, table_dir: str) -> DataFrame:
    """The spells of all readings so far: spell_start, spell_end, n_readings and n_signals per stay and spell."""
    found = pieces(spark.read.parquet(table_dir))
    order = Window.partitionBy(*KEYS).orderBy("first")  # two rows a day at most
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("first") >= before + F.expr(f"INTERVAL {GAP_HOURS} HOURS"))
    spell = found.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(order))
    return spell.groupBy(*KEYS, "spell").agg(F.min("first").alias("spell_start"), F.max("last").alias("spell_end"), F.sum("n").alias("n_readings"),
                                             F.bit_count(F.bit_or("signs")).cast("int").alias("n_signals")).drop("spell")


def instability_spells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stay's spells of abnormal vital signs, from the charted readings as a stream."""
    root = os.path.join(output_path(spark, "instability_spells", out_dir, data_dir), uuid.uuid4().hex)
    source = table_path(data_dir, "chart_events") + "*"  # a pattern may match a single file, which a plain path may not name
    query = start_spell_tracking(spark, source, read_table(spark, data_dir, "chart_items"), f"{root}/pieces", f"{root}/checkpoint")
    query.awaitTermination()
    return read_spells(spark, f"{root}/pieces")
