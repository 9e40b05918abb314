"""Trajectory features kept current while measurements arrive in batches, late ones included.

A late result moves every later one of its series by a place, so slope and lagged delta can't be added up from summaries of
batches. Each batch therefore appends its new values to a table divided by stay, and computes the series that it touches again
from there; other stays' features, and the table's parts without a touched stay, are left alone. A long series is spread over
tasks (operators.trajectory). A batch repeated after a stop rewrites its own folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortspark import presets
from cohortspark.operators import signals, trajectory
from cohortspark.session import output_path
from cohortspark.sources.tables import SCHEMAS, read_table, table_path

SERIES = [*signals.KEYS, "itemid"]
#: Parts of the table of values. More parts let a batch skip more of it, and write more files.
PARTS = 64


def start_refresh(values: DataFrame, order: list[str], domain: str, table_dir: str, checkpoint_dir: str, parts: int = PARTS) -> StreamingQuery:
    """Refresh the features of a stream of labelled values, each delivered once, until the files present are processed.

    `order` puts the values of a series in order; `domain` is a column of the result. Goes on from checkpoint_dir.
    """
    stream = values.withColumn("part", F.pmod(F.xxhash64(*signals.KEYS), F.lit(parts)).cast("int"))
    schema = stream.withColumn("batch", F.lit(0).cast("long")).schema

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{table_dir}/values/batch={batch_id}")
        known = batch.sparkSession.read.schema(schema).parquet(f"{table_dir}/values").filter(F.col("batch") <= batch_id)
        new = known.filter(F.col("batch") == batch_id)
        touched = [row.part for row in new.select("part").distinct().collect()]
        series = known.filter(F.col("part").isin(touched)).join(new.select("part", *SERIES).distinct(), ["part", *SERIES], "left_semi")
        (trajectory.trajectory_features(series.drop("part", "batch"), order, domain=domain)
         .write.mode("overwrite").parquet(f"{table_dir}/features/batch={batch_id}"))

    return (stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def start_lab_refresh(spark: SparkSession, source: str, items: DataFrame, table_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1000) -> StreamingQuery:
    """Follow the lab results in the Parquet files of `source`; one delivered again changes nothing."""
    events = spark.readStream.schema(SCHEMAS["lab_events"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    return start_refresh(signals.labeled_lab_values(events, items, presets.TRAJECTORY_LABS), ["charttime", "labevent_id"], "lab",
                         table_dir, checkpoint_dir)


def start_vital_refresh(spark: SparkSession, source: str, items: DataFrame, table_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = 1000) -> StreamingQuery:
    """Follow the charted vital signs in the Parquet files of `source`; a row delivered again changes nothing."""
    events = spark.readStream.schema(SCHEMAS["chart_events"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    return start_refresh(signals.labeled_vital_values(events, items, presets.TRAJECTORY_VITALS), ["charttime", "valuenum"], "vital",
                         table_dir, checkpoint_dir)


def read_trajectories(spark: SparkSession, table_dir: str) -> DataFrame:
    """The features of every series as its last batch left them."""
    versions = spark.read.parquet(f"{table_dir}/features")
    last = versions.groupBy(*SERIES).agg(F.max("batch").alias("batch"))
    return versions.join(last, [*SERIES, "batch"], "left_semi").drop("batch")


def trajectory_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trajectory features of every stay's labs and vital signs, from both tables as streams."""
    root = os.path.join(output_path(spark, "trajectory_refresh", out_dir, data_dir), uuid.uuid4().hex)
    # A pattern may match a single file, which a plain path may not name.
    running = [start_lab_refresh(spark, table_path(data_dir, "lab_events") + "*", read_table(spark, data_dir, "lab_items"),
                                 f"{root}/lab", f"{root}/lab_checkpoint"),
               start_vital_refresh(spark, table_path(data_dir, "chart_events") + "*", read_table(spark, data_dir, "chart_items"),
                                   f"{root}/vital", f"{root}/vital_checkpoint")]
    for query in running:
        query.awaitTermination()
    return read_trajectories(spark, f"{root}/lab").unionByName(read_trajectories(spark, f"{root}/vital"))
