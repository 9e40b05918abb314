"""Streaming ingestion of lab results: drop re-deliveries, label items, quarantine junk values and
append clean rows to a table, exactly once across restarts.

Re-deliveries are removed by the stream's own de-duplication on labevent_id: its state holds
every id seen so far, spread over tasks by the hash of the id and saved in the streaming
checkpoint with each batch, so a re-delivery is dropped whenever it arrives and each batch costs
work in proportion to its own size, not to the table's. Each micro-batch is written to its own
partition folder (batch=<id>) with overwrite; a batch replayed after a failure starts from the
state saved with the batch before it, so it yields the same rows and rewrites the same folder
instead of appending them twice. On a cluster, run it with the RocksDB state store
(session.RECOMMENDED_CONF) so the id state lives on executor disks rather than in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortspark.sources.tables import SCHEMAS

RESULT_COLUMNS = ["labevent_id", "subject_id", "hadm_id", "itemid", "label", "charttime", "storetime", "valuenum",
                  "valueuom"]
QUARANTINE_COLUMNS = ["labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "storetime", "value"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def start_lab_ingest(spark: SparkSession, source_dir: str, items: DataFrame, table_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, files_per_trigger: int = 1000) -> StreamingQuery:
    """Start the ingest over Parquet files landing in source_dir; runs until the files present
    are processed (available-now trigger), resuming from checkpoint_dir."""
    labels = items.select("itemid", "label")
    stream = (spark.readStream.schema(SCHEMAS["lab_events"]).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir)
              .dropDuplicates(["labevent_id"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch; keep it once instead of de-duplicating it twice.
        batch.persist()
        try:
            clean = batch.filter(F.col("valuenum").isNotNull())
            junk = batch.filter(F.col("valuenum").isNull())
            labeled = clean.join(labels, "itemid", "left").select(*RESULT_COLUMNS)
            _write_batch(labeled, table_dir, batch_id)
            _write_batch(junk.select(*QUARANTINE_COLUMNS), quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table, one row per distinct labevent_id."""
    return spark.read.parquet(table_dir).select(*RESULT_COLUMNS)
