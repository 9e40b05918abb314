"""Writing stage tables, training shards and dataset manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.ordering import group_positions


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Replace (or append to) a stage table; Parquet by default, CSV with a header on request."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table, replacing earlier output, and return it read back (lineage cut)."""
    write_table(df, path, fmt=fmt, partition_by=partition_by)
    reader = df.sparkSession.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    return reader.load(path)


def assign_shards(df: DataFrame, split: str = "split", order: str = "hadm_id", shard_size: int = 50_000) -> DataFrame:
    """Per split, consecutive shards of shard_size rows by order: position is the 0-based rank in
    the split and shard = position div shard_size, so only the last shard is short.

    Ranks come from range-partitioned running counts, so a split of any size spreads over tasks.
    """
    ranked = group_positions(df, [split], [F.col(order).asc()], pos="position", total="_split_n")
    return ranked.withColumn("shard", F.floor(F.col("position") / shard_size).cast("int")).drop("_split_n")


def write_shards(df: DataFrame, path: str, split: str = "split", order: str = "hadm_id",
                 shard_size: int = 50_000) -> DataFrame:
    """Write shards partitioned by split and shard, replacing earlier output; returns the rows."""
    sharded = assign_shards(df, split, order, shard_size)
    write_table(sharded, path, partition_by=[split, "shard"])
    return sharded
