"""Positions and running sums inside groups, without sending a group to one task.

A window partitioned by a group key puts each group in one task; a group holding a third of all
rows (one long stay, one split, one model head) then runs on one core. Here the rows are range
partitioned on (group, order), so a large group spans many tasks. Each task computes running sums
and totals of its own block of each group. Only groups that cross a block boundary (fewer than
the number of blocks) need more: a small broadcast table of their block offsets and whole totals.
The blocks are checkpointed once so both uses agree on them.

Where nearly all groups are short, as the series of measurements are, that costs two shuffles and a stored copy of
every row for the sake of a few groups. `split_large_groups` tells those apart, and the others are
ordered by a plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import ensure_checkpoint_dir

#: A group of so many rows is always fit for one task.
SMALL_GROUP = 10_000


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    sums: dict[str, Column],
    partitions: int | None = None,
    totals: bool = True,
) -> DataFrame:
    """Add, for each name in sums, `name` = running sum (inclusive) in group order and, when
    totals is set, `name_total` = the group's whole sum.

    `order` must break all ties inside a group, so results do not depend on the layout.
    Group columns must not be null.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gkeys = [F.col(g) for g in group_cols]
    value_names = list(sums)
    staged = df.select("*", *[sums[n].alias(f"_v_{n}") for n in value_names])
    ranged = staged.repartitionByRange(n_parts, *gkeys, *order).withColumn("_blk", F.spark_partition_id())
    run_w = (Window.partitionBy("_blk", *group_cols).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    part_w = Window.partitionBy("_blk", *group_cols)
    local = ranged.select("*", *[F.sum(f"_v_{n}").over(run_w).alias(f"_l_{n}") for n in value_names],
                          *[F.sum(f"_v_{n}").over(part_w).alias(f"_b_{n}") for n in value_names])
    # Range bounds come from sampling, so two executions of the exchange can cut blocks
    # differently. The per-row sums and the block totals must see the same blocks: materialise
    # them once in the checkpoint folder (this also cuts the lineage).
    ensure_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)

    # Blocks are consecutive ranges of (group, order), so only a group that crosses a block
    # boundary has rows in more than one block: at most n_parts - 1 such groups and 2 * n_parts
    # (block, group) pairs. Only they need an offset, so the offsets table has a proven bound and
    # is broadcast; every other group's running sums and total are already complete in its block.
    blocks = local.groupBy("_blk", *group_cols).agg(*[F.max(f"_b_{n}").alias(f"_b_{n}") for n in value_names])
    group_w = Window.partitionBy(*group_cols)
    before_w = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    spanning = (blocks.withColumn("_nblk", F.count(F.lit(1)).over(group_w)).filter(F.col("_nblk") > 1)
                .select("_blk", *group_cols,
                        *[F.coalesce(F.sum(f"_b_{n}").over(before_w), F.lit(0)).alias(f"_off_{n}")
                          for n in value_names],
                        *[F.sum(f"_b_{n}").over(group_w).alias(f"_t_{n}") for n in value_names]))
    joined = local.join(F.broadcast(spanning), ["_blk", *group_cols], "left")
    out_cols = [F.col(c) for c in df.columns]
    for n in value_names:
        out_cols.append((F.col(f"_l_{n}") + F.coalesce(F.col(f"_off_{n}"), F.lit(0))).alias(n))
        if totals:
            out_cols.append(F.coalesce(F.col(f"_t_{n}"), F.col(f"_b_{n}")).alias(f"{n}_total"))
    return joined.select(*out_cols)


def group_positions(
    df: DataFrame, group_cols: list[str], order: list[Column], pos: str = "pos", total: str = "n",
    partitions: int | None = None, small: bool = False,
) -> DataFrame:
    """0-based position of each row in its group by `order`, and the group's row count.

    `small` says that every group fits into a task: one shuffle on the group then does, which later steps by group share."""
    if small:
        whole = Window.partitionBy(*group_cols)
        return df.withColumns({pos: F.row_number().over(whole.orderBy(*order)).cast("long") - 1, total: F.count(F.lit(1)).over(whole)})
    out = running_totals(df, group_cols, order, {"_cnt": F.lit(1).cast("long")}, partitions)
    return (out.withColumn(pos, F.col("_cnt") - 1).withColumnRenamed("_cnt_total", total).drop("_cnt"))


def split_large_groups(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that fit into a task, and the rows of the others (None if there are none).

    A group is large if it has over SMALL_GROUP rows and over a tenth of an average shuffle partition. A sample of
    about 500 rows per partition at most finds them, so their list is short too. A group near the limit may
    come out on either side. `df` is read several times and must be stored.
    """
    partitions, n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count()
    limit = max(SMALL_GROUP, n // (10 * partitions))
    if n <= limit:
        return df, None
    share = min(1.0, 50 / limit)
    sampled = df.select(*group_cols).sample(share, seed=1).groupBy(*group_cols).count()
    found = sampled.filter(F.col("count") > share * limit).select(*group_cols)
    rows = found.collect()
    if not rows:
        return df, None
    large = F.broadcast(df.sparkSession.createDataFrame(rows, found.schema))
    return df.join(large, group_cols, "left_anti"), df.join(large, group_cols, "left_semi")
