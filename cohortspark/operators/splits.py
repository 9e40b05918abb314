"""Seeded, reproducible splits and folds.

Every draw is the md5 of 'seed:key' (functions.columns.uniform), so membership depends only on the
seed and the key, never on partitioning or order. Exact counts come from each row's rank by its
draw within its stratum, computed with range-partitioned positions so a stratum of any size is
spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import uniform
from cohortspark.operators.ordering import group_positions


def largest_remainder_quotas(sizes: dict, share: float, total: int | None = None) -> dict:
    """Test counts per stratum: floor(share * size) each, then one more for the strata with the
    largest remainders (ties by stratum) until the total reaches ceil(share * n)."""
    n = sum(sizes.values())
    target = math.ceil(share * n - 1e-9) if total is None else total
    base = {k: math.floor(share * v + 1e-9) for k, v in sizes.items()}
    rest = target - sum(base.values())
    order = sorted(sizes, key=lambda k: (-(share * sizes[k] - base[k]), str(k)))
    for k in order[:max(rest, 0)]:
        base[k] += 1
    return base


def _ranked(df: DataFrame, key: str, stratum: Column, seed: int) -> DataFrame:
    staged = df.withColumn("_stratum", stratum).withColumn("_draw", uniform(seed, key))
    return group_positions(staged, ["_stratum"], [F.col("_draw").asc(), F.col(key).asc()], pos="_rank",
                           total="_size")


def stratified_split(df: DataFrame, key: str, stratum: Column | None = None, test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds split ('train' or 'test'); each stratum's test count follows largest-remainder quotas
    of test * size, so it is within 1 of that and the total is ceil(test * n). Without a stratum
    this is a plain split with exactly ceil(test * n) test rows."""
    strat = stratum if stratum is not None else F.lit(0)
    sizes = {r["_s"]: r["count"] for r in df.groupBy(strat.alias("_s")).count().collect()}
    quotas = largest_remainder_quotas(sizes, test)
    qmap = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(v))])
    ranked = _ranked(df, key, strat, seed)
    split = F.when(F.col("_rank") < F.element_at(qmap, F.col("_stratum")), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_draw", "_rank", "_size", "_stratum")


def random_split(df: DataFrame, key: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Plain seeded split with exactly ceil(test * n) test rows."""
    return stratified_split(df, key, None, test, seed)


def stratified_folds(df: DataFrame, key: str, stratum: Column, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds fold 0..k-1: rows of a stratum in draw order are dealt round-robin, so fold sizes in a
    stratum differ by at most one."""
    ranked = _ranked(df, key, stratum, seed)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_draw", "_rank", "_size", "_stratum")


def entity_split(rows: DataFrame, entity: str, flag: Column, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Split entities (patients) stratified by whether any of their rows is flagged; every row of
    an entity gets its entity's stratum and split."""
    per_entity = rows.groupBy(entity).agg(F.max(flag.cast("int")).alias("stratum"))
    split = stratified_split(per_entity, entity, F.col("stratum"), test, seed)
    return rows.join(split, entity, "inner")


def rows_of_entities(df: DataFrame, ids: DataFrame, entity: str) -> DataFrame:
    """All rows of the given entities (semi join)."""
    return df.join(ids.select(entity), entity, "left_semi")
