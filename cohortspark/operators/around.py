"""The values of a series just before and just after given times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that each entity's values are dealt into before they are compared with its times.
PARTS = 16


def values_around(values: DataFrame, times: DataFrame, keys: list[str], parts: int = PARTS) -> DataFrame:
    """For each series (keys, label) of `values` (keys, label, id, time, value) and each named time of the same keys in `times`
    (keys, name, at): the latest value up to `at` and the earliest one after it, where there are both.

    Of values at one time, the one with the largest id comes last. The times of an entity cut its series into spans, and only the first
    and last value of a span can be next to a time. They are found in one pass over the values, whatever the number of times. An entity
    with a large share of all values is dealt over `parts` tasks. `times` is best small: a few per entity.
    """
    named = times.filter("at IS NOT NULL").groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("times"))
    cuts = named.select(*keys, F.col("times.at").alias("cuts"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    # Spans are sorted in each task before they are added up: parts of even size bound what a task holds, however many values there are.
    dealt = values.filter("time IS NOT NULL").hint("rebalance").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    span = F.size(F.filter("cuts", lambda at: at < F.col("time"))).alias("span")  # the number of times before the value
    ends = (dealt.join(cuts, [*keys, "part"]).select(*keys, "part", "label", span, F.struct("time", "id", "value").alias("v"))
            .groupBy(*keys, "part", "label", "span").agg(F.min("v").alias("first"), F.max("v").alias("last"))
            .groupBy(*keys, "label").agg(F.collect_list(F.struct("span", "first", "last")).alias("ends")))
    found = ends.join(named, keys).select(*keys, "label", "ends", F.posexplode("times").alias("nth", "t")).select(
        *keys, "label", "t.name", "t.at",
        F.array_max(F.transform(F.filter("ends", lambda e: e["span"] <= F.col("nth")), lambda e: e["last"])).alias("before"),
        F.array_min(F.transform(F.filter("ends", lambda e: e["span"] > F.col("nth")), lambda e: e["first"])).alias("after"))
    return found.filter("before IS NOT NULL AND after IS NOT NULL").select(
        *keys, "label", "name", "at", F.col("before.time").alias("before_time"), F.col("before.value").alias("before_value"),
        F.col("after.time").alias("after_time"), F.col("after.value").alias("after_value"))
