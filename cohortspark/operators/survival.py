"""Survival curves of groups whose members are lost from view at different times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(members: DataFrame, group: str, day: str = "day", died: str = "died") -> DataFrame:
    """Per group and day with a death: at_risk, deaths and survival, the share expected to outlive that day.

    `day` is a member's last known one and `died` tells whether they died on it. Members are counted per day before
    the windows, which so see at most one row per group and day.
    """
    days = members.groupBy(group, day).agg(F.count(F.lit(1)).alias("leaving"), F.count_if(died).alias("deaths"))
    this_or_later = Window.partitionBy(group).orderBy(F.col(day).desc())
    until = Window.partitionBy(group).orderBy(day)
    deadly = days.withColumn("at_risk", F.sum("leaving").over(this_or_later)).filter("deaths > 0")
    return deadly.select(group, day, "at_risk", "deaths", F.product(1 - F.col("deaths") / F.col("at_risk")).over(until).alias("survival"))
