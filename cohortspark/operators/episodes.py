"""Collapse denormalised prescription lines to one row per admission (the episode spine)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.functions.columns import keyword_pattern

KEYS = ["subject_id", "hadm_id"]
FIRST_VALUE_COLUMNS = [
    "admittime", "dischtime", "admission_type", "insurance", "marital_status", "race", "gender",
    "anchor_age", "hospital_expire_flag",
]


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns; a missing one is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null in any of the columns (grouping keys, or the value of a series)."""
    return df.dropna(subset=cols)


def first_value(c: str, order: str) -> Column:
    """The value of the earliest row (by order) where c is non-null; null if none."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def distinct_set(c: str) -> Column:
    """Ascending distinct non-null values; an empty array if none."""
    return F.sort_array(F.collect_set(F.col(c)))


def distinct_count(c: str) -> Column:
    """Exact count of distinct non-null values (size of the set avoids an Expand for many counts)."""
    return F.size(F.collect_set(F.col(c))).cast("long")


def keyword_flag(text: Column, words: list[str]) -> Column:
    """1 if the lower-cased text contains any keyword; null text gives 0."""
    return F.when(F.lower(text).rlike(keyword_pattern(words)), 1).otherwise(0)


def keyword_flags(df: DataFrame, col: str, groups: dict[str, list[str]]) -> DataFrame:
    """One 0/1 column per keyword group over a text column."""
    return df.withColumns({name: keyword_flag(F.col(col), words) for name, words in groups.items()})


def collapse_episodes(
    rows: DataFrame,
    keys: list[str] = KEYS,
    order: str = "rx_row_id",
    first_cols: list[str] = FIRST_VALUE_COLUMNS,
    drug_classes: dict[str, list[str]] = presets.DRUG_CLASSES,
) -> DataFrame:
    """One row per admission in a single aggregate: first non-null demographics, sorted DRG sets,
    distinct drug and route counts, and a flag per drug class.

    All aggregates are idempotent or distinct-based, so repeated lines change nothing, and all
    support partial aggregation, so a large admission is combined map-side.
    """
    rows = drop_incomplete(rows, keys)
    aggs = [first_value(c, order).alias(c) for c in first_cols]
    aggs += [
        distinct_set("drg_code").alias("drg_codes"),
        distinct_set("drg_severity").alias("drg_severity_raw"),
        distinct_set("drg_mortality").alias("drg_mortality_raw"),
        distinct_count("drug").alias("n_drugs"),
        distinct_count("route_rx").alias("n_routes"),
    ]
    aggs += [F.max(keyword_flag(F.col("drug"), words)).cast("int").alias(name)
             for name, words in drug_classes.items()]
    return rows.groupBy(*keys).agg(*aggs)


def normalize_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Give join keys one integer type: text such as '10.0' goes through decimal to long."""
    return df.withColumns({k: F.col(k).cast("string").try_cast("decimal(38,6)").cast("long") for k in keys})
