"""Measurement summaries per admission: labels, de-duplication, pooled signal statistics,
per-item statistics, exact batch merges and the observation window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import bound_flag, safe_name
from cohortspark.operators.episodes import normalize_keys

KEYS = ["subject_id", "hadm_id"]


def attach_labels(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left join of an item dictionary on itemid, adding label."""
    return events.join(dictionary.select("itemid", "label"), "itemid", "left")


def select_signals(dictionary: DataFrame, labels: list[str]) -> DataFrame:
    """Exact, case-sensitive allow-list on label."""
    return dictionary.filter(F.col("label").isin(labels))


def keep_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Events whose item is in the selected dictionary (semi join)."""
    return events.join(items.select("itemid"), "itemid", "left_semi")


def labeled_lab_values(lab_events: DataFrame, lab_items: DataFrame, labels: list[str],
                       keys: list[str] = KEYS, extra: list[str] = (), repeats: bool = False) -> DataFrame:
    """Lab results of the selected signals with a value and complete keys, each re-delivered
    result (same labevent_id) once, or with `repeats` as often as it was delivered.

    The de-duplication shuffles on labevent_id, which spreads evenly even when one admission
    holds a large share of the rows. It runs before the label is attached: copies agree on every
    column, and without the text label its buffers are fixed-width, so it is a hash aggregate
    rather than a sort of every lab result.
    """
    items = select_signals(lab_items, labels).select("itemid", "label")
    cols = ["labevent_id", *keys, "itemid", "charttime", "valuenum", *extra]
    rows = (lab_events.select(*cols)
            .filter(F.col("valuenum").isNotNull() & ~F.isnan("valuenum"))
            .dropna(subset=keys)
            .join(items.select("itemid"), "itemid", "left_semi"))
    return (rows if repeats else rows.dropDuplicates(["labevent_id"])).join(items, "itemid", "inner")


def labeled_vital_values(chart_events: DataFrame, chart_items: DataFrame, labels: list[str],
                         keys: list[str] = KEYS, repeats: bool = False) -> DataFrame:
    """Charted vitals of the selected signals with a value; an exact duplicate row counts once, unless `repeats` are wanted."""
    items = select_signals(chart_items, labels).select("itemid", "label")
    # Row filters commute with removing exact duplicates, so filter first and shuffle less.
    rows = (chart_events
            .filter(F.col("valuenum").isNotNull() & ~F.isnan("valuenum"))
            .dropna(subset=keys)
            .join(items, "itemid", "inner"))
    return (rows if repeats else rows.dropDuplicates()).select(*keys, "itemid", "charttime", "valuenum", "label")


def signal_stats_long(values: DataFrame, keys: list[str] = KEYS,
                      ranges: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Per (keys, label): n, min, max, mean, sample std (null for one value) and, given ranges,
    abnormal = 1 if any value is strictly outside them. Items sharing a label are pooled."""
    aggs = [F.count("valuenum").alias("n"), F.min("valuenum").alias("min"), F.max("valuenum").alias("max"),
            F.avg("valuenum").alias("mean"), F.stddev_samp("valuenum").alias("std")]
    if ranges is not None:
        aggs.append(F.max(_strict_flag(ranges)).cast("int").alias("abnormal"))
    return values.groupBy(*keys, "label").agg(*aggs)


def _strict_flag(ranges: dict[str, tuple[float | None, float | None]]) -> Column:
    expr = F.lit(0)
    for label, (low, high) in reversed(list(ranges.items())):
        expr = F.when(F.col("label") == label, bound_flag(F.col("valuenum"), low, high, inclusive=False)
                      ).otherwise(expr)
    return expr


def signal_summary(values: DataFrame, signals: list[str],
                   ranges: dict[str, tuple[float | None, float | None]] | None,
                   keys: list[str] = KEYS) -> DataFrame:
    """Wide summary per admission: {label}_{min,max,mean,std} and {label}_abnormal.

    A long aggregate per (keys, label) first, then a pivot over the declared signal list; both
    steps aggregate map-side. An unmeasured signal gives nulls and abnormal 0.
    """
    long = signal_stats_long(values, keys, ranges)
    stats = ["min", "max", "mean", "std"] + (["abnormal"] if ranges is not None else [])
    wide = long.groupBy(*keys).pivot("label", signals).agg(*[F.first(s).alias(s) for s in stats])
    cols = [F.col(k) for k in keys]
    for label in signals:
        for s in stats:
            src = F.col(f"`{label}_{s}`")
            if s == "abnormal":
                src = F.coalesce(src, F.lit(0)).cast("int")
            cols.append(src.alias(f"{safe_name(label)}_{s}"))
    return wide.select(*cols)


def summary_columns(signals: list[str], stats=("min", "max", "mean", "std")) -> list[str]:
    return [f"{safe_name(label)}_{s}" for label in signals for s in stats]


def item_summary(values: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per (keys, item): last value (latest charttime, ties by larger labevent_id), min, max,
    mean, sample std and count. All aggregates combine map-side."""
    # label depends on the item alone: grouping by it avoids a string buffer (and a sort-based aggregate).
    return values.groupBy(*keys, "itemid", "label").agg(
        F.max_by("valuenum", F.struct("charttime", "labevent_id")).alias("last"),
        F.min("valuenum").alias("min"), F.max("valuenum").alias("max"),
        F.avg("valuenum").alias("mean"), F.stddev_samp("valuenum").alias("std"),
        F.count("valuenum").alias("n_values"),
    )


def pivot_summaries(summaries: DataFrame, signals: list[str], stats: list[str], keys: list[str] = KEYS) -> DataFrame:
    """{stat}_{label}: the unweighted mean of each statistic over the rows sharing a label."""
    wide = (summaries.filter(F.col("label").isNotNull()).groupBy(*keys).pivot("label", signals)
            .agg(*[F.avg(s).alias(s) for s in stats]))
    return wide.select(*keys, *[F.col(f"`{label}_{s}`").alias(f"{s}_{safe_name(label)}")
                                for label in signals for s in stats])


def moment_state(values: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable summary state per key: n, mean, M2 (sum of squared deviations), min, max."""
    return values.groupBy(*keys).agg(
        F.count("valuenum").alias("n"), F.avg("valuenum").alias("mean"),
        (F.var_pop("valuenum") * F.count("valuenum")).alias("m2"),
        F.min("valuenum").alias("min"), F.max("valuenum").alias("max"))


def merge_moment_states(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Exact merge of two mergeable states (Chan et al. pairwise update); keys in one side pass through."""
    a = old.select(*keys, *[F.col(c).alias(f"a_{c}") for c in ("n", "mean", "m2", "min", "max")])
    b = new.select(*keys, *[F.col(c).alias(f"b_{c}") for c in ("n", "mean", "m2", "min", "max")])
    j = a.join(b, keys, "full")
    na, nb = F.coalesce("a_n", F.lit(0)), F.coalesce("b_n", F.lit(0))
    n = na + nb
    ma, mb = F.coalesce("a_mean", F.lit(0.0)), F.coalesce("b_mean", F.lit(0.0))
    delta = mb - ma
    mean = F.when(n > 0, ma + delta * nb / n)
    m2 = (F.coalesce("a_m2", F.lit(0.0)) + F.coalesce("b_m2", F.lit(0.0))
          + F.when(n > 0, delta * delta * na * nb / n).otherwise(F.lit(0.0)))
    return j.select(*keys, n.cast("long").alias("n"), mean.alias("mean"), m2.alias("m2"),
                    F.least("a_min", "b_min").alias("min"), F.greatest("a_max", "b_max").alias("max"))


def finish_moment_state(state: DataFrame, keys: list[str]) -> DataFrame:
    """n, min, max, mean and sample std (null if n < 2) from a mergeable state."""
    std = F.when(F.col("n") >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1)))
    return state.select(*keys, "n", "min", "max", "mean", std.alias("std"))


def observation_window(events: DataFrame, starts: DataFrame, hours: float = 12.0,
                       keys: list[str] = KEYS, time: str = "charttime", start: str = "admittime") -> DataFrame:
    """Events of an episode with start <= time < start + hours.

    The join is on the episode and the day, each start standing for every day that its window touches.
    So a long episode spreads over its days, and most of its events meet no start at all.
    """
    s = starts.select(*keys, F.col(start).alias("_start")).dropna()
    end = F.col("_start") + F.expr(f"INTERVAL {int(round(hours * 3600))} SECONDS")
    s = s.withColumn("_day", F.explode(F.sequence(F.to_date("_start"), F.to_date(end))))
    return (events.withColumn("_day", F.to_date(time)).join(s, [*keys, "_day"], "inner")
            .filter((F.col(time) >= F.col("_start")) & (F.col(time) < end))
            .drop("_start", "_day"))


def enrich_spine(spine: DataFrame, features: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Left join on keys; episodes without data get nulls."""
    return spine.join(features, keys, "left")


def combine_domains(left: DataFrame, right: DataFrame, keys: list[str] = KEYS,
                    suffixes: tuple[str, str] = ("_lab", "_vital")) -> DataFrame:
    """Full outer join of two wide tables; clashing non-key names get suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), keys, "full")


def assemble_master(static: DataFrame, temporal: DataFrame, signals_by_domain: dict[str, list[str]],
                    stats: list[str], keys: list[str] = KEYS, domain: str = "domain") -> DataFrame:
    """The static admission table left-joined to temporal features pivoted wide.

    Join keys get one integer type on both sides first. The long temporal table (one row per
    admission, domain and series) becomes {domain}_{stat}_{label} columns, each the unweighted
    mean of the statistic over the series sharing the label, in one aggregate that combines
    map-side. Pivoting before the join keeps one row per admission; joining the long table would
    repeat an admission once per series.
    """
    st = normalize_keys(static, keys)
    tp = normalize_keys(temporal, keys).withColumn("_sig", F.concat_ws("|", F.col(domain), F.col("label")))
    values = [f"{d}|{label}" for d, labels in signals_by_domain.items() for label in labels]
    wide = tp.dropna(subset=keys).groupBy(*keys).pivot("_sig", values).agg(*[F.avg(c).alias(c) for c in stats])
    renamed = [F.col(f"`{d}|{label}_{c}`").alias(f"{d}_{c}_{safe_name(label)}")
               for d, labels in signals_by_domain.items() for label in labels for c in stats]
    return st.join(wide.select(*keys, *renamed), keys, "left")
