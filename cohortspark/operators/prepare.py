"""Training-set preparation: targets from bucket counts, encodings, imputation, scaling and class
weights. Fitted operators return their state as a small table, so they can be fitted on training
rows and applied to any others."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.operators.ordering import group_positions
from cohortspark.session import output_path
from cohortspark.sources.sinks import write_and_read


def group_labels(df: DataFrame, groups: list[list[str]], names: list[str]) -> list[Column]:
    """1 if the members' counts sum above 0, else 0, per group."""
    out = []
    for name, members in zip(names, groups):
        total = F.lit(0)
        for m in members:
            total = total + F.coalesce(F.col(m), F.lit(0))
        out.append((total > 0).cast("int").alias(name))
    return out


def collapse_labels(groups: dict[str, list[str]], bitwise: bool = False) -> list[Column]:
    """Per export group: 1 if any member count is above 0, or (bitwise) the OR of the counts."""
    out = []
    for name, members in groups.items():
        if bitwise:
            acc = F.lit(0).cast("long")
            for m in members:
                acc = acc.bitwiseOR(F.coalesce(F.col(m), F.lit(0)).cast("long"))
            out.append(acc.alias(f"{name}_raw"))
        else:
            top = F.greatest(*[F.coalesce(F.col(m), F.lit(0)) for m in members], F.lit(0))
            out.append((top > 0).cast("int").alias(name))
    return out


def dominant_label(cols: list[str]) -> Column:
    """0-based index of the row's first largest value (an all-zero row gives 0)."""
    arr = F.array(*[F.coalesce(F.col(c), F.lit(0)) for c in cols])
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def category_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, value: the distinct non-null values of each column, in one distributed pass."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                            for c in cols])).alias("s")).select("s.*")
    return stacked.filter(F.col("value").isNotNull()).distinct()


def vocabulary(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct values per column, for encoders that make a column of each value."""
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in category_values(df, cols).collect():
        vocab[r["column"]].append(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot(df: DataFrame, cols: list[str], keep: list[str], vocab: dict[str, list[str]] | None = None) -> DataFrame:
    """One {col}_{value} 0/1 column per sorted value, none dropped; null gives 0 in all."""
    vocab = vocab or vocabulary(df, cols)
    out = [F.col(k) for k in keep]
    for c in cols:
        for v in vocab[c]:
            out.append(F.when(F.col(c) == v, 1).otherwise(0).alias(f"{c}_{v}"))
    return df.select(*out)


def fit_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, value, code and size: each value's 0-based place among its column's sorted values, and their number.

    Stored as a table, so joins know its size and vocabularies of any length work."""
    ranked = group_positions(category_values(df, cols), ["column"], [F.col("value")], pos="code", total="size")
    return write_and_read(ranked, output_path(df.sparkSession, f"category_codes/{uuid.uuid4().hex}"))


def attach_codes(df: DataFrame, codes: DataFrame, cols: list[str], missing: dict[str, int | None]) -> DataFrame:
    """Add {column}_{suffix} for each suffix in `missing`: the fitted code of the row's value; null and
    values without a code get the number given for the suffix (None: the code after the last)."""
    sizes = {r["column"]: r["size"] for r in codes.groupBy("column").agg(F.max("size").alias("size")).collect()}
    for c in cols:
        known = codes.filter(F.col("column") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        df = df.join(known, F.col(c).cast("string") == F.col("_value"), "left")
        df = df.withColumns({f"{c}_{suffix}": F.coalesce("_code", F.lit(sizes.get(c, 0) if m is None else m)).cast("int")
                             for suffix, m in missing.items()}).drop("_value", "_code")
    return df


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) and non-null count per
    column, from range-partitioned positions over the unpivoted values: no column's values are
    gathered in one task."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                                         for c in cols])).alias("s")).select("s.*").filter(F.col("v").isNotNull())
    ranked = group_positions(long, ["column"], [F.col("v").asc()], pos="_p", total="_n")
    lo, hi = F.floor((F.col("_n") - 1) / 2), F.ceil((F.col("_n") - 1) / 2)
    med = ranked.groupBy("column").agg(
        ((F.max(F.when(F.col("_p") == lo, F.col("v"))) + F.max(F.when(F.col("_p") == hi, F.col("v")))) / 2)
        .alias("median"), F.max("_n").alias("n_values"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _i int")
    return names.join(med, "column", "left").orderBy("_i").drop("_i")


def imputation_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: type, median fill value (null if all null) and missing share from 0 to 1."""
    med = exact_medians(df, cols)
    miss = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    stacked = miss.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing_pct"))
                                              for c in cols])).alias("s")).select("s.*")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    kind = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit("float" if types[c] in ("double", "float")
                                                                      else "int"))])
    return (stacked.join(med, "column", "left")
            .select("column", F.element_at(kind, F.col("column")).alias("dtype"),
                    F.col("median").alias("fill_value"), "missing_pct"))


def impute(df: DataFrame, fills: DataFrame, empty_fill: float | None = 0.0) -> DataFrame:
    """Fill each column's nulls with its fitted value; an all-null column gets empty_fill."""
    values = {r["column"]: r["median"] for r in fills.select("column", "median").collect()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v if v is not None else empty_fill)).cast("double")
                           for c, v in values.items()})


def fit_standardizer(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean and population std per column over non-null values; a zero or undefined scale is 1
    and an all-null column has mean 0. One row per column: column, mean, scale."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"),
                 F.coalesce(F.col(f"m_{c}"), F.lit(0.0)).alias("mean"),
                 F.when(F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("scale"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")
    return stacked


def apply_standardizer(df: DataFrame, state: DataFrame, keep: list[str]) -> DataFrame:
    """z = (x - mean) / scale per fitted column; nulls stay null. The state has one row per
    column, so it is read as literals."""
    rows = state.collect()
    return df.select(*keep, *[((F.col(r["column"]) - F.lit(r["mean"])) / F.lit(r["scale"])).alias(r["column"])
                              for r in rows])


def class_distribution(df: DataFrame, cols: list[str], by: str, all_name: str = "ALL") -> DataFrame:
    """Positive rows (count above 0) per column, per value of `by` (null its own group) and overall."""
    pos = [F.sum((F.coalesce(F.col(c), F.lit(0)) > 0).cast("long")).alias(c) for c in cols]
    per = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), *pos)
    overall = df.agg(F.count(F.lit(1)).alias("n"), *pos).select(F.lit(all_name).alias(by), "*")
    both = per.unionByName(overall)
    stacked = both.select(by, "n", F.explode(F.array(*[F.struct(F.lit(c).alias("bucket"), F.col(c).alias("positives"))
                                                       for c in cols])).alias("s"))
    return stacked.select(by, "s.bucket", F.col("s.positives").cast("long").alias("positives"),
                          F.col("n").cast("long").alias("n"), (F.col("s.positives") / F.col("n")).alias("rate"))


def class_weights(df: DataFrame, targets: list[str]) -> DataFrame:
    """count = rows with target 1; weight = total / (K * count), 0 for an empty class, where
    total is the sum of the class counts."""
    row = df.agg(*[F.sum(F.col(t)).cast("long").alias(t) for t in targets])
    stacked = row.select(F.explode(F.array(*[F.struct(F.lit(i).alias("index"), F.lit(t).alias("target"),
                                                      F.coalesce(F.col(t), F.lit(0)).alias("count"))
                                             for i, t in enumerate(targets)])).alias("s")).select("s.*")
    total = F.sum("count").over(Window.partitionBy())
    k = len(targets)
    return stacked.select(F.col("index").cast("int"), "target", F.col("count").cast("long"),
                          F.when(F.col("count") > 0, total / (F.lit(k) * F.col("count"))).otherwise(F.lit(0.0))
                          .alias("weight"))


MODEL_TARGETS = [f"t{i}" for i in range(len(presets.MODEL_GROUPS))]
