"""Threshold tuning and evaluation of per-head scores.

Every operator reads a long score table with columns (`by`..., y, prob) plus any row keys, where
`by` names the grouping (for example model and head). A prediction is prob >= threshold, and an
undefined precision, recall or F1 is 0. Counting is done with aggregates that combine map-side;
curve metrics work on per-score histograms whose running sums come from range-partitioned
running totals, so one large head never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import f1_expr, inner_edges_at_or_below, ratio0
from cohortspark.operators.ordering import group_positions, running_totals

BY = ["model", "head"]


def scored(scores: DataFrame) -> DataFrame:
    """Rows with a probability."""
    return scores.filter(F.col("prob").isNotNull())


def _counts(pred: Column) -> list[Column]:
    y = F.col("y")
    return [F.sum(F.when((y == 1) & pred, 1).otherwise(0)).cast("long").alias("tp"),
            F.sum(F.when((y == 0) & pred, 1).otherwise(0)).cast("long").alias("fp"),
            F.sum(F.when((y == 1) & ~pred, 1).otherwise(0)).cast("long").alias("fn"),
            F.sum(F.when((y == 0) & ~pred, 1).otherwise(0)).cast("long").alias("tn")]


def confusion_counts(scores: DataFrame, threshold: float | Column = 0.5, by: list[str] = BY) -> DataFrame:
    """tn, fp, fn, tp per group; absent combinations are 0."""
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return scored(scores).groupBy(*by).agg(*_counts(F.col("prob") >= thr)).select(*by, "tn", "fp", "fn", "tp")


def grid_counts(scores: DataFrame, grid: list[float], by: list[str] = BY) -> DataFrame:
    """Confusion counts at every grid threshold, from one histogram pass.

    Each row falls in the bin of how many grid points are <= prob; a bin counts as predicted
    positive at every grid point at or below it. The histogram has at most len(grid) + 1 rows
    per group, so expanding it over the grid stays small whatever the data size.
    """
    hist = (scored(scores).withColumn("_bin", inner_edges_at_or_below(F.col("prob"), grid))
            .groupBy(*by, "_bin").agg(F.sum("y").cast("long").alias("_pos"),
                                      (F.count(F.lit(1)) - F.sum("y")).cast("long").alias("_neg")))
    totals = hist.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    points = F.array(*[F.struct(F.lit(i).alias("k"), F.lit(t).alias("threshold")) for i, t in enumerate(grid)])
    all_points = totals.select(*by, "_P", "_N", F.explode(points).alias("_pt")).select(
        *by, "_P", "_N", F.col("_pt.k").alias("_k"), F.col("_pt.threshold").alias("threshold"))
    hits = (hist.filter(F.col("_bin") > 0)
            .select(*by, F.explode(F.sequence(F.lit(0), F.col("_bin") - 1)).alias("_k"), "_pos", "_neg")
            .groupBy(*by, "_k").agg(F.sum("_pos").alias("tp"), F.sum("_neg").alias("fp")))
    out = all_points.join(hits, [*by, "_k"], "left")
    tp, fp = F.coalesce("tp", F.lit(0)).cast("long"), F.coalesce("fp", F.lit(0)).cast("long")
    return out.select(*by, "threshold", tp.alias("tp"), fp.alias("fp"),
                      (F.col("_P") - tp).cast("long").alias("fn"), (F.col("_N") - fp).cast("long").alias("tn"))


def threshold_sweep(scores: DataFrame, grid: list[float], by: list[str] = BY, head: str = "head") -> DataFrame:
    """Macro F1 (mean of per-head F1) and micro F1 (F1 of summed counts) at each shared threshold."""
    outer = [c for c in by if c != head]
    counts = grid_counts(scores, grid, by).withColumn("f1", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")))
    agg = counts.groupBy(*outer, "threshold").agg(
        F.avg("f1").alias("macro_f1"), F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    return agg.select(*outer, "threshold", "macro_f1", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("micro_f1"))


def best_thresholds(scores: DataFrame, grid: list[float], by: list[str] = BY) -> DataFrame:
    """Per group, the grid threshold with the largest F1; the lowest threshold wins ties."""
    counts = grid_counts(scores, grid, by).withColumn("f1", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")))
    best = counts.groupBy(*by).agg(F.max_by(F.struct("threshold", "f1"),
                                            F.struct(F.col("f1"), -F.col("threshold"))).alias("b"))
    return best.select(*by, F.col("b.threshold").alias("threshold"), F.col("b.f1").alias("f1"))


def apply_thresholds(scores: DataFrame, thresholds: DataFrame, by: list[str] = BY) -> DataFrame:
    """0/1 prediction with each group's threshold (joined on the group keys)."""
    joined = scored(scores).join(thresholds.select(*by, "threshold"), by, "inner")
    return joined.withColumn("pred", (F.col("prob") >= F.col("threshold")).cast("int"))


def quantile_thresholds(scores: DataFrame, q: float, by: list[str] = BY, tiebreak: list[str] = ("score_id",)) -> DataFrame:
    """The q-quantile of prob per group, linearly interpolated between order statistics at
    position q (n - 1); exact, from range-partitioned positions."""
    ranked = group_positions(scored(scores), by, [F.col("prob").asc(), *[F.col(t).asc() for t in tiebreak]],
                             pos="_pos", total="_n")
    pos = F.lit(q) * (F.col("_n") - 1)
    agg = ranked.groupBy(*by).agg(
        F.max(F.when(F.col("_pos") == F.floor(pos), F.col("prob"))).alias("_lo"),
        F.max(F.when(F.col("_pos") == F.ceil(pos), F.col("prob"))).alias("_hi"),
        F.max(pos - F.floor(pos)).alias("_fr"))
    return agg.select(*by, (F.col("_lo") + F.col("_fr") * (F.col("_hi") - F.col("_lo"))).alias("threshold"))


def budget_thresholds(scores: DataFrame, budget: float = 0.1, by: list[str] = BY) -> DataFrame:
    """Threshold at the 1 - budget quantile of the scores, with its F1 and the alert rate
    (ties at the threshold can push it above the budget)."""
    if not 0 < budget < 1:
        raise ValueError("budget must lie strictly between 0 and 1")
    thr = quantile_thresholds(scores, 1 - budget, by)
    preds = apply_thresholds(scores, thr, by)
    agg = preds.groupBy(*by).agg(F.first("threshold").alias("threshold"), *_counts(F.col("pred") == 1),
                                 F.avg("pred").alias("alert_rate"))
    return agg.select(*by, "threshold", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"), "alert_rate")


def multilabel_report(scores: DataFrame, threshold: float = 0.5, outer: list[str] = ("model",),
                      head: str = "head", row: str = "hadm_id") -> DataFrame:
    """Precision, recall, F1 and support per head, plus micro, macro, weighted and per-sample
    averages (support of the average rows is the total positives)."""
    outer = list(outer)
    counts = confusion_counts(scores, threshold, [*outer, head])
    per_head = counts.select(
        *outer, F.col(head).alias("name"),
        ratio0(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio0(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
        (F.col("tp") + F.col("fn")).cast("long").alias("support"), "tp", "fp", "fn")
    sums = per_head.groupBy(*outer).agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"), F.sum("support").alias("support"))
    micro = sums.select(*outer, F.lit("micro avg").alias("name"),
                        ratio0(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                        ratio0(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                        f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"), "support")
    macro = sums.select(*outer, F.lit("macro avg").alias("name"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = sums.select(*outer, F.lit("weighted avg").alias("name"),
                           ratio0(F.col("wp"), F.col("support")).alias("precision"),
                           ratio0(F.col("wr"), F.col("support")).alias("recall"),
                           ratio0(F.col("wf"), F.col("support")).alias("f1"), "support")
    per_row = (scored(scores).groupBy(*outer, row).agg(*_counts(F.col("prob") >= F.lit(threshold)))
               .select(*outer, ratio0(F.col("tp"), F.col("tp") + F.col("fp")).alias("p"),
                       ratio0(F.col("tp"), F.col("tp") + F.col("fn")).alias("r"),
                       f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f")))
    samples = (per_row.groupBy(*outer).agg(F.avg("p").alias("precision"), F.avg("r").alias("recall"),
                                           F.avg("f").alias("f1"))
               .join(sums.select(*outer, "support"), outer, "inner")
               .select(*outer, F.lit("samples avg").alias("name"), "precision", "recall", "f1", "support"))
    cols = [*outer, "name", "precision", "recall", "f1", "support"]
    return (per_head.select(*cols).unionByName(micro.select(*cols)).unionByName(macro.select(*cols))
            .unionByName(weighted.select(*cols)).unionByName(samples.select(*cols)))


def binary_report(scores: DataFrame, threshold: float = 0.5, by: list[str] = BY) -> DataFrame:
    """Per group: precision, recall and F1 of class 0 and class 1, accuracy, and the macro and
    support-weighted averages of the two classes' F1."""
    c = confusion_counts(scores, threshold, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    f1_1, f1_0 = f1_expr(tp, fp, fn), f1_expr(tn, fn, fp)
    return c.select(
        *by,
        ratio0(tn, tn + fn).alias("precision_0"), ratio0(tn, tn + fp).alias("recall_0"), f1_0.alias("f1_0"),
        ratio0(tp, tp + fp).alias("precision_1"), ratio0(tp, tp + fn).alias("recall_1"), f1_1.alias("f1_1"),
        ratio0(tp + tn, n).alias("accuracy"), ((f1_0 + f1_1) / 2).alias("macro_f1"),
        ratio0(f1_0 * (tn + fp) + f1_1 * (tp + fn), n).alias("weighted_f1"), n.cast("long").alias("n"))


def prevalence_comparison(scores: DataFrame, threshold: float = 0.5, by: list[str] = BY) -> DataFrame:
    """Observed against predicted positives per group, with their shares of the rows."""
    s = scored(scores)
    agg = s.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum("y").cast("long").alias("actual"),
                             F.sum((F.col("prob") >= threshold).cast("long")).alias("predicted"))
    return agg.select(*by, "n", "actual", "predicted", (F.col("actual") / F.col("n")).alias("actual_rate"),
                      (F.col("predicted") / F.col("n")).alias("predicted_rate"))


def brier_score(scores: DataFrame, by: list[str] = BY, head: str = "head", mean_name: str = "mean") -> DataFrame:
    """Mean squared error of prob against y per group, plus the plain mean over heads."""
    outer = [c for c in by if c != head]
    per = scored(scores).groupBy(*by).agg(F.avg((F.col("prob") - F.col("y")) ** 2).alias("brier"))
    mean = per.groupBy(*outer).agg(F.avg("brier").alias("brier")).select(*outer, F.lit(mean_name).alias(head), "brier")
    return per.select(*by, "brier").unionByName(mean)


def probability_bin(prob: Column, n_bins: int) -> Column:
    """Equal-width, left-closed bins on [0, 1] with edges k / n as doubles; 1.0 is in the last bin."""
    return inner_edges_at_or_below(prob, [k / n_bins for k in range(1, n_bins)])


def reliability_curve(scores: DataFrame, n_bins: int = 10, by: list[str] = BY) -> DataFrame:
    """Per non-empty bin: rows, mean probability and observed rate."""
    s = scored(scores).withColumn("bin", probability_bin(F.col("prob"), n_bins))
    return s.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"), F.avg("prob").alias("mean_prob"),
                                     F.avg("y").alias("observed_rate"))


def metrics_by_bin(scores: DataFrame, n_bins: int = 5, threshold: float = 0.5, by: list[str] = BY) -> DataFrame:
    """Per non-empty bin: rows and macro precision, recall and F1 over the classes present in the
    bin's labels or predictions."""
    s = scored(scores).withColumn("bin", probability_bin(F.col("prob"), n_bins))
    c = s.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"), *_counts(F.col("prob") >= threshold))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    has1 = (tp + fp + fn) > 0
    has0 = (tn + fp + fn) > 0
    k = has1.cast("int") + has0.cast("int")

    def macro(m1: Column, m0: Column) -> Column:
        return (F.when(has1, m1).otherwise(0.0) + F.when(has0, m0).otherwise(0.0)) / k

    return c.select(*by, "bin", "n",
                    macro(ratio0(tp, tp + fp), ratio0(tn, tn + fn)).alias("macro_precision"),
                    macro(ratio0(tp, tp + fn), ratio0(tn, tn + fp)).alias("macro_recall"),
                    macro(f1_expr(tp, fp, fn), f1_expr(tn, fn, fp)).alias("macro_f1"))


def score_histogram(scores: DataFrame, by: list[str]) -> DataFrame:
    """Positives and negatives per distinct score within each group."""
    return scored(scores).groupBy(*by, "prob").agg(
        F.sum("y").cast("long").alias("pos"), (F.count(F.lit(1)) - F.sum("y")).cast("long").alias("neg"))


def roc_auc(scores: DataFrame, by: list[str] = BY, head: str | None = "head", macro_name: str = "macro") -> DataFrame:
    """Area under the ROC curve per group: P(random positive scores above random negative), ties
    counting half; null with one class. With a head column, a macro row per outer group holds
    the mean of the non-null head values."""
    hist = running_totals(score_histogram(scores, by), by, [F.col("prob").asc()], {"cneg": F.col("neg")})
    agg = hist.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("cneg") - F.col("neg") + 0.5 * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("_P"), F.first("cneg_total").alias("_N"))
    per = agg.select(*by, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                 F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"))
    if head is None:
        return per
    outer = [c for c in by if c != head]
    macro = per.groupBy(*outer).agg(F.avg("auc").alias("auc")).select(*outer, F.lit(macro_name).alias(head), "auc")
    return per.unionByName(macro)


def group_performance(scores: DataFrame, thresholds: DataFrame, attributes: list[str], by: list[str] = BY) -> DataFrame:
    """Per group of `by`, attribute and value (null is a value of its own), and once for all rows as attribute and value 'all': n, positives,
    auc, recall and false alarm rate at the group's shared threshold, and calibration_gap, the mean score less the share of positives.

    Every row belongs to a group of each attribute. Rows are counted once, by score and all attributes; the groups share these counts.
    """
    counts = scored(scores).groupBy(*by, *attributes, "prob").agg(
        F.sum("y").cast("long").alias("pos"), (F.count(F.lit(1)) - F.sum("y")).cast("long").alias("neg"))
    # Groups are told apart by text and whether there is any, since positions need groups without nulls.
    groups = F.array(F.struct(F.lit("all").alias("attribute"), F.lit(True).alias("known"), F.lit("all").alias("value")),
                     *[F.struct(F.lit(a).alias("attribute"), F.col(a).isNotNull().alias("known"), F.coalesce(F.col(a), F.lit("")).alias("value"))
                       for a in attributes])
    keys = [*by, "attribute", "known", "value"]
    hist = (counts.select(*by, "prob", "pos", "neg", F.explode(groups).alias("g")).select(*by, "g.*", "prob", "pos", "neg")
            .groupBy(*keys, "prob").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    ranked = running_totals(hist, keys, [F.col("prob").asc()], {"below": F.col("neg")}, totals=False).join(thresholds.select(*by, "threshold"), by)
    alarm, total = F.col("prob") >= F.col("threshold"), F.col("pos") + F.col("neg")
    sums = ranked.groupBy(*keys).agg(
        F.sum(total).alias("n"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(F.col("prob") * total).alias("scores"),
        F.sum(F.col("pos") * (F.col("below") - 0.5 * F.col("neg"))).alias("won"),
        F.sum(F.when(alarm, F.col("pos")).otherwise(0)).alias("found"), F.sum(F.when(alarm, F.col("neg")).otherwise(0)).alias("alarms"))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    return sums.select(*by, "attribute", F.when(F.col("known"), F.col("value")).alias("value"), "n", "positives",
                       share(F.col("won"), F.col("positives") * F.col("negatives")).alias("auc"),
                       share(F.col("found"), F.col("positives")).alias("recall"), share(F.col("alarms"), F.col("negatives")).alias("false_alarm_rate"),
                       ((F.col("scores") - F.col("positives")) / F.col("n")).alias("calibration_gap"))


def average_precision(scores: DataFrame, by: list[str] = BY) -> DataFrame:
    """Sum over distinct descending thresholds of recall gain times precision; null when the
    group has no positives or no negatives."""
    hist = running_totals(score_histogram(scores, by), by, [F.col("prob").desc()],
                          {"tp": F.col("pos"), "fp": F.col("neg")})
    agg = hist.groupBy(*by).agg(
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_num"),
        F.first("tp_total").alias("_P"), F.first("fp_total").alias("_N"))
    return agg.select(*by, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / F.col("_P"))
                      .alias("average_precision"))


def head_index(head: Column, heads: list[str]) -> Column:
    """Position of a head name in the declared head order."""
    expr = F.lit(None).cast("int")
    for i, h in reversed(list(enumerate(heads))):
        expr = F.when(head == h, F.lit(i)).otherwise(expr)
    return expr


def ranked_heads(scores: DataFrame, heads: list[str], row: list[str]) -> DataFrame:
    """Rank of each head within a row by prob descending; equal probs rank the higher index first.
    A row holds one entry per head, so the window per row stays small."""
    s = scored(scores).withColumn("_idx", head_index(F.col("head"), heads))
    w = Window.partitionBy(*row).orderBy(F.col("prob").desc(), F.col("_idx").desc())
    return s.withColumn("rank", F.row_number().over(w))


def top_k_labels(scores: DataFrame, heads: list[str], k: int = 3, row: list[str] = ("model", "hadm_id")) -> DataFrame:
    """The k best-scored heads of each row in rank order."""
    r = ranked_heads(scores, heads, list(row)).filter(F.col("rank") <= k)
    return r.select(*row, F.col("rank").cast("int").alias("rank"), "head", "prob", "y")


def top_k_hit_rate(scores: DataFrame, heads: list[str], ks: list[int] = (1, 5),
                   row: list[str] = ("model", "hadm_id"), outer: list[str] = ("model",)) -> DataFrame:
    """Share of rows with a true label among their k best-scored heads (no label is a miss)."""
    r = ranked_heads(scores, heads, list(row))
    per_row = r.groupBy(*row).agg(*[F.max(F.when((F.col("rank") <= k) & (F.col("y") == 1), 1).otherwise(0))
                                    .alias(f"hit{k}") for k in ks])
    out = per_row.groupBy(*outer).agg(F.count(F.lit(1)).alias("n_admissions"),
                                      *[F.avg(f"hit{k}").alias(f"rate{k}") for k in ks])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"rate{k}").alias("hit_rate")) for k in ks]))
    return out.select(*outer, "n_admissions", stacked.alias("s")).select(
        *outer, F.col("s.k").cast("int").alias("k"), F.col("s.hit_rate").alias("hit_rate"), "n_admissions")


def complete_rows(scores: DataFrame, heads: list[str], row: list[str]) -> DataFrame:
    """Rows (for example model and admission) with a non-null prob for every head."""
    full = (scores.filter(F.col("head").isin(heads)).groupBy(*row)
            .agg(F.countDistinct(F.when(F.col("prob").isNotNull(), F.col("head"))).alias("_d"))
            .filter((F.col("_d") == len(heads))).select(*row))
    return scores.join(full, list(row), "left_semi")


def dominant_heads(scores: DataFrame, heads: list[str], row: list[str]) -> DataFrame:
    """Per complete row: the dominant true head (first with the largest y, so no label gives the
    first head) and the best-scored head (first with the largest prob)."""
    s = complete_rows(scores, heads, row).withColumn("_idx", head_index(F.col("head"), heads))
    return s.groupBy(*row).agg(
        F.max_by("_idx", F.struct(F.col("y"), -F.col("_idx"))).alias("true_idx"),
        F.max_by("_idx", F.struct(F.col("prob"), -F.col("_idx"))).alias("pred_idx"))


def dominant_confusion(scores: DataFrame, heads: list[str], row: list[str] = ("model", "hadm_id"),
                       outer: list[str] = ("model",)) -> DataFrame:
    """Counts of dominant true head against best-scored head over every cell of the K x K grid."""
    d = dominant_heads(scores, heads, list(row))
    counts = d.groupBy(*outer, "true_idx", "pred_idx").agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.lit(h) for h in heads])
    cells = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(j).alias("p")) for i in range(len(heads))
                      for j in range(len(heads))])
    grid = (scores.select(*outer).distinct().select(*outer, F.explode(cells).alias("c"))
            .select(*outer, F.col("c.t").alias("true_idx"), F.col("c.p").alias("pred_idx")))
    out = grid.join(counts, [*outer, "true_idx", "pred_idx"], "left")
    return out.select(*outer, F.element_at(names, F.col("true_idx") + 1).alias("true_head"),
                      F.element_at(names, F.col("pred_idx") + 1).alias("pred_head"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def top_k_dominant_rate(scores: DataFrame, heads: list[str], ks: list[int] = (1, 5),
                        row: list[str] = ("model", "hadm_id"), outer: list[str] = ("model",)) -> DataFrame:
    """Share of complete rows whose dominant true head ranks within the k best-scored heads."""
    full = complete_rows(scores, heads, list(row))
    dom = dominant_heads(scores, heads, list(row)).select(*row, "true_idx")
    r = ranked_heads(full, heads, list(row)).join(dom, list(row), "inner").filter(F.col("_idx") == F.col("true_idx"))
    out = r.groupBy(*outer).agg(F.count(F.lit(1)).alias("n_admissions"),
                                *[F.avg((F.col("rank") <= k).cast("double")).alias(f"rate{k}") for k in ks])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"rate{k}").alias("rate")) for k in ks]))
    return out.select(*outer, "n_admissions", stacked.alias("s")).select(
        *outer, F.col("s.k").cast("int").alias("k"), F.col("s.rate").alias("rate"), "n_admissions")


def ensemble_scores(scores: DataFrame, row: list[str] = ("hadm_id", "head")) -> DataFrame:
    """Unweighted mean of the non-null probabilities of the model families per row."""
    agg = scores.groupBy(*row).agg(F.first("y").alias("y"), F.avg("prob").alias("prob"),
                                   F.count("prob").cast("int").alias("n_models"))
    return agg.filter(F.col("n_models") > 0)


def pooled_metrics(preds: DataFrame) -> DataFrame:
    """Metrics over all rows together, each row predicted with its own group's threshold
    (preds carries y, prob and pred)."""
    one = preds.withColumn("_all", F.lit(1))
    c = one.groupBy("_all").agg(*_counts(F.col("pred") == 1), F.avg((F.col("prob") - F.col("y")) ** 2).alias("brier"))
    auc = roc_auc(one, ["_all"], head=None)
    ap = average_precision(one, ["_all"])
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    out = c.join(auc, "_all", "inner").join(ap, "_all", "inner")
    return out.select("tn", "fp", "fn", "tp", ratio0(tp, tp + fp).alias("precision_1"),
                      ratio0(tp, tp + fn).alias("recall_1"), f1_expr(tp, fp, fn).alias("f1_1"),
                      ratio0(tp + tn, tp + fp + fn + tn).alias("accuracy"), "auc", "average_precision", "brier")


def positive_weights(labels: DataFrame, head: str = "head", row: str = "hadm_id") -> DataFrame:
    """Per head, positives weigh negatives / max(1, positives); each (row, head) label counts once."""
    once = labels.select(row, head, "y").dropDuplicates([row, head])
    agg = once.groupBy(head).agg(F.sum("y").cast("long").alias("positives"),
                                 (F.count(F.lit(1)) - F.sum("y")).cast("long").alias("negatives"))
    return agg.select(head, "positives", "negatives",
                      (F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))).alias("pos_weight"))
