"""Document quality: fixed rules on text statistics, and boosted trees learnt from labels with monotonic constraints."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import WHITE_SPACE, read_table, stored, texts_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features of the trees and how quality may change as each grows: -1 never up, 0 freely.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "marks_per_word": -1, "capital_share": -1,
    "digit_share": 0, "dup_lines_per_word": -1, "repeat_share": -1, "distinct_share": 0,
}
STATISTICS = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in FEATURES)])


def text_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """Counts and features of a UTF-8 text; words are runs of anything but ASCII white space.

    Repeated words stand in a three-word window that the text holds twice or more. A repeated line has a
    word and equals an earlier line.
    """
    words = text.split()
    n = len(words)
    solid = text.translate(None, WHITE_SPACE)
    code_points = len(solid.decode())
    symbols = len(solid) - len(solid.translate(None, b"#*$%&|<>"))

    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))

    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0  # words before `covered` are counted already
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3

    marks = len(solid) - len(solid.translate(None, b"!\"'()+,-./:;=?@[\\]^_`{}~"))
    capitals = len(solid) - len(solid.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(solid) - len(solid.translate(None, b"0123456789"))
    per_word, per_char = 1 / max(n, 1), 1 / max(code_points, 1)
    return ([n, code_points, symbols, dup_lines, repeated],
            [float(np.log1p(n)), code_points * per_word, symbols * per_word, marks * per_word, capitals * per_char,
             digits * per_char, dup_lines * per_word, repeated * per_word, len(set(words)) * per_word])


def document_statistics(docs: DataFrame) -> DataFrame:
    """COUNTS and FEATURES of every whole text; null texts count as empty, rows with equal doc_id each for themselves."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [text_statistics(t) for t in pc.fill_null(batch.column(1), "").cast(pa.large_binary()).to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in zip(*(a for a, _ in found), strict=True)]
            columns += [pa.array(c, pa.float64()) for c in zip(*(b for _, b in found), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *COUNTS, *FEATURES])

    return texts_of(docs).mapInArrow(measure, STATISTICS)


@dataclass
class Trees:
    """Complete binary trees of one depth as flat arrays: node i has the children 2i + 1 and 2i + 2, leaves come last."""

    depth: int
    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; values above it go right
    value: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: list[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Boost trees on the logistic loss; a feature with sign -1 (or 1) never raises (or lowers) the score.

    A split on such a feature must order its children's values, and the midpoint of the two bounds all values
    further down on either side. Splits are sought among quantiles of each feature.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    codes = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score, inner, trees = np.full(len(y), base), 2**depth - 1, []
    best_value = lambda g, h: -g / (h + ridge)
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = p - y, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for i in range(inner):
            here, (low, high) = np.flatnonzero(node == i), bounds[i]
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            best = (1e-6, None)
            for f, sign in enumerate(signs):
                if not len(edges[f]) or not len(here):
                    continue
                g, h = (np.bincount(codes[f, here], w[here], len(edges[f]) + 1).cumsum() for w in (slope, bend))
                left, right = (np.clip(best_value(*s), low, high) for s in ((g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])))
                loss = lambda v, g, h: g * v + (h + ridge) * v * v / 2
                gain = loss(np.clip(best_value(g[-1], h[-1]), low, high), g[-1], h[-1]) - loss(left, g[:-1], h[:-1]) - loss(right, g[-1] - g[:-1], h[-1] - h[:-1])
                gain = np.where((sign * (right - left) >= 0) & (h[:-1] > 1e-3) & (h[-1] - h[:-1] > 1e-3), gain, 0)
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (f, k, sign, (left[k] + right[k]) / 2))
            if best[1]:
                f, k, sign, middle = best[1]
                feature[i], threshold[i] = f, edges[f][k]
                if sign:
                    bounds[2 * i + (1 if sign > 0 else 2)], bounds[2 * i + (2 if sign > 0 else 1)] = (low, middle), (middle, high)
            node[here] = 2 * i + 1 + (x[here, feature[i]] > threshold[i])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        value = rate * np.array([np.clip(best_value(a, b), *bounds[inner + i]) for i, (a, b) in enumerate(zip(g, h, strict=True))])
        score += value[leaf]
        trees.append((feature, threshold, value))
    return Trees(depth, base, *map(np.array, zip(*trees, strict=True)))


def fit_quality(statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees | None:
    """Learn the labels' `quality` (1 good, 0 bad) from statistics of at most about max_rows of them; None without both classes."""
    labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    share = max_rows / max(1, labels.count())
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = statistics.join(labels.filter(chance < share), "doc_id").select("doc_id", "quality", *FEATURES).toPandas()
    rows = rows.sort_values(list(rows.columns))
    if rows["quality"].nunique() < 2:
        return None
    return fit_trees(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float), list(FEATURES.values()))


def judge(statistics: DataFrame, trees: Trees | None, least: float = 0.5) -> DataFrame:
    """Add `quality` (the trees' probability; null without trees), `base_failed` and `kept`."""
    names = [f.name for f in statistics.schema]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(names.index(f)).to_numpy() for f in FEATURES], 1)
            quality = pa.array(trees.probability(x)) if trees else pa.nulls(len(x), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, quality], names=[*names, "quality"])

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (statistics.mapInArrow(score, f"{STATISTICS}, quality double").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("quality", F.lit(1.0)) >= least)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether to keep it, by fixed rules and by trees learnt from the labels."""
    statistics = stored(document_statistics(read_table(spark, data_dir, "documents")), "statistics")
    trees = fit_quality(statistics, read_table(spark, data_dir, "labels"))
    return judge(statistics, trees).select("doc_id", *COUNTS, "base_failed", "kept", "quality")
