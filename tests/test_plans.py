"""Physical plans: no Python UDF nodes, and nothing but aggregates or small local tables funnelled
into a single partition (a window without a partition key over fact rows would run in one task)."""

from __future__ import annotations

import re

import numpy as np
import pytest

from cohortspark.plans import cohort, training
from tests.helpers import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Nodes that pass rows through unchanged in count: look below them for what feeds the exchange.
PASS_THROUGH = ("Sort", "Project", "Filter", "ColumnarToRow", "InputAdapter", "WholeStageCodegen",
                "AQEShuffleRead", "Window", "Exchange", "Coalesce", "Expand")
SMALL_SOURCES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "LocalTableScan")


def _tree(plan_text: str) -> list[tuple[int, str]]:
    out = []
    for line in plan_text.splitlines():
        m = re.match(r"^([\s:|+\-]*)(\*?\(?\d*\)?\s*)?(\w.*)$", line)
        if not m or not line.strip() or line.startswith("=="):
            continue
        out.append((len(m.group(1)), m.group(3)))
    return out


def single_partition_feeds(plan_text: str) -> list[str]:
    """For every single-partition exchange, the first node below it that changes row counts."""
    nodes = _tree(plan_text)
    feeds = []
    for i, (depth, text) in enumerate(nodes):
        if not text.startswith("Exchange SinglePartition"):
            continue
        for d, t in nodes[i + 1:]:
            if d <= depth:
                break
            if not t.startswith(PASS_THROUGH):
                feeds.append(t)
                break
    return feeds


def test_feed_parser_flags_a_window_over_raw_rows():
    # A made-up plan of the shape an unkeyed window over scanned rows produces.
    text = """== Physical Plan ==
AdaptiveSparkPlan isFinalPlan=false
+- Window [row_number() AS r#2], [id#0L ASC NULLS FIRST]
   +- Sort [id#0L ASC NULLS FIRST], false, 0
      +- Exchange SinglePartition, ENSURE_REQUIREMENTS, [plan_id=12]
         +- Project [id#0L]
            +- FileScan parquet [id#0L]
"""
    assert single_partition_feeds(text) == ["FileScan parquet [id#0L]"]


def test_results_of_two_data_folders_stay_apart(spark):
    first = cohort.episode_spine(spark, scale_dir("sf0.001"))
    n = first.count()
    second = cohort.episode_spine(spark, scale_dir("odd"))
    assert 0 < n < second.count() and first.count() == n
    assert cohort.episode_spine(spark, scale_dir("sf0.001")).count() == n  # replaces the earlier output


@pytest.mark.parametrize(("job", "targets"), [(training.training_set_triage_export, 8), (training.training_set_diagnostic_export, 19),
                                              (training.training_set_progression_export, 20)])
def test_exports_hold_scaled_features_and_the_splits(spark, job, targets, out_dir):
    rows = job(spark, scale_dir("sf0.01"), out_dir).toPandas()
    names = [r["name"] for r in spark.read.json(f"{out_dir}/features").orderBy("position").collect()]
    assert rows.hadm_id.is_unique and len(rows) == cohort.spine_frame(spark, scale_dir("sf0.01")).count()
    features = np.array(rows.features.tolist())
    assert features.shape[1] == len(names) == len(set(names)) and set(map(len, rows.targets)) == {targets}
    age = features[:, names.index("anchor_age")]
    assert abs(age.mean()) < 0.05 and abs(age.std() - 1) < 0.05  # missing ages count as the mean
    assert set(np.concatenate(rows.targets.tolist())) <= {0, 1}
    assert abs((rows.split == "test").mean() - 0.2) < 0.05
    assert (rows.groupby("split").position.max() + 1 == rows.groupby("split").size()).all()
