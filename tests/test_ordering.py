"""Skew-safe positions and running sums against pandas, with one group holding a third of all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cohortspark.operators import ordering


def test_running_totals_with_a_hot_group(spark):
    rng = np.random.default_rng(9)
    n = 3000
    # Made-up rows: group 0 holds a third of them, the rest spread over 400 small groups.
    groups = np.where(np.arange(n) < n // 3, 0, rng.integers(1, 401, size=n))
    pdf = pd.DataFrame({"g": groups, "o": rng.permutation(n), "v": rng.integers(-5, 6, size=n)})
    df = spark.createDataFrame(pdf)
    out = ordering.running_totals(df, ["g"], [F.col("o").asc()], {"s": F.col("v")}, partitions=7).toPandas()
    pos = ordering.group_positions(df, ["g"], [F.col("o").asc()], partitions=7).toPandas()

    want = pdf.sort_values(["g", "o"]).copy()
    want["s"] = want.groupby("g").v.cumsum()
    want["s_total"] = want.groupby("g").v.transform("sum")
    want["pos"] = want.groupby("g").cumcount()
    want["n"] = want.groupby("g").v.transform("size")

    got = out.merge(pos[["g", "o", "pos", "n"]], on=["g", "o"]).sort_values(["g", "o"]).reset_index(drop=True)
    want = want.reset_index(drop=True)
    assert len(got) == n
    for c in ["s", "s_total", "pos", "n"]:
        assert (got[c].to_numpy() == want[c].to_numpy()).all(), c
