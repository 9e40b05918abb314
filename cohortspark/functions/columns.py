"""Column-expression helpers shared by the operators. All are built-in expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_name(label: str) -> str:
    """Column-name form of a signal label: each run of non-alphanumerics becomes one underscore."""
    return re.sub(r"[^0-9A-Za-z]+", "_", label).strip("_")


def keyword_pattern(words: Iterable[str]) -> str:
    """A regular expression matching any of the words literally."""
    return "|".join(re.escape(w) for w in words)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space of every kind (tabs and newlines too, unlike trim)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def uniform(seed: int, *cols: Column | str) -> Column:
    """A reproducible draw in [0, 1) from md5 of 'seed:key...': the first 13 hex digits over 16**13.

    It depends only on the seed and the key values, so it is the same on any partitioning or engine.
    """
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
                                   for c in cols]
    text = F.concat_ws(":", *parts)
    digits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return digits.cast("double") / F.lit(float(16 ** 13))


def bound_flag(v: Column, low: float | None, high: float | None, inclusive: bool) -> Column:
    """1 if v lies beyond a bound (strict or inclusive), 0 otherwise; null v gives 0."""
    tests = []
    if low is not None:
        tests.append(v <= F.lit(low) if inclusive else v < F.lit(low))
    if high is not None:
        tests.append(v >= F.lit(high) if inclusive else v > F.lit(high))
    if not tests:
        return F.lit(0)
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return F.when(cond, 1).otherwise(0)


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    """2TP / (2TP + FP + FN), 0 when undefined."""
    den = 2 * tp + fp + fn
    return F.when(den > 0, (2 * tp).cast("double") / den).otherwise(F.lit(0.0))


def ratio0(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 (an undefined rate counts as 0)."""
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def inner_edges_at_or_below(v: Column, edges: list[float]) -> Column:
    """How many of the given edges are <= v (a bin index for left-closed bins)."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(v >= F.lit(e), 1).otherwise(0)
    return total
