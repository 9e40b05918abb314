"""Cohort analytics on Spark: episode tables, time-series features, labels, training sets and model evaluation
for longitudinal hospital records."""

__version__ = "0.1.0"
