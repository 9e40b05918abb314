-- The same values as in one pass over all measurements.
{{trajectory_features}}
