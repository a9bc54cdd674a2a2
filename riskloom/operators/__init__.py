"""DataFrame transformations and fitting functions.

A `label` column is non-null, with 1 for a bad loan and 0 for a good one. Fitting may scan the input
more than once, so the input must be deterministic.
"""
