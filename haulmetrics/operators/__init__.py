"""Reusable DataFrame operators.

* ``periods``     how rows are assigned to months, days, weeks or named windows
* ``relational``  latest row per key, ratios, shares, segments, top-k, pivots
"""
