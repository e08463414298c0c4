"""haulmetrics: marketplace operations metrics as Spark DataFrame jobs.

The package computes the business metrics of a logistics marketplace (house
moving, part-load freight and heavy trucks) from its operational tables:
conversion funnels, fulfilment and allocation rates, service-time percentiles,
on-time arrival, de-duplicated demand, return trips, route scorecards,
customer retention, period comparisons, an incrementally kept metric history
and checks over it.

Layout:

* ``sources``    declared schemas, table reads and the sinks jobs write to
* ``functions``  column builders: local time, calendars, distances, text rules
* ``operators``  reusable DataFrame operators (latest row per key, windows ...)
* ``plans``      the metric jobs, one function per report
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
