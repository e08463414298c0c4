"""Metric jobs.

* ``moving``     house-moving metric families (monthly, or any period)
* ``digest``     house-moving daily digest over named report windows
* ``store``      monthly metric store: stack, drift check, locked upsert, audit
* ``partload``   part-load freight daily and monthly metrics
* ``load_digest`` part-load daily history, pooled comparisons and checks
* ``trucks``     heavy-truck metric pack
* ``customers``  customer lifecycle, cohorts, funnels and part-load profiles
* ``measures``   declarative metric evaluation at any grain
* ``quality``    source schema validation
"""
