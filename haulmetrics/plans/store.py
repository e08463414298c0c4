"""Monthly house-moving metric store.

The store holds ``(month, metric, value)`` rows, ``metric`` being
``'<family>.<column>'``. A monthly run computes every family, stacks it,
checks drift against what is already stored, upserts with closed months
locked (only the open month is rewritten; other months are written once),
and appends one audit row. Families are staged one by one so a failing
family is logged while the others still land.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from haulmetrics.functions.time import as_date
from haulmetrics.operators.periods import MONTH
from haulmetrics.plans import moving as mv
from haulmetrics.plans.quality import require_valid_sources
from haulmetrics.session import table_path
from haulmetrics.sources.sinks import append_rows, read_latest, write_version
from haulmetrics.sources.tables import Sources

log = logging.getLogger(__name__)

STORE_SCHEMA = StructType([StructField("month", DateType()), StructField("metric", StringType()),
                           StructField("value", DoubleType())])

# Family name -> builder over an object exposing move_leads, move_orders,
# move_tickets and crew_actions DataFrames, and the period, all months by default.
FAMILIES: Mapping[str, Callable] = {
    "move_leads_by_channel": lambda t, period=MONTH: mv.leads_by_channel(t.move_leads, period=period),
    "move_orders_by_channel": lambda t, period=MONTH: mv.orders_by_channel(t.move_orders, t.move_leads, period=period),
    "move_conversion": lambda t, period=MONTH: mv.conversion(t.move_leads, t.move_orders, period=period),
    "move_callback_rate": lambda t, period=MONTH: mv.callback_rate(t.move_leads, period=period),
    "move_weekend_share": lambda t, period=MONTH: mv.weekend_share(t.move_orders, period=period),
    "move_late_cancel": lambda t, period=MONTH: mv.late_cancel(t.move_orders, period=period),
    "move_addons": lambda t, period=MONTH: mv.addons(t.move_orders, period=period),
    "move_satisfaction": lambda t, period=MONTH: mv.satisfaction(t.move_orders, period=period),
    "move_stage_durations": lambda t, period=MONTH: mv.stage_durations(t.move_orders, period=period),
    "move_order_edits": lambda t, period=MONTH: mv.order_edits(t.move_orders, period=period),
    "move_on_time": lambda t, period=MONTH: mv.on_time(t.move_orders, t.crew_actions, period=period),
    "move_allocation_rates": lambda t, period=MONTH: mv.allocation_rates(t.move_orders, period=period),
    "move_allocation_timing": lambda t, period=MONTH: mv.allocation_timing(t.move_orders, period=period),
    "move_vendor_earnings": lambda t, period=MONTH: mv.vendor_earnings(t.move_orders, period=period),
    "move_tickets_per_order": lambda t, period=MONTH: mv.tickets_per_order(t.move_orders, t.move_tickets, period=period),
    "move_order_value": lambda t, period=MONTH: mv.order_value(t.move_orders, period=period),
}


def family_long(name: str, wide: DataFrame) -> tuple[DataFrame, list[str]]:
    """A family's monthly rows as (month, metric, value) and its metric names."""
    cols = [c for c in wide.columns if c != "month"]
    long = (wide.select("month", *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(["month"], cols, "metric", "value")
            .withColumn("metric", F.concat(F.lit(name + "."), F.col("metric"))))
    return long, [f"{name}.{c}" for c in cols]


def complete_grid(parts: list[tuple[DataFrame, list[str]]], first_month=None) -> DataFrame:
    """Every (month, metric) for every month any family reports; missing values stay NULL.

    The grid is built by exploding the known metric names onto the distinct
    months (no join with the data), then the values are attached.
    """
    longs = [p[0] for p in parts]
    names = [n for p in parts for n in p[1]]
    values = longs[0]
    for l in longs[1:]:
        values = values.unionByName(l)
    if first_month is not None:
        values = values.filter(F.col("month") >= F.lit(as_date(first_month)))
    months = values.select("month").filter(F.col("month").isNotNull()).distinct()
    grid = months.select("month", F.explode(F.array(*[F.lit(n) for n in names])).alias("metric"))
    return grid.join(values, ["month", "metric"], "left").select("month", "metric", "value")


def monthly_metrics(tables, first_month=None, families: Mapping[str, Callable] = FAMILIES) -> DataFrame:
    """The full monthly store over ``tables`` as one lazy plan."""
    parts = [family_long(name, build(tables)) for name, build in families.items()]
    return complete_grid(parts, first_month)


def drift_check(new: DataFrame, stored: DataFrame, threshold_pct: float = 2.5) -> DataFrame:
    """Metrics of the last closed month whose new value drifted beyond the threshold.

    The check month is the second-newest month of ``new`` (its only month
    when there is one). Base counts (column part 'orders' or 'leads') are
    skipped. A change from zero is infinite; exactly the threshold passes.
    """
    months = new.select("month").distinct().filter(F.col("month").isNotNull())
    ranked = months.orderBy(F.col("month").desc()).limit(2)
    check = ranked.agg(F.min("month").alias("month"))
    n = new.join(F.broadcast(check), "month").withColumnRenamed("value", "new_value")
    o = stored.select("month", "metric", F.col("value").alias("old_value"))
    j = n.join(o, ["month", "metric"]).filter(
        F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
        & ~F.substring_index("metric", ".", -1).isin("orders", "leads"))
    old, new_v = F.col("old_value"), F.col("new_value")
    drift = (F.when(old == 0, F.when(new_v != 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
             .otherwise(100.0 * (new_v - old) / F.abs(old)))
    return (j.withColumn("drift_pct", drift).filter(F.abs("drift_pct") > threshold_pct)
            .select("metric", "month", "old_value", "new_value", "drift_pct",
                    F.lit(float(threshold_pct)).alias("threshold")))


def locked_upsert(stored: DataFrame, new: DataFrame, open_month) -> DataFrame:
    """Closed months keep their stored rows; the open month and unseen months come from ``new``."""
    om = F.lit(as_date(open_month))
    keep = stored.filter(F.col("month") != om)
    stored_months = keep.select("month").distinct()
    fresh = new.join(stored_months, "month", "left_anti")
    return keep.unionByName(fresh.select("month", "metric", "value"))


def history_tail(store: DataFrame, n: int = 6) -> DataFrame:
    """Rows of the ``n`` latest stored months (all months when fewer).

    One pass: months are ranked with a window over the store's rows, which
    number months times metrics (a report-sized table), so the store is not
    computed a second time to find its months.
    """
    rank = F.dense_rank().over(Window.orderBy(F.col("month").desc()))
    return (store.filter(F.col("month").isNotNull()).withColumn("__r", rank)
            .filter(F.col("__r") <= n).select("month", "metric", "value"))


P50_SHIFTING = "move_stage_durations.p50_shifting_to_complete"
P80_SHIFTING = "move_stage_durations.p80_shifting_to_complete"
MIX = ("move_conversion.mix_app", "move_conversion.mix_web", "move_conversion.mix_other")
CONVERSION_ORDERS = "move_conversion.orders"


def metric_invariants(store: DataFrame) -> DataFrame:
    """Violations of rules that follow from the metric definitions.

    * ``pct_range``: percentages, shares and rates (not NPS) lie in 0-100
    * ``p50_le_p80``: the median stage duration is not above its P80
    * ``mix_sum``: order channel mix adds up to 100 whenever there are orders

    One aggregation per month gathers everything the rules need (a month
    holds at most one row per metric), then one ``explode`` emits the findings.
    """
    m, v = F.col("metric"), F.col("value")
    col = F.substring_index("metric", ".", -1)
    is_pct = ((col.startswith("pct_") | col.endswith("_pct") | col.endswith("_share")
               | col.endswith("_rate")) & (col != "nps"))

    def val(name):
        return F.max(F.when(m == name, v))

    g = store.groupBy("month").agg(
        F.collect_list(F.when(is_pct & ((v < 0) | (v > 100)), F.struct(m.alias("metric"), v.alias("value"))))
        .alias("bad"),
        val(P50_SHIFTING).alias("p50"), val(P80_SHIFTING).alias("p80"),
        *[val(x).alias(f"mix{k}") for k, x in enumerate(MIX)], val(CONVERSION_ORDERS).alias("orders"))
    mix_total = F.col("mix0") + F.col("mix1") + F.col("mix2")

    def finding(rule, metric, value):
        return F.struct(F.lit(rule).alias("rule"), F.lit(metric).alias("metric"), value.alias("value"))

    found = F.concat(
        F.transform("bad", lambda x: F.struct(F.lit("pct_range").alias("rule"), x["metric"].alias("metric"),
                                              x["value"].alias("value"))),
        F.array(F.when(F.col("p50") > F.col("p80"), finding("p50_le_p80", P50_SHIFTING, F.col("p50")))),
        F.array(F.when((F.col("orders") > 0) & (F.abs(mix_total - 100) > 1e-6),
                       finding("mix_sum", MIX[0], mix_total))))
    return (g.select("month", F.explode(F.array_compact(found)).alias("f"))
            .select("month", "f.rule", "f.metric", "f.value"))


def audit_row(written: DataFrame, alerts: DataFrame) -> DataFrame:
    """One audit row: rows written, drift alerts, alerted metrics (ascending), status."""
    a = alerts.agg(F.count("*").alias("alert_count"),
                   F.array_sort(F.collect_list("metric")).alias("alerted_metrics"))
    w = written.agg(F.count("*").alias("rows_written"))
    return w.join(a, how="inner").select(
        "rows_written", "alert_count", "alerted_metrics",
        F.when(F.col("alert_count") == 0, "ok").otherwise("drift").alias("status"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored version of the metric store, or an empty store."""
    stored = read_latest(spark, path, STORE_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    return stored.select("month", "metric", "value")


def stage_families(spark: SparkSession, tables, stage_dir: str, first_month=None,
                   families: Mapping[str, Callable] = FAMILIES,
                   parallel: int = 4) -> tuple[DataFrame, list[str]]:
    """Compute and write each family to its own staging folder, then assemble the store.

    Families are independent Spark jobs, submitted ``parallel`` at a time so
    small families do not wait on each other. A family whose job fails is
    logged and left out; its metrics are absent rather than NULL. Reading
    the staged Parquet back cuts the lineage, so the assembly does not
    recompute the families.
    """
    def stage(item):
        name, build = item
        path = f"{stage_dir}/{name}"
        try:
            build(tables).write.mode("errorifexists").parquet(path)
            return name, path, None
        except Exception as exc:  # one family's failure must not stop the run
            return name, path, exc

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(stage, families.items()))
    parts, failed = [], []
    for name, path, exc in results:
        if exc is None:
            parts.append(family_long(name, spark.read.parquet(path)))
        else:
            log.error("family %s failed: %s", name, exc)
            failed.append(name)
    if not parts:
        raise RuntimeError("every family failed")
    return complete_grid(parts, first_month), failed


def monthly_report_job(spark: SparkSession, tables, store_path: str, log_path: str,
                       first_month=None, run_at: dt.datetime | None = None) -> DataFrame:
    """Monthly run: compute, drift-check against the stored store, upsert, audit.

    The stored store is the newest version under ``store_path``; the run
    publishes a new version in which closed months keep their stored rows and
    only the open (latest) month and months not yet stored take the new
    values. Returns the store after the run.
    """
    stage_dir = f"{store_path}__staging/{uuid.uuid4().hex}"
    new, failed = stage_families(spark, tables, stage_dir, first_month)
    new = _materialise(new, f"{stage_dir}/_assembled")
    stored = read_store(spark, store_path)
    alerts = _materialise(drift_check(new, stored), f"{stage_dir}/_alerts")
    written = upsert_store(spark, store_path, stored, new, f"{stage_dir}/_changed")
    if written is None:
        return stored
    at = run_at or dt.datetime.now()
    audit = audit_row(written, alerts).select(
        F.lit(at).cast("timestamp_ntz").alias("run_at"), "rows_written", "alert_count",
        "alerted_metrics", (F.lit("incomplete") if failed else F.col("status")).alias("status"),
        F.array(*[F.lit(f) for f in failed]).cast("array<string>").alias("failed_families"))
    append_rows(audit, log_path)
    return read_store(spark, store_path)


def upsert_store(spark: SparkSession, store_path: str, stored: DataFrame, new: DataFrame,
                 scratch: str) -> DataFrame | None:
    """Publish ``locked_upsert(stored, new, open month)`` as a new version of the store.

    Returns the rows this run changed (the open month and months not stored
    before), or None when ``new`` is empty. Running it again with the same
    inputs publishes the same rows.
    """
    open_month = new.agg(F.max("month")).first()[0]
    if open_month is None:
        return None
    stored_months = stored.select("month").distinct()
    changed = new.join(stored_months, "month", "left_anti").unionByName(
        new.filter(F.col("month") == F.lit(open_month))).dropDuplicates(["month", "metric"])
    written = _materialise(changed.select("month", "metric", "value"), scratch)
    write_version(locked_upsert(stored, new, open_month), store_path, ("month",))
    return written


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write to a fresh scratch folder and read back, cutting the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- runners

def run_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sources, run the monthly job into a new, empty store and return the store."""
    require_valid_sources(spark, data_dir, ("move_leads", "move_orders", "move_tickets", "crew_actions"))
    run = uuid.uuid4().hex
    store = table_path(spark, f"move_metric_store/run-{run}")
    return monthly_report_job(spark, Sources(spark, data_dir), store,
                              table_path(spark, "move_metric_run_log"))


def run_history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_tail(monthly_metrics(Sources(spark, data_dir)))


def run_metric_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_invariants(monthly_metrics(Sources(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL
# The store stated in DuckDB from the family statements of ``plans.moving``:
# every family's columns unpivoted (NULLs kept) onto every reported month.

FAMILY_SQL = {
    "move_leads_by_channel": mv.LEADS_BY_CHANNEL_SQL,
    "move_orders_by_channel": mv.ORDERS_BY_CHANNEL_SQL,
    "move_conversion": mv.CONVERSION_SQL,
    "move_callback_rate": mv.CALLBACK_RATE_SQL,
    "move_weekend_share": mv.WEEKEND_SHARE_SQL,
    "move_late_cancel": mv.LATE_CANCEL_SQL,
    "move_addons": mv.ADDONS_SQL,
    "move_satisfaction": mv.SATISFACTION_SQL,
    "move_stage_durations": mv.STAGE_DURATIONS_SQL,
    "move_order_edits": mv.ORDER_EDITS_SQL,
    "move_on_time": mv.ON_TIME_SQL,
    "move_allocation_rates": mv.ALLOCATION_RATES_SQL,
    "move_allocation_timing": mv.ALLOCATION_TIMING_SQL,
    "move_vendor_earnings": mv.VENDOR_EARNINGS_SQL,
    "move_tickets_per_order": mv.TICKETS_PER_ORDER_SQL,
    "move_order_value": mv.ORDER_VALUE_SQL,
}


def monthly_store_sql() -> str:
    parts = []
    for k, (name, sql) in enumerate(FAMILY_SQL.items()):
        parts.append(f"""SELECT month, '{name}.' || metric AS metric, nullif(value, 'NaN'::DOUBLE) AS value
  FROM (UNPIVOT (SELECT month, coalesce(COLUMNS(* EXCLUDE (month))::DOUBLE, 'NaN'::DOUBLE) FROM ({sql}))
        ON COLUMNS(* EXCLUDE (month)) INTO NAME metric VALUE value)""")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH u AS ({union}),
months AS (SELECT DISTINCT month FROM u WHERE month IS NOT NULL),
names AS (SELECT DISTINCT metric FROM u)
SELECT months.month, names.metric, u.value
FROM months CROSS JOIN names LEFT JOIN u ON u.month = months.month AND u.metric = names.metric
"""


def history_tail_sql(n: int = 6) -> str:
    return f"""
WITH s AS ({monthly_store_sql()})
SELECT month, metric, value FROM s
WHERE month IN (SELECT DISTINCT month FROM s ORDER BY month DESC LIMIT {n})
"""


def metric_invariants_sql() -> str:
    return f"""
WITH s AS ({monthly_store_sql()}),
p AS (SELECT month, split_part(metric, '.', 2) AS col, metric, value FROM s),
w AS (SELECT month,
        max(value) FILTER (WHERE metric = '{P50_SHIFTING}') AS p50,
        max(value) FILTER (WHERE metric = '{P80_SHIFTING}') AS p80,
        max(value) FILTER (WHERE metric = '{MIX[0]}') + max(value) FILTER (WHERE metric = '{MIX[1]}')
          + max(value) FILTER (WHERE metric = '{MIX[2]}') AS mix,
        max(value) FILTER (WHERE metric = '{CONVERSION_ORDERS}') AS orders
      FROM s GROUP BY 1)
SELECT month, 'pct_range' AS rule, metric, value FROM p
WHERE (col LIKE 'pct\\_%' ESCAPE '\\' OR col LIKE '%\\_pct' ESCAPE '\\' OR col LIKE '%\\_share' ESCAPE '\\'
       OR col LIKE '%\\_rate' ESCAPE '\\') AND col <> 'nps' AND (value < 0 OR value > 100)
UNION ALL SELECT month, 'p50_le_p80', '{P50_SHIFTING}', p50 FROM w WHERE p50 > p80
UNION ALL SELECT month, 'mix_sum', '{MIX[0]}', mix FROM w WHERE orders > 0 AND abs(mix - 100) > 1e-6
"""
