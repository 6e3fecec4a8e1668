"""Benchmark workload: run named queries for N iterations and keep a result log.

Each query runs under its own job group (so event logs and stage metrics can be
grouped by query), is executed in full with the ``noop`` sink (nothing is
collected to the driver), and has its result row count observed on the way.
The log has one row per iteration with an array of per-query results, in the
same layout as stored benchmark logs, and is appended as JSON.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weir.plans import aggregates, best_customers, joins, scalar, sets
from weir.session import scratch_dir
from weir.sinks.files import read_results, write_results
from weir.sources.catalog import register_external
from weir.tables import CATALOG_ROOT

Query = Callable[[SparkSession, str], DataFrame] | str
"""A function of session and table root, or SQL text over the registered tables."""

RESULT_SCHEMA = (
    "iteration bigint, timestamp bigint, "
    "configuration struct<sparkVersion: string, scaleFactor: string, cboEnabled: boolean, defaultParallelism: int>, "
    "results array<struct<name: string, mode: string, parsingTime: double, analysisTime: double, "
    "optimizationTime: double, planningTime: double, executionTime: double, result: bigint, "
    "failure: struct<className: string, message: string>>>"
)


def default_suite() -> dict[str, Query]:
    """The decision-support queries over the retail tables, in suite order."""
    return {
        "compound_filter_sales": joins.compound_filter_sales,
        "brand_revenue_star_join": joins.brand_revenue_star_join,
        "store_catalog_repeat_buyers": joins.store_catalog_repeat_buyers,
        "item_web_sales_left_join": joins.item_web_sales_left_join,
        "channel_overlap_full_join": joins.channel_overlap_full_join,
        "multi_channel_buyers_semi_join": joins.multi_channel_buyers_semi_join,
        "store_only_buyers_anti_join": joins.store_only_buyers_anti_join,
        "quantity_bucket_cross_join": aggregates.quantity_bucket_cross_join,
        "growing_store_customers": joins.growing_store_customers,
        "above_category_mean_items": joins.above_category_mean_items,
        "frequent_item_dates": best_customers.frequent_item_dates,
        "multi_warehouse_orders": joins.multi_warehouse_orders,
        "item_sales_all_channels": sets.item_sales_all_channels,
        "channel_rollup": aggregates.channel_rollup,
        "buyers_any_channel": sets.buyers_any_channel,
        "cross_channel_item_classes": sets.cross_channel_item_classes,
        "store_only_name_dates": sets.store_only_name_dates,
        "customer_labels": scalar.customer_labels,
        "sales_around_date": scalar.sales_around_date,
        "category_margin": scalar.category_margin,
        "best_customer_sales": best_customers.best_customer_sales,
        "best_customer_breakdown": best_customers.best_customer_breakdown,
        "ship_delay_buckets": aggregates.ship_delay_buckets,
        "weekday_sales_pivot": aggregates.weekday_sales_pivot,
        "quantity_dispersion": aggregates.quantity_dispersion,
        "category_profit_rollup": aggregates.category_profit_rollup,
        "top_items_per_category": aggregates.top_items_per_category,
        "item_revenue_share": aggregates.item_revenue_share,
        "brand_month_deviation": aggregates.brand_month_deviation,
        "running_item_sales": aggregates.running_item_sales,
        "monthly_brand_neighbours": aggregates.monthly_brand_neighbours,
        "top_customers": aggregates.top_customers,
    }


def select_queries(suite: Mapping[str, Query], names: str | Sequence[str] = ()) -> list[str]:
    """Names to run, in suite order.  ``names`` may be a comma-separated string;
    empty means all; an unknown name is an error."""
    wanted = [n for n in names.split(",") if n] if isinstance(names, str) else list(names)
    unknown = [n for n in wanted if n not in suite]
    if unknown:
        raise ValueError(f"unknown queries: {unknown}")
    return [n for n in suite if not wanted or n in wanted]


def _run_one(
    spark: SparkSession, name: str, query: Query, root: str, iteration: int, seconds_left: float, rows_under: str | None = None
) -> dict:
    """Run one query; its jobs are cancelled when ``seconds_left`` have passed."""
    sc = spark.sparkContext
    limit = threading.Timer(min(seconds_left, threading.TIMEOUT_MAX), sc.cancelJobGroup, [name])
    limit.daemon = True
    limit.start()
    sc.setJobGroup(name, f"{name} iteration {iteration}", interruptOnCancel=True)
    result = {"name": name, "mode": "parquet" if rows_under else "noop", "parsingTime": None, "analysisTime": None,
              "optimizationTime": None, "planningTime": None, "executionTime": None, "result": None, "failure": None}
    try:
        t0 = time.perf_counter()
        df = spark.sql(query) if isinstance(query, str) else query(spark, root)
        obs = Observation(f"rows_{name}_{iteration}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        t1 = time.perf_counter()
        if rows_under:
            observed.write.mode("overwrite").parquet(f"{rows_under}/{name}")
        else:
            observed.write.format("noop").mode("overwrite").save()
        t2 = time.perf_counter()
        result.update(analysisTime=(t1 - t0) * 1000, executionTime=(t2 - t1) * 1000, result=obs.get["rows"])
    except Exception as exc:
        result["failure"] = {"className": type(exc).__name__, "message": str(exc)}
    finally:
        limit.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)
    return result


def run_workload(
    spark: SparkSession,
    root: str,
    suite: Mapping[str, Query] | None = None,
    names: str | Sequence[str] = (),
    iterations: int = 1,
    timeout_s: float = 86400,
    result_log: str | None = None,
    cost_based: bool = False,
    database: str | None = None,
    analyze: bool = False,
    rows_under: str | None = None,
) -> DataFrame:
    """Run the selected queries ``iterations`` times; append and return the result log.

    With ``database``, the retail tables under ``root`` are registered there first and
    every query reads the registered tables; ``analyze`` then also computes their table
    and column statistics.  When ``timeout_s`` has passed, the running query is cancelled,
    and it and those still pending are recorded as failures.  ``cost_based`` turns on cost-based optimisation and join reordering for the
    run (using catalog statistics where tables have them) and restores the
    previous settings afterwards.  With ``rows_under``, every query's rows are kept as Parquet
    in the folder of its name there, those of the last iteration.
    """
    scale = root.rstrip("/").rsplit("/", 1)[-1]
    if database:
        for table in register_external(spark, root, database=database):
            if analyze:
                spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
        root = f"{CATALOG_ROOT}{database}"
    current = spark.catalog.currentDatabase()
    settings = {"spark.sql.cbo.enabled": "true", "spark.sql.cbo.joinReorder.enabled": "true"} if cost_based else {}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        return _run(spark, root, scale, suite, names, iterations, timeout_s, result_log, rows_under)
    finally:
        spark.catalog.setCurrentDatabase(current)
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _run(spark, root, scale, suite, names, iterations, timeout_s, result_log, rows_under) -> DataFrame:
    suite = dict(suite or default_suite())
    selected = select_queries(suite, names)
    started = time.time()
    config = {
        "sparkVersion": spark.version,
        "scaleFactor": scale,
        "cboEnabled": spark.conf.get("spark.sql.cbo.enabled", "false") == "true",
        "defaultParallelism": spark.sparkContext.defaultParallelism,
    }
    rows = []
    for iteration in range(1, iterations + 1):
        results = []
        for name in selected:
            if time.time() - started > timeout_s:
                results.append({"name": name, "mode": "noop", "parsingTime": None, "analysisTime": None,
                                "optimizationTime": None, "planningTime": None, "executionTime": None,
                                "result": None, "failure": {"className": "TimeoutError", "message": "workload timed out"}})
                continue
            results.append(_run_one(spark, name, suite[name], root, iteration, timeout_s - (time.time() - started), rows_under))
        rows.append({"iteration": iteration, "timestamp": int(started * 1000), "configuration": config, "results": results})
    log = spark.createDataFrame(rows, RESULT_SCHEMA)
    path = result_log or scratch_dir(spark, "workload-results")
    write_results(log, path)
    return read_results(spark, path, RESULT_SCHEMA)


def benchmark_workload_run(spark: SparkSession, root: str) -> DataFrame:
    """One iteration of the whole default suite on the retail tables under ``root``, registered in the catalog."""
    return run_workload(spark, root, iterations=1, database="retail_workload")
