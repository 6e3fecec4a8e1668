"""Does cost-based planning change an answer?  Every query runs with it and without, and its rows are compared."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.plans import aggregates, best_customers, joins, scalar
from weir.plans.workload import Query, run_workload
from weir.session import scratch_dir

STATEMENTS: dict[str, Query] = {
    "best_customer_sales": best_customers.BEST_CUSTOMER_MONTH_TOTAL_SQL,
    "brand_revenue_star_join": joins.NOVEMBER_MUSIC_BRAND_REVENUE_SQL,
    "category_margin": scalar.CATEGORY_PROFIT_MARGIN_SQL,
    "channel_rollup": aggregates.CHANNEL_CATEGORY_ROLLUP_SQL,
    "multi_warehouse_orders": joins.MULTI_WAREHOUSE_SHIPMENTS_SQL,
    "top_items_per_category": aggregates.TOP_ITEMS_PER_CATEGORY_SQL,
}
"""Joins, subqueries, rollups and ranks over all retail tables, as SQL on the registered tables."""


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both hold the same rows equally often, in any order.

    Equal rows meet by one grouping in which those of ``a`` count up and those of ``b`` down.
    """
    if a.dtypes != b.dtypes:
        return False
    signed = a.withColumn("_times", F.lit(1)).union(b.withColumn("_times", F.lit(-1)))
    return signed.groupBy(*(F.col(f"`{c}`") for c in a.columns)).agg(F.sum("_times").alias("_times")).where("_times <> 0").isEmpty()


def check_planning(
    spark: SparkSession, root: str, suite: Mapping[str, Query] | None = None, database: str = "planning_check", timeout_s: float = 86400
) -> DataFrame:
    """(query_name, result_rows, same_result) for every query of ``suite`` on the analysed tables under ``root``.

    Both are null for a query of which a run fails or is stopped; the others still run.  All runs
    together take ``timeout_s`` seconds at most.  Their times and failures are in the result logs
    under the session's checkpoint folder.
    """
    suite = suite or STATEMENTS
    folder, started = scratch_dir(spark, "planning-check"), time.monotonic()
    counts: dict[bool, dict[str, int | None]] = {}
    for cost_based in (True, False):
        log = run_workload(
            spark, root, suite, timeout_s=max(0.0, timeout_s - (time.monotonic() - started)), database=database, analyze=cost_based,
            cost_based=cost_based, result_log=f"{folder}/log-{cost_based}", rows_under=f"{folder}/{cost_based}",
        )
        results = log.select(F.inline("results")).select("name", F.when(F.col("failure").isNull(), F.col("result")))
        counts[cost_based] = dict(map(tuple, results.collect()))

    def outcome(name: str) -> tuple[str, int | None, bool | None]:
        if any(counts[run][name] is None for run in counts):
            return name, None, None
        return name, counts[True][name], same_rows(*(spark.read.parquet(f"{folder}/{run}/{name}") for run in counts))

    return spark.createDataFrame([outcome(name) for name in suite], "query_name string, result_rows bigint, same_result boolean")


def optimizer_result_check(spark: SparkSession, root: str) -> DataFrame:
    """The statements above, checked on the retail tables under ``root``."""
    return check_planning(spark, root)
