"""Benchmark result logs: run times per query, summarised and reported.

The summary truncates each run to whole seconds before aggregating and takes the
exact, interpolated median (``percentile``), not an approximation.  The exact
median keeps one counter per distinct whole-second value of a query, so its
state is bounded by the range of run times, not by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.operators.nested import explode_results
from weir.session import scratch_dir
from weir.sinks.files import write_report
from weir.tables import load_table


def summarize_runtimes(flat: DataFrame) -> DataFrame:
    """Median, minimum and maximum whole seconds per query name, sorted by name.

    ``flat`` has ``queryName`` and fractional ``executionSeconds``; a name whose
    times are all null still gets a row, with nulls.
    """
    secs = flat.select("queryName", F.col("executionSeconds").cast("long").alias("s"))
    return (
        secs.groupBy("queryName")
        .agg(
            F.percentile(F.col("s"), F.lit(0.5)).alias("medianRuntimeSeconds"),
            F.min("s").alias("minRuntimeSeconds"),
            F.max("s").alias("maxRuntimeSeconds"),
        )
        .orderBy("queryName")
    )


def runtime_summary(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Run-time summary of the stored result log, also written as one CSV file.

    The report (no header, rows in name order) goes to ``report_path`` or, when
    none is given, to a new folder under the session's checkpoint area.
    """
    summary = summarize_runtimes(explode_results(load_table(spark, root, "workload_runs")))
    write_report(summary, report_path or scratch_dir(spark, "runtime-summary"), header=False, order_by=("queryName",))
    return summary


RUNTIME_SUMMARY_SQL = """
SELECT r.name AS queryName,
       quantile_cont(trunc(r.executionTime / 1000), 0.5) AS medianRuntimeSeconds,
       min(trunc(r.executionTime / 1000))::BIGINT AS minRuntimeSeconds,
       max(trunc(r.executionTime / 1000))::BIGINT AS maxRuntimeSeconds
FROM (SELECT unnest(results) AS r FROM workload_runs)
GROUP BY r.name
"""


def compare_planning(runs: DataFrame) -> DataFrame:
    """Median seconds per scale factor and query with and without cost-based planning, and their ratio.

    ``runs`` is a result log.  Runs without a time, or that do not say how they were planned,
    are left out.  A speedup above 1 means that cost-based planning pays.
    """
    flat = runs.select(
        F.col("configuration.scaleFactor").alias("scale_factor"),
        F.col("configuration.cboEnabled").alias("cost_based"),
        F.explode("results").alias("r"),
    ).where("cost_based is not null and r.executionTime is not null")
    seconds, cost_based = F.col("r.executionTime") / 1000, F.col("cost_based")
    return (
        flat.groupBy("scale_factor", F.col("r.name").alias("query_name"))
        .agg(
            F.count(F.when(cost_based, 1)).alias("cbo_runs"),
            F.count(F.when(~cost_based, 1)).alias("plain_runs"),
            F.median(F.when(cost_based, seconds)).alias("cbo_seconds"),
            F.median(F.when(~cost_based, seconds)).alias("plain_seconds"),
        )
        .withColumn("speedup", F.try_divide("plain_seconds", "cbo_seconds"))
    )


def cost_based_speedup(spark: SparkSession, root: str) -> DataFrame:
    """Run times of the stored result log with and without cost-based planning, to see where it pays."""
    return compare_planning(load_table(spark, root, "workload_runs"))


COST_BASED_SPEEDUP_SQL = """
WITH flat AS (
  SELECT configuration.scaleFactor AS scale_factor, configuration.cboEnabled AS cbo, unnest(results) AS r
  FROM workload_runs),
medians AS (
  SELECT scale_factor, r.name AS query_name,
         count(*) FILTER (WHERE cbo) AS cbo_runs, count(*) FILTER (WHERE NOT cbo) AS plain_runs,
         quantile_cont(r.executionTime / 1000, 0.5) FILTER (WHERE cbo) AS cbo_seconds,
         quantile_cont(r.executionTime / 1000, 0.5) FILTER (WHERE NOT cbo) AS plain_seconds
  FROM flat WHERE cbo IS NOT NULL AND r.executionTime IS NOT NULL GROUP BY scale_factor, r.name)
SELECT *, plain_seconds / nullif(cbo_seconds, 0) AS speedup FROM medians
"""
