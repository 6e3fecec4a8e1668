"""Summaries of the numeric metrics held in archived monitoring records.

Each record carries ``body.metrics``, an object whose keys depend on the record's
``metric_name``.  Lines are parsed once into VARIANT, the metrics object is
exploded into (key, value) rows, and numeric JSON values (integers, decimals,
doubles) are aggregated per metric name and key with map-side partial
aggregation; strings, objects and nulls are skipped, as are lines that are not
JSON objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.tables import load_table


def metric_values(lines: DataFrame, column: str = "line") -> DataFrame:
    """(metric_name, metric, value) for every numeric metric value of every record."""
    doc = lines.select(F.try_parse_json(F.col(column)).alias("doc"))
    entries = doc.select(
        F.try_variant_get("doc", "$.metric_name", "string").alias("metric_name"),
        F.explode(F.try_variant_get("doc", "$.body.metrics", "map<string,variant>")).alias("metric", "v"),
    )
    kind = F.schema_of_variant("v")
    numeric = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    return entries.where(numeric).select("metric_name", "metric", F.variant_get("v", "$", "double").alias("value"))


def summarize_metrics(values: DataFrame) -> DataFrame:
    return values.groupBy("metric_name", "metric").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def archive_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Samples, mean, minimum and maximum of each numeric metric per metric name."""
    return summarize_metrics(metric_values(load_table(spark, root, "metric_archive")))


ARCHIVE_METRIC_SUMMARY_SQL = """
WITH l AS (SELECT line::JSON AS j FROM metric_archive WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'),
m AS (SELECT j->>'metric_name' AS metric_name, e.key AS metric, e.value AS v, e.type AS t
      FROM l, json_each(CASE WHEN json_type(j->'body'->'metrics') = 'OBJECT' THEN j->'body'->'metrics' END) AS e)
SELECT metric_name, metric, count(*) AS samples, avg(v::DOUBLE) AS mean, min(v::DOUBLE) AS min, max(v::DOUBLE) AS max
FROM m WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY metric_name, metric
"""
