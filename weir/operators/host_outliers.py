"""Hosts that behave unlike the others of their host group, from the monitoring archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.operators.archive_load import ARCHIVE_SERIES_SQL, parse_archive, series_of
from weir.tables import load_table


def find_outliers(series: DataFrame, limit: float = 5.0) -> DataFrame:
    """Hosts whose daily median of a metric lies over ``limit`` spreads from the median host of their group.

    The spread is the median distance of the group's hosts from that median, so a few broken hosts
    don't widen it.  Groups without any spread have no outliers.  Samples are first reduced to one
    value a host; only those meet the rest of their group.
    """
    metric = ("day", "hostgroup", "metric_name", "metric_key")
    named = series.withColumn("hostgroup", F.lower(F.trim("toplevel_hostgroup"))).where("hostgroup <> '' and hostname is not null")
    hosts = named.groupBy(*metric, "hostname").agg(F.median("value").alias("value"))
    group = Window.partitionBy(*metric)
    distance = F.abs(F.col("value") - F.col("group_median"))
    judged = hosts.withColumn("group_median", F.median("value").over(group)).withColumn("spread", F.median(distance).over(group))
    return judged.where("spread > 0").withColumn("score", distance / F.col("spread")).where(F.col("score") > limit).drop("spread")


def host_metric_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The outliers among all archived hosts."""
    return find_outliers(series_of(parse_archive(load_table(spark, root, "metric_archive"))))


HOST_OUTLIERS_SQL = (
    "WITH s AS ("
    + ARCHIVE_SERIES_SQL
    + """), h AS (
  SELECT day, lower(trim(toplevel_hostgroup, ' ')) AS hostgroup, metric_name, metric_key, hostname, median(value) AS value
  FROM s WHERE hostname IS NOT NULL AND trim(toplevel_hostgroup, ' ') <> '' GROUP BY ALL),
m AS (SELECT *, median(value) OVER (PARTITION BY day, hostgroup, metric_name, metric_key) AS group_median FROM h),
d AS (SELECT *, median(abs(value - group_median)) OVER (PARTITION BY day, hostgroup, metric_name, metric_key) AS spread FROM m)
SELECT day, hostgroup, metric_name, metric_key, hostname, value, group_median, abs(value - group_median) / spread AS score
FROM d WHERE spread > 0 AND abs(value - group_median) / spread > 5"""
)
