"""Physical layout of retail fact tables: date-partitioned Parquet.

Partitioning by the sold-date key lets date filters prune whole directories
(static and dynamic partition pruning).  Rows with a null date key are kept in
the default partition.  Clustering shuffles by the key first, so each directory
is written by one task as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.session import scratch_dir
from weir.sinks.files import write_table
from weir.tables import load_table


def write_partitioned_fact(df: DataFrame, path: str, key: str, cluster: bool = True) -> None:
    """Replace ``path`` with ``df`` partitioned by ``key`` (nulls kept).

    ``cluster`` gives exactly one file per directory (all rows of a key pass
    through one task).  Otherwise the rows are rebalanced on the key: adaptive
    execution merges small dates into one task and splits a very large date over
    several, so file sizes stay even however skewed the dates are.
    """
    if not cluster:
        df = df.hint("rebalance", key)
    write_table(df, path, partition_by=(key,), cluster=cluster, drop_null_keys=False, mode="overwrite")


def read_partitioned_fact(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned fact table back with its original column types and order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def retail_partitioned_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write store sales partitioned by sold date, then count rows per key read back."""
    sales = load_table(spark, root, "ds_store_sales")
    path = target or scratch_dir(spark, "store-sales-by-date")
    write_partitioned_fact(sales, path, "ss_sold_date_sk")
    back = read_partitioned_fact(spark, path, sales.schema)
    return back.groupBy("ss_sold_date_sk").agg(F.count(F.lit(1)).alias("rows"))


ROWS_PER_SOLD_DATE_SQL = "SELECT ss_sold_date_sk, count(*) AS rows FROM ds_store_sales GROUP BY ss_sold_date_sk"
