"""Writers: Parquet tables, partitioned fact tables, single-file reports, result logs.

All writers go through the DataFrame writer, so they work on any file system the
cluster is configured for (HDFS, S3A, local) and commit atomically per job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster: bool = False,
    drop_null_keys: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write Parquet, replacing earlier data at ``path`` by default.

    With ``partition_by`` the table is laid out one directory per key value;
    rows with a null key go to the default partition unless ``drop_null_keys``.
    ``cluster`` shuffles by the keys first so each directory holds one file.
    """
    keys = list(partition_by)
    if keys and drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    if keys and cluster:
        df = df.repartition(*[F.col(k) for k in keys])
    writer = df.write.mode(mode)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


def write_report(
    df: DataFrame, path: str, header: bool = False, order_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write a small report as a single CSV file, rows in ``order_by`` order.

    Reports are summaries (a row per query or per stage group), so one writer
    task is enough; ``order_by`` sorts within that one partition.
    """
    out = df.coalesce(1)
    if order_by:
        out = df.repartition(1).sortWithinPartitions(*order_by)
    out.write.mode(mode).option("header", str(header).lower()).csv(path)


def write_results(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append nested benchmark results to a JSON-lines result log."""
    df.write.mode(mode).json(path)


def read_results(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a JSON result log, with a saved schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def preview(df: DataFrame, n: int = 10, truncate: bool = True, order_by: tuple[str, ...] = ()) -> DataFrame:
    """Print and return the first ``n`` rows (ordered first, if asked, for a repeatable result)."""
    head = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    head.show(n, truncate=truncate)
    return head
