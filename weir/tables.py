"""Table access by name under a root folder.

A table ``name`` is stored either as one Parquet file or as a Parquet directory
(possibly partitioned by directory) at ``<root>/<name>.parquet``.  Reads are lazy,
so column pruning and filter pushdown reach the scan.

The schema of a single-file table is remembered per (path, size, modification
time), so repeated loads skip reading the file footer; a rewritten file has a new
signature and is inferred again.  Directories are always inferred afresh.
"""

from __future__ import annotations

from functools import cached_property

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SCHEMAS: dict[tuple[str, int, int], StructType] = {}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _file_signature(path: str) -> tuple[int, int] | None:
    """(size, mtime) of a single file, or None for directories and unknown paths."""
    try:
        fs, local = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
        info = fs.get_file_info(local)
    except Exception:
        return None
    if info.type != pafs.FileType.File:
        return None
    return info.size, info.mtime_ns or 0


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, reusing a known schema for an unchanged single file."""
    signature = _file_signature(path)
    if signature is None:
        return spark.read.parquet(path)
    key = (path, *signature)
    schema = _SCHEMAS.get(key)
    if schema is None:
        schema = spark.read.parquet(path).schema
        _SCHEMAS[key] = schema
    return spark.read.schema(schema).parquet(path)


CATALOG_ROOT = "catalog:"
"""A root that begins so names a database of the catalog instead of a folder."""


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    if root.startswith(CATALOG_ROOT):
        return spark.table(f"{root.removeprefix(CATALOG_ROOT)}.{name}")
    return read_parquet(spark, table_path(root, name))


class Warehouse:
    """Lazy handles on the retail star schema and the stream tables under a root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    @cached_property
    def date_dim(self) -> DataFrame:
        return self.table("ds_date_dim")

    @cached_property
    def item(self) -> DataFrame:
        return self.table("ds_item")

    @cached_property
    def customer(self) -> DataFrame:
        return self.table("ds_customer")

    @cached_property
    def store_sales(self) -> DataFrame:
        return self.table("ds_store_sales")

    @cached_property
    def catalog_sales(self) -> DataFrame:
        return self.table("ds_catalog_sales")

    @cached_property
    def web_sales(self) -> DataFrame:
        return self.table("ds_web_sales")
