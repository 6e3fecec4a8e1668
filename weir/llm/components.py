"""Connected components of a graph given as a table of links.

Every round lets each node point its larger neighbours, then itself and its smaller
ones, at the smallest node it knows.  Path lengths shrink by a constant factor a
round, so rounds grow with the logarithm of the longest path.  Each round is written
to the shared checkpoint folder: lineage stays short and a lost executor costs no
earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows as stored in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _point_larger(links: DataFrame) -> DataFrame:
    ways = links.union(links.select("b", "a"))
    least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.withColumnRenamed("least", "b").union(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two long columns, any names).

    The component is the smallest node reachable.  Links from a node to itself, and
    links with a null end, count as none, so a node that has no other is left out.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNull() | F.col(b).isNull())
    links = checkpointed(links.where("a > b").where(~F.col(links.columns[2])).select("a", "b").distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = checkpointed(_point_smaller(_point_larger(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
