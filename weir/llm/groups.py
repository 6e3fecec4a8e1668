"""Joining rows to what is known of their group, where one group may hold much of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAYS = 64
"""Tasks that the rows of one group are dealt over."""


def join_groups(rows: DataFrame, groups: DataFrame, keys: dict[str, str], spread: Column, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per group.

    ``keys`` maps columns of ``rows`` to those of ``groups``; nulls are equal.  Every group is
    copied WAYS times, and its rows are dealt over the copies by the hash ``spread``.
    """
    rows = rows.withColumn("way", F.pmod(spread, F.lit(WAYS)))
    copies = groups.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(WAYS - 1)).cast("array<long>")))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in keys.items()]
    return rows.join(copies, reduce(Column.__and__, same, F.col("way") == F.col("copy")), how).drop("way", "copy")
