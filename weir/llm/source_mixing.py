"""Mixing sources to target weights, to the word.

Documents of a source are put in hash-random order and taken until the source's budget is
spent; a source asked for more than it has is repeated whole first.  The order's running
total is a distributed prefix sum: hash ranges of bounded size are summed, the sums are
accumulated over the ranges, and each range continues from there.  A source of any size is
thereby spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.components import checkpointed
from weir.llm.groups import join_groups

RANGE_ROWS = 20_000
"""Documents that share a hash range, on average."""


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """The sources with their place, from 0, in code-point order, null last."""
    ordered = checkpointed(sources.orderBy(F.col("source").asc_nulls_last()))
    placed = ordered.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id() % (1 << 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(before, "part").withColumn("place", F.col("before") + F.col("place")).drop("part", "before")


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """``sources`` (source, source_size) with each one's target.

    Sources in code-point order, null last, take the weights in turn and share the total
    of all sizes by them.  No target exceeds ``most_repeats`` times its source; what is cut
    off goes to the others by weight, until none is above.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    most = (F.col("source_size") * most_repeats).cast("double")
    table = checkpointed(_numbered(sources).select("source", "source_size", weight.alias("weight"), most.alias("most")))
    total, share = table.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).first()
    while share:
        above = F.col("weight") * share > F.col("most")
        fixed, free = table.agg(F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight")))).first()
        raised = (total - (fixed or 0)) / free if free else share
        if raised <= share:
            break
        share = raised
    return table.select("source", "source_size", F.least("most", F.col("weight") * (share or 0.0)).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """``documents`` with how often the mix takes each: ``size``, ``source_size``, ``target`` and ``times`` are added.

    Sizes are words.  Documents stay whole, so a source ends within half a document of its
    target.  Columns that have one of the added names are replaced.  Rows alike in doc_id
    and text are taken or left together; the same seed gives the same mix.  Texts without
    words cost nothing and are taken as their place in the order has it.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = checkpointed(documents.select("source", key.alias("key"), word_count("text").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpointed(source_targets(sources, weights, most_repeats))

    bits = max(0, math.ceil(math.log2(max(1, sized.count() / RANGE_ROWS))))
    ranged = sized.withColumn("range", F.shiftright("key", 63 - bits) if bits else F.lit(0))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("source", "range").agg(F.sum("size").alias("sum")).select(
        F.col("source").alias("of"), F.col("range").alias("in"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before")
    )
    upto = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key"))
    running = (
        ranged.withColumn("upto", upto)
        .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
        .select("source", "key", (F.col("before") + F.col("upto") - F.col("size") / 2).alias("middle"))
    )
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.select(F.col("source").alias("of"), "source_size", "target", full.alias("full"))
    cuts = (
        join_groups(running, budgets, {"source": "of"}, F.col("key"))
        .where(F.col("middle") < F.col("target") - F.col("full") * F.col("source_size"))
        .groupBy("source").agg(F.max("key").alias("last"))
        .withColumnRenamed("source", "cut_of")
    )
    budgets = budgets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")

    added = ("size", "source_size", "target", "times")
    rows = documents.select(F.struct("*").alias("row"), F.col("source").alias("from"), key.alias("key"), word_count("text").alias("size"))
    times = F.col("full") + F.coalesce(F.col("key") <= F.col("last"), F.lit(False)).cast("long")
    return join_groups(rows, budgets, {"from": "of"}, F.col("key")).select(
        *(F.col("row")[c].alias(c) for c in documents.columns if c not in added),
        "size", "source_size", "target", times.alias("times"),
    )
