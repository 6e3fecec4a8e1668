"""Items that customers buy together, for placement and recommendations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.tables import load_table


def items_together(sales: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of items that at least ``min_share`` of all tickets hold, with their lift.

    Lift is how many times more tickets hold both than would by chance.  An item on fewer tickets
    cannot be in such a pair, so its lines go before any pair is formed.
    """
    lines = sales.select(F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item")).distinct()
    total = sales.agg(F.count_distinct("ss_ticket_number")).scalar()
    often = F.col("tickets") >= F.lit(Decimal(str(min_share))) * total
    items = lines.groupBy("item").agg(F.count("*").alias("tickets")).where(often)

    baskets = lines.join(items, "item").groupBy("ticket").agg(F.array_sort(F.collect_list("item")).alias("items"))
    later = F.transform("items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    pairs = baskets.select(F.inline(F.flatten(later))).groupBy("item_a", "item_b").agg(F.count("*").alias("tickets")).where(often)

    first, second = (items.select(F.col("item").alias(f"item_{x}"), F.col("tickets").cast("double").alias(f"with_{x}")) for x in "ab")
    lift = F.col("tickets") * total.cast("double") / (F.col("with_a") * F.col("with_b"))
    return pairs.join(first, "item_a").join(second, "item_b").select("item_a", "item_b", "tickets", lift.alias("lift"))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Item pairs over all store tickets."""
    return items_together(load_table(spark, root, "ds_store_sales"))


ITEM_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM ds_store_sales),
n AS (SELECT count(DISTINCT t) AS n FROM l),
c AS (SELECT i, count(*) AS tickets FROM l GROUP BY i),
p AS (SELECT a.i AS item_a, b.i AS item_b, count(*) AS tickets FROM l a JOIN l b ON a.t = b.t AND a.i < b.i GROUP BY ALL)
SELECT item_a, item_b, p.tickets, p.tickets::DOUBLE * n / (a.tickets * b.tickets) AS lift
FROM p JOIN c a ON a.i = item_a JOIN c b ON b.i = item_b, n WHERE p.tickets * 1000 >= n
"""
