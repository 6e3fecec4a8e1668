"""Shared pieces of the retail plans.

The calendar dimension holds one row per day, so any slice of it is small and is
broadcast explicitly; its size is bounded by the number of days, not by the data.
Every other join is left to the planner: adaptive execution broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides (splitting skewed partitions).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(17,2)"


def days(date_dim: DataFrame, cond: Column, *cols: str) -> DataFrame:
    """Calendar rows matching ``cond`` (key ``d_date_sk`` plus ``cols``), broadcast."""
    return F.broadcast(date_dim.where(cond).select("d_date_sk", *cols))


def sold_in(fact: DataFrame, date_key: str, calendar: DataFrame) -> DataFrame:
    """Fact rows whose date key matches a calendar row; null keys drop out."""
    return fact.join(calendar, fact[date_key] == calendar["d_date_sk"], "inner").drop("d_date_sk")


def item_sums(sales: DataFrame, items: DataFrame, item_key: str, amounts: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """``amounts`` summed per item (and ``by``), then the item's columns.

    Summing first makes a hot item one row a group before the join shuffles anything.
    """
    sums = sales.groupBy(item_key, *by).agg(*[F.sum(a).cast(MONEY).alias(a) for a in amounts])
    return sums.join(items, sums[item_key] == items["i_item_sk"])


def dec(text: str) -> Column:
    """An exact decimal literal (never a double)."""
    return F.lit(Decimal(text))


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


# Column names of one sales channel: customer key, item key, sold date key,
# quantity, amount paid, profit.
CHANNELS = {
    "store": ("ss_customer_sk", "ss_item_sk", "ss_sold_date_sk", "ss_quantity", "ss_net_paid", "ss_net_profit"),
    "catalog": ("cs_bill_customer_sk", "cs_item_sk", "cs_sold_date_sk", "cs_quantity", "cs_net_paid", "cs_net_profit"),
    "web": ("ws_bill_customer_sk", "ws_item_sk", "ws_sold_date_sk", "ws_quantity", "ws_net_paid", "ws_net_profit"),
}


def channel_rows(wh, channel: str) -> DataFrame:
    """One channel's sales with common column names."""
    cust, item, date, qty, paid, profit = CHANNELS[channel]
    fact = {"store": wh.store_sales, "catalog": wh.catalog_sales, "web": wh.web_sales}[channel]
    return fact.select(
        F.col(cust).alias("customer_sk"),
        F.col(item).alias("item_sk"),
        F.col(date).alias("date_sk"),
        F.col(qty).alias("quantity"),
        F.col(paid).alias("net_paid"),
        F.col(profit).alias("net_profit"),
    )
