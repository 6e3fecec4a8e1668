"""Retail queries built on set operations over the three sales channels.

Each channel is reduced to its distinct keys first.  Intersections and
differences of the channels' sets are then computed in one grouping: the tagged
rows of all channels are grouped by the key and the channels present are kept as
a bit mask (all bits: in every channel; only the store bit: store only).  Grouping
treats nulls as equal, as set semantics require, and replaces the chain of
null-safe semi or anti joins and distincts that INTERSECT and EXCEPT plan into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.plans.common import channel_rows, days, sold_in
from weir.tables import Warehouse


def in_channels(sets: list[DataFrame], keys: list[str], want: int) -> DataFrame:
    """Distinct keys whose set of containing inputs, as a bit mask (input i sets
    bit i), equals ``want``: all bits for an intersection, one bit for the keys
    found only in that input."""
    tagged = reduce(
        DataFrame.unionByName, [df.select(*keys, F.lit(1 << i).alias("_bit")) for i, df in enumerate(sets)]
    )
    return tagged.groupBy(*keys).agg(F.bit_or("_bit").alias("_mask")).where(F.col("_mask") == want).select(*keys)


def item_sales_all_channels(spark: SparkSession, root: str, year: int = 2003) -> DataFrame:
    """Lines, quantity and amount paid per item over all three channels stacked."""
    wh = Warehouse(spark, root)
    stacked = reduce(
        DataFrame.unionByName,
        [channel_rows(wh, ch).select("item_sk", "quantity", "net_paid", "date_sk") for ch in ("store", "catalog", "web")],
    )
    rows = sold_in(stacked, "date_sk", days(wh.date_dim, F.col("d_year") == year))
    return rows.groupBy(F.col("item_sk").alias("i_item_sk")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("net_paid").alias("net_paid"),
    )


ITEM_SALES_ALL_CHANNELS_SQL = """
WITH u AS (
  SELECT ss_item_sk AS i, ss_quantity AS q, ss_net_paid AS p, ss_sold_date_sk AS d FROM ds_store_sales
  UNION ALL SELECT cs_item_sk, cs_quantity, cs_net_paid, cs_sold_date_sk FROM ds_catalog_sales
  UNION ALL SELECT ws_item_sk, ws_quantity, ws_net_paid, ws_sold_date_sk FROM ds_web_sales)
SELECT i AS i_item_sk, count(*) AS lines, sum(q)::BIGINT AS quantity, sum(p)::DECIMAL(17,2) AS net_paid
FROM u JOIN ds_date_dim ON d = d_date_sk WHERE d_year = 2003 GROUP BY i
"""


def buyers_any_channel(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Distinct customer keys that bought through any channel in a year."""
    wh = Warehouse(spark, root)
    cal = days(wh.date_dim, F.col("d_year") == year)
    keys = [
        sold_in(channel_rows(wh, ch).select("customer_sk", "date_sk"), "date_sk", cal).select("customer_sk")
        for ch in ("store", "catalog", "web")
    ]
    return reduce(DataFrame.unionByName, keys).where(F.col("customer_sk").isNotNull()).distinct()


BUYERS_IN_ANY_CHANNEL_SQL = """
WITH p AS (SELECT d_date_sk FROM ds_date_dim WHERE d_year = 2000)
SELECT ss_customer_sk AS customer_sk FROM ds_store_sales JOIN p ON ss_sold_date_sk = d_date_sk WHERE ss_customer_sk IS NOT NULL
UNION SELECT cs_bill_customer_sk FROM ds_catalog_sales JOIN p ON cs_sold_date_sk = d_date_sk WHERE cs_bill_customer_sk IS NOT NULL
UNION SELECT ws_bill_customer_sk FROM ds_web_sales JOIN p ON ws_sold_date_sk = d_date_sk WHERE ws_bill_customer_sk IS NOT NULL
"""


def cross_channel_item_classes(spark: SparkSession, root: str, first_year: int = 1999, last_year: int = 2001) -> DataFrame:
    """Brand, class and category triples of items sold in all three channels."""
    wh = Warehouse(spark, root)
    cal = days(wh.date_dim, F.col("d_year").between(first_year, last_year))
    items = wh.item.select("i_item_sk", "i_brand_id", "i_class_id", "i_category_id")

    def triples(channel: str) -> DataFrame:
        sold = sold_in(channel_rows(wh, channel).select("item_sk", "date_sk"), "date_sk", cal).select("item_sk").distinct()
        return sold.join(items, sold["item_sk"] == items["i_item_sk"]).select(
            "i_brand_id", "i_class_id", "i_category_id"
        )

    return in_channels(
        [triples(ch) for ch in ("store", "catalog", "web")], ["i_brand_id", "i_class_id", "i_category_id"], want=0b111
    )


ITEM_CLASSES_IN_ALL_CHANNELS_SQL = """
WITH p AS (SELECT d_date_sk FROM ds_date_dim WHERE d_year BETWEEN 1999 AND 2001)
SELECT i_brand_id, i_class_id, i_category_id FROM ds_store_sales JOIN p ON ss_sold_date_sk = d_date_sk JOIN ds_item ON ss_item_sk = i_item_sk
INTERSECT SELECT i_brand_id, i_class_id, i_category_id FROM ds_catalog_sales JOIN p ON cs_sold_date_sk = d_date_sk JOIN ds_item ON cs_item_sk = i_item_sk
INTERSECT SELECT i_brand_id, i_class_id, i_category_id FROM ds_web_sales JOIN p ON ws_sold_date_sk = d_date_sk JOIN ds_item ON ws_item_sk = i_item_sk
"""


def store_only_name_dates(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """(last name, first name, date) triples of store sales absent from both other channels."""
    wh = Warehouse(spark, root)
    cal = days(wh.date_dim, F.col("d_year") == year, "d_date")
    cust = wh.customer.select("c_customer_sk", "c_last_name", "c_first_name")

    def triples(channel: str) -> DataFrame:
        keys = (
            sold_in(channel_rows(wh, channel).select("customer_sk", "date_sk"), "date_sk", cal)
            .select("customer_sk", "d_date")
            .distinct()
        )
        return keys.join(cust, keys["customer_sk"] == cust["c_customer_sk"]).select(
            "c_last_name", "c_first_name", "d_date"
        )

    return in_channels(
        [triples(ch) for ch in ("store", "catalog", "web")], ["c_last_name", "c_first_name", "d_date"], want=0b001
    )


STORE_ONLY_NAME_DATES_SQL = """
WITH p AS (SELECT d_date_sk, d_date FROM ds_date_dim WHERE d_year = 2000)
SELECT c_last_name, c_first_name, d_date FROM ds_store_sales JOIN p ON ss_sold_date_sk = d_date_sk JOIN ds_customer ON ss_customer_sk = c_customer_sk
EXCEPT SELECT c_last_name, c_first_name, d_date FROM ds_catalog_sales JOIN p ON cs_sold_date_sk = d_date_sk JOIN ds_customer ON cs_bill_customer_sk = c_customer_sk
EXCEPT SELECT c_last_name, c_first_name, d_date FROM ds_web_sales JOIN p ON ws_sold_date_sk = d_date_sk JOIN ds_customer ON ws_bill_customer_sk = c_customer_sk
"""
