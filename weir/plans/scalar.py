"""Retail queries centred on scalar functions: text labels, date ranges, decimal math."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.plans.common import MONEY, days, item_sums, sold_in, zero_money
from weir.tables import Warehouse


def customer_labels(spark: SparkSession, root: str) -> DataFrame:
    """'Last, First' display names and upper-case initials for every customer.

    Name parts are kept verbatim in the label (a null part reads as empty); the
    initials take the first character of each trimmed part.
    """
    wh = Warehouse(spark, root)
    first, last = F.col("c_first_name"), F.col("c_last_name")

    def initial(part):
        return F.upper(F.substring(F.trim(F.coalesce(part, F.lit(""))), 1, 1))

    return wh.customer.select(
        "c_customer_sk",
        "c_customer_id",
        F.concat(F.coalesce(last, F.lit("")), F.lit(", "), F.coalesce(first, F.lit(""))).alias("customername"),
        F.concat(initial(first), initial(last)).alias("initials"),
    )


CUSTOMER_DISPLAY_LABELS_SQL = """
SELECT c_customer_sk, c_customer_id,
       coalesce(c_last_name, '') || ', ' || coalesce(c_first_name, '') AS customername,
       upper(left(trim(coalesce(c_first_name, '')), 1)) || upper(left(trim(coalesce(c_last_name, '')), 1)) AS initials
FROM ds_customer
"""


def sales_around_date(spark: SparkSession, root: str, reference: str = "2000-03-11", span_days: int = 30) -> DataFrame:
    """Store revenue per item in the span before and the span from a reference date."""
    wh = Warehouse(spark, root)
    ref = F.to_date(F.lit(reference))
    window = F.col("d_date").between(F.date_sub(ref, span_days), F.date_add(ref, span_days))
    cal = days(wh.date_dim, window, "d_date")
    rows = sold_in(wh.store_sales.select("ss_item_sk", "ss_net_paid", "ss_sold_date_sk"), "ss_sold_date_sk", cal)
    before = F.col("d_date") < ref
    return rows.groupBy(F.col("ss_item_sk").alias("i_item_sk")).agg(
        F.coalesce(F.sum(F.when(before, F.col("ss_net_paid"))), zero_money()).alias("sales_before"),
        F.coalesce(F.sum(F.when(~before, F.col("ss_net_paid"))), zero_money()).alias("sales_after"),
    )


SALES_AROUND_REFERENCE_DATE_SQL = """
SELECT ss_item_sk AS i_item_sk,
       coalesce(sum(ss_net_paid) FILTER (WHERE d_date < DATE '2000-03-11'), 0.00)::DECIMAL(17,2) AS sales_before,
       coalesce(sum(ss_net_paid) FILTER (WHERE d_date >= DATE '2000-03-11'), 0.00)::DECIMAL(17,2) AS sales_after
FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
WHERE d_date BETWEEN DATE '2000-02-10' AND DATE '2000-04-10'
GROUP BY ss_item_sk
"""


def category_margin(spark: SparkSession, root: str, year: int = 2002) -> DataFrame:
    """Amount paid, profit and exact margin (4 places, half up) per item category."""
    wh = Warehouse(spark, root)
    rows = sold_in(
        wh.store_sales.select("ss_item_sk", "ss_net_paid", "ss_net_profit", "ss_sold_date_sk"),
        "ss_sold_date_sk",
        days(wh.date_dim, F.col("d_year") == year),
    )
    items = wh.item.select("i_item_sk", "i_category")
    totals = (
        item_sums(rows, items, "ss_item_sk", ["ss_net_paid", "ss_net_profit"])
        .groupBy("i_category")
        .agg(F.sum("ss_net_paid").cast(MONEY).alias("total_paid"), F.sum("ss_net_profit").cast(MONEY).alias("total_profit"))
    )
    paid, profit = F.col("total_paid"), F.col("total_profit")
    margin = F.when(paid != 0, F.round(profit / paid, 4)).cast("decimal(38,4)")
    return totals.select("i_category", "total_paid", "total_profit", margin.alias("margin"))


CATEGORY_PROFIT_MARGIN_SQL = """
SELECT i_category, sum(ss_net_paid)::DECIMAL(17,2) AS total_paid, sum(ss_net_profit)::DECIMAL(17,2) AS total_profit,
       CASE WHEN sum(ss_net_paid) <> 0
            THEN round(sum(ss_net_profit)::DECIMAL(38,10) / sum(ss_net_paid), 4)::DECIMAL(38,4) END AS margin
FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
JOIN ds_item ON ss_item_sk = i_item_sk
WHERE d_year = 2002 GROUP BY i_category
"""
