"""Web sales that follow a visit to a store within some days: a join on a range of dates.

Joining on the customer alone would pair all of a customer's visits with all of their purchases.
Dates are therefore cut into spans as long as the range, so that a sale can only follow visits of its
own span or the one before, and both sides are shuffled by customer and span.  A customer's visits to
a store are gathered per span, at most one a day, so a sale meets each store once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.tables import Warehouse


def sales_after_visits(visits: DataFrame, sales: DataFrame, days: int = 30) -> DataFrame:
    """``sales`` rows once for every store that their customer visited 1 to ``days`` days before.

    ``visits`` has ``customer``, ``store`` and ``day``, a whole number; ``sales`` has ``customer``,
    ``day`` and any other columns but ``store``, ``span`` and ``visited``.
    """
    span = F.floor(F.col("day") / days)
    visits = visits.select("customer", "store", F.col("day").alias("visited"), F.explode(F.array(span, span + 1)).alias("span"))
    visited = visits.groupBy("customer", "span", "store").agg(F.collect_set("visited").alias("visited"))
    pairs = sales.withColumn("span", span).join(visited, ["customer", "span"])
    return pairs.where(F.exists("visited", lambda day: (day < F.col("day")) & (F.col("day") <= day + days))).drop("visited", "span")


def web_sales_after_store_visit(spark: SparkSession, root: str) -> DataFrame:
    """Per store: web sales within 30 days of a visit, their customers and revenue."""
    w = Warehouse(spark, root)
    days = w.date_dim.select(F.col("d_date_sk").alias("date_sk"), F.unix_date("d_date").alias("day"))
    visits = w.store_sales.where("ss_customer_sk is not null and ss_store_sk is not null").join(days, F.col("ss_sold_date_sk") == F.col("date_sk"))
    sales = w.web_sales.where("ws_bill_customer_sk is not null").join(days, F.col("ws_sold_date_sk") == F.col("date_sk"))
    followed = sales_after_visits(
        visits.select(F.col("ss_customer_sk").alias("customer"), F.col("ss_store_sk").alias("store"), "day"),
        sales.select(F.col("ws_bill_customer_sk").alias("customer"), "day", "ws_net_paid"),
    )
    # Counting per customer first keeps the second grouping small and needs no set of customers.
    per_customer = followed.groupBy("store", "customer").agg(F.count("*").alias("sales"), F.sum("ws_net_paid").alias("paid"))
    return per_customer.groupBy(F.col("store").alias("ss_store_sk")).agg(
        F.sum("sales").alias("web_sales"), F.count("*").alias("customers"), F.sum("paid").cast("decimal(17,2)").alias("revenue")
    )


WEB_SALES_AFTER_STORE_VISIT_SQL = """
WITH v AS (SELECT DISTINCT ss_customer_sk AS customer, ss_store_sk, d_date FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
           WHERE ss_customer_sk IS NOT NULL AND ss_store_sk IS NOT NULL),
s AS (SELECT row_number() OVER () AS sale, ws_bill_customer_sk AS customer, d_date, ws_net_paid
      FROM ds_web_sales JOIN ds_date_dim ON ws_sold_date_sk = d_date_sk WHERE ws_bill_customer_sk IS NOT NULL),
f AS (SELECT DISTINCT ss_store_sk, sale, customer, ws_net_paid FROM s JOIN v USING (customer) WHERE s.d_date - v.d_date BETWEEN 1 AND 30)
SELECT ss_store_sk, count(*) AS web_sales, count(DISTINCT customer) AS customers, sum(ws_net_paid)::DECIMAL(17, 2) AS revenue
FROM f GROUP BY ss_store_sk
"""
