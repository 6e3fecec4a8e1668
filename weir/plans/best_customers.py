"""The best-customer workload: one month's catalog and web sales of frequently sold
items to the best store customers.

1. Frequent items sold more than ``min_count`` times in store on one date within
   the years.
2. Each customer key's store spend (quantity x sales price), all time and within
   the years; the peak is the largest spend within the years.
3. Best customers spend more than ``share`` x peak over all time.
4. Catalog and web sales of the month are joined to both sets, which are distinct, so
   a sale counts once however many dates make its item frequent.  Inner joins keep the
   month's filter below every shuffle, where semi joins would be pushed under it.

The customer spends are one grouped pass over store sales.  They are stored in the shared
checkpoint folder, and both the peak and the best customers are read from there.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.plans.common import days, sold_in
from weir.session import checkpoint_root
from weir.tables import Warehouse


@dataclass(frozen=True)
class BestCustomerParams:
    first_year: int = 2000
    last_year: int = 2003
    min_count: int = 4
    share: str = "0.5"
    year: int = 2000
    month: int = 2


def _frequent_pairs(wh: Warehouse, min_count: int, years: tuple[int, int]) -> DataFrame:
    """(item, date, count) with more than ``min_count`` store sales, repeats included."""
    rows = sold_in(
        wh.store_sales.select("ss_item_sk", "ss_sold_date_sk"),
        "ss_sold_date_sk",
        days(wh.date_dim, F.col("d_year").between(*years), "d_date"),
    )
    return (
        rows.groupBy(F.col("ss_item_sk").alias("i_item_sk"), "d_date")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > min_count)
    )


def frequent_item_dates(spark: SparkSession, root: str, min_count: int = 4, years: tuple[int, int] = (2000, 2003)) -> DataFrame:
    """(item, date) pairs with more than min_count store sales, repeats counted."""
    return _frequent_pairs(Warehouse(spark, root), min_count, years)


FREQUENT_ITEM_DATES_SQL = """
SELECT ss_item_sk AS i_item_sk, d_date, count(*) AS cnt
FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
WHERE d_year BETWEEN 2000 AND 2003 GROUP BY ss_item_sk, d_date HAVING count(*) > 4
"""


def _frequent_items(wh: Warehouse, p: BestCustomerParams) -> DataFrame:
    pairs = _frequent_pairs(wh, p.min_count, (p.first_year, p.last_year))
    return pairs.select(F.col("i_item_sk").alias("item_sk")).distinct()


def _best_customers(wh: Warehouse, p: BestCustomerParams) -> DataFrame:
    in_years = F.broadcast(
        wh.date_dim.where(F.col("d_year").between(p.first_year, p.last_year)).select(F.col("d_date_sk").alias("year_sk"))
    )
    ss = wh.store_sales.where(F.col("ss_customer_sk").isNotNull()).select(
        "ss_customer_sk", "ss_sold_date_sk", (F.col("ss_quantity") * F.col("ss_sales_price")).alias("spend")
    )
    marked = ss.join(in_years, ss["ss_sold_date_sk"] == in_years["year_sk"], "left")
    spends = marked.groupBy(F.col("ss_customer_sk").alias("customer_sk")).agg(
        F.sum("spend").alias("spend_all"),
        F.sum(F.when(F.col("year_sk").isNotNull(), F.col("spend"))).alias("spend_years"),
    )
    checkpoint_root(wh.spark)
    spends = spends.checkpoint()
    peak = spends.agg(F.max("spend_years")).scalar()
    return spends.where(F.col("spend_all") > F.lit(Decimal(p.share)) * peak).select("customer_sk")


def _month_rows(wh: Warehouse, p: BestCustomerParams, channel: str) -> DataFrame:
    pre = {"catalog": "cs", "web": "ws"}[channel]
    fact = wh.catalog_sales if channel == "catalog" else wh.web_sales
    rows = fact.select(
        F.lit(channel).alias("channel"),
        F.col(f"{pre}_item_sk").alias("item_sk"),
        F.col(f"{pre}_bill_customer_sk").alias("customer_sk"),
        F.col(f"{pre}_sold_date_sk").alias("date_sk"),
        (F.col(f"{pre}_quantity") * F.col(f"{pre}_list_price")).alias("sales"),
    )
    cal = days(wh.date_dim, (F.col("d_year") == p.year) & (F.col("d_moy") == p.month))
    return sold_in(rows, "date_sk", cal)


def best_customer_month_sales(wh: Warehouse, p: BestCustomerParams) -> DataFrame:
    """Catalog and web sales of the month (tagged by channel) of frequent items to
    best customers.  Both channels are stacked first, so the frequent-item and
    best-customer sets are each built once."""
    month = _month_rows(wh, p, "catalog").unionByName(_month_rows(wh, p, "web"))
    return month.join(_frequent_items(wh, p), "item_sk").join(_best_customers(wh, p), "customer_sk")


def best_customer_sales(spark: SparkSession, root: str, params: BestCustomerParams = BestCustomerParams()) -> DataFrame:
    """Total catalog plus web sales of the month to best customers of frequent items."""
    sales = best_customer_month_sales(Warehouse(spark, root), params)
    return sales.agg(F.sum("sales").cast("decimal(28,2)").alias("total"))


def best_customer_breakdown(
    spark: SparkSession, root: str, params: BestCustomerParams = BestCustomerParams(), top: int = 100
) -> DataFrame:
    """The same sales per customer name within each channel, first rows by name and sales."""
    wh = Warehouse(spark, root)
    per_customer = (
        best_customer_month_sales(wh, params)
        .groupBy("channel", "customer_sk")
        .agg(F.sum("sales").cast("decimal(28,2)").alias("sales"))
    )
    names = wh.customer.select("c_customer_sk", "c_last_name", "c_first_name")
    labelled = per_customer.join(names, per_customer["customer_sk"] == names["c_customer_sk"]).select(
        "c_last_name", "c_first_name", "sales"
    )
    return labelled.orderBy(
        F.asc_nulls_first("c_last_name"), F.asc_nulls_first("c_first_name"), F.asc_nulls_first("sales")
    ).limit(top)


_BEST_CUSTOMER_CTES = """
WITH freq AS (
  SELECT DISTINCT ss_item_sk AS item_sk FROM (
    SELECT ss_item_sk, d_date FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
    WHERE d_year BETWEEN 2000 AND 2003 GROUP BY ss_item_sk, d_date HAVING count(*) > 4)),
spend AS (
  SELECT ss_customer_sk AS customer_sk, sum(ss_quantity * ss_sales_price) AS spend_all
  FROM ds_store_sales WHERE ss_customer_sk IS NOT NULL GROUP BY ss_customer_sk),
peak AS (
  SELECT max(s) AS peak FROM (
    SELECT sum(ss_quantity * ss_sales_price) AS s FROM ds_store_sales
    JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
    WHERE d_year BETWEEN 2000 AND 2003 AND ss_customer_sk IS NOT NULL GROUP BY ss_customer_sk)),
best AS (SELECT customer_sk FROM spend, peak WHERE spend_all > 0.5 * peak),
month AS (SELECT d_date_sk FROM ds_date_dim WHERE d_year = 2000 AND d_moy = 2),
cs AS (
  SELECT cs_bill_customer_sk AS customer_sk, cs_quantity * cs_list_price AS sales FROM ds_catalog_sales
  JOIN month ON cs_sold_date_sk = d_date_sk
  WHERE cs_item_sk IN (SELECT item_sk FROM freq) AND cs_bill_customer_sk IN (SELECT customer_sk FROM best)),
ws AS (
  SELECT ws_bill_customer_sk AS customer_sk, ws_quantity * ws_list_price AS sales FROM ds_web_sales
  JOIN month ON ws_sold_date_sk = d_date_sk
  WHERE ws_item_sk IN (SELECT item_sk FROM freq) AND ws_bill_customer_sk IN (SELECT customer_sk FROM best))
"""

BEST_CUSTOMER_MONTH_TOTAL_SQL = _BEST_CUSTOMER_CTES + """
SELECT sum(sales)::DECIMAL(28,2) AS total FROM (SELECT sales FROM cs UNION ALL SELECT sales FROM ws)
"""

BEST_CUSTOMER_BREAKDOWN_SQL = _BEST_CUSTOMER_CTES + """
SELECT c_last_name, c_first_name, sales FROM (
  SELECT customer_sk, sum(sales)::DECIMAL(28,2) AS sales FROM cs GROUP BY customer_sk
  UNION ALL SELECT customer_sk, sum(sales)::DECIMAL(28,2) FROM ws GROUP BY customer_sk) t
JOIN ds_customer ON customer_sk = c_customer_sk
ORDER BY c_last_name NULLS FIRST, c_first_name NULLS FIRST, sales NULLS FIRST LIMIT 100
"""
