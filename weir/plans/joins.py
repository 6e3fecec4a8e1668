"""Retail queries built around joins: star, outer, semi, anti and self joins.

Each function takes the session and the folder holding the retail tables and
returns a lazy DataFrame.  Facts are pre-aggregated on their join keys before
two large sides meet, so a hot customer or item becomes one row before any
shuffle join and no query ever emits all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.plans.common import MONEY, channel_rows, days, dec, item_sums, sold_in, zero_money
from weir.tables import Warehouse


def compound_filter_sales(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    """Store sales of a year in any of three price/quantity/profit bands.

    The OR-of-ANDs predicate is evaluated with SQL three-valued logic: a null in
    one branch fails that branch only.  Literals are exact decimals.
    """
    wh = Warehouse(spark, root)
    price, qty, profit = F.col("ss_sales_price"), F.col("ss_quantity"), F.col("ss_net_profit")
    band = (
        (price.between(dec("10.00"), dec("50.00")) & qty.between(1, 20))
        | (price.between(dec("50.01"), dec("100.00")) & qty.between(21, 40))
        | ((price > dec("100.00")) & profit.between(dec("1000.00"), dec("5000.00")))
    )
    sales = wh.store_sales.select("ss_sold_date_sk", "ss_sales_price", "ss_quantity", "ss_net_profit", "ss_net_paid")
    rows = sold_in(sales.where(band), "ss_sold_date_sk", days(wh.date_dim, F.col("d_year") == year))
    return rows.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ss_quantity").alias("quantity"),
        F.sum("ss_net_paid").alias("net_paid"),
    )


STORE_SALES_IN_BANDS_SQL = """
SELECT count(*) AS lines, sum(ss_quantity)::BIGINT AS quantity, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
WHERE d_year = 2001 AND (
  (ss_sales_price BETWEEN 10.00 AND 50.00 AND ss_quantity BETWEEN 1 AND 20)
  OR (ss_sales_price BETWEEN 50.01 AND 100.00 AND ss_quantity BETWEEN 21 AND 40)
  OR (ss_sales_price > 100.00 AND ss_net_profit BETWEEN 1000.00 AND 5000.00))
"""


def brand_revenue_star_join(spark: SparkSession, root: str, month: int = 11, category: str = "Music") -> DataFrame:
    """Store revenue per year and brand for one month of the year and one category."""
    wh = Warehouse(spark, root)
    items = wh.item.where(F.col("i_category") == category).select("i_item_sk", "i_brand_id", "i_brand")
    sales = sold_in(
        wh.store_sales.select("ss_sold_date_sk", "ss_item_sk", "ss_net_paid"),
        "ss_sold_date_sk",
        days(wh.date_dim, F.col("d_moy") == month, "d_year"),
    )
    joined = item_sums(sales, items, "ss_item_sk", ["ss_net_paid"], by=("d_year",))
    return joined.groupBy("d_year", "i_brand_id", "i_brand").agg(F.sum("ss_net_paid").cast(MONEY).alias("revenue"))


NOVEMBER_MUSIC_BRAND_REVENUE_SQL = """
SELECT d_year, i_brand_id, i_brand, sum(ss_net_paid)::DECIMAL(17,2) AS revenue
FROM ds_store_sales
JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
JOIN ds_item ON ss_item_sk = i_item_sk
WHERE d_moy = 11 AND i_category = 'Music'
GROUP BY d_year, i_brand_id, i_brand
"""


def store_catalog_repeat_buyers(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    """Items bought in store in Q1 and again by catalog by the same customer in Q1-Q3.

    Every store sale pairs with every catalog sale of the same (customer, item).
    Instead of materialising those pairs, each side is first reduced to a count and
    a quantity sum per (customer, item); the pair count is the product of counts
    and each side's quantity over pairs is its sum times the other side's count.
    """
    wh = Warehouse(spark, root)
    store = sold_in(
        wh.store_sales.select("ss_customer_sk", "ss_item_sk", "ss_quantity", "ss_sold_date_sk"),
        "ss_sold_date_sk",
        days(wh.date_dim, (F.col("d_year") == year) & (F.col("d_qoy") == 1)),
    )
    catalog = sold_in(
        wh.catalog_sales.select("cs_bill_customer_sk", "cs_item_sk", "cs_quantity", "cs_sold_date_sk"),
        "cs_sold_date_sk",
        days(wh.date_dim, (F.col("d_year") == year) & F.col("d_qoy").between(1, 3)),
    )
    s = (
        store.where(F.col("ss_customer_sk").isNotNull())
        .groupBy(F.col("ss_customer_sk").alias("customer_sk"), F.col("ss_item_sk").alias("item_sk"))
        .agg(F.count(F.lit(1)).alias("s_rows"), F.sum("ss_quantity").alias("s_qty"))
    )
    c = (
        catalog.where(F.col("cs_bill_customer_sk").isNotNull())
        .groupBy(F.col("cs_bill_customer_sk").alias("customer_sk"), F.col("cs_item_sk").alias("item_sk"))
        .agg(F.count(F.lit(1)).alias("c_rows"), F.sum("cs_quantity").alias("c_qty"))
    )
    both = s.join(c, ["customer_sk", "item_sk"])
    return both.groupBy(F.col("item_sk").alias("i_item_sk")).agg(
        F.sum(F.col("s_rows") * F.col("c_rows")).alias("pairs"),
        F.sum(F.col("s_qty") * F.col("c_rows")).alias("store_quantity"),
        F.sum(F.col("c_qty") * F.col("s_rows")).alias("catalog_quantity"),
    )


STORE_THEN_CATALOG_PAIRS_SQL = """
WITH s AS (
  SELECT ss_customer_sk, ss_item_sk, ss_quantity FROM ds_store_sales
  JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk WHERE d_year = 2001 AND d_qoy = 1),
c AS (
  SELECT cs_bill_customer_sk, cs_item_sk, cs_quantity FROM ds_catalog_sales
  JOIN ds_date_dim ON cs_sold_date_sk = d_date_sk WHERE d_year = 2001 AND d_qoy BETWEEN 1 AND 3)
SELECT ss_item_sk AS i_item_sk, count(*) AS pairs,
       sum(ss_quantity)::BIGINT AS store_quantity, sum(cs_quantity)::BIGINT AS catalog_quantity
FROM s JOIN c ON ss_customer_sk = cs_bill_customer_sk AND ss_item_sk = cs_item_sk
GROUP BY ss_item_sk
"""


def item_web_sales_left_join(spark: SparkSession, root: str, category: str = "Electronics", year: int = 2002) -> DataFrame:
    """Every item version of a category with its web sales of a year, zero if none."""
    wh = Warehouse(spark, root)
    web = sold_in(
        wh.web_sales.select("ws_item_sk", "ws_net_paid", "ws_sold_date_sk"),
        "ws_sold_date_sk",
        days(wh.date_dim, F.col("d_year") == year),
    )
    per_item = web.groupBy("ws_item_sk").agg(
        F.count(F.lit(1)).alias("web_lines"), F.sum("ws_net_paid").alias("web_net_paid")
    )
    items = wh.item.where(F.col("i_category") == category).select("i_item_sk")
    joined = items.join(per_item, items["i_item_sk"] == per_item["ws_item_sk"], "left")
    return joined.select(
        "i_item_sk",
        F.coalesce("web_lines", F.lit(0).cast("long")).alias("web_lines"),
        F.coalesce("web_net_paid", zero_money()).alias("web_net_paid"),
    )


ELECTRONICS_WEB_SALES_SQL = """
WITH w AS (
  SELECT ws_item_sk, count(*) AS n, sum(ws_net_paid) AS paid FROM ds_web_sales
  JOIN ds_date_dim ON ws_sold_date_sk = d_date_sk WHERE d_year = 2002 GROUP BY ws_item_sk)
SELECT i_item_sk, coalesce(n, 0) AS web_lines, coalesce(paid, 0.00)::DECIMAL(17,2) AS web_net_paid
FROM ds_item LEFT JOIN w ON ws_item_sk = i_item_sk WHERE i_category = 'Electronics'
"""


def channel_overlap_full_join(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Customer-item pairs bought only in store, only by catalog, or in both.

    Both sides are made distinct on (customer, item) first; the full outer join
    then reuses that hash partitioning, so the plan has one shuffle per side.
    """
    wh = Warehouse(spark, root)
    cal = days(wh.date_dim, F.col("d_year") == year)
    store = (
        sold_in(wh.store_sales.select("ss_customer_sk", "ss_item_sk", "ss_sold_date_sk"), "ss_sold_date_sk", cal)
        .where(F.col("ss_customer_sk").isNotNull())
        .select(F.col("ss_customer_sk").alias("customer_sk"), F.col("ss_item_sk").alias("item_sk"))
        .distinct()
        .withColumn("in_store", F.lit(True))
    )
    catalog = (
        sold_in(wh.catalog_sales.select("cs_bill_customer_sk", "cs_item_sk", "cs_sold_date_sk"), "cs_sold_date_sk", cal)
        .where(F.col("cs_bill_customer_sk").isNotNull())
        .select(F.col("cs_bill_customer_sk").alias("customer_sk"), F.col("cs_item_sk").alias("item_sk"))
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    pairs = store.join(catalog, ["customer_sk", "item_sk"], "full")
    s, c = F.col("in_store").isNotNull(), F.col("in_catalog").isNotNull()
    return pairs.agg(
        F.count(F.when(s & ~c, 1)).alias("store_only"),
        F.count(F.when(c & ~s, 1)).alias("catalog_only"),
        F.count(F.when(s & c, 1)).alias("both"),
    )


STORE_CATALOG_PAIR_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT ss_customer_sk AS c, ss_item_sk AS i FROM ds_store_sales
           JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk WHERE d_year = 2000 AND ss_customer_sk IS NOT NULL),
k AS (SELECT DISTINCT cs_bill_customer_sk AS c, cs_item_sk AS i FROM ds_catalog_sales
           JOIN ds_date_dim ON cs_sold_date_sk = d_date_sk WHERE d_year = 2000 AND cs_bill_customer_sk IS NOT NULL)
SELECT count(*) FILTER (WHERE k.c IS NULL) AS store_only,
       count(*) FILTER (WHERE s.c IS NULL) AS catalog_only,
       count(*) FILTER (WHERE s.c IS NOT NULL AND k.c IS NOT NULL) AS both
FROM s FULL OUTER JOIN k ON s.c = k.c AND s.i = k.i
"""


def _buyer_keys(wh: Warehouse, channel: str, calendar: DataFrame) -> DataFrame:
    """Distinct non-null customer keys of a channel's sales on the calendar rows."""
    rows = channel_rows(wh, channel).select("customer_sk", "date_sk")
    return (
        sold_in(rows, "date_sk", calendar)
        .where(F.col("customer_sk").isNotNull())
        .select("customer_sk")
        .distinct()
    )


def multi_channel_buyers_semi_join(spark: SparkSession, root: str, year: int = 2002, quarter: int = 1) -> DataFrame:
    """Customers who bought in store and also on the web or by catalog in one quarter."""
    wh = Warehouse(spark, root)
    cal = days(wh.date_dim, (F.col("d_year") == year) & (F.col("d_qoy") == quarter))
    store = _buyer_keys(wh, "store", cal)
    other = _buyer_keys(wh, "web", cal).unionByName(_buyer_keys(wh, "catalog", cal))
    cust = wh.customer.select("c_customer_sk", "c_customer_id")
    return cust.join(store, cust["c_customer_sk"] == store["customer_sk"], "left_semi").join(
        other, cust["c_customer_sk"] == other["customer_sk"], "left_semi"
    )


STORE_AND_OTHER_CHANNEL_BUYERS_SQL = """
WITH p AS (SELECT d_date_sk FROM ds_date_dim WHERE d_year = 2002 AND d_qoy = 1)
SELECT c_customer_sk, c_customer_id FROM ds_customer c
WHERE EXISTS (SELECT 1 FROM ds_store_sales JOIN p ON ss_sold_date_sk = d_date_sk WHERE ss_customer_sk = c.c_customer_sk)
  AND (EXISTS (SELECT 1 FROM ds_web_sales JOIN p ON ws_sold_date_sk = d_date_sk WHERE ws_bill_customer_sk = c.c_customer_sk)
    OR EXISTS (SELECT 1 FROM ds_catalog_sales JOIN p ON cs_sold_date_sk = d_date_sk WHERE cs_bill_customer_sk = c.c_customer_sk))
"""


def store_only_buyers_anti_join(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    """Customers who bought in store in a year but never on the web or by catalog."""
    wh = Warehouse(spark, root)
    cal = days(wh.date_dim, F.col("d_year") == year)
    store = _buyer_keys(wh, "store", cal)
    other = _buyer_keys(wh, "web", cal).unionByName(_buyer_keys(wh, "catalog", cal))
    cust = wh.customer.select("c_customer_sk", "c_customer_id")
    return cust.join(store, cust["c_customer_sk"] == store["customer_sk"], "left_semi").join(
        other, cust["c_customer_sk"] == other["customer_sk"], "left_anti"
    )


STORE_ONLY_BUYERS_SQL = """
WITH p AS (SELECT d_date_sk FROM ds_date_dim WHERE d_year = 2001)
SELECT c_customer_sk, c_customer_id FROM ds_customer c
WHERE EXISTS (SELECT 1 FROM ds_store_sales JOIN p ON ss_sold_date_sk = d_date_sk WHERE ss_customer_sk = c.c_customer_sk)
  AND NOT EXISTS (SELECT 1 FROM ds_web_sales JOIN p ON ws_sold_date_sk = d_date_sk WHERE ws_bill_customer_sk = c.c_customer_sk)
  AND NOT EXISTS (SELECT 1 FROM ds_catalog_sales JOIN p ON cs_sold_date_sk = d_date_sk WHERE cs_bill_customer_sk = c.c_customer_sk)
"""


def growing_store_customers(spark: SparkSession, root: str, first_year: int = 2000) -> DataFrame:
    """Customers whose store spend rose from one year to the next.

    The two yearly totals come from one grouped pass with conditional sums, which
    gives the same rows as joining yearly totals to themselves on the customer key
    with an inequality, but with a single shuffle.
    """
    wh = Warehouse(spark, root)
    second_year = first_year + 1
    rows = sold_in(
        wh.store_sales.where(F.col("ss_customer_sk").isNotNull()).select(
            "ss_customer_sk", "ss_net_paid", "ss_sold_date_sk"
        ),
        "ss_sold_date_sk",
        days(wh.date_dim, F.col("d_year").isin(first_year, second_year), "d_year"),
    )
    totals = rows.groupBy(F.col("ss_customer_sk").alias("customer_sk")).agg(
        F.sum(F.when(F.col("d_year") == first_year, F.col("ss_net_paid"))).alias("total_2000"),
        F.sum(F.when(F.col("d_year") == second_year, F.col("ss_net_paid"))).alias("total_2001"),
    )
    return totals.where((F.col("total_2000") > dec("0.00")) & (F.col("total_2001") > F.col("total_2000")))


GROWING_STORE_CUSTOMERS_SQL = """
WITH y AS (
  SELECT ss_customer_sk AS customer_sk, d_year, sum(ss_net_paid) AS total
  FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
  WHERE ss_customer_sk IS NOT NULL GROUP BY ss_customer_sk, d_year)
SELECT a.customer_sk, a.total::DECIMAL(17,2) AS total_2000, b.total::DECIMAL(17,2) AS total_2001
FROM y a JOIN y b ON a.customer_sk = b.customer_sk AND a.d_year = 2000 AND b.d_year = 2001
WHERE a.total > 0.00 AND b.total > a.total
"""


def above_category_mean_items(
    spark: SparkSession, root: str, year: int = 2001, month: int = 1, factor: str = "1.2", min_lines: int = 10
) -> DataFrame:
    """Store lines of a month for items priced above factor x their category mean.

    The comparison is exact: price x count > factor x sum, all in decimals.
    """
    wh = Warehouse(spark, root)
    priced = wh.item.where(F.col("i_category").isNotNull() & F.col("i_current_price").isNotNull())
    stats = priced.groupBy("i_category").agg(
        F.sum("i_current_price").alias("price_sum"), F.count(F.lit(1)).alias("price_n")
    )
    qualifying = (
        priced.select("i_item_sk", "i_category", "i_current_price")
        .join(stats, "i_category")
        .where(F.col("i_current_price") * F.col("price_n") > dec(factor) * F.col("price_sum"))
        .select("i_item_sk", "i_category")
    )
    sales = sold_in(
        wh.store_sales.select("ss_item_sk", "ss_sold_date_sk"),
        "ss_sold_date_sk",
        days(wh.date_dim, (F.col("d_year") == year) & (F.col("d_moy") == month)),
    )
    counts = sales.groupBy("ss_item_sk").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(qualifying, counts["ss_item_sk"] == qualifying["i_item_sk"])
    return (
        joined.groupBy("i_category")
        .agg(F.sum("n").alias("lines"))
        .where(F.col("lines") >= min_lines)
    )


PRICEY_ITEM_LINES_PER_CATEGORY_SQL = """
WITH m AS (SELECT i_category AS cat, avg(i_current_price) AS mean FROM ds_item
           WHERE i_category IS NOT NULL AND i_current_price IS NOT NULL GROUP BY i_category),
q AS (SELECT i_item_sk, i_category FROM ds_item JOIN m ON i_category = cat
      WHERE i_current_price > 1.2 * mean)
SELECT i_category, count(*) AS lines
FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
JOIN q ON ss_item_sk = q.i_item_sk
WHERE d_year = 2001 AND d_moy = 1
GROUP BY i_category HAVING count(*) >= 10
"""


def multi_warehouse_orders(
    spark: SparkSession, root: str, start: str = "2002-02-01", end: str = "2002-04-02"
) -> DataFrame:
    """Catalog orders shipped from two or more warehouses, shipped in a date window.

    One grouped pass per order number decides both whether the order spans
    warehouses (smallest and largest warehouse key differ) and what it shipped in
    the window, so the fact table is shuffled once and never joined to itself.
    """
    wh = Warehouse(spark, root)
    window = F.broadcast(
        wh.date_dim.where(F.col("d_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
            F.col("d_date_sk").alias("window_sk")
        )
    )
    cs = wh.catalog_sales.select(
        "cs_order_number", "cs_warehouse_sk", "cs_ship_date_sk", "cs_ext_ship_cost", "cs_net_profit"
    )
    marked = cs.join(window, cs["cs_ship_date_sk"] == window["window_sk"], "left")
    inside = F.col("window_sk").isNotNull()
    per_order = marked.groupBy("cs_order_number").agg(
        F.min("cs_warehouse_sk").alias("wh_lo"),
        F.max("cs_warehouse_sk").alias("wh_hi"),
        F.count(F.when(inside, 1)).alias("selected"),
        F.sum(F.when(inside, F.col("cs_ext_ship_cost"))).alias("ship_cost"),
        F.sum(F.when(inside, F.col("cs_net_profit"))).alias("net_profit"),
    )
    chosen = per_order.where((F.col("wh_lo") < F.col("wh_hi")) & (F.col("selected") > 0))
    return chosen.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("ship_cost").cast("decimal(17,2)").alias("ship_cost"),
        F.sum("net_profit").cast("decimal(17,2)").alias("net_profit"),
    )


MULTI_WAREHOUSE_SHIPMENTS_SQL = """
WITH multi AS (SELECT cs_order_number FROM ds_catalog_sales GROUP BY cs_order_number
               HAVING count(DISTINCT cs_warehouse_sk) >= 2),
sel AS (SELECT c.* FROM ds_catalog_sales c JOIN ds_date_dim ON cs_ship_date_sk = d_date_sk
        WHERE d_date BETWEEN DATE '2002-02-01' AND DATE '2002-04-02'
          AND cs_order_number IN (SELECT cs_order_number FROM multi))
SELECT count(DISTINCT cs_order_number) AS order_count, sum(cs_ext_ship_cost)::DECIMAL(17,2) AS ship_cost,
       sum(cs_net_profit)::DECIMAL(17,2) AS net_profit FROM sel
"""
