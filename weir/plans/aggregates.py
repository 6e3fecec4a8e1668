"""Retail queries built on grouping, conditional aggregation, rollups and windows.

Patterns used throughout:

* conditional aggregates (``sum(when(...))``) turn several filtered aggregates
  into one grouped pass instead of one pass, or one cross join, per bucket;
* rollups aggregate at the finest level first and roll up the small result,
  rather than expanding every fact row once per grouping level;
* windows run over already aggregated rows (one per item-day or brand-month),
  so a partition holds at most a dimension's worth of rows, never raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.plans.common import MONEY, channel_rows, days, item_sums, sold_in
from weir.tables import Warehouse


def _store_in_year(wh: Warehouse, year: int, *cols: str, calendar_cols: tuple[str, ...] = ()) -> DataFrame:
    sales = wh.store_sales.select("ss_sold_date_sk", *cols)
    return sold_in(sales, "ss_sold_date_sk", days(wh.date_dim, F.col("d_year") == year, *calendar_cols))


def _paid_per_item(rows: DataFrame, wh: Warehouse, *cols: str, by: tuple[str, ...] = ()) -> DataFrame:
    return item_sums(rows, wh.item.select("i_item_sk", *cols), "ss_item_sk", ["ss_net_paid"], by)


def quantity_bucket_cross_join(spark: SparkSession, root: str, buckets: int = 6, width: int = 5) -> DataFrame:
    """List-price mean, count and distinct count for quantity bands 1-5, 6-10, ...

    One pass groups rows by (band, price) with map-side combining, a second tiny
    pass folds prices into per-band statistics, and the bands are laid side by
    side with conditional aggregates: no cross join and no per-band scan.
    """
    wh = Warehouse(spark, root)
    qty, price = F.col("ss_quantity"), F.col("ss_list_price")
    rows = wh.store_sales.select("ss_quantity", "ss_list_price").where(
        qty.between(1, buckets * width) & price.isNotNull()
    )
    per_price = rows.groupBy(
        (F.floor((qty - 1) / width) + 1).cast("int").alias("band"), price.alias("price")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_band = per_price.groupBy("band").agg(
        F.sum(F.col("price") * F.col("n")).alias("total"),
        F.sum("n").alias("cnt"),
        F.count(F.lit(1)).alias("distinct_prices"),
    )
    cols = []
    for b in range(1, buckets + 1):
        here = F.col("band") == b
        mean = F.round(F.col("total") / F.col("cnt"), 6).cast("decimal(11,6)")
        cols += [
            F.max(F.when(here, mean)).alias(f"b{b}_avg"),
            F.coalesce(F.max(F.when(here, F.col("cnt"))), F.lit(0).cast("long")).alias(f"b{b}_cnt"),
            F.coalesce(F.max(F.when(here, F.col("distinct_prices"))), F.lit(0).cast("long")).alias(f"b{b}_distinct"),
        ]
    return per_band.agg(*cols)


QUANTITY_BAND_PRICE_STATS_SQL = "SELECT " + ", ".join(
    f"round(avg(ss_list_price) FILTER (WHERE ss_quantity BETWEEN {5 * b - 4} AND {5 * b}), 6)::DECIMAL(11,6) AS b{b}_avg, "
    f"count(ss_list_price) FILTER (WHERE ss_quantity BETWEEN {5 * b - 4} AND {5 * b}) AS b{b}_cnt, "
    f"count(DISTINCT ss_list_price) FILTER (WHERE ss_quantity BETWEEN {5 * b - 4} AND {5 * b}) AS b{b}_distinct"
    for b in range(1, 7)
) + " FROM ds_store_sales"


def ship_delay_buckets(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    """Catalog shipments of a year counted by delay band per warehouse, mode and call centre."""
    wh = Warehouse(spark, root)
    cs = wh.catalog_sales.select(
        "cs_ship_date_sk", "cs_sold_date_sk", "cs_warehouse_sk", "cs_ship_mode_sk", "cs_call_center_sk"
    )
    rows = sold_in(cs, "cs_ship_date_sk", days(wh.date_dim, F.col("d_year") == year))
    delay = F.col("cs_ship_date_sk") - F.col("cs_sold_date_sk")
    return rows.groupBy("cs_warehouse_sk", "cs_ship_mode_sk", "cs_call_center_sk").agg(
        F.count(F.when(delay <= 30, 1)).alias("days_30"),
        F.count(F.when(delay.between(31, 60), 1)).alias("days_31_60"),
        F.count(F.when(delay.between(61, 90), 1)).alias("days_61_90"),
        F.count(F.when(delay.between(91, 120), 1)).alias("days_91_120"),
        F.count(F.when(delay > 120, 1)).alias("days_over_120"),
    )


SHIP_DELAY_BANDS_SQL = """
SELECT cs_warehouse_sk, cs_ship_mode_sk, cs_call_center_sk,
  count(*) FILTER (WHERE cs_ship_date_sk - cs_sold_date_sk <= 30) AS days_30,
  count(*) FILTER (WHERE cs_ship_date_sk - cs_sold_date_sk BETWEEN 31 AND 60) AS days_31_60,
  count(*) FILTER (WHERE cs_ship_date_sk - cs_sold_date_sk BETWEEN 61 AND 90) AS days_61_90,
  count(*) FILTER (WHERE cs_ship_date_sk - cs_sold_date_sk BETWEEN 91 AND 120) AS days_91_120,
  count(*) FILTER (WHERE cs_ship_date_sk - cs_sold_date_sk > 120) AS days_over_120
FROM ds_catalog_sales JOIN ds_date_dim ON cs_ship_date_sk = d_date_sk
WHERE d_year = 2001 GROUP BY cs_warehouse_sk, cs_ship_mode_sk, cs_call_center_sk
"""

# Day names as stored in the calendar, Sunday first, with output column prefixes.
WEEKDAYS = (
    ("Sunday", "sun"),
    ("Monday", "mon"),
    ("Tuesday", "tue"),
    ("Wednesday", "wed"),
    ("Thursday", "thu"),
    ("Friday", "fri"),
    ("Saturday", "sat"),
)


def weekday_sales_pivot(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Store revenue of a year per store with one column per day of the week."""
    wh = Warehouse(spark, root)
    rows = _store_in_year(wh, year, "ss_store_sk", "ss_net_paid", calendar_cols=("d_day_name",))
    day = F.col("d_day_name")
    return rows.groupBy("ss_store_sk").agg(
        *[F.sum(F.when(day == name, F.col("ss_net_paid"))).alias(f"{short}_sales") for name, short in WEEKDAYS]
    )


WEEKDAY_STORE_REVENUE_SQL = (
    "SELECT ss_store_sk, "
    + ", ".join(f"(sum(ss_net_paid) FILTER (WHERE d_day_name = '{n}'))::DECIMAL(17,2) AS {s}_sales" for n, s in WEEKDAYS)
    + " FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk WHERE d_year = 2000 GROUP BY ss_store_sk"
)


def quantity_dispersion(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    """Mean, sample deviation and coefficient of variation of quantities per item and month."""
    wh = Warehouse(spark, root)
    rows = _store_in_year(wh, year, "ss_item_sk", "ss_quantity", calendar_cols=("d_moy",))
    stats = rows.groupBy(F.col("ss_item_sk").alias("i_item_sk"), "d_moy").agg(
        F.count("ss_quantity").alias("n"),
        F.avg("ss_quantity").alias("mean"),
        F.stddev_samp("ss_quantity").alias("stddev"),
    )
    return stats.where(F.col("n") >= 2).withColumn(
        "cov", F.when(F.col("mean") != 0, F.col("stddev") / F.col("mean"))
    )


QUANTITY_DISPERSION_SQL = """
SELECT ss_item_sk AS i_item_sk, d_moy, count(ss_quantity) AS n, avg(ss_quantity) AS mean,
       stddev_samp(ss_quantity) AS stddev,
       CASE WHEN avg(ss_quantity) <> 0 THEN stddev_samp(ss_quantity) / avg(ss_quantity) END AS cov
FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk
WHERE d_year = 2001 GROUP BY ss_item_sk, d_moy HAVING count(ss_quantity) >= 2
"""


def _rollup_two_levels(fine: DataFrame, outer: str, inner: str, measures: list[str]) -> DataFrame:
    """Roll up an already aggregated (outer, inner) table with a level marker."""
    rolled = fine.rollup(outer, inner).agg(
        *[F.sum(m).cast(MONEY).alias(m) for m in measures],
        (F.grouping(outer) + F.grouping(inner)).cast("int").alias("lochierarchy"),
    )
    return rolled.select(outer, inner, "lochierarchy", *measures)


def category_profit_rollup(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    """Store profit and paid amount by category and class, with subtotals and a grand total."""
    wh = Warehouse(spark, root)
    sales = _store_in_year(wh, year, "ss_item_sk", "ss_net_profit", "ss_net_paid")
    rows = item_sums(sales, wh.item.select("i_item_sk", "i_category", "i_class"), "ss_item_sk", ["ss_net_profit", "ss_net_paid"])
    fine = rows.groupBy("i_category", "i_class").agg(
        F.sum("ss_net_profit").alias("total_profit"), F.sum("ss_net_paid").alias("total_paid")
    )
    return _rollup_two_levels(fine, "i_category", "i_class", ["total_profit", "total_paid"])


CATEGORY_CLASS_PROFIT_ROLLUP_SQL = """
SELECT i_category, i_class, (grouping(i_category) + grouping(i_class))::INTEGER AS lochierarchy,
       sum(ss_net_profit)::DECIMAL(17,2) AS total_profit, sum(ss_net_paid)::DECIMAL(17,2) AS total_paid
FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk JOIN ds_item ON ss_item_sk = i_item_sk
WHERE d_year = 2001 GROUP BY ROLLUP (i_category, i_class)
"""


def channel_rollup(spark: SparkSession, root: str, year: int = 2003) -> DataFrame:
    """Amount paid and profit per channel and category, with channel subtotals and a total."""
    wh = Warehouse(spark, root)
    cal = days(wh.date_dim, F.col("d_year") == year)
    items = wh.item.select("i_item_sk", "i_category")
    parts = []
    for ch in ("store", "catalog", "web"):
        rows = sold_in(channel_rows(wh, ch).select("item_sk", "date_sk", "net_paid", "net_profit"), "date_sk", cal)
        per_item = rows.groupBy("item_sk").agg(F.sum("net_paid").alias("net_paid"), F.sum("net_profit").alias("net_profit"))
        parts.append(per_item.withColumn("channel", F.lit(ch)))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    fine = (
        stacked.join(items, stacked["item_sk"] == items["i_item_sk"])
        .groupBy("channel", "i_category")
        .agg(F.sum("net_paid").alias("net_paid"), F.sum("net_profit").alias("net_profit"))
    )
    return _rollup_two_levels(fine, "channel", "i_category", ["net_paid", "net_profit"])


CHANNEL_CATEGORY_ROLLUP_SQL = """
WITH u AS (
  SELECT 'store' AS channel, ss_item_sk AS i, ss_sold_date_sk AS d, ss_net_paid AS p, ss_net_profit AS f FROM ds_store_sales
  UNION ALL SELECT 'catalog', cs_item_sk, cs_sold_date_sk, cs_net_paid, cs_net_profit FROM ds_catalog_sales
  UNION ALL SELECT 'web', ws_item_sk, ws_sold_date_sk, ws_net_paid, ws_net_profit FROM ds_web_sales)
SELECT channel, i_category, (grouping(channel) + grouping(i_category))::INTEGER AS lochierarchy,
       sum(p)::DECIMAL(17,2) AS net_paid, sum(f)::DECIMAL(17,2) AS net_profit
FROM u JOIN ds_date_dim ON d = d_date_sk JOIN ds_item ON i = i_item_sk
WHERE d_year = 2003 GROUP BY ROLLUP (channel, i_category)
"""


def top_items_per_category(spark: SparkSession, root: str, year: int = 2002, top: int = 5) -> DataFrame:
    """The highest-revenue items of each category for a year, ties sharing a rank."""
    wh = Warehouse(spark, root)
    rows = _paid_per_item(_store_in_year(wh, year, "ss_item_sk", "ss_net_paid"), wh, "i_category")
    revenue = rows.where(F.col("i_category").isNotNull() & F.col("ss_net_paid").isNotNull()).select(
        "i_category", "i_item_sk", F.col("ss_net_paid").alias("revenue")
    )
    ranked = revenue.withColumn("rnk", F.rank().over(Window.partitionBy("i_category").orderBy(F.desc("revenue"))))
    return ranked.where(F.col("rnk") <= top)


TOP_ITEMS_PER_CATEGORY_SQL = """
WITH r AS (
  SELECT i_category, i_item_sk, sum(ss_net_paid)::DECIMAL(17,2) AS revenue
  FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk JOIN ds_item ON ss_item_sk = i_item_sk
  WHERE d_year = 2002 AND i_category IS NOT NULL GROUP BY i_category, i_item_sk)
SELECT * FROM (
  SELECT i_category, i_item_sk, revenue, rank() OVER (PARTITION BY i_category ORDER BY revenue DESC)::INTEGER AS rnk
  FROM r WHERE revenue IS NOT NULL) WHERE rnk <= 5
"""


def item_revenue_share(
    spark: SparkSession,
    root: str,
    start: str = "1999-02-22",
    end: str = "1999-03-24",
    categories: tuple[str, ...] = ("Sports", "Books", "Home"),
) -> DataFrame:
    """Each item's store revenue in a date window and its percentage of its class's revenue."""
    wh = Warehouse(spark, root)
    cal = days(wh.date_dim, F.col("d_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    rows = sold_in(wh.store_sales.select("ss_item_sk", "ss_net_paid", "ss_sold_date_sk"), "ss_sold_date_sk", cal)
    items = wh.item.where(F.col("i_category").isin(*categories)).select("i_item_sk", "i_category", "i_class")
    per_item = item_sums(rows, items, "ss_item_sk", ["ss_net_paid"]).select(
        "i_item_sk", "i_category", "i_class", F.col("ss_net_paid").alias("itemrevenue")
    )
    class_total = F.sum("itemrevenue").over(Window.partitionBy("i_class"))
    ratio = F.when(class_total != 0, (F.col("itemrevenue") * 100 / class_total).cast("double"))
    return per_item.withColumn("revenueratio", ratio)


ITEM_SHARE_OF_CLASS_REVENUE_SQL = """
WITH r AS (
  SELECT i_item_sk, i_category, i_class, sum(ss_net_paid)::DECIMAL(17,2) AS itemrevenue
  FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk JOIN ds_item ON ss_item_sk = i_item_sk
  WHERE d_date BETWEEN DATE '1999-02-22' AND DATE '1999-03-24' AND i_category IN ('Sports', 'Books', 'Home')
  GROUP BY i_item_sk, i_category, i_class)
SELECT i_item_sk, i_category, i_class, itemrevenue,
       CASE WHEN sum(itemrevenue) OVER (PARTITION BY i_class) <> 0
            THEN itemrevenue::DOUBLE * 100 / sum(itemrevenue) OVER (PARTITION BY i_class) END AS revenueratio
FROM r
"""


def brand_month_deviation(spark: SparkSession, root: str, year: int = 2000, threshold: str = "0.1") -> DataFrame:
    """Brand months whose store sales deviate more than a share from the brand's mean month.

    The test |s - S/k| > t * S/k is evaluated exactly as |k*s - S| > t * S in
    decimals, where S and k are the brand's total and number of months.
    """
    wh = Warehouse(spark, root)
    keys = ["i_category", "i_class", "i_brand"]
    sales = _store_in_year(wh, year, "ss_item_sk", "ss_net_paid", calendar_cols=("d_moy",))
    rows = _paid_per_item(sales, wh, *keys, by=("d_moy",)).where(F.col("i_category").isNotNull() & F.col("i_class").isNotNull() & F.col("i_brand").isNotNull())
    monthly = rows.groupBy(*keys, "d_moy").agg(F.sum("ss_net_paid").cast(MONEY).alias("sum_sales"))
    brand = Window.partitionBy(*keys)
    total, months = F.sum("sum_sales").over(brand), F.count("sum_sales").over(brand)
    out = monthly.withColumn("brand_total", total).withColumn("brand_months", months)
    s, t, k = F.col("sum_sales"), F.col("brand_total"), F.col("brand_months")
    keep = (t > 0) & (F.abs(s * k - t) > F.lit(threshold).cast("decimal(5,3)") * t)
    return out.where(keep).select(*keys, "d_moy", "sum_sales", (t / k).cast("double").alias("avg_monthly_sales"))


BRAND_MONTH_DEVIATION_SQL = """
WITH m AS (
  SELECT i_category, i_class, i_brand, d_moy, sum(ss_net_paid)::DECIMAL(17,2) AS sum_sales
  FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk JOIN ds_item ON ss_item_sk = i_item_sk
  WHERE d_year = 2000 AND i_category IS NOT NULL AND i_class IS NOT NULL AND i_brand IS NOT NULL
  GROUP BY i_category, i_class, i_brand, d_moy),
a AS (SELECT *, avg(sum_sales) OVER (PARTITION BY i_category, i_class, i_brand)::DOUBLE AS avg_monthly_sales FROM m)
SELECT * FROM a WHERE avg_monthly_sales > 0 AND abs(sum_sales - avg_monthly_sales) / avg_monthly_sales > 0.1
"""


def running_item_sales(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    """Daily store revenue per item with its running total to date."""
    wh = Warehouse(spark, root)
    rows = _store_in_year(wh, year, "ss_item_sk", "ss_net_paid", calendar_cols=("d_date",))
    daily = rows.groupBy(F.col("ss_item_sk").alias("i_item_sk"), "d_date").agg(F.sum("ss_net_paid").alias("daily"))
    to_date = Window.partitionBy("i_item_sk").orderBy("d_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("daily").over(to_date).cast(MONEY))


RUNNING_ITEM_REVENUE_SQL = """
WITH d AS (
  SELECT ss_item_sk AS i_item_sk, d_date, sum(ss_net_paid)::DECIMAL(17,2) AS daily
  FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk WHERE d_year = 2001
  GROUP BY ss_item_sk, d_date)
SELECT i_item_sk, d_date, daily,
       (sum(daily) OVER (PARTITION BY i_item_sk ORDER BY d_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(17,2) AS cumulative
FROM d
"""


def monthly_brand_neighbours(spark: SparkSession, root: str, years: tuple[int, int] = (2000, 2001)) -> DataFrame:
    """Monthly store sales per category and brand beside the previous and next month with sales."""
    wh = Warehouse(spark, root)
    sales = wh.store_sales.select("ss_sold_date_sk", "ss_item_sk", "ss_net_paid")
    rows = sold_in(sales, "ss_sold_date_sk", days(wh.date_dim, F.col("d_year").between(*years), "d_year", "d_moy"))
    rows = _paid_per_item(rows, wh, "i_category", "i_brand", by=("d_year", "d_moy")).where(
        F.col("i_category").isNotNull() & F.col("i_brand").isNotNull()
    )
    monthly = rows.groupBy("i_category", "i_brand", "d_year", "d_moy").agg(F.sum("ss_net_paid").cast(MONEY).alias("sum_sales"))
    order = Window.partitionBy("i_category", "i_brand").orderBy("d_year", "d_moy")
    return monthly.withColumn("psum", F.lag("sum_sales").over(order)).withColumn("nsum", F.lead("sum_sales").over(order))


MONTHLY_BRAND_NEIGHBOURS_SQL = """
WITH m AS (
  SELECT i_category, i_brand, d_year, d_moy, sum(ss_net_paid)::DECIMAL(17,2) AS sum_sales
  FROM ds_store_sales JOIN ds_date_dim ON ss_sold_date_sk = d_date_sk JOIN ds_item ON ss_item_sk = i_item_sk
  WHERE d_year BETWEEN 2000 AND 2001 AND i_category IS NOT NULL AND i_brand IS NOT NULL
  GROUP BY i_category, i_brand, d_year, d_moy)
SELECT *, lag(sum_sales) OVER w AS psum, lead(sum_sales) OVER w AS nsum
FROM m WINDOW w AS (PARTITION BY i_category, i_brand ORDER BY d_year, d_moy)
"""


def top_customers(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The customers with the highest all-time store spend (a top-k report)."""
    wh = Warehouse(spark, root)
    totals = (
        wh.store_sales.where(F.col("ss_customer_sk").isNotNull())
        .groupBy(F.col("ss_customer_sk").alias("customer_sk"))
        .agg(F.sum("ss_net_paid").alias("total"))
    )
    return totals.orderBy(F.desc_nulls_last("total"), F.asc("customer_sk")).limit(top)


TOP_STORE_CUSTOMERS_SQL = """
SELECT ss_customer_sk AS customer_sk, sum(ss_net_paid)::DECIMAL(17,2) AS total FROM ds_store_sales
WHERE ss_customer_sk IS NOT NULL GROUP BY ss_customer_sk
ORDER BY total DESC NULLS LAST, customer_sk LIMIT 100
"""
