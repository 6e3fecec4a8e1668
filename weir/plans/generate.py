"""Generation of the retail star schema, in parallel, as Parquet.

Every table is ``spark.range(n, numPartitions=p)`` mapped through deterministic
integer arithmetic on the row number (no random functions), so any task can be
retried or speculated and produce identical rows, and the output does not depend
on the partition count.  Money columns are real ``decimal(7,2)`` and dates real
``date`` values.  Table sizes are a scale factor times the row counts of a
profile (an existing set of the same tables), except for the calendar, which
always covers 1998-01-01 to 2004-12-31.

Like production data the facts are skewed: one item is on about a tenth of the
store lines, and a few customers buy far more than the rest; a small share of
keys and amounts are null.  Fact tables are written partitioned by sold date.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.plans.layout import write_partitioned_fact
from weir.session import scratch_dir
from weir.sinks.files import write_table
from weir.tables import load_table, table_path

FIRST_DAY = "1998-01-01"
CALENDAR_DAYS = 2557
FIRST_DAY_SK = 2450815  # Julian day number of 1998-01-01
SALES_FIRST_OFFSET = 1  # first sale on 1998-01-02
SALES_DAYS = 2190  # sales until 2003-12-31

# Item categories in id order (category id = position + 1).
CATEGORIES = ("Books", "Children", "Electronics", "Home", "Jewelry", "Men", "Music", "Shoes", "Sports", "Women")
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
NAME_SYLLABLES = ("ar", "bel", "dri", "fen", "gar", "kal", "lo", "mor", "ne", "po", "ren", "sha", "tal", "vel", "wyn", "zo")
SALUTATIONS = ("Mr.", "Mrs.", "Ms.", "Dr.", "Miss", "Sir")
COUNTRIES = ("CHILE", "FRANCE", "GERMANY", "INDIA", "JAPAN", "KENYA", "PERU", "SPAIN")

FACTS = {"ds_store_sales": "ss_sold_date_sk", "ds_catalog_sales": "cs_sold_date_sk", "ds_web_sales": "ws_sold_date_sk"}
DIMENSIONS = ("ds_date_dim", "ds_item", "ds_customer")


_MOD = 2147483647  # 2^31 - 1


def mix(c: Column, salt: int) -> Column:
    """A deterministic scramble of a non-negative integer column into [0, 2^31 - 1).

    A hash of the whole 64-bit number and the salt, so columns made with different
    salts are independent and rows do not repeat however many there are.
    """
    return F.pmod(F.xxhash64(c.cast("long"), F.lit(salt)), F.lit(_MOD))


def pick(values: tuple[str, ...], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx % len(values) + 1).cast("int"))


def money(c: Column, lo_cents: int, hi_cents: int) -> Column:
    return ((c % F.lit(hi_cents - lo_cents)) + F.lit(lo_cents)).cast("decimal(9,0)") / 100


def _nullify(c: Column, key: Column, salt: int, every: int) -> Column:
    return F.when(mix(key, salt) % every != 0, c)


def date_dim(spark: SparkSession, partitions: int) -> DataFrame:
    i = F.col("id")
    d = F.date_add(F.lit(FIRST_DAY).cast("date"), i.cast("int"))
    sk = F.lit(FIRST_DAY_SK) + i
    dow = (F.dayofweek(d) - 1).cast("int")
    holiday = (F.month(d) == 1) & (F.dayofmonth(d) == 1) | (F.month(d) == 12) & (F.dayofmonth(d) == 25) | (
        F.month(d) == 7
    ) & (F.dayofmonth(d) == 4)
    return spark.range(CALENDAR_DAYS, numPartitions=partitions).select(
        sk.alias("d_date_sk"),
        F.format_string("D%015d", sk).alias("d_date_id"),
        d.alias("d_date"),
        F.year(d).alias("d_year"),
        F.month(d).alias("d_moy"),
        F.dayofmonth(d).alias("d_dom"),
        F.quarter(d).alias("d_qoy"),
        dow.alias("d_dow"),
        pick(DAY_NAMES, dow).alias("d_day_name"),
        ((F.year(d) - 1900) * 12 + F.month(d) - 1).cast("int").alias("d_month_seq"),
        (F.floor((sk - F.lit(2415020)) / 7) + 1).cast("int").alias("d_week_seq"),
        F.when(holiday, "Y").otherwise("N").alias("d_holiday"),
        F.when(dow.isin(0, 6), "Y").otherwise("N").alias("d_weekend"),
    )


def item(spark: SparkSession, n: int, partitions: int) -> DataFrame:
    i = F.col("id")
    version = i % 3
    cat = mix(i, 1) % len(CATEGORIES)
    cls = mix(i, 2) % 16 + 1
    brand = (cat + 1) * 1000000 + cls * 1000 + mix(i, 3) % 10 + 1
    start = F.date_add(F.lit("1997-10-27").cast("date"), (version * 730).cast("int"))
    return spark.range(n, numPartitions=partitions).select(
        (i + 1).alias("i_item_sk"),
        F.format_string("I%015d", (i - version)).alias("i_item_id"),
        start.alias("i_rec_start_date"),
        F.when(version < 2, F.date_add(start, 729)).alias("i_rec_end_date"),
        _nullify(F.concat_ws(" ", pick(NAME_SYLLABLES, mix(i, 4)), pick(NAME_SYLLABLES, mix(i, 5))), i, 6, 100).alias(
            "i_item_desc"
        ),
        _nullify(money(mix(i, 7), 99, 30000), i, 8, 100).cast("decimal(7,2)").alias("i_current_price"),
        money(mix(i, 9), 50, 15000).cast("decimal(7,2)").alias("i_wholesale_cost"),
        brand.cast("int").alias("i_brand_id"),
        _nullify(F.format_string("%sbrand #%d", F.lower(pick(CATEGORIES, cat)), (mix(i, 3) % 10 + 1)), i, 10, 100).alias(
            "i_brand"
        ),
        cls.cast("int").alias("i_class_id"),
        F.format_string("class%d", cls).alias("i_class"),
        (cat + 1).cast("int").alias("i_category_id"),
        _nullify(pick(CATEGORIES, cat), i, 11, 100).alias("i_category"),
        (mix(i, 12) % 1000 + 1).cast("int").alias("i_manufact_id"),
        pick(NAME_SYLLABLES, mix(i, 13)).alias("i_manufact"),
        pick(("red", "blue", "sienna", "lavender", "olive", "white"), mix(i, 14)).alias("i_color"),
        F.concat(pick(NAME_SYLLABLES, mix(i, 15)), pick(NAME_SYLLABLES, mix(i, 16))).alias("i_product_name"),
    )


def customer(spark: SparkSession, n: int, partitions: int) -> DataFrame:
    i = F.col("id")
    first = F.initcap(F.concat(pick(NAME_SYLLABLES, mix(i, 21)), pick(NAME_SYLLABLES, mix(i, 22))))
    last = F.initcap(F.concat(pick(NAME_SYLLABLES, mix(i, 23)), pick(NAME_SYLLABLES, mix(i, 24)), pick(NAME_SYLLABLES, mix(i, 25))))
    return spark.range(n, numPartitions=partitions).select(
        (i + 1).alias("c_customer_sk"),
        F.format_string("C%015d", i + 1).alias("c_customer_id"),
        pick(SALUTATIONS, mix(i, 26)).alias("c_salutation"),
        _nullify(first, i, 27, 33).alias("c_first_name"),
        _nullify(last, i, 28, 33).alias("c_last_name"),
        F.when(mix(i, 29) % 2 == 0, "Y").otherwise("N").alias("c_preferred_cust_flag"),
        (F.lit(1930) + mix(i, 30) % 70).cast("int").alias("c_birth_year"),
        pick(COUNTRIES, mix(i, 31)).alias("c_birth_country"),
        F.format_string("c%d@mail.example.com", i + 1).alias("c_email_address"),
    )


def _sale_columns(i: Column, group: Column, n_items: int, n_customers: int, salt: int) -> dict[str, Column]:
    """Shared fact columns: the group (ticket or order) shares date and customer."""
    sold = F.lit(FIRST_DAY_SK + SALES_FIRST_OFFSET) + mix(group, salt) % SALES_DAYS
    hot_item = mix(i, salt + 1) % 10 == 0
    item_sk = F.when(hot_item, F.lit(7 if n_items >= 7 else 1)).otherwise(mix(i, salt + 2) % n_items + 1)
    hot_customer = mix(group, salt + 3) % 20 == 0
    cust = F.when(hot_customer, mix(group, salt + 4) % min(20, n_customers) + 1).otherwise(
        mix(group, salt + 5) % n_customers + 1
    )
    qty = (mix(i, salt + 6) % 100 + 1).cast("int")
    wholesale = money(mix(i, salt + 7), 100, 10000)
    list_price = wholesale * F.lit(2)
    sales_price = (list_price * (F.lit(100) - mix(i, salt + 8) % 90) / 100).cast("decimal(7,2)")
    net_paid = (sales_price * qty).cast("decimal(12,2)") % F.lit(99999)
    return {
        "sold": _nullify(sold, i, salt + 9, 60),
        "item": item_sk,
        "customer": _nullify(cust, i, salt + 10, 50),
        "quantity": _nullify(qty, i, salt + 11, 70),
        "wholesale": wholesale.cast("decimal(7,2)"),
        "list": _nullify(list_price.cast("decimal(7,2)"), i, salt + 12, 80),
        "sales": sales_price,
        "discount": (list_price - sales_price).cast("decimal(7,2)"),
        "paid": net_paid.cast("decimal(7,2)"),
        "profit": (net_paid - wholesale * qty % F.lit(99999)).cast("decimal(7,2)"),
    }


def store_sales(spark: SparkSession, n: int, n_items: int, n_customers: int, partitions: int) -> DataFrame:
    i = F.col("id")
    ticket = F.floor(i / 8)
    c = _sale_columns(i, ticket, n_items, n_customers, 100)
    return spark.range(n, numPartitions=partitions).select(
        c["sold"].alias("ss_sold_date_sk"),
        c["item"].alias("ss_item_sk"),
        c["customer"].alias("ss_customer_sk"),
        _nullify(mix(ticket, 150) % 12 + 1, i, 151, 90).alias("ss_store_sk"),
        (ticket + 1).alias("ss_ticket_number"),
        c["quantity"].alias("ss_quantity"),
        c["wholesale"].alias("ss_wholesale_cost"),
        c["list"].alias("ss_list_price"),
        c["sales"].alias("ss_sales_price"),
        c["discount"].alias("ss_ext_discount_amt"),
        c["paid"].alias("ss_net_paid"),
        c["profit"].alias("ss_net_profit"),
    )


def channel_sales(
    spark: SparkSession, prefix: str, n: int, n_items: int, n_customers: int, partitions: int, salt: int
) -> DataFrame:
    i = F.col("id")
    order = F.floor(i / 4)
    c = _sale_columns(i, order, n_items, n_customers, salt)
    ship = F.col("_sold") + mix(i, salt + 20) % 178 + 2
    site = "call_center_sk" if prefix == "cs" else "web_site_sk"
    return (
        spark.range(n, numPartitions=partitions)
        .select("id", c["sold"].alias("_sold"))
        .select(
            F.col("_sold").alias(f"{prefix}_sold_date_sk"),
            F.when(F.col("_sold").isNotNull(), ship).alias(f"{prefix}_ship_date_sk"),
            c["customer"].alias(f"{prefix}_bill_customer_sk"),
            c["customer"].alias(f"{prefix}_ship_customer_sk"),
            c["item"].alias(f"{prefix}_item_sk"),
            (order + 1).alias(f"{prefix}_order_number"),
            _nullify(mix(F.when(mix(order, salt + 21) % 10 < 3, i).otherwise(order), salt + 22) % 5 + 1, i, salt + 23, 60)
            .alias(f"{prefix}_warehouse_sk"),
            (mix(i, salt + 24) % 20 + 1).alias(f"{prefix}_ship_mode_sk"),
            (mix(order, salt + 25) % 6 + 1).alias(f"{prefix}_{site}"),
            c["quantity"].alias(f"{prefix}_quantity"),
            c["wholesale"].alias(f"{prefix}_wholesale_cost"),
            c["list"].alias(f"{prefix}_list_price"),
            c["sales"].alias(f"{prefix}_sales_price"),
            c["discount"].alias(f"{prefix}_ext_discount_amt"),
            money(mix(i, salt + 26), 0, 5000).cast("decimal(7,2)").alias(f"{prefix}_ext_ship_cost"),
            c["paid"].alias(f"{prefix}_net_paid"),
            c["profit"].alias(f"{prefix}_net_profit"),
        )
    )


def profile_counts(spark: SparkSession, root: str) -> dict[str, int]:
    """Row counts of the six retail tables under ``root`` (read from Parquet footers)."""
    return {t: load_table(spark, root, t).count() for t in ("ds_item", "ds_customer", *FACTS)}


ROWS_PER_PARTITION = 2_000_000


def generate(
    spark: SparkSession,
    out_root: str,
    base_rows: Mapping[str, int],
    scale: float = 1.0,
    partitions: int | None = None,
    partition_facts: bool = True,
    cluster: bool = False,
) -> dict[str, str]:
    """Write the six tables under ``out_root``; returns table name to path.

    ``partitions`` fixes the number of generator tasks per table; by default each
    task makes about two million rows, so parallelism grows with the scale.
    """
    n = {t: max(1, int(round(c * scale))) for t, c in base_rows.items()}

    def parts(rows: int) -> int:
        return partitions or max(1, -(-rows // ROWS_PER_PARTITION))

    items, customers = n["ds_item"], n["ds_customer"]
    tables = {
        "ds_date_dim": date_dim(spark, min(parts(CALENDAR_DAYS), 8)),
        "ds_item": item(spark, items, parts(items)),
        "ds_customer": customer(spark, customers, parts(customers)),
        "ds_store_sales": store_sales(spark, n["ds_store_sales"], items, customers, parts(n["ds_store_sales"])),
        "ds_catalog_sales": channel_sales(
            spark, "cs", n["ds_catalog_sales"], items, customers, parts(n["ds_catalog_sales"]), 200
        ),
        "ds_web_sales": channel_sales(spark, "ws", n["ds_web_sales"], items, customers, parts(n["ds_web_sales"]), 300),
    }
    paths = {}
    for name, df in tables.items():
        path = table_path(out_root, name)
        if name in FACTS and partition_facts:
            write_partitioned_fact(df, path, FACTS[name], cluster=cluster)
        else:
            write_table(df, path)
        paths[name] = path
    return paths


def retail_data_generation(spark: SparkSession, root: str, scale: float = 1.0, out_root: str | None = None) -> DataFrame:
    """Generate the star schema at ``scale`` times the tables under ``root``; count it."""
    out = out_root or scratch_dir(spark, "retail-generated")
    paths = generate(spark, out, profile_counts(spark, root), scale=scale)
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t, p in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)
