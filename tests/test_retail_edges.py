"""Retail queries on a tiny hand-built warehouse full of boundary cases.

The rows are made up for the test: prices on band edges, null keys and amounts,
repeated rows, ties at the top-k cut, a zero amount paid, orders with one and
with two warehouses.  Each query is compared with its SQL statement over the same
files, and a few answers are also stated by hand.
"""

import shutil
from decimal import Decimal as D

import pytest

from tests.oracle import assert_same
from weir.plans import aggregates as agg
from weir.plans import joins, scalar


def _write(spark, root, name, template, rows):
    schema = spark.read.parquet(template).schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def edge_root(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edges"))
    src = f"{data_dir}/sf0.001"
    shutil.copy(f"{src}/ds_date_dim.parquet", f"{root}/ds_date_dim.parquet")
    d2001 = 2451911  # 2001-01-01
    d2000 = 2451545  # 2000-01-01
    items = [
        {"i_item_sk": k, "i_item_id": f"I{k}", "i_category": c, "i_class": "c1", "i_brand": "b", "i_brand_id": 1,
         "i_class_id": 1, "i_category_id": 1, "i_current_price": p}
        for k, c, p in [(1, "Music", D("10.00")), (2, "Music", D("30.00")), (3, "Books", D("5.00")),
                        (4, None, D("1.00")), (5, "Books", None), (6, "Books", D("5.00")),
                        (7, "Books", D("5.00")), (8, "Books", D("5.00")), (9, "Books", D("5.00")),
                        (10, "Books", D("5.00"))]
    ]
    _write(spark, root, "ds_item", f"{src}/ds_item.parquet", items)
    _write(spark, root, "ds_customer", f"{src}/ds_customer.parquet",
           [{"c_customer_sk": k, "c_customer_id": f"C{k}"} for k in range(1, 6)])
    ss = []

    def sale(**kw):
        base = {"ss_item_sk": 1, "ss_ticket_number": len(ss) + 1}
        base.update(kw)
        ss.append(base)

    # Band edges in 2001 (compound filter) with nulls that fail one branch only.
    for price, qty, profit in [("10.00", 1, "0"), ("50.00", 20, "0"), ("50.01", 21, "0"), ("100.00", 40, "0"),
                               ("9.99", 5, "0"), ("100.01", 5, "1000.00"), ("100.01", 5, "5000.01"),
                               (None, 5, "2000.00"), ("20.00", None, "0"), ("150.00", None, "4000.00")]:
        sale(ss_sold_date_sk=d2001, ss_sales_price=D(price) if price else None, ss_quantity=qty,
             ss_net_profit=D(profit), ss_net_paid=D("1.00"), ss_list_price=D("2.00"), ss_customer_sk=1)
    # Quantity band edges, null prices and a repeated row.
    for qty, lp in [(0, "1.00"), (1, "1.00"), (5, "1.00"), (6, "3.00"), (30, "3.00"), (31, "9.00"), (12, None),
                    (12, "2.50"), (12, "2.50"), (None, "4.00")]:
        sale(ss_sold_date_sk=d2000, ss_quantity=qty, ss_list_price=D(lp) if lp else None, ss_item_sk=3)
    # Yearly totals: customer 2 grows, 3 starts at zero, 4 has no 2001, 5 shrinks.
    for cust, day, paid in [(2, d2000, "10.00"), (2, d2001, "20.00"), (3, d2000, "0.00"), (3, d2001, "5.00"),
                            (4, d2000, "5.00"), (5, d2000, "9.00"), (5, d2001, "1.00"), (None, d2000, "1.00")]:
        sale(ss_sold_date_sk=day, ss_customer_sk=cust, ss_net_paid=D(paid), ss_item_sk=2)
    # Ties at the top-5 cut for Books in 2002 and a zero amount paid for margins.
    d2002 = 2452276
    for item, paid in [(3, "9.00"), (6, "8.00"), (7, "7.00"), (8, "6.00"), (9, "5.00"), (10, "5.00")]:
        sale(ss_sold_date_sk=d2002, ss_item_sk=item, ss_net_paid=D(paid), ss_net_profit=D("1.00"))
    sale(ss_sold_date_sk=d2002, ss_item_sk=1, ss_net_paid=D("0.00"), ss_net_profit=D("3.00"))
    sale(ss_sold_date_sk=d2002, ss_item_sk=2, ss_net_paid=D("0.00"), ss_net_profit=D("-3.00"))
    # Around 2000-03-11: both edges of the 30-day window and one day outside each.
    for day, paid in [(2451585, "1.00"), (2451614, "2.00"), (2451615, "4.00"), (2451645, "8.00"),
                      (2451584, "16.00"), (2451646, "32.00")]:
        sale(ss_sold_date_sk=day, ss_item_sk=4, ss_net_paid=D(paid))
    _write(spark, root, "ds_store_sales", f"{src}/ds_store_sales.parquet", ss)
    cs = []
    # Catalog: repeat buyers (customer 1, item 1) in Q1-Q3 2001, a null customer,
    # and orders with one, two and null warehouses shipped in the 60-day window.
    for cust, item, qty, day in [(1, 1, 3, d2001 + 10), (1, 1, None, d2001 + 100), (None, 1, 2, d2001 + 10),
                                 (1, 1, 4, d2001 + 300)]:
        cs.append({"cs_bill_customer_sk": cust, "cs_item_sk": item, "cs_quantity": qty, "cs_sold_date_sk": day,
                   "cs_order_number": 100 + len(cs)})
    window_day = 2452307  # 2002-02-01
    for order, wh, ship, cost in [(1, 1, window_day, "1.00"), (1, 2, window_day + 61, "2.00"),
                                  (2, 1, window_day, "4.00"), (2, None, window_day, "8.00"),
                                  (3, 1, window_day + 30, "16.00"), (3, 2, window_day - 1, "32.00"),
                                  (3, 2, window_day + 30, "64.00")]:
        cs.append({"cs_order_number": order, "cs_warehouse_sk": wh, "cs_ship_date_sk": ship, "cs_item_sk": 1,
                   "cs_sold_date_sk": ship - 5, "cs_ext_ship_cost": D(cost), "cs_net_profit": D("1.00")})
    _write(spark, root, "ds_catalog_sales", f"{src}/ds_catalog_sales.parquet", cs)
    _write(spark, root, "ds_web_sales", f"{src}/ds_web_sales.parquet", [{"ws_item_sk": 1, "ws_order_number": 1}])
    return root


CASES = {
    "compound_filter_sales": (joins.compound_filter_sales, joins.STORE_SALES_IN_BANDS_SQL),
    "quantity_bucket_cross_join": (agg.quantity_bucket_cross_join, agg.QUANTITY_BAND_PRICE_STATS_SQL),
    "growing_store_customers": (joins.growing_store_customers, joins.GROWING_STORE_CUSTOMERS_SQL),
    "top_items_per_category": (agg.top_items_per_category, agg.TOP_ITEMS_PER_CATEGORY_SQL),
    "category_margin": (scalar.category_margin, scalar.CATEGORY_PROFIT_MARGIN_SQL),
    "sales_around_date": (scalar.sales_around_date, scalar.SALES_AROUND_REFERENCE_DATE_SQL),
    "store_catalog_repeat_buyers": (joins.store_catalog_repeat_buyers, joins.STORE_THEN_CATALOG_PAIRS_SQL),
    "multi_warehouse_orders": (joins.multi_warehouse_orders, joins.MULTI_WAREHOUSE_SHIPMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_edges_match_sql(spark, edge_root, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, edge_root), edge_root, sql)


def test_edges_stated_by_hand(spark, edge_root):
    band = joins.compound_filter_sales(spark, edge_root).first()
    # 10.00/1, 50.00/20, 50.01/21, 100.00/40, 100.01 with profit 1000.00, and
    # 150.00 with a null quantity (the profit band ignores quantity) match.
    assert (band.lines, band.quantity) == (6, 87)
    growing = {r.customer_sk for r in joins.growing_store_customers(spark, edge_root).collect()}
    assert growing == {2}
    top = agg.top_items_per_category(spark, edge_root).where("i_category = 'Books'").collect()
    assert sorted(r.i_item_sk for r in top) == [3, 6, 7, 8, 9, 10]
    margins = {r.i_category: r.margin for r in scalar.category_margin(spark, edge_root).collect()}
    assert margins["Music"] is None
    around = {r.i_item_sk: (r.sales_before, r.sales_after) for r in scalar.sales_around_date(spark, edge_root).collect()}
    assert around[4] == (D("3.00"), D("12.00"))
    orders = joins.multi_warehouse_orders(spark, edge_root).first()
    assert (orders.order_count, orders.ship_cost) == (2, D("81.00"))
    repeat = joins.store_catalog_repeat_buyers(spark, edge_root).collect()
    assert [(r.i_item_sk, r.pairs) for r in repeat] == [(1, 20)]
