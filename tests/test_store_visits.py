"""The join of sales to earlier visits against a plain loop."""

import random

from tests.oracle import assert_same
from weir.plans.store_visits import WEB_SALES_AFTER_STORE_VISIT_SQL, sales_after_visits, web_sales_after_store_visit


def test_equals_a_loop_over_all_pairs(spark):
    rnd = random.Random(9)
    # One customer makes a third of all visits and purchases.
    visits = [(rnd.choice([1, *range(2, 5)]), rnd.randint(1, 3), rnd.randint(-40, 60)) for _ in range(150)]
    sales = [(rnd.choice([1, *range(2, 6)]), rnd.randint(-40, 60), f"s{i // 2}") for i in range(150)]
    tables = spark.createDataFrame(visits, "customer long, store long, day int"), spark.createDataFrame(sales, "customer long, day int, name string")
    for days in (1, 7, 200):
        want = [(c, day, name, store) for c, day, name in sales for store in (1, 2, 3) if any(v == (c, store, v[2]) and 1 <= day - v[2] <= days for v in visits)]
        got = sales_after_visits(*tables, days).select("customer", "day", "name", "store").collect()
        assert sorted(map(tuple, got)) == sorted(want)


def test_stored_sales(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(web_sales_after_store_visit(spark, root), root, WEB_SALES_AFTER_STORE_VISIT_SQL) > 0
