"""Inputs and failures that jobs must bear: odd JSON, long errors, slow queries, republished topics."""

import json
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weir.functions.transfers import parse_transfers
from weir.plans import best_customers, generate, workload


@pytest.mark.parametrize("key", ["t_error_message", "t_errorMessage", "tError_message", "tErrorMessage", "t__error_message"])
def test_every_spelling_of_a_key_is_read(spark, key):
    text = json.dumps({"data": {"src_hostname": "a", "dstHostname": "b", key: "broken"}})
    row = parse_transfers(spark.createDataFrame([(0, 1, text)], "partition int, offset long, value string")).first()
    assert row.valid and row.error_message == "broken"


def test_a_repeated_key_keeps_its_last_value(spark):
    text = '{"data": {"src_hostname": "a", "src_hostname": "c", "dst_hostname": "b"}}'
    row = parse_transfers(spark.createDataFrame([(0, 1, text)], "partition int, offset long, value string")).first()
    assert row.valid and row.src_hostname == "c"


def test_workload_on_registered_tables(spark, data_dir, tmp_root):
    def fails(spark, root):
        raise ValueError("x" * 5000)

    def slow(spark, root):
        return spark.range(1).select(F.expr("reflect('java.lang.Thread', 'sleep', 60000L)"))

    suite = {"sql": "SELECT count(*) AS n FROM ds_item", "table": workload.default_suite()["top_customers"], "fails": fails}
    log = workload.run_workload(spark, f"{data_dir}/sf0.001", suite, database="weir_test", analyze=True, cost_based=True, result_log=f"{tmp_root}/l")
    results = {r.name: r for r in log.first().results}
    assert results["sql"].result == 1
    assert results["table"].result == suite["table"](spark, f"{data_dir}/sf0.001").count()
    assert len(results["fails"].failure.message) == 5000
    assert spark.catalog.currentDatabase() == "default"
    began = time.time()
    log = workload.run_workload(spark, f"{data_dir}/sf0.001", {"slow": slow}, timeout_s=3, result_log=f"{tmp_root}/m")
    assert log.first().results[0].failure is not None and time.time() - began < 40


def test_generated_columns_are_independent(spark):
    rows = spark.range(20000).select(*[(generate.mix(F.col("id"), salt) % 10).alias(f"c{salt}") for salt in (1, 2)])
    assert rows.distinct().count() == 100
    far = spark.createDataFrame([(5,), (5 + 2**31 - 1,)], "id long").select(generate.mix(F.col("id"), 1).alias("x"))
    assert far.distinct().count() == 2


@pytest.fixture()
def small_warehouse(spark, tmp_root):
    """Item 1 is sold five times on each of two dates; customer 1 spends most, 2 over half of that, 3 little."""
    spark.sql("SELECT 1L d_date_sk, date'2000-02-01' d_date, 2000 d_year, 2 d_moy UNION ALL SELECT 2L, date'2000-03-01', 2000, 3").write.parquet(f"{tmp_root}/ds_date_dim.parquet")
    price = Decimal("10.00")
    store = [(1, day, who, 1, price) for day in (1, 2) for who in (1, 1, 1, 2, 2)] + [(2, 1, 3, 1, price)]
    spark.createDataFrame(store, "ss_item_sk long, ss_sold_date_sk long, ss_customer_sk long, ss_quantity int, ss_sales_price decimal(7,2)").write.parquet(f"{tmp_root}/ds_store_sales.parquet")
    for pre, table in (("cs", "catalog"), ("ws", "web")):
        rows = [(1, 1, 1, 2, price), (1, 1, 2, 1, price), (1, 1, 3, 9, price), (2, 1, 1, 9, price), (1, 2, 1, 9, price)]
        kinds = f"{pre}_item_sk long, {pre}_sold_date_sk long, {pre}_bill_customer_sk long, {pre}_quantity int, {pre}_list_price decimal(7,2)"
        spark.createDataFrame(rows, kinds).write.parquet(f"{tmp_root}/ds_{table}_sales.parquet")
    spark.createDataFrame([(1, "A", "a"), (2, "B", "b"), (3, "C", "c")], "c_customer_sk long, c_last_name string, c_first_name string").write.parquet(f"{tmp_root}/ds_customer.parquet")
    return tmp_root


def test_best_customers_by_hand(spark, small_warehouse):
    assert best_customers.best_customer_sales(spark, small_warehouse).first().total == Decimal("60.00")
    rows = [tuple(r) for r in best_customers.best_customer_breakdown(spark, small_warehouse).collect()]
    assert rows == [("A", "a", Decimal("20.00"))] * 2 + [("B", "b", Decimal("10.00"))] * 2
