"""Comparing results of cost-based and plain planning."""

from pyspark.sql import functions as F

from tests.oracle import rows_of, sql_rows
from weir.plans.planning_check import STATEMENTS, check_planning, optimizer_result_check, same_rows


def test_same_rows(spark):
    rows = [(1, "a", 1.5), (1, "a", 1.5), (2, None, float("nan")), (None, None, None)]

    def table(own):
        return spark.createDataFrame(own, "`a.b` int, c string, d double").repartition(3)

    assert same_rows(table(rows), table(rows[::-1]))
    assert same_rows(table([]), table([]))
    for other in (rows[1:], rows + rows[:1], [*rows[1:], rows[2]], [*rows[:3], (None, "", None)]):
        assert not same_rows(table(rows), table(other)) and not same_rows(table(other), table(rows))
    assert not same_rows(table(rows), table(rows).withColumn("c", F.lit(1)))


def test_differences_and_failures_are_told_apart(spark, sf0001):
    setting = spark.conf.get("spark.sql.cbo.enabled")

    def by_planning(session, root):
        return session.createDataFrame([(session.conf.get("spark.sql.cbo.enabled"),)], "planned string")

    def fails(session, root):
        raise ValueError("made up")

    def slow(session, root):
        return session.range(1).select(F.expr("reflect('java.lang.Thread', 'sleep', 60000L)").alias("slept"))

    suite = {"fails": fails, "differs": by_planning, "agrees": "SELECT i_item_sk FROM ds_item", "slow": slow}
    got = {r.query_name: (r.result_rows, r.same_result) for r in check_planning(spark, sf0001, suite, timeout_s=20).collect()}
    assert got["fails"] == got["slow"] == (None, None)
    assert spark.conf.get("spark.sql.cbo.enabled") == setting
    quick = {name: suite[name] for name in ("differs", "agrees")}
    got = {r.query_name: (r.result_rows, r.same_result) for r in check_planning(spark, sf0001, quick).collect()}
    assert got == {"differs": (1, False), "agrees": (spark.read.parquet(f"{sf0001}/ds_item.parquet").count(), True)}


def test_stored_tables(spark, sf001):
    checked = {r[0]: r[1:] for r in optimizer_result_check(spark, sf001).collect()}
    assert checked == {name: (len(sql_rows(sf001, statement)), True) for name, statement in STATEMENTS.items()}
    assert rows_of(spark.table("planning_check.ds_item").limit(1))
