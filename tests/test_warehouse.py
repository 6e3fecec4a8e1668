import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of
from weir.plans import best_customers, generate, layout, workload


def test_partitioned_write_round_trip(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    target = str(tmp_path / "ss")
    counts = layout.retail_partitioned_write(spark, root, target=target)
    assert_same(counts, root, layout.ROWS_PER_SOLD_DATE_SQL)
    sales = spark.read.parquet(f"{root}/ds_store_sales.parquet")
    back = layout.read_partitioned_fact(spark, target, sales.schema)
    assert back.dtypes == sales.dtypes
    assert rows_of(back) == rows_of(sales)
    dirs = [d for d in os.listdir(target) if d.startswith("ss_sold_date_sk=")]
    assert "ss_sold_date_sk=__HIVE_DEFAULT_PARTITION__" in dirs
    assert all(len(glob.glob(f"{target}/{d}/*.parquet")) == 1 for d in dirs)
    # Writing again replaces the earlier data.
    layout.retail_partitioned_write(spark, root, target=target)
    assert layout.read_partitioned_fact(spark, target, sales.schema).count() == sales.count()


def test_generation_is_deterministic_and_feeds_queries(spark, tmp_path):
    base = {"ds_item": 60, "ds_customer": 80, "ds_store_sales": 3000, "ds_catalog_sales": 900, "ds_web_sales": 500}
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    generate.generate(spark, a, base, partitions=3)
    generate.generate(spark, b, base, partitions=7)
    for t in ("ds_date_dim", "ds_item", "ds_store_sales"):
        assert rows_of(spark.read.parquet(f"{a}/{t}.parquet")) == rows_of(spark.read.parquet(f"{b}/{t}.parquet"))
    ss = spark.read.parquet(f"{a}/ds_store_sales.parquet")
    assert ss.count() == 3000
    assert dict(ss.dtypes)["ss_net_paid"] == "decimal(7,2)"
    assert ss.where(F.col("ss_sold_date_sk").isNull()).count() > 0
    hot = ss.groupBy("ss_item_sk").count().orderBy(F.desc("count")).first()
    assert hot.ss_item_sk == 7
    dates = spark.read.parquet(f"{a}/ds_date_dim.parquet")
    assert dates.count() == 2557 and dates.agg(F.min("d_date_sk")).first()[0] == 2450815
    assert best_customers.frequent_item_dates(spark, a, min_count=1).count() > 0


def test_workload_runs_and_logs(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    log = workload.run_workload(spark, root, names="top_customers,customer_labels", iterations=2,
                                result_log=str(tmp_path / "log"))
    rows = log.orderBy("iteration").select("iteration", F.explode("results").alias("r")).select("iteration", "r.*").collect()
    assert [(r.iteration, r.name) for r in rows] == [(1, "customer_labels"), (1, "top_customers"),
                                                     (2, "customer_labels"), (2, "top_customers")]
    assert all(r.failure is None and r.executionTime > 0 for r in rows)
    from weir.plans.aggregates import top_customers

    assert {r.name: r.result for r in rows}["top_customers"] == top_customers(spark, root).count()
    with pytest.raises(ValueError):
        workload.select_queries(workload.default_suite(), "top_customers,nope")
    assert workload.select_queries(workload.default_suite(), "") == list(workload.default_suite())


def test_workload_cost_based_setting_is_restored(spark, data_dir, tmp_path):
    before = spark.conf.get("spark.sql.cbo.enabled", None)
    log = workload.run_workload(spark, f"{data_dir}/sf0.001", names=["top_customers"], cost_based=True,
                                result_log=str(tmp_path / "log"))
    assert log.first().configuration.cboEnabled is True
    assert spark.conf.get("spark.sql.cbo.enabled", None) == before


def test_stage_metrics_of_a_real_workload_run(spark, data_dir, tmp_path):
    """A workload run in its own Spark application writes an event log whose stage
    metrics carry each query's job group."""
    import subprocess
    import sys
    from pathlib import Path

    from weir.operators.stage_metrics import metrics_report, parse_events, stage_metrics_of
    from weir.sources.event_logs import read_event_logs

    repo = str(Path(__file__).resolve().parents[1])
    logs = tmp_path / "events"
    logs.mkdir()
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from weir.plans import workload
s = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
     .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", {str(logs)!r})
     .config("spark.checkpoint.dir", {str(tmp_path / "ckpt")!r}).getOrCreate())
workload.run_workload(s, {data_dir + "/sf0.001"!r}, names="top_customers,customer_labels",
                      result_log={str(tmp_path / "results")!r})
s.stop()
"""
    subprocess.run([sys.executable, "-c", script], check=True, timeout=600, capture_output=True)
    stages = stage_metrics_of(parse_events(read_event_logs(spark, str(logs))))
    groups = {r.job_group for r in stages.select("job_group").distinct().collect()}
    assert {"top_customers", "customer_labels"} <= groups
    assert stages.where("executor_run_time > 0 and tasks > 0").count() > 0
    totals = {r.job_group: r.stages for r in metrics_report(stages).collect()}
    assert totals["top_customers"] >= 1


def test_event_log_source_reads_plain_and_rolling_files(spark, tmp_path):
    import zstandard

    from weir.sources.event_logs import read_event_logs

    # Made-up event-log lines for the test.
    lines = ['{"Event":"SparkListenerLogStart"}', '{"Event":"SparkListenerExecutorAdded","Executor ID":"1"}']
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "local-1").write_text("\n".join(lines) + "\n")
    rolled = tmp_path / "logs" / "eventlog_v2_local-2"
    rolled.mkdir()
    for k in (1, 2):
        (rolled / f"events_{k}_local-2.zstd").write_bytes(zstandard.ZstdCompressor().compress(("\n".join(lines) + "\n").encode()))
    (rolled / "appstatus_local-2").write_bytes(b"")
    rows = read_event_logs(spark, str(tmp_path / "logs")).collect()
    per_log = {}
    for r in rows:
        per_log.setdefault(r.log_file.rsplit("/", 1)[-1], []).append(r.line)
    assert per_log == {"local-1": lines, "eventlog_v2_local-2": lines + lines}
