import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weir.functions.transfers import camel_name, camelize_fields, parse_transfers, rename_fields, summarize_transfers
from weir.operators import nested, runtimes, stage_metrics, transfers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfer_parse_matches_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    parsed = transfers.transfer_parse(spark, root)
    assert_same(parsed, root, transfers.TRANSFER_FIELDS_SQL)
    n_valid = parsed.where("valid").count()
    assert 0 < n_valid < parsed.count()
    volume = transfers.transfer_link_volume(spark, root)
    assert_same(volume, root, transfers.TRANSFER_LINK_VOLUME_SQL)
    assert volume.agg(F.sum("transfers")).first()[0] == n_valid


def test_transfer_edge_cases(spark):
    # Made-up transfer messages for the test.
    msgs = [
        '{"data":{"src_hostname":"a","dst_hostname":"b","file_metadata":{"filesize":5}}}',
        '{"data":{"srcHostname":"a","dst_hostname":"b"}}',
        '{"data":{"src_hostname":"a","dst_hostname":"b","file_metadata":{},"t__error_message":"x"}}',
        '{"data":{"src_hostname":"a","file_metadata":"x","dst_hostname":"b"}}',
        '{"data":{"src__hostname":" A ","dst_hostname":"b","file_metadata":{"filesize":2.5}}}',
        '{"data":{"src_hostname":"a","dst_hostname":"b","file_metadata":{"filesize":"7"}}}',
        '{"data":{"dst_hostname":"b"}}',
        '{"data":{"src_hostname":null,"dst_hostname":"b"}}',
        '{"data":{"src_hostname":12,"dst_hostname":"b"}}',
        '{bad',
        '[1, 2]',
        None,
    ]
    df = spark.createDataFrame([(i, 0, m.encode() if m else None) for i, m in enumerate(msgs)],
                               "offset long, partition int, value binary")
    out = {r["offset"]: r["summary"] for r in summarize_transfers(parse_transfers(df)).collect()}
    assert out == {
        0: "From: a; To: b; Size: 5",
        1: "From: a; To: b; Size: 0",
        2: "From: a; To: b; Size: 0",
        3: "From: a; To: b; Size: 0",
        4: "From:  A ; To: b; Size: 0",
        5: "From: a; To: b; Size: 0",
    }
    errors = parse_transfers(df).where("offset = 2").first()
    assert errors["error_message"] == "x"
    with pytest.raises(Exception):
        parse_transfers(df, on_invalid="fail").collect()


def test_camelize_and_rename(spark):
    df = spark.createDataFrame([((1, "e"),)], "data struct<src_host_name: int, t__error_message: string>")
    assert camel_name("t__error_message") == "tErrorMessage"
    out = camelize_fields(df)
    assert out.schema["data"].dataType.fieldNames() == ["srcHostName", "tErrorMessage"]
    renamed = rename_fields(df, {"t__error_message": "t_error_message"})
    assert renamed.schema["data"].dataType.fieldNames() == ["src_host_name", "t_error_message"]
    clash = spark.createDataFrame([((1, 2),)], "d struct<a_b: int, aB: int>")
    with pytest.raises(ValueError):
        camelize_fields(clash)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nested_queries_match_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(nested.muon_flatten(spark, root), root, nested.MUON_ROWS_SQL)
    assert_same(nested.muon_select(spark, root), root, nested.MUON_COLLECTIONS_SQL)
    assert_same(nested.workload_results_flatten(spark, root), root, nested.WORKLOAD_RESULT_ROWS_SQL)


def test_muon_select_reads_only_projected_columns(spark, sf0001):
    plan = nested.muon_select(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "present" not in read


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_queries_match_sql(spark, data_dir, scale, tmp_path):
    root = f"{data_dir}/{scale}"
    summary = runtimes.runtime_summary(spark, root, report_path=str(tmp_path / "summary"))
    assert_same(summary, root, runtimes.RUNTIME_SUMMARY_SQL)
    names = [r[0] for r in summary.collect()]
    assert names == sorted(names, key=lambda s: (s is not None, s.encode() if s else b""))
    assert assert_same(runtimes.cost_based_speedup(spark, root), root, runtimes.COST_BASED_SPEEDUP_SQL)
    assert_same(stage_metrics.stage_metrics(spark, root), root, stage_metrics.STAGE_METRICS_SQL)
    assert_same(stage_metrics.executor_hosts_concat(spark, root), root, stage_metrics.EXECUTOR_HOST_LISTS_SQL)


def test_runtime_summary_edge_cases(spark, tmp_path):
    rows = [(1, [("q10-v2.4", 400.0), ("q2-v2.4", 1999.0), ("q3-v2.4", None)]),
            (2, [("q10-v2.4", None), ("q2-v2.4", 2999.0)]), (3, None), (4, [])]
    df = spark.createDataFrame(rows, "iteration long, results array<struct<name: string, executionTime: double>>")
    out = runtimes.summarize_runtimes(nested.explode_results(df)).collect()
    assert [tuple(r) for r in out] == [("q10-v2.4", 0.0, 0, 0), ("q2-v2.4", 1.5, 1, 2), ("q3-v2.4", None, None, None)]
    from weir.sinks.files import write_report

    write_report(runtimes.summarize_runtimes(nested.explode_results(df)), str(tmp_path / "r"), order_by=("queryName",))
    files = list((tmp_path / "r").glob("part-*"))
    assert len(files) == 1
    assert files[0].read_text().splitlines() == ["q10-v2.4,0.0,0,0", "q2-v2.4,1.5,1,2", "q3-v2.4,,,"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_failure_rate_matches_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rates = transfers.transfer_failure_rate(spark, root)
    assert_same(rates, root, transfers.TRANSFER_FAILURE_RATE_SQL)
    total = rates.agg(F.sum("transfers")).first()[0]
    assert total == transfers.transfer_parse(spark, root).where("valid").count()


def test_camel_key_matches_python_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from weir.functions.transfers import camel_key

    keys = []

    @settings(max_examples=200, database=None)
    @given(st.text(alphabet="abcXY_1", min_size=0, max_size=12))
    def collect(k):
        keys.append(k)

    collect()
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.c for r in df.select("k", camel_key(F.col("k")).alias("c")).collect()}
    assert all(got[k] == camel_name(k) for k in keys), [(k, got[k], camel_name(k)) for k in keys if got[k] != camel_name(k)][:5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_lag_matches_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    lag = transfers.transfer_delivery_lag(spark, root)
    assert_same(lag, root, transfers.TRANSFER_DELIVERY_LAG_SQL)
    assert lag.agg(F.sum("late")).first()[0] > 0


def test_with_size_defaults_missing_values(spark):
    from weir.functions.transfers import with_size

    df = spark.createDataFrame([((5,),), ((None,),), (None,)], "fileMetadata struct<filesize: bigint>")
    assert [r.size for r in with_size(df).collect()] == [5, 0, 0]


def test_stage_totals_report_is_one_csv_with_header(spark, sf001, tmp_path):
    report = tmp_path / "totals"
    totals = stage_metrics.stage_metrics_totals(spark, sf001, report_path=str(report))
    parts = list(report.glob("part-*.csv"))
    assert len(parts) == 1
    lines = parts[0].read_text().splitlines()
    assert lines[0].split(",")[:3] == ["log_file", "job_group", "stages"]
    assert len(lines) == totals.count() + 1


def test_count_records_and_preview(spark):
    from weir.operators.occupancy import count_records
    from weir.sinks.files import preview

    df = spark.range(25).withColumnRenamed("id", "k")
    assert count_records(df).first().records == 25
    head = preview(df, n=4, order_by=("k",))
    assert [r.k for r in head.collect()] == [0, 1, 2, 3]
