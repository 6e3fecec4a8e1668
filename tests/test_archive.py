import json

# Made-up monitoring records for the test, including broken and odd lines.
LINES = [
    '{"toplevel_hostgroup":"batch","timestamp":1,"body":{"metrics":{"a":1},"tags":["x"]}}',
    '{"toplevel_hostgroup":42,"timestamp":"2026-03-02T00:00:00Z","body":{"metrics":{"a":1.5}}}',
    '{"toplevel_hostgroup":"","hostname":"h1"}',
    '{"toplevel_hostgroup":null,"hostname":7}',
    '{"id":1}',
    '{"toplevel_hostgroup":" Zoë ",',
    '{"id":1}',
]


def _archive(tmp_path):
    d = tmp_path / "archive"
    d.mkdir()
    (d / "part-0.json").write_text("\n".join(LINES[:4]) + "\n", encoding="utf-8")
    (d / "part-1.json").write_text("\n".join(LINES[4:]) + "\n", encoding="utf-8")
    return str(d)


def test_metric_summary_matches_sql(spark, data_dir):
    from tests.oracle import assert_same
    from weir.operators import archive_metrics as am

    for scale in ("sf0.01", "odd"):
        root = f"{data_dir}/{scale}"
        assert assert_same(am.archive_metric_summary(spark, root), root, am.ARCHIVE_METRIC_SUMMARY_SQL) > 0


def test_metric_values_skip_non_numeric(spark):
    from weir.operators.archive_metrics import metric_values

    # Made-up monitoring records for the test.
    lines = ['{"metric_name":"m","body":{"metrics":{"a":1,"b":2.5,"note":"x","c":null,"d":{"e":1}}}}',
             '{"metric_name":"m","body":{"metrics":"oops"}}', '{"metric_name":"m",', '[1]']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted((r.metric, r.value) for r in metric_values(df).collect())
    assert got == [("a", 1.0), ("b", 2.5)]
