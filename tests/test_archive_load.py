"""Loading the archive: kinds of values and times, repeated loads, unusable lines."""

import datetime as dt
import json

from tests.oracle import assert_same
from weir.operators.archive_load import ARCHIVE_SERIES_SQL, SERIES, archive_timeseries_load, load_archive


def _line(time, metrics, **fields):
    """A made-up archive record."""
    return json.dumps({"timestamp": time, "hostname": "h", "metric_name": "m", "body": {"metrics": metrics}, **fields})


def test_loads_can_be_repeated(spark, tmp_root):
    first = [
        ("a", _line(1_772_409_600_000, {"x": 1, "y": 2.5, "note": "long", "z": None}, toplevel_hostgroup=12)),
        ("a", _line("2026-03-02T01:00:00+01:00", {"x": 3})),
        ("a", _line("2026-03-02T01:00:00", {"x": 4})),
        ("b", '{"timestamp": 5'), ("b", '{"timestamp": 5'), ("b", '[{"timestamp": 5}]'), ("b", _line(1.5, {"x": 5})),
        ("b", _line(0, [1])), ("b", '{"timestamp": 1, "Timestamp": "no", "timestamp": 86400000, "body": {"metrics": {"x": 6}}}'),
    ]
    later = [first[0], ("c", first[1][1]), ("c", _line(1_772_409_600_000, {"x": 1})), ("c", "")]
    table, quarantine = f"{tmp_root}/series", f"{tmp_root}/quarantine"

    def load(rows):
        load_archive(spark.createDataFrame(rows, "source_file string, line string"), table, quarantine)
        series = sorted(tuple(str(v) for v in r) for r in spark.read.parquet(table).select(*SERIES).collect())
        return series, sorted((r.source_file, r.line) for r in spark.read.parquet(quarantine).collect())

    series, unusable = load(first)
    day = str(dt.date(2026, 3, 2))
    want = [
        ("1772409600000", day, "h", "12", "m", "x", "1.0"), ("1772409600000", day, "h", "12", "m", "y", "2.5"),
        ("1772409600000", day, "h", "None", "m", "x", "3.0"), ("86400000", "1970-01-02", "None", "None", "None", "x", "6.0"),
    ]
    assert series == want
    assert unusable == sorted(r for r in first if r not in (first[0], first[1], first[7], first[8]))
    assert load(first) == (series, unusable)
    more, put_aside = load(later)
    assert more == sorted([*want, ("1772409600000", day, "h", "None", "m", "x", "1.0")])
    assert put_aside == sorted([*unusable, ("c", "")])


def test_stored_archive(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(archive_timeseries_load(spark, root), root, ARCHIVE_SERIES_SQL) > 0
