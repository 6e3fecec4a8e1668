"""The most simultaneous transfers against a plain sweep."""

import random

from tests.oracle import assert_same
from weir.operators.peak_load import TRANSFER_PEAK_LOAD_SQL, peak_load, transfer_peak_load


def test_equals_a_plain_sweep(spark):
    rnd = random.Random(4)
    rows = []
    for _ in range(800):
        start = rnd.randint(-50, 400)
        # A third of the transfers run on one host, some over many spans.
        rows.append((rnd.choice(["busy", *"abcdefgh"[:2]]), start, start + rnd.choice([1, 5, 20, 300])))
    want = {}
    for host in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == host]
        loads = [(sum(s <= t < e for s, e in own), -t) for t in {s for s, _ in own}]
        want[host] = (host, len(own), max(loads)[0], -max(loads)[1])
    intervals = spark.createDataFrame(rows, "hostname string, start_ms long, end_ms long")
    for span in (7, 100, 10**6):
        assert sorted(map(tuple, peak_load(intervals, span).collect())) == sorted(want.values())
    assert peak_load(intervals.limit(0)).count() == 0


def test_stored_messages(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(transfer_peak_load(spark, root), root, TRANSFER_PEAK_LOAD_SQL) > 0
