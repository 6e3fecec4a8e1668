"""Items bought together and outlying hosts, against plain loops and SQL."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from statistics import median

from tests.oracle import assert_same
from weir.operators.host_outliers import HOST_OUTLIERS_SQL, find_outliers, host_metric_outliers
from weir.plans.baskets import ITEM_PAIRS_SQL, items_bought_together, items_together


def test_pairs_equal_a_plain_count(spark):
    rnd = random.Random(3)
    rows = [(t, rnd.choice([1, 1, 2, 3, *range(4, 20)])) for t in range(200) for _ in range(rnd.randint(1, 6))]
    baskets = {t: {i for u, i in rows if u == t} for t, _ in rows}
    single, pairs = Counter(i for b in baskets.values() for i in b), Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    least = sorted(pairs.values())[-20]
    got = items_together(spark.createDataFrame(rows + rows[:50], "ss_ticket_number long, ss_item_sk long"), least / 200).collect()
    assert {(r.item_a, r.item_b): r.tickets for r in got} == {p: n for p, n in pairs.items() if n >= least}
    assert all(abs(r.lift - r.tickets * 200 / (single[r.item_a] * single[r.item_b])) < 1e-9 for r in got)


def test_outliers_equal_plain_medians(spark):
    rnd, day = random.Random(8), dt.date(2026, 3, 2)
    rows = [(day, f"h{h}", rnd.choice(["Web", " web "]), None, "load", rnd.gauss(50 if h == 4 else 5, 1)) for h in range(12) for _ in range(rnd.randint(1, 9))]
    rows += [(day, None, "web", None, "load", 1e9), (day, "x", "  ", None, "load", 1.0), (day, "x", None, None, "load", 1.0), (day, "y", "alone", "m", "load", 1.0)]
    values = {h: median(r[5] for r in rows if r[1] == h) for h in {r[1] for r in rows[:-4]}}
    middle = median(values.values())
    spread = median(abs(v - middle) for v in values.values())
    got = find_outliers(spark.createDataFrame(rows, "day date, hostname string, toplevel_hostgroup string, metric_name string, metric_key string, value double"))
    assert {r.hostname for r in got.collect()} == {h for h, v in values.items() if abs(v - middle) / spread > 5} >= {"h4"}


def test_stored_tables(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(items_bought_together(spark, root), root, ITEM_PAIRS_SQL) > 0
        assert_same(host_metric_outliers(spark, root), root, HOST_OUTLIERS_SQL)
