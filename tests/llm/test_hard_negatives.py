"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest

from weir.llm import hard_negatives
from weir.llm.hard_negatives import Mining, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plainly_mined(rows, every, mining):
    """Sort all rows for each anchor."""
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label, _ in rows}
    out = []
    for anchor, (vector, label) in whole.items():
        if anchor % every:
            continue
        ranked = sorted((-int(vector @ v), i, other == label) for i, (v, other) in whole.items() if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2]][: mining.positives]:
            fit = [r for r in ranked if not r[2] and mining.least * -s <= -100 * r[0] <= mining.most * -s][: mining.negatives]
            out += [(anchor, positive, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(fit)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a common one, so that many scores lie close together; some are equal and some are zero."""
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=12) * 0.4 + 0.5).round(1).tolist(), int(rng.integers(4)), "x") for i in range(600)]
    for i in range(100, 140):
        rows[i] = (i, rows[99][1], i % 3, "x")
    return [*rows[:500], *((i, [0.0] * 12, i % 2, "x") for i in range(500, 600))]


def test_equals_a_search_over_all_pairs(spark, vectors, monkeypatch):
    odd = [(1000, None, 1, "x"), (1050, [None] * 12, 1, "x"), (1001, [float("nan")] * 12, 1, "x"), (1100, [float("inf")] * 12, 1, "x"), (1003, [1.0] * 12, None, "x"), (None, [1.0] * 12, 1, "x")]
    table = spark.createDataFrame([*vectors, *odd, vectors[3], vectors[50], vectors[50]], SCHEMA).repartition(5)
    want = plainly_mined(vectors, 50, Mining())
    assert len(want) > 50
    assert sorted(map(tuple, mine_hard_negatives(table).collect())) == want
    monkeypatch.setattr(hard_negatives, "ANCHOR_BATCH", 5)
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    few = Mining(positives=2, negatives=4, least=80, most=100)
    assert sorted(map(tuple, mine_hard_negatives(table, mining=few).collect())) == plainly_mined(vectors, 50, few)


def test_large_components_and_short_vectors(spark):
    rows = [(0, [3e6, 2e6, 1.0], 1), (1, [3e6, 2e6, 7.0], 1), (2, [3e6, 1e6], 2), (3, [], 2), (4, [3e6, 1.5e6, 0.0, 9.0], 3)]
    got = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    scores = {i: sum(int(256 * a) * int(256 * b) for a, b in zip(rows[0][1], v)) for i, v, _ in rows}
    assert [tuple(r) for r in got] == [(0, 1, 1, 4, scores[1], scores[4]), (0, 1, 2, 2, scores[1], scores[2])]


def test_without_rows_or_partners(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, [1.0], 1, "x"), (1, [1.0], 2, "x")], SCHEMA)).count() == 0
