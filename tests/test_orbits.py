"""Detector events and readout gaps against plain models and SQL."""

import random

from tests.oracle import assert_same
from weir.functions.words import encode_word
from weir.operators import orbits


def _made_up_run(spark):
    """One run whose counter wraps, with lost, late, repeated and broken words; returns rows in order of sending."""
    rnd, rows, orbit = random.Random(5), [], {f: 2**31 - 40 for f in (3, 7)}
    for number in range(1, 400):
        for fpga in orbit:
            orbit[fpga] += rnd.choice([0, 0, 1, 1, 1, 9])
            value = encode_word({"HEAD": number % 3, "FPGA": fpga, "TDC_CHANNEL": number % 5, "ORBIT_CNT": orbit[fpga], "BX_COUNTER": rnd.randint(0, 9)})
            rows.append((1, number, rnd.choice([value] * 9 + [value + b"xyz", value[:5], None])))
    sent = [r for r in rows if rnd.random() > 0.05]
    return spark.createDataFrame(rnd.sample(sent + sent[::9], len(sent + sent[::9])), "run long, word_number long, value binary").repartition(4), sent


def _fields(value):
    w = int.from_bytes(value[:8], "little")
    orbit = (w >> 17) & 0xFFFFFFFF
    return {"FPGA": (w >> 58) & 15, "orbit": orbit - (orbit >> 31 << 32), "hit": ((w >> 5) & 4095, (w >> 58) & 15, (w >> 49) & 511, w & 31)}


def test_events_hold_every_word_once(spark):
    messages, sent = _made_up_run(spark)
    want = {}
    for _, number, value in sent:
        if value and len(value) >= 8:
            f = _fields(value)
            want.setdefault(f["orbit"], set()).add((*f["hit"], number))
    got = {r.ORBIT_CNT: (r.words, r.fpgas, [tuple(h) for h in r.hits]) for r in orbits.build_events(messages).collect()}
    assert got == {o: (len(hits), len({h[1] for h in hits}), sorted(hits)) for o, hits in want.items()}


def test_gaps_are_found_over_ranges(spark):
    messages, sent = _made_up_run(spark)
    want = []
    for fpga in (3, 7):
        own = [(number, _fields(value)["orbit"]) for _, number, value in sent if value and len(value) >= 8 and _fields(value)["FPGA"] == fpga]
        for (before, old), (number, new) in zip(own, own[1:]):
            if (new - old) % 2**32 > 1 or number - before > 1:
                want.append((1, fpga, number, (new - old) % 2**32, number - before - 1))
    for size in (2, 30, 10**6):
        assert sorted(map(tuple, orbits.find_gaps(messages, size).collect())) == sorted(want)


def test_bursts_equal_a_plain_walk(spark):
    messages, sent = _made_up_run(spark)
    orbits_of, want = {}, []
    for _, number, value in sent:
        if value and len(value) >= 8:
            f = _fields(value)
            orbits_of.setdefault(f["orbit"], set()).add((*f["hit"][:3], number))
    for orbit, hits in orbits_of.items():
        bursts = []
        for hit in sorted(hits):
            if bursts and hit[0] - bursts[-1][-1][0] <= 1:
                bursts[-1].append(hit)
            else:
                bursts.append([hit])
        want += [(1, orbit, b[0][0], b[-1][0], len(b), n) for b in bursts if (n := len({h[1:3] for h in b})) >= 2]
    assert sorted(map(tuple, orbits.find_bursts(messages, 1, 2).collect())) == sorted(want) != []


def test_stored_words(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(orbits.orbit_event_building(spark, root), root, orbits.ORBIT_EVENTS_SQL) > 0
        assert assert_same(orbits.orbit_gaps(spark, root), root, orbits.ORBIT_GAPS_SQL) > 0
        assert assert_same(orbits.muon_hit_bursts(spark, root), root, orbits.HIT_BURSTS_SQL) > 0
