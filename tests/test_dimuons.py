"""Muon pair masses against a double loop over events."""

import math
import random

from tests.oracle import assert_same
from weir.operators.dimuons import DIMUON_SPECTRUM_SQL, dimuon_mass_spectrum, opposite_pairs
from weir.operators.nested import read_tree

LEAF = "qx3_:int,pt_:double,eta_:double,phi_:double,mass_:double,pdgId_:int"
SCHEMA = (
    "run long, luminosityBlock long, event long, recoMuons_muons__RECO_ struct<present:boolean,"
    f"recoMuons_muons__RECO_obj:array<struct<`reco::RecoCandidate`:struct<`reco::LeafCandidate`:struct<{LEAF}>>>>>"
)


def test_equals_a_double_loop(spark):
    rnd, rows, masses = random.Random(7), [], []

    def muon():
        return (rnd.choice([3, -3, 0]), rnd.uniform(1, 50), rnd.uniform(-2, 2), rnd.uniform(-3, 3), 0.105, rnd.choice([13, None]))

    for event in range(60):
        muons = [muon() for _ in range(rnd.choice([0, 1, 2, 5, 30]))] + [None, (3, None, 1.0, 1.0, 0.1, 13)]
        rows.append((1, 2, event, (True, [((m,),) for m in muons])))
        vectors = []
        for m in muons:
            if m and m[1] is not None:
                q, pt, eta, phi, mass, _ = m
                px, py, pz = pt * math.cos(phi), pt * math.sin(phi), pt * math.sinh(eta)
                vectors.append((q, px, py, pz, math.sqrt(px**2 + py**2 + pz**2 + mass**2)))
        for a in vectors:
            for b in vectors:
                if a[0] > 0 > b[0]:
                    px, py, pz, e = (x + y for x, y in zip(a[1:], b[1:]))
                    masses.append(math.sqrt(e * e - px * px - py * py - pz * pz))
    rows += [rows[5], (1, 2, 1000, None), (1, 2, 1001, (False, None))]
    got = [r.mass for r in opposite_pairs(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) > 100 and all(math.isclose(a, b, rel_tol=1e-6) for a, b in zip(sorted(got), sorted(masses), strict=True))


def test_stored_events(spark, sf001, odd):
    assert read_tree(spark, sf001, "muon_events").count() == read_tree(spark, sf001).count()
    for root in (sf001, odd):
        assert assert_same(dimuon_mass_spectrum(spark, root), root, DIMUON_SPECTRUM_SQL) > 0
