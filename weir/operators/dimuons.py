"""The invariant mass of muon pairs, in which particles that decay to two muons show as peaks.

Pairs are formed inside each event's arrays, so nothing is joined; only events that hold both
charges are shuffled, to count an event once that overlapping input files hold twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.operators.nested import EVENT_KEYS, read_tree, select_nested

_USED = ("qx3_", "pt_", "eta_", "phi_", "mass_")


def _momentum(muon: Column) -> Column:
    """A muon's momentum and energy from its transverse momentum, angles and mass."""
    px, py, pz = muon["pt_"] * F.cos(muon["phi_"]), muon["pt_"] * F.sin(muon["phi_"]), muon["pt_"] * F.sinh(muon["eta_"])
    energy = F.sqrt(px * px + py * py + pz * pz + muon["mass_"] * muon["mass_"])
    return F.struct(px.alias("px"), py.alias("py"), pz.alias("pz"), energy.alias("e"))


def _pair_mass(a: Column, b: Column) -> Column:
    px, py, pz, e = (a[name] + b[name] for name in ("px", "py", "pz", "e"))
    return F.sqrt(F.greatest(e * e - px * px - py * py - pz * pz, F.lit(0.0)))


def opposite_pairs(events: DataFrame) -> DataFrame:
    """(mass) in GeV of every pair of a positive and a negative muon of one event.

    Rows with the same event keys are one event.  Muons that are null or lack a field needed here
    are left out, and so are pairs whose mass is not a number.
    """
    muons = select_nested(events, keep=EVENT_KEYS)

    def of_charge(sign: int) -> Column:
        whole = F.filter("muons", lambda m: F.forall(F.array(*(m[c].isNotNull() for c in _USED)), lambda known: known) & (F.signum(m["qx3_"]) == sign))
        return F.transform(whole, _momentum)

    charged = muons.select(*EVENT_KEYS, of_charge(1).alias("positive"), of_charge(-1).alias("negative"))
    once = charged.where((F.size("positive") > 0) & (F.size("negative") > 0)).dropDuplicates(list(EVENT_KEYS))
    masses = F.flatten(F.transform("positive", lambda a: F.transform("negative", lambda b: _pair_mass(a, b))))
    return once.select(F.explode(masses).alias("mass")).where(~F.isnan("mass"))


def dimuon_mass_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Opposite-charge muon pairs per whole GeV of their mass."""
    masses = opposite_pairs(read_tree(spark, root, "Events"))
    return masses.groupBy(F.floor("mass").cast("int").alias("mass_gev")).agg(F.count("*").alias("pairs"))


DIMUON_SPECTRUM_SQL = """
WITH e AS (SELECT DISTINCT ON (run, luminosityBlock, event) run, luminosityBlock, event,
                  recoMuons_muons__RECO_.recoMuons_muons__RECO_obj AS muons FROM muon_events),
u AS (SELECT run, luminosityBlock, event, unnest(muons)."reco::RecoCandidate"."reco::LeafCandidate" AS m FROM e),
p AS (SELECT run, luminosityBlock, event, m.qx3_ AS q, m.pt_ * cos(m.phi_) AS px, m.pt_ * sin(m.phi_) AS py,
             m.pt_ * (exp(m.eta_) - exp(-m.eta_)) / 2 AS pz, m.mass_ AS mass FROM u),
k AS (SELECT *, sqrt(px * px + py * py + pz * pz + mass * mass) AS e FROM p),
d AS (SELECT (a.e + b.e) ** 2 - (a.px + b.px) ** 2 - (a.py + b.py) ** 2 - (a.pz + b.pz) ** 2 AS square
      FROM k a JOIN k b USING (run, luminosityBlock, event) WHERE a.q > 0 AND b.q < 0)
SELECT floor(sqrt(greatest(square, 0)))::INTEGER AS mass_gev, count(*) AS pairs FROM d WHERE square IS NOT NULL GROUP BY 1
"""
