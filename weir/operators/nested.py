"""Nested data: muon collections in collision events and benchmark result arrays.

Field names that contain ``::`` or dots are reached with ``getField`` so they are
never split as paths.  Projections go through nested schema pruning, so a scan
reads only the leaves a query touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.sinks.files import preview
from weir.tables import load_table

# Path from an event row to the muon candidate struct: collection struct, array,
# then two nested candidate structs whose names contain '::'.
MUON_COLLECTION = ("recoMuons_muons__RECO_", "recoMuons_muons__RECO_obj")
MUON_CANDIDATE = ("reco::RecoCandidate", "reco::LeafCandidate")
EVENT_KEYS = ("run", "luminosityBlock", "event")


def nested_path(parts: Sequence[str]) -> Column:
    """A column for a path whose parts are exact field names (may contain '::' or '.')."""
    c = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        c = c.getField(p)
    return c


def select_nested(
    df: DataFrame,
    array_path: Sequence[str] = MUON_COLLECTION,
    element_path: Sequence[str] = MUON_CANDIDATE,
    alias: str = "muons",
    keep: Sequence[str] = EVENT_KEYS,
) -> DataFrame:
    """One row per event: the array with each element narrowed to ``element_path``.

    Order is kept; a null array stays null and a null element stays null.
    """
    def narrow(e: Column) -> Column:
        for p in element_path:
            e = e.getField(p)
        return e

    return df.select(*keep, F.transform(nested_path(array_path), narrow).alias(alias))


def flatten_nested(
    df: DataFrame,
    array_path: Sequence[str] = MUON_COLLECTION,
    element_path: Sequence[str] = MUON_CANDIDATE,
    index: str = "muon_index",
    keep: Sequence[str] = EVENT_KEYS,
) -> DataFrame:
    """One row per array element with its position and the leaf struct's fields."""
    exploded = df.select(*keep, F.posexplode(nested_path(array_path)).alias(index, "_element"))
    leaf = F.col("_element")
    for p in element_path:
        leaf = leaf.getField(p)
    return exploded.select(*keep, F.col(index).cast("int").alias(index), leaf.alias("_leaf")).select(
        *keep, index, "_leaf.*"
    )


EVENT_TREES = {"Events": "muon_events"}
"""The tables that hold the named trees of a root."""


def read_tree(spark: SparkSession, root: str, tree: str = "Events") -> DataFrame:
    """One named tree of nested events under ``root``; a tree that is not in EVENT_TREES is the table of its own name."""
    return load_table(spark, root, EVENT_TREES.get(tree, tree))


def muon_select(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """The muon candidates of every event, projected out of the nested event tree.

    Only the projected nested leaves are read.  With ``show`` the first 10 events
    are printed without truncation.
    """
    muons = select_nested(load_table(spark, root, "muon_events"))
    if show:
        preview(muons, n=10, truncate=False)
    return muons


def muon_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per reconstructed muon with its event identifiers and kinematics."""
    return flatten_nested(load_table(spark, root, "muon_events"))


MUON_ROWS_SQL = """
SELECT run, luminosityBlock, event, (u.pos - 1)::INTEGER AS muon_index,
       u.m."reco::RecoCandidate"."reco::LeafCandidate".qx3_ AS qx3_,
       u.m."reco::RecoCandidate"."reco::LeafCandidate".pt_ AS pt_,
       u.m."reco::RecoCandidate"."reco::LeafCandidate".eta_ AS eta_,
       u.m."reco::RecoCandidate"."reco::LeafCandidate".phi_ AS phi_,
       u.m."reco::RecoCandidate"."reco::LeafCandidate".mass_ AS mass_,
       u.m."reco::RecoCandidate"."reco::LeafCandidate".pdgId_ AS pdgId_
FROM muon_events,
     LATERAL (SELECT unnest(recoMuons_muons__RECO_.recoMuons_muons__RECO_obj) AS m,
                     generate_subscripts(recoMuons_muons__RECO_.recoMuons_muons__RECO_obj, 1) AS pos) u
"""


def explode_results(df: DataFrame) -> DataFrame:
    """One row per element of ``results`` with the iteration and run time in seconds."""
    rows = df.select("iteration", F.explode("results").alias("r"))
    return rows.select(
        "iteration",
        F.col("r.name").alias("queryName"),
        (F.col("r.executionTime") / 1000).alias("executionSeconds"),
    )


def workload_results_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Each query result of each benchmark iteration with its run time in seconds."""
    return explode_results(load_table(spark, root, "workload_runs"))


WORKLOAD_RESULT_ROWS_SQL = """
SELECT iteration, r.name AS queryName, r.executionTime / 1000 AS executionSeconds
FROM (SELECT iteration, unnest(results) AS r FROM workload_runs)
"""


MUON_COLLECTIONS_SQL = """
SELECT run, luminosityBlock, event,
       list_transform(recoMuons_muons__RECO_.recoMuons_muons__RECO_obj,
                      lambda m: m."reco::RecoCandidate"."reco::LeafCandidate") AS muons
FROM muon_events
"""
