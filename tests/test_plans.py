"""Physical plan shape of the queries: what must hold at any scale."""

import re

import pytest

from weir.operators import delivery, nested, occupancy, stage_metrics, transfers
from weir.plans import workload

EXTRA = {
    "fpga_occupancy": occupancy.fpga_occupancy,
    "channel_occupancy": occupancy.channel_occupancy,
    "dead_channels": occupancy.dead_channels,
    "transfer_link_volume": transfers.transfer_link_volume,
    "stage_metrics": stage_metrics.stage_metrics,
    "muon_flatten": nested.muon_flatten,
    "readout_delivery_checks": delivery.readout_delivery_checks,
}
QUERIES = {**workload.default_suite(), **EXTRA}
FACTS = ("ds_store_sales", "ds_catalog_sales", "ds_web_sales")


def _plan(df) -> str:
    """The formatted explain text (untruncated, one block per operator)."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scans(plan: str) -> list[dict[str, str]]:
    """Attributes of each Parquet scan block of a formatted plan."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    scans = []
    for b in blocks:
        if re.match(r"\(\d+\) Scan parquet", b):
            scans.append(dict(re.findall(r"^(\w+): (.*)$", b, flags=re.M)))
    return scans


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, sf001, name):
    plan = _plan(QUERIES[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    scans = _scans(plan)
    assert scans
    # Fact scans never read every column.
    for scan in scans:
        if any(f"{t}.parquet" in scan.get("Location", "") for t in FACTS):
            assert scan["ReadSchema"].count(":") < 12, scan["ReadSchema"]
    if "Expand" in plan:
        # Rollups expand only pre-aggregated rows: a grouped aggregate feeds the Expand.
        tree = plan.split("\n\n")[0]
        assert re.search(r"Expand[\s\S]*HashAggregate", tree)


def test_calendar_is_broadcast_and_fact_filter_pushed(spark, sf001):
    from weir.plans.joins import compound_filter_sales

    plan = _plan(compound_filter_sales(spark, sf001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    sales = [s for s in _scans(plan) if "ds_store_sales" in s["Location"]][0]
    assert "GreaterThanOrEqual(ss_sales_price,10.00)" in sales["PushedFilters"]
    calendar = [s for s in _scans(plan) if "ds_date_dim" in s["Location"]][0]
    assert "EqualTo(d_year,2001)" in calendar["PushedFilters"]


def test_muon_projection_prunes_nested_leaves(spark, sf001):
    schema = _scans(_plan(nested.muon_select(spark, sf001, show=False)))[0]["ReadSchema"]
    assert "present" not in schema and "reco::LeafCandidate" in schema


def test_stage_metrics_scan_the_logs_once(spark, sf001):
    plan = _plan(stage_metrics.stage_metrics(spark, sf001))
    assert len(_scans(plan)) == 1
    assert "Join" not in plan.split("\n\n")[0]


def test_delivery_checks_scan_the_topic_once(spark, sf001):
    plan = _plan(delivery.readout_delivery_checks(spark, sf001))
    assert len(_scans(plan)) == 1
    tree = plan.split("\n\n")[0]
    assert "Join" not in tree and "Window" not in tree
