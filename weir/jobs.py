"""Jobs that read the tables under a root folder, by name, for the command line.

Each job is a function of ``(spark, root)`` returning a DataFrame.  Jobs over
files rather than tables (JSON-lines archives, binary record files, replays) are
called from Python with their paths; see ``weir.sources`` and ``weir.streaming``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weir.operators import (
    archive_load,
    archive_metrics,
    delivery,
    dimuons,
    host_outliers,
    nested,
    occupancy,
    orbits,
    peak_load,
    runtimes,
    stage_metrics,
    statistics,
    transfers,
)
from weir.plans import baskets, generate, layout, planning_check, store_visits, workload
from weir.sources import catalog
from weir.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]


def table_jobs() -> dict[str, Job]:
    """Every job over the tables under a root, by name."""
    return {
        "fpga_occupancy": occupancy.fpga_occupancy,
        "channel_occupancy": occupancy.channel_occupancy,
        "dead_channels": occupancy.dead_channels,
        "readout_decode": occupancy.readout_decode,
        "readout_delivery_checks": delivery.readout_delivery_checks,
        "fpga_occupancy_stream": stream_jobs.fpga_occupancy_stream,
        "stream_batch_preview": stream_jobs.stream_batch_preview,
        "readout_publish": stream_jobs.readout_publish,
        "transfer_parse": transfers.transfer_parse,
        "transfer_link_volume": transfers.transfer_link_volume,
        "transfer_failure_rate": transfers.transfer_failure_rate,
        "transfer_delivery_lag": transfers.transfer_delivery_lag,
        "transfer_summary_stream": stream_jobs.transfer_summary_stream,
        "transfer_clean_topic": stream_jobs.transfer_clean_topic,
        "transfer_peak_load": peak_load.transfer_peak_load,
        "orbit_event_building": orbits.orbit_event_building,
        "orbit_gaps": orbits.orbit_gaps,
        "muon_hit_bursts": orbits.muon_hit_bursts,
        "host_metric_outliers": host_outliers.host_metric_outliers,
        "items_bought_together": baskets.items_bought_together,
        "dimuon_mass_spectrum": dimuons.dimuon_mass_spectrum,
        "archive_timeseries_load": archive_load.archive_timeseries_load,
        "archive_metric_summary": archive_metrics.archive_metric_summary,
        "muon_select": nested.muon_select,
        "muon_flatten": nested.muon_flatten,
        "workload_results_flatten": nested.workload_results_flatten,
        "runtime_summary": runtimes.runtime_summary,
        "cost_based_speedup": runtimes.cost_based_speedup,
        "stage_metrics": stage_metrics.stage_metrics,
        "stage_metrics_totals": stage_metrics.stage_metrics_totals,
        "executor_hosts_concat": stage_metrics.executor_hosts_concat,
        "table_statistics": statistics.table_statistics,
        "retail_table_registration": catalog.retail_table_registration,
        "retail_partitioned_write": layout.retail_partitioned_write,
        "retail_data_generation": generate.retail_data_generation,
        "benchmark_workload_run": workload.benchmark_workload_run,
        "optimizer_result_check": planning_check.optimizer_result_check,
        "web_sales_after_store_visit": store_visits.web_sales_after_store_visit,
        **workload.default_suite(),
    }
