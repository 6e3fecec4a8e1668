"""weir: Spark jobs for detector readouts, transfer monitoring and retail warehouses.

Every public function takes a SparkSession or DataFrames and returns DataFrames.
Transformations are plain column expressions, so the same code runs on batch
tables and on streaming DataFrames; the caller owns the session and all paths.

Subpackages
-----------
functions  column-level transformations (word decoding, JSON normalisation, text)
sources    readers: JSON archives, binary record files, Spark event logs, topics,
           catalog registration
sinks      writers: Parquet tables, CSV reports, JSON result logs, topics
operators  grouped and nested operators (occupancy, delivery checks, stage metrics,
           statistics, transfer volumes, nested event projections)
plans      whole queries over the retail star schema and the benchmark workload
streaming  Structured Streaming jobs (live occupancy, transfer feed, replay)
jobs       the jobs over a table root by name; ``python -m weir`` runs them
"""

from weir.session import local_session, scratch_dir
from weir.tables import Warehouse, load_table

__all__ = ["Warehouse", "load_table", "local_session", "scratch_dir"]
