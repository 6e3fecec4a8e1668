"""How many transfers run on a storage host at the same time, at most, and when.

Every transfer adds one to its hosts when it starts and takes one away when it ends.  The
running total is taken hour by hour: each hour begins with the sum of all hours before it,
so a busy host's events are spread over many tasks instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.functions.transfers import parse_transfers
from weir.operators.transfers import TRANSFER_FIELDS_SQL, transfer_messages

HOUR_MS = 3_600_000


def running_intervals(messages: DataFrame) -> DataFrame:
    """(hostname, start_ms, end_ms) of every transfer on each host it runs on, copies of a message once."""
    times = {"start_ms": ("trTimestampStart", "integer"), "end_ms": ("trTimestampComplete", "integer")}
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    parsed = parse_transfers(messages.select("value", digest), "value", on_invalid="drop", keep=("digest",), extra=times)
    hosts = F.array_distinct(F.array(F.lower("src_hostname"), F.lower("dst_hostname")))
    once = parsed.where("start_ms < end_ms").select("digest", hosts.alias("hosts"), "start_ms", "end_ms").dropDuplicates(["digest"])
    return once.select(F.explode("hosts").alias("hostname"), "start_ms", "end_ms")


def peak_load(intervals: DataFrame, span_ms: int = HOUR_MS) -> DataFrame:
    """Per hostname: transfers, the most that run at one moment, and the first such moment.

    ``intervals`` has one row per transfer and host, running from ``start_ms`` up to, but not
    including, ``end_ms``.  Running totals are taken within spans of ``span_ms``.
    """
    starts = F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started"))
    ends = F.struct(F.col("end_ms").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))
    events = intervals.select("hostname", F.inline(F.array(starts, ends)))
    span = F.floor(F.col("at") / F.lit(span_ms))
    moments = events.groupBy("hostname", span.alias("span"), "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))

    within = Window.partitionBy("hostname", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("running", F.sum("change").over(within))
    spans = running.groupBy("hostname", "span").agg(
        F.sum("change").alias("change"),
        F.sum("started").alias("started"),
        F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("top"),
    )
    earlier = Window.partitionBy("hostname").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    tops = spans.select("hostname", "started", F.struct((F.col("top.running") + carried).alias("running"), "top.before").alias("top"))
    found = tops.groupBy("hostname").agg(F.sum("started").alias("transfers"), F.max("top").alias("top"))
    return found.select("hostname", "transfers", F.col("top.running").alias("peak_transfers"), (-F.col("top.before")).alias("peak_start_ms"))


def transfer_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """The peak of simultaneous transfers on every storage host."""
    return peak_load(running_intervals(transfer_messages(spark, root, "value")))


TRANSFER_PEAK_LOAD_SQL = (
    "WITH p AS ("
    + TRANSFER_FIELDS_SQL
    + """), m AS (
  SELECT DISTINCT ON (m.value) lower(p.src_hostname) AS src, lower(p.dst_hostname) AS dst, decode(m.value)::JSON->'data' AS data
  FROM transfer_messages m JOIN p ON p."partition" = m."partition" AND p."offset" = m."offset" WHERE p.valid),
n AS (SELECT src, dst, coalesce(data->'tr_timestamp_start', data->'trTimestampStart') AS s,
             coalesce(data->'tr_timestamp_complete', data->'trTimestampComplete') AS e FROM m),
t AS (SELECT src, dst, (s->>'$')::BIGINT AS s, (e->>'$')::BIGINT AS e FROM n
      WHERE json_type(s) IN ('BIGINT', 'UBIGINT') AND json_type(e) IN ('BIGINT', 'UBIGINT')),
h AS (SELECT src AS hostname, s, e FROM t WHERE s < e UNION ALL SELECT dst, s, e FROM t WHERE s < e AND src <> dst),
c AS (SELECT hostname, s AS moment, 1 AS change FROM h UNION ALL SELECT hostname, e, -1 FROM h),
g AS (SELECT hostname, moment, sum(change) AS change FROM c GROUP BY hostname, moment),
r AS (SELECT hostname, moment, sum(change) OVER (PARTITION BY hostname ORDER BY moment) AS running FROM g),
k AS (SELECT hostname, max(running) AS peak FROM r GROUP BY hostname)
SELECT k.hostname, (SELECT count(*) FROM h WHERE h.hostname = k.hostname) AS transfers, k.peak::BIGINT AS peak_transfers,
       (SELECT min(moment) FROM r WHERE r.hostname = k.hostname AND r.running = k.peak) AS peak_start_ms
FROM k"""
)
