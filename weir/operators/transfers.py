"""Batch jobs over stored file-transfer messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.transfers import parse_transfers
from weir.tables import load_table


def transfer_messages(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """The stored transfer messages (selected columns)."""
    return load_table(spark, root, "transfer_messages").select(*cols)


def transfer_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every stored message parsed into typed columns, invalid ones flagged."""
    return parse_transfers(transfer_messages(spark, root, "partition", "offset", "value"), "value", on_invalid="flag")


# DuckDB statement of the parsed fields: keys are matched in their snake_case or
# camelCase spelling (the double-underscore spelling for the error message).
TRANSFER_FIELDS_SQL = """
WITH m AS (SELECT "partition", "offset", TRY_CAST(decode(value) AS JSON) AS j FROM transfer_messages),
d AS (SELECT "partition", "offset",
        CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(j->'data', NULL) END AS data FROM m),
f AS (SELECT "partition", "offset",
        CASE WHEN json_type(data) = 'OBJECT' THEN coalesce(data->'src_hostname', data->'srcHostname') END AS s,
        CASE WHEN json_type(data) = 'OBJECT' THEN coalesce(data->'dst_hostname', data->'dstHostname') END AS t,
        CASE WHEN json_type(data) = 'OBJECT' THEN coalesce(data->'file_metadata', data->'fileMetadata') END AS fm,
        CASE WHEN json_type(data) = 'OBJECT' THEN coalesce(data->'job_state', data->'jobState') END AS js,
        CASE WHEN json_type(data) = 'OBJECT' THEN coalesce(data->'t__error_message', data->'tErrorMessage') END AS em
      FROM d),
v AS (SELECT *, coalesce(json_type(s) = 'VARCHAR' AND json_type(t) = 'VARCHAR', false) AS valid FROM f)
SELECT "partition", "offset", valid,
  CASE WHEN valid THEN s->>'$' END AS src_hostname,
  CASE WHEN valid THEN t->>'$' END AS dst_hostname,
  CASE WHEN valid THEN CASE WHEN json_type(fm) = 'OBJECT' AND json_type(coalesce(fm->'filesize', NULL)) IN ('BIGINT', 'UBIGINT')
                            THEN (fm->>'filesize')::BIGINT ELSE 0 END END AS filesize,
  CASE WHEN valid AND json_type(js) = 'VARCHAR' THEN js->>'$' END AS job_state,
  CASE WHEN valid AND json_type(em) = 'VARCHAR' THEN em->>'$' END AS error_message
FROM v
"""

# Valid messages, one row per distinct value, with the two numbers that the clean topic adds.
CLEAN_TRANSFERS_SQL = (
    "WITH p AS ("
    + TRANSFER_FIELDS_SQL
    + """), m AS (
  SELECT DISTINCT ON (m.value) p.*, decode(m.value)::JSON->'data' AS data
  FROM transfer_messages m JOIN p ON p."partition" = m."partition" AND p."offset" = m."offset" WHERE p.valid),
n AS (SELECT *, coalesce(data->'file_id', data->'fileId') AS f, coalesce(data->'tr_timestamp_complete', data->'trTimestampComplete') AS c FROM m)
SELECT CASE WHEN json_type(f) IN ('BIGINT', 'UBIGINT') THEN (f->>'$')::BIGINT END AS file_id, src_hostname, dst_hostname, filesize,
       job_state, error_message, CASE WHEN json_type(c) IN ('BIGINT', 'UBIGINT') THEN (c->>'$')::BIGINT END AS completed_ms
FROM n"""
)

TRANSFER_LINK_VOLUME_SQL = (
    "WITH p AS ("
    + TRANSFER_FIELDS_SQL
    + ") SELECT src_hostname, dst_hostname, count(*) AS transfers, sum(filesize)::BIGINT AS bytes, "
    "count(*) FILTER (WHERE job_state = 'FAILED') AS failed FROM p WHERE valid GROUP BY src_hostname, dst_hostname"
)

TRANSFER_SUMMARY_LINES_SQL = (
    "WITH p AS ("
    + TRANSFER_FIELDS_SQL
    + ") SELECT \"partition\", \"offset\", 'From: ' || src_hostname || '; To: ' || dst_hostname || '; Size: ' "
    "|| filesize::VARCHAR AS summary FROM p WHERE valid"
)


def link_volume(parsed: DataFrame) -> DataFrame:
    """Transfers, bytes and failures per (source, destination) host pair."""
    return (
        parsed.where(F.col("valid"))
        .groupBy("src_hostname", "dst_hostname")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("filesize").alias("bytes"),
            F.count(F.when(F.col("job_state") == "FAILED", 1)).alias("failed"),
        )
    )


def transfer_link_volume(spark: SparkSession, root: str) -> DataFrame:
    """Link volume over all valid stored messages; redeliveries count each time."""
    messages = transfer_messages(spark, root, "value")
    return link_volume(parse_transfers(messages, "value", on_invalid="drop", keep=()))


HOUR_MS = 3_600_000


def transfer_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of FAILED transfers per source host and hour of completion.

    The hour is the start of the completion hour in epoch milliseconds (null when
    the message has no integer completion time); valid messages only.
    """
    messages = transfer_messages(spark, root, "value")
    parsed = parse_transfers(
        messages, "value", on_invalid="drop", keep=(), extra={"completed_ms": ("trTimestampComplete", "integer")}
    )
    hour = (F.floor(F.col("completed_ms") / HOUR_MS) * HOUR_MS).cast("long")
    per_hour = parsed.groupBy("src_hostname", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count(F.when(F.col("job_state") == "FAILED", 1)).alias("failed"),
    )
    return per_hour.withColumn("failure_rate", F.col("failed") / F.col("transfers"))


TRANSFER_FAILURE_RATE_SQL = """
WITH m AS (SELECT TRY_CAST(decode(value) AS JSON) AS j FROM transfer_messages),
d AS (SELECT CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'data') = 'OBJECT' THEN j->'data' END AS data FROM m),
f AS (SELECT coalesce(data->'src_hostname', data->'srcHostname') AS s, coalesce(data->'dst_hostname', data->'dstHostname') AS t,
             coalesce(data->'job_state', data->'jobState') AS js,
             coalesce(data->'tr_timestamp_complete', data->'trTimestampComplete') AS tc FROM d),
v AS (SELECT s->>'$' AS src_hostname,
             CASE WHEN json_type(tc) IN ('BIGINT', 'UBIGINT') THEN (floor((tc->>'$')::BIGINT / 3600000) * 3600000)::BIGINT END AS hour_start_ms,
             CASE WHEN json_type(js) = 'VARCHAR' THEN js->>'$' END AS job_state
      FROM f WHERE json_type(s) = 'VARCHAR' AND json_type(t) = 'VARCHAR')
SELECT src_hostname, hour_start_ms, count(*) AS transfers, count(*) FILTER (WHERE job_state = 'FAILED') AS failed,
       count(*) FILTER (WHERE job_state = 'FAILED') / count(*) AS failure_rate
FROM v GROUP BY src_hostname, hour_start_ms
"""


def transfer_delivery_lag(spark: SparkSession, root: str, late_after_s: int = 3600) -> DataFrame:
    """Delay between transfer completion and delivery to the topic, per source host.

    Over valid messages with an integer completion time: messages, how many
    arrived more than ``late_after_s`` seconds after completion, and the mean and
    largest delay in seconds (message timestamp minus completion time).
    """
    messages = transfer_messages(spark, root, "timestamp", "value")
    parsed = parse_transfers(
        messages,
        "value",
        on_invalid="drop",
        keep=("timestamp",),
        extra={"completed_ms": ("trTimestampComplete", "integer")},
    ).where(F.col("completed_ms").isNotNull())
    lag = (F.unix_micros("timestamp") - F.col("completed_ms") * 1000) / 1e6
    return (
        parsed.withColumn("lag", lag)
        .groupBy("src_hostname")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("lag") > late_after_s, 1)).alias("late"),
            F.avg("lag").alias("mean_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


TRANSFER_DELIVERY_LAG_SQL = """
WITH m AS (SELECT timestamp AS ts, TRY_CAST(decode(value) AS JSON) AS j FROM transfer_messages),
d AS (SELECT ts, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'data') = 'OBJECT' THEN j->'data' END AS data FROM m),
f AS (SELECT ts, coalesce(data->'src_hostname', data->'srcHostname') AS s, coalesce(data->'dst_hostname', data->'dstHostname') AS t,
             coalesce(data->'tr_timestamp_complete', data->'trTimestampComplete') AS tc FROM d),
v AS (SELECT s->>'$' AS src_hostname, (epoch_us(ts) - (tc->>'$')::BIGINT * 1000) / 1e6 AS lag
      FROM f WHERE json_type(s) = 'VARCHAR' AND json_type(t) = 'VARCHAR' AND json_type(tc) IN ('BIGINT', 'UBIGINT'))
SELECT src_hostname, count(*) AS messages, count(*) FILTER (WHERE lag > 3600) AS late,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM v GROUP BY src_hostname
"""
