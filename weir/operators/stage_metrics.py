"""Stage metrics from Spark event logs (one JSON event per line).

Lines are parsed with an explicit schema (no inference pass); lines that do not
parse are skipped.  Metric values are read from each stage's ``Accumulables``
with higher-order array functions inside the row, so no explode or pivot shuffle
is needed.  The job group of a stage comes from its StageSubmitted event, joined
on (log, stage, attempt) after both sides are reduced to one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.session import scratch_dir
from weir.sinks.files import write_report
from weir.tables import load_table

EVENT_SCHEMA = (
    "Event string, "
    "`Stage Info` struct<`Stage ID`: int, `Stage Attempt ID`: int, `Number of Tasks`: int, "
    "`Submission Time`: bigint, `Completion Time`: bigint, `Failure Reason`: string, "
    "Accumulables: array<struct<ID: bigint, Name: string, Value: string>>>, "
    "Properties map<string,string>, "
    "`Executor ID` string, `Executor Info` struct<Host: string, `Total Cores`: int>"
)

# Output column and the accumulator it reads (prefix internal.metrics.), in order.
METRICS = (
    ("executor_run_time", "executorRunTime"),
    ("executor_cpu_time", "executorCpuTime"),
    ("jvm_gc_time", "jvmGCTime"),
    ("bytes_read", "input.bytesRead"),
    ("records_read", "input.recordsRead"),
    ("bytes_written", "output.bytesWritten"),
    ("shuffle_records_read", "shuffle.read.recordsRead"),
    ("shuffle_bytes_written", "shuffle.write.bytesWritten"),
    ("memory_bytes_spilled", "memoryBytesSpilled"),
    ("disk_bytes_spilled", "diskBytesSpilled"),
)


def parse_events(
    lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ("log_file",), events: tuple[str, ...] = ()
) -> DataFrame:
    """Parsed events; lines that are not JSON objects are dropped.

    With ``events``, lines are first screened by a regular expression on the
    event name, so the task-end events that make up most of a real log are never
    JSON-parsed; the parsed name is still checked, so the screen only saves work.
    """
    if events:
        names = "|".join(events)
        lines = lines.where(F.col(column).rlike(f'"Event"\\s*:\\s*"({names})"'))
    ev = lines.select(*keep, F.from_json(F.col(column), EVENT_SCHEMA).alias("e"))
    ev = ev.where(F.col("e.Event").isNotNull())
    if events:
        ev = ev.where(F.col("e.Event").isin(*events))
    return ev.select(*keep, "e.*")


def accumulable(accs: Column, name: str) -> Column:
    """The value of the named accumulator as bigint (numbers or numeric text), 0 if absent."""
    hit = F.get(F.filter(accs, lambda a: a["Name"] == F.lit(f"internal.metrics.{name}")), 0)["Value"]
    return F.coalesce(hit.try_cast("decimal(38,6)").try_cast("bigint"), F.lit(0).cast("long"))


def stage_metrics_of(events: DataFrame) -> DataFrame:
    """One row per completed stage attempt with its job group and metrics.

    Submitted and completed events are read in one pass and grouped by (log,
    stage, attempt): the job group comes from the submitted event, everything
    else from the completed ones, which are kept as a list (an attempt completes
    once, or a few times when a log repeats lines) and exploded back into rows.
    One scan and one shuffle, no join.
    """
    info = F.col("`Stage Info`")
    completed = F.col("Event") == "SparkListenerStageCompleted"
    rows = events.where(F.col("Event").isin("SparkListenerStageSubmitted", "SparkListenerStageCompleted")).select(
        "log_file",
        info["Stage ID"].alias("stage_id"),
        info["Stage Attempt ID"].alias("attempt"),
        completed.alias("completed"),
        F.when(~completed, F.col("Properties").getItem("spark.jobGroup.id")).alias("job_group"),
        F.when(completed, info["Number of Tasks"]).alias("tasks"),
        F.when(completed, info["Completion Time"] - info["Submission Time"]).alias("duration_ms"),
        F.when(completed, info["Failure Reason"].isNotNull()).alias("failed"),
        *[F.when(completed, accumulable(info["Accumulables"], acc)).alias(col) for col, acc in METRICS],
    )
    measures = ["tasks", "duration_ms", "failed", *[c for c, _ in METRICS]]
    grouped = rows.groupBy("log_file", "stage_id", "attempt").agg(
        F.max("job_group").alias("job_group"),
        F.collect_list(F.when(F.col("completed"), F.struct(*measures))).alias("done"),
    )
    return grouped.select("log_file", "stage_id", "attempt", "job_group", F.explode("done").alias("d")).select(
        "log_file", "stage_id", "attempt", "job_group", *[F.col(f"d.{c}").alias(c) for c in measures]
    )


def stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per completed stage attempt metrics over the stored event logs."""
    events = ("SparkListenerStageSubmitted", "SparkListenerStageCompleted")
    return stage_metrics_of(parse_events(load_table(spark, root, "event_log"), events=events))


def metrics_report(stages: DataFrame) -> DataFrame:
    """Totals per (log, job group); a null group is its own group."""
    return stages.groupBy("log_file", "job_group").agg(
        F.count(F.lit(1)).alias("stages"),
        F.sum(F.col("tasks").cast("long")).alias("tasks"),
        F.sum("duration_ms").alias("elapsed_ms"),
        F.sum("executor_run_time").alias("executor_run_time"),
        F.sum("executor_cpu_time").alias("executor_cpu_time"),
        F.sum("bytes_read").alias("bytes_read"),
        F.sum("shuffle_bytes_written").alias("shuffle_bytes_written"),
        F.sum(F.col("memory_bytes_spilled") + F.col("disk_bytes_spilled")).alias("spilled_bytes"),
    )


def stage_metrics_totals(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Stage totals per log and job group, also written as one CSV file with a header."""
    totals = metrics_report(stage_metrics(spark, root))
    write_report(
        totals, report_path or scratch_dir(spark, "stage-metrics"), header=True, order_by=("log_file", "job_group")
    )
    return totals


def concat_values(
    df: DataFrame, value: str, order_by: str, by: tuple[str, ...] = (), sep: str = ",", alias: str = "values"
) -> DataFrame:
    """Reduce a column to one separated string per group, in a fixed order.

    Values are sorted by ``order_by`` (then by value, so equal keys are stable).
    Each group's values are gathered into one row, so groups must be bounded,
    as executors per application are.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("k"), F.col(value).alias("v"))))
    return df.groupBy(*by).agg(F.array_join(F.transform(pairs, lambda p: p["v"]), sep).alias(alias))


def executor_hosts_concat(spark: SparkSession, root: str) -> DataFrame:
    """Executor hosts of each application log as one comma-separated string."""
    events = parse_events(load_table(spark, root, "event_log"), events=("SparkListenerExecutorAdded",))
    added = events.where(F.col("Event") == "SparkListenerExecutorAdded").select(
        "log_file",
        F.col("`Executor ID`").try_cast("bigint").alias("executor_id"),
        F.col("`Executor Info`.Host").alias("host"),
    )
    return concat_values(added, "host", "executor_id", by=("log_file",), alias="hosts")


STAGE_METRICS_SQL = """
WITH ev AS (SELECT log_file, line::JSON AS j FROM event_log WHERE json_valid(line)),
c AS (
  SELECT log_file, (j->'Stage Info'->>'Stage ID')::INTEGER AS stage_id,
         (j->'Stage Info'->>'Stage Attempt ID')::INTEGER AS attempt,
         (j->'Stage Info'->>'Number of Tasks')::INTEGER AS tasks,
         (j->'Stage Info'->>'Completion Time')::BIGINT - (j->'Stage Info'->>'Submission Time')::BIGINT AS duration_ms,
         (j->'Stage Info'->'Failure Reason') IS NOT NULL AS failed,
         j->'Stage Info'->'Accumulables' AS accs
  FROM ev WHERE j->>'Event' = 'SparkListenerStageCompleted'),
s AS (
  SELECT log_file, (j->'Stage Info'->>'Stage ID')::INTEGER AS stage_id,
         (j->'Stage Info'->>'Stage Attempt ID')::INTEGER AS attempt,
         max(j->'Properties'->>'spark.jobGroup.id') AS job_group
  FROM ev WHERE j->>'Event' = 'SparkListenerStageSubmitted' GROUP BY ALL),
m AS (
  SELECT c.log_file, c.stage_id, c.attempt, a->>'Name' AS name, TRY_CAST(TRY_CAST(a->>'Value' AS DECIMAL(38,6)) AS BIGINT) AS v
  FROM c, unnest(from_json(c.accs, '["JSON"]')) AS t(a))
SELECT c.log_file, c.stage_id, c.attempt, s.job_group, c.tasks, c.duration_ms, c.failed,
""" + ",\n".join(
    f"  coalesce((SELECT first(v) FROM m WHERE m.log_file = c.log_file AND m.stage_id = c.stage_id "
    f"AND m.attempt = c.attempt AND m.name = 'internal.metrics.{acc}'), 0) AS {col}"
    for col, acc in METRICS
) + """
FROM c LEFT JOIN s ON c.log_file = s.log_file AND c.stage_id = s.stage_id AND c.attempt = s.attempt
"""

EXECUTOR_HOST_LISTS_SQL = """
WITH ev AS (SELECT log_file, line::JSON AS j FROM event_log WHERE json_valid(line))
SELECT log_file, string_agg(j->'Executor Info'->>'Host', ',' ORDER BY TRY_CAST(j->>'Executor ID' AS BIGINT), j->'Executor Info'->>'Host') AS hosts
FROM ev WHERE j->>'Event' = 'SparkListenerExecutorAdded' GROUP BY log_file
"""

STAGE_METRIC_TOTALS_SQL = (
    "WITH s AS ("
    + STAGE_METRICS_SQL
    + ") SELECT log_file, job_group, count(*) AS stages, sum(tasks)::BIGINT AS tasks, "
    "sum(duration_ms)::BIGINT AS elapsed_ms, sum(executor_run_time)::BIGINT AS executor_run_time, "
    "sum(executor_cpu_time)::BIGINT AS executor_cpu_time, sum(bytes_read)::BIGINT AS bytes_read, "
    "sum(shuffle_bytes_written)::BIGINT AS shuffle_bytes_written, "
    "sum(memory_bytes_spilled + disk_bytes_spilled)::BIGINT AS spilled_bytes FROM s GROUP BY log_file, job_group"
)
