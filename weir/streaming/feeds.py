"""Structured Streaming jobs over message topics.

* ``occupancy_feed``: running count of decoded words per FPGA, emitted in full
  after every micro-batch (complete mode).  The state is one row per FPGA (16 at
  most); the checkpoint makes a restart resume without loss or double counting.
* ``transfer_feed``: one summary line per valid transfer message in fixed
  processing-time batches; invalid messages are quarantined with their
  partition and offset instead of failing the batch.
* ``preview_sink``: the first rows of each micro-batch, for monitoring.

Every micro-batch is written to its own ``batch_id=N`` folder with overwrite, so
a batch replayed after a failure replaces its earlier output: the sinks are
idempotent and the results exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weir.functions.transfers import parse_transfers, summary_line
from weir.functions.words import decode_words
from weir.operators.occupancy import occupancy


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _start(writer, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def occupancy_counts(stream: DataFrame, column: str = "value") -> DataFrame:
    """The running per-FPGA count of a topic stream (keeps only the value as event)."""
    return occupancy(decode_words(stream.select(F.col(column).alias("event")), "event", on_malformed="zero"))


def occupancy_feed(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Start the live occupancy count; each batch writes the complete table.

    The running state has at most one row per FPGA (16), and every input
    partition is aggregated before the shuffle, so a handful of state partitions
    serve any input volume; each state partition costs file writes per batch.
    The count is fixed in the checkpoint when the query first starts.
    """
    counts = occupancy_counts(stream)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    spark = stream.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _start(writer, checkpoint, trigger, name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The most recent complete table written by ``occupancy_feed``."""
    snapshots = spark.read.parquet(sink)
    last = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == last).drop("batch_id")


def transfer_feed(
    stream: DataFrame,
    sink: str,
    quarantine: str,
    checkpoint: str,
    interval: str = "15 seconds",
    preview_rows: int = 10,
    name: str | None = None,
) -> StreamingQuery:
    """Start the transfer summary feed in ``interval`` processing-time batches.

    ``stream`` needs ``partition``, ``offset`` and ``value``.  Valid messages
    become (partition, offset, summary) rows under ``sink``; invalid ones keep
    their partition, offset and raw value under ``quarantine``.  The first
    ``preview_rows`` lines of each batch are printed (0 turns that off).
    """
    parsed = parse_transfers(stream, "value", on_invalid="flag", keep=("partition", "offset", "value"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            lines = batch.where(F.col("valid")).select(
                "partition",
                "offset",
                summary_line(F.col("src_hostname"), F.col("dst_hostname"), F.col("filesize")).alias("summary"),
            )
            lines.write.mode("overwrite").parquet(_batch_path(sink, batch_id))
            bad = batch.where(~F.col("valid")).select("partition", "offset", "value")
            bad.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
            if preview_rows:
                lines.select("summary").show(preview_rows, truncate=False)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.outputMode("append").foreachBatch(write_batch)
    return _start(writer, checkpoint, {"processingTime": interval}, name)


def preview_sink(
    stream: DataFrame,
    n: int = 10,
    target: str = "console",
    checkpoint: str | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Show (``target='console'``) or store (``target`` = a folder) the first ``n``
    rows of every micro-batch while the stream runs."""
    if target == "console":
        writer = stream.writeStream.format("console").option("numRows", n).option("truncate", "false")
    else:

        def keep_head(batch: DataFrame, batch_id: int) -> None:
            batch.limit(n).write.mode("overwrite").parquet(_batch_path(target, batch_id))

        writer = stream.writeStream.foreachBatch(keep_head)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop; a failed query raises."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
