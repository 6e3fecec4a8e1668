"""Streaming jobs over the stored topics, run until they have caught up.

Each job subscribes to a table stored as a file-backed topic, runs its feed with
a fresh checkpoint and sink under the session's checkpoint area, and returns what
the sink holds once everything available has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.words import decode_words
from weir.session import scratch_dir
from weir.sinks.topics import publish
from weir.sources.topics import Topic, read_topic, table_topic
from weir.streaming.feeds import drain, latest_snapshot, occupancy_feed, preview_sink, transfer_feed
from weir.streaming.relay import read_clean_transfers, relay_transfers
from weir.tables import load_table

READOUT_TOPIC = "dt-readout"
TRANSFER_TOPIC = "transfer-complete"


# Files per micro-batch: a large backlog is consumed in bounded, checkpointed steps.
MAX_FILES_PER_TRIGGER = 1000


def fpga_occupancy_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Live words-per-FPGA count over the readout topic; the final complete table."""
    stream = read_topic(
        spark, table_topic(root, "readout_words", READOUT_TOPIC), max_files_per_trigger=max_files_per_trigger
    )
    sink, checkpoint = scratch_dir(spark, "occupancy-sink"), scratch_dir(spark, "occupancy-checkpoint")
    drain(occupancy_feed(stream, sink, checkpoint, trigger={"availableNow": True}))
    return latest_snapshot(spark, sink)


def transfer_summary_stream(spark: SparkSession, root: str, interval: str = "15 seconds") -> DataFrame:
    """Summary lines of the transfer topic in processing-time batches, caught up."""
    stream = read_topic(
        spark,
        table_topic(root, "transfer_messages", TRANSFER_TOPIC),
        columns=("partition", "offset", "value"),
        max_files_per_trigger=MAX_FILES_PER_TRIGGER,
    )
    sink, quarantine = scratch_dir(spark, "transfer-sink"), scratch_dir(spark, "transfer-quarantine")
    drain(transfer_feed(stream, sink, quarantine, scratch_dir(spark, "transfer-checkpoint"), interval=interval))
    return spark.read.parquet(sink).select("partition", "offset", "summary")


def transfer_clean_topic(spark: SparkSession, root: str) -> DataFrame:
    """The transfer topic relayed to a clean topic until it has caught up; the clean topic's messages."""
    stream = read_topic(
        spark,
        table_topic(root, "transfer_messages", TRANSFER_TOPIC),
        columns=("partition", "offset", "value"),
        max_files_per_trigger=MAX_FILES_PER_TRIGGER,
    )
    clean = Topic(name=f"{TRANSFER_TOPIC}-clean", path=scratch_dir(spark, "clean-transfers"))
    quarantine, checkpoint = scratch_dir(spark, "relay-quarantine"), scratch_dir(spark, "relay-checkpoint")
    drain(relay_transfers(stream, clean, quarantine, checkpoint, trigger={"availableNow": True}))
    return read_clean_transfers(spark, clean)


def stream_batch_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of every micro-batch of both topics, as monitoring lines.

    Readout words are shown decoded; transfer messages as their raw text.
    """
    readout = read_topic(
        spark,
        table_topic(root, "readout_words", READOUT_TOPIC),
        columns=("partition", "offset", "value"),
        max_files_per_trigger=MAX_FILES_PER_TRIGGER,
    )
    decoded = decode_words(readout.withColumnRenamed("value", "event"), "event", keep=("partition", "offset"))
    readout_lines = decoded.select(
        F.lit(READOUT_TOPIC).alias("topic"),
        "partition",
        "offset",
        F.format_string(
            "HEAD=%d FPGA=%d TDC_CHANNEL=%d ORBIT_CNT=%d BX_COUNTER=%d TDC_MEANS=%d",
            "HEAD", "FPGA", "TDC_CHANNEL", "ORBIT_CNT", "BX_COUNTER", "TDC_MEANS",
        ).alias("line"),
    )
    transfers = read_topic(
        spark,
        table_topic(root, "transfer_messages", TRANSFER_TOPIC),
        text=True,
        columns=("partition", "offset", "value"),
        max_files_per_trigger=MAX_FILES_PER_TRIGGER,
    )
    transfer_lines = transfers.select(F.lit(TRANSFER_TOPIC).alias("topic"), "partition", "offset", F.col("value").alias("line"))
    previews = []
    for name, lines in (("readout", readout_lines), ("transfers", transfer_lines)):
        target = scratch_dir(spark, f"preview-{name}")
        query = preview_sink(
            lines, n=n, target=target, checkpoint=scratch_dir(spark, f"preview-{name}-checkpoint"),
            trigger={"availableNow": True},
        )
        drain(query)
        previews.append(spark.read.parquet(target).select("topic", "batch_id", "partition", "offset", "line"))
    return previews[0].unionByName(previews[1])


def readout_publish(spark: SparkSession, root: str, topic_path: str | None = None) -> DataFrame:
    """Publish every stored readout value, nulls and repeats included, as a keyless
    message to a file-backed topic, then read the topic's (key, value) back."""
    topic = Topic(name=f"{READOUT_TOPIC}-copy", transport="files", path=topic_path or scratch_dir(spark, "published"))
    publish(load_table(spark, root, "readout_words").select("value"), topic)
    return read_topic(spark, topic, stream=False, columns=("key", "value"))


PUBLISHED_READOUT_MESSAGES_SQL = "SELECT NULL::BLOB AS key, value FROM readout_words"
