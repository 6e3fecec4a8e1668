"""A live relay that turns the raw topic of file transfers into a clean one.

The raw topic spells its keys in several ways, repeats messages that were delivered twice and
holds broken ones.  The relay publishes every transfer once, as JSON with uniform field names,
and puts invalid messages aside with their partition and offset.

What was published is remembered in the stream's state under a digest of the message, so copies
are found whenever they arrive, also after a restart.  Entries leave the state a fixed time after
they were read.  That time runs by when a message is read, not by its own timestamp: a message
that comes very late is still published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weir.functions.transfers import parse_transfers
from weir.sinks.topics import publish_batch
from weir.sources.topics import Topic, read_topic

CLEAN_FIELDS = (
    "file_id bigint, src_hostname string, dst_hostname string, filesize bigint, "
    "job_state string, error_message string, completed_ms bigint"
)
"""What a message of the clean topic holds."""
_NUMBERS = {"file_id": ("fileId", "integer"), "completed_ms": ("trTimestampComplete", "integer")}
REMEMBERED = "30 days"
"""How long a published message is known: eight days between copies, and three weeks that the relay may stand still."""


def clean_messages(stream: DataFrame, remembered: str = REMEMBERED) -> DataFrame:
    """(valid, partition, offset, value) of a stream with ``partition``, ``offset`` and ``value``.

    A valid message's value is its clean JSON, and only the first of several equal messages is
    there; invalid ones keep their bytes and are all there.
    """
    parsed = parse_transfers(stream, "value", keep=("partition", "offset", "value"), extra=_NUMBERS)
    names = [field.split()[0] for field in CLEAN_FIELDS.split(", ")]
    clean = F.to_json(F.struct(*names), {"ignoreNullFields": "false"}).cast("binary")
    place = F.concat_ws(":", "partition", "offset").cast("binary")
    rows = parsed.select(
        "valid", "partition", "offset",
        F.when(F.col("valid"), clean).otherwise(F.col("value")).alias("value"),
        F.unhex(F.sha2(F.when(F.col("valid"), F.col("value")).otherwise(place), 256)).alias("digest"),
        F.current_timestamp().alias("read_at"),
    )
    return rows.withWatermark("read_at", remembered).dropDuplicatesWithinWatermark(["valid", "digest"])


def relay_transfers(
    stream: DataFrame,
    clean: Topic,
    quarantine: str,
    checkpoint: str,
    remembered: str = REMEMBERED,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the relay from ``stream`` to the topic ``clean``, with the topic's security settings.

    Invalid messages go to Parquet files under ``quarantine``.  Both outputs of a batch that is run
    again after a failure replace the earlier ones; a Kafka topic may then hold the batch twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish_batch(batch.where("valid"), batch_id, clean)
            invalid = batch.where("not valid").select("partition", "offset", "value")
            invalid.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = clean_messages(stream, remembered).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_clean_transfers(spark: SparkSession, clean: Topic) -> DataFrame:
    """The clean topic's messages so far, one row each."""
    messages = read_topic(spark, clean, text=True, stream=False)
    return messages.select(F.from_json("value", CLEAN_FIELDS).alias("transfer")).select("transfer.*")
