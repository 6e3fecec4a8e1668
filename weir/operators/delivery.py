"""Delivery checks on a stored message topic: producer retries and late messages.

Each message is compared with the message just before it in its partition.
Every message is emitted twice, under its own offset and under the next one, and
the rows are grouped by (topic, partition, offset): each group then holds a
message and its predecessor.  This is one scan and one shuffle of unique keys,
with no join and no window: a window ordered by offset would sort a whole topic
partition in one task, while hashing (partition, offset) spreads even a
partition holding a third of all messages over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.tables import load_table


def delivery_checks(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, retries (a non-null value equal to the
    previous offset's value), late messages (timestamp earlier than the previous
    offset's) and the largest such lag in seconds."""
    as_self = F.struct(F.col("offset").alias("key"), F.lit(True).alias("own"))
    as_next = F.struct((F.col("offset") + 1).alias("key"), F.lit(False).alias("own"))
    rows = messages.select(
        "topic", "partition", "timestamp", "value", F.explode(F.array(as_self, as_next)).alias("k")
    )
    own = F.col("k.own")
    paired = rows.groupBy("topic", "partition", F.col("k.key").alias("offset")).agg(
        F.count(F.when(own, 1)).alias("present"),
        F.max(F.when(own, F.col("timestamp"))).alias("timestamp"),
        F.max(F.when(own, F.col("value"))).alias("value"),
        F.max(F.when(~own, F.col("timestamp"))).alias("prev_timestamp"),
        F.max(F.when(~own, F.col("value"))).alias("prev_value"),
    ).where(F.col("present") > 0)
    lag = (F.unix_micros("prev_timestamp") - F.unix_micros("timestamp")) / 1e6
    retry = F.col("value").isNotNull() & (F.col("value") == F.col("prev_value"))
    return paired.groupBy("topic", "partition").agg(
        F.sum("present").alias("messages"),
        F.count(F.when(retry, 1)).alias("retries"),
        F.count(F.when(lag > 0, 1)).alias("late"),
        F.max(F.when(lag > 0, lag)).alias("max_lag_seconds"),
    )


def readout_delivery_checks(spark: SparkSession, root: str) -> DataFrame:
    """Retries and late messages per partition of the stored readout topic."""
    return delivery_checks(load_table(spark, root, "readout_words"))


READOUT_DELIVERY_CHECKS_SQL = """
WITH p AS (
  SELECT c.topic, c."partition", c.value, c.timestamp, v.value AS prev_value, v.timestamp AS prev_timestamp
  FROM readout_words c LEFT JOIN readout_words v
    ON v.topic = c.topic AND v."partition" = c."partition" AND v."offset" = c."offset" - 1),
l AS (SELECT *, (epoch_us(prev_timestamp) - epoch_us(timestamp)) / 1e6 AS lag FROM p)
SELECT topic, "partition", count(*) AS messages,
       count(*) FILTER (WHERE value IS NOT NULL AND value = prev_value) AS retries,
       count(*) FILTER (WHERE lag > 0) AS late,
       max(lag) FILTER (WHERE lag > 0) AS max_lag_seconds
FROM l GROUP BY topic, "partition"
"""
