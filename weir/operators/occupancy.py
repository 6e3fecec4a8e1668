"""Occupancy: how many detector words each FPGA (and TDC channel) delivered.

The group keys have at most 16 (FPGA) or 16 x 512 (channel) values, so the
partial aggregation before the shuffle reduces every input partition to a few
rows; a hot FPGA costs nothing extra.  Only the ``value`` column is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.words import decode_words
from weir.tables import load_table


def occupancy(decoded: DataFrame, by: Sequence[str] = ("FPGA",)) -> DataFrame:
    """Count decoded words per key; works on batch and streaming input."""
    return decoded.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def count_records(df: DataFrame, cache: bool = True) -> DataFrame:
    """Count records, caching the input first when it will be reused."""
    if cache:
        df = df.cache()
    return df.agg(F.count(F.lit(1)).alias("records"))


def fpga_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Words per FPGA over the stored readout messages (malformed ones under 0)."""
    words = load_table(spark, root, "readout_words").select(F.col("value").alias("event"))
    return occupancy(decode_words(words, "event", on_malformed="zero"))


def channel_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Words per FPGA and TDC channel, to find hot or dead channels."""
    words = load_table(spark, root, "readout_words").select(F.col("value").alias("event"))
    decoded = decode_words(words, "event", on_malformed="zero")
    return occupancy(decoded, by=("FPGA", "TDC_CHANNEL"))


def readout_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every readout message unpacked into its six fields, keyed by partition and offset."""
    words = load_table(spark, root, "readout_words").select("partition", "offset", F.col("value").alias("event"))
    return decode_words(words, "event", on_malformed="zero", keep=("partition", "offset"))


# DuckDB statements that state the same answers from the stored messages: the
# first eight bytes are reordered into a big-endian hex literal and read as an
# unsigned 64-bit word; short or null values give the word 0.
_DECODED_WORDS_SQL = """
WITH raw AS (
  SELECT "partition", "offset", value, hex(value) AS h FROM readout_words
), w AS (
  SELECT "partition", "offset",
         CASE WHEN octet_length(value) >= 8 THEN
           ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2)
                 || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::UBIGINT
         ELSE 0::UBIGINT END AS w
  FROM raw
), f AS (
  SELECT "partition", "offset",
         ((w >> 62) & 3)::INTEGER AS HEAD,
         ((w >> 58) & 15)::INTEGER AS FPGA,
         ((w >> 49) & 511)::INTEGER AS TDC_CHANNEL,
         (((w >> 17) & 4294967295)::BIGINT
           - CASE WHEN ((w >> 48) & 1) = 1 THEN 4294967296 ELSE 0 END)::INTEGER AS ORBIT_CNT,
         ((w >> 5) & 4095)::INTEGER AS BX_COUNTER,
         (w & 31)::INTEGER AS TDC_MEANS
  FROM w
)
"""

FPGA_WORD_COUNTS_SQL = _DECODED_WORDS_SQL + "SELECT FPGA, count(*) AS count FROM f GROUP BY FPGA"

CHANNEL_WORD_COUNTS_SQL = (
    _DECODED_WORDS_SQL + "SELECT FPGA, TDC_CHANNEL, count(*) AS count FROM f GROUP BY FPGA, TDC_CHANNEL"
)

DECODED_READOUT_FIELDS_SQL = (
    _DECODED_WORDS_SQL
    + 'SELECT "partition", "offset", HEAD, FPGA, TDC_CHANNEL, ORBIT_CNT, BX_COUNTER, TDC_MEANS FROM f'
)


def dead_channels(spark: SparkSession, root: str, channels: int = 512) -> DataFrame:
    """TDC channels that delivered no word, for every FPGA that delivered any.

    Malformed values are left out here, since reading them as channel 0 would hide a
    dead channel 0.  One scan gathers the channels seen per FPGA, at most ``channels``
    of them; the rest of the range is dead.
    """
    words = load_table(spark, root, "readout_words").select(F.col("value").alias("event"))
    seen = decode_words(words, "event", on_malformed="drop").groupBy("FPGA").agg(F.collect_set("TDC_CHANNEL").alias("seen"))
    dead = F.array_except(F.sequence(F.lit(0), F.lit(channels - 1)), "seen")
    return seen.select("FPGA", F.explode(dead).alias("TDC_CHANNEL"))


DEAD_CHANNELS_SQL = (
    _DECODED_WORDS_SQL.replace("FROM readout_words", "FROM readout_words WHERE octet_length(value) >= 8")
    + """, seen AS (SELECT DISTINCT FPGA, TDC_CHANNEL FROM f)
SELECT FPGA, range::INTEGER AS TDC_CHANNEL FROM (SELECT DISTINCT FPGA FROM seen), range(512)
EXCEPT SELECT FPGA, TDC_CHANNEL FROM seen"""
)
