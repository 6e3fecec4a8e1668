"""Detector words by the orbit they were recorded in: events for track finding, and gaps in the readout.

An FPGA numbers the words that it sends in a run.  Words may arrive late, twice or not at all,
and the orbit counter may wrap, so neither job relies on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.functions.words import TDC_LAYOUT, field, word
from weir.tables import load_table

FIELDS = {f.name: f for f in TDC_LAYOUT}
RANGE_WORDS = 100_000
"""Word numbers that one task looks through in order."""


def numbered_words(messages: DataFrame, *fields: str) -> DataFrame:
    """(run, word_number, word) and the named fields of every message that holds a whole word."""
    words = messages.select("run", "word_number", word("value").alias("word")).where("word is not null")
    return words.select("*", *(field(F.col("word"), FIELDS[name]).alias(name) for name in fields))


def build_events(messages: DataFrame) -> DataFrame:
    """One row per run and orbit with all its words, in the order of their bunch crossings.

    A word sent again counts once.  Each task first gathers its own words of an orbit, then one
    shuffle brings these together; an orbit holds few words, however long the run.
    """
    order = ("BX_COUNTER", "FPGA", "TDC_CHANNEL", "TDC_MEANS", "word_number")
    words = numbered_words(messages, "ORBIT_CNT", *order[:-1])
    events = words.groupBy("run", "ORBIT_CNT").agg(F.array_sort(F.collect_set(F.struct(*order, "word"))).alias("hits"))
    return events.select(
        "run",
        "ORBIT_CNT",
        F.size("hits").cast("long").alias("words"),
        F.size(F.array_distinct("hits.FPGA")).cast("long").alias("fpgas"),
        F.transform("hits", lambda hit: F.struct(*(hit[name].alias(name) for name in order))).alias("hits"),
    )


def find_gaps(messages: DataFrame, range_words: int = RANGE_WORDS) -> DataFrame:
    """Words before which the orbit counter jumped or words are missing, per run and FPGA.

    ``lost_words`` is how many numbers are missing before the word; 0 with a jump means that the
    FPGA was idle.  The word before is looked up within ranges of word numbers; only the first word
    of a range takes it from the last word of the range before, so no task orders a whole FPGA.
    """
    words = numbered_words(messages, "FPGA", "ORBIT_CNT").groupBy("run", "FPGA", "word_number").agg(F.min("ORBIT_CNT").alias("orbit"))
    words = words.select("run", "FPGA", F.floor(F.col("word_number") / range_words).alias("range"), F.struct("word_number", "orbit").alias("word"))
    in_range = Window.partitionBy("run", "FPGA", "range").orderBy("word")
    followed = words.withColumn("before", F.lag("word").over(in_range)).where("before is not null").drop("range")

    ends = words.groupBy("run", "FPGA", "range").agg(F.min("word").alias("word"), F.max("word").alias("last"))
    over_ranges = Window.partitionBy("run", "FPGA").orderBy("range")
    first = ends.withColumn("before", F.lag("last").over(over_ranges)).where("before is not null")

    pairs = followed.select("run", "FPGA", "word", "before").union(first.select("run", "FPGA", "word", "before"))
    jump = F.pmod(F.col("word.orbit").cast("long") - F.col("before.orbit"), F.lit(1 << 32))
    lost = F.col("word.word_number") - F.col("before.word_number") - 1
    return pairs.select("run", "FPGA", "word.word_number", jump.alias("orbit_jump"), lost.alias("lost_words")).where(
        "orbit_jump > 1 or lost_words > 0"
    )


def find_bursts(messages: DataFrame, max_gap: int = 16, min_channels: int = 3) -> DataFrame:
    """Hits that several channels record almost at once within an orbit, as a passing muon leaves them.

    A word belongs to the burst of the word before it if it came at most ``max_gap`` bunch crossings
    later.  Bursts over fewer than ``min_channels`` pairs of FPGA and channel are left out.  A word
    sent again counts once.  One shuffle brings an orbit's few words together.
    """
    words = numbered_words(messages, "ORBIT_CNT", "BX_COUNTER", "FPGA", "TDC_CHANNEL").repartition("run", "ORBIT_CNT").distinct()
    in_orbit = Window.partitionBy("run", "ORBIT_CNT").orderBy("BX_COUNTER")
    apart = F.coalesce(F.col("BX_COUNTER") - F.lag("BX_COUNTER").over(in_orbit) > max_gap, F.lit(True))
    bursts = words.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(in_orbit))
    found = bursts.groupBy("run", "ORBIT_CNT", "burst").agg(
        F.min("BX_COUNTER").alias("first_bx"),
        F.max("BX_COUNTER").alias("last_bx"),
        F.count("*").alias("words"),
        F.size(F.collect_set(F.struct("FPGA", "TDC_CHANNEL"))).cast("long").alias("channels"),
    )
    return found.where(F.col("channels") >= min_channels).drop("burst")


def orbit_event_building(spark: SparkSession, root: str) -> DataFrame:
    """The detector events of all runs."""
    return build_events(load_table(spark, root, "numbered_words"))


def orbit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Lost words and idle orbits of all runs."""
    return find_gaps(load_table(spark, root, "numbered_words"))


def muon_hit_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The muon candidates in the readout of all runs."""
    return find_bursts(load_table(spark, root, "numbered_words"))


# The words of a run as unsigned numbers, from the first eight bytes with the last one first.
_WORDS_SQL = """
WITH b AS (SELECT run, word_number, hex(value)[1:16] AS h FROM numbered_words WHERE octet_length(value) >= 8),
w AS (SELECT run, word_number, ('0x' || h[15:16] || h[13:14] || h[11:12] || h[9:10] || h[7:8] || h[5:6] || h[3:4] || h[1:2])::UBIGINT AS w FROM b),
d AS (SELECT DISTINCT run, word_number, w, ((w >> 58) & 15)::INTEGER AS FPGA, ((w >> 49) & 511)::INTEGER AS TDC_CHANNEL,
             (((w >> 17) & 4294967295)::BIGINT - CASE WHEN (w >> 48) & 1 = 1 THEN 4294967296 ELSE 0 END)::INTEGER AS ORBIT_CNT,
             ((w >> 5) & 4095)::INTEGER AS BX_COUNTER, (w & 31)::INTEGER AS TDC_MEANS FROM w)
"""

ORBIT_EVENTS_SQL = (
    _WORDS_SQL
    + """SELECT run, ORBIT_CNT, count(*) AS words, count(DISTINCT FPGA) AS fpgas,
       list({'BX_COUNTER': BX_COUNTER, 'FPGA': FPGA, 'TDC_CHANNEL': TDC_CHANNEL, 'TDC_MEANS': TDC_MEANS, 'word_number': word_number}
            ORDER BY BX_COUNTER, FPGA, TDC_CHANNEL, TDC_MEANS, word_number) AS hits
FROM d GROUP BY run, ORBIT_CNT"""
)

ORBIT_GAPS_SQL = (
    _WORDS_SQL
    + """, o AS (SELECT run, FPGA, word_number, min(ORBIT_CNT)::BIGINT AS orbit FROM d GROUP BY ALL),
p AS (SELECT *, lag(word_number) OVER n AS number_before, lag(orbit) OVER n AS orbit_before
      FROM o WINDOW n AS (PARTITION BY run, FPGA ORDER BY word_number)),
j AS (SELECT run, FPGA, word_number, (orbit - orbit_before + 4294967296) % 4294967296 AS orbit_jump, word_number - number_before - 1 AS lost_words
      FROM p WHERE number_before IS NOT NULL)
SELECT * FROM j WHERE orbit_jump > 1 OR lost_words > 0"""
)

HIT_BURSTS_SQL = (
    _WORDS_SQL
    + """, g AS (SELECT *, coalesce(BX_COUNTER - lag(BX_COUNTER) OVER o > 16, true)::INTEGER AS apart
      FROM d WINDOW o AS (PARTITION BY run, ORBIT_CNT ORDER BY BX_COUNTER, word_number, w)),
u AS (SELECT *, sum(apart) OVER (PARTITION BY run, ORBIT_CNT ORDER BY BX_COUNTER, word_number, w ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT run, ORBIT_CNT, min(BX_COUNTER) AS first_bx, max(BX_COUNTER) AS last_bx, count(*) AS words, count(DISTINCT FPGA * 512 + TDC_CHANNEL) AS channels
FROM u GROUP BY run, ORBIT_CNT, burst HAVING channels >= 3"""
)
