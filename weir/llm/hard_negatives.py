"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Scores come from blocks of anchors times blocks of rows.  A task passes on only what can still
matter for an anchor: its best positives, then the best negatives inside each positive's window.
These pairs are shuffled by anchor and sorted by score within a partition, so one pass over a
partition opens a window at every positive and hands out negatives as they come by; no
anchor's rows are gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.components import checkpointed


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has and negatives a positive has, and a negative's least and most score in percent of the positive's."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95


ANCHOR_BATCH = 10_000
"""Anchors that one scan of the rows answers, on average; they pass through the driver, one batch after the other."""
BLOCK = 2_048
"""Anchors, and rows, whose scores a task holds at once."""
NONE = np.iinfo(np.int64).min
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Vectors:
    """Rows as one matrix of whole numbers; shorter vectors end in zeros."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
        vectors = rows.column("vector")
        vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
        lengths = np.diff(vectors.offsets.to_numpy())
        values = np.zeros((len(vectors), width), np.int64)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        inside = place < width
        values[np.repeat(np.arange(len(vectors)), lengths)[inside], place[inside]] = vectors.flatten().to_numpy()[inside]
        return cls(rows.column("id").to_numpy(), rows.column("label").to_numpy(), values)

    def part(self, start: int) -> Vectors:
        return Vectors(*(x[start : start + BLOCK] for x in (self.ids, self.labels, self.values)))

    def scores(self, other: Vectors) -> np.ndarray:
        """All inner products, exact as long as they fit 64 bits."""
        most = float(np.abs(self.values).max(initial=0)) * float(np.abs(other.values).max(initial=0)) * self.values.shape[1]
        kind = float if most < 2**53 else np.int64
        return (self.values.astype(kind) @ other.values.T.astype(kind)).astype(np.int64)


def best(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (group, score, id), each group's k with the highest scores, ties to smaller ids; equal rows count once."""
    found = np.unique(found * [1, -1, 1], axis=0)
    starts = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - starts < k] * [1, -1, 1]


def _highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the scores are that reach the k-th highest of their row; NONE is no score."""
    k = min(k, scores.shape[1])
    return np.nonzero((scores >= np.partition(scores, -k, 1)[:, -k, None]) & (scores > NONE))


def _scan(rows: DataFrame, width: int, anchors: Vectors, k: int, choose: Callable[[np.ndarray, np.ndarray, slice], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """(anchor, score, id): each task's k best rows for every group of an anchor that ``choose`` yields.

    ``choose`` takes the scores of a block, where labels agree, and which anchors these are; it
    yields groups with the scores that count for them.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty((0, 3), np.int64)
        groups = 1
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = Vectors.of(batch.slice(first, BLOCK), width)
                for start in range(0, len(anchors.ids), BLOCK):
                    own = anchors.part(start)
                    scores = own.scores(part)
                    scores[own.ids[:, None] == part.ids] = NONE
                    for group, counted in choose(scores, own.labels[:, None] == part.labels, slice(start, start + BLOCK)):
                        groups = max(groups, group + 1)
                        anchor, row = _highest(counted, k)
                        new = np.stack([(start + anchor) + group * len(anchors.ids), counted[anchor, row], part.ids[row]], 1)
                        found = np.concatenate([found, new])
                found = best(found, k)
        found[:, 0] %= max(1, len(anchors.ids))
        found = np.unique(found, axis=0)
        yield pa.record_batch([anchors.ids[found[:, 0]], found[:, 1], found[:, 2]], names=["anchor", "score", "id"])

    return rows.mapInArrow(scan, "anchor long, score long, id long")


def _positives(rows: DataFrame, width: int, anchors: Vectors, k: int) -> DataFrame:
    """(anchor, score, id): the k rows of an anchor's label that score highest."""

    def same_label(scores: np.ndarray, same: np.ndarray, _: slice) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, np.where(same, scores, NONE)

    found = _scan(rows, width, anchors, k, same_label).distinct()
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _negatives(rows: DataFrame, width: int, anchors: Vectors, positives: pa.Table, mining: Mining) -> DataFrame:
    """(anchor, score, id): rows of other labels, enough of them to fill the window of every positive."""
    place = np.argsort(anchors.ids)
    owner = place[np.searchsorted(anchors.ids, positives.column("anchor").to_numpy(), sorter=place)]
    order = np.argsort(owner, kind="stable")
    nth = np.arange(len(owner)) - np.searchsorted(owner[order], owner[order])
    lowest, highest = (np.full((len(anchors.ids), mining.positives), fill, np.int64) for fill in (0, NONE))
    scores = positives.column("score").to_pylist()
    lowest[owner[order], nth] = [-(-mining.least * scores[i] // 100) for i in order]
    highest[owner[order], nth] = [mining.most * scores[i] // 100 for i in order]

    def in_windows(scores: np.ndarray, same: np.ndarray, part: slice) -> Iterator[tuple[int, np.ndarray]]:
        for window in range(mining.positives):
            low, high = lowest[part, window, None], highest[part, window, None]
            yield window, np.where(~same & (scores >= low) & (scores <= high), scores, NONE)

    return _scan(rows, width, anchors, mining.negatives, in_windows)


Key = tuple[int, int, bool, int]
"""Anchor, score below zero, whether the row is a negative, and its id: in this order a positive comes before all negatives of its window."""


def hand_out(keys: Iterable[tuple[Key, None]], mining: Mining) -> Iterator[tuple[int, int, int, int, int, int]]:
    """The rows of RESULT from sorted keys, holding one anchor's open windows at a time."""
    last = anchor = None
    windows: list[list[int]] = []
    for key, _ in keys:
        if key == last:
            continue
        last = key
        if key[0] != anchor:
            anchor, windows = key[0], []
        score, row = -key[1], key[3]
        if not key[2]:
            windows.append([row, score, 0])
            continue
        for window in windows:
            positive, most, given = window
            if given < mining.negatives and mining.least * most <= 100 * score <= mining.most * most:
                window[2] += 1
                yield anchor, positive, given + 1, row, most, score


def mine_hard_negatives(embeddings: DataFrame, every: int = 50, scale: int = 256, mining: Mining = Mining()) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), scores as whole numbers.

    Anchors are the rows whose vec_id is divisible by ``every``.  A component x counts as
    floor(scale * x), and a row's score is its inner product with the anchor; higher scores
    come first, ties by smaller vec_id.  An anchor's positives are the first other rows of its
    label; each gets the first rows of other labels whose scores lie in its window.

    Rows without a vec_id or label take no part, nor do vectors that are null or hold a null or
    non-finite component.  A shorter vector counts as if zeros followed.  Copies of a row count
    once; where an anchor's vec_id has different rows, the one with the smallest label, then
    vector, is the anchor.  Scores must fit 64 bits.
    """
    spark = embeddings.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector")
    )
    asked = checkpointed(rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    count, width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    batches = -(-count // ANCHOR_BATCH)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mined = spark.createDataFrame([], RESULT)
    for batch in range(batches):
        anchors = Vectors.of(asked.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch).toArrow(), width)
        if not len(anchors.ids):
            continue
        positives = checkpointed(_positives(rows, width, anchors, mining.positives))
        negatives = _negatives(rows, width, anchors, positives.toArrow(), mining)
        pairs = positives.withColumn("negative", F.lit(False)).union(negatives.withColumn("negative", F.lit(True)))
        keys = pairs.rdd.map(lambda pair: ((pair.anchor, -pair.score, pair.negative, pair.id), None))
        dealt = keys.repartitionAndSortWithinPartitions(tasks, lambda key: crc32(b"%d" % key[0]))
        mined = mined.union(checkpointed(spark.createDataFrame(dealt.mapPartitions(lambda part: hand_out(part, mining)), RESULT)))
    return mined
