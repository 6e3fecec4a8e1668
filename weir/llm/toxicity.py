"""Toxicity scores for texts whose insults may be disguised.

Disguised words are restored first.  The score is a logistic regression over how often the
restored text has certain words and word beginnings, chosen on labelled documents for
telling toxic ones apart.  Beginnings catch inflected forms that no list holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from weir.llm.components import checkpointed
from weir.llm.deobfuscation import Restorer, letter_trigrams
from weir.llm.quality_classifier import held_out
from weir.llm.words import slices

BEGINNINGS = range(4, 9)
"""Lengths in bytes of the word beginnings that are looked at."""
TIMES = 3
"""Occurrences told apart: one, two, and three or more."""

_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _plain(text: str) -> str:
    """Words between spaces; a letter outside ASCII is as many characters as it has bytes."""
    return f" {text.encode().translate(_LETTERS).decode('latin-1')} "


def _patterns(text: str) -> Counter:
    found: Counter = Counter()
    for word, n in Counter(text.split()).items():
        found[f" {word} "] += n
        for size in BEGINNINGS:
            if len(word) >= size:
                found[f" {word[:size]}"] += n
    return found


class Lexicon:
    """Counts chosen patterns in a text; column p * TIMES + k - 1 is whether pattern p occurs k times."""

    def __init__(self, patterns: list[str]):
        self.patterns, self.automaton = patterns, ahocorasick.Automaton()
        for place, pattern in enumerate(patterns):
            self.automaton.add_word(pattern, place)
        if patterns:
            self.automaton.make_automaton()

    def columns(self, text: str) -> list[int]:
        if not self.patterns:
            return []
        counts = Counter(place for _, place in self.automaton.iter(text))
        return [place * TIMES + k for place, n in counts.items() for k in range(min(n, TIMES))]


def _choose_patterns(sample: DataFrame, trigrams: np.ndarray, most: int, least: int) -> list[str]:
    """The patterns that tell most about the label, among those in ``least`` toxic texts or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(trigrams)
        for batch in slices(batches, "text", 16 << 20):
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                for pattern, n in _patterns(_plain(restorer.restore(text or ""))).items():
                    found[label].update([(pattern, k) for k in range(1, min(n, TIMES) + 1)])
            keys = list(found[0].keys() | found[1].keys())
            columns = [[p for p, _ in keys], [k for _, k in keys], [found[1][x] for x in keys], [found[0][x] for x in keys]]
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["pattern", "times", "toxic", "clean"])

    totals = dict(sample.groupBy("label").count().collect())
    toxic, clean = (totals.get(label, 0) or 1 for label in (1, 0))
    counted = (
        sample.mapInArrow(count, "pattern string, times int, toxic long, clean long")
        .groupBy("pattern", "times")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    share, rest = F.col("toxic") / toxic, (F.col("clean") + 1) / clean
    ranked = counted.where((F.col("toxic") >= least) & (share > 3 * rest)).groupBy("pattern").agg(
        F.max(F.col("toxic") * F.log(share / rest)).alias("worth")
    )
    return [row.pattern for row in ranked.orderBy(F.desc("worth"), "pattern").limit(most).collect()]


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant, which has no penalty."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - chance) - ridge * weights
        curve = (x * (chance * (1 - chance))[:, None].astype(x.dtype)).T @ x + np.diag(ridge)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, most_labelled: int = 20_000,
                   most_patterns: int = 300, least_texts: int = 4) -> DataFrame:
    """``documents`` with ``held_out``, ``score`` and ``predicted`` added, in place of columns so named.

    The letter model counts every text.  Patterns and weights come from at most
    ``most_labelled`` labelled documents outside the held-out fifth, chosen by a hash of the
    doc_id.  Null and empty texts get the score of a text without any pattern.  Null labels
    teach nothing; without labels every text scores alike.
    """
    trigrams = letter_trigrams(documents)
    chosen = (
        labels.where(F.col("toxic").isNotNull() & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_labelled)
        .select("doc_id", (F.col("toxic") > 0).cast("int").alias("label"))
    )
    sample = checkpointed(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))
    lexicon = _choose_patterns(sample, trigrams, most_patterns, least_texts)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, words = Restorer(trigrams), Lexicon(lexicon)
        for batch in batches:
            found = [words.columns(_plain(restorer.restore(text or ""))) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], names=["label", "columns"])

    seen = sample.mapInArrow(look, "label int, columns array<int>").toArrow()
    x = np.zeros((seen.num_rows, len(lexicon) * TIMES), np.float32)
    for row, columns in enumerate(seen.column("columns").to_pylist()):
        x[row, columns] = 1
    weights = _fit(x, seen.column("label").to_numpy())

    @F.arrow_udf(DoubleType())
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer, words = Restorer(trigrams), Lexicon(lexicon)
        for texts in parts:
            totals = [weights[-1] + weights[words.columns(_plain(restorer.restore(text.as_py() or "")))].sum() for text in texts]
            yield pa.array(1 / (1 + np.exp(-np.array(totals, float))))

    return documents.withColumns({"held_out": F.coalesce(held_out(), F.lit(False)), "score": score("text")}).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
