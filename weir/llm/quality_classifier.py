"""Quality scores learned from labelled documents, by boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from weir.llm.boosted_trees import fit_trees
from weir.llm.components import checkpointed
from weir.llm.text_statistics import COUNTS, text_counts

RATIOS = (
    ("word_chars", "n_words"), ("n_symbols", "n_words"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"),
    ("n_upper", "word_chars"), ("n_digits", "word_chars"), ("n_marks", "n_words"), ("n_vowels", "word_chars"),
    ("n_distinct_words", "n_words"), ("n_words", "n_lines"), ("longest_line_words", "n_words"),
)
"""What the trees see, beside the number of words: one count as a share of another."""


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([counts["n_words"], *(counts[a] / np.maximum(counts[b], 1) for a, b in RATIOS)], 1).astype(float)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3,
                  most_labelled: int = 50_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``documents``.

    The model learns from at most ``most_labelled`` labelled documents outside the held-out
    fifth, chosen by a hash of the doc_id; it sees text statistics only.  Scores are
    probabilities of label 1.  Null and empty texts are scored as texts without words.
    Null labels teach nothing.  A null doc_id counts as not held out.
    """
    counted = checkpointed(documents.select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*"))
    taught = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("double").alias("label"))
    sample = (
        counted.join(taught, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS)
        .limit(most_labelled)
        .select("label", *COUNTS)
        .toArrow()
    )
    columns = {name: sample.column(name).to_numpy() for name in sample.column_names}
    model = fit_trees(_features(columns), columns["label"])

    @F.arrow_udf(DoubleType())
    def score(*counts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_features({name: c.to_numpy(zero_copy_only=False) for name, c in zip(COUNTS, counts)})))

    scored = counted.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score(*COUNTS).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
