"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Every measure gets a mergeable quantile sketch per language and source.  The sketches
give the range in which that group's ordinary texts lie, and a text far outside it is
rejected.  A group's limits are blended with those of its language, and these with the whole
corpus's, each by its number of texts: the fewer there are, the more the wider group counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.llm.components import checkpointed
from weir.llm.groups import join_groups
from weir.llm.text_statistics import text_counts


@dataclass(frozen=True)
class Rules:
    """min_words, max_repeat_percent: texts below or above fail whatever their group is like.

    middle: share of a group's texts, from the median to either side, that shows its spread.
    The narrower side counts for both, as junk in a bad source widens the other.  width:
    spreads that a text may lie from the median.  half_known: with every so many texts
    in a group, the weight of the wider group's limits halves.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    middle: float = 0.35
    width: float = 6.0
    half_known: int = 20


MEASURES = {
    "word_length": ("word_chars", "n_words", 0.1),
    "symbols": ("n_symbols", "n_words", 0.02),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.07),
    "repeated_words": ("n_repeat_words", "n_words", 0.05),
}
"""Name: count, what it is divided by, and the least spread.  The last keeps a group whose
texts hardly differ from rejecting one over a single symbol."""


def _limits(texts: DataFrame, rules: Rules) -> DataFrame:
    """(lang, source, one struct of low and high for each measure)."""
    own = texts.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    by_language = own.groupBy("lang").agg(*merged).select(F.col("lang").alias("of"), F.struct("n", *MEASURES).alias("language"))
    overall = own.agg(*merged).select(F.struct("n", *MEASURES).alias("corpus"))
    groups = (
        own.select("lang", "source", F.struct("n", *MEASURES).alias("group"))
        .join(by_language, F.col("lang").eqNullSafe(F.col("of")))
        .join(F.broadcast(overall))
    )

    def limits_of(level: str, measure: str) -> tuple[Column, Column]:
        sketch = F.col(level)[measure]
        low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(0.5 + d)) for d in (-rules.middle, 0, rules.middle))
        reach = rules.width * F.greatest(F.least(mid - low, high - mid), F.lit(MEASURES[measure][2]))
        return mid - reach, mid + reach

    def blended(measure: str) -> Column:
        low, high = limits_of("corpus", measure)
        for level in ("language", "group"):
            known = 1 - F.pow(F.lit(0.5), F.col(level)["n"] / rules.half_known)
            low, high = (known * near + (1 - known) * wide for near, wide in zip(limits_of(level, measure), (low, high)))
        return F.struct(low.alias("low"), high.alias("high")).alias(measure)

    return groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(blended(m) for m in MEASURES))


def judge_quality(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per row: doc_id, its counts, whether the fixed rules fail it, whether it is kept, and the measures that reject it.

    Reads ``doc_id``, ``text``, ``lang`` and ``source`` only.  A null text has no words and
    fails.  A null language or source is a group like any other.  Texts that fail the fixed
    rules don't shape the limits of the others.
    """
    counts = documents.select("doc_id", "lang", "source", text_counts("text").alias("counts")).select("doc_id", "lang", "source", "counts.*")
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    measures = [(F.col(a) / F.greatest(F.col(b), F.lit(1))).alias(name) for name, (a, b, _) in MEASURES.items()]
    texts = checkpointed(counts.select("*", failed.alias("base_failed"), *measures))
    # Stored, as the sketches are randomised: every use of the result judges by the same limits.
    limits = checkpointed(_limits(texts.where("not base_failed"), rules))
    limits = limits.select("of_lang", "of_source", F.struct(*MEASURES).alias("limits"))
    judged = join_groups(texts, limits, {"lang": "of_lang", "source": "of_source"}, F.xxhash64("doc_id"), "left")
    outside = F.filter(
        F.array(*(F.when(~F.col(m).between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high")), F.lit(m)) for m in MEASURES)),
        lambda m: m.isNotNull(),
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size(outside) == 0)).alias("kept"), outside.alias("outside"),
    )
