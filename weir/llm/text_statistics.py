"""Counts that describe a text: its words, characters, lines and repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weir.llm.words import SLICE_BYTES, flat_bytes, hash_words, mix, slices, windows

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks", "n_vowels", "n_distinct_words", "longest_line_words",
)
"""In order: words; characters in words; characters of ``#*$%&|<>``; non-blank lines equal
to an earlier one; words in runs of three that occur again in the text; non-blank lines;
A-Z; 0-9; other ASCII punctuation; a, e, i, o and u in either case; different words; words
of the longest line."""

_CLASSES = {"n_symbols": b"#*$%&|<>", "n_upper": bytes(range(65, 91)), "n_digits": b"0123456789",
            "n_marks": b"!\"'()+,-./:;=?@[\\]^_`{}~", "n_vowels": b"aeiouAEIOU"}


def _per_text(flags: np.ndarray, begins: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[begins[1:]] - sums[begins[:-1]]


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every one of COUNTS for every text; null texts count as empty."""
    words = hash_words(texts)
    data, begins = flat_bytes(texts)
    n, owner = np.diff(words.bounds), np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    white = (data == 32) | ((data >= 9) & (data <= 13))
    counts = {"n_words": n, "word_chars": _per_text(~white & ((data & 0xC0) != 0x80), begins)}
    for name, members in _CLASSES.items():
        table = np.zeros(256, bool)
        table[list(members)] = True
        counts[name] = _per_text(table[data], begins)

    own = np.unique(mix(words.hashes + owner.astype(np.uint64)), return_index=True)[1]
    counts["n_distinct_words"] = np.bincount(owner[own], minlength=len(texts))
    starts, runs = windows(words, 3)
    _, which, times = np.unique(mix(runs + owner[starts].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = starts[times[which] > 1]
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[again + k] = True
    counts["n_repeat_words"] = np.bincount(owner[covered], minlength=len(texts))

    lines = [[x for x in text.split(b"\n") if x.strip()] for text in (t or b"" for t in texts.cast(pa.large_binary()).to_pylist())]
    counts["n_lines"] = np.array([len(x) for x in lines], np.int64)
    counts["n_dup_lines"] = counts["n_lines"] - np.array([len(set(x)) for x in lines], np.int64)
    counts["longest_line_words"] = np.array([max((x.count(b" ") + 1 for x in line), default=0) for line in lines], np.int64)
    return {name: counts[name].astype(np.int64) for name in COUNTS}


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _counted(texts: pa.Array) -> pa.Array:
    parts = [count_texts(part.column("text")) for part in slices(iter([pa.record_batch([texts], names=["text"])]), "text", SLICE_BYTES)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([p[name] for p in parts])) for name in COUNTS], names=list(COUNTS))


def text_counts(text: str) -> Column:
    """A struct of COUNTS for a string column."""
    return _counted(F.col(text))
