"""Packing tokenized documents into training sequences of a fixed length.

A sequence has several capacities at once: tokens, documents, and attention cost (the sum
of squared lengths, as attention stays within a document).  Vector best-fit places the
longest pieces first, each where the weighted norm of what is left over becomes smallest
among the sequences that have room in every respect.  Pieces are packed in independent
groups of bounded size, dealt by hash; a group wastes at most a sequence or so.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.words import slices


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and how much a leftover of each kind weighs when choosing one.

    attention: None stands for tokens squared, which never binds.
    """

    tokens: int = 1024
    documents: int = 1024
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2], float)


GROUP_DOCUMENTS = 5_000
"""Documents packed together, on average."""


SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
"""Where a byte-level vocabulary of this kind lets tokens begin."""


SPECIAL = {"<|endoftext|>": 50256}
"""The vocabulary's added token; where a text holds its string, that is this one id."""


@lru_cache(maxsize=2)
def load_encoder(ranks: str) -> tiktoken.Encoding:
    """The encoder of a file with one base64 token and its id a line."""
    with open(ranks, "rb") as lines:
        ids = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks, pat_str=SPLIT, mergeable_ranks=ids, special_tokens=SPECIAL)


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text; the search for added tokens is left out where there are none, as it takes longer."""
    return encoder.encode(text, allowed_special="all") if any(token in text for token in SPECIAL) else encoder.encode_ordinary(text)


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, most: int) -> DataFrame:
    """(doc_id, piece, start, length, tokens): every text's ids with ``end_id`` after them, cut to ``most`` at the longest.

    A longer document's first piece takes the odd length, so all its others fill a sequence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(encoder, text or ""), end_id], "<u4").tobytes()
                count = len(ids) // 4
                starts = [0, *range(count % most or most, count, most)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], count]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "tokens"]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, tokens binary"
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of every piece, from 0, and its place there."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((len(limits), len(lengths)))
    scale = (weights / limits**2)[:, None]
    opened = first = 0
    for item in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[item], 1, lengths[item] ** 2], float)[:, None]
        rest = left[:, first:opened] - need
        waste = np.where((rest >= 0).all(0), (scale * rest**2).sum(0), np.inf)
        if len(waste) and waste[best := int(waste.argmin())] < np.inf:
            best += first
        else:
            best, opened = opened, opened + 1
            left[:, best] = limits
        sequence[item], offset[item] = best, limits[0] - left[0, best]
        left[:, best] -= need[:, 0]
        while first < opened and left[0, first] <= 0:
            first += 1
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: Capacity = Capacity()) -> DataFrame:
    """(doc_id, piece, start, length, tokens, sequence_id, offset), one row per piece.

    ``tokenizer`` is the path of a byte-level vocabulary's rank file that every executor has,
    by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.  Tokens are unsigned 32-bit
    ids, little-endian.  Only documents longer
    than a sequence are cut.  Null and empty texts are their end id alone.  Every row is packed
    by itself, so rows that repeat a doc_id repeat its pieces.  A piece whose attention cost
    alone exceeds the capacity gets a sequence of its own.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    groups = max(1, -(-documents.count() // GROUP_DOCUMENTS))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        table = table.append_column("sequence_id", pa.array(sequence * groups + key[0].as_py()))
        return table.append_column("offset", pa.array(offset)).drop_columns("group")

    pieces = token_pieces(documents, tokenizer, end_id, capacity.tokens)
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "tokens"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(pack, "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long")
    )
