"""Encoding texts with a vocabulary of merged pieces, and decoding the ids.

A text starts as single characters.  An agenda holds every adjacent pair that the
vocabulary knows as one piece, and the pair with the best score merges first, the leftmost
among equals, until no pair is left.  Characters that no piece joins never merge, so a text
falls into segments, mostly words, which are encoded once each.  All segments new to a task
are checked against the sentencepiece library, batch by batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from weir.llm.words import slices

SPACE = "▁"
"""Stands for a space in pieces."""
MOST_SEGMENTS = 700_000
"""Segments whose ids a task remembers; beyond that it starts afresh."""


class PieceEncoder(dict):
    """The ids of segments as little-endian unsigned 32-bit integers, worked out when first asked for.

    The vocabulary must be of merged pieces with a piece for every byte, and its model must
    keep all spaces and put one before each text.
    """

    def __init__(self, model: str):
        self.library = SentencePieceProcessor(model_file=model)
        ids = range(self.library.vocab_size())
        byte_ids = [i for i in ids if self.library.is_byte(i)]
        if len(byte_ids) != 256 or any(map(self.library.is_unused, ids)) or self.library.normalize(" a  b ") != "▁▁a▁▁b▁":
            raise ValueError(f"{model} lacks byte pieces, has unused pieces or changes spaces")
        silent = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        pieces = {i: self.library.id_to_piece(i) for i in ids if i not in silent and not self.library.is_byte(i)}
        self.costs = {piece: -self.library.get_score(i) for i, piece in pieces.items()}
        self.byte_ids = [np.uint32(i).tobytes() for i in byte_ids]
        self.piece_ids = {piece: np.uint32(i).tobytes() for i, piece in pieces.items()}
        self.surfaces = [b"" if i in silent else self.library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.surfaces[self.library.unk_id()] = " ⁇ ".encode()
        for byte, i in enumerate(byte_ids):
            self.surfaces[i] = bytes([byte])
        self.segments = re.compile(self._segment_pattern(), re.DOTALL)
        self.fresh: list[str] = []
        self.disputed: set[str] = set()

    def _segment_pattern(self) -> str:
        """One class for characters that pieces join to one another, however indirectly; spaces only start a segment if no piece has one after another character."""
        longer = [piece for piece in self.costs if len(piece) > 1]
        inner = any(SPACE in piece.lstrip(SPACE) for piece in longer)
        group: dict[str, set[str]] = {}
        for piece in longer:
            joined = set(piece if inner else piece.lstrip(SPACE))
            joined = joined.union(*(group.get(c, ()) for c in joined))
            group.update(dict.fromkeys(joined, joined))
        classes = {"".join(map(re.escape, sorted(joined))) for joined in group.values()}
        return f"{SPACE}*(?:{'|'.join(f'[{c}]+' for c in sorted(classes))})|{SPACE}+|."

    def __missing__(self, segment: str) -> bytes:
        self.fresh.append(segment)
        self[segment] = found = b"".join([self.piece_ids.get(s) or b"".join([self.byte_ids[b] for b in s.encode()]) for s in self.merge(segment)])
        return found

    def merge(self, text: str) -> list[str]:
        """The pieces, and characters without a piece, that ``text`` ends up as."""
        cost_of = self.costs.get
        symbols, last = list(text), len(text) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        agenda = [(cost, i, i + 1, 2) for i in range(last) if (cost := cost_of(text[i : i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, right, length = heappop(agenda)
            first, second = symbols[left], symbols[right]
            if not first or not second or len(first) + len(second) != length:
                continue
            symbols[left], symbols[right] = merged, _ = first + second, ""
            after[left] = following = after[right]
            if following <= last:
                before[following] = left
                if (cost := cost_of(pair := merged + symbols[following])) is not None:
                    heappush(agenda, (cost, left, following, len(pair)))
            if (previous := before[left]) >= 0 and (cost := cost_of(pair := symbols[previous] + merged)) is not None:
                heappush(agenda, (cost, previous, left, len(pair)))
        return [symbol for symbol in symbols if symbol]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Every text's ids, without begin and end."""
        return [b"".join(map(self.__getitem__, self.segments.findall(text))) for text in self.library.normalize(texts)]

    def decode(self, ids: bytes) -> str:
        """The text of ids; begin and end ids are silent, and so is the space put before it."""
        text = b"".join(map(self.surfaces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")

    def check(self) -> None:
        """Compare the segments first seen since the last check with the library, and note those that it encodes or decodes otherwise.

        They are encoded as one text with a line break before each, which no piece joins to anything.
        """
        fresh, self.fresh = self.fresh, []
        if fresh and not self._agrees(fresh):
            self.disputed.update(s for s in fresh if not self._agrees([s]))

    def _agrees(self, segments: list[str]) -> bool:
        text = "".join("\n" + s for s in segments).replace(SPACE, " ")
        own = b"".join([self[SPACE], *(self["\n"] + self[s] for s in segments)])
        return np.array(self.library.encode(text), "<u4").tobytes() == own and self.library.decode(np.frombuffer(own, "<u4").tolist()) == self.decode(own)


@lru_cache(maxsize=2)
def load_pieces(model: str) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(documents: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, text, agrees), one row per row of ``documents``.

    ``ids`` are unsigned 32-bit integers, little-endian, with the begin id first and the end id
    last; ``text`` is what they decode to: the document's text, with any U+2581 as a space.
    ``agrees`` is false if the library encodes a segment of the text otherwise.  ``model`` is the
    path of a sentencepiece model that every executor has, by default piece_bpe_32k.model in the
    folder TOKENIZER_DIR.  Null texts count as empty, which is the begin and end id alone.  Rows
    that repeat a doc_id or lack one are encoded like others.  A text is held whole by one task;
    a segment without a space in it takes about 300 bytes a character while it is merged.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        first, last = (np.uint32(i).tobytes() for i in (pieces.library.bos_id(), pieces.library.eos_id()))
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids = [first + own + last for own in pieces.encode(texts)]
            pieces.check()
            agrees = [not pieces.disputed or pieces.disputed.isdisjoint(pieces.segments.findall(pieces.library.normalize(t))) for t in texts]
            if len(pieces) > MOST_SEGMENTS:
                pieces.clear()
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string()), pa.array(agrees)]
            yield pa.record_batch(columns, names=["doc_id", "ids", "text", "agrees"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, text string, agrees boolean")
