"""Restoring words that were disguised by look-alike signs, spacing or repeated letters.

A disguised word is a noisy channel's output: every sign may stand for several letters, for
a gap, or for nothing.  The most likely original is the best path through these choices
under a letter trigram model, found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.words import flat_bytes, slices

LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
"""Signs written for letters."""
SWAPPED, DROPPED, DOUBLED, GAP = -1.0, -8.0, -0.7, -2.0
"""Log-likelihood of a look-alike, of a sign that stands for nothing, of a letter that only
repeats the one before it, and of a separator between letters that is a real gap."""

_SIGNS = re.escape("".join(LOOKALIKES))
_SIGN = re.compile(rf"[{_SIGNS}][a-z]")
_WITH_SIGNS = re.compile(rf"(?<![a-z{_SIGNS}])(?!\d+(?:st|nd|rd|th|s|am|pm)(?![a-z{_SIGNS}]))[a-z{_SIGNS}]*[{_SIGNS}][a-z](?:[a-z{_SIGNS}]*[a-z0-9@$])?")
_SPACED = re.compile(rf"(?<![^\W_])[a-z{_SIGNS}](?:[ .*_-][a-z{_SIGNS}]){{3,}}(?![^\W_])")
_TWO_LETTERS = re.compile(r"[a-z].*[a-z]")
_BRACKET = re.compile(r"\((?=(?:[^()]++|\([^()]*+\))*+\))")
"""An opening bracket that is closed later, so it stands for no letter."""
_STRETCHED = re.compile(r"([a-z])\1\1")
_WITH_STRETCH = re.compile(r"(?<![a-z])[a-z]*?([a-z])\1\1[a-z]*")

_CODES = np.zeros(256, np.int64)
_CODES[97:123] = np.arange(1, 27)


def letter_trigrams(documents: DataFrame) -> np.ndarray:
    """How often each three letters follow one another in all texts; code 0 is anything but a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in slices(batches, "text"):
            codes = _CODES[flat_bytes(batch.column("text"), lower=True)[0]]
            total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    counted = documents.select("text").mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    found = np.zeros(27**3)
    for trigram, n in counted.collect():  # 19,683 rows at most
        found[trigram] = n
    return found.reshape(27, 27, 27)


class Restorer(dict):
    """Restored forms of disguised words, each worked out once."""

    def __init__(self, trigrams: np.ndarray, most: int = 200_000):
        super().__init__()
        smooth = trigrams + 0.01
        self.chances, self.most = np.log(smooth / smooth.sum(2, keepdims=True)).tolist(), most

    def __missing__(self, word: str) -> str:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = self._decode(word)
        return found

    def _decode(self, word: str) -> str:
        """The best path; a state is the last two letters, and keeps its likelihood and text."""
        states = {(0, 0): (0.0, "")}
        for sign in word:
            if "a" <= sign <= "z":
                options = [(sign, 0.0)]
            elif sign in LOOKALIKES:
                options = [(letter, SWAPPED) for letter in LOOKALIKES[sign]] + [("", DROPPED)]
            else:
                options = [("", 0.0), (" ", GAP)]
            reached = {}
            for (a, b), (chance, text) in states.items():
                for letter, cost in options:
                    code = ord(letter) - 96 if letter > " " else 0
                    ways = [((b, code) if letter else (a, b), chance + cost + (self.chances[a][b][code] if letter else 0.0), text + letter)]
                    if code and code == b:
                        ways.append(((a, b), chance + cost + DOUBLED, text))
                    for state, total, longer in ways:
                        if state not in reached or total > reached[state][0]:
                            reached[state] = (total, longer)
            states = reached
        return max((chance + self.chances[a][b][0], text) for (a, b), (chance, text) in states.items())[1]

    def restore(self, text: str) -> str:
        """The text in lower case with its disguised words restored; all else stays."""
        return "(".join(map(self._restore, _BRACKET.split(text.lower())))

    def _restore(self, text: str) -> str:
        text = _SPACED.sub(lambda m: self[m[0]] if _TWO_LETTERS.search(m[0]) else m[0], text)
        if _SIGN.search(text):
            text = _WITH_SIGNS.sub(lambda m: self[m[0]], text)
        if _STRETCHED.search(text):
            text = _WITH_STRETCH.sub(lambda m: self[m[0]], text)
        return text
