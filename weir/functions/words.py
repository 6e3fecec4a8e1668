"""Decoding of packed 64-bit detector words.

A readout message carries one 64-bit word in its first eight bytes.  The word is
split into six unsigned or signed bit fields (the TDC layout below).  Decoding is
pure column arithmetic, so it runs inside whole-stage code generation and works
the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BYTES = 8


@dataclass(frozen=True)
class Field:
    name: str
    high: int  # highest bit, 63 = most significant
    low: int  # lowest bit
    signed: bool = False

    @property
    def width(self) -> int:
        return self.high - self.low + 1


# TDC readout word layout: field name, highest bit, lowest bit, signedness.
TDC_LAYOUT: tuple[Field, ...] = (
    Field("HEAD", 63, 62),
    Field("FPGA", 61, 58),
    Field("TDC_CHANNEL", 57, 49),
    Field("ORBIT_CNT", 48, 17, signed=True),
    Field("BX_COUNTER", 16, 5),
    Field("TDC_MEANS", 4, 0),
)

_MALFORMED = ("zero", "null", "drop")


def word(value: Column | str, byte_order: str = "little") -> Column:
    """The first eight bytes of a binary column as a signed 64-bit integer.

    Null, empty or short values give null.  Bytes after the eighth are ignored.
    The bytes are read as hex digits in significance order and converted with a
    negative target base so that words with the top bit set stay in range.
    """
    value = F.col(value) if isinstance(value, str) else value
    positions = range(WORD_BYTES, 0, -1) if byte_order == "little" else range(1, WORD_BYTES + 1)
    if byte_order not in ("little", "big"):
        raise ValueError("byte_order must be 'little' or 'big'")
    digits = F.concat(*[F.hex(F.substring(value, i, 1)) for i in positions])
    return F.when(F.length(value) >= WORD_BYTES, F.conv(digits, 16, -10).cast("long"))


def field(w: Column, f: Field) -> Column:
    """One bit field of a 64-bit word as a 32-bit integer."""
    if f.signed:
        # Move the field to the top, then shift back arithmetically: sign-extends
        # without a mask-then-cast that would overflow under ANSI mode.
        return F.shiftright(F.shiftleft(w, 63 - f.high), 64 - f.width).cast("int")
    mask = F.lit((1 << f.width) - 1).cast("long")
    return F.shiftrightunsigned(w, f.low).bitwiseAND(mask).cast("int")


def decode_words(
    df: DataFrame,
    column: str = "event",
    layout: Sequence[Field] = TDC_LAYOUT,
    byte_order: str = "little",
    on_malformed: str = "zero",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpack a binary column into one integer column per layout field.

    on_malformed decides what a null or shorter-than-eight-byte value gives:
    ``zero`` (all fields 0, so it counts under FPGA 0), ``null`` (all fields
    null) or ``drop`` (the row is removed).  ``keep`` names columns carried along.
    """
    if on_malformed not in _MALFORMED:
        raise ValueError(f"on_malformed must be one of {_MALFORMED}")
    w = word(F.col(column), byte_order)
    if on_malformed == "zero":
        w = F.coalesce(w, F.lit(0).cast("long"))
    elif on_malformed == "drop":
        df = df.where(F.length(F.col(column)) >= WORD_BYTES)
    cols = [F.col(c) for c in keep] + [field(w, f).alias(f.name) for f in layout]
    return df.select(*cols)


def decode_words_array(column: str = "event", layout: Sequence[Field] = TDC_LAYOUT) -> Column:
    """The decoded fields as one integer array, zeros for malformed values."""
    w = F.coalesce(word(F.col(column)), F.lit(0).cast("long"))
    return F.array(*[field(w, f) for f in layout])


def array_to_columns(df: DataFrame, column: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Spread array positions 0, 1, ... into the named columns (null past the end)."""
    arr = F.col(column)
    return df.select(*keep, *[F.get(arr, i).alias(n) for i, n in enumerate(names)])


def encode_word(fields: dict[str, int], layout: Sequence[Field] = TDC_LAYOUT, byte_order: str = "little") -> bytes:
    """Pack field values into eight bytes; the inverse of decoding, for producers."""
    w = 0
    for f in layout:
        v = fields.get(f.name, 0) & ((1 << f.width) - 1)
        w |= v << f.low
    return w.to_bytes(WORD_BYTES, byte_order)
