"""Sets of 64-bit keys as one bit each, small enough to send to every task whatever the number of keys.

Different keys may share a bit, so a filter lets some others through: more, the fuller it is.  It
must only save work; what passes is compared in full later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_of(keys: DataFrame, bits: int) -> np.ndarray:
    """The bits of the column ``key``, as unsigned 64-bit words; no more than the filter's size comes to the driver.

    ``bits`` is a power of two, 128 at least.
    """
    slot = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(bits // 64 - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    words = keys.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.uint64)
    found[words.column("slot").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return found


def may_hold(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned keys have their bit set."""
    slot = (keys >> np.uint64(6)) & np.uint64(len(found) - 1)
    return (found[slot] >> (keys & np.uint64(63))) & np.uint64(1) > 0
