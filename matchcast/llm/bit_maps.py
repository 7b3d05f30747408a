"""A sieve of fixed size for rows whose key may occur in another table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_map(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """One bit for each remainder of the 64-bit keys modulo ``bits`` (a power of two), set if any key has it.

    However many keys there are, the map has ``bits`` / 8 bytes. Of keys that
    don't occur, the more pass the fuller the map is, so a join must follow.
    """
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    pages = keys.select(F.bitmap_bucket_number(place).alias("page"), F.bitmap_bit_position(place).alias("bit")).groupBy(
        "page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    found = np.zeros(bits // 8, np.uint8)
    for row in pages:
        page = np.frombuffer(row["bits"], np.uint8)
        at = (row["page"] - 1) * len(page)
        found[at : at + len(page)] |= page[: len(found) - at]
    return found


def may_hold(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key's bit is set."""
    place = keys.view(np.uint64) & np.uint64(len(found) * 8 - 1)
    return (found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
