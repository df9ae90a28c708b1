"""Sets of hashes as bitmaps of a fixed size, small enough to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
"""Bits of a set, 8 MB whatever it holds."""

_ROW_BITS = 1 << 15


def hash_set(hashes: DataFrame, column: str) -> np.ndarray:
    """The bytes of a bitmap with one bit for each 64-bit hash in `column`, combined by Spark in pieces of 4 KB.

    Two hashes may share a bit, so a member is always found and a stranger sometimes is: use it to
    leave out rows before a join, never in place of the join.
    """
    place = F.pmod(F.col(column), F.lit(BITS))
    rows = hashes.where(F.col(column).isNotNull()).groupBy((place / _ROW_BITS).cast("int").alias("row")).agg(
        F.bitmap_construct_agg((place % _ROW_BITS).cast("long")).alias("bits"))
    found = np.zeros(BITS // 8, dtype=np.uint8)
    for row in rows.toLocalIterator():
        found[row["row"] * _ROW_BITS // 8 : (row["row"] + 1) * _ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return found


def with_members(rows: DataFrame, column: str, members: Broadcast, inside: bool = True) -> DataFrame:
    """The rows whose whole number in `column` may be in the set of `members`, or with `inside` false all others.

    A null is in no set. Nothing is shuffled, so texts can be left out before a join.
    """
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(batch.schema.get_field_index(column)).cast(pa.int64())
            found = may_hold(members.value, pc.fill_null(numbers, 0).to_numpy().view(np.uint64))
            yield batch.filter(pa.array((found & pc.is_valid(numbers).to_numpy(zero_copy_only=False)) == inside))

    return rows.mapInArrow(chosen, rows.schema)


def may_hold(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit `hashes` may be in the set."""
    place = (hashes % np.uint64(BITS)).astype(np.int64)
    return (found[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

