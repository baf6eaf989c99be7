"""Taking out or changing a few rows of a wide table without shuffling all of it.

A bitmap of fixed size marks the hashes of the wanted keys and is broadcast. Rows whose key
isn't marked surely don't match and stay where they are; only the others are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.storage import stored

# Marks in the bitmap: 16 MB, whatever the number of keys. With more keys more rows are joined.
SLOTS = 1 << 27


def split_by_keys(frame: DataFrame, keys: DataFrame, column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``frame`` in two parts: rows whose ``column`` may be in ``keys``, and rows where it surely isn't.

    ``keys`` has the same column. NULL keys match nothing. Both parts read ``frame``, so it
    should be a stored table.
    """
    slot = lambda table: F.pmod(F.xxhash64(table[column].cast("string")), F.lit(SLOTS))
    marks = keys.where(keys[column].isNotNull()).select(slot(keys).alias("slot"))
    marks = marks.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("marks"))
    marks = stored(marks, "key-marks")
    place = F.bitmap_bit_position(slot(frame))
    byte = F.conv(F.hex(F.substring(marks["marks"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    looked_up = frame.join(F.broadcast(marks), F.bitmap_bucket_number(slot(frame)) == marks["bucket"], "left")
    part = lambda condition: looked_up.where(condition).select(*[frame[name] for name in frame.columns])
    return part(marked), part(~marked)


def without_keys(frame: DataFrame, keys: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``frame`` whose ``column`` is not in ``keys``, columns unchanged."""
    possible, rest = split_by_keys(frame, keys, column)
    return possible.join(keys.select(column).distinct(), column, "left_anti").select(*frame.columns).union(rest)
