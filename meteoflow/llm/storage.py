"""Intermediate tables in the cluster's shared folder.

Iterative jobs cut their lineage by writing a Parquet table below ``spark.checkpoint.dir``
and reading it back, so a lost executor costs a re-read, never a recomputation from the
start or lost rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.sources.workspace import fresh_dir

# Narrow tables (a few numbers per row) up to this many rows may be broadcast.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new shared folder and read back from there."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow ``table`` for broadcast when its counted rows allow it.

    Beyond the bound the table is returned as it is and Spark joins it by shuffling.
    """
    return F.broadcast(table) if table.count() <= rows else table
