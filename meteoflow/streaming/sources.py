"""The stream of arriving lines, and results that later micro-batches change.

Lines arrive as Parquet files dropped into a landing folder; Spark's file
source lists new files per trigger and records which it has read in the
query's checkpoint, so a restarted query resumes after the last committed
micro-batch.

Where a later trigger can change a row, each micro-batch writes only its changed rows, and
readers take the newest row of every key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS_SCHEMA = (
    "name string, datetime string, temp string, humidity string, windspeed string, precip string, "
    "winddir string, conditions string, remarks string, upload_id bigint, received_at timestamp"
)


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered lines from Parquet files arriving below ``landing``."""
    reader = spark.readStream.schema(READINGS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def write_changes(out: str) -> Callable[[DataFrame, int], None]:
    """Writer for ``foreachBatch`` that puts each micro-batch's changed rows into a folder of its own.

    A replayed micro-batch has the same number and the same rows, so it replaces its own folder.
    """

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={number}"))

    return write


def read_newest(spark: SparkSession, out: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key among the changes of all micro-batches; none before the first."""
    try:
        changes = spark.read.schema(f"{schema}, batch long").parquet(out)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [name for name in changes.columns if name not in (*keys, "batch")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return newest.select(*keys, *[F.col("row")[name].alias(name) for name in values])
