"""Every state that the monthly station summary passed through as files arrived.

A reading counts from the arrival that brought it until a later arrival replaces it. The
arrivals of each station and month are numbered, so a reading's life is a span of numbers.
Each span is covered by a few blocks of 1, 2, 4 ... arrivals. Readings are summed up per
block once, and the state at an arrival combines the blocks that it lies in. So the work
grows with the lines, not with lines times arrivals, and nothing is ever subtracted: a
corrected value leaves no trace.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.functions import MEASURES, divide, month_key, square_root
from meteoflow.operators import deal_out
from meteoflow.plans import incremental as inc
from meteoflow.plans.landing import typed_lines

GROUP = ("station_id", "month")
VERSION_SCHEMA = (
    "station_id bigint, datetime string, received_at timestamp, upload_id bigint, temp double, humidity double, "
    "windspeed double, name string"
)
STATE_SCHEMA = (
    "station_id bigint, month string, valid_from timestamp, lines bigint, avg_temp double, avg_humidity double, "
    "wind_avg double, wind_sqrt_avg double, temp_min double, temp_max double"
)


def reading_versions(typed: DataFrame, **facts: Column) -> DataFrame:
    """The reading that each arrival left for a station and date, with its month.

    Within one arrival the same line wins as in current readings. Versions can be merged again.
    Rows of a station and month lie in one task. ``facts`` are further aggregates to add.
    """
    keyed = typed.where(F.col("station_id").isNotNull() & F.col("datetime").isNotNull()).withColumn("month", month_key("datetime"))
    best = F.max(F.struct("upload_id", *MEASURES, "name")).alias("best")
    found = deal_out(keyed, *GROUP).groupBy(*GROUP, "datetime", "received_at").agg(best, *[fact.alias(name) for name, fact in facts.items()])
    return found.select(*GROUP, "datetime", "received_at", "best.*", *facts)


def covering_blocks(start: Column, end: Column) -> Column:
    """Blocks (level, block) that together hold every number from ``start`` to ``end`` - 1 once.

    A block holds the 2^level numbers from block * 2^level on; two blocks a level are enough.
    """

    def of_level(level: Column) -> Column:
        width = F.pow(F.lit(2.0), level)
        low, high = F.ceil(start / width), F.floor(end / width)
        edge = lambda bound, block: F.when((low < high) & (bound % 2 == 1), F.struct(level.alias("level"), block.alias("block")))
        return F.array(edge(low, low), edge(high, high - 1))

    return F.array_compact(F.flatten(F.transform(levels(end), of_level)))


def holding_blocks(number: Column, total: Column) -> Column:
    """All blocks that hold ``number``, one of ``total`` numbers from 0."""
    block = lambda level: F.floor(number / F.pow(F.lit(2.0), level))
    return F.transform(levels(total), lambda level: F.struct(level.alias("level"), block(level).alias("block")))


def levels(total: Column) -> Column:
    return F.sequence(F.lit(0), F.ceil(F.log2(total)).cast("int"))


def summary_states(versions: DataFrame, fresh: Column | None = None) -> DataFrame:
    """The monthly summary of every station and month after each of its arrivals.

    Given which versions are ``fresh``, only the states since a group's first fresh one.
    """
    fresh = F.lit(True) if fresh is None else fresh
    of_group = Window.partitionBy(*GROUP)
    in_order = of_group.orderBy("received_at")
    arrivals = (
        versions.groupBy("station_id", month_key("datetime").alias("month"), "received_at")
        .agg(F.max(fresh).alias("fresh"))
        .withColumns({"number": F.row_number().over(in_order) - 1, "total": F.count("*").over(of_group)})
        .withColumn("since", F.min(F.when(F.col("fresh"), F.col("number"))).over(of_group))
        .where(F.col("number") >= F.col("since"))
    )
    # All steps up to the blocks stay in the task that holds the station's month.
    end = F.lead("number").over(Window.partitionBy(*GROUP, "datetime").orderBy("received_at"))
    lives = (
        reading_versions(versions, fresh=F.max(fresh))
        .withColumns({"number": F.dense_rank().over(in_order) - 1, "touched": F.max("fresh").over(of_group)})
        .where("touched")
        .withColumns({"end": end, "total": F.max("number").over(of_group) + 1})
        .withColumn("held", F.explode(covering_blocks(F.col("number"), F.coalesce("end", "total"))))
    )
    sums = {f"{name}_sum": F.sum(name) for name in MEASURES} | {f"{name}_count": F.count(name) for name in MEASURES}
    blocks = lives.groupBy(*GROUP, "held").agg(
        F.count("*").alias("lines"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        *[value.alias(name) for name, value in sums.items()],
    )
    states = (
        arrivals.withColumn("held", F.explode(holding_blocks(F.col("number"), F.col("total"))))
        .join(blocks, [*GROUP, "held"])
        .groupBy(*GROUP, F.col("received_at").alias("valid_from"))
        .agg(*[F.sum(name).alias(name) for name in ("lines", *sums)], F.min("temp_min").alias("temp_min"), F.max("temp_max").alias("temp_max"))
    )
    mean = lambda name: divide(f"{name}_sum", f"{name}_count")
    return states.select(
        *GROUP,
        "valid_from",
        "lines",
        mean("temp").alias("avg_temp"),
        mean("humidity").alias("avg_humidity"),
        mean("windspeed").alias("wind_avg"),
        square_root(mean("windspeed")).alias("wind_sqrt_avg"),
        "temp_min",
        "temp_max",
    )


def extend_history(
    spark: SparkSession, readings: DataFrame, uploads: DataFrame, root: str, period: str = "quarter", max_batches: int | None = None
) -> int:
    """Add the states that files not yet handled led to, one arrival period at a time.

    ``root`` holds two tables, ``versions`` and ``states``. Earlier states stay as written.
    Only when a file turns up after files that arrived later are the states since its arrival
    written anew, for the stations and months that it touches. Can be stopped and run again.
    """
    versions_table, states_table = os.path.join(root, "versions"), os.path.join(root, "states")

    def step(batch_lines: DataFrame, batch: str) -> list:
        new = typed_lines(batch_lines, uploads).where(F.col("station_id").isNotNull() & F.col("datetime").isNotNull())
        inc.write_batch(new.withColumn("part", inc.month_part(month_key("datetime"))), versions_table, batch)
        written = inc.read_batches(spark, versions_table, VERSION_SCHEMA, [batch])
        parts = [row["part"] for row in written.select("part").distinct().collect()]
        done = inc.committed_batches(spark, versions_table, reload=False)
        known = inc.read_batches(spark, versions_table, VERSION_SCHEMA, sorted({*done, batch})).where(F.col("part").isin(parts))
        states = summary_states(known, fresh=F.col("batch") == batch)
        inc.write_batch(states.withColumn("part", inc.month_part("month")), states_table, batch)
        return []

    return inc.run_batches(spark, readings, versions_table, step, period, max_batches)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All states with the instants from and until which they held; the last ones have no end."""
    done = sorted(inc.committed_batches(spark, os.path.join(root, "versions")))
    written = inc.read_batches(spark, os.path.join(root, "states"), STATE_SCHEMA, done)
    values = [name for name in written.columns if name not in (*GROUP, "valid_from", "batch", "part")]
    newest = deal_out(written, *GROUP).groupBy(*GROUP, "valid_from").agg(F.max_by(F.struct(*values), "batch").alias("state"))
    until = F.lead("valid_from").over(Window.partitionBy(*GROUP).orderBy("valid_from"))
    return newest.select(*GROUP, "valid_from", until.alias("valid_to"), "state.*")
