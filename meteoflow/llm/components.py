"""Connected components of an edge table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (left, right) with its component's smallest node.

    Returns one row (node, component) per node that has an edge to another node; nodes
    are any orderable type. Edges with a NULL end and loops are ignored; repeated edges
    change nothing; an empty table gives an empty result.

    Edges are contracted until every component is a star around its smallest node. Each
    round first links each node's larger neighbours to its smallest neighbour, then each
    node and its smaller neighbours to the smallest of them. Minima are aggregated before
    the shuffle and joined back, so a node with very many neighbours is never gathered in
    one place. Every round's edges are written to the shared folder.
    """
    current = stored(
        edges.where(F.col("left") != F.col("right"))
        .select(F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low"))
        .distinct(),
        "components",
    )
    state = None
    while True:
        both = current.union(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        root = both.groupBy("high").agg(F.min(F.least("high", "low")).alias("root"))
        larger = (
            current.select(F.col("low").alias("node"), F.col("high").alias("other"))
            .join(root.withColumnRenamed("high", "node"), "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        lowest = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(lowest, "high").select(
            F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("root").alias("low"),
        )
        current = stored(smaller.distinct(), "components")
        # A star forest is the fixed point; the edge set's size and digest tell when it is reached.
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first()
        if seen == state:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct()
            )
        state = seen
