"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.session import materialize


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """One row (node, component) per node that has a link; component is its smallest node.

    ``links`` has two columns of one type, in either direction; repeats, self-links and nulls
    are harmless.  Each round first ties every node's larger neighbours to its smallest one,
    then ties its smaller neighbours together, so a chain of n links takes about log(n)
    rounds.  Every round is a few grouped aggregates and joins over at most as many rows as
    there are links, and is written to the shared folder once, which cuts the lineage.
    """
    a, b = links.columns
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    stars = materialize(spark, stars, "components")
    before = _checksum(stars)
    while before[0]:
        both = stars.union(stars.select("label", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("label")).alias("least"))
        large = (
            stars.select(F.col("label").alias("node"), F.col("node").alias("far"))
            .join(least, "node")
            .select(F.col("far").alias("node"), F.col("least").alias("label"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        small = (
            large.join(least, "node")
            .filter(F.col("label") != F.col("least"))
            .select(F.col("label").alias("node"), F.col("least").alias("label"))
            .union(least)
            .distinct()
        )
        stars = materialize(spark, small, "components")
        now = _checksum(stars)
        if now == before:
            break
        before = now
    roots = stars.select(F.col("label").alias("node"), "label").distinct()
    return stars.union(roots).select("node", F.col("label").alias("component"))
