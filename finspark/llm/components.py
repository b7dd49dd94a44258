"""Connected components of a link table, entirely as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    Alternates two star steps until nothing changes.  The large-star step
    links each node's larger neighbours to its smallest neighbour, the
    small-star step its smaller ones; both need one grouped minimum and one
    join, so a node with very many links is combined inside the map tasks and
    its join partition can be split.  The number of passes grows with the
    logarithm of the longest chain.  Each pass is checkpointed.

    Returns ``node, component``.  Links with a null end and links from a node
    to itself are ignored; nodes without links are not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(smallest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs = small.unionByName(smallest.withColumnRenamed("m", "v")).distinct().checkpoint()
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
