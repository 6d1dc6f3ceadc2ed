"""Connected components of links that Spark keeps distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """A ``root`` for each ``node`` that the links (``a``, ``b``: long) join.

    Every round merges each node into its neighbour of lowest order (or keeps
    it) and carries the links over to what remains.  The order is a new hash in
    each round, so long chains shrink by a constant share too.  Minima are
    aggregated before the shuffle, and maps are stored tables, so adaptive
    execution can split a node with very many links.  Nodes without links to
    others are left out.
    """
    links = links.where("a != b")
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        turn += 1
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node), node.alias("node"))
        lowest = F.least(F.min(order(F.col("b"))), order(F.col("a")))
        step = stored(links.groupBy("a").agg(lowest["node"].alias("to")), "merged")
        if roots is None:
            roots = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            roots = stored(
                roots.join(step, F.col("root") == F.col("a"), "left")
                .select("node", F.coalesce("to", "root").alias("root")), "roots")
        moved = links.join(step, "a").select(F.col("to").alias("a"), "b")
        other = step.select(F.col("a").alias("b"), F.col("to").alias("other"))
        links = stored(
            moved.join(other, "b").select("a", F.col("other").alias("b")).where("a != b").distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
