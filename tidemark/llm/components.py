"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import WorkTables


def _point(links: DataFrame, smaller: bool, tables: WorkTables) -> DataFrame:
    """Link each node's neighbours to the least node among them and the node itself.

    With ``smaller`` a node only sees neighbours below itself, else it moves
    only those above. The least neighbour comes from a partial aggregate that is
    written before it is joined back, so that the join can split a node with
    very many links over tasks.
    """
    if smaller:
        sides = links
    else:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = tables.save(sides.groupBy("a").agg(F.min("b").alias("low")))
    pointed = sides.join(least, "a")
    if smaller:
        moved = pointed.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
    return (pointed.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct())


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """Return (a, b): every linked node with the smallest node it can reach.

    ``links`` has columns a and b in any order and may repeat. Nodes that are
    the smallest of their component have no row. The links are rewritten into
    stars by alternating two steps until nothing changes; each round is written
    to the shared folder.
    """
    links = tables.save(links.where("a != b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return links
        state = mark
        moved = tables.save(_point(tables.save(_point(links, False, tables)), True, tables))
        tables.drop(links)
        links = moved
