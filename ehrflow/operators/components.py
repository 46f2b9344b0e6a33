"""Connected components of a graph given by its links, all in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrflow.sources.tables import written


def mapped(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` by what ``pointers`` (``node``, ``to``) say; others stay."""
    to = pointers.select(F.col("node").alias("_node"), F.col("to").alias("_to"))
    return rows.join(to, F.col(column) == F.col("_node"), "left").withColumn(column, F.coalesce("_to", column)).drop("_node", "_to")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``to``, its component's smallest node, for every node that is not itself the smallest.

    ``links`` has the columns ``a`` and ``b``.  Each node points to its
    smallest neighbour below it; chains of pointers are halved until they
    end at roots, and links between roots go on to the next turn.  Tables are
    written in between, so joins read plain scans, whose large keys adaptive
    execution splits.
    """
    names = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links, found = written(names, "component-links"), None
    while not links.isEmpty():
        pointers = written(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")), "component-pointers")
        while True:
            # Pointers lead to smaller nodes, so they end.
            shorter = written(pointers.select("node", F.col("to").alias("was"), "to").transform(mapped, "to", pointers), "component-pointers")
            pointers = shorter.select("node", "to")
            if shorter.filter("to <> was").isEmpty():
                break
        found = pointers if found is None else written(mapped(found, "to", pointers).unionByName(pointers), "component-pointers")
        links = mapped(mapped(links, "a", pointers), "b", pointers)
        links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "component-links")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("to"))
