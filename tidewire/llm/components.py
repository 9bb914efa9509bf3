"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import materialize


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` until it names a root; every step doubles the reach."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        stepped = materialize(parents.join(up, "parent").select(
            "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")))
        parents = stepped.select("node", "parent")
        if stepped.filter("moved").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of ``links(a, b)``: the smallest id
    that the node reaches.

    Every node hangs itself under its smallest neighbour, the trees contract to
    their roots, and the links between different roots go round again.  Only
    link tables move; neither links nor labels reach the driver.
    """
    open_links = materialize(links.filter("a != b").select("a", "b").distinct())
    labels = None
    while not open_links.isEmpty():
        both = open_links.union(open_links.select("b", "a"))
        parents = _to_roots(materialize(
            both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent"))))
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            up = parents.select(F.col("node").alias("component"), "parent")
            labels = materialize(labels.join(up, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")))
        a, b = (parents.select(F.col("node").alias(x), F.col("parent").alias(f"{x}_root")) for x in "ab")
        open_links = materialize(open_links.join(a, "a").join(b, "b").filter("a_root != b_root").select(
            F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct())
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
