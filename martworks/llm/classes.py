"""Classes of linked items (connected components) of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.stored import stored


def linked_classes(links: DataFrame) -> DataFrame:
    """Give every item of ``links`` (``a``, ``b``) the smallest item that it is linked to, directly or not.

    Returns ``item`` and ``class``. In each round an item takes the smallest
    class among its neighbours' and then its class's own class, until no class
    changes; the second step doubles the distance that a class travels. Nothing
    is collected, and each round's classes are written to the shared folder.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both)
    labels = stored(both.groupBy(F.col("a").alias("item")).agg(F.min(F.least("a", "b")).alias("class")))
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("item"))
            .groupBy("a")
            .agg(F.min("class").alias("near"))
            .join(labels, F.col("a") == F.col("item"))
            .select("item", F.col("class").alias("old"), F.least("near", "class").alias("new"))
        )
        further = labels.select(F.col("item").alias("new"), F.col("class").alias("further"))
        moved = stored(near.join(further, "new").select("item", "old", F.least("new", "further").alias("class")))
        labels = moved.select("item", "class")
        if moved.where("class < old").isEmpty():
            return labels
