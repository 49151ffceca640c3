"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqremind.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of steps.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Each round takes the smallest
    label among the neighbours and then that label's own label, so chains halve every round.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lowest = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        onward = labels.select(F.col("node").alias("mid"), F.col("component").alias("next"))
        moved = lowest.join(onward, "mid").select("node", "old", F.least("mid", "next").alias("component"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
