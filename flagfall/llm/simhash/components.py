"""Connected components of an edge list, using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from flagfall.runtime.scratch import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Every edge must point from a ``node`` to a smaller ``parent``. In each iteration, a node keeps only its minimum
    parent and hooks its other parents to that one; pointer jumping then halves long paths. Minima are partially
    aggregated before the shuffle, and both sides of each join are materialized, so adaptive query execution can
    split the skewed partition of a parent with many children. Each iteration is checkpointed.
    """
    edges = checkpoint(edges.distinct()).frame
    while True:
        min_parents = checkpoint(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        ).frame
        needs_hook = col("parent") != col("lowest")
        hooked = edges.join(min_parents, "node").select(
            when(needs_hook, col("parent")).otherwise(col("node")).alias("node"),
            col("lowest").alias("parent"),
            needs_hook.alias("moved"),
        )
        shortcut_edges = (
            hooked.join(min_parents.toDF("parent", "grandparent"), "parent", "left")
            .groupBy("node", coalesce("grandparent", "parent").alias("parent"))
            .agg(bool_or(col("moved") | col("grandparent").isNotNull()).alias("moved"))
        )
        edges = checkpoint(shortcut_edges).frame
        if not edges.filter("moved").count():
            return edges.select("node", col("parent").alias("root"))
