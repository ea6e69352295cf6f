"""Connected components by hooking and shortcutting.

The method follows Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"
(2019). The number of links never grows, a chain of n nodes needs about log n iterations, and no
step collects a node's neighbours in one task. A link always points from a node to a smaller one,
its parent.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.joins import Lookup
from millrace.scratch import materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its component's `root`, given a two-column edge list.

    The root is the smallest node of a component. Roots themselves have no row. Each iteration
    deletes the scratch files of the previous one.
    """
    spark = edges.sparkSession
    src, dst = map(F.col, edges.columns)
    directed_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    links = materialize_with_cleanup(spark, lambda: directed_edges)
    while True:
        min_parents = Lookup(
            links.rows.groupBy("node").agg(F.min("parent").alias("least")), "node"
        )
        progress, previous_links = Observation(), links
        links = materialize_with_cleanup(
            spark,
            partial(_move_towards_roots, previous_links.rows, min_parents, progress),
        )
        previous_links.folder.remove()
        if not progress.get.get("moved"):
            links.folder.remove()
            return min_parents.rows.withColumnRenamed("least", "root")
        min_parents.folder.remove()


def _move_towards_roots(
    links: DataFrame, least: Lookup, progress: Observation
) -> DataFrame:
    """Shortcut each link to the grandparent, and move a node's extra links to its minimum parent."""
    with_min_parent = least.join(links).withColumnRenamed("least", "first")
    with_grandparent = least.join(with_min_parent, on="parent", keys_from=links)

    is_min_parent = F.col("parent") == F.col("first")
    src = F.when(is_min_parent, F.col("node")).otherwise(F.col("first"))
    dst = F.coalesce("least", "parent")
    moved_count = F.count_if(~is_min_parent | F.col("least").isNotNull())
    return (
        with_grandparent.observe(progress, moved_count.alias("moved"))
        .filter(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
    )
