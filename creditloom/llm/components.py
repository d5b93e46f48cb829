"""Connected components: in memory for graphs that fit in a task, or distributed on Spark."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from creditloom.operators.joins import lookup_join
from creditloom.sources.workspace import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the labels after adding edges. Each label is the smallest node in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from (``node``, ``root``) edges, where ``root < node``.

    Returns one row per non-root node, with ``root`` set to the smallest node in its component.
    Large-star and small-star steps (Kiveris et al., 2014) alternate for a polylogarithmic number
    of rounds. The edge count never grows, and neighbours are aggregated without being collected.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    root_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, root_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _smallest_neighbours(edges), ["node"])
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").isEmpty()
