"""Connected components via union-find: distributed in Spark, or in NumPy within a single task."""

from __future__ import annotations

import uuid
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from reqsift.llm.frames import Steps


def find_component_roots(edges: DataFrame, steps: Steps) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same orderable type. Each iteration points every node at its
    smallest parent, unions its other parents with that one, and applies path halving, so even a
    chain converges in a logarithmic number of iterations. The table never grows. High-degree
    nodes are handled by map-side aggregation and skew joins. No Python runs on the executors.
    """
    endpoint_cols = edges.columns
    pointers = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    pointers = pointers.filter(col("node") != col("parent"))
    run_id = uuid.uuid4().hex
    for slot in cycle("ab"):
        pointers = steps.save(pointers.distinct(), f"{run_id}-pointers-{slot}")
        min_parents = pointers.groupBy("node").agg(
            F.min("parent").alias("root"), count("*").alias("parents")
        )
        min_parents = steps.save(min_parents, f"{run_id}-smallest-{slot}")
        grandparents = min_parents.select(
            col("node").alias("root"), col("root").alias("above")
        )
        ancestors = min_parents.join(grandparents, "root", "left")
        if ancestors.filter("parents > 1 OR above IS NOT NULL").isEmpty():
            return min_parents.select("node", "root")
        is_min_parent = col("parent") == col("root")
        pointers = pointers.join(ancestors, "node").select(
            when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("above", "root").alias("parent"),
        )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
