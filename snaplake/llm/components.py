"""Connected components of links between numbered items.

Tasks reduce the links they find to a spanning forest (``spanning_forest``),
so a group of n alike items leaves a task as at most n - 1 links. Forests of
different tasks are joined by alternating star operations (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.store import stored


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (item, smallest item of its component) that connect what (a, b) connect."""
    items, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(items))
    while True:
        ra, rb = root[a], root[b]
        if np.array_equal(ra, rb):
            break
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up
    moved = np.flatnonzero(root != np.arange(len(items)))
    return items[moved], items[root[moved]]


def component_ids(links: DataFrame) -> DataFrame:
    """``node, component`` for every item of ``links`` (long columns ``a, b``).

    ``component`` is the smallest item reachable, the item itself included.
    Links to oneself, repeated links and links with a NULL end add nothing.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "component-links",
    )
    before, now = None, _signature(edges)
    while now != before:
        edges = _small_star(_large_star(edges))
        before, now = now, _signature(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each item's larger neighbours to the smallest item next to it.

    The smallest neighbours are stored first: both sides of the join then come
    straight from a shuffle, and Spark can split the rows of a hot centre.
    """
    lowest = stored(edges.groupBy("high").agg(F.min("low").alias("least")), "component-lowest")
    return stored(
        edges.join(lowest.withColumnRenamed("high", "low"), "low", "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct(),
        "component-links",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each item and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
    lower = edges.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return stored(lower.union(lowest.select("high", F.col("least").alias("low"))).distinct(), "component-links")


def _signature(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftrightunsigned(mixed, 24))).first())
