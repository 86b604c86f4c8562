"""Hard negatives for embedding training, found with cover trees.

An anchor's positives are the rows of its own label with the highest inner
products. Hard negatives have another label and a score that is high, but well
below the positive's: inside a window given by the positive's score.

Rows are dealt to blocks, and each block holds a cover tree per label. One more
coordinate gives all rows the same norm, so rows around a node's centre lie
within an angle of it, and the node's covering radius bounds their inner
products with an anchor. The search goes down the most promising node first,
skips nodes outside the window and compares the rows of leaves exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.llm.store import stored

POSITIVES, NEGATIVES = 5, 10
#: A negative's score in percent of the positive's, at least and at most.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Components are compared in steps of one part in this many, so that scores are whole numbers.
STEPS = 256
#: Rows in a block, and anchors that search it at once.
BLOCK_ROWS, TILE_ANCHORS = 8_192, 20_000
LEAF_ROWS = 32


class Node(NamedTuple):
    """Rows within ``radius`` of the row ``centre``: those of ``children``, or ``rows`` in a leaf."""

    centre: int
    radius: float
    least_id: int
    rows: np.ndarray
    children: tuple[Node, ...]


def cover(points: np.ndarray, ids: np.ndarray, rows: np.ndarray, centre: int) -> Node:
    """The cover tree over ``rows`` of ``points``; each level halves the radius that its centres cover."""

    def apart(some: np.ndarray, of: int) -> np.ndarray:
        return np.linalg.norm(points[some] - points[of], axis=1)

    distance = apart(rows, centre)
    radius = float(distance.max())
    if len(rows) <= LEAF_ROWS or radius == 0:
        return Node(centre, radius, int(ids[rows].min()), rows, ())
    children, alone, rest, at = [], [], rows, centre
    while True:
        inside = distance <= radius / 2
        group, rest, distance = rest[inside], rest[~inside], distance[~inside]
        if len(group) > 1:
            children.append(cover(points, ids, group, at))
        else:
            alone.append(group)
        if not len(rest):
            break
        at = int(rest[0])
        distance = apart(rest, at)
    if alone:
        single = np.concatenate(alone)
        children.append(Node(centre, float(apart(single, centre).max()), int(ids[single].min()), single, ()))
    return Node(centre, radius, int(ids[rows].min()), rows[:0], tuple(children))


class Block:
    """Vectors of one length in cover trees by label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        norms = np.einsum("ij,ij->i", vectors, vectors)[order]
        self.norm = math.sqrt(norms.max())
        points = np.column_stack([self.vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        groups = pd.Series(labels[order]).groupby(labels[order]).indices
        self.trees = {label: cover(points, self.ids, rows, int(rows[0])) for label, rows in groups.items()}

    def search(self, anchor: np.ndarray) -> Callable[..., list[tuple[int, int]]]:
        """A function that gives the best rows for ``anchor``; repeated searches share their work."""
        length = float(np.linalg.norm(anchor)) * self.norm
        slack = 1e-6 + 1e-7 * length
        in_leaf: dict[int, np.ndarray] = {}
        below: dict[int, tuple[list[int], list[int]]] = {}

        def bounds(nodes: tuple[Node, ...]) -> tuple[list[int], list[int]]:
            """Least and greatest inner product that the rows of each node can have."""
            if length == 0:
                return [0] * len(nodes), [0] * len(nodes)
            angle = np.arccos(np.clip(self.vectors[[x.centre for x in nodes]] @ anchor / length, -1, 1))
            spread = 2 * np.arcsin(np.clip([x.radius / 2 / self.norm for x in nodes], 0, 1))
            least = length * np.cos(np.minimum(angle + spread, np.pi)) - slack
            most = length * np.cos(np.maximum(angle - spread, 0)) + slack
            return np.ceil(least).tolist(), np.floor(most).tolist()

        def best(labels: Iterable[int], count: int, low: float = -math.inf, high: float = math.inf, without: int | None = None):
            """The first ``count`` pairs ``-score, id`` of ``labels`` with a score from ``low`` to ``high``."""
            found: list[tuple[int, int]] = []
            heap: list[tuple[float, int, int, Node]] = []

            def add(key: int, nodes: tuple[Node, ...]) -> None:
                if key not in below:
                    below[key] = bounds(nodes)
                for node, least, most in zip(nodes, *below[key], strict=True):
                    if most >= low and least <= high:
                        heapq.heappush(heap, (-min(most, high), node.least_id, id(node), node))

            for label in labels:
                add(label, (self.trees[label],))
            while heap:
                most, least_id, key, node = heapq.heappop(heap)
                if len(found) == count and (most, least_id) > found[-1]:
                    break
                if node.children:
                    add(-key, node.children)
                    continue
                if key not in in_leaf:
                    in_leaf[key] = self.vectors[node.rows] @ anchor
                scores = in_leaf[key]
                at = np.flatnonzero((scores >= low) & (scores <= high) & (self.ids[node.rows] != without))
                if len(at) > count:
                    # Rows are in order of their ids, so a stable sort settles ties.
                    at = at[np.argsort(-scores[at], kind="stable")[:count]]
                new = zip((-scores[at]).astype(np.int64).tolist(), self.ids[node.rows[at]].tolist(), strict=True)
                found = sorted([*found, *new])[:count]
            return found

        return best


def _in_blocks(rows: DataFrame, anchors: DataFrame, look: Callable[[Block, pd.Series], Iterable[tuple]], schema: str) -> DataFrame:
    """What ``look`` gives for each anchor in each block of ``rows``.

    Both sides are cut to bounded groups: each block of rows meets each tile of
    anchors in a task of its own.
    """
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    tiles = max(1, math.ceil(anchors.count() / TILE_ANCHORS))
    number = F.xxhash64("id")
    dealt = rows.withColumn("block", F.pmod(number, F.lit(blocks))).withColumn("tile", F.explode(F.expr(f"sequence(0L, {tiles - 1}L)")))
    asking = anchors.withColumn("tile", F.pmod(number, F.lit(tiles))).withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    columns = [x.split()[0] for x in schema.split(", ")]

    def run(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(own) and len(asked):
            of_length = asked.groupby(asked.vector.map(len)).indices
            for length, at in own.groupby(own.vector.map(len)).indices.items():
                if length in of_length:
                    part = own.iloc[at]
                    block = Block(part.id.to_numpy(), part.label.to_numpy(), np.stack(part.vector.to_numpy()))
                    for anchor in asked.iloc[of_length[length]].itertuples():
                        out += look(block, anchor)
        return pd.DataFrame(out, columns=columns)

    return dealt.groupBy("tile", "block").cogroup(asking.groupBy("tile", "block")).applyInPandas(run, schema)


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` best of ``rows`` (``score, id``) per ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``id, label, vector`` of ``vectors`` (``vec_id, label, embedding``) that take part, in whole steps.

    Rows with a NULL in ``vec_id``, ``label`` or the vector, with non-finite
    components or without any take no part. Of rows that share a ``vec_id``, the
    one with the smallest label and vector counts.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(STEPS)) * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
        .select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.label", "row.vector")
    )


def mine_negatives(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` whose ``vec_id`` is divisible by ``every``.

    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for each of an anchor's first ``positives`` rows of its
    label, the first ``negatives`` rows of other labels in the positive's
    window. Higher scores come first, then smaller ids. Vectors of different
    lengths aren't compared. See ``usable_rows`` for rows left out.
    """
    rows = stored(usable_rows(vectors), "negative-rows")
    anchors = stored(rows.where(F.col("id") % every == 0), "negative-anchors")

    def own_label(block: Block, anchor: pd.Series) -> Iterable[tuple]:
        if anchor.label in block.trees:
            for score, row in block.search(anchor.vector)([anchor.label], positives, without=anchor.id):
                yield anchor.id, -score, row

    near = stored(_first(_in_blocks(rows, anchors, own_label, "anchor long, score long, id long"), ["anchor"], positives), "positives")

    def other_labels(block: Block, anchor: pd.Series) -> Iterable[tuple]:
        search, labels = block.search(anchor.vector), [x for x in block.trees if x != anchor.label]
        for positive in anchor.scores:
            low, high = -(-LEAST_PERCENT * positive // 100), MOST_PERCENT * positive // 100
            if low <= high:
                for score, row in search(labels, negatives, low, high):
                    yield anchor.id, positive, -score, row

    scores = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("scores"))
    found = _in_blocks(rows, anchors.join(scores, "id"), other_labels, "anchor long, positive_score long, score long, id long")
    first = _first(found, ["anchor", "positive_score"], negatives)
    return near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(first, ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
