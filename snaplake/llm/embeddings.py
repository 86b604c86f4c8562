"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors lexicographically by a concatenation of random
hashes and compares neighbours in a bounded window. Similar vectors share long
prefixes often, so over several passes they meet. How many passes that takes
depends on the number of vectors and on how densely they lie. So probes, random
vectors just within reach of a sample, take part in each pass, and passes go on
until nearly all probes were linked. Verified pairs of all passes are united to
components. Links are then counted exactly within each component, so a group
larger than the window loses none.

Several passes run as one job. Every vector gets its exact place in the order,
and tasks take slices of places with the window before them, so what meets
doesn't depend on how the rows were partitioned.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.components import component_ids, spanning_forest
from snaplake.llm.store import stored
from snaplake.sources.tables import read_table

MIN_COSINE = 0.9
#: Passes that run together; more follow until this share of the probes was linked.
PASSES, RECALL = 12, 0.99
#: Probes, about. They measure the recall to within half a percent.
PROBES = 2_000
#: Neighbours that each vector is compared with, at least, on either side.
WINDOW = 128
#: Places that a task takes, a multiple of the window.
SLICE = 16 * WINDOW
#: Vectors that a task holds at once, and that visit it, when links are counted.
HELD, VISITING = 2_000, 20_000


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def projection_codes(vector: Column, passes: range) -> Column:
    """64 random hashes of a vector, one bit each, for every pass."""

    @F.pandas_udf("array<long>")
    def of(vectors: pd.Series) -> pd.Series:
        out = np.zeros((len(vectors), len(passes)), np.int64)
        for size, at in vectors.map(len).groupby(vectors.map(len).to_numpy()).indices.items():
            rows = unit(vectors.iloc[at])
            for k, number in enumerate(passes):
                planes = np.random.default_rng([number, size]).standard_normal((size, 64))
                out[at, k] = np.packbits(rows @ planes > 0, axis=1).view(">i8")[:, 0]
        return pd.Series(list(out))

    return of(vector)


def probes(classes: DataFrame, min_cosine: float) -> DataFrame:
    """For a sample of ``classes``, a random vector each that is just similar enough, under the same ``item``."""

    @F.pandas_udf("array<double>")
    def beside(items: pd.Series, vectors: pd.Series) -> pd.Series:
        cosine, out = min_cosine + (1 - min_cosine) / 1_000, []
        for item, own in zip(items, map(unit, vectors.map(lambda x: pd.Series([x]))), strict=True):
            away = np.random.default_rng(item % (1 << 63)).standard_normal(own.shape[1])
            away -= (own[0] @ away) * own[0]
            out.append(cosine * own[0] + math.sqrt(1 - cosine**2) * away / np.linalg.norm(away))
        return pd.Series(out)

    several = classes.where("length > 1")  # single numbers have no other vectors beside them
    share = min(1.0, PROBES / max(1, several.count()))
    return several.sample(share, seed=0).withColumn("embedding", beside("item", "embedding").cast(classes.schema["embedding"].dataType))


def window_links(frame: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between the rows of a slice: each block of a window's size is compared with itself and the one before.

    ``frame`` has ``place, item, probe, length, embedding``, with the block
    before the slice. A link of an item to itself says that its probe was linked
    with a vector.
    """
    frame = frame.sort_values("place")
    blocks = (frame.place // WINDOW).to_numpy()
    ids, probe = frame["item"].to_numpy(), frame.probe.to_numpy(bool)
    links, met = [(np.zeros(0, np.int64),) * 2], [np.zeros(0, np.int64)]
    for at in frame.groupby(frame.length.to_numpy()).indices.values():
        vectors = unit(frame.embedding.iloc[at])
        for block in np.unique(blocks[at]):
            first, start, end = np.searchsorted(blocks[at], [block - 1, block, block + 1])
            x, y = np.nonzero(vectors[start:end] @ vectors[first:end].T >= min_cosine)
            x, y = at[x + start], at[y + first]
            real = (ids[x] != ids[y]) & ~probe[x] & ~probe[y]
            links.append((ids[x[real]], ids[y[real]]))
            met.append(np.unique(np.concatenate([ids[x[probe[x] & ~probe[y]]], ids[y[probe[y] & ~probe[x]]]])))
    a, b = spanning_forest(*map(np.concatenate, zip(*links, strict=True)))
    linked = np.unique(np.concatenate(met))
    return pd.DataFrame({"a": np.concatenate([a, linked]), "b": np.concatenate([b, linked])})


def places(classes: DataFrame, passes: range) -> DataFrame:
    """``item, probe, place``: where each of ``classes`` stands in the order of all ``passes``, one after the other.

    The order covers the item too, so even vectors with equal hashes spread
    over tasks and the places are the same in every run.
    """
    codes = classes.select("item", "probe", "length", F.posexplode(projection_codes(F.col("embedding"), passes)).alias("pass", "code"))
    order = ["pass", "length", "code", "item", "probe"]
    # The id counts rows within a partition in its lower 33 bits.
    counted = F.monotonically_increasing_id()
    numbered = stored(codes.repartitionByRange(*order).sortWithinPartitions(*order).select("item", "probe", counted.alias("id")), "vector-order")
    part, local = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    # One row per partition.
    parts = numbered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    return numbered.withColumn("part", part).join(F.broadcast(offsets), "part").select("item", "probe", (F.col("offset") + local).alias("place"))


def pass_links(classes: DataFrame, passes: range, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links ``a, b`` found by some passes over ``classes`` (``item, embedding, length, probe``)."""
    own = F.floor(F.col("place") / SLICE)
    following = F.when(F.col("place") % SLICE >= SLICE - WINDOW, F.array(own, own + 1)).otherwise(F.array(own))
    return (
        places(classes, passes)
        .join(classes, ["item", "probe"])
        .withColumn("slice", F.explode(following))
        .groupBy("slice")
        .applyInPandas(lambda frame: window_links(frame, min_cosine), "a long, b long")
    )


def _count_links(frames: Iterator[pd.DataFrame], min_cosine: float) -> Iterator[pd.DataFrame]:
    """Copies linked with each vector, between the vectors held for a group and its visitors."""
    at, held = None, []
    for frame in frames:
        for key, part in frame.groupby(["component", "part", "slice", "visits"], sort=False):
            if key[:3] != at:
                at, held = key[:3], []
            if not key[3]:
                held.append(part)
                continue
            if not held:
                continue
            own = pd.concat(held)
            held, rows = [own], unit(own.embedding)
            for k in range(0, len(part), HELD):
                some = part.iloc[k : k + HELD]
                near = unit(some.embedding) @ rows.T >= min_cosine
                yield pd.DataFrame({"item": some["item"], "n": near @ own.copies.to_numpy()})
                # A held vector is counted with other held ones as a visitor.
                yield pd.DataFrame({"item": own["item"], "n": (some.copies * some.tight).to_numpy() @ near})


def link_counts(members: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``item, component, links`` for ``members`` (``component, item, copies, embedding``), exactly.

    Two vectors that are both within half the largest angle of a third are
    linked. So the vectors around a component's first member need only be
    counted; all others, the loose ones, are compared with the whole component,
    in blocks.
    """

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([float(np.sum(unit(pd.Series([x])) * unit(pd.Series([y])))) for x, y in zip(a, b, strict=True)])

    half = math.sqrt((1 + min_cosine) / 2) + 1e-9
    first = members.where("item = component").select("component", F.col("embedding").alias("centre"))
    members = stored(
        members.join(first, "component").withColumn("tight", cosine("embedding", "centre") >= half).drop("centre"), "vector-members"
    )
    sizes = stored(
        members.groupBy("component").agg(
            F.sum(F.when(F.col("tight"), F.col("copies")).otherwise(0)).alias("tight_copies"),
            F.ceil(F.count_if(~F.col("tight")) / HELD).cast("int").alias("parts"),
            F.ceil(F.count("*") / VISITING).cast("int").alias("slices"),
        ),
        "vector-components",
    )
    spread = members.join(sizes.where("parts > 0"), "component")
    number = F.xxhash64("item")
    columns = ["component", "part", "slice", "visits", "item", "copies", "tight", "embedding"]
    held = (
        spread.where("NOT tight")
        .withColumn("part", F.pmod(number, "parts").cast("int"))
        .withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)")))
        .withColumn("visits", F.lit(0))
    )
    visitors = (
        spread.withColumn("slice", F.pmod(number, "slices").cast("int"))
        .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumn("visits", F.lit(1))
    )
    counted = (
        held.select(columns)
        .union(visitors.select(columns))
        .repartition("component", "part", "slice")
        .sortWithinPartitions("component", "part", "slice", "visits")
        .mapInPandas(lambda frames: _count_links(frames, min_cosine), "item long, n long")
        .groupBy("item")
        .agg(F.sum("n").alias("n"))
    )
    tight = F.when(F.col("tight"), F.col("tight_copies")).otherwise(0)
    return (
        members.drop("embedding")
        .join(sizes, "component")
        .join(counted, "item", "left")
        .select("item", "component", (tight + F.coalesce("n", F.lit(0)) - 1).alias("links"))
    )


def all_links(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links ``a, b`` of as many passes over ``classes`` (``item, embedding, length``) as ``RECALL`` takes."""
    sample = stored(probes(classes, min_cosine), "vector-probes")
    both = stored(classes.withColumn("probe", F.lit(False)).unionByName(sample.withColumn("probe", F.lit(True))), "vectors-and-probes")
    wanted, met, found = RECALL * sample.count(), set(), []
    while not found or len(met) < wanted:
        passes = range(len(found) * PASSES, (len(found) + 1) * PASSES)
        found.append(stored(pass_links(both, passes, min_cosine), "vector-links"))
        # Probes are about PROBES, whatever the input.
        met.update(x.a for x in found[-1].where("a = b").distinct().collect())
    return functools.reduce(DataFrame.union, found)


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``,
    ``component_id`` is the smallest id reachable by links. Equal vectors are
    compared once. Vectors that are NULL, empty, zero or hold NULL or non-finite
    numbers, vectors of different lengths and rows without ``vec_id`` link with
    nothing.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite, F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    keyed = vectors.select("vec_id", "embedding", key.alias("key"))
    classes = stored(
        keyed.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding")),
        "vector-classes",
    )
    groups = component_ids(all_links(classes, min_cosine)).withColumnRenamed("node", "item")
    counts = link_counts(classes.join(groups, "item").select("component", "item", "copies", "embedding"), min_cosine)
    labels = stored(
        classes.select("key", "item", "copies")
        .join(counts, "item", "left")
        .select("key", F.coalesce("component", "item").alias("component_id"), F.coalesce("links", F.col("copies") - 1).alias("n_links")),
        "vector-labels",
    )
    return (
        keyed.drop("embedding")
        .join(labels, "key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors among all ``embeddings``."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
