"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints are compared by exclusive-or and bit count, all against all, but
only between tiles that can hold a match. A fingerprint's tile is the number
of set bits in each of its four 16-bit parts. Fingerprints within ``radius``
bits have part counts that differ by ``radius`` in total at most, so all other
pairs of tiles are skipped without loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.components import component_ids, spanning_forest
from snaplake.llm.store import stored
from snaplake.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

#: Fingerprints of one tile that a single task holds; larger tiles are split.
TILE_ROWS = 50_000
#: Shingles hashed, and pairs compared, at a time.
BLOCK = 1 << 18
#: Links kept before they are reduced to a forest.
MAX_LINKS = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of one text as a signed integer.

    ASCII letters are lower-cased. A bit is set if it is set in over half of
    the hashed shingles, repeats included. A text shorter than a shingle is one
    shingle; a text without words gives zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, stop)),
            np.dtype("<u8"),
            stop - start,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def fingerprint_links(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all items whose fingerprints differ in up to ``radius`` bits.

    ``marks`` has one row per distinct ``fingerprint`` with its ``item`` (long).
    Every fingerprint stays in its own tile and visits half of the tiles around
    it, so each pair of tiles meets once. A large tile's own fingerprints are
    dealt out to parts, and its visitors go to each part.
    """
    digits = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]
    shift = radius + 1
    base = 17 + 2 * shift
    tile = sum((d + shift) * base**k for k, d in enumerate(digits))
    steps = [
        s for s in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0,) * 4
    ]
    offsets = F.array(*[F.lit(sum(d * base**k for k, d in enumerate(s))) for s in steps])
    placed = marks.select("item", "fingerprint", tile.cast("long").alias("tile"))
    # At most 17 ** 4 = 83,521 tiles exist, whatever the input.
    parts = placed.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    own = placed.join(F.broadcast(parts), "tile").select(
        "tile", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int").alias("part"), F.lit(0).alias("visits"), "item", "fingerprint"
    )
    visitors = (
        placed.select("item", "fingerprint", F.explode(F.transform(offsets, lambda o: o + F.col("tile"))).alias("tile"))
        .join(F.broadcast(parts), "tile")
        .select("tile", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("visits"), "item", "fingerprint")
    )
    return (
        own.union(visitors)
        .repartition("tile", "part")
        .sortWithinPartitions("tile", "part", "visits")
        .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")
    )


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare each tile part's visitors with its own fingerprints, which come first."""
    at, own_items, own_marks = None, [], []
    links: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for batch in batches:
        tile, part, visits, item, mark = (np.asarray(c) for c in batch.columns)
        mark = mark.view(np.uint64)
        new = np.flatnonzero((np.diff(tile) != 0) | (np.diff(part) != 0) | (np.diff(visits) != 0)) + 1
        for i, j in itertools.pairwise([0, *new, len(tile)]):
            if i == j:
                continue
            if (tile[i], part[i]) != at:
                at, own_items, own_marks = (tile[i], part[i]), [], []
            if not visits[i]:
                own_items.append(item[i:j])
                own_marks.append(mark[i:j])
                continue
            if len(own_items) > 1:
                own_items, own_marks = [np.concatenate(own_items)], [np.concatenate(own_marks)]
            step = max(1, BLOCK // len(own_marks[0]))
            for k in range(i, j, step):
                stop = min(j, k + step)
                near = np.bitwise_count(mark[k:stop, None] ^ own_marks[0][None, :]) <= radius
                x, y = np.nonzero(near)
                x, y = item[k:stop][x], own_items[0][y]
                different = x != y
                if different.any():
                    links.append((x[different], y[different]))
                    held += len(links[-1][0])
                if held > MAX_LINKS:
                    links = [spanning_forest(*map(np.concatenate, zip(*links, strict=True)))]
                    held = len(links[0][0])
                    if held > MAX_LINKS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in links[0]], ["a", "b"])
                        links, held = [], 0
    if links:
        forest = spanning_forest(*map(np.concatenate, zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    Documents link if their fingerprints differ in ``radius`` bits at most;
    ``component_id`` is the smallest ``doc_id`` reachable by links. A NULL or
    blank text has fingerprint zero and links like any other. Equal texts are
    compared once. Rows without ``doc_id`` link nothing and take the group of
    equal fingerprints, or NULL. Repeated rows stay, other columns are ignored.
    """
    marks = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(marks.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("item")), "distinct-fingerprints")
    groups = component_ids(fingerprint_links(distinct, radius))
    labels = stored(
        distinct.join(groups, F.col("item") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "item").alias("component_id")),
        "fingerprint-groups",
    )
    return marks.join(labels, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    A repeated row stays once. Documents without ``doc_id`` all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, to keep one text of each."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
