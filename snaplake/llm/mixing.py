"""Mixing sources to target weights.

Every document draws a hash-random key. Within each source the documents are
sorted by it, in slices of the key's range so that a large source spreads over
many tasks; running word counts within slices, on top of the slices' own
prefix sums, give each document its place. The source's budget is whole epochs
plus a rest, and the cut falls at the exact word where the rest ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.store import stored
from snaplake.llm.words import word_count
from snaplake.sources.tables import read_table

#: Weights dealt to the sources in code-point order, over and over.
WEIGHTS = (1, 2, 3)
#: Most epochs that a source is repeated.
MAX_EPOCHS = 3
#: Documents sorted by one task.
SLICE_ROWS = 5_000


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, docs, source_size, target``: the words that each source gives to the mix.

    All words of ``rows`` (``source, size``) are shared by weight. A target
    stops at ``max_epochs`` times its source's size, and the excess goes to the
    other sources by weight. Filling stops first where the size per weight is
    least, so in that order the sources before any one are full if it is, and
    its level is what they leave, per weight of the rest. The windows hold one
    row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    dealt = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = (
        rows.groupBy("source")
        .agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
        .withColumn("weight", dealt)
        .withColumn("room", max_epochs * F.col("source_size") / F.col("weight"))
    )
    left = F.sum("source_size").over(everywhere) - F.coalesce(max_epochs * F.sum("source_size").over(earlier), F.lit(0))
    levels = sources.withColumn("level", left / F.sum("weight").over(rest))
    # Past the first source with room for its level, levels only fall.
    common = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everywhere)
    return levels.withColumn("common", common).select(
        "source", "docs", "source_size", (F.least("room", "common") * F.col("weight")).cast("double").alias("target")
    )


def mix(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``row, size, source_size, target, taken`` for each of ``rows`` (``row, key, source, size``).

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted: at most ``max_epochs`` times its size. Per source they add
    up to the target without its fraction. Documents are ordered by a hash of
    ``key``, so reruns agree. A NULL source is a source of its own; documents
    without words take part and give none.
    """
    targets = stored(source_targets(rows, weights, max_epochs), "mix-targets")
    draw = F.shiftrightunsigned(F.xxhash64("key"), 11)
    placed = (
        rows.withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("draw", draw)
        .withColumn("slice", F.floor(draw / F.lit(float(1 << 53)) * F.ceil(F.col("docs") / SLICE_ROWS)))
        .drop("of", "docs")
    )
    earlier_slices = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = stored(
        placed.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("of"),
            F.col("slice").alias("at"),
            F.coalesce(F.sum("words").over(earlier_slices), F.lit(0)).alias("offset"),
        ),
        "mix-slices",
    )
    earlier = Window.partitionBy("source", "slice").orderBy("draw", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.expr("coalesce(floor(target) div nullif(source_size, 0), 0)")
    rest = F.expr("coalesce(floor(target) % nullif(source_size, 0), 0)") - F.col("before")
    return (
        placed.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("before", F.col("before") + F.col("offset"))
        .withColumn("taken", epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
        .select("row", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as the mix takes it.

    Columns stay as they are. In each source one copy of one document is cut at
    the word where the budget ends; its words are then parted by single spaces,
    and ``n_chars``, if there, is its new length. Documents without words have
    nothing to give and are left out.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "source", word_count(F.col("text")).alias("size"))
    copies = (
        mix(rows, weights, max_epochs)
        .where("taken > 0")
        .select("row", "size", "taken", F.explode(F.expr("sequence(0, (taken - 1) div size)")).alias("copy"))
        .select("row", "size", F.expr("least(size, taken - copy * size)").alias("words"))
    )
    text = F.col("row.text")
    spaced = F.regexp_replace(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), "^ ", "")
    cut = F.col("words") < F.col("size")
    first_words = F.when(cut, F.call_function("substring_index", spaced, F.lit(" "), F.col("words").cast("int"))).otherwise(text)
    out = {"text": first_words}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.when(cut, F.length(first_words).cast("long")).otherwise(F.col("row.n_chars"))
    return copies.select([out.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weights 1, 2 and 3 takes from each of the ``documents``.

    ``doc_id, size, source_size, target, taken``; sizes and targets are words,
    ``source_size`` and ``target`` those of the document's source.
    """
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    rows = sized.select(F.struct("doc_id").alias("row"), F.col("doc_id").alias("key"), "source", "size")
    return mix(rows).select("row.doc_id", "size", "source_size", "target", "taken")
