"""Quality rules whose thresholds follow each language and source.

Two fixed base rules reject texts that are too short or mostly repeat
themselves. All other thresholds are learned: quantile sketches of each ratio
are built per language and source, merged to languages and to the whole corpus
for groups with few documents, and give fences that only outliers of a
document's own group pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.store import stored
from snaplake.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

#: Groups with fewer documents take the thresholds of their language, or of all.
MIN_GROUP_DOCS = 200
SKETCH_K = 800
#: Fences start from the quantiles that leave this share of a group on either
#: side, so up to as much junk doesn't move them.
TAIL = 0.15
#: A fence lies this many times the distance from the median to that quantile further out.
FENCE = 4.0
#: Ratio: (value, least distance that counts). Most documents of a group tie in
#: some ratios, often at 0; the least distances then leave room for small deviations.
RATIOS = {
    "word_length": ("word_chars / n_words", 0.2),
    "symbols": ("n_symbols / n_words", 0.05),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.07),
    "doubled_words": ("n_doubled_words / n_words", 0.008),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_doubled_words")


def repeated_words(codes: np.ndarray, size: int = WINDOW_WORDS) -> int:
    """Words (numbered, equal words alike) that lie in a window of ``size`` words (a power of two) found twice or more.

    Windows get equal numbers exactly if they are equal: pairs of words are
    numbered first, then pairs of those pairs, up to the whole window.
    """
    n = len(codes)
    if n <= size:
        return 0
    width = 1
    while width < size:
        codes = pd.factorize(codes[:-width].astype(np.int64) * n + codes[width:])[0]
        width *= 2
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one whole text; all 0 for None."""
    words = text.split() if text else []
    solid = b"".join(words)
    codes = pd.factorize(np.array(words, dtype=object))[0]
    lines = [x for x in text.split(b"\n") if x.strip()] if words else []
    return (
        len(words),
        len(solid.decode("utf-8", "replace")),
        sum(map(solid.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(codes),
        int(np.count_nonzero(codes[1:] == codes[:-1])),
    )


def count_column(text: Column) -> Column:
    """``text_counts`` of a text column, as a struct."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.array([text_counts(x) for x in texts], np.int64).reshape(-1, len(COUNTS)), columns=COUNTS)

    return of(text.cast("binary"))


def base_failed() -> Column:
    """Too short, or over 30% of the words in windows that repeat."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def thresholds(counted: DataFrame) -> DataFrame:
    """``lang, source, fences`` for every group of ``counted``; fences hold ``low`` and ``high`` per ratio.

    Quantiles are those of documents that pass the base rules. Sketches are
    built inside each task and merged, so a large group isn't gathered.
    """
    good = counted.where(~base_failed())
    sketches = stored(
        good.groupBy("lang", "source").agg(
            F.count("*").alias("docs"),
            *[F.kll_sketch_agg_double(F.expr(f"CAST({ratio} AS DOUBLE)"), SKETCH_K).alias(name) for name, (ratio, _) in RATIOS.items()],
        ),
        "quality-sketches",
    )
    merged = [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(name, SKETCH_K).alias(name) for name in RATIOS]]

    def fences() -> Column:
        def quantile(name: str, q: float) -> Column:
            return F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))

        def pair(name: str, least: float) -> Column:
            low, middle, high = (quantile(name, q) for q in (TAIL, 0.5, 1 - TAIL))
            below, above = F.greatest(middle - low, F.lit(least)), F.greatest(high - middle, F.lit(least))
            return F.struct((low - FENCE * below).alias("low"), (high + FENCE * above).alias("high")).alias(name)

        return F.when(F.col("docs") >= MIN_GROUP_DOCS, F.struct(*[pair(name, least) for name, (_, least) in RATIOS.items()]))

    by_lang = sketches.groupBy("lang").agg(*merged).select(F.col("lang").alias("of"), fences().alias("by_lang"))
    overall = (
        sketches.agg(*merged)
        .where("docs IS NOT NULL")  # a sketch of no documents has no quantiles
        .withColumn("docs", F.greatest("docs", F.lit(MIN_GROUP_DOCS)))
        .select(fences().alias("by_all"))
    )
    own = sketches.select("lang", "source", fences().alias("own"))
    return (
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left")
        .join(F.broadcast(overall), how="left")
        .select("lang", "source", F.coalesce("own", "by_lang", "by_all").alias("fences"))
    )


def judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to ``counted``, given the ``thresholds``."""
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "fences")
    inside = F.lit(True)
    for name, (ratio, _) in RATIOS.items():
        inside = inside & F.expr(f"{ratio} BETWEEN fences.{name}.low AND fences.{name}.high")
    return (
        counted.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(True))))
    )


def counted_documents(docs: DataFrame) -> DataFrame:
    """``row, lang, source`` and the text counts of each of ``docs``."""
    return docs.select(F.struct("*").alias("row"), "lang", "source", count_column(F.col("text")).alias("counts")).select(
        "row", "lang", "source", "counts.*"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without those that a base rule or a learned threshold rejects.

    A NULL language or source is a group of its own. NULL and blank texts are
    too short and go. Texts are counted once for the thresholds and once in the
    filtering pass, which spares a shuffle of the texts.
    """
    numbers = stored(counted_documents(docs).drop("row"), "quality-counts")
    limits = stored(thresholds(numbers), "quality-thresholds")
    return judged(counted_documents(docs), limits).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every one of the ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    numbers = stored(counted_documents(docs).withColumn("row", F.struct("row.doc_id")), "quality-counts")
    limits = stored(thresholds(numbers), "quality-thresholds")
    return judged(numbers, limits).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
