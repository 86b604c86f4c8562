"""Packing documents into training sequences of several permitted lengths.

Pieces are placed best fit: each goes, longest first, to the open sequence that
it fills best, whatever that sequence's length. If none has room, the length
that costs least per word of such pieces is opened, and in the end every
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.store import stored
from snaplake.llm.words import word_count
from snaplake.sources.tables import read_table

#: Permitted lengths in words.
LENGTHS = (512, 1024, 2048, 4096)
#: Cost of a sequence beyond its length: attention grows with the square, so a
#: sequence of this many words costs twice its length.
ATTENTION_WORDS = 32_768
#: Words packed together by one task.
GROUP_WORDS = 4_000_000


def cost(length: int) -> float:
    return length * (1 + length / ATTENTION_WORDS)


def opening_length(size: int, lengths: tuple[int, ...]) -> int:
    """The length that costs least per word if filled with pieces of this size."""
    return min((n for n in lengths if n >= size), key=lambda n: (cost(n) / (n // size * size), n))


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset within it and final length of it for each piece.

    Open sequences are listed by the room they have left. The set of rooms is
    the bits of one integer, so the best fit is the lowest bit from the size on.
    """
    lengths = tuple(sorted(lengths))
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened: list[int] = []
    used: list[int] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = opening_length(size, lengths), len(opened)
            opened.append(room)
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += size
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return sequence, offset, final[sequence]


def cut_pieces(docs: DataFrame, longest: int = max(LENGTHS)) -> DataFrame:
    """``doc_id, start, n_words`` of each piece; documents longer than ``longest`` words have several.

    NULL and blank texts have nothing to pack and give no piece.
    """
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size")).where("size > 0")
    pieces = sized.withColumn("start", F.explode(F.expr(f"sequence(0, size - 1, {longest})")))
    return pieces.select("doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("n_words"))


def cut_texts(docs: DataFrame, longest: int = max(LENGTHS)) -> DataFrame:
    """``cut_pieces`` with the ``text`` of each piece.

    A document of one piece keeps its text; the words of others are parted by
    single spaces.
    """

    @F.pandas_udf("array<struct<n_words: long, text: string>>")
    def pieces(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = text.encode().split() if text else []
            parts = [words[k : k + longest] for k in range(0, len(words), longest)]
            out.append([(len(x), text if len(parts) == 1 else b" ".join(x).decode()) for x in parts])
        return pd.Series(out)

    return docs.select("doc_id", F.posexplode(pieces("text")).alias("k", "piece")).select(
        "doc_id", (F.col("k") * F.lit(longest)).cast("long").alias("start"), "piece.n_words", "piece.text"
    )


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, texts: bool = False) -> DataFrame:
    """Where each piece of ``docs`` (``doc_id, text``) goes.

    ``sequence_id, sequence_words, offset, doc_id, start, n_words``: words
    ``start`` to ``start + n_words`` of the document stand at ``offset`` of a
    sequence of ``sequence_words``. With ``texts``, each piece also has its
    ``text``. Pieces are dealt out evenly to groups that are packed on their
    own; with thousands of pieces a group loses next to nothing against packing
    all at once. Repeated rows are packed each.
    """
    pieces = stored(cut_texts(docs, max(lengths)) if texts else cut_pieces(docs, max(lengths)), "pieces")
    groups = max(1, math.ceil((pieces.agg(F.sum("n_words")).first()[0] or 0) / GROUP_WORDS))
    carried = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        sequence, offset, final = pack(table["n_words"].to_numpy(), lengths)
        ids = sequence + (TaskContext.get().partitionId() << 33)
        columns = [pa.array(ids), pa.array(final), pa.array(offset), *(table[c] for c in carried)]
        yield from pa.table(columns, names=["sequence_id", "sequence_words", "offset", *carried]).to_batches(max_chunksize=10_000)

    own = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in pieces.schema)
    return pieces.repartition(groups).mapInArrow(place, f"sequence_id long, sequence_words long, offset long, {own}")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 512 to 4,096 words."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
