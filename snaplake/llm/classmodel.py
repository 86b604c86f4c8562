"""Scoring texts with a class-based bigram model (Brown et al., 1992).

Exchange clustering assigns words to classes such that neighbouring classes
tell most about each other. A word's probability is that of its class after the
class before, times its own within the class.

Frequent words are clustered first, one after the other, while all others stay.
These classes are the start for the whole vocabulary: in each round every word
takes the class that fits its neighbours in all training texts best. A round
that would lower the likelihood is dropped.

The vocabulary grows with the input, so no task ever holds all of it. Texts are
coded in chunks, words are dealt to buckets by their hashes, and chunks and
buckets exchange packed arrays: counts and neighbours one way, total counts and
classes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.store import stored
from snaplake.sources.tables import read_table

#: Word classes; one more class holds only the end of a text.
CLASSES = 31
END = CLASSES
UNKNOWN = CLASSES + 1
#: Words clustered one by one for the start. The table of their pairs has at
#: most the square of it as rows.
CORE_WORDS = 2_000
ROUNDS = 8
#: Rounds in which the whole vocabulary moves, after its first assignment.
FULL_ROUNDS = 1
#: Taken off each word's count for words that training didn't see.
DISCOUNT = 0.7
#: Weight of the classes' overall shares in transitions.
PRIOR = 20.0
#: Text coded with one word list, and text for each bucket of words.
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
BASE_ADDED = 0.1
#: No class, in arrays of classes.
NONE = 255


class Chunk(NamedTuple):
    """Some texts with their words numbered: text ``i`` is ``codes[ends[i]:ends[i + 1]]``."""

    ids: list
    held_out: np.ndarray
    words: np.ndarray
    codes: np.ndarray
    ends: np.ndarray

    def training(self) -> np.ndarray:
        """For each word of the texts, whether it may be learned from."""
        return np.repeat(~self.held_out, np.diff(self.ends))

    def with_ends(self, of_word: np.ndarray, end: int) -> np.ndarray:
        """``of_word`` in reading order, with ``end`` before the first text and after each."""
        return np.concatenate([[end], np.insert(of_word[self.codes], self.ends[1:], end)])


def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[Chunk]:
    """Split ``doc_id, held_out, text`` (bytes) into chunks of about ``CHUNK_BYTES``."""
    for frame in frames:
        sizes = frame.text.map(lambda x: len(x) if x else 0).cumsum() // CHUNK_BYTES
        for _, part in frame.groupby(sizes.to_numpy(), sort=False):
            texts = [x.lower().split() if x else [] for x in part.text]
            ends = np.cumsum([0, *map(len, texts)])
            codes, words = pd.factorize(np.array([w for x in texts for w in x], dtype=object))
            yield Chunk(part.doc_id.tolist(), part.held_out.to_numpy(bool), words, codes, ends)


def frequent_words(docs: DataFrame, size: int = CORE_WORDS) -> list[bytes]:
    """The most frequent words of the training texts.

    A chunk reports the words that have a share of one in ``20 * size`` there.
    A word with such a share of all texts has it in some chunk. These words only
    start the clustering, so it doesn't matter much which ones are taken.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks(frames):
            n = np.bincount(chunk.codes, minlength=len(chunk.words))
            often = n * 20 * size >= len(chunk.codes)
            yield pd.DataFrame({"word": chunk.words[often], "n": n[often]})

    counted = docs.where("NOT held_out").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(x.word) for x in counted.orderBy(F.desc("n"), "word").limit(size).collect()]


def count_pairs(docs: DataFrame, core: dict[bytes, int]) -> DataFrame:
    """``word, other, n``: how often a core word stands before another one.

    Number ``len(core)`` is the end of a text.
    """
    size = len(core) + 1

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks(frames):
            known = np.array([core.get(w, -1) for w in chunk.words], np.int64)
            line = chunk.with_ends(known, size - 1)
            both = (line[:-1] >= 0) & (line[1:] >= 0)
            pairs, n = np.unique(line[:-1][both] * size + line[1:][both], return_counts=True)
            yield pd.DataFrame({"word": pairs // size, "other": pairs % size, "n": n})

    return docs.where("NOT held_out").mapInPandas(count, "word int, other int, n long").groupBy("word", "other").agg(F.sum("n").alias("n"))


def _weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(table: np.ndarray, own: int, after: np.ndarray, before: np.ndarray, itself: int) -> int:
    """The class that gives a word the highest likelihood while all others stay.

    ``table`` counts pairs of classes; ``after`` and ``before`` count the word's
    neighbours by class, ``itself`` its pairs with itself.
    """
    table = table.astype(float)
    table[own] -= after
    table[:, own] -= before
    table[own, own] -= itself
    rows, columns = table.sum(1) + before, table.sum(0) + after
    right, down = _weight(table + after) - _weight(table), _weight(table + before[:, None]) - _weight(table)
    corner = np.diag(table)
    gain = right.sum(1) - np.diag(right) + down.sum(0) - np.diag(down)
    gain += _weight(corner + after + before + itself) - _weight(corner)
    gain -= _weight(rows + after.sum() + itself) - _weight(rows) + _weight(columns + before.sum() + itself) - _weight(columns)
    gain[END] = -np.inf
    return own if gain[own] >= gain.max() - 1e-9 else int(gain.argmax())


def exchange(pairs: pd.DataFrame, size: int) -> np.ndarray:
    """Classes of ``size`` core words and of the end, given their ``word, other, n``.

    Words move one after the other, the most frequent first, until a round
    moves none. The work is bounded by the square of ``size``.
    """
    word, other, n = (pairs[c].to_numpy() for c in ("word", "other", "n"))
    classes = np.append(np.arange(size) % CLASSES, END)
    table = np.bincount(classes[word] * (END + 1) + classes[other], n, minlength=(END + 1) ** 2).reshape(END + 1, END + 1)
    sides = []
    for own, near in ((word, other), (other, word)):
        order = np.argsort(own, kind="stable")
        sides.append((near[order], n[order], np.searchsorted(own[order], np.arange(size + 1))))
    for _ in range(ROUNDS):
        moved = False
        for w in range(size):
            counts = []
            for near, times, start in sides:
                at = slice(start[w], start[w + 1])
                others = near[at] != w
                counts.append(np.bincount(classes[near[at][others]], times[at][others], minlength=END + 1))
                itself = times[at][~others].sum()
            old, new = classes[w], best_class(table, classes[w], *counts, itself)
            if new == old:
                continue
            for place, sign in ((old, -1), (new, 1)):
                table[place] += sign * counts[0]
                table[:, place] += sign * counts[1]
                table[place, place] += sign * itself
            classes[w], moved = new, True
        if not moved:
            break
    return classes


def core_classes(pairs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the core words and the table of class pairs, from ``word, other, n``.

    One task runs the exchange: the table of pairs has at most ``(size + 1) ** 2``
    rows, whatever the input.
    """

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        classes = exchange(frame, size)
        return pd.DataFrame({"word": np.arange(size + 1), "class": classes})

    pairs = stored(pairs, "word-pairs")
    found = pairs.groupBy().applyInPandas(run, "word int, class int").toPandas()
    classes = np.append(np.arange(size) % CLASSES, END)
    classes[found.word] = found["class"]

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((END + 1) ** 2)
        for x in frames:
            total += np.bincount(classes[x.word] * (END + 1) + classes[x.other], x.n, minlength=len(total))
        yield pd.DataFrame({"cell": np.flatnonzero(total), "n": total[total > 0]})

    return classes, _square(pairs.mapInPandas(add, "cell int, n double"))


def _square(cells: DataFrame) -> np.ndarray:
    """The table of class pairs from partial sums ``cell, n``."""
    summed = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((END + 1) ** 2)
    out[summed.cell] = summed.n
    return out.reshape(END + 1, END + 1)


def transitions(table: np.ndarray) -> np.ndarray:
    """Probability of each class after each class, drawn to the classes' overall shares."""
    overall = (table.sum(0) + 1e-9) / (table.sum() + 1e-9 * len(table))
    return (table + PRIOR * overall) / (table.sum(1, keepdims=True) + PRIOR)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all lowest ones first and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().reshape(-1).view(kind)


def neighbours(chunk: Chunk, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word, cell, n``: how often a training word stands beside a class.

    Cells up to ``END`` are classes before the word, the others those after it.
    Neighbours without a class are left out.
    """
    line = np.concatenate([[END], np.insert(of_word[chunk.codes], chunk.ends[1:], END)]).astype(np.int64)
    place = np.arange(len(chunk.codes)) + np.repeat(np.arange(len(chunk.held_out)), np.diff(chunk.ends)) + 1
    at = np.flatnonzero(chunk.training())
    word = np.concatenate([chunk.codes[at]] * 2).astype(np.int64)
    near = np.concatenate([line[place[at] - 1], line[place[at] + 1]])
    cell = near + np.repeat([0, END + 1], len(at))
    pairs, n = np.unique((word * 64 + cell)[near != NONE], return_counts=True)
    return pairs // 64, (pairs % 64).astype(np.uint8), n.astype("<u4")


def fitting_weights(table: np.ndarray) -> np.ndarray:
    """Log likelihood that a word gains in each class from a neighbour in each cell."""
    given, size = transitions(table), np.log(table.sum(0)[:CLASSES] + PRIOR)
    before, after = np.log(given)[:, :CLASSES] - size, np.log(given.T)[:, :CLASSES]
    return np.vstack([before, after])


MESSAGE = ["keys", "n", "own", "near_word", "near_cell", "near_n"]
MESSAGE_KINDS = {"keys": "<u8", "n": "<u4", "own": "u1", "near_word": "<u4", "near_cell": "u1", "near_n": "<u4"}


def messages(keys: np.ndarray, edges: np.ndarray, n: np.ndarray, own: np.ndarray, near: tuple[np.ndarray, ...]) -> Iterator[tuple]:
    """``bucket`` and the ``MESSAGE`` arrays for each bucket that some of a chunk's words belong to.

    ``edges`` are where each bucket's words begin.
    """
    of_cells = np.searchsorted(near[0], edges)
    for bucket in np.flatnonzero(np.diff(edges)).tolist():
        words, cells = slice(edges[bucket], edges[bucket + 1]), slice(of_cells[bucket], of_cells[bucket + 1])
        parts = keys[words], n[words].astype("<u4"), own[words], (near[0][cells] - edges[bucket]).astype("<u4"), near[1][cells], near[2][cells]
        yield bucket, *map(pack, parts)


def assign_words(frame: pd.DataFrame, weights: np.ndarray, first: bool) -> pd.DataFrame:
    """Total count and best class of a bucket's words, for each chunk that asks.

    ``keys`` tell words apart: hashes in the ``first`` round and numbers within
    the bucket later, which are smaller. At first, words that have a class keep it.
    """
    parts = {name: [unpack(x, "<u4" if name == "keys" and not first else kind) for x in frame[name]] for name, kind in MESSAGE_KINDS.items()}
    sizes = np.array([len(x) for x in parts["keys"]])
    words, place = np.unique(np.concatenate(parts["keys"]), return_inverse=True)
    total = np.bincount(place, np.concatenate(parts["n"]), len(words)).astype("<i8")
    starts = np.repeat(np.cumsum(sizes) - sizes, [len(x) for x in parts["near_word"]])
    cells = place[np.concatenate(parts["near_word"]) + starts] * 64 + np.concatenate(parts["near_cell"])
    counts = np.bincount(cells, np.concatenate(parts["near_n"]), 64 * len(words)).reshape(-1, 64)
    best = (counts @ weights).argmax(1).astype(np.uint8)
    if first:
        own = np.full(len(words), NONE, np.uint8)
        np.minimum.at(own, place, np.concatenate(parts["own"]))
        best = np.where(own != NONE, own, best)
    replies = []
    for chunk, at in zip(frame.chunk, np.split(place, np.cumsum(sizes)[:-1]), strict=True):
        replies.append((chunk, frame.bucket.iloc[0], pack(at.astype("<u4")), pack(total[at]), pack(best[at]), None))
    replies[0] = (*replies[0][:-1], np.array([[np.count_nonzero((best == c) & (total > 0)), total[best == c].sum()] for c in range(CLASSES)]).ravel().tolist())
    return pd.DataFrame(replies, columns=["chunk", "bucket", "places", "totals", "classes", "sizes"])


def assigned_words(sent: DataFrame, weights: np.ndarray, first: bool) -> DataFrame:
    """``assign_words`` for all messages, bucket by bucket."""
    by_bucket = sent.select("chunk", "bucket", *MESSAGE).groupBy("bucket")
    return stored(by_bucket.applyInPandas(lambda frame: assign_words(frame, weights, first), REPLY), "word-classes")


REPLY = "chunk long, bucket int, places binary, totals binary, classes binary, sizes array<long>"
CODED = pa.schema(
    [("chunk", pa.int64()), ("bucket", pa.int32()), *((name, pa.binary()) for name in MESSAGE)]
    + [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("codes", pa.binary())]
)


def code_texts(docs: DataFrame, core: dict[bytes, int], classes: np.ndarray, buckets: int) -> DataFrame:
    """All texts coded in chunks: one row for each text with its word numbers, and a chunk's messages to the buckets.

    Words are told apart by 64-bit hashes. Among a billion words, hardly ever two
    share one.
    """

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        borders = np.array([-(-(k << 64) // buckets) for k in range(buckets)], np.uint64)
        for k, chunk in enumerate(chunks(frames)):
            number = (TaskContext.get().partitionId() << 32) + k
            keys = np.fromiter(map(xxhash.xxh64_intdigest, chunk.words), np.uint64, len(chunk.words))
            own = np.array([classes[core[w]] if w in core else NONE for w in chunk.words], np.uint8)
            order = np.argsort(keys, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            chunk, keys, own = chunk._replace(codes=rank[chunk.codes]), keys[order], own[order]
            n = np.bincount(chunk.codes[chunk.training()], minlength=len(keys))
            edges = np.append(np.searchsorted(keys, borders), len(keys))
            sent = list(messages(keys, edges, n, own, neighbours(chunk, own)))
            if sent:
                yield _rows(len(sent), chunk=[number] * len(sent), **dict(zip(["bucket", *MESSAGE], zip(*sent, strict=True), strict=True)))
            texts = [packed(chunk.codes[i:j]) for i, j in zip(chunk.ends, chunk.ends[1:])]
            ids = [None if pd.isna(x) else int(x) for x in chunk.ids]
            yield _rows(len(ids), chunk=[number] * len(ids), doc_id=ids, held_out=chunk.held_out, codes=texts)

    kinds = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary", pa.bool_(): "boolean"}
    schema = ", ".join(f"{x.name} {kinds[x.type]}" for x in CODED)
    return docs.mapInArrow(lambda batches: code(b.to_pandas() for b in batches), schema)


def packed(codes: np.ndarray) -> bytes:
    """Word numbers with all lowest bytes first, and so on: most high bytes are zero and compress well."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(codes: bytes) -> np.ndarray:
    return np.frombuffer(codes, np.uint8).reshape(4, -1).T.copy().view("<i4")[:, 0]


def _rows(size: int, **columns) -> pa.RecordBatch:
    """A batch of ``CODED`` rows; columns not given are NULL."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[x.name], x.type) if x.name in columns else pa.nulls(size, x.type) for x in CODED], schema=CODED
    )


def class_likelihood(table: np.ndarray) -> float:
    """Log likelihood of the training texts, but for a part that doesn't depend on the classes."""
    return float(_weight(table).sum() - _weight(table.sum(0)).sum() - _weight(table.sum(1)).sum())


LOOKED_UP = "chunk long, doc_id long, held_out boolean, n_words long, n_known long, alone double, within double, classes binary, cells binary"


def look_up(coded: DataFrame, replies: DataFrame, sizes: np.ndarray, train_docs: int, onward: bool) -> DataFrame:
    """Each text with its words' classes and the sums that don't depend on the words' order.

    Each chunk also gives a row with its table of class pairs, ``cells``, and if
    it goes ``onward``, its messages for the next round.
    """
    total, distinct = int(sizes[:, 1].sum()) + train_docs, int(sizes[:, 0].sum()) + (train_docs > 0)

    def run(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        replies = replies.sort_values("bucket")
        parts = [[unpack(x, kind) for x in replies[name]] for name, kind in (("places", "<u4"), ("totals", "<i8"), ("classes", "u1"))]
        places, count, of_class = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in parts)
        of_class = np.where(count > 0, of_class, UNKNOWN).astype(np.uint8)
        within = np.log10(np.maximum(count - DISCOUNT, DISCOUNT / 10) / np.append(sizes[:, 1], [1, 1])[np.minimum(of_class, END)])
        within, alone = np.where(count > 0, within, 0), base_score(count, total, distinct)
        number, rows, codes_of = texts.text_chunk.iloc[0], [], []
        for text in texts.itertuples():
            codes = unpacked(text.codes)
            codes_of.append(codes)
            sums = np.count_nonzero(count[codes]), alone[codes].sum(), within[codes].sum()
            rows.append((number, text.doc_id, text.held_out, len(codes), *sums, of_class[codes].tobytes(), None))
        ends = np.cumsum([0, *map(len, codes_of)])
        chunk = Chunk([], texts.held_out.to_numpy(bool), places, np.concatenate(codes_of), ends)
        pairs = np.zeros((END + 1) ** 2, "<i8")
        for codes in (x for x, held_out in zip(codes_of, chunk.held_out, strict=True) if not held_out):
            line = np.concatenate([[END], of_class[codes], [END]]).astype(np.int64)
            pairs += np.bincount(line[:-1] * (END + 1) + line[1:], minlength=len(pairs))
        rows.append((number, None, None, None, None, None, None, None, pairs.tobytes()))
        out = pd.DataFrame(rows, columns=[x.split()[0] for x in LOOKED_UP.split(", ")])
        for name in (("bucket", *MESSAGE) if onward else ()):
            out[name] = None
        if onward and len(places):
            n = np.bincount(chunk.codes[chunk.training()], minlength=len(places))
            edges = np.zeros(replies.bucket.max() + 2, np.int64)
            edges[replies.bucket.to_numpy() + 1] = [len(x) for x in parts[0]]
            known = np.where(of_class == UNKNOWN, NONE, of_class).astype(np.uint8)
            sent = pd.DataFrame(messages(places.astype("<u4"), np.cumsum(edges), n, known, neighbours(chunk, known)), columns=["bucket", *MESSAGE])
            out = pd.concat([out, sent.assign(chunk=number)])
        return out.astype({"doc_id": "Int64", "held_out": "boolean", "n_words": "Int64", "n_known": "Int64"} | ({"bucket": "Int32"} if onward else {}))

    texts = coded.where("codes IS NOT NULL").select(F.col("chunk").alias("text_chunk"), "doc_id", "held_out", "codes")
    asked = replies.select("chunk", "bucket", "places", "totals", "classes").groupBy("chunk")
    more = f", bucket int, {', '.join(f'{name} binary' for name in MESSAGE)}" if onward else ""
    return stored(texts.groupBy("text_chunk").cogroup(asked).applyInPandas(run, LOOKED_UP + more), "text-classes")


def base_score(count: np.ndarray | int, total: int, distinct: int) -> np.ndarray:
    return np.log10((count + BASE_ADDED) / (total + BASE_ADDED * (distinct + 1)))


def class_table(looked_up: DataFrame) -> np.ndarray:
    """The table of class pairs in all training texts."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((END + 1) ** 2, np.int64)
        for frame in frames:
            for cells in frame.cells:
                total += np.frombuffer(cells, "<i8")
        yield pd.DataFrame({"cell": np.flatnonzero(total), "n": total[total > 0]})

    return _square(looked_up.where("cells IS NOT NULL").select("cells").mapInPandas(add, "cell int, n long"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all ``docs`` (``doc_id, held_out, text``) under a unigram and the class model.

    Both learn from documents that aren't held out, and count an end after each
    text, so a NULL or blank text is one token. Words that training didn't see
    share the probability that their classes leave to them. Without any
    training text all scores are 0. Repeated rows are scored each.
    """
    docs = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    train_docs, size = docs.agg(F.count_if(~F.col("held_out")), F.sum(F.length("text"))).first()
    core = {word: i for i, word in enumerate(frequent_words(docs))}
    classes, table = core_classes(count_pairs(docs, core), len(core))
    coded = stored(code_texts(docs, core, classes, max(1, -(-(size or 0) // BUCKET_BYTES))), "coded-texts")

    sent, best = coded.where("bucket IS NOT NULL"), None
    for step in range(FULL_ROUNDS + 1):
        replies = assigned_words(sent, fitting_weights(table), first=step == 0)
        summed = replies.where("sizes IS NOT NULL").select(F.posexplode("sizes").alias("k", "n")).groupBy("k").agg(F.sum("n").alias("n")).toPandas()
        sizes = np.zeros(2 * CLASSES, np.int64)
        sizes[summed.k] = summed.n
        sizes = sizes.reshape(-1, 2)
        looked_up = look_up(coded, replies, sizes, train_docs, onward=step < FULL_ROUNDS)
        table = class_table(looked_up)
        if best and class_likelihood(table) <= class_likelihood(best[1]):
            break
        best = looked_up, table, sizes
        sent = looked_up.where("bucket IS NOT NULL") if step < FULL_ROUNDS else None
    looked_up, table, sizes = best
    total, distinct = int(sizes[:, 1].sum()) + train_docs, int(sizes[:, 0].sum()) + (train_docs > 0)
    unseen = np.append(DISCOUNT * sizes[:, 0] / np.maximum(sizes[:, 1], 1), 0)
    steps = _with_unknown(transitions(table), unseen, table.sum(0))

    @F.pandas_udf("double")
    def order_score(texts: pd.Series) -> pd.Series:
        lines = (np.concatenate([[END], np.frombuffer(x, np.uint8), [END]]) for x in texts)
        return pd.Series([float(steps[x[:-1], x[1:]].sum()) for x in lines])

    trained = F.lit(train_docs > 0)
    return looked_up.where("classes IS NOT NULL").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + trained.cast("int")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("alone") + F.lit(float(base_score(train_docs, total, distinct)))).alias("base_score"),
        F.when(trained, F.col("within") + order_score("classes")).otherwise(0.0).alias("score"),
    )


def _with_unknown(steps: np.ndarray, unseen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 transitions with a last class for unseen words, which may be of any class.

    ``unseen`` is the probability of an unseen word in each class.
    """
    weight = sizes * unseen
    history = weight / weight.sum() if weight.sum() else np.full(len(sizes), 1 / len(sizes))
    rows = np.vstack([steps, history @ steps])
    return np.log10(np.maximum(np.column_stack([rows, rows @ unseen]), 1e-12))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; those whose ``crc32(doc_id) % 10`` is 0 are held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
