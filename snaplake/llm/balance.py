"""Packing token ids into training sequences of one length by multiway differencing.

Documents are tokenised, and groups of them are divided into sequences with the
Karmarkar-Karp method: two partial partitions are merged so that the fullest
sequence of one meets the emptiest of the other, until one partition with
almost equal sequences is left. Where one still exceeds the capacity, its last
tokens go to further sequences.

Sequences are padded to the capacity unless their length is a power of two, so
the further sequences have such lengths and are filled exactly.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.sources.tables import read_table

#: Tokens in a sequence.
CAPACITY = 2048
#: What a document has beyond whole sequences is cut into even pieces of at most
#: this many tokens. Shorter ones balance better, but cut more documents.
LONGEST_PIECE = CAPACITY // 3
#: Sequences that are balanced together.
GROUP_SEQUENCES = 128
#: Follows each document.
END_ID = 1

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: ``tiktoken`` overflows its stack on white space much longer than this.
LONG_SPACE = re.compile(r"\s{10000}")


@functools.cache
def byte_encoder(folder: str) -> Callable[[str], list[int]]:
    """Token ids of a text in the byte-level vocabulary of ``folder``; names of special tokens count as text.

    ``byte_bpe_50k.tiktoken`` holds the ranks of ``byte_bpe_50k.json``. It gives
    the same ids several times faster.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    steady = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    steady.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return steady.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def divide(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each of ``sizes``, such that the parts' sums are nearly equal.

    A partial partition holds a load and a node for each part, the fullest
    first. Nodes are sizes, or pairs of nodes that share a part.
    """
    n = len(sizes)
    pairs = np.zeros((2, 2 * n), np.int64)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        loads, nodes = np.zeros(parts, np.int64), np.full(parts, -1)
        loads[0], nodes[0] = size, i
        heap.append((-size, i, loads, nodes))
    heapq.heapify(heap)
    made = n
    while len(heap) > 1:
        _, first, loads, nodes = heapq.heappop(heap)
        _, _, others, other_nodes = heap[0]
        loads, other_nodes = loads + others[::-1], other_nodes[::-1]
        shared = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        pairs[:, made : made + len(shared)] = nodes[shared], other_nodes[shared]
        nodes = np.maximum(nodes, other_nodes)
        nodes[shared] = np.arange(made, made + len(shared))
        made += len(shared)
        order = np.argsort(-loads, kind="stable")
        loads = loads[order] - loads[order[-1]]
        heapq.heapreplace(heap, (-int(loads[0]), first, loads, nodes[order]))
    part = np.zeros(2 * n, np.int64)
    if heap:
        nodes = heap[0][3]
        part[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for node in range(made - 1, n - 1, -1):
        part[pairs[:, node]] = part[node]
    return part[:n]


def cut(sizes: np.ndarray, capacity: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces ``document, start, length`` that are whole sequences, and those of all other tokens."""
    whole, rest = [], []
    for document, size in enumerate(sizes.tolist()):
        full = size // capacity * capacity
        whole += [(document, start, capacity) for start in range(0, full, capacity)]
        if full < size:
            borders = np.linspace(full, size, -(-(size - full) // longest) + 1).astype(int).tolist()
            rest += [(document, a, b - a) for a, b in itertools.pairwise(borders)]
    return np.array(whole, np.int64).reshape(-1, 3), np.array(rest, np.int64).reshape(-1, 3)


def cut_at(pieces: np.ndarray, ends: np.ndarray, border: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """What lies before and after ``border`` of ``pieces``, which end at ``ends``; a piece across it is cut."""
    before, after = pieces.copy(), pieces.copy()
    before[:, 2] = np.clip(pieces[:, 2] - (ends - border), 0, pieces[:, 2])
    after[:, 1:] += np.column_stack([before[:, 2], -before[:, 2]])
    return before, after


def further_lengths(tokens: int, capacity: int) -> list[int]:
    """Whole sequences and powers of two that ``tokens`` fill exactly."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_group(sizes: np.ndarray, capacity: int = CAPACITY, longest: int = LONGEST_PIECE) -> np.ndarray:
    """Rows ``document, start, length, sequence, offset`` for documents of these ``sizes``.

    Each token is in exactly one row; sequences are numbered from 0.
    """
    whole, rest = cut(sizes, capacity, longest)
    ends = np.cumsum(rest[:, 2])
    parts = int(rest[:, 2].sum()) // capacity
    rest, last = cut_at(rest, ends, parts * capacity)
    rest, last = rest[rest[:, 2] > 0], last[last[:, 2] > 0]

    part = divide(rest[:, 2], parts)
    order = np.argsort(part, kind="stable")
    rest, part = rest[order], part[order]
    ends = np.cumsum(rest[:, 2])
    ends -= np.concatenate([[0], ends])[np.searchsorted(part, part)]
    kept, excess = cut_at(rest, ends, capacity)

    packed = [np.column_stack([whole, np.arange(len(whole)), np.zeros(len(whole), np.int64)])]
    packed.append(np.column_stack([kept, len(whole) + part, ends - rest[:, 2]]))
    further, at = np.concatenate([excess, last]), len(whole) + parts
    for length in further_lengths(int(further[:, 2].sum()), capacity):
        further = further[further[:, 2] > 0]
        ends = np.cumsum(further[:, 2])
        own, rest = cut_at(further, ends, length)
        packed.append(np.column_stack([own, np.full(len(own), at), ends - further[:, 2]]))
        further, at = rest, at + 1
    rows = np.concatenate(packed)
    return rows[rows[:, 2] > 0]


def pack_tokens(docs: DataFrame, encode: Callable[[], Callable[[str], list[int]]], capacity: int = CAPACITY) -> DataFrame:
    """``docs`` (``doc_id, text``) as pieces of token sequences of at most ``capacity`` tokens.

    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: tokens
    ``start`` to ``start + length`` of a document of ``doc_tokens``, in ``ids``
    as little-endian unsigned 32-bit numbers, stand at ``offset`` of their
    sequence. ``encode()`` gives the function from a text to its ids in each
    task. ``END_ID`` follows each document; a NULL or empty text is that id
    alone. Repeated rows are packed each. Other columns are ignored.

    Each task packs its own documents, in groups of ``GROUP_SEQUENCES``
    sequences, so nothing is shuffled.
    """
    kept = docs.select("doc_id", "text")
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def group_rows(doc_ids: list, ids: list[np.ndarray], first: int) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in ids])
        document, start, length, sequence, offset = pack_group(sizes, capacity, max(1, capacity // 3)).T
        pieces = [ids[d][a : a + n].tobytes() for d, a, n in zip(document.tolist(), start.tolist(), length.tolist(), strict=True)]
        columns = [start, length, sizes[document], first + sequence, offset]
        return pa.RecordBatch.from_arrays([pa.array(doc_ids).take(pa.array(document)), *map(pa.array, columns), pa.array(pieces, pa.binary())], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of, sequence = encode(), TaskContext.get().partitionId() << 33
        doc_ids, ids, size = [], [], 0

        def flushed() -> pa.RecordBatch:
            nonlocal sequence, doc_ids, ids, size
            out = group_rows(doc_ids, ids, sequence)
            sequence, doc_ids, ids, size = pc.max(out["sequence_id"]).as_py() + 1, [], [], 0
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id)
                ids.append(np.array([*tokens_of(text.as_py() or ""), END_ID], "<u4"))
                size += len(ids[-1])
                if size >= GROUP_SEQUENCES * capacity:
                    yield flushed()
        if ids:
            yield flushed()

    kinds = ", ".join(f"{name} long" for name in names[1:6])
    return kept.mapInArrow(pack, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {kinds}, ids binary")


def token_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of 2,048 tokens; a checksum stands for each piece's ids.

    The vocabulary is that of ``tokenizer_dir``, by default of the folder that
    the environment variable ``TOKENIZER_DIR`` names on each machine.
    """
    pieces = pack_tokens(read_table(spark, tables_dir, "documents"), lambda: byte_encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
