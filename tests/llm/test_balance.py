"""Packing by multiway differencing: every token once, sequences full, and ids as the tokenizer gives them."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from snaplake.llm import balance


def padding(rows: np.ndarray, capacity: int) -> int:
    """Tokens of padding, given ``document, start, length, sequence, offset``; checks that sequences have no gap."""
    total = 0
    for sequence in np.unique(rows[:, 3]):
        own = rows[rows[:, 3] == sequence]
        own = own[np.argsort(own[:, 4])]
        assert own[:, 4].tolist() == [0, *np.cumsum(own[:, 2])[:-1]]
        size = int(own[:, 2].sum())
        assert size <= capacity
        total += 0 if size & (size - 1) == 0 else capacity - size
    return total


@pytest.mark.parametrize("longest", [1, 40, 700, 20_000])
def test_every_token_once_with_little_padding(longest):
    rng = np.random.default_rng(longest)
    sizes = np.minimum(rng.lognormal(np.log(longest) / 2 + 1, 1.2, 800).astype(int) + 1, longest)
    rows = balance.pack_group(sizes, 512, 170)
    for document, size in enumerate(sizes):
        own = rows[rows[:, 0] == document]
        own = own[np.argsort(own[:, 1])]
        assert own[:, 1].tolist() == [0, *np.cumsum(own[:, 2])[:-1]] and own[:, 2].sum() == size
    assert padding(rows, 512) <= 0.01 * sizes.sum()


def test_parts_are_nearly_equal():
    """Far nearer than what dealing out the largest first to the emptiest part gives."""
    sizes = np.random.default_rng(3).integers(1, 1000, 400)
    loads = np.bincount(balance.divide(sizes, 20), sizes, 20)
    greedy = np.zeros(20)
    for size in sorted(sizes, reverse=True):
        greedy[greedy.argmin()] += size
    assert np.ptp(loads) < np.ptp(greedy)
    assert sorted(np.bincount(balance.divide(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]


def test_packed_ids(spark):
    # Made-up texts: NULL and empty ones, repeated rows, the name of a special token and a long run of spaces.
    texts = [None, "", "Ein kurzer Text.", "Ein kurzer Text.", "<|endoftext|>", " " * 30_000 + "x", "wörter und 123 numbers! " * 900, "\n\n a"]
    docs = spark.createDataFrame([(i, x, i, 0) for i, x in enumerate(texts)], "doc_id long, text string, start long, ids int")
    folder = os.environ["TOKENIZER_DIR"]
    got = balance.pack_tokens(docs.coalesce(1), lambda: balance.byte_encoder(folder)).toPandas()
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    reference.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = got[got.doc_id == i].sort_values("start")
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(own.ids) == ids.tobytes() and (own.doc_tokens == len(ids)).all()
    assert padding(got[["doc_id", "start", "length", "sequence_id", "offset"]].to_numpy(), 2048) < 2048
    assert balance.pack_tokens(docs.where("false"), lambda: balance.byte_encoder(folder)).count() == 0


def test_query_gives_checksums(spark, sf001, data_root):
    got = balance.token_sequences(spark, f"{data_root}/sf0.001").toPandas()
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").toPandas().set_index("doc_id").text
    encode = balance.byte_encoder(os.environ["TOKENIZER_DIR"])
    for x in got.sample(50, random_state=0).itertuples():
        ids = np.array([*encode(docs[x.doc_id] or ""), 1], "<u4")
        assert x.ids_crc32 == zlib.crc32(ids[x.start : x.start + x.length].tobytes()) and x.doc_tokens == len(ids)
    assert set(got.doc_id) == set(docs.index)
