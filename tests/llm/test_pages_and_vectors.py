"""Web archives and embedding groups, by round trip and brute force."""

import re
import struct

import numpy as np
import pytest
import zstandard

from snaplake.llm import archive, embeddings


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads, short ones, repeated rows and NULLs.
    body = "<p>" + "words of a page é " * 20
    rows = [(i, f"http://x/{i}", f"{body}{i % 30}") for i in range(90)]
    rows += [(100, None, None), (101, "u", "short"), (102, "u", "short"), (5, "http://x/5", f"{body}5"), (None, "u", f"{body}7")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = archive.plan_records(pages)
    archive.write_archives(records, f"{tmp_path}/a")
    back = archive.read_archives(spark, f"{tmp_path}/a")
    filled = records.fillna({"url": ""})
    assert sorted(map(repr, back.collect())) == sorted(map(repr, filled.select(back.columns).collect()))
    got = {}
    for x in back.collect():
        got.setdefault(x.page_id, []).append((x.record_type, x.refers_to))
    assert got[29] == [("response", None)] and got[35] == [("revisit", 5)] and got[102] == [("response", None)]
    assert sorted(got[5], key=str) == [("response", None), ("revisit", 5)]
    archive.write_archives(records.where("false"), f"{tmp_path}/b")
    assert archive.read_archives(spark, f"{tmp_path}/b").count() == 0


def test_archives_begin_with_their_dictionary(spark, tmp_path):
    """Made-up pages, few and many; other readers find the dictionary and dated records."""
    for n in (2, 400):
        pages = spark.createDataFrame([(i, "u", f"page {i} " + "with much the same words " * 9) for i in range(n)], "page_id long, url string, html string")
        archive.write_archives(archive.plan_records(pages).coalesce(1), f"{tmp_path}/{n}")
        (content,) = [x.read_bytes() for x in tmp_path.glob(f"{n}/part-*")]
        magic, size = struct.unpack_from("<II", content)
        assert magic == archive.DICTIONARY_FRAME
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8 : 8 + size]))
        first = reader.stream_reader(content, read_across_frames=True).read(400)
        assert first.startswith(b"WARC/1.1") and re.search(rb"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", first)
        assert archive.read_archives(spark, f"{tmp_path}/{n}").count() == n


@pytest.mark.parametrize("spread", [0.03, 0.3])
def test_embedding_groups_match_brute_force(spark, spread):
    """Tight groups are counted at once, loose ones pair by pair."""
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] + spread * rng.standard_normal(24)).tolist()) for i in range(240)]
    rows += [(300, rows[0][1]), (301, [2 * x for x in rows[0][1]])]
    bad = [(400, None), (401, [0.0] * 24), (402, [float("nan")] * 24), (403, [None] * 24), (404, []), (405, [float("inf"), 1.0])]
    got = embeddings.similar_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    vectors = np.array([v for _, v in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.9
    ids = np.array([i for i, _ in rows])
    label = ids
    while not np.array_equal(new := np.array([label[x].min() for x in near]), label):
        label = new
    assert np.array_equal(got.component_id.loc[ids], label)
    assert np.array_equal(got.n_links.loc[ids], near.sum(1) - 1)
    assert (got.n_links.loc[400:] == 0).all() and got.kept.loc[400:].all()


def test_similar_pairs_in_a_dense_region_are_found(spark):
    """Pairs just within reach, among vectors over a hundred times the window that all lean one way."""
    rng = np.random.default_rng(9)
    n, pairs, size = 20_000, 1_000, 48
    vectors = rng.standard_normal((n, size)) / size**0.5
    vectors[:, 0] += 1.0
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    away = rng.standard_normal((pairs, size))
    away -= (away * vectors[:pairs]).sum(1, keepdims=True) * vectors[:pairs]
    vectors[pairs : 2 * pairs] = 0.905 * vectors[:pairs] + (1 - 0.905**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = embeddings.similar_vectors(table).toPandas().set_index("vec_id").component_id
    a, b = (np.concatenate(x) for x in zip(*[(x + k, y) for k in range(0, n, 2_000) for x, y in [np.nonzero(vectors[k : k + 2_000] @ vectors.T >= 0.9)]]))
    a, b = a[a < b], b[a < b]
    assert len(a) >= pairs
    assert (got.loc[a].to_numpy() == got.loc[b].to_numpy()).mean() > 0.98


def test_what_meets_does_not_depend_on_partitions(spark):
    """In tasks far smaller than the window too."""
    made = np.random.default_rng(2)
    vectors = np.repeat(made.standard_normal((300, 12)), 10, axis=0) + 0.2 * made.standard_normal((3_000, 12))
    rows = [(i, v.tolist(), 12, False) for i, v in enumerate(vectors)]
    classes = spark.createDataFrame(rows, "item long, embedding array<double>, length int, probe boolean")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (4, 97):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            found.append(sorted(map(tuple, embeddings.pass_links(classes, range(2)).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found[0] == found[1] and len(found[0]) > 1_000
