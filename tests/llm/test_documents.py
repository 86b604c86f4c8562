"""Operators over documents, compared with brute force on small built tables."""

import itertools
import math
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm import classmodel, language, mixing, packing, pseudonyms, quality, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"
WORDS = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta"]


def made_up(rows):
    """Rows made up for the tests; ``size`` and ``row`` clash with names that operators use."""
    return [(i, t, lang, s, len(t) if t else None, "x", "y") for i, t, lang, s in rows]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS, 30 + i)), "en" if i % 2 else None, f"s{i % 3}") for i in range(40)]
    rows += [(40, rows[5][1], "en", "s1"), (41, rows[5][1] + " omega", "en", None), (42, None, None, None), (43, "", "en", "s0")]
    rows += [(44, " \t\n", "en", "s0"), rows[7], rows[7], (None, rows[3][1], "en", "s2"), (46, "long word " * 30_000, "en", "s2")]
    return spark.createDataFrame(made_up(rows), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_budgets_at_the_word(docs, none):
    rows = docs.select(F.struct("doc_id").alias("row"), F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size"))
    got = mixing.mix(rows).join(docs.select("doc_id", "source").distinct(), F.col("row.doc_id").eqNullSafe(F.col("doc_id"))).toPandas()
    assert len(got) == docs.count() and (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (by.taken == np.floor(by.target + 1e-9)).all()
    assert by.target.sum() == pytest.approx(by["size"].sum())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == by.taken.sum()
    assert mixing.mixed_documents(none).count() == 0


def test_near_duplicates_match_brute_force(docs, none):
    got = simhash.near_duplicate_groups(docs).toPandas()
    assert len(got) == docs.count()
    named = got[got.doc_id.notna()]
    marks = np.array([int(x, 16) for x in named.fingerprint], np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= simhash.RADIUS
    label = named.doc_id.to_numpy()
    while not np.array_equal(new := np.array([label[x].min() for x in near]), label):
        label = new
    assert np.array_equal(named.component_id.to_numpy(), label)
    assert named.set_index("doc_id").loc[[42, 43, 44], "fingerprint"].tolist() == ["0" * 16] * 3
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(label))
    assert simhash.near_duplicate_groups(none).count() == 0


def test_links_within_radius_are_found_between_tiles(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [int(x) ^ (1 << int(a)) ^ (1 << int(b)) for x in base for a, b in [rng.integers(0, 64, 2)]]
    marks = np.unique(np.array([*map(int, base), *near], dtype=np.uint64))
    rows = [(i, int(x)) for i, x in enumerate(marks.view(np.int64))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "item long, fingerprint long")).toPandas()
    want = {(i, j) for i, j in itertools.combinations(range(len(marks)), 2) if np.bitwise_count(marks[i] ^ marks[j]) <= 2}
    joined = {tuple(sorted(x)) for x in links[["a", "b"]].to_numpy().tolist()}
    assert joined <= want and {x for p in joined for x in p} == {x for p in want for x in p}


def repeated_by_hand(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_text_counts():
    rng = np.random.default_rng(3)
    for n in (0, 7, 8, 9, 40, 90):
        words = [WORDS[k] for k in rng.integers(0, 2, n)] + WORDS + WORDS
        assert quality.text_counts(" ".join(words).encode())[5] == repeated_by_hand(words)
    text = "a# é\n\n a# é\na# é\n \nü"
    assert quality.text_counts(text.encode())[:5] == (7, 10, 3, 4, 1)
    assert quality.text_counts(None) == (0,) * len(quality.COUNTS)


def test_quality_keeps_even_texts_and_drops_outliers(spark, docs, none):
    rng = np.random.default_rng(4)
    plain = [(i, " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60)), "en", "s") for i in range(60)]
    odd = [(100, " ".join(x + "###" for x in plain[0][1].split()), "en", "s"), (101, "too short", "en", "s"), (102, None, None, None)]
    kept = quality.keep_good(spark.createDataFrame(made_up(plain + odd), SCHEMA))
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.collect()) == list(range(60))
    assert quality.keep_good(none).count() == 0


def test_languages_and_mixtures(spark, none):
    # Made-up languages with letters of their own.
    rng = np.random.default_rng(5)

    def text(letters, n=80):
        return " ".join("".join(rng.choice(list(letters), 4)) for _ in range(n))

    rows = [(i, text("abcde" if i % 2 else "vwxyz"), "xa" if i % 2 else "xv", None) for i in range(40)]
    labelled = spark.createDataFrame(made_up(rows), SCHEMA)
    langs, table = language.train(labelled)
    assert langs == ["xa", "xv"]
    # Beyond the bound only the labels with the most documents are learned.
    misspelt = spark.createDataFrame(made_up([(99, text("abcde"), "XA", None)]), SCHEMA)
    assert language.train(labelled.union(misspelt), 2)[0] == langs
    assert list(language.mixture(text("abcde"), table)) == [0]
    both = language.mixture(text("vwxyz", 120) + " " + text("abcde", 40), table)
    assert list(both) == [1, 0] and both[1] == pytest.approx(0.75, abs=0.05)
    assert language.mixture(None, table) == language.mixture("12 !?", table) == {}
    none_langs, empty = language.train(none)
    assert none_langs == [] and language.mixture("abc", empty) == {}


def test_shards_fit_the_limit_even_for_equal_keys(docs, none):
    rows = docs.select(F.struct("doc_id").alias("row"), F.lit(1).alias("key"), F.length("text").alias("size"))
    got = sharding.assign_shards(rows, 1_000).toPandas()
    sizes = got.groupby("shard")["size"].agg(["sum", "count"])
    assert len(got) == docs.count() and ((sizes["sum"] <= 1_000) | (sizes["count"] == 1)).all()
    assert (got.groupby("shard").shard_bytes.first() == sizes["sum"]).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in itertools.pairwise(names))
    assert sharding.assign_shards(none.select(F.struct("doc_id").alias("row"), F.col("doc_id").alias("key"), F.lit(1).alias("size"))).count() == 0


KEY = b"k" * 32


def test_permutation_is_a_permutation():
    assert sorted(pseudonyms.permute(i, 777, KEY, "t") for i in range(777)) == list(range(777))


# All values are made up for the test.
@pytest.mark.parametrize(
    "text, kinds",
    [
        ("card 4111 1111 1111 1111, ip 10.20.30.40.", ["card", "ip"]),
        ("+1 (212) 555-0143 or 212-555-0143", ["phone", "phone"]),
        ("born 1999-12-31, 31.12.1999", ["date", "date"]),
        ("a.bc@mail.example password=abc123def 123-45-6789", ["email", "password", "ssn"]),
        ("DE89 3704 0044 0532 0130 00", ["iban"]),
        ("4111 1111 1111 1112 300.1.1.1 2023-02-30 000-12-3456 v1.2.3", []),
        (None, []),
    ],
)
def test_pseudonyms_keep_format_and_links(text, kinds):
    new, found = pseudonyms.pseudonymise(text, KEY)
    assert found == kinds and pseudonyms.pseudonymise(new, KEY)[1] == kinds
    assert (new == text) == (not kinds)
    if text and "212" in text:
        digits = ["".join(filter(str.isdigit, x))[-10:] for x in new.split(" or ")]
        assert digits[0] == digits[1]
    if text and "31.12" in text:
        y, m, d = new[5:15].split("-")
        assert new.endswith(f"{d}.{m}.{y}")


def test_hex_tokens_of_any_case_are_replaced():
    # Tokens made up for the test; the second starts like a bank account number.
    for token in ("0f3a9c5b7e" * 4, "ab12" * 8):
        text = f'token = "{token}"'
        lower, upper = (pseudonyms.pseudonymise(x, KEY) for x in (text, text.upper()))
        assert lower[1] == upper[1] == ["hex_token"]
        assert token not in lower[0] and upper[0] == lower[0].upper()
        mixed = token[:20].upper() + token[20:]
        new, kinds = pseudonyms.pseudonymise(mixed, KEY)
        assert kinds == ["hex_token"] and new != mixed and [x.isupper() for x in new] == [x.isupper() for x in mixed]


@pytest.mark.parametrize("size", [1_000, 10_000])
def test_long_secrets_change_throughout(size):
    # A secret made up for the test.
    value = "".join(np.random.default_rng(8).choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), size))
    new, kinds = pseudonyms.pseudonymise(f"secret:{value}", KEY)
    assert kinds == ["password"] and len(new) == len(value) + 7
    same = np.array(list(value)) == np.array(list(new[7:]))
    assert same.reshape(-1, 100).mean(1).max() < 0.3


def test_hide_values_keeps_columns(docs, none):
    assert sorted(map(repr, pseudonyms.hide_values(docs).collect())) == sorted(map(repr, docs.collect()))
    assert pseudonyms.hide_values(none).count() == 0


def test_packing_places_every_word_once(docs, none):
    got = packing.pack_documents(docs).toPandas()
    assert got.n_words.sum() == docs.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    for _, x in got.sort_values("offset").groupby("sequence_id"):
        assert x.offset.tolist() == [0, *x.n_words.cumsum()[:-1]]
        room = x.sequence_words.iloc[0]
        assert x.n_words.sum() <= room and not any(x.n_words.sum() <= n < room for n in packing.LENGTHS)
    assert packing.pack_documents(none).count() == 0


def test_class_model_beats_unigrams_on_held_out_texts(spark, none):
    # Made-up texts in two vocabularies that never mix.
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice([f"{'ab'[i % 2]}{k}" for k in range(50)], 60)), i % 5 == 0) for i in range(200)]
    rows += [(None, None, False), (300, "never seen", True), rows[0]]
    schema = "doc_id long, text string, held_out boolean"
    got = classmodel.score_texts(spark.createDataFrame(rows, schema)).toPandas()
    assert len(got) == len(rows)
    held = got[got.held_out & (got.doc_id < 300)]
    assert (held.score > held.base_score + 5).all() and (got.score < 0).all()
    new = got[got.doc_id == 300].iloc[0]
    assert (new.n_tokens, new.n_known) == (3, 1)
    assert classmodel.score_texts(spark.createDataFrame([], schema)).count() == 0
    assert classmodel.score_texts(spark.createDataFrame([(1, "a b", True)], schema)).first().score == 0


def test_word_classes_follow_the_neighbours_in_all_chunks(spark, monkeypatch):
    # Made-up texts: "new" stands in a's place in one text and in b's place in most.
    core = {b"a": 0, b"x": 1, b"b": 2, b"y": 3}
    classes, table = np.array([0, 1, 2, 3, classmodel.END]), np.zeros((classmodel.END + 1,) * 2)
    table[[0, 1, 2, 3], [1, 0, 3, 2]] = 100
    monkeypatch.setattr(classmodel, "frequent_words", lambda docs: list(core))
    monkeypatch.setattr(classmodel, "core_classes", lambda pairs, size: (classes, table))
    texts = ["x new x new x new x"] + ["y new y new y"] * 4
    rows = [(i, text, False) for i, text in enumerate(texts)] + [(9, "y b y", False), (10, "x a x", False)]
    schema = "doc_id long, text string, held_out boolean"
    split = [spark.createDataFrame(spark.sparkContext.parallelize(rows, n), schema) for n in (1, len(rows))]
    got = [{x.doc_id: x.score for x in classmodel.score_texts(docs).collect()} for docs in split]
    assert got[0] == pytest.approx(got[1])


def test_base_scores_equal_a_plain_computation(spark, monkeypatch):
    """Over several chunks and buckets, with words that only some of them have."""
    made = np.random.default_rng(4)
    rows = [(i, " ".join(made.choice(["A", "b", "c", f"w{i}", "d,"], made.integers(0, 30))), i % 5 == 0) for i in range(60)]
    rows += [(60, None, False), (61, " \n", True), (62, "unseen b", True), rows[3]]
    monkeypatch.setattr(classmodel, "BUCKET_BYTES", 100)
    got = classmodel.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5)).collect()
    tokens = {i: [*(text or "").lower().split(), None] for i, text, _ in rows}
    count = Counter(w for i, _, held_out in rows if not held_out for w in tokens[i])
    total = sum(count.values())
    assert len(got) == len(rows)
    for x in got:
        own = tokens[x.doc_id]
        want = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert x.base_score == pytest.approx(want)
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(own), sum(w in count for w in own), total)


def test_packed_numbers_come_back():
    for kind in ("u1", "<u4", "<i8", "<u8"):
        values = np.random.default_rng(1).integers(0, 200, 50).astype(kind)
        assert np.array_equal(classmodel.unpack(classmodel.pack(values), kind), values)
        assert len(classmodel.unpack(classmodel.pack(values[:0]), kind)) == 0


def test_rounds_never_lower_the_likelihood(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(classmodel, "FULL_ROUNDS", 4)
    likelihood = classmodel.class_likelihood
    monkeypatch.setattr(classmodel, "class_likelihood", lambda table: seen.append(likelihood(table)) or seen[-1])
    made = np.random.default_rng(6)
    rows = [(i, " ".join(f"{'xyz'[k % 3]}{made.integers(40)}" for k in range(made.integers(5, 60))), False) for i in range(80)]
    classmodel.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).count()
    rounds = list(zip(seen[1::2], seen[::2], strict=True))  # best so far, and the new round's
    assert rounds and all(after > before for before, after in rounds[:-1])


def test_a_text_is_judged_by_its_own_group(spark):
    """Made-up texts: one source writes long words, another short ones; the same text fits only one of them."""
    made = np.random.default_rng(3)
    long_words, short_words = [[x * n for x in "abcdefghij"] for n in (11, 4)]
    text = {name: [" ".join(made.choice(own, 40)) for _ in range(250)] for name, own in (("long", long_words), ("short", short_words))}
    rows = [(i, t, "en", name) for name, own in text.items() for i, t in enumerate(own)]
    rows += [(900, text["long"][0], "en", "short"), (901, text["long"][0], "en", "long")]
    kept = quality.keep_good(spark.createDataFrame(made_up(rows), SCHEMA))
    assert {x.doc_id for x in kept.where("doc_id >= 900").collect()} == {901}
    assert kept.count() == len(rows) - 1


def test_long_runs_and_secrets_take_linear_time():
    """Made-up texts: a run without an address, one with it at its end, and two long secrets that differ in one place."""
    start, key = time.perf_counter(), b"k" * 16
    run = "a." * 2_000_000
    assert pseudonyms.pseudonymise(run, key) == (run, [])
    hidden, kinds = pseudonyms.pseudonymise("a." * 1_000 + "ann@x.org", key)
    assert kinds == ["email"] and "ann" not in hidden and hidden.endswith("@x.org")
    secrets = ["password=" + "Ab3" * 100_000 + end for end in "xy"]
    one, other = (pseudonyms.pseudonymise(x, key)[0] for x in secrets)
    assert len(one) == len(secrets[0])
    for a, b in ((one, other), (one, secrets[0])):
        assert np.mean([x == y for x, y in zip(a[9:], b[9:], strict=True)]) < 0.2
    assert time.perf_counter() - start < 60


def test_packed_texts_hold_every_word_once(docs):
    got = packing.pack_documents(docs, texts=True).toPandas()
    plain = packing.pack_documents(docs).toPandas()
    keys = ["doc_id", "start", "n_words"]
    assert sorted(map(repr, got[keys].values.tolist())) == sorted(map(repr, plain[keys].values.tolist()))
    assert [len(x.split()) for x in got.text] == got.n_words.tolist()
    longest = got[got.doc_id == 46].sort_values("start")
    assert " ".join(longest.text).split() == ["long", "word"] * 30_000


def test_mix_keeps_columns_of_any_name(docs):
    odd = docs.selectExpr("*", "1 AS words", "2 AS copy", "3 AS taken", "4 AS mix_cut")
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and mixed.select("words", "copy", "taken", "mix_cut").distinct().collect() == [(1, 2, 3, 4)]


def test_whole_pipeline_hides_personal_values(spark, tmp_path):
    """Made-up documents with personal values, in a table with NULL, empty and repeated rows and odd columns."""
    import corpus_pipeline

    made = np.random.default_rng(7)
    words = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu") for b in ("ne", "ko", "sti", "va", "ra", "pel")]
    rows = [(i, " ".join(made.choice(words, 60)) + f" ann{i}@mail.org 123-45-{6000 + i}", "en", "s0") for i in range(300)]
    rows += [(400, None, None, None), (401, "", "en", "s0"), rows[0], (402, rows[1][1], "en", "s0")]
    docs = spark.createDataFrame(made_up(rows), SCHEMA).selectExpr("*", "1 AS mix_cut")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    # A learned fence may take one for an outlier.
    assert got.doc_id.nunique() > 290 and set(got.doc_id) <= set(range(300))
    kept = " ".join(got.text)
    assert "@mail.org" in kept and not any(f"ann{i}@" in kept or f"123-45-{6000 + i}" in kept for i in range(300))

