"""Language of whole texts, as mixtures of languages.

Letters' trigrams are counted per language over all labelled documents. A
document's trigrams are then explained as a mixture: expectation-maximisation
estimates the share of each language, and the set of languages is the one with
the best penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.sources.tables import read_table

UNKNOWN = "und"
#: Trigrams are hashed to this many buckets, which bounds the model: one number
#: per language and bucket.
BUCKETS = 1 << 16
#: Most languages that are learned. With the buckets it bounds the model to 100 MB,
#: however many misspelt labels there are.
LANGUAGES = 200
#: Added to each bucket's count.
SMOOTHING = 0.5
EM_STEPS = 25
#: Log-likelihood that each further language must gain, per logarithm of the
#: number of trigrams. Overlapping trigrams aren't independent, so this is more
#: than the half of the Bayesian information criterion.
PENALTY = 5.0


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of all trigrams around letters; other characters count as a space."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), "<u4")
    is_letter = _letters()[codes]
    codes = np.where(is_letter, codes, np.uint32(32))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(16))[is_letter[1:-1]]


def train(docs: DataFrame, languages: int = LANGUAGES) -> tuple[list[str], np.ndarray]:
    """Languages and the trigram probabilities of each, from ``docs`` (``text, lang``).

    Of more than ``languages`` labels, those with the most documents are learned,
    ties by name. Every task adds up its own texts first. The result has one row
    per language and bucket, whatever the number of documents.
    """
    frequent = docs.where("lang IS NOT NULL").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    known = [x.lang for x in frequent.collect()]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame.lang, frame.text, strict=True):
                seen = np.bincount(trigrams(text), minlength=BUCKETS)
                totals[lang] = totals[lang] + seen if lang in totals else seen
        for lang, seen in totals.items():
            at = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": seen[at]})

    counted = (
        docs.where(F.col("lang").isin(known) & F.col("text").isNotNull())
        .select("lang", "text")
        .mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(counted.lang.unique())
    table = np.full((len(langs), BUCKETS), SMOOTHING)
    table[pd.Categorical(counted.lang, langs).codes, counted.bucket.to_numpy(int)] += counted.n.to_numpy(float)
    return langs, table / table.sum(axis=1, keepdims=True)


def shares(given: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and the log-likelihood.

    ``given`` has the probability of each distinct trigram in each language,
    ``n`` how often the text has it.
    """
    share = np.full(len(given), 1 / len(given))
    if len(given) > 1:
        for _ in range(EM_STEPS):
            share = share * (given @ (n / (share @ given))) / n.sum()
    return share, float(n @ np.log(share @ given))


def mixture(text: str | None, table: np.ndarray) -> dict[int, float]:
    """The languages of one text (rows of ``table``) with their shares, largest first; empty without letters.

    Languages are tried in the order of their shares among all, each set with
    shares of its own, until one more doesn't pay for its penalty.
    """
    buckets, n = np.unique(trigrams(text), return_counts=True)
    if not len(buckets) or not len(table):
        return {}
    given = table[:, buckets]
    penalty = PENALTY * np.log(n.sum() + 1)
    order = np.argsort(-shares(given, n)[0], kind="stable")
    best = order[:1]
    share, fit = shares(given[best], n)
    for k in range(2, len(order) + 1):
        more, better = shares(given[order[:k]], n)
        if better - fit <= penalty:
            break
        best, share, fit = order[:k], more, better
    return {int(best[i]): float(share[i]) for i in np.argsort(-share, kind="stable")}


def language_column(text: Column, langs: list[str], table: np.ndarray) -> Column:
    """Struct of ``lang_pred``, its ``score`` (share of the text) and the ``languages`` found, main one first."""

    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = mixture(text, table)
            names = [langs[i] for i in found]
            rows.append((names[0] if names else UNKNOWN, min(1.0, next(iter(found.values()), 0.0)), names))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    return of(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every one of the ``documents``; a quarter is held out from learning.

    Documents whose ``crc32(doc_id) % 4`` is 2 are held out; those without id aren't.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    langs, table = train(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_column(F.col("text"), langs, table).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
