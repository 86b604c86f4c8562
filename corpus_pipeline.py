"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last one returns the packed sequences, piece by piece,
with the cleaned texts.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/tables").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.llm import mixing, packing, pseudonyms, quality, simhash
from snaplake.llm.store import stored
from snaplake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the base rules or their group's learned thresholds reject."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def hide_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms."""
    return pseudonyms.hide_values(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents from each source up to its weight, repeated where a source is small."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mix into sequences of the permitted lengths."""
    return packing.pack_documents(docs, texts=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("pseudonyms", hide_values),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
