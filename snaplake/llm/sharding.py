"""Shards under a byte limit by extendible hashing.

A directory is indexed by the leading bits of a hash. A bucket over the limit
splits on its next bit, and only such a bucket does, so shards have short
prefixes where data is thin and long ones where it is dense. Everything runs in
DataFrame operations over the rows' keys and sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.store import stored
from snaplake.sources.tables import read_table

SHARD_BYTES = 32 << 20
#: Leading bits that come from the key's hash. The bits after them come from
#: the row's position, so that even equal keys can part.
KEY_BITS = 40
#: Bits looked at in one pass beyond those that even data would need, and in
#: each further pass.
SPARE_BITS, MORE_BITS = 4, 12


def assign_shards(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``row, size, shard, shard_bytes`` for each of ``rows`` (``row, key, size``).

    ``shard`` is the hash prefix in binary digits; it is empty if all rows fit
    one shard. A shard holds ``limit`` bytes at most, unless a single row is
    larger: that row has a shard of its own. NULL keys count as equal keys, a
    NULL size as 0.

    One pass sums up the sizes of all prefixes of some bits at once. A prefix
    over the limit has only such prefixes above it, so a row's shard is as deep
    as the number of them. Rows in buckets that are still too large go on.
    """
    low = (1 << (64 - KEY_BITS)) - 1
    code = F.xxhash64("key").bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low)))
    pending = stored(rows.select("row", F.coalesce("size", F.lit(0)).cast("long").alias("size"), code.alias("code")), "shard-rows")
    total = pending.agg(F.sum("size")).first()[0] or 0
    depth, bits = 0, max(0, math.ceil(math.log2(max(1, total) / limit))) + SPARE_BITS
    assigned = None
    while True:
        directory = stored(_split(pending, depth, bits, limit), "shard-directory")
        found = pending.withColumn("leaf", F.shiftrightunsigned("code", 64 - depth - bits)).join(directory, "leaf")
        done = found.where("shard IS NOT NULL").select("row", "size", "shard", "shard_bytes")
        assigned = done if assigned is None else assigned.union(done)
        if directory.where("shard IS NULL").isEmpty():
            return assigned
        pending = stored(found.where("shard IS NULL").select("row", "size", "code"), "shard-rows")
        depth, bits = depth + bits, min(MORE_BITS, 64 - depth - bits)


def _split(pending: DataFrame, depth: int, bits: int, limit: int) -> DataFrame:
    """``leaf, shard, shard_bytes`` for all prefixes of ``depth + bits`` bits; NULL where these don't suffice."""
    leaves = pending.groupBy(F.shiftrightunsigned("code", 64 - depth - bits).alias("leaf")).agg(F.sum("size").alias("bytes"))
    above = leaves.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "node", F.expr(f"shiftrightunsigned(leaf, {bits} - level)")
    )
    nodes = above.groupBy("level", "node").agg(F.sum("bytes").alias("node_bytes"))
    fits = F.col("node_bytes") <= limit
    if depth + bits == 64:  # a single row that is too large ends here
        fits = fits | (F.col("level") == bits)
    chosen = above.join(nodes, ["level", "node"]).groupBy("leaf").agg(F.min(F.when(fits, F.struct("level", "node", "node_bytes"))).alias("to"))
    name = F.expr(f"if({depth} + to.level = 0, '', lpad(bin(to.node), {depth} + to.level, '0'))")
    return chosen.select("leaf", name.alias("shard"), F.col("to.node_bytes").alias("shard_bytes"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every one of the ``documents``, by the bytes of its text."""
    size = F.octet_length(F.col("text").cast("binary"))
    rows = read_table(spark, tables_dir, "documents").select(F.struct("doc_id").alias("row"), F.col("doc_id").alias("key"), size.alias("size"))
    return assign_shards(rows).select("row.doc_id", "size", "shard", "shard_bytes")
