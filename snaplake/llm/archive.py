"""Web archives of individually compressed records with a shared dictionary.

An archive follows the WARC 1.1 and WARC-Zstandard formats: a leading skippable
frame holds a dictionary trained on the archive's own records, and each record
is a Zstandard frame of its own. The archives are written by Spark's text
writer, so they go to any store that Spark writes to; its line separator is an
empty skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.session import new_work_dir
from snaplake.sources.tables import read_table

#: Magic number of the frame that holds a dictionary, and of an empty frame.
DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 64 << 10
#: Records that a dictionary is trained on: an even choice over the archive.
SAMPLE_BYTES = 4 << 20
LEVEL = 9
#: Payloads below this size aren't worth a reference to an equal one.
MIN_REVISIT_BYTES = 100
#: Bytes read at a time while looking for the end of a frame.
STEP = 16 << 10

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(pages: DataFrame) -> DataFrame:
    """Every page as a record: the first of equal payloads in full, others as revisits to it.

    ``pages`` has ``page_id, url, html``. Of equal payloads of at least
    ``MIN_REVISIT_BYTES``, the one with the smallest ``page_id`` is the response;
    of repeated rows one is. A NULL ``html`` is an empty payload. A page without
    ``page_id`` is a response, as it can't be told apart.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    # Narrow and reduced inside each task, so a payload that many pages share is no hot group.
    firsts = (
        rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("page_id").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    repeats = Window.partitionBy("page_id", "payload_digest").orderBy("url")
    linked = rows.join(firsts, "payload_digest", "left").withColumn("copy", F.row_number().over(repeats))
    revisit = F.col("first_id").isNotNull() & F.col("page_id").isNotNull() & ((F.col("page_id") != F.col("first_id")) | (F.col("copy") > 1))
    return linked.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
        "url",
        F.when(~revisit, F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
    )


def to_record(page_id, payload_bytes, digest, record_type, refers_to, url, payload: bytes, written: str) -> bytes:
    """One WARC record, dated with the time of writing. Page ids are urns; the payload's length is kept for revisits too."""
    fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"),
        ("WARC-Date", written),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Payload-Length", payload_bytes),
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    if record_type == "revisit":
        fields += [("WARC-Refers-To", f"<urn:page:{int(refers_to)}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields), "", ""]).encode() + payload + b"\r\n\r\n"


def from_record(record: bytes) -> tuple:
    """The columns of ``RECORD`` of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    field = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        return int(x) if (x := field.get(name, "")[len("<urn:page:") : -1]) else None

    return (
        page("WARC-Record-ID"),
        int(field["WARC-Payload-Length"]),
        field["WARC-Payload-Digest"].removeprefix("sha256:"),
        field["WARC-Type"],
        page("WARC-Refers-To"),
        field["WARC-Target-URI"],
        rest[: int(field["Content-Length"])],
    )


def dictionary_of(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on an even choice of the records.

    If they are too few or too short to train on, the first ones are the
    dictionary themselves.
    """
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = records[::step]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if len(samples) >= 16 and size >= 1024:
        with contextlib.suppress(zstandard.ZstdError):  # too little repeats in the records
            return zstandard.train_dictionary(size, samples, level=LEVEL)
    return zstandard.ZstdCompressionDict(b"".join(samples)[: max(size, 1024)], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(records: DataFrame, path: str) -> None:
    """Write one archive per partition of ``records`` (columns ``RECORD``) into the folder ``path``.

    A task holds its own archive's records while it trains the dictionary, so
    partitions should have the size of an archive, as after a shuffle.
    """

    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = [to_record(*row, written) for frame in frames for row in frame.itertuples(index=False)]
        if not texts:
            return
        trained = dictionary_of(texts)
        data = trained.as_bytes()
        yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_FRAME, len(data)) + data]})
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_checksum=True)
        for start in range(0, len(texts), 1000):
            yield pd.DataFrame({"frame": [packer.compress(x) for x in texts[start : start + 1000]]})

    names = [x.split()[0] for x in RECORD.split(", ")]
    frames = records.select(names).mapInPandas(compress, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def frames_of(archive: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive, one after the other."""
    view, at, unpacker = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + STEP]))
            at += min(STEP, len(view) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records (columns ``RECORD``) of all archives in the folder ``path``."""

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        for frame in frames:
            for archive in frame.content:
                rows = []
                for record in frames_of(archive):
                    rows.append(from_record(record))
                    if len(rows) == 1000:
                        yield _typed(rows, names)
                        rows = []
                yield _typed(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(unpack, RECORD)


def _typed(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and report their records."""
    path = new_work_dir(spark, "archives")
    write_archives(plan_records(read_table(spark, tables_dir, "pages")), path)
    return read_archives(spark, path).drop("url", "payload")
