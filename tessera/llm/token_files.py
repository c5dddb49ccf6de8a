"""Token ids in compact files: patched frame-of-reference blocks.

The ids of consecutive documents run through *pages*, one row each of a Parquet table.  A page's payload starts
with an index of where each block begins, so that one block can be read alone.  A block holds ``BLOCK`` ids as
offsets from its minimum, packed with as many bits as a set share of them needs.  The few that need more are kept in
an exception list with their places.

Payload, all little-endian: number of ids (u32); start of each block and the end of the last (u32 each); then blocks:
minimum (u32), bits per id (u8), number of exceptions (u16), packed offsets, exception places (u16 each), exception
offsets (u32 each).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import lists
from tessera.llm.tokens import encoder, share_tokenizer
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

BLOCK = 1024
#: Share of a block's ids whose offsets fit the packed width.
FIT = 0.95
#: Ids after which a page ends with the current document.
PAGE = 1 << 17

_HEAD = struct.Struct("<IBH")


def pack(ids: np.ndarray) -> bytes:
    """The payload of a page of unsigned 32-bit ``ids``."""
    blocks, starts = [], [0]
    for at in range(0, len(ids), BLOCK):
        part = ids[at:at + BLOCK].astype("<u4")
        low = part.min()
        part = part - low
        width = int(np.partition(part, k := int(FIT * (len(part) - 1)))[k]).bit_length()
        over = np.flatnonzero(part >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
        bits = np.unpackbits(part.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
        blocks.append(_HEAD.pack(low, width, len(over)) + np.packbits(bits, bitorder="little").tobytes()
                      + over.astype("<u2").tobytes() + part[over].astype("<u4").tobytes())
        starts.append(starts[-1] + len(blocks[-1]))
    return b"".join([struct.pack("<I", len(ids)), np.array(starts, "<u4").tobytes(), *blocks])


def unpack_block(payload: bytes, k: int) -> np.ndarray:
    """The ids of block ``k`` of a page, reading nothing of the others."""
    total, = struct.unpack_from("<I", payload)
    n = min(BLOCK, total - k * BLOCK)
    start, = struct.unpack_from("<I", payload, 4 + 4 * k)
    at = 4 + 4 * (-(-total // BLOCK) + 1) + start
    low, width, over = _HEAD.unpack_from(payload, at)
    at += _HEAD.size
    packed = -(-n * width // 8)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(payload, np.uint8, packed, at), count=n * width,
                                    bitorder="little").reshape(n, width)
    part = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    at += packed
    part[np.frombuffer(payload, "<u2", over, at)] = np.frombuffer(payload, "<u4", over, at + 2 * over)
    return part + np.uint32(low)


def unpack(payload: bytes) -> np.ndarray:
    """All ids of a page."""
    total, = struct.unpack_from("<I", payload)
    return np.concatenate([unpack_block(payload, k) for k in range(-(-total // BLOCK))] or [np.empty(0, "<u4")])


def _pages(tokenizer, end_id: int):
    end = struct.pack("<I", end_id)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first, before = encoder(tokenizer).encode, None, 0
        docs: list[int] = []
        texts: list[bytes] = []

        def page() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([first], pa.int64()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                 lists([np.array(docs)], pa.int64()), lists([np.array([len(x) // 4 for x in texts])], pa.int64()),
                 pa.array([pack(ids)])], names=["part", "before", "n_ids", "doc_ids", "lengths", "payload"])

        held = 0
        for part in parts:
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"])):
                first = doc_id if first is None else first
                docs.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= PAGE:
                    yield page()
                    before, held = before + held, 0
                    docs.clear()
                    texts.clear()
        if docs:
            yield page()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 2) -> None:
    """Writes the ids of ``docs(doc_id, text)``, each document followed by ``end_id``, in ascending ``doc_id`` order.

    Null and empty texts are just the end id; rows without ``doc_id`` are left out, repeated rows kept, and other
    columns ignored.  Each file holds one range of documents.  ``part`` is its first document and ``before`` the ids
    of that file ahead of a page.
    """
    (docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(_pages(share_tokenizer(docs.sparkSession, tokenizer_path), end_id),
                 "part long, before long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary")
     .write.parquet(path))


def _read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for start, docs, lengths, payload in zip(*(part[c].to_pylist() for c in ("start", "doc_ids", "lengths", "payload"))):
            ids, ends = memoryview(unpack(payload).tobytes()), np.cumsum(lengths)
            crc = [zlib.crc32(ids[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), lengths)]
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(start + ends - lengths),
                                              pa.array(lengths, pa.int64()), pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files at ``path``: place of its first id, number of ids and their CRC-32."""
    pages = spark.read.parquet(path)
    # One row per file, so the running total over all of them is small work.
    files = pages.groupBy("part").agg(F.sum("n_ids").alias("n"))
    ahead = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    return (pages.join(F.broadcast(files), "part")
            .select((F.col("ahead") + F.col("before")).alias("start"), "doc_ids", "lengths", "payload")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back each document's place, length and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_digests(spark, path)
