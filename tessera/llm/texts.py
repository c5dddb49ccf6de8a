"""Small helpers shared by the corpus operators: Arrow columns, word codes, word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Entries that a per-process word table may hold before it starts afresh; bounds memory only.
TABLE_LIMIT = 400_000


def raw(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def small_parts(parts: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that little is held at a time.

    Behind the last one, memory goes back to the system: a Python worker lives on between tasks, beside other stages.
    """
    try:
        for part in parts:
            for at in range(0, len(part), rows):
                yield part.slice(at, rows)
    finally:
        _codes.clear()
        pa.default_memory_pool().release_unused()


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per array."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordCodes(dict):
    """64-bit codes of words, computed once per process and word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= TABLE_LIMIT:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_codes = WordCodes()


def word_codes(text: bytes) -> np.ndarray:
    """Codes of the words of ``text``: A-Z in lower case, split at ASCII white space."""
    words = text.lower().split()
    return np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct codes of all runs of ``size`` words; a shorter text is one run as a whole."""
    codes = word_codes(text or b"")
    if not len(codes):
        return codes
    width = min(size, len(codes))
    runs = len(codes) - width + 1
    total = np.full(runs, width, np.uint64)
    for k in range(width):
        total = mix(total + codes[k:k + runs])
    return np.unique(total)


def batches(rows: Iterator, limit: int) -> Iterator[list]:
    """Lists of at most ``limit`` items, in order."""
    part: list = []
    for row in rows:
        part.append(row)
        if len(part) == limit:
            yield part
            part = []
    if part:
        yield part
