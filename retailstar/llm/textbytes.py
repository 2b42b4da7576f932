"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A column's UTF-8 bytes lie in one buffer. Word borders, lower-casing of A-Z and
fingerprints are array operations on that buffer, so a task handles tens of megabytes
of text a second. Fingerprints are polynomials modulo 2^64 over randomly chosen byte
values: equal words or word sequences have equal fingerprints, in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SEQUENCE_BASE = 0xC2B2AE3D27D4EB4F

#: Bytes 0x09-0x0D and 0x20 separate words.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Lower-cases A-Z and turns any other ASCII but a letter into a blank.
LETTERS = np.where((LOWER >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)

#: Bytes of text handled at once inside a task; a longer text is handled on its own.
SLICE_BYTES = 1 << 19


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        out = np.full(max(n, 1 << 16), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of a run of texts: text i has the words `first[i]` to `first[i + 1]`, and
    word j the bytes `start[j]` to `end[j]` of `data`."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """One 64-bit fingerprint per word."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _powers(_BASE, n), out=sums[1:])
        back = _powers(pow(_BASE, -1, 2**64), n + 1)
        return mix((sums[self.end] - sums[self.start]) * back[self.start])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def sequences(words: np.ndarray, length: int, base: int = _SEQUENCE_BASE) -> np.ndarray:
    """Fingerprints of all runs of `length` consecutive words, by first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(base, len(words)), out=sums[1:])
    back = _powers(pow(base, -1, 2**64), n)
    return mix((sums[length:] - sums[:-length]) * back)


def text_key(text: Column) -> list[Column]:
    """Two columns, `text_hash` and `text_size`, that equal texts and only they share; null
    counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_size")]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 borders between them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, change: np.ndarray | None = None) -> Words:
    """The words of each text (null: none), split at ASCII white space once `change`, a table
    such as LOWER, has replaced each byte."""
    data, offsets = text_bytes(texts)
    if change is not None:
        data = change[data]
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = ~WHITESPACE[data]
    edge = np.diff(word)
    starts, ends = edge[:-1] == 1, edge[1:] == -1
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    # A word never reaches over the border of two texts.
    joined = inner[(word[inner] == 1) & (word[inner + 1] == 1)]
    starts[joined] = True
    ends[joined - 1] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, np.searchsorted(start, offsets), start, end)


def released(batches: Iterator) -> Iterator:
    """The same batches; after each one, memory that Arrow holds for reuse goes back to the system.

    Worker processes outlive their tasks, so an executor would lose what they hold while idle."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def slices(texts: pa.Array, rows: int = 2048, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a text column into runs of at most `rows` texts and about `limit` bytes, so that
    a task's memory is bounded by the longest text and not by the batch."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for i, n in enumerate(sizes):
        if i > start and (size + n > limit or i - start >= rows):
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))
