"""Packing token sequences of different lengths into as few full sequences as possible.

How many documents have each length is all that a packing needs, and lengths are bounded
by the sequence length, so the plan is made from a small table however large the corpus
is. A gap is filled exactly where one, two or three available lengths add up to it, as
many times as their counts allow; what remains is packed best fit. Documents of one length
are interchangeable: their numbers decide which place of the plan they take.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.sharding import number_within_shards
from retailstar.llm.textbytes import released
from retailstar.llm.token_counts import byte_ranks, read_definition, special_strings

#: How the lower-cased words are split before merging.
_PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Words of these letters are their own composed form and lower-case letter by letter.
_PLAIN = regex.compile(r"[\x21-\x7e\xa1-į]+")
#: White space as Unicode has it; str.split also splits at these separators.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_WHITESPACE = regex.compile(r"\s+")

#: Distinct words that a worker process remembers since it last sorted out rare ones.
MEMORY = 150_000


class _WordIds(dict):
    """The token ids of each word as little-endian 32-bit numbers, found when first asked for."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = special_strings(definition)
        # No pre-token holds a line break, so it can mark where each one ends.
        self._merge = tiktoken.Encoding(
            "words", pat_str=r"[^\n]+\n", special_tokens={},
            mergeable_ranks=byte_ranks(definition, "</w>", b"\n")).encode_ordinary

    def forget_rare(self) -> None:
        """Forget the words not asked for since the last call; the others are found again here."""
        self._older = dict(self)
        self.clear()

    def __missing__(self, word: str) -> bytes:
        if known := self._older.get(word):
            self[word] = known
            return known
        if _PLAIN.fullmatch(word) and word not in self._special:
            lower = word.lower()
            parts = [lower] if lower.isalpha() else _PRE_TOKEN.findall(lower)
            ids = self._merge("\n".join(parts) + "\n")
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class WordTokenizer:
    """Token ids of whole texts under a tokenizer that drops white space and merges each
    word on its own, which is why each distinct word needs merging only once."""

    def __init__(self, definition: str):
        self._words = _WordIds(definition)
        special = special_strings(definition)
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def ids(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of `text`; none for null."""
        if len(self._words) > MEMORY:
            self._words.forget_rare()
        found = []
        for part in self._special.split(text or "") if self._special else [text or ""]:
            words = _WHITESPACE.split(part) if _SEPARATORS.search(part) else part.split()
            found += map(self._words.__getitem__, words)
        return b"".join(found)


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    """Kept from task to task, as reading the vocabulary takes longer than a small task."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, end: int, length: int, text: str = "text") -> DataFrame:
    """Each document's token ids and then `end`, cut into pieces of `length` tokens.

    One row per piece: the columns of `docs` but its text, `piece` from 0, and `ids`, its
    token ids as little-endian 32-bit numbers. Only a document's last piece may be shorter.
    A null or empty text is one piece that holds just `end`. Columns of `docs` that share a name
    with the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    last, step = np.array([end], "<u4").tobytes(), 4 * length

    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared.value)
        for texts in released(batches):
            cut = []
            for value in texts:
                ids = tokenizer.ids(value.as_py()) + last
                cut.append([ids[i:i + step] for i in range(0, len(ids), step)])
            yield pa.array(cut, pa.list_(pa.binary()))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "piece", "ids")]
    return docs.select(*kept, F.posexplode(pieces(F.coalesce(F.col(text), F.lit("")))).alias("piece", "ids"))


def _complement(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to `gap`, the largest first."""
    if counts[gap]:
        return [gap]
    have = counts[:gap + 1] > 0

    def pair(total: int) -> list[int] | None:
        half = np.flatnonzero(have[(total + 1) // 2:total]) + (total + 1) // 2
        fits = half[have[total - half]]
        fits = fits[(2 * fits != total) | (counts[fits] > 1)]
        return [int(fits[-1]), int(total - fits[-1])] if len(fits) else None

    if two := pair(gap):
        return two
    for largest in np.flatnonzero(have[:gap - 1])[::-1]:
        if 3 * largest < gap:
            break
        two = pair(gap - largest)
        if two and all(counts[x] >= n for x, n in Counter([int(largest), *two]).items()):
            return [int(largest), *two]
    return None


def plan_packing(counts: np.ndarray, length: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fit into `length`, and how many sequences use each.

    `counts[n]` documents have n tokens, 1 <= n <= `length`. Every document gets a place.
    Each pattern uses up one of its lengths, or nearly, so their number is bounded by
    `length` and not by the documents.
    """
    left = np.array(counts, np.int64)
    plan = []
    for largest in range(length, 0, -1):
        while left[largest]:
            pattern, gap = [largest], length - largest
            left[largest] -= 1
            while gap:
                fill = _complement(left, gap)
                if fill is None:
                    smaller = np.flatnonzero(left[:gap + 1])
                    if not len(smaller):
                        break
                    fill = [int(smaller[-1])]
                pattern += fill
                gap -= sum(fill)
                np.subtract.at(left, fill, 1)
            more = min(int(left[n]) // k for n, k in Counter(pattern).items())
            np.subtract.at(left, pattern, more)
            plan.append((pattern, more + 1))
    return plan


def pack(rows: DataFrame, length: int, size: str = "length") -> DataFrame:
    """Add `sequence_id` and `offset`, each row's place in sequences of at most `length`.

    `size` must be from 1 to `length`. The places of a sequence leave no gaps between rows.
    Only the counts by size reach the driver. The rows are written to the checkpoint
    folder, so pass ids and sizes, not texts. Columns that share a name with the new ones are replaced.
    """
    rows = rows.drop("sequence_id", "offset")
    numbered = number_within_shards(rows, size, "_number")
    counts = np.zeros(length + 1, np.int64)
    for n, rows_of_size in rows_by_size(numbered, size):
        counts[n] = rows_of_size
    places: dict[int, list[tuple[int, int, int]]] = {}
    used = np.zeros(length + 1, np.int64)
    sequence = 0
    for pattern, times in plan_packing(counts, length):
        offset = 0
        for n in pattern:
            places.setdefault(n, []).append((int(used[n]), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    shared = rows.sparkSession.sparkContext.broadcast(
        {n: np.array(p, np.int64).T for n, p in places.items()})

    @F.arrow_udf("sequence_id long, offset long")
    def place(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        sizes, numbers = sizes.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        out = np.zeros((2, len(sizes)), np.int64)
        order = np.argsort(sizes, kind="stable")
        for rows_of_size in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(rows_of_size):
                first, sequences, offsets = shared.value[int(sizes[rows_of_size[0]])]
                n = numbers[rows_of_size]
                i = np.searchsorted(first, n, "right") - 1
                out[:, rows_of_size] = sequences[i] + n - first[i], offsets[i]
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place(F.col(size).cast("long"), F.col("_number")))
    return placed.select(*rows.columns, "_place.sequence_id", "_place.offset")


def rows_by_size(rows: DataFrame, size: str) -> list:
    """How many rows have each size; at most one entry per possible size."""
    return rows.groupBy(size).count().collect()


def document_packing(spark: SparkSession, source: str, length: int = 4096) -> DataFrame:
    """The place of every document's pieces in packed sequences of `length` tokens."""
    return pack_documents(spark.read.parquet(f"{source}/documents.parquet"), length)


def pack_documents(docs: DataFrame, length: int = 4096, end: int = 1) -> DataFrame:
    """Tokenize and pack documents: one row per piece with a checksum of its ids."""
    pieces = token_pieces(docs.select("doc_id", "text"), read_definition("word_bpe_49k.json"), end, length)
    sized = pieces.select(
        "doc_id", "piece",
        (F.col("piece").cast("long") * length).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"))
    return pack(sized, length)
