"""Counting the tokens of texts under a byte-level BPE vocabulary.

Most words of a text are tokens of the vocabulary. Before counting, every vocabulary
string is merged once on its own; those that end up as one token form the whole-token
set. A text is cut where a new pre-token must begin, pieces of the whole-token set count
as one, and only the other distinct pieces are split further and merged.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE splits a text into the pieces that are merged on their own.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A blank before anything but white space always begins a pre-token.
_NEW_PRE_TOKEN = regex.compile(r" (?=[^\s\x1c-\x1f])")

#: Distinct pieces remembered by a worker process before it starts afresh.
MEMORY = 500_000


def byte_table() -> dict[int, str]:
    """For str.translate: the printable letter by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def special_strings(definition: str) -> list[str]:
    """Strings that a tokenizer takes as one token wherever they occur in a text."""
    return [token["content"] for token in json.loads(definition)["added_tokens"]]


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
        return True
    except UnicodeDecodeError:
        return False


class _Pieces(dict):
    """Tokens of each piece that follows a blank, counted when first asked for.

    A blank before white space, or at the end, belongs to a longer pre-token; such a piece
    can't be counted alone and has no number.
    """

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self._count = count

    def __missing__(self, piece: str) -> float:
        alone = piece and not piece[0].isspace()
        n = self[piece] = self._count(" " + piece) if alone else math.nan
        return n


def byte_ranks(definition: str, word_end: str = "", mark: bytes = b"") -> dict[bytes, int]:
    """The vocabulary as bytes with their ids, which are in merging order; a word end that
    the file writes as `word_end` becomes `mark`."""
    byte_of = {letter: byte for byte, letter in byte_table().items()}
    special = set(special_strings(definition))
    ranks = {}
    for token, rank in json.loads(definition)["model"]["vocab"].items():
        if token not in special:
            ended = bool(word_end) and token.endswith(word_end)
            letters = token.removesuffix(word_end) if ended else token
            ranks[bytes(byte_of[x] for x in letters) + mark * ended] = rank
    return ranks


class TokenCounter:
    """Counts tokens as the tokenizer of `definition` (the text of its JSON file) gives them."""

    def __init__(self, definition: str):
        ranks = byte_ranks(definition)
        encoding = tiktoken.Encoding("pieces", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self._merge = encoding.encode_ordinary
        special = special_strings(definition)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        strings = [token.decode() for token in ranks if _is_text(token)]
        self._whole = frozenset(s for s in strings if len(self._merge(s)) == 1)
        self._pieces = _Pieces(self._count_piece)

    def _count_piece(self, piece: str) -> int:
        """Tokens of a text that begins where a pre-token begins."""
        return 1 if piece in self._whole else len(self._merge(piece))

    def count(self, text: str | None) -> int:
        """Tokens of `text`, each special string in it being one; null and empty: none."""
        if not text:
            return 0
        parts = self._special.split(text) if self._special else [text]
        total = len(parts) - 1
        if len(self._pieces) > MEMORY:
            self._pieces.clear()
        for part in parts:
            first, *rest = part.split(" ")
            n = sum(map(self._pieces.__getitem__, rest))
            if math.isnan(n):
                first, *rest = _NEW_PRE_TOKEN.split(part)
                n = sum(map(self._pieces.__getitem__, rest))
            total += self._count_piece(first) + n
        return total


@lru_cache(1)
def _counter(definition: str) -> TokenCounter:
    """Kept from task to task, as reading the vocabulary takes longer than a small task."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, text: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """Add `name`, the number of tokens of each whole text; null and empty texts have none.

    `definition` is the text of a `tokenizers` JSON file with a byte-level BPE model.
    Row order, repeated rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return docs.withColumn(name, tokens(F.coalesce(F.col(text), F.lit(""))))


def read_definition(file: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def document_token_counts(spark: SparkSession, source: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, read_definition("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
