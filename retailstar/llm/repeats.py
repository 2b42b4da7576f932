"""Removing passages that occur more than once in a corpus.

Every run of `window` words that occurs twice or more is a repeated window, and neighbouring
ones are a longer repeat. Windows are counted by their hashes, in two steps so that most are
never sent anywhere:

1. Every window names its group by its lowest fingerprint of 8 consecutive words.
   Equal windows name the same group, wherever they start, and about one word in fourteen
   is named at all. A group with one place in the corpus can't hold a repeat.
2. In the groups that remain, whole windows are counted.

Groups are counted by Spark with partial counts, so a passage that a third of all texts
share is no larger for a task than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstar.llm.textbytes import Words, released, sequences, slices, split_words, text_key

#: Words of the runs that windows are grouped by.
PREFIX = 8
_KEY = ["text_hash", "text_size"]
_SECOND_BASE = 0xD6E8FEB86659FD93
_ADDED = ["n_words", "n_removed", "kept"]


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The lowest or highest (`best`) of each `width` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return best(values[:len(values) - rest], values[rest:]) if rest else values


class _Windows:
    """All windows of some texts, by their first word."""

    def __init__(self, texts: pa.Array, window: int):
        self.words: Words = split_words(texts)
        self.window = window
        self.prints = self.words.fingerprints()
        text = self.words.text_of_word()
        n = max(0, len(text) - window + 1)
        #: Whether a window that starts here ends in the same text.
        self.whole = text[:n] == text[window - 1:] if n else np.zeros(0, bool)
        self.prefixes = sequences(self.prints, PREFIX)
        span = window - PREFIX + 1
        self.group = _sliding(self.prefixes, span, np.minimum) if n else np.zeros(0, np.uint64)

    def named(self) -> np.ndarray:
        """First words of the prefixes that name the group of a window."""
        if not self.whole.any():
            return np.zeros(0, np.int64)
        span = self.window - PREFIX + 1
        around = np.zeros(len(self.group) + 2 * (span - 1), np.uint64)
        around[span - 1:len(around) - span + 1] = np.where(self.whole, self.group, 0)
        return np.flatnonzero(_sliding(around, span, np.maximum) == self.prefixes)

    def shared(self, groups: np.ndarray) -> np.ndarray:
        """First words of the windows whose group is among `groups`."""
        return np.flatnonzero(self.whole & np.isin(self.group, groups))


def _lists(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind)


def _group_names(window: int):
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in slices(batch.column("text")):
                rows = batch[part]
                of = _Windows(rows.column("text"), window)
                place = of.named()
                text = of.words.text_of_word()[place]
                yield pa.record_batch({
                    "name": of.prefixes[place].view(np.int64),
                    "text_hash": rows.column("text_hash").to_numpy()[text],
                    "text_size": rows.column("text_size").to_numpy()[text]})
    return names


def _full_windows(window: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in slices(batch.column("text")):
                rows = batch[part]
                of = _Windows(rows.column("text"), window)
                start = of.shared(_lists(rows.column("groups"), np.uint64))
                text = of.words.text_of_word()[start]
                yield pa.record_batch({
                    "first": sequences(of.prints, window)[start].view(np.int64),
                    "second": sequences(of.prints, window, _SECOND_BASE)[start].view(np.int64),
                    "text_hash": rows.column("text_hash").to_numpy()[text],
                    "text_size": rows.column("text_size").to_numpy()[text],
                    "start": (start - of.words.first[text]).astype(np.int32)})
    return full


def _join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    text = words.text_of_word()
    kept = np.flatnonzero(keep)
    last = np.ones(len(kept), bool)
    last[:-1] = text[kept[1:]] != text[kept[:-1]]
    # A word that another one of its text follows has white space right behind it.
    data = np.append(words.data, np.uint8(32))
    data[words.end[kept[~last]]] = 32
    stop = words.end[kept] + ~last
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, words.start[kept], 1)
    np.add.at(edge, stop, -1)
    sizes = np.bincount(text[kept], stop - words.start[kept], len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    joined = np.ascontiguousarray(data[np.cumsum(edge[:-1]) > 0])
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])


def _without_repeats(window: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in slices(batch.column("text")):
                rows = batch[part]
                of = _Windows(rows.column("text"), window)
                repeated = np.zeros(len(of.whole), bool)
                repeated[of.shared(_lists(rows.column("groups"), np.uint64))] = True
                alone = rows.column("alone")
                counts = alone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                repeated[np.repeat(of.words.first[:-1], counts) + _lists(alone, np.int64)] = False
                starts = np.flatnonzero(repeated)
                cover = np.zeros(len(of.prints) + 1, np.int32)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + window, -1)
                removed = np.cumsum(cover[:-1]) > 0
                text = of.words.text_of_word()
                out = {c: rows.column(c) for c in rows.schema.names if c not in (*_KEY, "groups", "alone")}
                yield pa.record_batch(out | {
                    "n_words": np.diff(of.words.first).astype(np.int64),
                    "n_removed": np.bincount(text[removed], minlength=rows.num_rows).astype(np.int64),
                    "kept": _join_words(of.words, ~removed).cast(pa.string())})
    return kept


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a repeated window of `window` words covers.

    A window is repeated when its words also start anywhere else, in the same text too.
    All windows are judged on the texts as given. Words lie between ASCII white space and
    are compared unchanged. Adds to the rows of `docs`, whose text column must be `text`:
    `n_words`, `n_removed`, and `kept`, the other words joined by one blank. A null or
    empty text has no words and an empty `kept`; of equal texts with a whole window, no copy
    keeps it. Texts shorter than a window stay whole.
    """
    if window < PREFIX:
        raise ValueError(f"a window needs at least {PREFIX} words")
    # Other columns get names of their own, which can't clash with those used here.
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(others)],
                       "text", *text_key(F.col("text")))
    places = rows.select("text", *_KEY).mapInArrow(
        _group_names(window), "name long, text_hash long, text_size int")
    several = places.groupBy("name").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    groups = (places.join(several.select("name"), "name")
              .groupBy(_KEY).agg(F.collect_set("name").alias("groups")).checkpoint())
    windows = rows.join(groups, _KEY).mapInArrow(
        _full_windows(window), "first long, second long, text_hash long, text_size int, start int")
    # The lowest values of a window with one place are those of this place.
    once = (windows.groupBy("first", "second")
            .agg(F.count(F.lit(1)).alias("places"), *[F.min(c).alias(c) for c in (*_KEY, "start")])
            .where("places = 1"))
    alone = once.groupBy(_KEY).agg(F.collect_list("start").alias("alone"))
    joined = rows.join(groups, _KEY, "left").join(alone, _KEY, "left")
    schema = StructType([*joined.select(*[c for c in rows.columns if c not in _KEY]).schema,
                         *StructType.fromDDL("n_words long, n_removed long, kept string")])
    found = joined.mapInArrow(_without_repeats(window), schema)
    back = {c: f"other_{i}" for i, c in enumerate(others)} | {"text": "text"}
    return found.select(*[F.col(back[c]).alias(c) for c in docs.columns if c not in _ADDED], *_ADDED)


def document_repeats(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2("kept", 256).alias("kept_sha256"))
