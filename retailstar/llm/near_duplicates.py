"""Groups of documents that share most of their word sequences.

Two texts link when the sets of their runs of five words have a Jaccard similarity of at
least 0.8. Sets so similar differ in few elements for their size, which bounds the search:

1. Each set becomes a parity sketch: every element is XOR-ed into one of the sketch's
   cells. An element in only one of two sets changes one cell at most, so the number of
   unequal cells is a lower bound of the sets' difference.
2. All sets of a size band share a sketch width above the largest difference that a link
   allows. Two linked sets therefore agree in a cell, and equal cells are joined.
3. The joined pairs are verified on their whole texts. Texts with an equal cell are first
   compared with one of them; only those that this leaves in different groups are compared
   with each other, so a group of near copies takes as many comparisons as it has texts.

Equal texts are searched for once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm.components import connected_components, settled
from retailstar.llm.textbytes import LOWER, mix, released, sequences, slices, split_words

#: Words in a run, and the lowest similarity of a link in hundredths.
RUN, SIMILAR = 5, 80
#: Text bytes whose cells are joined in one group.
GROUP_BYTES = 4 << 20
#: Bits of text hashes by which unneeded texts are left out before a shuffle.
FILTER_BITS = 20
#: Rounds that compare one text of each group before all others are compared.
HUB_ROUNDS = 3


def run_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of five words of each text, lower-cased: text i has the sorted
    fingerprints `first[i]` to `first[i + 1]`. A text of fewer words is one run."""
    words = split_words(texts, LOWER)
    prints, text = words.fingerprints(), words.text_of_word()
    runs = sequences(prints, RUN)
    whole = text[:len(runs)] == text[RUN - 1:] if len(runs) else np.zeros(0, bool)
    runs, of = runs[whole], text[:len(whole)][whole]
    sizes = np.diff(words.first)
    for n in range(1, RUN):
        short = np.flatnonzero(sizes == n)
        if len(short):
            runs = np.append(runs, sequences(prints, n)[words.first[short]])
            of = np.append(of, short)
    order = np.lexsort((runs, of))
    runs, of = runs[order], of[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])
    return runs[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def _bands(largest: int) -> np.ndarray:
    """Lowest set sizes of the bands, up to one beyond `largest`."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, lows[-1] * 13 // 10))
    return np.array(lows, np.int64)


def _width(band_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most elements in which linked sets below `band_end` differ, and the cells of a sketch.

    For sizes x and y the difference is at most (x + y)(100 - s) / (100 + s). Cells beyond
    one more than that make up for those that are empty in both sets."""
    most = 2 * (band_end - 1) * (100 - SIMILAR) // (100 + SIMILAR)
    return most, np.where(most == 0, 1, (most + 1) * 6 // 5 + 1)


def sketch_cells(runs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all sets' sketches as 64-bit values, and the set that each belongs to.

    The upper 48 bits are the same for equal cells. The lower ones hold the band and how many
    of the set's cells can be ignored: two linked sets agree in at least one more.

    A set has a sketch for its own band and for every band that a larger linked set may be
    in. Cells that no element fell into would join unrelated sets; they are left out unless
    a set has so many that it may agree with another one in these alone."""
    sizes = np.diff(first)
    lows = _bands(int(sizes.max(initial=0)) * 100 // SIMILAR + 1)
    own = np.searchsorted(lows, sizes, "right") - 1
    highest = np.searchsorted(lows, sizes * 100 // SIMILAR, "right") - 1
    of = np.repeat(np.arange(len(sizes)), sizes)
    values, owners = [], []
    for step in range(int((highest - own)[sizes > 0].max(initial=-1)) + 1):
        band = own + step
        used = (sizes > 0) & (band <= highest)
        most, width = _width(lows[np.minimum(band + 1, len(lows) - 1)])
        pick = used[of]
        text, run = of[pick], runs[pick]
        cell = ((run >> np.uint64(32)) * width[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        place = (text << 32) | cell
        order = np.argsort(place, kind="stable")
        place, run = place[order], run[order]
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        value, place = np.bitwise_xor.reduceat(run, starts) if len(starts) else run, place[starts]
        empty = np.where(used, width - np.bincount(place >> 32, minlength=len(sizes)), 0)
        spare = np.clip(width - most - empty - 1, 0, 511)
        for i in np.flatnonzero(used & (empty >= width - most) & (empty > 0)):
            missing = np.setdiff1d(np.arange(width[i]), place[place >> 32 == i] & 0xFFFFFFFF)
            place = np.append(place, (i << 32) | missing)
            value = np.append(value, np.zeros(len(missing), np.uint64))
        where = (band[place >> 32] << 32) | (place & 0xFFFFFFFF)
        value = mix(value ^ mix(where.astype(np.uint64) + np.uint64(1)))
        note = (band[place >> 32] << 9 | spare[place >> 32]).astype(np.uint64)
        values.append(value & ~np.uint64(0xFFFF) | note)
        owners.append(place >> 32)
    return np.concatenate(values or [runs]), np.concatenate(owners or [of])


def _pack_cells(groups: int):
    """Cells travel as arrays, one row for each group that they are joined in."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in slices(batch.column("text")):
                text = batch.column("text_hash")[part].to_numpy()
                value, of = sketch_cells(*run_sets(batch.column("text")[part]))
                group = ((value >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                group, value, of = group[order], value[order], text[of[order]]
                cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
                spans = list(zip(cuts, cuts[1:]))
                yield pa.record_batch({
                    "group": pa.array(group[cuts[:-1]], pa.int32()),
                    "cells": pa.array([value[a:b].tobytes() for a, b in spans], pa.binary()),
                    "texts": pa.array([of[a:b].tobytes() for a, b in spans], pa.binary())})
    return cells


def _equal_cells(table: pa.Table) -> pa.Table:
    """Texts with an equal cell, each as `b` with the lowest of them as `a`.

    Cells that more than two texts share are named, with how many do, the text's band and
    how many cells it can ignore."""
    value = np.frombuffer(b"".join(table["cells"].to_pylist()), np.uint64)
    text = np.frombuffer(b"".join(table["texts"].to_pylist()), np.int64)
    cell = (value >> np.uint64(16)).astype(np.int64)
    order = np.lexsort((text, cell))
    value, cell, text = value[order].astype(np.int64), cell[order], text[order]
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    sizes = np.diff(np.append(starts, len(cell)))
    lowest, crowd = np.repeat(text[starts], sizes), np.repeat(sizes, sizes)
    shared = (lowest != text) | (crowd > 2)
    lowest, text, cell, crowd, value = (x[shared] for x in (lowest, text, cell, crowd, value))
    rows = np.stack([lowest, text, cell, crowd, value >> 9 & 127, value & 511], 1)
    rows[crowd <= 2, 2:] = 0
    rows = np.unique(rows, axis=0)
    return pa.table(dict(zip(["a", "b", "cell", "crowd", "band", "spare"], rows.T)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's parity sketch in bits, at least two for each element of its set."""
    for batch in released(batches):
        for part in slices(batch.column("text")):
            runs, first = run_sets(batch.column("text")[part])
            bits = []
            for a, b in zip(first, first[1:]):
                width = 64 << max(0, int(b - a) // 32).bit_length()
                odd = np.bincount((runs[a:b] & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                bits.append(np.packbits(odd.astype(np.uint8)).tobytes())
            yield pa.record_batch({"text_hash": batch.column("text_hash")[part],
                                   "size": np.diff(first), "bits": pa.array(bits, pa.binary())})


def _fold(bits: bytes, size: int) -> np.ndarray:
    """A sketch as it would be with fewer bits: parities of bits that fall together add up."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, size // 8), 0)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches don't rule out a link: the unequal bits are a lower bound of the
    elements that only one of the sets has."""
    for batch in released(batches):
        x, y = batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy()
        close = 100 * np.minimum(x, y) >= SIMILAR * np.maximum(x, y)
        most = (x + y) * (100 - SIMILAR) // (100 + SIMILAR)
        bits_a, bits_b = batch.column("bits_a"), batch.column("bits_b")
        for i in np.flatnonzero(close):
            a, b = bits_a[i].as_py(), bits_b[i].as_py()
            size = min(len(a), len(b))
            close[i] = np.bitwise_count(_fold(a, size) ^ _fold(b, size)).sum() <= most[i]
        yield batch.select(["a", "b"]).filter(pa.array(close))


def _close_in_cell(table: pa.Table) -> pa.Table:
    """Pairs of a cell's texts that are in different groups and whose sketches allow a link.

    One text after another is compared with all that follow, so memory grows with the texts
    and not with their pairs."""
    text, group, size = (table[c].to_numpy() for c in ("text", "component", "size"))
    bits = table["bits"].to_pylist()
    width = min(map(len, bits))
    folded = np.stack([_fold(b, width) for b in bits])
    found = []
    for i in range(len(text) - 1):
        x, y = size[i], size[i + 1:]
        differ = np.bitwise_count(folded[i + 1:] ^ folded[i]).sum(1)
        close = ((group[i + 1:] != group[i]) & (100 * np.minimum(x, y) >= SIMILAR * np.maximum(x, y))
                 & (differ <= (x + y) * (100 - SIMILAR) // (100 + SIMILAR)))
        other = text[i + 1:][close]
        found.append(np.stack([np.minimum(other, text[i]), np.maximum(other, text[i])], 1))
    pairs = np.concatenate(found or [np.zeros((0, 2), np.int64)])
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets are similar enough to link."""
    for batch in released(batches):
        for part in slices(batch.column("text_b"), rows=256):
            rows = batch[part]
            a, first_a = run_sets(rows.column("text_a"))
            b, first_b = run_sets(rows.column("text_b"))
            linked = []
            for i in range(rows.num_rows):
                one, two = a[first_a[i]:first_a[i + 1]], b[first_b[i]:first_b[i + 1]]
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= SIMILAR * (len(one) + len(two) - shared) > 0)
            yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _among(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts that `pairs` name, and few others, without a shuffle.

    Only the lowest bits of the pairs' hashes are sent to every task: at most
    `2**FILTER_BITS` numbers."""
    low = F.col("text_hash").bitwiseAND(2**FILTER_BITS - 1)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_hash")).select(low.alias("low")).distinct()
    return texts.join(F.broadcast(wanted), low == F.col("low"), "left_semi")


def _sketched(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    return (_among(texts, pairs).mapInArrow(_sketches, "text_hash long, size long, bits binary")
            .dropDuplicates(["text_hash"]))


def _both(pairs: DataFrame, of: DataFrame, columns: list[str]) -> DataFrame:
    """The pairs with these columns of both texts."""
    for side in ("b", "a"):
        pairs = pairs.join(of.select(F.col("text_hash").alias(side),
                                     *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _close_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs `a`, `b` whose sketches allow a link."""
    sketches = _both(pairs, _sketched(texts, pairs), ["size", "bits"])
    return sketches.mapInArrow(_close, "b long, a long").select("a", "b").checkpoint()


def _linked_pairs(close: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs whose whole texts link."""
    full = _among(texts, close).dropDuplicates(["text_hash"])
    return _both(close, full, ["text"]).mapInArrow(_similar, "b long, a long").select("a", "b").checkpoint()


def linked_texts(texts: DataFrame) -> DataFrame:
    """Components, as `node` and `component`, of the different texts that link.

    `texts` has the columns `text_hash` and `text`; texts may repeat."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    equal = (texts.dropDuplicates(["text_hash"])
             .mapInArrow(_pack_cells(size // GROUP_BYTES + 1), "group int, cells binary, texts binary")
             .groupBy("group").applyInArrow(_equal_cells, "a long, b long, cell long, crowd long, band long, spare long")
             .checkpoint())
    tried = settled(equal.where("a != b").select("a", "b").distinct())
    links = _linked_pairs(_close_pairs(tried, texts), texts)
    groups = connected_components(links)

    # Where texts with an equal cell are still in different groups, compare across groups. Each
    # text ignores as many of its most crowded cells as it can; the least crowded cell that two
    # linked texts share is never among them.
    crowded = Window.partitionBy("b", "band").orderBy(F.desc("crowd"), "cell")
    cells = settled(equal.where("cell != 0").withColumn("place", F.row_number().over(crowded)).where("place > spare")
                    .select("cell", F.col("b").alias("text")))
    for attempt in range(HUB_ROUNDS):
        # Comparing one text of each group unites most groups at little cost.
        pairs = settled(_with_hub(_apart(cells, groups), attempt).distinct().join(tried, ["a", "b"], "left_anti"))
        if not pairs.head(1):
            break
        links = settled(links.union(_linked_pairs(_close_pairs(pairs, texts), texts)))
        groups = connected_components(links)
        tried = tried.union(pairs)
    rest = settled(_apart(cells, groups))
    if not rest.head(1):
        return groups
    sketches = _sketched(texts, rest.select(F.col("text").alias("a"), F.col("text").alias("b")))
    close = (rest.join(sketches.withColumnRenamed("text_hash", "text"), "text")
             .groupBy("cell").applyInArrow(_close_in_cell, "a long, b long").distinct().checkpoint())
    return connected_components(links.union(_linked_pairs(close, texts)))


def _apart(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of all cells whose texts are in several groups, with their group."""
    members = (cells.join(groups.withColumnRenamed("node", "text"), "text", "left")
               .select("cell", "text", F.coalesce("component", "text").alias("component")))
    several = members.groupBy("cell").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    return members.join(several.where("x != y").select("cell"), "cell")


def _with_hub(members: DataFrame, attempt: int) -> DataFrame:
    """In each cell, one text of every group paired with that of one group; other texts and
    groups at each attempt."""
    draw = F.struct(F.xxhash64("text", F.lit(attempt)).alias("draw"), "text")
    one = members.groupBy("cell", "component").agg(F.min(draw).alias("one"))
    hub = one.groupBy("cell").agg(F.min("one").alias("hub"))
    a, b = F.col("one.text"), F.col("hub.text")
    return one.join(hub, "cell").where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `n_shingles`, the distinct runs of five words of each text, `component_id`, the
    lowest `key` that links lead to, the row's own included, and `component_hash`, which tells
    components apart even if keys repeat or are null.

    Texts without words link with nothing, so their component is their own key and has no hash.
    Null keys are passed over when the lowest is taken. `docs` has a column `text`.
    """
    @F.arrow_udf("long")
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in released(batches):
            yield pa.array(np.concatenate([np.diff(run_sets(texts[part])[1]) for part in slices(texts)]
                                          or [np.zeros(0, np.int64)]))

    text = F.coalesce("text", F.lit(""))
    has_words = text.rlike(r"[^\x20\x09-\x0D]")
    hashed = docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text")).where(has_words)
    groups = linked_texts(hashed).withColumnRenamed("node", "_text")
    # The lowest key by text and then by component, found without moving any text.
    lowest = (docs.where(has_words).groupBy(F.xxhash64(text).alias("_text")).agg(F.min(key).alias("_key"))
              .join(groups, "_text", "left").withColumn("component", F.coalesce("component", "_text")))
    component = lowest.groupBy("component").agg(F.min("_key").alias("_lowest"))
    of_text = lowest.join(component, "component").select("_text", "_lowest", F.col("component").alias("component_hash"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_shingles", "component_id", "component_hash")]
    rows = docs.select(*kept, runs(text).alias("n_shingles"), F.xxhash64(text).alias("_text"))
    own = F.when(F.col("n_shingles") > 0, F.col("_lowest")).otherwise(F.col(key))
    return rows.join(of_text, "_text", "left").withColumn("component_id", own).drop("_text", "_lowest")


def document_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The group of near duplicates that every document is in."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
