"""Log-probabilities of whole texts under a smoothed word n-gram model of the corpus.

The model is a weighted automaton. Its states are all sequences of up to `ORDER - 1` words that
training texts have, and an arc leads from a state to each word that was seen after it. A word
without an arc takes the state's failure arc, which costs its weight, to the state that is one
word shorter and in the end to the word's plain frequency. Arcs add the probability of that way
to their own, so a state's probabilities add up to one. Words that training never saw are one
unknown word, whose share is what discounting sets aside.

The automaton grows with the corpus and is never in one place: texts are scored in blocks, and
each block receives the corpus-wide counts of just those n-grams that occur in it. These are all
the arcs and states that its texts can reach. What failure arcs cost follows from how many n-grams
of all training texts were seen how often; these figures are few and reach every block as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.language import held_out
from retailstar.llm.textbytes import LOWER, sequences, split_words

#: Words in the longest n-gram.
ORDER = 3
#: Taken off every word's count in favour of unknown words.
DISCOUNT = 0.5
#: Text bytes scored together.
BLOCK_BYTES = 3 << 20
#: The last two bits of an n-gram's fingerprint are its length, or this for two words that end a
#: text: no word was seen after them.
ENDING = 0
#: Counts are told apart by their binary logarithm, in so many levels.
LEVELS = 64
#: What stands for a text's end, which is also where the next one starts.
END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Grams:
    """The n-grams that end at each token of some texts; a text's tokens are its words and its end.

    `sizes` has the tokens of each text, `keys` the distinct n-grams' sorted 52-bit fingerprints,
    two bits of which tell an n-gram's kind, and
    `index[n - 1]` the n-gram of each token among these. Where the text has too few tokens
    before it, `whole[n - 1]` is false."""

    sizes: np.ndarray
    keys: np.ndarray
    index: np.ndarray
    whole: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Grams":
        words = split_words(texts, LOWER)
        sizes = np.diff(words.first) + 1
        tokens = np.insert(words.fingerprints(), words.first[1:], END)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grams, whole = np.tile(tokens, (ORDER, 1)), np.ones((ORDER, len(tokens)), bool)
        for n in range(2, ORDER + 1):
            runs = sequences(np.append(END, tokens), n)
            whole[n - 1] = place >= n - 2
            grams[n - 1, len(tokens) - len(runs):] = runs
        kind = np.repeat(np.arange(1, ORDER + 1, dtype=np.uint64)[:, None], len(tokens), axis=1)
        kind[1, np.cumsum(sizes) - 1] = ENDING
        keys, found = np.unique((grams >> np.uint64(14) << np.uint64(2) | kind)[whole], return_inverse=True)
        index = np.zeros(grams.shape, np.int32)
        index[whole] = found
        return Grams(sizes, keys, index, whole)

    def count(self, texts: np.ndarray) -> np.ndarray:
        """How often the texts marked in `texts` have each of the keys."""
        return np.bincount(self.index[self.whole & np.repeat(texts, self.sizes)], minlength=len(self.keys))


@dataclass
class Backoff:
    """Probabilities from counts.

    Training had `tokens`, ends included, and among them `words` different ones. `weights[n - 2]`
    has how much an n-gram's own share counts beside the shorter one's, by the binary logarithm
    of how often its first words were seen."""

    tokens: int
    words: int
    weights: list[np.ndarray]

    @staticmethod
    def of(summary: np.ndarray) -> "Backoff":
        """The model of all training texts, given what `summarise` finds in their n-grams.

        If one occurrence were left out of training, an n-gram that was seen once would be new.
        So the share of these among all occurrences is how often a new word follows a context.
        The more often a context was seen, the rarer that is: it falls with a power of the
        context's count, and the power is the one that gives the share found."""
        grams, seen = summary
        weights = []
        for context, once in ((1, grams[2, 0] + grams[ENDING, 0]), (2, grams[3, 0])):
            mean = seen[context] / np.maximum(grams[context], 1)
            low, high = 0.0, 10.0
            for _ in range(40):
                power = (low + high) / 2
                more = (seen[context] * np.maximum(mean, 1) ** -power).sum() > once
                low, high = (power, high) if more else (low, power)
            weights.append(1 - (1.5 * 2.0 ** np.arange(LEVELS) + 1) ** -high)
        return Backoff(int(seen[1].sum()), int(grams[1].sum()), weights)

    def probabilities(self, seen: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """The probability of each token, given how often each of its n-grams was `seen`."""
        found = (np.where(seen[0] > 0, seen[0] - DISCOUNT, DISCOUNT * (self.words + 1))
                 / (self.tokens + DISCOUNT))
        for n in range(2, ORDER + 1):
            # The token before has the context; before the first is an end, which is also the last.
            context = np.roll(seen[n - 2], 1)
            known = np.flatnonzero(whole[n - 1] & (context > 0))
            weight = self.weights[n - 2][np.log2(context[known]).astype(np.int64)]
            found[known] = weight * seen[n - 1][known] / context[known] + (1 - weight) * found[known]
        return found


def summarise(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many n-grams there are of each kind and level of count, and how often they occur."""
    keys, counts = keys[counts > 0], counts[counts > 0]
    place = (keys & np.uint64(3)).astype(np.int64) * LEVELS + np.log2(counts).astype(np.int64)
    return np.array([np.bincount(place, by, 4 * LEVELS) for by in (None, counts)], np.int64).reshape(2, 4, LEVELS)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed, with their first bytes together, then their second ones and so
    on: most values are small."""
    squeeze = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return squeeze.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes()) + squeeze.flush()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _spans(keys: np.ndarray, groups: int) -> np.ndarray:
    """Where each group's part of sorted fingerprints begins, and the end. Groups are ranges of
    fingerprints."""
    group = ((keys >> np.uint64(20)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
    return np.searchsorted(group, np.arange(groups + 1))


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


def _send_counts(groups: int) -> Callable[[pa.Table], pa.Table]:
    """A block's n-grams and how often its training texts have them, a row for each group that
    adds them up."""
    def send(table: pa.Table) -> pa.Table:
        grams = Grams.of(table["text"].combine_chunks())
        keys = grams.keys
        counts = grams.count(table["train"].combine_chunks().to_numpy(zero_copy_only=False))
        cuts = _spans(keys, groups)
        spans = list(zip(cuts, cuts[1:]))
        return pa.table({
            "group": np.arange(groups), "block": pa.array([table["block"][0].as_py()] * groups, pa.int64()),
            "keys": pa.array([_pack_keys(keys[a:b]) for a, b in spans], pa.binary()),
            "counts": pa.array([_pack(counts[a:b]) for a, b in spans], pa.binary())})
    return send


def _add_counts(table: pa.Table) -> pa.Table:
    """Corpus-wide counts, in the order in which each block sent its n-grams, and a summary of all
    n-grams of the group."""
    keys = [_unpack_keys(x) for x in table["keys"].to_pylist()]
    counts = np.concatenate([_unpack(x) for x in table["counts"].to_pylist()]).astype(np.int64)
    found, index = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, index, counts)
    parts = np.split(total[index], np.cumsum([len(k) for k in keys])[:-1])
    summary = _pack(summarise(found, total).ravel())
    return pa.table({"block": table["block"], "group": table["group"],
                     "totals": pa.array([_pack(p) for p in parts], pa.binary()),
                     "summary": pa.array([summary] * table.num_rows, pa.binary())})


def _score_block(table: pa.Table, totals: pa.Table) -> pa.Table:
    """Score a block's texts. Every group has sent it a row, so the summaries are of all n-grams."""
    grams = Grams.of(table["text"].combine_chunks())
    total = np.concatenate([_unpack(x) for x in totals.sort_by("group")["totals"].to_pylist()]).astype(np.int64)
    summary = sum(_unpack(x).astype(np.int64) for x in totals["summary"].to_pylist())
    model = Backoff.of(summary.reshape(2, 4, LEVELS))
    seen = total[grams.index]
    gain = np.log10(model.probabilities(seen, grams.whole))
    base = np.log10(seen[0] + 0.5) - np.log10(model.tokens + 0.5 * (model.words + 1))
    text, n = np.repeat(np.arange(table.num_rows), grams.sizes), table.num_rows
    return pa.table({"row": table["row"], "n_tokens": grams.sizes.astype(np.int64),
                     "n_known": np.bincount(text, seen[0] > 0, n).astype(np.int64),
                     "train_tokens": np.full(n, model.tokens), "base_score": np.bincount(text, base, n),
                     "score": np.bincount(text, gain, n)})


def score_texts(docs: DataFrame, train: str) -> DataFrame:
    """Score every text of `docs` with what the rows marked by the boolean column `train` teach.

    A text is its words between ASCII white space, A-Z in lower case, and one end; a null text
    has only the end. Adds `n_tokens` (words and end), `n_known` (those among the training
    tokens), `train_tokens`, `base_score` (from the smoothed frequencies of single tokens) and
    `score` (the model's log10 probability). Columns of these names are replaced. Without
    training texts every word is unknown.
    """
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", *added)])
    rows = docs.select(row.alias("row"), text.alias("text"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.pmod(F.xxhash64(row, text), F.lit(blocks)).alias("block"))
    counts = (rows.groupBy("block")
              .applyInArrow(_send_counts(blocks), "group long, block long, keys binary, counts binary")
              .groupBy("group").applyInArrow(_add_counts, "block long, group long, totals binary, summary binary"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        _score_block, f"row {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return found.select("row.*", *added)


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """The log-probability of every document; a fifth of them is never learned from."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select(
        "doc_id", "text", held_out("doc_id", 5, 1).alias("held_out"))
    scored = score_texts(docs.withColumn("train", ~F.col("held_out")), "train")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
