"""Scoring whole texts for toxicity.

A bidirectional recurrent network with attention pooling reads every text in overlapping
windows of words; the text's score is that of its worst window, so one insult counts as much
in a long text as in a short one. Each word enters the network by how strongly the word
itself and the letter sequences in it go with toxic labels. Letter sequences carry over to
words that no labelled text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.language import held_out
from retailstar.llm.recurrent import BiGRU
from retailstar.llm.textbytes import LETTERS, Words, mix, released, slices, split_words

#: Words in a window, and words from one window to the next.
WINDOW, STEP = 32, 16
#: Lengths in bytes of the letter sequences; a word's borders count as letters.
LETTER_RUNS = (4, 5, 6)
#: Counters that words and letter sequences are hashed into.
WIDTH = 1 << 20
#: Bytes of text handled at once: its letter sequences take many times as much memory.
SLICE = 1 << 17
#: Numbers by which a word enters the network.
INPUTS = 4


@dataclass
class _Vocabulary:
    """The distinct words of some texts and their features."""

    words: Words
    text: np.ndarray
    index: np.ndarray
    word: np.ndarray
    runs: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "_Vocabulary":
        """`word` has the counter of each distinct word, `runs` those of its letter sequences,
        from `first[i]`; `index` leads from the words of the texts to the distinct ones."""
        words = split_words(texts, LETTERS)
        prints, sample, index = np.unique(words.fingerprints(), return_index=True, return_inverse=True)
        start, size = words.start[sample], words.end[sample] - words.start[sample] + 2
        stop = np.cumsum(size)
        owner = np.repeat(np.arange(len(size)), size)
        data = np.concatenate([[np.uint8(32)], words.data, [np.uint8(32)]])
        at = np.arange(stop[-1] if len(stop) else 0) - np.repeat(stop - size, size)
        letters = data[np.repeat(start, size) + at].astype(np.uint64)
        letters[at == 0] = letters[at == np.repeat(size, size) - 1] = 32
        runs, owners = [], []
        for n in LETTER_RUNS:
            m = max(0, len(letters) - n + 1)
            value = np.full(m, n, np.uint64)
            for i in range(n):
                value = value * np.uint64(256) + letters[i:i + m]
            own = owner[:m] == owner[n - 1:n - 1 + m]
            runs.append(value[own])
            owners.append(owner[:m][own])
        # A word of one letter has no sequence long enough; it stands for itself.
        runs.append(prints)
        owners.append(np.arange(len(prints)))
        runs, owners = np.concatenate(runs), np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        return _Vocabulary(words, words.text_of_word(), index, (mix(prints) % np.uint64(WIDTH)).astype(np.int64),
                           (mix(runs[order]) % np.uint64(WIDTH)).astype(np.int64),
                           np.searchsorted(owners[order], np.arange(len(prints))))

    def vectors(self, strength: np.ndarray) -> np.ndarray:
        """The inputs of each distinct word, given the strength of each counter."""
        if not len(self.word):
            return np.zeros((0, INPUTS), np.float32)
        runs = strength[self.runs]
        sizes = np.diff(np.append(self.first, len(runs)))
        return np.stack([strength[self.word], np.maximum.reduceat(runs, self.first),
                         np.add.reduceat(runs, self.first) / sizes, np.minimum(sizes, 60) / 30], 1).astype(np.float32)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts with the words from `first[i]` to `first[i + 1]`: the text of each window, and by
    step and window the number of the word and whether there is one. Every word is in a window."""
    sizes = np.diff(first)
    n = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(sizes)), n)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STEP + first[text]
    word = start + np.arange(WINDOW)[:, None]
    mask = word < first[text + 1]
    return text, np.where(mask, word, start), mask


@dataclass
class ToxicityModel:
    strength: np.ndarray
    network: BiGRU

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest score of each text's windows; 0 for a text without words."""
        of = _Vocabulary.of(texts)
        forward, backward = self.network.project(of.vectors(self.strength))
        text, word, mask = _windows(of.words.first)
        scores = np.zeros(len(texts))
        for part in np.array_split(np.arange(len(text)), len(text) // 1024 + 1):
            if len(part):
                index = of.index[word[:, part]]
                found = self.network.score(forward[index], backward[index], mask[:, part])
                np.maximum.at(scores, text[part], found)
        return scores


@dataclass
class ConstantModel:
    """What labels of one class teach: every text with words has the same score."""

    share: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.where(np.diff(split_words(texts, LETTERS).first) > 0, self.share, 0.0)


def _strength(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How strongly each counter goes with toxic texts: the logarithm of the toxic texts that
    have it over those expected by chance, both raised by a constant so that rare words stay
    near 0."""
    return np.log((toxic + 2) / (np.maximum(toxic + clean, 0) * share + 2)).astype(np.float32)


def _count_texts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Toxic and clean texts that have each counter, over all labelled texts; one pair of
    numbers per counter reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, WIDTH), np.int64)
        for batch in released(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text"), limit=SLICE):
                of = _Vocabulary.of(batch.column("text")[part])
                sizes = np.diff(np.append(of.first, len(of.runs)))
                pairs = np.unique((of.text.astype(np.int64) << 32) | of.index)
                text, word = pairs >> 32, pairs & 0xFFFFFFFF
                reach = np.repeat(of.first[word] - np.cumsum(sizes[word]) + sizes[word], sizes[word])
                run = of.runs[reach + np.arange(len(reach))]
                seen = np.unique(np.concatenate([(np.repeat(text, sizes[word]) << 32) | run,
                                                 (text << 32) | of.word[word]]))
                label = toxic[part][seen >> 32]
                for y in (0, 1):
                    total[y] += np.bincount(seen[label == y] & 0xFFFFFFFF, minlength=WIDTH)
        used = np.flatnonzero(total.sum(0))
        yield pa.record_batch({"counter": used, "clean": total[0][used], "toxic": total[1][used]})

    sums = (labelled.select("text", "toxic").mapInArrow(count, "counter long, clean long, toxic long")
            .groupBy("counter").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    clean, toxic = np.zeros(WIDTH), np.zeros(WIDTH)
    clean[sums["counter"].to_numpy()] = sums["clean"].to_numpy()
    toxic[sums["counter"].to_numpy()] = sums["toxic"].to_numpy()
    return toxic, clean


def fit_toxicity(labelled: DataFrame, key: str, sample: int = 6000) -> ToxicityModel | ConstantModel:
    """Learn from the columns `text` and `toxic` (0 or 1); other labels teach nothing.

    All texts count for the words' strength. The network learns from about `sample` texts,
    half of them toxic if there are as many, chosen by a hash of `key`. A toxic text teaches
    by its strongest window, a clean one by its strongest and its first, and its own label is
    taken out of the words' strength, which new texts don't have in it either.

    If all labels are the same, or no labelled text has words, the score is the share of toxic
    texts; without labels it is 0.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ConstantModel(float(1 in counts))
    toxic_texts, clean_texts = _count_texts(labelled)
    share = counts[1] / (counts[0] + counts[1])
    others = [_strength(toxic_texts, clean_texts - 1, share),
              _strength(np.maximum(toxic_texts - 1, 0), clean_texts, share)]
    limit = {y: min(1.0, sample / 2 / n) for y, n in counts.items()}
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    # The drawn keys, about as many as `sample`, go to every task, so that only their texts move.
    drawn = labelled.where(draw < F.when(F.col("toxic") == 1, limit[1]).otherwise(limit[0])).select(key).distinct()
    chosen = labelled.join(F.broadcast(drawn), key, "left_semi")

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text"), limit=SLICE):
                of = _Vocabulary.of(batch.column("text")[part])
                text, word, mask = _windows(of.words.first)
                if not len(text):
                    continue
                by_label = np.stack([of.vectors(strength) for strength in others])
                vectors = by_label[toxic[part][text], of.index[word]]
                best = np.where(mask, vectors[..., :2].max(2), -9).max(0)
                order = np.lexsort((-best, text))
                strongest = order[np.diff(text[order], prepend=-1) > 0]
                opening = np.flatnonzero(np.diff(text, prepend=-1) > 0)
                take = np.concatenate([strongest, opening[toxic[part][text[opening]] == 0]])
                x = np.where(mask[:, take, None], vectors[:, take], np.nan).astype(np.float32)
                yield pa.record_batch({"x": pa.array([x[:, i].tobytes() for i in range(len(take))], pa.binary()),
                                       "y": toxic[part][text[take]].astype(np.int32)})

    got = chosen.select("text", "toxic").mapInArrow(teach, "x binary, y int").toArrow()
    if not got.num_rows:
        return ConstantModel(share)
    x = np.frombuffer(b"".join(got["x"].to_pylist()), np.float32).reshape(-1, WINDOW, INPUTS).transpose(1, 0, 2)
    mask = ~np.isnan(x[:, :, 0])
    network = BiGRU(INPUTS).fit(np.nan_to_num(x), mask, got["y"].to_numpy().astype(np.float32))
    # A third of what it was shown is toxic; scores are to reflect how many texts really are.
    network.p["bias"] += np.float32(np.log(2 * counts[1] / counts[0]))
    return ToxicityModel(_strength(toxic_texts, clean_texts, share), network)


def toxicity_score(text: Column, model: ToxicityModel | ConstantModel, spark: SparkSession) -> Column:
    """The score, 0 to 1, of whole texts; 0 for a null text and one without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in released(batches):
            yield pa.array(np.concatenate([shared.value.score(texts[part]) for part in slices(texts, limit=SLICE)]
                                          or [np.zeros(0)]))

    return score(F.coalesce(text, F.lit("")))


def score_documents(spark: SparkSession, docs: DataFrame, source: str, labelled: int = 100_000) -> DataFrame:
    """Add `held_out` and `score` to `docs`, learning from the labels in `source`.

    A fifth of the documents is never learned from. Of the others, about `labelled` with a label teach,
    chosen by a hash of their id. So few labels can go to the texts, and no text has to move to a label,
    however many documents there are. Of several labels of one document the highest counts."""
    labels = (spark.read.parquet(f"{source}/labels.parquet").where(~held_out("doc_id", 5, 0) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, labelled / max(1, labels.count()))
    draw = F.pmod(F.xxhash64(F.lit("label"), "doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    known = docs.select("doc_id", "text").join(F.broadcast(labels.where(draw < share)), "doc_id")
    model = fit_toxicity(known, "doc_id")
    return docs.withColumns({"held_out": held_out("doc_id", 5, 0),
                             "score": toxicity_score(F.col("text"), model, spark)})


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of every document."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    scored = score_documents(spark, docs, source)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
