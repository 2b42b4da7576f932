"""Language identification in two steps: first the family, then the language within it.

Linear support vector machines vote one against one, first between language families and
then only between the languages of the winning family, so closely related languages are
told apart by machines that saw nothing else. Their input is how often short letter
sequences occur in the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.textbytes import LETTERS, slices, text_bytes

#: Language codes by family. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "iranian": "fa ku ps tg",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms tl",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: Counters that the letter sequences are hashed into.
WIDTH = 4096


def letter_features(texts: pa.Array) -> np.ndarray:
    """One row of unit length per text: square roots of the shares of its two- and
    three-byte sequences. A text without letters has zeros."""
    data, offsets = text_bytes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    data = LETTERS[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    data, text = data[keep].astype(np.uint32), text[keep]
    counts = np.zeros(len(texts) * WIDTH)
    for n in (2, 3):
        if len(data) < n:
            continue
        run = data[:len(data) - n + 1].copy()
        for i in range(1, n):
            run = run * np.uint32(256) + data[i:len(data) - n + 1 + i]
        bucket = (run * np.uint32(2654435761)) >> np.uint32(20)
        same = text[:len(data) - n + 1] == text[n - 1:]
        counts += np.bincount((text[:len(run)] * WIDTH + bucket)[same], minlength=len(counts))
    counts = counts.reshape(len(texts), WIDTH)
    total = counts.sum(1, keepdims=True)
    return np.sqrt(counts / np.maximum(total, 1)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, steps: int = 200, decay: float = 1e-3) -> np.ndarray:
    """Weights, the bias last, of a linear machine with squared hinge loss; y is -1 or 1.

    Both classes weigh the same, however many rows they have."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        gradient = -2 * x.T @ (share * y * short) + decay * ahead
        before, w = w, ahead - gradient / 4  # rows have length sqrt(2) with the bias
        ahead = w + (i / (i + 3)) * (w - before)
    return w


@dataclass
class Duels:
    """One machine for each pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, labels: np.ndarray) -> "Duels":
        classes = sorted(set(labels))
        weights = [np.zeros(WIDTH + 1, np.float32)]
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            weights.append(fit_machine(x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32)))
        return Duels(classes, np.stack(weights, 1))

    def vote(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the class that wins most duels, and how sure its closest duel is.

        Classes with equally many wins are told apart by their summed margins."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        n = len(self.classes)
        wins, least = np.zeros((len(x), n)), np.ones((len(x), n))
        for i, (a, b) in enumerate(combinations(range(n), 2), 1):
            sure = 1 / (1 + np.exp(-3 * np.clip(margins[:, i], -9, 9)))
            wins[:, a] += (sure >= 0.5) + sure / (n * n)
            wins[:, b] += (sure < 0.5) + (1 - sure) / (n * n)
            least[:, a] = np.minimum(least[:, a], sure)
            least[:, b] = np.minimum(least[:, b], 1 - sure)
        best = wins.argmax(1)
        return best, least[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]

    @staticmethod
    def fit(x: np.ndarray, labels: np.ndarray) -> "LanguageModel":
        family = np.array([_FAMILY_OF.get(code, code) for code in labels])
        return LanguageModel(Duels.fit(x, family), {
            f: Duels.fit(x[family == f], labels[family == f]) for f in sorted(set(family))})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence, 0 to 1, of each row."""
        family, score = self.families.vote(x)
        language = np.empty(len(x), object)
        for i, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == i)
            duels = self.languages[name]
            best, sure = duels.vote(x[rows])
            language[rows] = np.array(duels.classes, object)[best]
            score[rows] *= sure
        return language, score


def fit_languages(labelled: DataFrame, text: str, lang: str, key: str, sample: int = 3000) -> LanguageModel | None:
    """Learn from about `sample` rows, as many of each language as there are.

    The rows are chosen by a hash of `key`. Rows without a language or letters teach
    nothing; if there are no others, there is no model. Only the features of the chosen rows
    reach the driver: 16 KB a row.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return None
    each = sample / len(counts)
    share = F.create_map(*[F.lit(v) for code, n in counts.items() for v in (code, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) / F.lit(1_000_003.0)

    @F.arrow_udf("binary")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row.tobytes() for part in slices(texts) for row in letter_features(texts[part])],
                           pa.binary())

    chosen = rows.where(draw < share[F.col(lang)]).select(F.col(lang).alias("label"), features(text).alias("x"))
    got = chosen.toArrow()
    x = np.frombuffer(b"".join(got["x"].to_pylist()), np.float32).reshape(-1, WIDTH)
    return LanguageModel.fit(x, np.array(got["label"].to_pylist(), object))


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of `lang` and `score` for a whole text; `und` and 0 for a text that is
    null or has no letter, and for every text without a model."""
    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return none

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.predict(letter_features(texts[part])) for part in slices(texts)]
            lang, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [])
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             ["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row is kept from learning: a checksum of its key decides; a null key's row
    counts as part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % parts == part


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select(
        "doc_id", "text", "lang", held_out("doc_id", 4, 2).alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")), "text", "lang", "doc_id")
    found = docs.select("doc_id", "held_out", predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
