"""Language identification in two steps: first the family, then the language within it.

A document is a vector of hashed byte trigrams of its letters. Linear support vector machines, one
for each pair of families, vote on the family; those for each pair of languages inside the winning
family then tell close relatives apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.session import ship_package

#: Languages by family. One that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi bn mr gu pa ne ur si",
    "semitic": "ar he am mt",
}
#: Languages are learned from this many documents each, at most: the ones with the smallest hashes.
TRAINING_DOCUMENTS = 600
FEATURES = 4096
UNKNOWN = "und"
_SLICE = 1 << 20

_FAMILY = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
# letters keep their byte, everything else is a gap
_BYTE = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)


def _vector(text: bytes) -> np.ndarray:
    """Unit vector of the square roots of the trigram counts of a lower-cased text."""
    counts = np.zeros(FEATURES)
    for at in range(0, len(text), _SLICE):
        b = _BYTE[np.frombuffer(text, dtype=np.uint8, count=min(_SLICE + 2, len(text) - at), offset=at)]
        code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        code = code[(b[:-2] != 32) & (b[1:-1] != 32) | (b[1:-1] != 32) & (b[2:] != 32)]
        counts += np.bincount(code * np.uint32(2654435761) >> 20, minlength=FEATURES)
    return (np.sqrt(counts) / max(np.sqrt(counts.sum()), 1)).astype(np.float32)


def _vectors(text: pa.Array) -> np.ndarray:
    lowered = pc.utf8_lower(text).cast(pa.binary()).to_pylist()
    return np.stack([_vector(t or b"") for t in lowered]) if lowered else np.zeros((0, FEATURES), np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear SVM (squared hinge loss, labels -1 and 1) by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    step = 1 / (2 * float((x * x).sum(axis=1).max()) + penalty)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * x.T @ (share * y * slack))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


@dataclass
class Votes:
    """One-versus-one machines between classes: the most votes win, then the larger margins."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, labels: np.ndarray) -> Votes:
        classes = sorted(set(labels))
        weights = []
        for a, b in combinations(classes, 2):
            mine = (labels == a) | (labels == b)
            weights.append(fit_svm(x[mine], np.where(labels[mine] == a, 1, -1).astype(x.dtype)))
        return cls(classes, np.array(weights, np.float32).reshape(-1, x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's number, and its confidence: the logistic value of its narrowest margin."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(x), len(self.classes)))
        least = np.full(votes.shape, 9.0)
        for (a, b), m in zip(combinations(range(len(self.classes)), 2), margins.T):
            votes[:, a] += (m > 0) + np.tanh(m) * 1e-3
            votes[:, b] += (m <= 0) - np.tanh(m) * 1e-3
            least[:, a], least[:, b] = np.minimum(least[:, a], m), np.minimum(least[:, b], -m)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4.0 * least[np.arange(len(x)), best]))


@dataclass
class LanguageModel:
    """The machines between families, and those between the languages of each family."""

    families: Votes
    languages: dict[str, Votes]

    @classmethod
    def learn(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family = np.array([_FAMILY.get(lang, lang) for lang in langs], dtype=object)
        return cls(Votes.learn(x, family), {f: Votes.learn(x[family == f], langs[family == f]) for f in sorted(set(family))})

    def predict(self, text: pa.Array) -> tuple[list[str], np.ndarray]:
        has_letter = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        out, score = np.full(len(text), UNKNOWN, dtype=object), np.zeros(len(text))
        x = _vectors(text)
        if self.families.classes and len(x):
            family, sure = self.families.predict(x)
            for i, f in enumerate(self.families.classes):
                mine = np.flatnonzero(has_letter & (family == i))
                lang, surer = self.languages[f].predict(x[mine])
                out[mine] = np.array(self.languages[f].classes, dtype=object)[lang]
                score[mine] = np.minimum(sure[mine], surer)
        return list(out), score


def learn_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the machines on ``text`` and ``lang`` of ``docs``.

    Rows with a null ``lang`` or without a letter teach nothing. Of each language at most
    ``per_language`` documents are used, those with the smallest hash of their id, so the driver
    receives a bounded number of vectors whatever the size of the table.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where("lang is not null")
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30))
    # a row for each language: the share of its hashes that gives a few documents more than needed
    enough = docs.sparkSession.createDataFrame(
        [(lang, int((1 << 30) * (1.2 * per_language + 30) / n)) for lang, n in docs.groupBy("lang").count().collect()],
        "known string, enough long")
    sample = (
        docs.withColumn("place", place).join(enough, (F.col("lang") == F.col("known")) & (F.col("place") < F.col("enough")))
        .where(F.col("text").rlike(r"\p{L}")).select("lang", "place", "text")
    )

    def vectors(batches):
        for batch in batches:
            rows = [v.astype(np.float16).tobytes() for v in _vectors(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("place"), pa.array(rows, pa.binary())], ["lang", "place", "vector"])

    taken: dict[str, list] = {}
    for lang, _, vector in sorted(sample.mapInArrow(vectors, "lang string, place long, vector binary").collect()):
        if len(own := taken.setdefault(lang, [])) < per_language:
            own.append(np.frombuffer(vector, np.float16).astype(np.float32))
    langs = np.array([lang for lang, own in taken.items() for _ in own], dtype=object)
    return LanguageModel.learn(np.array([v for own in taken.values() for v in own]).reshape(-1, FEATURES), langs)


def predicted_language(model: LanguageModel, text: str = "text") -> Column:
    """Struct ``(lang_pred, score)`` for a text column: ``und`` and 0 for a null text or one without letters."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(texts[i:i + 512]) for i in range(0, len(texts), 512)]
        return pa.StructArray.from_arrays(
            [pa.array([x for langs, _ in found for x in langs], pa.string()),
             pa.array(np.concatenate([s for _, s in found]) if found else [], pa.float64())], ["lang_pred", "score"])

    return predict.asNondeterministic()(F.col(text))  # so that a filter on it doesn't run it again


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """The predicted language of every row of ``docs``: ``doc_id, held_out, lang_pred, score``.

    The model learns from the rows whose id falls outside fold 0 (by CRC-32 of the id as text); the
    others are held out. A null id is never held out and never learned from. Only the text decides a
    prediction: ``und`` with score 0 when it is null, empty or without letters, or when no row has a
    language to learn. Repeated rows are judged one by one, and an empty table gives no rows.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language(model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows in which no language can be recognised, all columns kept.

    When no row has a language to learn, only null texts and texts without a letter are dropped.
    """
    model = learn_languages(docs)
    if not model.families.classes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.select(F.struct(*docs.columns).alias("doc"), predicted_language(model).alias("found")).where(
        F.col("found.lang_pred") != UNKNOWN).select("doc.*")
