"""Language of whole texts: language family first, then the language within it.

Texts become frequencies of hashed byte trigrams of their letters.  Linear
support vector machines, one for every pair of classes, vote twice: once over
families, once over the languages of the winning family.  The machines are fitted
on a bounded sample of labelled texts (SAMPLE_PER_LANGUAGE for each language).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_LANGUAGE = 500
FEATURES = 4096
UNDETERMINED = "und"
# Language families by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
    "celtic": "br cy ga gd",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
# ASCII characters that are no letters become spaces.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
PART_BYTES = 1 << 20


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def trigram_features(text: str) -> np.ndarray:
    """Unit vector of root frequencies of hashed trigrams over the whole text."""
    letters = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()) + b" "
    counts = np.zeros(FEATURES)
    for at in range(0, len(letters), PART_BYTES):
        x = np.frombuffer(letters[at : at + PART_BYTES + 2], dtype=np.uint8).astype(np.uint32)
        hashed = (x[:-2] * 2654435761 + x[1:-1] * 2246822519 + x[2:] * 3266489917) >> 20
        counts += np.bincount(hashed & (FEATURES - 1), minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def fit_pair(x: np.ndarray, positive: np.ndarray, rounds: int = 20, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine by dual coordinate descent; bias last."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    norms, alpha, w = (x * x).sum(axis=1), np.zeros(len(x)), np.zeros(x.shape[1])
    shuffled = np.random.default_rng(0)
    for _ in range(rounds):
        for i in shuffled.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (w @ x[i]) - 1) / norms[i], 0.0), cost)
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


@dataclass
class PairwiseVote:
    """One-versus-one machines over some classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        classes = sorted(set(labels))
        weights = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            weights.append(fit_pair(x[rows], labels[rows] == a))
        return cls(classes, np.array(weights).reshape(-1, x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winning class positions, and how sure the winner's closest duel was."""
        votes = np.zeros((len(x), len(self.classes)))
        sure = np.ones((len(x), len(self.classes)))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            chance = 1 / (1 + np.exp(-3 * np.clip(margins[:, k], -20, 20)))
            votes[:, a] += (chance >= 0.5) + chance / 1e3
            votes[:, b] += (chance < 0.5) + (1 - chance) / 1e3
            sure[:, a] = np.minimum(sure[:, a], chance)
            sure[:, b] = np.minimum(sure[:, b], 1 - chance)
        best = votes.argmax(axis=1)
        return best, sure[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    """The vote over families and the votes over each family's languages."""

    families: PairwiseVote
    languages: dict[str, PairwiseVote]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY_OF.get(code, code) for code in languages])
        within = {f: PairwiseVote.fit(x[family == f], languages[family == f]) for f in set(family)}
        return cls(PairwiseVote.fit(x, family), within)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and certainty (0 to 1) of each text."""
        found = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        rows = np.array([i for i, t in enumerate(texts) if has_letter(t)], dtype=np.int64)
        if len(rows) and self.families.classes:
            x = np.stack([trigram_features(texts[i]) for i in rows])
            family, sure = self.families.predict(x)
            for k, name in enumerate(self.families.classes):
                own = np.flatnonzero(family == k)
                if len(own):
                    vote = self.languages[name]
                    best, certain = vote.predict(x[own])
                    found[rows[own]] = np.array(vote.classes, dtype=object)[best]
                    score[rows[own]] = sure[own] * certain
        return found.tolist(), score


def held_out(doc_id: Column) -> Column:
    """A third of the documents, fixed by their ids, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit on a sample of the labelled documents that are not held out.

    The sample is drawn by a hash of doc_id at a rate that gives about
    SAMPLE_PER_LANGUAGE texts of each language, or all if there are fewer.
    """
    labelled = documents.where("lang is not null").where(~held_out(F.col("doc_id")))
    counts = labelled.groupBy("lang").count().collect()
    drawn = F.lit(False)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    for language, count in counts:
        share = math.ceil(min(1.0, SAMPLE_PER_LANGUAGE / count) * (1 << 30))
        drawn = drawn | ((F.col("lang") == language) & (place < share))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (lang, trigram_features(text).astype(np.float16).tobytes())
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                if has_letter(text)
            ]
            if rows:
                lang, x = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(x, pa.binary())], ["lang", "x"])

    sample = labelled.where(drawn).select("lang", "text").mapInArrow(features, "lang string, x binary").collect()
    sample.sort(key=lambda row: (row.lang, bytes(row.x)))
    x = np.array([np.frombuffer(row.x, dtype=np.float16) for row in sample], dtype=np.float32)
    return LanguageModel.fit(x.reshape(-1, FEATURES), np.array([row.lang for row in sample], dtype=object))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score, from whole texts alone.

    Null texts and texts without a letter are "und" with score 0, and so is
    every text if there were no labelled documents.  Repeated rows stay.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                languages, score = model.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(languages, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double"
    )


def recognised_documents(documents: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Documents in a language that the model knows; all columns stay.

    Texts that have no letter, and those the model is less sure of than
    ``min_score``, go.
    """
    model = fit_language_model(documents)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for at in range(0, len(batch), 500):
                languages, score = model.predict(texts.slice(at, 500).to_pylist())
                known = [x != UNDETERMINED and s >= min_score for x, s in zip(languages, score, strict=True)]
                yield batch.slice(at, 500).filter(pa.array(known, pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the model could learn from it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return predict_languages(documents, fit_language_model(documents)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
