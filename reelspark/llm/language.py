"""Language identification with a sparse linear model on character n-grams.

Features are TF-IDF weights of hashed n-grams of one to four letters, folded to
lower case. A multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule and an elastic net, which leaves most weights
at exactly zero, and a temperature fitted on other rows makes its probabilities
honest. Document frequencies cover all training documents; the fit itself takes a
bounded sample of labelled ones (``FIT_DOCUMENTS``).

A null text, or one without a letter, is ``und`` with score 0, and so is every
text if there is nothing to learn from. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelspark.llm.common import hashed_sample, read_table, slices
from reelspark.llm.shingles import mixed

ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 16
FIT_DOCUMENTS = 2000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
UNKNOWN = "und"


def _letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased letters, each run of others as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = (((codes >= 97) & (codes <= 122)) | (codes > 191)) & (codes != 215) & (codes != 247)
    if (codes > 591).any():  # beyond the Latin blocks, ask for each character
        points = np.unique(codes[codes > 591])
        is_letter = points[[chr(p).isalpha() for p in points]]
        letter &= (codes <= 591) | np.isin(codes, is_letter)
    letter |= (codes == 170) | (codes == 181) | (codes == 186)
    codes = np.where(letter, codes, 32).astype(np.uint32)
    return codes[letter | np.concatenate(([True], letter[:-1]))] if len(codes) else codes


def features(text: str | None) -> np.ndarray | None:
    """Buckets of all n-grams of a text; none without a letter."""
    codes = _letters(text).astype(np.uint64)
    if not (codes != 32).any():
        return None
    found, rolled = [], np.zeros(len(codes), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        rolled = rolled[:len(codes) - order + 1] * np.uint64(0x100000001B3) + codes[order - 1:]
        found.append(mixed(rolled + np.uint64(order)) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, seen, total = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, bool), 0
    for batch in slices(batches):
        for text in batch["text"]:
            buckets = features(text)
            if buckets is not None:
                seen[buckets] = True
                counts += seen
                seen[:] = False
                total += 1
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": np.append(used, -1), "documents": np.append(counts[used], total)})


class LanguageModel:
    """The fitted weights; ``probabilities`` gives a row for each language."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self._z = np.zeros((len(idf), len(languages)))
        self._n = np.zeros_like(self._z)
        self.weights = np.zeros_like(self._z, np.float32)

    def vector(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Used buckets and their TF-IDF weights, of length one."""
        counts = np.bincount(buckets, minlength=len(self.idf))
        used = np.flatnonzero(counts)
        weights = counts[used] * self.idf[used]
        return used, weights / np.linalg.norm(weights)

    def logits(self, vector: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        used, x = vector
        return x @ self.weights[used]

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = np.exp((logits - logits.max(-1, keepdims=True)) / self.temperature)
        return scaled / scaled.sum(-1, keepdims=True)

    def learn(self, vector: tuple[np.ndarray, np.ndarray], language: int) -> None:
        """One follow-the-regularised-leader step."""
        used, x = vector
        z, n = self._z[used], self._n[used]
        w = np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
        p = self.probabilities(x @ w)
        p[language] -= 1
        g = x[:, None] * p
        self._z[used] = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) / ALPHA * w
        self._n[used] = n + g * g

    def finish(self, held: list[tuple]) -> None:
        """Take over the weights and fit the temperature on rows not learned from."""
        z, n = self._z, self._n
        self.weights = np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / (
            (BETA + np.sqrt(n)) / ALPHA + L2)).astype(np.float32)
        if not held:
            return
        logits, right = np.array([self.logits(v) for v, _ in held]), np.array([y for _, y in held])
        losses = {}
        for self.temperature in np.geomspace(0.05, 5, 60):
            losses[self.temperature] = -np.log(self.probabilities(logits)[range(len(right)), right] + 1e-12).mean()
        self.temperature = min(losses, key=losses.get)


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit on rows of (doc_id, text, lang); none if no row has a language and a letter."""
    labelled = labelled.filter("lang is not null")
    counts = labelled.select("text").mapInPandas(_document_frequencies, "bucket long, documents long").groupBy(
        "bucket").agg(F.sum("documents").alias("documents")).toPandas()  # one row a bucket at most
    total = int(counts.loc[counts["bucket"] < 0, "documents"].sum())
    if not total:
        return None
    known = counts[counts["bucket"] >= 0]
    idf = np.full(1 << BUCKET_BITS, np.log(1.0 + total))
    idf[known["bucket"]] = np.log((1 + total) / (1 + known["documents"])) + 0.1
    sample = hashed_sample(labelled.select("doc_id", "lang", "text"), "doc_id", "text", FIT_DOCUMENTS).toPandas()
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(languages, idf)
    rows = [(model.vector(buckets), languages.index(y)) for t, y in zip(sample["text"], sample["lang"])
            if (buckets := features(t)) is not None]
    held, learned = rows[::5] if len(rows) > 50 else [], [r for i, r in enumerate(rows) if len(rows) <= 50 or i % 5]
    for _ in range(EPOCHS):
        for vector, language in learned:
            model.learn(vector, language)
    model.finish(held)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per row of ``docs``: (doc_id, lang_pred, score), from the text alone."""
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    share = (model.languages, model.idf.astype(np.float32), model.weights, model.temperature)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = LanguageModel(share[0], share[1])
        fitted.weights, fitted.temperature = share[2], share[3]
        for batch in slices(batches):
            names, scores = [], []
            for text in batch["text"]:
                buckets = features(text)
                p = None if buckets is None else fitted.probabilities(fitted.logits(fitted.vector(buckets)))
                names.append(UNKNOWN if p is None else fitted.languages[p.argmax()])
                scores.append(0.0 if p is None else float(p.max()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, by id, is held out from learning."""
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, fit_language_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
