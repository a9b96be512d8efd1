"""Language identification with a string kernel.

Two texts are as similar as the letter n-grams of one to four characters that
both contain: each n-gram counts once, however often it occurs (a presence
kernel over the blended spectrum), normalised by the texts' own n-gram counts.
N-grams are hashed into ``FEATURES`` cells.  A bounded sample of labelled texts
serves as training set and, in part, as Nystroem landmarks; one ridge regression
per language is fitted against all the others.  Because a kernel row is itself
a product with the landmarks' cells, landmarks and coefficients multiply into
one weight matrix, and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import in_text_batches

UNKNOWN = "und"
GRAM_SIZES = 4
FEATURES = 1 << 16
LETTERS = regex.compile(r"\p{M}*\p{L}[\p{L}\p{M}]*")
BLOCK_CHARS = 1 << 20
BATCH = 32
# Bounds of the labelled sample: texts per language, texts in all, and landmarks among them.
SAMPLE_PER_LANGUAGE = 250
SAMPLE_TEXTS = 2000
LANDMARKS = 160
RIDGE = 1e-2


def mark_grams(text: str | None, cells: np.ndarray) -> None:
    """Set the cells of all n-grams of the text's letters; other characters separate words."""
    words = LETTERS.findall((text or "").lower())
    if not words:
        return
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype="<u4")
    for start in range(0, len(letters), BLOCK_CHARS):
        block = letters[start:start + BLOCK_CHARS + GRAM_SIZES - 1]
        hashed = np.zeros(len(block) + 1, dtype=np.uint32)
        for size in range(1, GRAM_SIZES + 1):
            if len(block) < size:
                break
            hashed = hashed[:-1] * np.uint32(0x01000193) + block[size - 1:] + np.uint32(size)
            cells[(hashed * np.uint32(0x9E3779B1)) >> np.uint32(16)] = 1


def gram_matrix(texts: list[str | None]) -> np.ndarray:
    """One row of n-gram cells per text, scaled so that a product of two rows is their kernel."""
    cells = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(cells, texts):
        mark_grams(text, row)
    return _scaled(cells)


def _scaled(cells: np.ndarray) -> np.ndarray:
    return cells / np.sqrt(np.maximum(cells.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and one column of cell weights for each."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its score from 0 to 1.

        Texts that are null or have no letter are ``und`` with score 0, as is
        every text when nothing was learned.
        """
        names, scores = [], []
        for start in range(0, len(texts), BATCH):
            grams = gram_matrix(texts[start:start + BATCH])
            known = grams.any(axis=1) & bool(self.languages)
            fits = grams @ self.weights if self.languages else np.zeros((len(grams), 1))
            for ok, best, fit in zip(known, fits.argmax(axis=1), fits.max(axis=1)):
                names.append(self.languages[best] if ok else UNKNOWN)
                scores.append(float(min(max(fit, 0.0), 1.0)) if ok else 0.0)
        return names, scores


def fit(languages: list[str], packed: list[bytes]) -> LanguageModel:
    """Fit the ridge regressions on texts given as packed n-gram cells."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((FEATURES, 0), dtype=np.float32))

    def rows(some: list[bytes]) -> np.ndarray:
        bits = np.frombuffer(b"".join(some), dtype=np.uint8).reshape(len(some), -1)
        return _scaled(np.unpackbits(bits, axis=1).astype(np.float32))

    marks = rows(packed[:LANDMARKS])
    kernel = np.vstack([rows(packed[i:i + BATCH]) @ marks.T for i in range(0, len(packed), BATCH)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[:len(marks)])
    kept = values > 1e-6 * values.max()
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ nystroem
    targets = np.array([[float(language == name) for name in names] for language in languages])
    gram = features.T @ features + RIDGE * len(features) / len(names) * np.eye(features.shape[1])
    coefficients = nystroem @ np.linalg.solve(gram, features.T @ targets)
    return LanguageModel(names, (marks.T @ coefficients).astype(np.float32))


def _packed_cells(texts: pd.Series) -> pd.Series:
    def pack(text: str | None) -> bytes:
        cells = np.zeros(FEATURES, dtype=np.uint8)
        mark_grams(text, cells)
        return np.packbits(cells).tobytes()
    return texts.map(pack)


def train_language_model(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of distinct labelled texts, balanced over the languages.

    Rows without text or language are left out.  The sample takes texts with small
    hashes, one from each of ``SAMPLE_PER_LANGUAGE`` parts of a language, so it does not
    depend on how the table is stored; only their packed n-gram cells (8 KB each) reach the driver.
    """
    texts = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    chosen = (texts.select("language", F.xxhash64("text").alias("key"))
              .groupBy("language", F.pmod("key", F.lit(SAMPLE_PER_LANGUAGE)).alias("nth")).agg(F.min("key").alias("key"))
              .orderBy("nth", "language").limit(SAMPLE_TEXTS))
    sample = (texts.withColumn("key", F.xxhash64("text"))
              .join(F.broadcast(chosen), ["language", "key"])
              .groupBy("nth", "language").agg(F.min(F.struct("key", "text")).alias("first"))
              .select("nth", "language", F.pandas_udf(_packed_cells, "binary")("first.text").alias("cells"))
              .collect())
    sample.sort(key=lambda row: (row.nth, row.language))
    return fit([row.language for row in sample], [bytes(row.cells) for row in sample])


def language_of(text: Column, model: LanguageModel) -> Column:
    """The text's ``struct<language string, score double>`` under the model."""
    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"language": names, "score": scores})
    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of these names are replaced."""
    found = in_text_batches(docs).withColumn("lang_pred", language_of(F.col(text), model))
    return found.withColumns({"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")})
