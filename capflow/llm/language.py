"""Language identification with string kernels.

Two texts are as alike as the set of character n-grams they share: the blended-spectrum
presence kernel, over all lengths from 2 to 4 bytes, is the number of shared n-grams over
the geometric mean of both counts.  The kernel matrix is approximated from landmark texts
(Nystroem), and one ridge regression per language is fitted on it.

A text's score is its row of kernel values times the coefficients.  Since the kernel is an
inner product of presence vectors, landmarks and coefficients are multiplied once after
fitting; a batch of texts is then scored with a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from capflow.llm.samples import sample_per_label

BUCKETS = 1 << 16
LENGTHS = (2, 3, 4)
BATCH = 64
UNKNOWN = "und"


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams the whole text has, ignoring case: BUCKETS flags."""
    found = np.zeros(BUCKETS, np.uint8)
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data), 1 << 20):
        part = data[start : start + (1 << 20) + LENGTHS[-1] - 1].astype(np.uint32)
        gram = part
        for n in LENGTHS:
            gram = (gram[:-1] << np.uint32(8)) | part[n - 1 :]
            found[(gram * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(16)] = 1
    return found


def normalized(flags: np.ndarray) -> np.ndarray:
    """Presence vectors of length one, so that their products are kernel values."""
    rows = flags.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    directions: np.ndarray  # BUCKETS x languages: landmarks times coefficients
    offsets: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and a score from 0 to 1.

        A text that is null or has no letter is ``und`` with score 0, as is every text if
        nothing was learned.
        """
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        for start in range(0, len(known), BATCH):
            rows = known[start : start + BATCH]
            values = normalized(np.stack([presence(texts[i]) for i in rows])) @ self.directions + self.offsets
            best = values.argmax(axis=1)
            names[rows] = np.array(self.languages, object)[best]
            scores[rows] = np.clip((values[np.arange(len(rows)), best] + 1) / 2, 0, 1)
        return names.tolist(), scores


def fit_kernel_ridge(flags: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Fit on packed presence flags; the first ``landmarks`` rows are the landmark texts."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    marks = normalized(np.unpackbits(flags[:landmarks], axis=1))
    kernel = np.concatenate([normalized(np.unpackbits(flags[i : i + BATCH], axis=1)) @ marks.T for i in range(0, len(flags), BATCH)]).astype(np.float64)
    wanted = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    offsets = wanted.mean(axis=0)
    own = kernel[: len(marks)]
    system = kernel.T @ kernel + ridge * own + 1e-6 * len(flags) * np.eye(len(marks))
    weights = np.linalg.solve(system, kernel.T @ (wanted - offsets))
    return LanguageModel(languages, marks.T @ weights.astype(np.float32), offsets)


def fit_languages(labelled: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 0.1, seed: int = 3) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang); null and blank texts and null languages don't count.

    Uses about ``per_language`` whole texts of each language.  The driver receives only
    their presence flags, 8 KB each.
    """
    usable = labelled.select("doc_id", "text", "lang").where(r"lang is not null and text rlike '\\p{L}'")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["order", "lang"]].assign(flags=[np.packbits(presence(t)).tobytes() for t in batch["text"]])

    sample = sample_per_label(usable, "lang", per_language, seed).select("order", "lang", "text")
    rows = sorted(sample.mapInPandas(pack, "order long, lang string, flags binary").collect())
    flags = np.frombuffer(b"".join(bytes(r["flags"]) for r in rows), np.uint8).reshape(-1, BUCKETS // 8)
    return fit_kernel_ridge(flags, [r["lang"] for r in rows], landmarks, ridge)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")
