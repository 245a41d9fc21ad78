"""A text quality classifier: a small convolutional network over bytes, in numpy.

The whole text is cut into overlapping chunks.  Learned filters slide over each chunk's
bytes and the strongest response of each is kept; the chunks' responses are averaged and a
small dense network turns them into the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.llm.samples import sample_per_label

CHUNK, STEP = 512, 448
WIDTH = 4  # bytes a filter sees


def chunks(text: str | bytes | None) -> np.ndarray:
    """The text's UTF-8 bytes in rows of CHUNK; the last row ends with the text, or is padded."""
    data = np.frombuffer(text if isinstance(text, bytes) else (text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None]
    starts = np.append(np.arange(0, len(data) - CHUNK, STEP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


@dataclass
class QualityModel:
    filters: np.ndarray  # WIDTH x 256 x filters
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def __post_init__(self):
        self.tables = None

    def pooled(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response in each chunk, and where it was."""
        if self.tables is None:  # responses to pairs of bytes, so that one look-up serves two
            self.tables = [(self.filters[i][:, None] + self.filters[i + 1][None]).reshape(65536, -1) for i in (0, 2)]
        best, where = np.empty((len(rows), self.filters.shape[2]), np.float32), []
        for i, row in enumerate(rows):
            pairs = row[:-1].astype(np.intp) << 8 | row[1:]
            response = self.tables[0].take(pairs[:-2], axis=0)
            response += self.tables[1].take(pairs[2:], axis=0)
            if places:
                where.append(response.argmax(axis=0))
            response.max(axis=0, out=best[i])
        return best, np.array(where) if places else None

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return inner, 1 / (1 + np.exp(-np.clip(inner @ self.out + self.out_bias, -30, 30)))

    def score(self, text: str | None) -> float:
        rows = chunks(text)
        total = sum(self.pooled(rows[i : i + 256])[0].sum(axis=0) for i in range(0, len(rows), 256))
        return float(self.combine(total / len(rows))[1])


def fit_network(texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, filters: int = 32, inner: int = 16, passes: int = 30, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Adam on the weighted logistic loss; a chunk's gradient flows back only to its strongest places."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        rng.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32), rng.normal(0, filters**-0.5, (filters, inner)), np.zeros(inner), rng.normal(0, inner**-0.5, inner), np.zeros(())
    )
    names = ("filters", "hidden", "hidden_bias", "out", "out_bias")
    first, second, step = ({n: np.zeros_like(getattr(model, n), np.float64) for n in names} for _ in range(2)), None, 0
    first, second = first
    for turn in range(passes if len(texts) else 0):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), 64):
            batch = order[start : start + 64]
            rows = np.concatenate([texts[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(texts[i]) for i in batch])
            share = 1 / np.bincount(owner)[owner][:, None]
            model.tables = None
            best, where = model.pooled(rows, places=True)
            pooled = np.zeros((len(batch), filters))
            np.add.at(pooled, owner, best * share)
            inside, score = model.combine(pooled)
            wrong = (score - labels[batch]) * weights[batch] / weights[batch].sum()
            into = np.outer(wrong, model.out) * (1 - inside**2)
            back = (into @ model.hidden.T)[owner] * share
            moved = np.zeros(model.filters.shape)
            for k in range(WIDTH):
                np.add.at(moved[k], (np.take_along_axis(rows, where + k, axis=1), np.arange(filters)), back)
            step += 1
            slope = {"filters": moved, "hidden": pooled.T @ into, "hidden_bias": into.sum(axis=0), "out": inside.T @ wrong, "out_bias": wrong.sum()}
            for n in names:
                first[n] = 0.9 * first[n] + 0.1 * slope[n]
                second[n] = 0.99 * second[n] + 0.01 * slope[n] ** 2
                change = rate * (1 - turn / passes) * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-8)
                setattr(model, n, (getattr(model, n) - change).astype(getattr(model, n).dtype))
    model.tables = None
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 800, seed: int = 5) -> QualityModel:
    """Learn the quality, 0 or 1, that ``labels`` (doc_id, quality) give ``docs``; null labels don't count.

    Uses about ``per_label`` texts of each label, each of them whole.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["order", "quality", "stands_for"]].assign(data=[(t or "").encode("utf-8", "replace") for t in batch["text"]])

    # Drawn from the labels alone and then bounded, so the texts stay where they are.
    sample = sample_per_label(labels.select("doc_id", "quality").where("quality is not null"), "quality", per_label, seed)
    sample = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("order", F.col("quality").cast("int"), "stands_for", "text")
    rows = sorted(sample.mapInPandas(encoded, "order long, quality int, stands_for double, data binary").collect())
    texts = [chunks(bytes(r["data"])) for r in rows]
    return fit_network(texts, np.array([r["quality"] for r in rows]), np.array([r["stands_for"] for r in rows]), seed=seed)


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The probability of good quality of each whole text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)
