"""Document quality from learned subword embeddings.

Words, pairs of neighbouring words and byte n-grams are hashed to vectors whose
average stands for the document; a softmax over it gives the score.  Vectors
and output weights are learned together by stochastic gradient descent on a
bounded sample.  The output is linear in the average, so for scoring every
n-gram needs only the one number that its vector adds to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.ngrams import byte_ngrams, labelled_sample, row_sums, word_ngrams
from crease.llm.text import PIECE_BYTES, pieces

SLOT_BITS = 17
SIZES = (3, 5)
WIDTH = 16


def _grams(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slots of all n-grams; each kind has a table of its own, one after the other."""
    kinds = [*word_ngrams(data, offsets, SLOT_BITS), *(byte_ngrams(data, offsets, n, SLOT_BITS) for n in SIZES)]
    return [(slots.astype(np.int64) + (k << SLOT_BITS), rows) for k, (slots, rows) in enumerate(kinds)]


class QualityModel(NamedTuple):
    """What each n-gram adds to the log odds of good quality, the odds of an average of nothing, and the weight of length."""

    parts: np.ndarray
    bias: float
    length: float


def _length(bytes_: np.ndarray) -> np.ndarray:
    return np.log1p(bytes_) / 8 - 1


def learn(texts: list[str], good: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.3, seed: int = 7) -> QualityModel:
    """Trains embeddings and output weights for two classes by gradient steps scaled per weight."""
    size = (2 + len(SIZES)) << SLOT_BITS
    rng = np.random.default_rng(seed)
    if not len(texts):
        return QualityModel(np.zeros(size, np.float32), 0.0, 0.0)
    rows, shares, lengths = [], [], []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        kinds = _grams(data, np.array([0, len(data)]))
        slots, counts = np.unique(np.concatenate([s for s, _ in kinds]), return_counts=True)
        rows.append(slots.astype(np.int32))
        shares.append((counts / max(counts.sum(), 1)).astype(np.float32))
        lengths.append(len(data))
    lengths = _length(np.array(lengths))
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (size, WIDTH)).astype(np.float32)
    output = rng.normal(0, 0.3, (WIDTH + 2, 2))
    seen, seen_output = np.full(size, 1e-6, np.float32), np.full(output.shape, 1e-6)
    truth = np.eye(2)[good.astype(int)]
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(order), batch):
            own = order[start : start + batch]
            slots, weights = np.concatenate([rows[i] for i in own]), np.concatenate([shares[i] for i in own])
            doc = np.repeat(np.arange(len(own)), [len(rows[i]) for i in own])
            edges = np.concatenate(([0], np.cumsum([len(rows[i]) for i in own])))
            average = np.column_stack((row_sums(vectors[slots] * weights[:, None], edges), lengths[own], np.ones(len(own))))
            logits = average @ output
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = (truth[own] - chance / chance.sum(1, keepdims=True)) / len(own)
            touched, place = np.unique(slots, return_inverse=True)
            pull = np.column_stack([np.bincount(place, weights * error[doc, c], len(touched)) for c in (0, 1)]) @ output[:WIDTH].T
            seen[touched] += (pull**2).mean(1)
            vectors[touched] += step * pull / np.sqrt(seen[touched])[:, None]
            change = average.T @ error
            seen_output += change**2
            output += step * change / np.sqrt(seen_output)
    odds = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ odds[:WIDTH]).astype(np.float32), float(odds[-1]), float(odds[-2]))


def scores(model: QualityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Chance of good quality of each row of a piece of text."""
    total, seen = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    for slots, rows in _grams(data, offsets):
        total += row_sums(model.parts[slots], rows)
        seen += np.diff(rows)
    odds = total / np.maximum(seen, 1) + model.bias + model.length * _length(np.diff(offsets))
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 700, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """(doc_id, score): how likely every whole text of `docs` is of good quality, from 0 to 1.

    The model is learned from at most `per_class` texts of each class that
    `labels` marks 1 or 0; null labels and texts teach nothing.  A null text scores
    as an empty one.  With nothing to learn from, every score is 0.5.
    """
    marked = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_good")).where("_good IN (0, 1)")
    chosen = labelled_sample(marked, "_good", per_class, id_col)
    taught = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col).orderBy(F.xxhash64(id_col), id_col).select("_text", "_good").toPandas()
    model = docs.sparkSession.sparkContext.broadcast(learn(taught["_text"].tolist(), taught["_good"].to_numpy()))
    del taught

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, "text", PIECE_BYTES // 4):
            yield pa.record_batch([rows.column("doc_id"), pa.array(scores(model.value, data, offsets))], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double")
