"""Language identification in two steps: the family, then the language within it.

Each step separates every two of its classes by a linear support vector
machine over hashed byte n-grams, and the class that wins most of them is
predicted.  Training uses a bounded sample; every text is then read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.ngrams import byte_ngrams, labelled_sample, row_sums
from crease.llm.text import PIECE_BYTES, pieces

UNKNOWN = "und"
SIZES = (2, 3, 4)
SLOT_BITS = 16

#: Languages by family, as ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}


@dataclass
class LanguageModel:
    """`pairs` lists (class, class, column of `weights`); a positive margin votes for the first."""

    families: dict[str, list[str]] = field(default_factory=dict)
    pairs: list[tuple[str, str, int]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1 << SLOT_BITS, 0), np.float32))
    biases: np.ndarray = field(default_factory=lambda: np.zeros(0))


def _slots(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for size in SIZES:
        yield byte_ngrams(data, offsets, size, SLOT_BITS)


def _machine(rows: np.ndarray, slots: np.ndarray, shares: np.ndarray, signs: np.ndarray, epochs: int) -> tuple[np.ndarray, float]:
    """A linear support vector machine: hinge loss by subgradient steps scaled per weight."""
    n, size = len(signs), 1 << SLOT_BITS
    w, bias, seen, seen_bias = np.zeros(size), 0.0, np.full(size, 1e-12), 1e-12
    balance = np.where(signs > 0, n / max((signs > 0).sum(), 1), n / max((signs < 0).sum(), 1)) / 2
    for _ in range(epochs):
        margin = np.bincount(rows, shares * w[slots], n) + bias
        pull = np.where(signs * margin < 1, signs * balance, 0.0) / n
        if not pull.any():
            break
        step = np.bincount(slots, shares * pull[rows], size) - 1e-9 * w
        seen += step**2
        seen_bias += pull.sum() ** 2
        w += 2.0 * step / np.sqrt(seen)
        bias += 0.05 * pull.sum() / np.sqrt(seen_bias)
    return w, bias


def learn(texts: list[str], langs: list[str], epochs: int = 40) -> LanguageModel:
    """Learns from texts with known languages; runs on the driver, so pass a bounded sample."""
    known = {lang: family for family, members in FAMILIES.items() for lang in members}
    family_of = {lang: known.get(lang, lang) for lang in sorted(set(langs))}
    families: dict[str, list[str]] = {}
    for lang, family in family_of.items():
        families.setdefault(family, []).append(lang)
    counted = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        slots, number = np.unique(np.concatenate([s for s, _ in _slots(data, np.array([0, len(data)]))]), return_counts=True)
        counted.append((slots.astype(np.int32), (number / max(number.sum(), 1)).astype(np.float32)))
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(s) for s, _ in counted])
    slots = np.concatenate([s for s, _ in counted] or [np.zeros(0, np.int32)])
    shares = np.concatenate([n for _, n in counted] or [np.zeros(0, np.float32)])
    del counted
    langs_, families_ = np.array(langs, object), np.array([family_of[x] for x in langs], object)
    pairs, weights, biases = [], [], []
    for classes, names in [(families_, list(families)), *((langs_, members) for members in families.values())]:
        for a, b in combinations(names, 2):
            part = (classes == a) | (classes == b)
            within = part[rows]
            place = np.cumsum(part) - 1
            w, bias = _machine(place[rows[within]], slots[within], shares[within], np.where(classes[part] == a, 1.0, -1.0), epochs)
            pairs.append((a, b, len(pairs)))
            weights.append(w)
            biases.append(bias)
    table = np.stack(weights, 1).astype(np.float32) if weights else np.zeros((1 << SLOT_BITS, 0), np.float32)
    return LanguageModel(families, pairs, table, np.array(biases))


def _winners(model: LanguageModel, names: list[str], level: list[tuple[str, str, int]], chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the class with the most pairwise wins and its mean chance over its pairs."""
    votes, sure = np.zeros((len(chance), len(names))), np.zeros((len(chance), len(names)))
    for a, b, k in level:
        for name, p in ((a, chance[:, k]), (b, 1 - chance[:, k])):
            votes[:, names.index(name)] += p > 0.5
            sure[:, names.index(name)] += p
    best = np.argmax(votes + sure / (len(names) + 1), 1)
    return best, sure[np.arange(len(best)), best] / (len(names) - 1) if len(names) > 1 else np.ones(len(best))


def classify(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(language, score) of each row of a piece of text."""
    n = len(offsets) - 1
    margin, seen = np.zeros((n, len(model.pairs))), np.zeros(n)
    for slots, rows in _slots(data, offsets):
        margin += row_sums(model.weights[slots], rows)
        seen += np.diff(rows)
    chance = 1 / (1 + np.exp(-2 * np.clip(margin / np.maximum(seen, 1)[:, None] + model.biases, -300, 300)))
    names = list(model.families)
    family, score = _winners(model, names, [p for p in model.pairs if p[0] in model.families and p[1] in model.families], chance)
    lang = np.empty(n, object)
    for k, members in enumerate(model.families.values()):
        own = family == k
        if own.any():
            level = [p for p in model.pairs if p[0] in members and p[1] in members]
            best, sure = _winners(model, members, level, chance[own])
            lang[own] = np.array(members, object)[best]
            score[own] *= sure
    return lang, score


def _learned(learn_from: DataFrame, per_class: int, id_col: str, text_col: str, lang_col: str) -> LanguageModel:
    taught = labelled_sample(learn_from.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.col(text_col), F.col(lang_col).alias("_lang")), "_lang", per_class, id_col).select(text_col, "_lang").toPandas()
    return learn(taught[text_col].tolist(), taught["_lang"].tolist())


def _predicted(model: LanguageModel, batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, language, score) for pieces of the batches, whose last column tells which texts have letters."""
    for rows, data, offsets in pieces(batches, text_col, PIECE_BYTES // 4):
        if model.families:
            lang, score = classify(model, data, offsets)
        else:
            lang, score = np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows)
        blank = ~rows.column(rows.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
        lang[blank], score[blank] = UNKNOWN, 0.0
        yield rows, lang, score


def _has_letters(text: Column) -> Column:
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, learn_from: DataFrame, per_class: int = 300, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(doc_id, lang_pred, score): the language of every whole text of `docs`.

    The model is learned from at most `per_class` texts of each language in
    `learn_from`; rows there with a null text or language teach nothing.  A
    text that is null or has no letter is `und` with score 0, and so is every
    text if there is nothing to learn from.  Each row is judged by itself,
    whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_learned(learn_from, per_class, id_col, text_col, lang_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lang, score in _predicted(shared.value, batches, "text"):
            yield pa.record_batch([rows.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), _has_letters(F.col(text_col)))
    return texts.mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")


def known_language_only(docs: DataFrame, learn_from: DataFrame, per_class: int = 300, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of `docs` in which a language is recognised, with all their columns.

    Rows are predicted as by `predict_languages` and dropped where they stand,
    without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_learned(learn_from, per_class, id_col, text_col, lang_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lang, _ in _predicted(shared.value, batches, text_col):
            yield rows.select(range(rows.num_columns - 1)).filter(pa.array(lang != UNKNOWN))

    return docs.select("*", _has_letters(F.col(text_col))).mapInArrow(run, docs.schema)
