"""Learned text quality: random-indexing word vectors under a small neural network.

Every word of the sample gets a vector that sums the fixed sparse random
vectors of the words around it.  A document is the mean of its words' vectors;
a two-layer network turns it into a probability, which a temperature fitted on
rows kept aside makes honest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.session import ship_code

WIDTH = 32
_WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def words(text: str) -> list[str]:
    """Runs of letters, digits and marks; capitals and repetitions add words of their own."""
    found = []
    before = None
    for word in _WORD.findall(text):
        low = word.lower()
        found.append(low)
        if word == before:
            found.append("<again>")
        if len(word) > 1 and word.isupper():
            found.append("<capitals>")
        before = word
    return found


def _random_vector(word: str) -> np.ndarray:
    vector, seed = np.zeros(WIDTH, dtype=np.float32), xxh64_intdigest(word.encode("utf-8", "replace"))
    for k in range(4):
        vector[seed >> 8 * k & WIDTH - 1] += 1 if seed >> 40 + k & 1 else -1
    return vector


@dataclass
class QualityModel:
    """Word numbers and vectors, the network's weights and its temperature."""

    numbers: dict[str, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def features(self, text: str | None) -> np.ndarray:
        """Mean vector, share of unknown words, share of distinct words and logarithmic length."""
        found = words(text or "")
        if not found:
            return np.zeros(WIDTH + 3, dtype=np.float32)
        at = np.fromiter(map(self.numbers.get, found, (0 for _ in found)), dtype=np.int64, count=len(found))
        uses = np.bincount(at, minlength=1)
        used = np.flatnonzero(uses)
        mean = uses[used] @ self.vectors[used] / len(at)
        return np.append(mean, [uses[0] / len(at), len(set(found)) / len(at), np.log1p(len(at)) / 10]).astype(np.float32)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(rows @ w1 + b1, 0) @ w2 + b2

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -30, 30)))


def _word_vectors(texts: list[str], least: int = 3) -> tuple[dict[str, int], np.ndarray]:
    """Numbers from 1 for words in at least ``least`` places, and their context vectors; 0 is any other word."""
    split = [words(t) for t in texts]
    counts = Counter(w for s in split for w in s)
    numbers = {w: i for i, w in enumerate(sorted(w for w, n in counts.items() if n >= least), 1)}
    index = np.array([np.zeros(WIDTH, dtype=np.float32), *map(_random_vector, numbers)])
    line = np.array([i for s in split for i in [*(numbers.get(w, 0) for w in s), 0, 0]], dtype=np.int64)
    vectors = index.copy()
    for shift in (1, 2):
        for a, b in ((line[:-shift], line[shift:]), (line[shift:], line[:-shift])):
            for k in range(WIDTH):
                vectors[:, k] += np.bincount(a, weights=index[b, k], minlength=len(index)).astype(np.float32)
    vectors[0] = 0
    return numbers, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def fit_quality_model(texts: list[str], good: list[int], hidden: int = 24, passes: int = 80, seed: int = 7) -> QualityModel:
    """Fit vectors, network and temperature; one row in five is kept aside for the temperature.

    Without both labels the model gives everything the share of good rows, or 0.5 if there are no rows.
    """
    rng = np.random.default_rng(seed)
    numbers, vectors = _word_vectors(texts) if texts else ({}, np.zeros((1, WIDTH), dtype=np.float32))
    inputs = WIDTH + 3
    layers = [rng.normal(0, (2 / inputs) ** 0.5, (inputs, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(())]
    model = QualityModel(numbers, vectors, layers)
    y = np.array(good, dtype=np.float64)
    if len(set(good)) < 2:
        layers[2][:] = 0
        layers[3] = np.array(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        return model
    x = np.array([model.features(t) for t in texts], dtype=np.float64)
    aside = np.arange(len(x)) % 5 == 4
    train, moments, step = np.flatnonzero(~aside), [[np.zeros_like(w), np.zeros_like(w)] for w in layers], 0
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            a, t = x[batch], y[batch]
            h = np.maximum(a @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30))) - t) / len(batch)
            back = np.outer(error, layers[2]) * (h > 0)
            step += 1
            for k, slope in enumerate((a.T @ back + 1e-4 * layers[0], back.sum(axis=0), h.T @ error + 1e-4 * layers[2], error.sum())):
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                layers[k] = layers[k] - 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if aside.any():
        raw, t = model.logits(x[aside]), y[aside]
        heats = np.geomspace(0.25, 8, 41)
        model.temperature = float(heats[np.argmin([np.logaddexp(0, np.where(t == 1, -raw, raw) / h).mean() for h in heats])])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, sample_chars: int = 20_000) -> QualityModel:
    """Fit the model on the texts of at most ``sample_rows`` rows of ``labels`` (doc_id, quality 0 or 1) that a hash picks.

    At most ``sample_chars`` characters of each are learned from, and equal texts once.
    """
    picked = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", F.substring(F.coalesce("text", F.lit("")), 1, sample_chars).alias("text")).join(
        F.broadcast(picked), "doc_id").select("text", "quality").distinct().limit(2 * sample_rows).collect()
    known = {r["text"]: r["quality"] for r in sorted(rows)}
    # short texts are rare among labelled ones, so an excerpt of each text is learned from too
    for text, quality in list(known.items()):
        words_of = text.split()
        start = len(words_of) // 3
        known.setdefault(" ".join(words_of[start:start + 3 + len(text) % 8]), quality)
    return fit_quality_model(list(known), list(known.values()))


def quality_column(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is good; null texts count as empty.  Whole texts are read."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [model.features(t.as_py()) for t in texts]
            yield pa.array(model.score(np.array(rows)) if rows else [], pa.float64())

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` to ``docs`` (doc_id, text), learned from ``labels`` (doc_id, quality) of some of them.

    All rows and columns are kept; an existing column ``score`` is replaced.
    """
    ship_code(docs.sparkSession)
    return docs.withColumn("score", quality_column(F.col("text"), learn_quality(docs, labels)))
