"""Quality scores of documents by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label.  Every passage is encoded; gated attention
learns which passages matter; the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.corpus import table
from cardwatch.llm.language import held_out
from cardwatch.llm.text import slices, utf8, words

PASSAGE_WORDS = 64
SAMPLE_LABELS = 6000  # labelled documents that the model is fitted on, at most about
THRESHOLD = 0.3

# Kinds of bytes whose sequence describes a passage: a-z, A-Z, 0-9, space, line end, stop, comma, other signs, beyond ASCII.
_KINDS = 9
_KIND = np.full(256, 7, np.uint8)
for _n, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), [32, 9], [10, 13], b".!?", b",;:"]):
    _KIND[list(_bytes)] = _n
_KIND[128:] = 8
FEATURES = _KINDS * _KINDS + 5


def passages(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages start. Every text has one at least.

    They are the shares of pairs of neighbouring kinds of bytes, of words that repeat the word before or the one
    before that, the mean length of words, and the number of words and bytes.
    """
    start, word, first = words(data, at)
    count = np.diff(first)
    n = np.maximum(-(-count // PASSAGE_WORDS), 1)
    bag = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(n)), n)
    within = np.arange(bag[-1]) - bag[text]
    begin = np.where(within == 0, at[text], np.append(start, len(data))[np.minimum(first[text] + within * PASSAGE_WORDS, len(start))])
    size = np.diff(begin, append=len(data))
    own = np.repeat(np.arange(bag[-1]), size)
    kind = _KIND[data].astype(np.int64)
    pair = kind * _KINDS + np.append(kind[1:], 3)[:len(kind)]
    shares = np.bincount(own * _KINDS ** 2 + pair, minlength=bag[-1] * _KINDS ** 2).reshape(-1, _KINDS ** 2) / np.maximum(size, 1)[:, None]
    of = own[start] if len(start) else start
    total = np.bincount(of, minlength=bag[-1])
    again = [np.bincount(of[lag:][(word[lag:] == word[:-lag]) & (of[lag:] == of[:-lag])], minlength=bag[-1]) / np.maximum(total, 1) for lag in (1, 2)]
    more = [*again, size / np.maximum(total, 1) / 10, np.log1p(total) / 4, np.log1p(size) / 6]
    return np.concatenate([np.sqrt(shares), np.stack(more, 1)], 1).astype(np.float32), bag


@dataclass
class AttentionModel:
    """Encoder (e), the two gates (v, u) with their attention weights (w), and the document's score (c)."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, features: int, hidden: int = 24, gate: int = 12, seed: int = 7) -> AttentionModel:
        r = np.random.default_rng(seed)
        shape = {"e": (features + 1, hidden), "v": (hidden, gate), "u": (hidden, gate), "w": (gate,), "c": (hidden + 1,)}
        return cls({k: r.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shape.items()})

    def run(self, x: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
        """Encodings, attention and score of every bag; none may be empty."""
        p, start, size = self.weights, bag[:-1], np.diff(bag)
        h = np.tanh(x @ p["e"][:-1] + p["e"][-1])
        v, u = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
        a = (v * u) @ p["w"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, start), size))
        a /= np.repeat(np.add.reduceat(a, start), size)
        z = np.add.reduceat(h * a[:, None], start)
        return {"h": h, "v": v, "u": u, "a": a, "z": z, "score": 1 / (1 + np.exp(-z @ p["c"][:-1] - p["c"][-1]))}

    def gradient(self, x: np.ndarray, bag: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss."""
        p, s, start, size = self.weights, self.run(x, bag), bag[:-1], np.diff(bag)
        d = (s["score"] - label) / len(label)
        dz = np.repeat(d[:, None] * p["c"][:-1], size, 0)
        da = (dz * s["h"]).sum(1)
        da = s["a"] * (da - np.repeat(np.add.reduceat(da * s["a"], start), size))
        dv = da[:, None] * p["w"] * s["u"] * (1 - s["v"] ** 2)
        du = da[:, None] * p["w"] * s["v"] * s["u"] * (1 - s["u"])
        dh = (dz * s["a"][:, None] + dv @ p["v"].T + du @ p["u"].T) * (1 - s["h"] ** 2)
        return {"e": np.vstack([x.T @ dh, dh.sum(0)]), "v": s["h"].T @ dv, "u": s["h"].T @ du,
                "w": (s["v"] * s["u"]).T @ da, "c": np.append(s["z"].T @ d, d.sum())}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 0.01) -> AttentionModel:
    """Train on bags of passage features with Adam; without any labels the model stays as it starts."""
    model, r = AttentionModel.new(FEATURES), np.random.default_rng(3)
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step = 0
    for _ in range(epochs):
        order = r.permutation(len(bags))
        for i in range(0, len(order), batch):
            own = order[i:i + batch]
            bag = np.concatenate([[0], np.cumsum([len(bags[j]) for j in own])])
            step += 1
            for k, g in model.gradient(np.concatenate([bags[j] for j in own]), bag, labels[own]).items():
                g = g + 1e-5 * model.weights[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                model.weights[k] = model.weights[k] - rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def learned_from(docs: DataFrame, labels: DataFrame, learn: Column, sample_labels: int = SAMPLE_LABELS) -> AttentionModel:
    """Fit a model on about ``sample_labels`` labelled documents among those that meet ``learn`` (a condition on doc_id)."""
    usable = labels.filter(learn & F.col("quality").isNotNull()).select("doc_id", "quality")
    share = min(1.0, sample_labels / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, bag = passages(*utf8(batch.column("text")))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": batch.column("quality").cast(pa.int32()),
                                   "x": pa.array([x[a:b].tobytes() for a, b in zip(bag[:-1], bag[1:])])})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(encode, "doc_id long, quality int, x binary").toPandas()
    rows = rows.sort_values("doc_id")
    return fit([np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["x"]], rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row. Null and empty texts are one passage without words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "score": pa.array(model.run(*passages(*utf8(batch.column("text"))))["score"])})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    model = learned_from(docs, table(spark, data_dir, "labels"), ~held_out(5, 0))
    return score_quality(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
