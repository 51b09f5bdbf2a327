"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import NOT_WORDLIKE, Words, ngrams, slices

#: Labelled rows that the model is fitted on at most.
MAX_ROWS = 20_000

#: Features are hashed to this many bits, which bounds the weights to 8 MB.
FEATURE_BITS = 20


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights of hashed features, small enough to travel with every task."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, np.float32)
        out[self.features] = self.weights
        return out


def features(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``row, feature`` of every word, word pair and pair with one word between, without case and ASCII punctuation."""
    words = Words(text, lower=True, between=NOT_WORDLIKE)
    hashes = words.hashes()
    shift = np.uint64(64 - FEATURE_BITS)
    for size, gap in ((1, 0), (2, 0), (2, 1)):
        grams, at = ngrams(hashes, words.row, size, gap)
        yield words.row[at], (grams >> shift).astype(np.int64)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float, beta: float, l1: float, l2: float, epochs: int) -> SparseModel:
    """Follow the regularized leader: each feature has its own learning rate, and L1 keeps rare ones at zero."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias_z = bias_n = 0.0

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for at, label in zip(examples, labels, strict=True):
            w, bias = weights(at), -bias_z / ((beta + bias_n**0.5) / alpha)
            gradient = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            square = gradient * gradient
            root = np.sqrt(n[at])
            z[at] += gradient - (np.sqrt(n[at] + square) - root) / alpha * w
            n[at] += square
            bias_z += gradient - ((bias_n + square) ** 0.5 - bias_n**0.5) / alpha * bias
            bias_n += square
    kept = np.flatnonzero(np.abs(z) > l1)
    return SparseModel(kept, weights(kept), float(-bias_z / ((beta + bias_n**0.5) / alpha)))


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` of the rows, chosen by a hash of all their columns."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(*[F.col(f"`{name}`") for name in rows.columns]), F.lit(1_000_000)) < share * 1_000_000)


def train_toxicity(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = MAX_ROWS,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 10.0,
    l2: float = 1.0,
    epochs: int = 5,
    min_documents: int = 4,
) -> SparseModel:
    """Fit the model on at most about ``max_rows`` labelled rows, chosen by a hash of all
    their columns; with an id among these, copies of one text are drawn apart.

    Features are extracted where the rows lie; one task then walks the
    bounded sample, leaving out features of fewer than ``min_documents``. Rows without a label are left out. With no rows the model
    gives every text a score of one half.
    """
    drawn = F.xxhash64(*[F.col(f"`{name}`") for name in labelled.columns], F.lit(7)).alias("place")
    rows = labelled.where(F.col(label_column).isNotNull()).select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"), drawn)
    share = min(1.0, max_rows / max(1, rows.count()))
    sample = rows.where(F.pmod("place", F.lit(1_000_000)) < share * 1_000_000)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, feature = map(np.concatenate, zip(*features(part.column("text")), strict=True))
            pairs = np.unique((row << FEATURE_BITS) | feature)
            first = np.searchsorted(pairs, np.arange(len(part) + 1) << FEATURE_BITS)
            found = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("label"), found], ["place", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            examples += [np.array(x.values) for x in batch.column("features")]
            labels += batch.column("label").to_pylist()
        if examples:
            seen = np.bincount(np.concatenate(examples), minlength=1 << FEATURE_BITS)
            examples = [x[seen[x] >= min_documents] for x in examples]
            model = ftrl(examples, np.array(labels), alpha, beta, l1, l2, epochs)
            at = np.append(model.features, -1)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(model.weights, model.bias))], ["feature", "weight"])

    extracted = sample.mapInArrow(extract, "place long, label int, features array<int>")
    fitted = extracted.repartition(1).sortWithinPartitions("place").mapInArrow(fit, "feature long, weight double").toPandas()
    weights = fitted[fitted.feature >= 0]
    return SparseModel(weights.feature.to_numpy(), weights.weight.to_numpy(), float(fitted.weight[fitted.feature < 0].sum()))


def toxicity_scores(documents: DataFrame, model: SparseModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` of every whole text; the score is a probability.

    A feature counts once however often a text repeats it. Null and empty
    texts get the model's bias. Repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = model.dense()
        known = dense != 0
        for part in slices(batches):
            found = [(row[hit] << FEATURE_BITS) | feature[hit] for row, feature in features(part.column("text")) for hit in [known[feature]]]
            pairs = np.unique(np.concatenate(found))
            logits = np.bincount(pairs >> FEATURE_BITS, dense[pairs & ((1 << FEATURE_BITS) - 1)], minlength=len(part)) + model.bias
            score = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
