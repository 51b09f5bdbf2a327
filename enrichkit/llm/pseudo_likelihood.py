"""Pseudo-likelihood of texts under a small bidirectional network trained on the corpus.

Every word is predicted from the words on both sides of it; the sum of the
log-probabilities scores a text. A word's probability is that of its class in
these surroundings times the word's share of all occurrences of the class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import NOT_WORDLIKE, Words, slices
from enrichkit.session import cut_lineage

#: Classes lie in GROUPS groups of MEMBERS each, predicted one after the other.
GROUPS = MEMBERS = 64
CLASSES = GROUPS * MEMBERS
#: All but the commonest words share SHARED classes by hash (a power of two); class CLASSES stands for a text's edge.
SHARED = 1024
COMMON = CLASSES - SHARED
WIDTH, HIDDEN = 2, 16
OFFSETS = [k for k in range(-WIDTH, WIDTH + 1) if k]
#: Weights sent in one row.
BLOCK = 8192


@dataclass
class Vocabulary:
    """Classes and shares of words; the counts of rarer words stay in a table of their own."""

    words: np.ndarray  # sorted hashes of the words counted most
    classes: np.ndarray  # the class of each
    shares: np.ndarray  # logarithm of each one's share of its class
    single: np.ndarray  # per shared class, the same for a word that occurs once

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> Vocabulary:
        """``totals`` has the occurrences of all words by the low bits of their hash."""
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        common = np.lexsort((words, -counts))[:COMMON]
        shared = (words & np.uint64(SHARED - 1)).astype(np.int64)
        totals = totals - np.bincount(shared[common], counts[common], SHARED) + 1  # one occurrence is left for words never counted
        classes, shares = COMMON + shared, np.log(counts / totals[shared])
        classes[common], shares[common] = np.arange(len(common)), 0
        return cls(words, classes, shares, -np.log(totals))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class and share of each word, and whether it was found; others count as occurring once."""
        shared = (hashes & np.uint64(SHARED - 1)).astype(np.int64)
        if not len(self.words):
            return COMMON + shared, self.single[shared], np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[at] == hashes
        return np.where(found, self.classes[at], COMMON + shared), np.where(found, self.shares[at], self.single[shared]), found


def _subtract_at(table: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """``np.subtract.at`` for rows, in less time."""
    order = np.argsort(at, kind="stable")
    rows = at[order]
    begins = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    table[rows[begins]] -= np.add.reduceat(values[order], begins, axis=0)


@dataclass
class WindowNetwork:
    """Embeddings per position around the blank, a tanh layer, and softmaxes over groups and their members."""

    embeddings: np.ndarray  # position, class, hidden
    group: np.ndarray  # hidden, group
    group_bias: np.ndarray
    gate: np.ndarray  # group, hidden: what of the hidden layer tells members of the group apart
    member: np.ndarray  # hidden, member
    member_bias: np.ndarray  # group, member

    @classmethod
    def start(cls) -> WindowNetwork:
        rng = np.random.default_rng(1)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        zeros = lambda *shape: np.zeros(shape, np.float32)
        return cls(draw(len(OFFSETS), CLASSES + 1, HIDDEN), draw(HIDDEN, GROUPS), zeros(GROUPS), draw(GROUPS, HIDDEN), draw(HIDDEN, MEMBERS), zeros(GROUPS, MEMBERS))

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in vars(self).values()])

    def with_weights(self, flat: np.ndarray) -> WindowNetwork:
        shapes = [w.shape for w in vars(self).values()]
        parts = np.split(flat.astype(np.float32), np.cumsum([np.prod(shape) for shape in shapes])[:-1])
        return WindowNetwork(*[part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)])

    def forward(self, context: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hidden layer, its gated form, and scores of groups and of the given group's members, for rows of context classes."""
        hidden = np.tanh(sum(self.embeddings[k][context[:, k]] for k in range(len(OFFSETS))))
        gated = hidden * self.gate[group]
        return hidden, gated, hidden @ self.group + self.group_bias, gated @ self.member + self.member_bias[group]

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        out, ones = np.empty(len(target)), np.ones(GROUPS, np.float32)
        for a in range(0, len(target), 1024):  # stays in the processor's cache
            group, member = np.divmod(target[a : a + 1024], MEMBERS)
            _, _, groups, members = self.forward(context[a : a + 1024], group)
            row = np.arange(len(group))
            own = groups[row, group] + members[row, member]
            out[a : a + 1024] = own - np.log(np.exp(groups, out=groups) @ ones) - np.log(np.exp(members, out=members) @ ones)
        return out

    def learn(self, context: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One gradient step on the mean negative log-likelihood."""
        group, member = np.divmod(target, MEMBERS)
        hidden, gated, groups, members = self.forward(context, group)
        for scores, own in ((groups, group), (members, member)):
            np.exp(scores, out=scores)
            scores /= scores.sum(axis=1, keepdims=True)
            scores[np.arange(len(own)), own] -= 1
            scores *= rate / len(own)
        to_gated = members @ self.member.T
        back = (groups @ self.group.T + to_gated * self.gate[group]) * (1 - hidden * hidden)
        self.group = np.clip(self.group - hidden.T @ groups, -4, 4)  # the limits keep the exponentials finite
        self.member = np.clip(self.member - gated.T @ members, -2, 2)
        self.group_bias -= groups.sum(axis=0)
        _subtract_at(self.member_bias, group, members)
        _subtract_at(self.gate, group, to_gated * hidden)
        np.clip(self.gate, -2, 2, out=self.gate)
        for k in range(len(OFFSETS)):
            _subtract_at(self.embeddings[k], context[:, k], back)


@dataclass
class TrainedNetwork:
    network: WindowNetwork
    vocabulary: Vocabulary
    rarer: DataFrame | None  # word, n: words that occur more than once but aren't in the vocabulary


def windows(target: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Classes around each word of its row; beyond the text's ends lies the edge class."""
    n = len(target)
    context = np.full((n, len(OFFSETS)), CLASSES, np.int64)
    for k, offset in enumerate(OFFSETS):
        a, b = max(0, -offset), n - max(0, offset)
        if a < b:
            same = row[a:b] == row[a + offset : b + offset]
            context[a:b, k] = np.where(same, target[a + offset : b + offset], CLASSES)
    return context


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n``: occurrences of every word of all documents, by its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(Words(p.column("text"), lower=True, between=NOT_WORDLIKE).hashes(), return_counts=True) for p in slices(iter([batch]))]
            if parts:
                words, which = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
                totals = np.bincount(which, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(totals)], ["word", "n"])

    return documents.select(F.col(text_column).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, most_words: int) -> tuple[Vocabulary, DataFrame | None]:
    """The vocabulary of up to ``most_words`` words, and the counts of other words that occur more than once."""
    totals = np.zeros(SHARED)
    for row in counts.groupBy(F.col("word").bitwiseAND(F.lit(SHARED - 1)).alias("low")).agg(F.sum("n").alias("n")).collect():
        totals[row.low] = row.n
    level, repeated = F.floor(F.log2("n") * 16), counts.where("n > 1")
    least, size, left_out = None, 0, False
    for row in sorted(repeated.groupBy(level.alias("level")).count().collect(), reverse=True):
        size += row["count"]
        if size > most_words:
            left_out = True
            break
        least = row.level
    top = repeated.where(level >= least if least is not None else F.lit(False)).toArrow()
    words, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    rarer = (repeated.where(level < least) if least is not None else repeated) if left_out else None
    return Vocabulary.of(words, n, totals), rarer


def train_network(documents: DataFrame, text_column: str = "text", batch_words: int = 512, rate: float = 8.0, most_words: int = 1 << 18) -> TrainedNetwork:
    """Train on every word of all documents.

    Each task trains a copy on its own part of the corpus, and the copies are
    averaged by the number of words they saw. An empty corpus leaves the
    starting weights. Up to ``most_words`` words are sent to all tasks with
    their counts; those of rarer words are joined when texts are scored.
    """
    vocabulary, rarer = build_vocabulary(cut_lineage(count_words(documents, text_column), "word-counts"), most_words)
    start = WindowNetwork.start()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = start.with_weights(start.flat()), 0
        rng = np.random.default_rng(2)
        for part in slices(batches):
            words = Words(part.column("text"), lower=True, between=NOT_WORDLIKE)
            target, _, _ = vocabulary.find(words.hashes())
            context, order = windows(target, words.row), rng.permutation(len(target))
            for a in range(0, len(order), batch_words):
                own = order[a : a + batch_words]
                network.learn(context[own], target[own], rate * len(own) / batch_words)
            seen += len(target)
        if seen:
            flat = network.flat()
            blocks = [flat[a : a + BLOCK] for a in range(0, len(flat), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.list_(pa.float32())), pa.array([seen] * len(blocks))], ["block", "weights", "seen"])

    def mean(copies: pa.Table) -> pa.Table:
        weights = np.stack(copies.column("weights").to_numpy())
        average = np.average(weights, axis=0, weights=copies.column("seen").to_numpy()).astype(np.float32)
        return pa.table({"block": copies.column("block")[:1], "weights": pa.array([average], pa.list_(pa.float32()))})

    copies = documents.select(F.col(text_column).alias("text")).mapInArrow(train, "block int, weights array<float>, seen long")
    blocks = sorted(copies.groupBy("block").applyInArrow(mean, "block int, weights array<float>").toArrow().to_pylist(), key=lambda row: row["block"])
    trained = start.with_weights(np.concatenate([row["weights"] for row in blocks])) if blocks else start
    return TrainedNetwork(trained, vocabulary, rarer)


def pseudo_likelihoods(documents: DataFrame, trained: TrainedNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every whole text.

    Words are taken without case and ASCII punctuation; one that the training
    texts lack counts as occurring once. A text without words has likelihood
    0 and a null mean. Repeated rows are scored each.
    """
    network, vocabulary, joins = trained.network, trained.vocabulary, trained.rarer is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"), lower=True, between=NOT_WORDLIKE)
            hashes = words.hashes()
            target, shares, found = vocabulary.find(hashes)
            each = network.log_probabilities(windows(target, words.row), target) + shares
            rare = np.flatnonzero(~found) if joins else np.zeros(0, np.int64)
            ends = np.searchsorted(rare, words.first).astype(np.int32)
            columns = [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.bincount(words.row, each, len(part))), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "log_likelihood", "rare"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    scored = rows.mapInArrow(run, "doc_id long, n_words long, log_likelihood double, rare array<long>")
    if joins:
        scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")  # written, so that both sides of the join agree on rows
        more = scored.select("row", F.explode("rare").alias("word")).join(trained.rarer, "word").groupBy("row").agg(F.sum(F.log("n")).alias("more"))
        scored = scored.join(more, "row", "left").withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("more", F.lit(0.0)))
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.select("doc_id", "n_words", "log_likelihood", mean.alias("mean_log_likelihood"))
