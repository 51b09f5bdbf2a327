"""Token counts of whole texts under a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import RangeHash, Words, lower_ascii, row_sums, slices

#: Words whose token count a worker remembers, 16 bytes each.
REMEMBERED_WORDS = 4_000_000


@cache
def batch_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Token counts of a list of texts by the library that reads ``path``, one thread, nothing added."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def splits_at_spaces(path: str) -> bool:
    """Whether the tokenizer drops white space, so that no token depends on both sides of a space."""
    if path.endswith(".model"):
        return False
    count = batch_counter(path)
    return count([" \t\n\v\f\r", "a b", "a  \n b"]) == [0, *[sum(count(["a", "b"]))] * 2]


class WordCounts:
    """Token counts of words met so far, for tokenizers with safe boundaries at white space.

    A full stop or comma that closes a word is a token of its own, and ASCII
    letters are lower-cased where the tokenizer does so anyway, so each word
    is encoded once for all its forms. Words are known by their 64-bit hash.
    """

    def __init__(self, count: Callable[[list[str]], list[int]]):
        self._count = count
        self._lowers = count(["ABC xYz"]) == count(["abc xyz"])
        self._marks = np.zeros(256, np.int64)
        self._marks[[ord("."), ord(",")]] = count([".", ","])
        self._forget()

    def _forget(self) -> None:
        self._known, self._tokens = np.zeros(1, np.uint64), np.zeros(1, np.int64)

    def _learn(self, words: Words, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        new, at = np.unique(hashes, return_index=True)
        data = words.data.tobytes()
        tokens = self._count([data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        known = np.concatenate((self._known, new))
        order = np.argsort(known)
        self._known, self._tokens = known[order], np.concatenate((self._tokens, tokens))[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
        return at, self._known[at] != hashes

    def __call__(self, text: pa.Array) -> np.ndarray:
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        words = Words(text)
        if self._lowers and b"<|" not in words.data.tobytes():  # special strings are told apart by case
            words.data = lower_ascii(words.data)
        data, starts, ends = words.data, words.starts, words.ends
        last, before = data[ends - 1], data[np.maximum(ends - 2, 0)] | 32
        marks = np.where((ends - starts > 1) & (before >= ord("a")) & (before <= ord("z")), self._marks[last], 0)
        ends = ends - (marks > 0)
        hashes = RangeHash(data)(starts, ends)
        at, unseen = self._find(hashes)
        if unseen.any():
            self._learn(words, starts[unseen], ends[unseen], hashes[unseen])
            at, _ = self._find(hashes)
        return row_sums(self._tokens[at] + marks, words.first)


@cache
def word_counts(path: str) -> WordCounts:
    return WordCounts(batch_counter(path))


def count_tokens(text: pa.Array, path: str) -> np.ndarray:
    """Tokens of each whole text: by words where white space is a safe boundary, else as the library encodes it."""
    if splits_at_spaces(path):
        return word_counts(path)(text)
    return np.array(batch_counter(path)(pc.fill_null(text, "").to_pylist()), dtype=np.int64)


def token_counts(
    documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", max_tokens: int = 2048
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    Texts are encoded in batches of a bounded number of bytes and only their
    lengths leave the Python workers. Null and empty texts have no tokens.
    ``tokenizer_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text = pc.fill_null(part.column("text"), "")
            tokens = count_tokens(text, tokenizer_path)
            size = pc.cast(pc.binary_length(text), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), size, pa.array(tokens), pa.array(tokens > max_tokens)], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
