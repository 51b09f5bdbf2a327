"""Rule-based quality filter with verdicts shared by all documents of a host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import Words, ngrams, row_sums, slices
from enrichkit.session import cut_lineage

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(hashes: np.ndarray, row: np.ndarray, rows: int, size: int = 3) -> np.ndarray:
    """Per row, the words that lie in a ``size``-word window found twice or more in the row."""
    grams, at = ngrams(hashes, row, size)
    grams = grams ^ (row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # windows of other rows are other windows
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    twice = np.zeros(len(grams), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(size):
        covered[at[twice] + k] = True
    return np.bincount(row[covered], minlength=rows)


def repeated_lines(text: str | None) -> int:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = (text or "").encode().split(b"\n")
    if len(lines) == 1:
        return 0
    lines = [x for x in lines if x.strip()]
    return len(lines) - len(set(lines))


def text_counts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """``doc_id, host`` and the word, symbol and repetition counts of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text = part.column("text")
            words = Words(text)
            data = words.data
            letters = ((data & 0xC0) != 0x80) & ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
            columns = [
                np.diff(words.first),
                row_sums(letters, words.offsets),
                row_sums(SYMBOLS[data], words.offsets),
                np.array([repeated_lines(t.as_py()) for t in text], dtype=np.int64),
                repeated_words(words.hashes(), words.row, len(text)),
            ]
            arrays = [part.column("doc_id"), part.column("host"), *(pa.array(c.astype(np.int64)) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "host", *COUNTS])

    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(host_column).cast("string").alias("host"), F.col(text_column).alias("text")
    )
    return rows.mapInArrow(run, "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS))


def host_failure_rates(checked: DataFrame) -> DataFrame:
    """``host, n_docs, n_failed, failure_rate`` with rates shrunk towards the corpus.

    ``checked(host, base_failed)`` is counted per host. The hosts' raw rates
    give a beta prior by the method of moments, and each host's rate becomes
    its posterior mean, so a host with few documents is judged by the corpus
    rather than by its own handful. When the hosts vary no more than chance
    would have it, the prior outweighs any host.
    """
    hosts = checked.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(rate).alias("between"),
        F.avg(1 / F.col("n_docs")).alias("noise"),
    )
    spread = F.col("mean") * (1 - F.col("mean"))
    excess = F.greatest(F.col("between") - spread * F.col("noise"), spread / 1e6)
    prior = moments.select("mean", F.when(spread > 0, F.greatest(spread / excess - 1, F.lit(1.0))).otherwise(1.0).alias("weight"))
    return hosts.join(F.broadcast(prior)).select(  # one row
        "host", "n_docs", "n_failed", ((F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))).alias("failure_rate")
    )


def quality_verdicts(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_failure_rate: float = 0.8,
) -> DataFrame:
    """Counts, the document's own verdict and the final one for every document.

    A document fails by itself (``base_failed``) with fewer than ``min_words``
    words or with more than ``max_repeat_percent`` percent of them in repeated
    three-word windows. One that passes is still dropped (``kept`` false) when
    its host's shrunk failure rate exceeds ``max_host_failure_rate``. Null and
    empty texts have no words and fail. Documents without a host form one
    group of their own. Repeated rows are counted and returned repeatedly.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    checked = cut_lineage(text_counts(documents, id_column, text_column, host_column).withColumn("base_failed", failed), "quality-counts")
    hosts = host_failure_rates(checked).select(F.col("host").alias("judged_host"), F.col("failure_rate").alias("host_failure_rate"))
    return checked.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left").select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & (F.col("host_failure_rate") <= max_host_failure_rate)).alias("kept"),
        "host_failure_rate",
    )
