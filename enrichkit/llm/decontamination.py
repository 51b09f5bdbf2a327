"""Benchmark items found in training documents, edited copies included.

The word n-grams of the items, whole and with a word left out, are the seeds
that join passages of documents to items; a Smith-Waterman alignment of words then scores each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import NOT_WORDLIKE, Words, ngrams, slices
from enrichkit.session import cut_lineage

#: The n-gram filter sent to every task has 2 ** FILTER_BITS bits (8 MB) however many items there are.
FILTER_BITS = 26
#: Bits in one bitmap of Spark's ``bitmap_construct_agg``.
BITMAP_BITS = 32_768

MATCH, MISMATCH, GAP = 2, -1, 1


def _list(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def seed_grams(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of successive words, and those with one word left out in the middle, which survive an edit there."""
    both = ngrams(hashes, row, size), ngrams(hashes, row, size, gap=1, lead=size // 2)
    return tuple(map(np.concatenate, zip(*(both if size > 1 else both[:1]), strict=True)))


def item_words(benchmark: DataFrame, id_column: str, text_column: str, seed_words: int) -> DataFrame:
    """``item_id, words, grams, size``: word hashes of each item and of its n-grams, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for i in range(len(part)):
                words = Words(part.column("text").slice(i, 1), lower=True, between=NOT_WORDLIKE)
                if len(words):
                    size = min(seed_words, len(words))
                    grams, _ = seed_grams(words.hashes(), words.row, size)
                    row = [[words.hashes().view(np.int64)], [grams.view(np.int64)], [size]]
                    yield pa.RecordBatch.from_arrays([part.column("item_id").slice(i, 1), *map(pa.array, row)], ["item_id", "words", "grams", "size"])

    rows = benchmark.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "item_id long, words array<long>, grams array<long>, size long")


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the filter for each n-gram."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (grams & mask).astype(np.int64), ((grams >> np.uint64(64 - FILTER_BITS)) & mask).astype(np.int64)


def gram_filter(items: DataFrame) -> np.ndarray:
    """A Bloom filter of all item n-grams as packed bits; only its bitmaps reach the driver."""
    gram = items.select(F.explode("grams").alias("gram"))
    low = F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    high = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    slot = gram.select(F.explode(F.array(low, high)).alias("slot"))
    maps = slot.groupBy(F.floor(F.col("slot") / BITMAP_BITS).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits")
    )
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in maps.toLocalIterator():
        at = row.part * (BITMAP_BITS // 8)
        out[at : at + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def seeded_passages(documents: DataFrame, bits: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """``doc_id, passage, words, grams``: stretches of documents that hold an n-gram of the filter.

    A document is cut every ``2 * reach`` words; a stretch with a hit is
    returned with ``reach`` words more on both sides, so that it holds the
    whole of any item of up to ``reach`` words around the hit.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, step = shared.value, 2 * reach
        present = lambda slot: (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1
        for part in slices(batches):
            words = Words(part.column("text"), lower=True, between=NOT_WORDLIKE)
            hashes, found, places = words.hashes(), [], []
            for size in sizes:
                grams, at = seed_grams(hashes, words.row, size)
                low, high = _slots(grams)
                hit = np.flatnonzero(present(low))
                hit = hit[present(high[hit]) > 0]
                found.append(grams[hit])
                places.append(at[hit])
            grams, at = np.concatenate(found), np.concatenate(places)
            if not len(at):
                continue
            row = words.row[at]
            passage = (at - words.first[row]) // step
            key, first, which = np.unique(row * (len(words) + 1) + passage, return_index=True, return_inverse=True)
            order = np.argsort(which, kind="stable")
            row, passage = row[first], passage[first]
            begin = np.maximum(words.first[row] + passage * step - reach, words.first[row])
            end = np.minimum(words.first[row] + (passage + 1) * step + reach, words.first[row + 1])
            lengths = end - begin
            offsets = np.concatenate(([0], np.cumsum(lengths)))
            inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - begin, lengths)
            counts = np.concatenate(([0], np.cumsum(np.bincount(which, minlength=len(key)))))
            columns = [pc.take(part.column("doc_id"), pa.array(row)), pa.array(passage), _list(hashes[inside].view(np.int64), offsets), _list(grams[order].view(np.int64), counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "passage", "words", "grams"])

    return documents.mapInArrow(run, "doc_id long, passage long, words array<long>, grams array<long>")


def may_reach(passage: np.ndarray, item: np.ndarray, min_similarity: float) -> bool:
    """Whether the passage holds enough of the item's words for this similarity, in whatever order."""
    return np.isin(item, passage).sum() >= min_similarity * len(item)


def smith_waterman(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """The best local alignment score of each pair of word sequences, as a share of the item's own."""
    width, height = max(map(len, passages)), max(map(len, items))
    text, item = np.full((len(passages), width), -1, np.int64), np.full((len(items), height), -2, np.int64)
    for i, (a, b) in enumerate(zip(passages, items, strict=True)):
        text[i, : len(a)], item[i, : len(b)] = a, b
    slope = GAP * np.arange(width, dtype=np.int32)
    above, best = np.zeros((len(passages), width + 1), np.int32), np.zeros(len(passages), np.int32)
    for k in range(height):
        here = above[:, :-1] + np.where(text == item[:, k : k + 1], np.int32(MATCH), np.int32(MISMATCH))
        np.maximum(here, above[:, 1:] - GAP, out=here)
        np.maximum(here, 0, out=here)
        above[:, 1:] = np.maximum.accumulate(here + slope, axis=1) - slope  # gaps in the item
        np.maximum(best, above.max(axis=1), out=best)
    return best / (MATCH * np.array([len(x) for x in items]))


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    seed_words: int = 4,
    min_similarity: float = 0.5,
) -> DataFrame:
    """``doc_id, item_id, similarity`` of every document that holds a copy of a benchmark item.

    The similarity is the alignment's score over that of a verbatim copy.
    Case and ASCII punctuation don't count. An edited copy is found if it
    keeps ``seed_words`` successive words of the item somewhere, not counting
    one changed word in their middle; so every third word may differ.
    Items and documents without words match nothing; repeated rows give one
    row for each pair of ids.
    """
    items = cut_lineage(item_words(benchmark, item_id_column, item_text_column, seed_words), "benchmark-words")
    shape = items.agg(F.max(F.size("words")).alias("longest"), F.collect_set("size").alias("sizes")).first()
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    reach = int(1.25 * (shape.longest or 0)) + 1
    passages = cut_lineage(seeded_passages(rows, gram_filter(items), sorted(shape.sizes) or [seed_words], reach), "seeded-passages")
    seeds = items.select("item_id", F.explode(F.array_distinct("grams")).alias("gram"))
    hits = passages.select("doc_id", "passage", F.explode(F.array_distinct("grams")).alias("gram")).join(seeds, "gram")
    pairs = hits.select("doc_id", "passage", "item_id").distinct()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                words, of = ([np.asarray(x.values) for x in part.column(c)] for c in ("words", "item_words"))
                able = [i for i in range(len(part)) if may_reach(words[i], of[i], min_similarity)]
                if not able:
                    continue
                part, words, of = part.take(pa.array(able)), [words[i] for i in able], [of[i] for i in able]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("item_id"), pa.array(smith_waterman(words, of))], ["doc_id", "item_id", "similarity"])

    named = items.select("item_id", F.col("words").alias("item_words"))
    to_align = pairs.join(passages.drop("grams"), ["doc_id", "passage"]).join(named, "item_id").select("doc_id", "item_id", "words", "item_words")
    scored = to_align.mapInArrow(align, "doc_id long, item_id long, similarity double")
    return scored.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
