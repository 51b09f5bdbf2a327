"""Near-duplicate documents by SimHash fingerprints, joined on pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from enrichkit.llm.components import connected_components
from enrichkit.llm.text import slices
from enrichkit.session import cut_lineage

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased, and every run of ``shingle_words`` words, joined by
    one space, is hashed with XXH64 (seed 42); repeats count each time. A
    shorter text is one shingle, and a text without words gives zero. A bit is
    set if it is set in more than half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype="<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Masks that each leave out ``max_distance`` of the blocks, as signed longs.

    Two fingerprints that differ in at most ``max_distance`` bits differ in at
    most that many blocks, so at least one mask makes them equal.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [((1 << BITS) - 1) ^ sum(left_out) for left_out in combinations(parts, max_distance)]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def spanning_links(values: np.ndarray, max_distance: int) -> list[int]:
    """For each fingerprint of a block, the one through which it hangs on its cluster.

    Every pair's Hamming distance is checked, but only a spanning tree of the
    pairs within ``max_distance`` is returned; a cluster's first member names itself.
    """
    values = np.asarray(values, dtype=np.int64)
    parent, left = np.arange(len(values)), np.arange(len(values))
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        near = np.bitwise_count((values[left] ^ values[at]).view(np.uint64)) <= max_distance
        parent[left[near]] = at
        queue.extend(left[near].tolist())
        left = left[~near]
    return values[parent].tolist()


def near_duplicate_links(prints: DataFrame, max_distance: int = 2, blocks: int = 8) -> DataFrame:
    """``a, b`` fingerprints within ``max_distance`` bits, enough of them to connect every cluster.

    ``prints(fingerprint)`` holds each fingerprint once. Those in one block
    agree outside the blocks left out, so a block holds at most
    ``2 ** (64 * max_distance / blocks)`` of them whatever the data.
    """

    @F.pandas_udf(ArrayType(LongType()))
    def link(groups):
        return groups.map(lambda values: spanning_links(values, max_distance))

    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(max_distance, blocks)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits"))
    grouped = (
        keyed.groupBy("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    pairs = grouped.select("members", link("members").alias("parents")).select(F.explode(F.arrays_zip("members", "parents")).alias("p"))
    return pairs.select(F.col("p.members").alias("a"), F.col("p.parents").alias("b")).where("a != b")


def simhash_components(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    blocks: int = 8,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to, the
    document's own included. Empty and null texts have fingerprint zero and
    are linked like any other; rows with a null id are left out of
    ``component_id`` minima but returned. Repeated rows come back repeated.
    Copies share one fingerprint and are reduced to it before any join.
    """
    prints = cut_lineage(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    parts = connected_components(near_duplicate_links(distinct.select("fingerprint"), max_distance, blocks))
    roots = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = roots.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = roots.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
