"""Alignment of two tokenizers' tokens, and how firmly each pair of ids belongs together.

Both tokenizers cut the same bytes. All their tokens are sorted by start; a
group ends where a token starts at the greatest end reached so far, which is
where both tokenizers end a token, and within a group every further token
overlaps the latest token of the other kind.

Neither tokenizer looks across a single space between two printed characters,
so a chunk of documents is cut there and each distinct stretch is encoded and
aligned once. The chunks are written with their documents as lists of
stretches. Counts of id pairs are then summed over all chunks, joined back to
the pairs of each chunk, and added up per document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import buffer_of, row_sums, slices
from enrichkit.session import cut_lineage

#: Text bytes per chunk: the more, the fewer stretches are encoded again elsewhere.
CHUNK_BYTES = 4 << 20

#: Chunks per file of the table that keeps them. Each is a row of several MB, and a task holds a file's rows in memory.
CHUNKS_PER_FILE = 4

#: Stretches handed to a tokenizer as one text.
RUN = 256

SPACE = "▁"

#: Bytes that start a character which isn't white space (two-byte characters from U+00C0 on).
PRINTED = np.array([0x21 <= b <= 0x7E or 0xC3 <= b <= 0xDF for b in range(256)])


def byte_letters() -> dict[str, int]:
    """The letters of a byte-level vocabulary: printed Latin-1 characters stand for themselves, other bytes for U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class Coder:
    """A tokenizer file: ids of texts that begin with a space, and the bytes each id stands for.

    ``local`` says that no token depends on both sides of a space between printed characters.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            names = [model.id_to_piece(i) for i in range(len(model))]
            self.encode = lambda texts: model.encode([t[1:] for t in texts], num_threads=1)  # it puts the space back
            self.bytes = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
            self.local = not any(SPACE in p.lstrip(SPACE) for p in names)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = True
            letters = byte_letters()
            names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
            self.encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self.bytes = [bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names]
            cuts = tokenizer.pre_tokenizer and tokenizer.pre_tokenizer.pre_tokenize_str(" a, é b")
            self.local = bool(cuts) and {0, 3, 5} <= {span[0] for _, span in cuts}
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)

    def __len__(self) -> int:
        return len(self.bytes)


@cache
def load_coder(path: str) -> Coder:
    return Coder(path)


def align(starts: np.ndarray, ends: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of the tokens of two coders, ``kind`` 0 and 1, that cut the same bytes.

    Returns the group of every token, and the tokens of kind 0 and 1 of every overlap.
    """
    order = np.lexsort((kind, starts))
    start, second = starts[order], kind[order] == 1
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = start[1:] >= reached[:-1]
    at = np.arange(len(order))
    latest = [order[np.maximum.accumulate(np.where(second == of, at, 0))] for of in (False, True)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group, latest[0][~opens], latest[1][~opens]


def printed_ends(data: np.ndarray) -> np.ndarray:
    """Where a printed character ends: ASCII, or two bytes long from U+00C0 on."""
    printed = PRINTED[data]
    ends = printed & (data < 0x7F)
    ends[1:] |= (data[1:] >= 0x80) & (data[1:] < 0xC0) & printed[:-1] & (data[:-1] >= 0xC3)
    return ends


def stretches(column: pa.Array, cut: bool) -> tuple[pa.Array, np.ndarray]:
    """The texts of a column, cut at spaces between printed characters, and each row's first stretch."""
    data, offsets = buffer_of(column)
    begins = np.zeros(len(data), dtype=bool)
    if cut:
        begins[1:-1] = (data[1:-1] == 0x20) & printed_ends(data)[:-2] & PRINTED[data[2:]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(data))
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return parts, np.searchsorted(starts, offsets)


class AlignedStretches:
    """Distinct stretches of text, encoded by both coders and aligned.

    ``bad`` marks stretches whose bytes a coder changes; they have no tokens.
    """

    def __init__(self, coders: tuple[Coder, Coder], distinct: pa.Array):
        data, offsets = buffer_of(distinct)
        count = len(distinct)
        # a stretch that begins or ends unlike those in the middle of a text is encoded on its own
        mixes = np.full(count, all(c.local for c in coders)) & (np.diff(offsets) > 1)
        mixes[mixes] = PRINTED[data[offsets[:-1][mixes] + 1]] & printed_ends(data)[offsets[1:][mixes] - 1]
        cuts = np.flatnonzero(~(mixes[1:] & mixes[:-1])) + 1
        bounds = np.append(np.union1d(cuts, np.arange(0, count, RUN)), count)
        self.bad = np.zeros(count, dtype=bool)
        ids = self._encode(coders, data.tobytes(), offsets, bounds.tolist())
        lengths = np.where(self.bad, 0, np.diff(offsets))
        ends = np.concatenate([np.cumsum(c.lengths[i]) for c, i in zip(coders, ids, strict=True)])
        kind = np.repeat(np.array([0, 1], np.int8), [len(i) for i in ids])
        every = np.concatenate(ids)
        starts = ends - np.concatenate([c.lengths[i] for c, i in zip(coders, ids, strict=True)])
        group, first, second = align(starts, ends, kind)
        stretch = np.searchsorted(np.cumsum(lengths) - lengths, starts, side="right") - 1
        per = lambda which: np.bincount(which, minlength=count)
        self.n_a, self.n_b = per(stretch[kind == 0]), per(stretch[kind == 1])
        group_of = np.zeros(group.max(initial=-1) + 1, np.int64)
        group_of[group] = stretch
        self.n_groups, self.n_links = per(group_of), per(stretch[first])
        self.pairs = every[first].astype(np.int64) * len(coders[1]) + every[second]  # in the order of the text
        self.groups = self._written(every, kind, group, stretch, count)

    def _encode(self, coders: tuple[Coder, Coder], data: bytes, offsets: np.ndarray, bounds: list[int]) -> list[np.ndarray]:
        """Ids of both coders for the stretches from each bound to the next, joined to one text."""
        found = [[np.zeros(0, np.int32)], [np.zeros(0, np.int32)]]
        for at in range(0, len(bounds) - 1, 16):
            runs = list(pairwise(bounds[at : at + 17]))
            texts = [data[offsets[a] : offsets[b]] for a, b in runs]
            ids = [coder.encode([t.decode() for t in texts]) for coder in coders]
            for run, text, *both in zip(runs, texts, *ids, strict=True):
                if all(b"".join(map(c.bytes.__getitem__, i)) == text for c, i in zip(coders, both, strict=True)):
                    more = [np.array(i, np.int32) for i in both]
                elif run[1] - run[0] > 1:
                    more = self._encode(coders, data, offsets, list(range(run[0], run[1] + 1)))
                else:
                    self.bad[run[0]] = True
                    continue
                for k in (0, 1):
                    found[k].append(more[k])
        return [np.concatenate(f) for f in found]

    def _written(self, ids: np.ndarray, kind: np.ndarray, group: np.ndarray, stretch: np.ndarray, count: int) -> pa.Array:
        """Each stretch's groups as ``a1,a2|b1;``, ids in order."""
        order = np.lexsort((kind, group))
        group, kind, ids = group[order], kind[order], ids[order]
        mark = np.full(len(order), 2, np.int8)
        mark[:-1] = np.where(group[1:] != group[:-1], 2, np.where(kind[1:] != kind[:-1], 1, 0))
        names = pc.binary_join_element_wise(pa.array(ids).cast(pa.large_string()), pa.array([",", "|", ";"], pa.large_string()).take(pa.array(mark)), pa.scalar("", pa.large_string()))
        data, ends = buffer_of(names)
        offsets = ends[np.append(0, np.cumsum(np.bincount(stretch[order], minlength=count)))]
        return pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


#: Columns with a number per stretch or link, kept as the bytes of 32-bit integers: lists of millions take several times the memory.
PACKED = ("stretch", "links", "link")

CHUNK = pa.schema(
    [(name, pa.list_(pa.int64())) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_stretches")]
    + [("groups_sha256", pa.list_(pa.string()))]
    + [(name, pa.binary()) for name in PACKED]
    + [(name, pa.list_(pa.int64())) for name in ("pair", "pair_count")]
)
CHUNK_DDL = (
    "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, n_stretches array<long>, "
    "groups_sha256 array<string>, stretch binary, links binary, link binary, pair array<long>, pair_count array<long>"
)


def align_chunk(doc_id: pa.Array, text: pa.Array, coders: tuple[Coder, Coder]) -> pa.RecordBatch:
    """One row for a chunk of documents: what is known of each, its stretches, their links and the chunk's id pairs."""
    text = pc.fill_null(text, "")
    text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
    parts, first = stretches(text, all(c.local for c in coders))
    coded = parts.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    found = AlignedStretches(coders, coded.dictionary)
    whole = row_sums(found.bad[codes], first) == 0
    used = np.repeat(whole, np.diff(first))
    codes, first = codes[used], np.append(0, np.cumsum(np.where(whole, np.diff(first), 0)))
    digests = []
    for a, b in pairwise(first.tolist()):
        written, _ = buffer_of(found.groups.take(pa.array(codes[a:b])))
        digests.append(hashlib.sha256(written[:-1]).hexdigest() if b > a else "")
    pair, link = np.unique(found.pairs, return_inverse=True)
    occurrences = np.repeat(np.bincount(codes, minlength=len(found.bad)), found.n_links)
    counts = np.bincount(link, weights=occurrences, minlength=len(pair)).astype(np.int64)
    sums = [row_sums(n[codes], first) for n in (found.n_a, found.n_b, found.n_groups, found.n_links)]
    columns = [doc_id, *sums, np.diff(first), digests, *[n.astype(np.int32).tobytes() for n in (codes, found.n_links, link)], pair, counts]
    return pa.RecordBatch.from_arrays([pa.array([c], type=f.type) for c, f in zip(columns, CHUNK, strict=True)], schema=CHUNK)


def aligned_chunks(documents: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents aligned chunk by chunk, one row each, written once for the steps that follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = load_coder(path_a), load_coder(path_b)
        for part in slices(batches, most=CHUNK_BYTES):
            yield align_chunk(part.column("doc_id"), part.column("text"), coders)

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return cut_lineage(rows.mapInArrow(run, CHUNK_DDL).withColumn("chunk", F.monotonically_increasing_id()), "aligned-chunks", CHUNKS_PER_FILE)


def pair_counts(chunks: DataFrame, size_b: int) -> DataFrame:
    """``a, b, pair, count, best``: how many links hold each pair of ids, and whether b has no commoner partner.

    The greatest count of each b is sent to every task: at most ``size_b`` rows, the second vocabulary.
    """
    local = chunks.select(F.explode(F.arrays_zip("pair", "pair_count")).alias("p")).select("p.*")
    counts = cut_lineage(local.groupBy("pair").agg(F.sum("pair_count").alias("count")).withColumn("b", F.col("pair") % size_b), "id-pairs")
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    return counts.join(highest, "b").select(F.expr(f"pair div {size_b}").alias("a"), "b", "pair", "count", (F.col("count") == F.col("highest")).alias("best"))


RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def aligned_documents(documents: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers, and how common its links are.

    ``n_best`` counts links whose id pair is the commonest of its second id in
    the corpus; ``count_sum`` adds up the corpus-wide counts of all links.
    ``groups_sha256`` is the digest of the groups, written ``a1,a2|b1;a3|b2,b3``.
    A document has no tokens, and '' as digest, when its text is null or
    empty or when a tokenizer changes its bytes. Every row counts for itself,
    also when its id is null or that of another row.
    """
    chunks = aligned_chunks(documents, path_a, path_b, id_column, text_column)
    counts = pair_counts(chunks, len(load_coder(path_b)))
    wanted = chunks.select(F.col("chunk").alias("of"), F.posexplode("pair").alias("at", "pair"))
    known = wanted.join(counts, "pair").select("of", "at", "count", "best")

    def add_up(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
        row = {name: chunk.column(name)[0] for name in chunk.column_names}
        number = lambda name: np.frombuffer(row[name].as_buffer(), np.int32) if name in PACKED else row[name].values.to_numpy(zero_copy_only=False)
        order = np.argsort(pairs.column("at").to_numpy())
        links, codes = np.append(0, np.cumsum(number("links"), dtype=np.int64)), number("stretch")
        first = np.append(0, np.cumsum(number("n_stretches")))
        sums = []
        for name in ("best", "count"):
            values = pairs.column(name).to_numpy()[order].astype(np.int64)
            sums.append(row_sums(row_sums(values[number("link")], links)[codes], first))
        columns = [row[n].values for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [pa.array(s) for s in sums] + [row["groups_sha256"].values]
        return pa.table(columns, names=[c.split()[0] for c in RESULT.split(", ")])

    parts = chunks.drop("pair", "pair_count").groupBy("chunk")
    return parts.cogroup(known.groupBy("of")).applyInArrow(add_up, RESULT)
