"""Removal of byte strings that an earlier document already holds, by prefix-free parsing.

A rolling hash picks triggers, so that every string of ``LENGTH`` bytes holds
one at a place that depends on its own bytes alone. Triggers cut documents
into overlapping phrases, and equal strings lie in phrases with equal
triggers. A phrase found whole in an earlier document settles all strings in
it at once, which is the rule in repetitive text. Only the strings of phrases
that share a trigger but differ elsewhere are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import RangeHash, buffer_of, slices
from enrichkit.session import cut_lineage

#: A repeat has at least so many bytes; a trigger is a stretch of TRIGGER bytes.
LENGTH, TRIGGER = 50, 24
#: Text bytes parsed at once, and those whose phrases are sent on together: both bound a task's memory.
SLICE, SENT = 1 << 19, 8 << 20
#: Stands for a null id; no id is smaller.
NO_ID = -(1 << 63)

PARCEL = "bucket int, keys array<long>, triggers array<int>, docs binary, places binary, settled_docs binary, settled_places binary"
MARK = "doc_id long, place int, kind byte"
#: What a mark says of a place: the phrase there is a repeat, may hold repeats, or one string there is a repeat.
PHRASE, DOUBTFUL, STRING = 0, 1, 2


def phrases(data: np.ndarray, offsets: np.ndarray, hashes: RangeHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last string start, and trigger hash, of the phrases of all rows.

    The trigger of a string is its stretch with the least hash, the leftmost
    of equals; successive strings with one trigger form a phrase.
    """
    rolling = hashes.rolling(TRIGGER)
    width = LENGTH - TRIGGER + 1
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - LENGTH + 1, 0)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = (rolling & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolling), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    starts = np.arange(total) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(total, dtype=bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    return starts[at], starts[np.append(at[1:], total) - 1], rolling[trigger[at]]


def _short(trigger: np.ndarray) -> np.ndarray:
    """Half of a trigger's hash: enough beside the whole hash of the bytes around it."""
    return (trigger >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _first_docs(keys: np.ndarray, triggers: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by trigger and key, and the least document of each entry's trigger and key, in that order."""
    order = np.lexsort((keys, triggers))
    if not len(keys):
        return order, docs
    key, trigger = keys[order], triggers[order]
    begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (trigger[1:] != trigger[:-1])))
    least = np.minimum.reduceat(docs[order], begins)
    return order, np.repeat(least, np.diff(np.append(begins, len(keys))))


def _steps(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sorted stretches as differences, which take far less room in a shuffle."""
    steps = np.diff(values, prepend=0)
    begins = begins[begins < len(values)]
    steps[begins] = values[begins]
    return steps


def _byte_places(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the numbers of stretches that end at ``ends[1:]``: each one's stretch begin, rank in it, and its length."""
    sizes = np.diff(ends)
    begin = np.repeat(ends[:-1], sizes)
    return begin, np.arange(ends[-1]) - begin, np.repeat(sizes, sizes)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each stretch as bytes, the lowest of all its numbers first, then the second ones, and so on.

    The high bytes of small numbers then are long runs of zeros, which a shuffle compresses to almost nothing.
    """
    width, (begin, rank, size) = values.itemsize, _byte_places(ends.astype(np.int64))
    out, parts = np.empty(len(values) * width, np.uint8), values.view(np.uint8).reshape(-1, width)
    for k in range(width):
        out[begin * width + k * size + rank] = parts[:, k]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(out)])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that ``_packed`` turned into bytes, and the ends of their stretches."""
    width = np.dtype(kind).itemsize
    data, offsets = buffer_of(column)
    ends = offsets // width
    begin, rank, size = _byte_places(ends)
    parts = np.empty((len(begin), width), np.uint8)
    for k in range(width):
        parts[:, k] = data[begin * width + k * size + rank]
    return parts.reshape(-1).view(kind), ends


def parcels(keys: np.ndarray, triggers: np.ndarray, bucket: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket in use, with the keys to be compared there.

    Of a key's documents only the first is sent; later ones are settled here
    and spread over the buckets by document, so a common string makes no
    bucket heavy.
    """
    order, least = _first_docs(keys, triggers, docs)
    settled = np.empty(len(keys), dtype=bool)
    settled[order] = docs[order] > least
    columns = []
    for chosen, where in ((~settled, bucket), (settled, docs % buckets)):
        own = np.flatnonzero(chosen)
        own = own[np.lexsort((docs[own], where[own]))]
        ends = np.searchsorted(where[own], np.arange(buckets + 1)).astype(np.int32)
        hashes = [keys[own].view(np.int64), triggers[own]] if len(columns) == 0 else []
        columns += [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in hashes]
        columns += [_packed(v, ends) for v in (_steps(docs[own], ends), places[own].astype(np.int32))]
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *columns], ["bucket", "keys", "triggers", "docs", "places", "settled_docs", "settled_places"])
    used = np.bincount(np.where(settled, docs % buckets, bucket), minlength=buckets) > 0
    return rows.filter(pa.array(used))


def _hashes(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[np.asarray(c.flatten()) for c in table.column(name).chunks]])


def _places(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int32), *[_unpacked(c, np.int32)[0] for c in table.column(name).chunks]])


def _docs(table: pa.Table, name: str) -> np.ndarray:
    """The documents that ``_steps`` turned into differences, of all rows."""
    found = [np.zeros(0, np.int64)]
    for chunk in table.column(name).chunks:
        steps, ends = _unpacked(chunk, np.int64)
        sums = np.cumsum(np.append(0, steps))
        found.append(sums[1:] - np.repeat(sums[ends[:-1]], np.diff(ends)))
    return np.concatenate(found)


def _marks(*groups: tuple[np.ndarray, np.ndarray, int]) -> pa.Table:
    docs, places = (np.concatenate([g[k] for g in groups]) for k in (0, 1))
    kind = np.repeat(np.array([g[2] for g in groups], np.int8), [len(g[0]) for g in groups])
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "place": pa.array(places, pa.int32()), "kind": pa.array(kind, pa.int8())})


def _compared(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents, places and triggers of one bucket by trigger and key, and the first document with the same bytes."""
    triggers, docs = _hashes(table, "triggers", np.int32), _docs(table, "docs")
    order, least = _first_docs(_hashes(table, "keys", np.int64), triggers, docs)
    return docs[order], _places(table, "places")[order], triggers[order], least


def judge_phrases(table: pa.Table) -> pa.Table:
    """Marks for the phrases of one bucket."""
    docs, places, trigger, least = _compared(table)
    repeated = docs > least
    doubtful = np.zeros(len(docs), dtype=bool)
    if len(docs):
        opens = np.flatnonzero(np.append(True, trigger[1:] != trigger[:-1]))
        sizes = np.diff(np.append(opens, len(docs)))
        several = np.minimum.reduceat(least, opens) < np.maximum.reduceat(least, opens)  # phrases first seen in different documents
        doubtful = np.repeat(several, sizes) & ~repeated
    settled = (_docs(table, "settled_docs"), _places(table, "settled_places"), PHRASE)
    return _marks((docs[repeated], places[repeated], PHRASE), (docs[doubtful], places[doubtful], DOUBTFUL), settled)


def judge_strings(table: pa.Table) -> pa.Table:
    """Marks for the strings of one bucket that an earlier document holds."""
    docs, places, _, least = _compared(table)
    repeated = docs > least
    return _marks((docs[repeated], places[repeated], STRING), (_docs(table, "settled_docs"), _places(table, "settled_places"), STRING))


def _placed_phrases(text: pa.Table, marks: pa.Table):
    """The texts that have marks, their phrases, and each mark's row and place in their bytes."""
    ids, marked = text.column("doc_id").to_numpy(), marks.column("doc_id").to_numpy()
    text = text.filter(pa.array(np.isin(ids, marked))).combine_chunks()
    column = text.column("text")
    column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
    data, offsets = buffer_of(column)
    ids = text.column("doc_id").to_numpy()
    by_id = np.argsort(ids, kind="stable")
    first, last = (np.searchsorted(ids[by_id], marked, side) for side in ("left", "right"))
    mark = np.repeat(np.arange(len(marked)), last - first)  # a repeated row gets the marks of its id
    row = by_id[np.arange(len(mark)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[mark]]
    return text, data, offsets, marks.column("kind").to_numpy()[mark], row, offsets[row] + marks.column("place").to_numpy()[mark]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_bytes: int = 2 << 20) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    ``kept`` has the bytes that remain once every byte is removed that lies
    in a string of 50 bytes which also starts in a document with a smaller
    id; they may cut through a character. Matches don't cross documents, null
    texts count as empty, and repeated rows with one id as one document. So do
    rows without an id, as the first document of all.
    Documents are handled in groups of about ``part_bytes`` of text, and the
    phrases of twice as much text are compared at once, whatever the number
    of shuffle partitions.
    """
    doc_id = F.col(id_column).cast("long")
    rows = documents.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), doc_id.isNull().alias("no_id"))
    parts = (rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // part_bytes + 1
    buckets = parts // 2 + 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def sent() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            found.clear()  # the copies are large
            return parcels(*columns, buckets)

        for part in slices(batches, most=SLICE):
            data, offsets = buffer_of(part.column("text"))
            hashes = RangeHash(data)
            first, last, trigger = phrases(data, offsets, hashes)
            row = np.searchsorted(offsets, first, side="right") - 1
            found.append((hashes(first, last + LENGTH), _short(trigger), (trigger % np.uint64(buckets)).astype(np.int32), part.column("doc_id").to_numpy()[row], (first - offsets[row]).astype(np.int32)))
            held += len(data)
            if held >= SENT:
                yield sent()
                held = 0
        if found:
            yield sent()

    def strings(text: pa.Table, marks: pa.Table) -> pa.Table:
        text, data, offsets, _, row, place = _placed_phrases(text, marks)
        hashes = RangeHash(data)
        first, last, trigger = phrases(data, offsets, hashes)
        at = np.searchsorted(first, place)
        starts = _ranges(first[at], last[at] + 1)
        row, trigger = (np.repeat(x, last[at] + 1 - first[at]) for x in (row, _short(trigger[at])))
        keys = hashes(starts, starts + LENGTH)
        docs = text.column("doc_id").to_numpy()[row]
        return pa.Table.from_batches([parcels(keys, trigger, (keys % np.uint64(buckets)).astype(np.int64), docs, starts - offsets[row], buckets)])

    def remove(text: pa.Table, marks: pa.Table) -> pa.Table:
        marked, data, offsets, kind, row, place = _placed_phrases(text, marks)
        first, last, _ = phrases(data, offsets, RangeHash(data))
        end = place + LENGTH
        whole = kind == PHRASE
        end[whole] = last[np.searchsorted(first, place[whole])] + LENGTH
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, place, 1)
        np.add.at(edges, end, -1)
        gone = np.cumsum(edges[:-1]) > 0
        out = []
        cut = {}
        for i, doc_id in enumerate(marked.column("doc_id").to_pylist()):
            own = gone[offsets[i] : offsets[i + 1]]
            runs = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
            cut[doc_id] = (int(own.sum()), runs, data[offsets[i] : offsets[i + 1]][~own].tobytes())
        for doc_id, body, no_id in zip(*(text.column(c).to_pylist() for c in ("doc_id", "text", "no_id")), strict=True):
            whole_text = body.encode()
            removed, runs, kept = cut.get(doc_id, (0, 0, whole_text))
            out.append((None if no_id else doc_id, len(whole_text), removed, runs, kept))
        return pa.table({name: pa.array([r[k] for r in out], kind) for k, (name, kind) in enumerate(RESULT.items())})

    def by_bucket(frame: DataFrame) -> DataFrame:
        return frame.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).groupBy("part")

    marks = cut_lineage(rows.mapInArrow(parse, PARCEL).groupBy("bucket").applyInArrow(judge_phrases, MARK), "repeat-marks")
    doubtful = by_bucket(rows).cogroup(by_bucket(marks.where(F.col("kind") == DOUBTFUL))).applyInArrow(strings, PARCEL)
    more = doubtful.groupBy("bucket").applyInArrow(judge_strings, MARK)
    final = marks.where(F.col("kind") == PHRASE).unionAll(more)
    return by_bucket(rows).cogroup(by_bucket(final)).applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


RESULT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
