"""SentencePiece encoding and decoding, with giant documents encoded chunk by chunk.

A text's BPE pieces are the one path through the lattice of its vocabulary
pieces on which every two neighbours would stay apart if encoded alone. With
weight 0 for such neighbours and minus infinity for others, finding it is a
max-plus path problem, so a long text can be cut anywhere: each chunk gives a
matrix from the pieces that may lie across its left cut to those across its
right cut, the matrices are combined by an associative product, and once the
piece across every cut is known the chunks are traced back on their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import slices
from enrichkit.session import cut_lineage

SPACE = "▁"

#: A piece across a cut: characters before the cut and after it.
State = tuple[int, int]


class PieceModel:
    """A BPE model file: the library for ordinary stretches, a lattice for those around cuts."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [i for i in range(len(self.library)) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in normal}
        self._scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece of this model spans words, so a space is no boundary")
        self.apart = lru_cache(1 << 18)(self._apart)

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging best pairs first, the leftmost of equals, leaves both pieces as they are."""
        parts = list(left + right)
        while len(parts) > 1:
            scored = [(self._scores.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            best, at = max(scored)
            if best == float("-inf"):
                break
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts == [p for p in (left, right) if p]

    def lattice(self, text: str, entries: dict[tuple[int, int], int], stop: int) -> dict[tuple[int, int], tuple[int, tuple[int, int] | None]]:
        """Pieces that start before ``stop`` and can follow an entry.

        ``entries`` maps pieces, as ``start, end`` in ``text``, to bits; each
        piece found gets the bits of the entries it can follow, and its
        predecessor, which is the only one when there is one entry.
        """
        nodes = {span: (bits, None) for span, bits in entries.items()}
        arrivals = defaultdict(list)
        for span in entries:
            arrivals[span[1]].append(span)
        for at in range(min(arrivals, default=stop), stop):
            before = arrivals.pop(at, None)
            if not before:
                continue
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                piece = text[at:end]
                if end > at + 1 and piece not in self.ids:
                    continue
                bits, back = 0, None
                for span in before:
                    if self.apart(text[span[0] : span[1]], piece):
                        bits, back = bits | nodes[span][0], span
                if bits:
                    nodes[at, end] = bits, back
                    arrivals[end].append((at, end))
        return nodes

    def ids_of(self, piece: str) -> list[int]:
        """A piece's id, or those of its bytes when it isn't in the vocabulary."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def path(self, text: str, entry: tuple[int, int], exit_: tuple[int, int]) -> list[int]:
        """Ids of the pieces after ``entry`` up to ``exit_``, both as ``start, end`` in ``text``."""
        nodes, out = self.lattice(text, {entry: 1}, exit_[0] + 1), []
        while exit_ != entry:
            out.append(text[exit_[0] : exit_[1]])
            exit_ = nodes[exit_][1]
        return [i for piece in reversed(out) for i in self.ids_of(piece)]


@cache
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


class Chunk:
    """Text from one cut to the next, with enough of its surroundings to hold any piece across a cut."""

    def __init__(self, model: PieceModel, before: str, text: str, after: str, first: bool, last: bool):
        self.model, self.first, self.last = model, first, last
        self.text = (SPACE + before if first else before) + text + after
        self.text = self.text.replace(" ", SPACE)
        self.start, self.stop = (0 if first else len(before)), len(self.text) - len(after)
        breaks = range(self.start + 1, self.stop)
        safe = lambda i: self.text[i] == SPACE and self.text[i - 1] != SPACE
        self.head = next((i for i in breaks if safe(i)), None)
        self.tail = next((i for i in reversed(breaks) if safe(i)), None)

    def _states(self, cut: int, edge: bool) -> list[tuple[int, int]]:
        """Pieces, or single characters, that hold the character before the cut."""
        if edge and cut == 0:
            return [(0, 0)]
        text, longest = self.text, self.model.longest
        spans = [(a, b) for a in range(max(0, cut - longest), cut) for b in range(cut, min(len(text), a + longest) + 1)]
        return [(a, b) for a, b in spans if (b == cut or not edge) and (b == a + 1 or text[a:b] in self.model.ids)]

    def transfer(self) -> list[tuple[State, State]]:
        """The finite entries of the chunk's matrix: which pieces across its cuts go together."""
        entries = self._states(self.start, self.first)
        exits = self._states(self.stop, self.last)
        if self.head is None:
            nodes = self.model.lattice(self.text, {s: 1 << i for i, s in enumerate(entries)}, self.stop)
            pairs = [(a, b) for b in exits if b in nodes for i, a in enumerate(entries) if nodes[b][0] >> i & 1]
        else:  # every path passes the breaks, where nothing before matters to what follows
            nodes = self.model.lattice(self.text, {s: 1 << i for i, s in enumerate(entries)}, self.head)
            alive = 0
            for (_, end), (bits, _) in nodes.items():
                alive |= bits if end == self.head else 0
            nodes = self.model.lattice(self.text, {(self.tail, self.tail): 1}, self.stop)
            pairs = [(a, b) for i, a in enumerate(entries) if alive >> i & 1 for b in exits if b in nodes]
        return [((self.start - a, b - self.start), (self.stop - c, d - self.stop)) for (a, b), (c, d) in pairs]

    def encode(self, entry: State, exit_: State) -> list[int]:
        """Ids of the pieces that start in the chunk, given those across its cuts."""
        first = (self.start - entry[0], self.start + entry[1])
        last = (self.stop - exit_[0], self.stop + exit_[1])
        if self.head is None:
            return self.model.path(self.text, first, last)
        nodes = self.model.lattice(self.text, {first: 1}, self.head)
        to = first if first[1] == self.head else next(span for span in nodes if span[1] == self.head)
        ids = self.model.path(self.text, first, to)
        if self.head < self.tail:  # the library puts the leading space back
            ids += self.model.library.encode(self.text[self.head + 1 : self.tail].replace(SPACE, " "))
        return ids + self.model.path(self.text, (self.tail, self.tail), last)


def combine(left: set[tuple[State, State]], right: set[tuple[State, State]]) -> set[tuple[State, State]]:
    """The product of two transfer matrices; it is associative."""
    follow = defaultdict(set)
    for a, b in right:
        follow[a].add(b)
    return {(a, c) for a, b in left for c in follow[b]}


def boundary_states(chunks: list[set[tuple[State, State]]]) -> list[tuple[State, State]]:
    """Each chunk's entry and exit piece on the one path through all of them.

    Products are formed pairwise, level by level, and the states then handed
    back down the same tree.
    """
    levels = [chunks]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([combine(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)])
    (whole,) = levels[-1][0]
    states = [whole]
    for row in reversed(levels[:-1]):
        below = []
        for i, (enter, leave) in enumerate(states):
            if 2 * i + 1 == len(row):
                below.append((enter, leave))
            else:
                after = {b for a, b in row[2 * i] if a == enter} & {a for a, b in row[2 * i + 1] if b == leave}
                (middle,) = after
                below += [(enter, middle), (middle, leave)]
        states = below
    return states


CHUNK = "row long, doc_id long, chunk int, chunks int, before string, body string, after string"


def encode_pieces(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", chunk_chars: int = 8192) -> DataFrame:
    """``doc_id, ids``: the piece ids of every whole text, as the library gives them.

    Texts of up to ``chunk_chars`` characters are encoded where they lie.
    Longer ones are cut there, and their chunks are spread over the cluster.
    Null and empty texts have no pieces. Every row is encoded on its own,
    also when its id is null or that of another row.
    """
    if chunk_chars < 64:
        raise ValueError("a chunk must be longer than any piece")
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_model(model_path).library
        for part in slices(batches):
            ids = library.encode(part.column("text").to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = load_model(model_path).longest
        for part in slices(batches):
            for row, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                starts = range(0, len(text) - around, chunk_chars)
                stops = [*starts[1:], len(text)]
                for k, (a, b) in enumerate(zip(starts, stops, strict=True)):
                    yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "chunk": k, "chunks": len(starts), "before": text[max(0, a - around) : a], "body": text[a:b], "after": text[b : b + around]}], CHUNKS)

    def chunk_of(row: dict) -> Chunk:
        return Chunk(load_model(model_path), row["before"], row["body"], row["after"], row["chunk"] == 0, row["chunk"] == row["chunks"] - 1)

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            pairs = pa.array([[[*a, *b] for a, b in chunk_of(row).transfer()] for row in rows], pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("chunk"), pairs], ["row", "chunk", "pairs"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                rows = []
                for document in batch.slice(start, 100).to_pylist():
                    matrices = document["matrices"]
                    states = boundary_states([{((a, b), (c, d)) for a, b, c, d in m["pairs"]} for m in matrices])
                    rows += [{"row": document["row"], "chunk": m["chunk"], "states": [*a, *b]} for m, (a, b) in zip(matrices, states, strict=True)]
                yield pa.RecordBatch.from_pylist(rows, STATES)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [chunk_of(row).encode(tuple(row["states"][:2]), tuple(row["states"][2:])) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "chunk")), pa.array(ids, pa.list_(pa.int32()))], ["row", "doc_id", "chunk", "ids"])

    short = rows.where(F.length("text") <= chunk_chars).mapInArrow(whole, "doc_id long, ids array<int>")
    keyed = rows.where(F.length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id())
    written = cut_lineage(keyed.mapInArrow(cut, CHUNK), "text-chunks")  # so that a row keeps its key
    chunks = written.where("row IS NOT NULL AND chunk IS NOT NULL").repartition("row", "chunk")  # the join asks for this too; said here, both uses share one shuffle
    matrices = chunks.mapInArrow(transfers, "row long, chunk int, pairs array<array<int>>")
    by_row = matrices.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "pairs"))).alias("matrices"))
    states = by_row.mapInArrow(scan, "row long, chunk int, states array<int>")
    traced = chunks.join(states, ["row", "chunk"]).mapInArrow(trace, "row long, doc_id long, chunk int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    long = traced.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.flatten(F.transform(in_order, lambda c: c["ids"])).alias("ids")).drop("row")
    return short.unionByName(long)


CHUNKS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("chunk", pa.int32()), ("chunks", pa.int32()), ("before", pa.string()), ("body", pa.string()), ("after", pa.string())])
STATES = pa.schema([("row", pa.int64()), ("chunk", pa.int32()), ("states", pa.list_(pa.int32()))])


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with the text of each row's ids; the encoded text comes back exactly.

    The one exception is the character U+2581, which the model uses for a space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_model(model_path).library
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = library.decode(part.column("ids").to_pylist(), num_threads=1)
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
