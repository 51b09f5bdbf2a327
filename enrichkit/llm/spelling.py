"""Spelling variants: words one edit apart, and the commoner form each rare word stands for.

The frequent words form a trie whose unary paths are joined into one edge, kept
as a table. All words walk down it at once: a state says how far a word has
been read, at which node, and whether its one edit is spent. Each step joins
the states with the edges that start at their level, so there are as many
steps as branches on the longest path, however long the words are. A state
that ends on a word with its edit spent has found a neighbour.

An edit either puts a greater letter in a letter's place or leaves a letter
out; the opposite edits give the same pairs seen from the other word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import RangeHash, buffer_of, lower_ascii, slices
from enrichkit.session import cut_lineage

LETTERS = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])

#: First byte of U+00C0 to U+00FF in UTF-8.
ACCENTED = 0xC3

#: Levels at which every node is kept, so that their number is bounded by the 90 letters: 1, 90 and 8,100.
TOP_LEVELS = 3


def letter_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes are letters (``A-Z a-z`` and U+00C0 to U+00FF), and where each row's maximal runs of them start and end."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    accented = data == ACCENTED
    inside[1:-1] = LETTERS[data] | accented
    inside[2:-1] |= accented[:-1]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]  # a run ends where its text ends
    joined = edges[inside[edges] & inside[edges + 1]]
    begins[joined] = stops[joined] = True
    return inside[1:-1], np.flatnonzero(begins), np.flatnonzero(stops)


def letter_runs(column: pa.Array) -> pa.Array:
    """All runs of letters of a text column, with A-Z in lower case."""
    data, offsets = buffer_of(column)
    inside, starts, ends = letter_spans(data, offsets)
    bounds = np.append(0, np.cumsum(ends - starts))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(lower_ascii(data[inside]))])


def word_counts(documents: DataFrame, text_column: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: every run of letters that is long and frequent enough, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=8 << 20):
            words = letter_runs(part.column("text"))
            found = words.filter(pc.greater_equal(pc.utf8_length(words), min_length)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    counts = documents.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


PREFIXES = "id long, word string, n long, node long, prefixes array<struct<node:long,next:string>>"


def with_prefixes(words: DataFrame) -> DataFrame:
    """``words(word, n)`` with an id, a hash of each prefix as its trie node, and the letter that follows it ('' at the end)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "word"):
            data, offsets = buffer_of(part.column("word"))
            leads = np.flatnonzero((data & 0xC0) != 0x80)
            row = np.searchsorted(offsets, leads, side="right") - 1
            # one prefix before each letter, and the whole word
            ends = np.concatenate((leads, offsets[1:]))
            row = np.concatenate((row, np.arange(len(part))))
            order = np.lexsort((ends, row))
            nodes = RangeHash(data)(offsets[:-1][row], ends).view(np.int64)
            bounds = np.append(leads, len(data))
            letters = pa.Array.from_buffers(pa.large_string(), len(leads), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
            letters = pa.concat_arrays([letters.cast(pa.string()), pa.array([""] * len(part), pa.string())])
            first = np.append(0, np.cumsum(np.bincount(row, minlength=len(part)))).astype(np.int32)
            prefixes = pa.StructArray.from_arrays([pa.array(nodes[order]), letters.take(pa.array(order))], ["node", "next"])
            columns = [part.column("id"), part.column("word"), part.column("n"), pa.array(nodes[len(leads) :]), pa.ListArray.from_arrays(first, prefixes)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "word", "n", "node", "prefixes"])

    keyed = cut_lineage(words.withColumn("id", F.monotonically_increasing_id()), "words")
    return cut_lineage(keyed.select("id", "word", "n").mapInArrow(run, PREFIXES), "word-prefixes")


def trie_edges(words: DataFrame) -> DataFrame:
    """``level, node, first, label, child, follow, ends``: the trie's edges, with the letters that can follow each child.

    Only nodes that branch or end a word are kept, and all of the top levels.
    """
    steps = words.select("id", F.posexplode("prefixes").alias("depth", "p")).select("id", "depth", "p.*")
    nodes = steps.groupBy("node").agg(F.collect_set("next").alias("all_next"), F.min("depth").alias("top"))
    ends = F.array_contains("all_next", "")
    kept = nodes.where((F.size("all_next") > 1) | ends | (F.col("top") < TOP_LEVELS))
    kept = kept.select("node", F.array_join("all_next", "").alias("follow"), ends.alias("ends"))
    path = F.array_sort(F.collect_list(F.struct("depth", "node", "follow", "ends")))
    paths = steps.select("id", "depth", "node").join(kept, "node").groupBy("id").agg(path.alias("path"))
    edge = paths.join(words.select("id", "word"), "id").select("word", F.posexplode("path").alias("at", "child"), "path").where("at > 0")
    parent = F.col("path")[F.col("at") - 1]
    label = F.col("word").substr(parent["depth"] + 1, F.col("child.depth") - parent["depth"])
    return edge.select(
        (F.col("at") - 1).alias("level"), parent["node"].alias("node"), label.substr(1, 1).alias("first"), label.alias("label"), F.col("child.node").alias("child"), "child.follow", "child.ends"
    ).distinct()


def advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Read one edge further in every state ``word, n, at, node, edited``; ``found`` marks those that end on a neighbour."""
    size, length = F.length("label"), F.length("word")
    piece = lambda more: F.substring("word", F.col("at") + 1, size + more)
    near = lambda text: F.levenshtein(text, F.col("label"), 1) == 1
    exact, left = F.col("label") == piece(0), length - F.col("at") - size
    same = F.when(exact, F.struct(F.lit(0).alias("more"), F.lit(False).alias("edit")))
    replaced = F.when((left >= 0) & (F.col("label") > piece(0)) & near(piece(0)), F.struct(F.lit(0).alias("more"), F.lit(True).alias("edit")))
    # a letter left out right after this edge is found on the next one, unless it is the word's last
    omitted = F.when((left >= 1) & (~exact | (left == 1)) & near(piece(1)), F.struct(F.lit(1).alias("more"), F.lit(True).alias("edit")))

    # with the edit spent, only the edge that begins with the next letter can be taken
    next_letter = F.substring("word", F.col("at") + 1, F.lit(1))
    spent = states.where("edited").withColumn("first", next_letter).join(edges, ["node", "first"]).where(exact).withColumn("move", same)
    fresh = states.where("NOT edited").join(edges, "node").withColumn("move", F.explode(F.array(same, replaced, omitted))).where("move IS NOT NULL")
    moved = spent.unionByName(fresh.select(spent.columns)).select(
        "word", "n", (F.col("at") + size + F.col("move.more")).alias("at"), F.col("child").alias("node"), (F.col("edited") | F.col("move.edit")).alias("edited"), "follow", "ends"
    )
    over = F.col("at") == length
    found = over & F.col("edited") & F.col("ends")
    goes_on = ~over & (F.instr("follow", next_letter) > 0)
    return moved.where(found | goes_on).select("word", "n", "at", "node", "edited", found.alias("found"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of ``words(word, n)`` one edit apart, in both directions."""
    words = with_prefixes(words)
    edges = cut_lineage(trie_edges(words), "trie-edges")
    deepest = edges.agg(F.max("level")).first()[0]
    root = F.col("prefixes")[0]["node"]
    states, found = words.select("word", "n", F.lit(0).alias("at"), root.alias("node"), F.lit(False).alias("edited")), []
    for level in range(0 if deepest is None else deepest + 1):
        here = edges.where(F.col("level") == level).drop("level")
        reached = cut_lineage(advance(states, F.broadcast(here) if level < TOP_LEVELS else here), f"trie-level-{level}")
        states = reached.where(~F.col("found")).drop("found")
        found.append(reached.where("found").select("word", "n", "node"))
    if not found:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    ends = words.select("node", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = reduce(DataFrame.unionByName, found).join(ends, "node").where(F.levenshtein("word", "other", 1) == 1)
    side = lambda a, b, n: F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col(n).alias("near_n"))
    return pairs.select(F.inline(F.array(side("word", "other", "other_n"), side("other", "word", "n"))))


def last_forms(forms: DataFrame, most_hops: int) -> DataFrame:
    """``word, root``: where following ``forms(word, form)`` ends, each round doubling the hops taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")), "word-roots")
    for _ in range(math.ceil(math.log2(max(most_hops, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(documents: DataFrame, text_column: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the texts.

    Words are lower-cased runs of Latin letters of at least ``min_length``
    characters and ``min_count`` occurrences (``n``) over all texts; null texts
    have none. ``form`` is the commonest word one edit away, the first in
    code-point order of equals, if it is at least ``ratio`` times as common;
    ``root`` follows forms to the last one. ``n_near`` counts all words one
    edit away.
    """
    if ratio < 2:
        raise ValueError("a form must be commoner than its variants, or following forms may never end")
    words = cut_lineage(word_counts(documents, text_column, min_length, min_count), "word-counts")
    commonest: Column = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    best = neighbours(words).groupBy("word").agg(F.count("near").alias("n_near"), commonest.alias("best"))
    form_n = F.when(-F.col("best.n") >= ratio * F.col("n"), -F.col("best.n"))
    known = words.join(best, "word", "left").select(
        "word", F.when(form_n.isNotNull(), F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n")
    )
    known = cut_lineage(known, "word-forms")
    commonest_n = known.agg(F.max("n")).first()[0] or 1
    roots = last_forms(known.where("form IS NOT NULL"), math.ceil(math.log(commonest_n, ratio)) if commonest_n > 1 else 0)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
