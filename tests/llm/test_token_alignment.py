"""Aligned tokens of two tokenizers against whole-text encoding and a plain interval comparison."""

import hashlib
import os
from collections import Counter

import pytest
from texts import ODD, documents, prose

from enrichkit.llm import token_alignment
from enrichkit.llm.token_alignment import aligned_documents, load_coder

# made-up texts: white space and signs at the places where texts are cut, and characters a model would change
CUTS = ["a  b   c", " a", "a ", "é é", "a b  c", "x \n y\n z", "it 's don't", "▁ab ▁ c", "a ▁", "<s> </s> <|endoftext|> x", "日本 語 x 日", "  a  ", "\x00 a", "1 2,3 ,, . a"]


def by_hand(texts, coders):
    """Every text encoded whole; groups and overlaps found token by token."""
    rows, pairs = [], Counter()
    for text in texts:
        spans = []
        for coder in coders:
            ids = coder.encode([" " + text])[0] if text else []
            ends, at = [], 0
            for i in ids:
                ends.append((i, at, at + len(coder.bytes[i])))
                at = ends[-1][2]
            spans.append(ends)
        raw = (" " + text).encode() if text else b""
        if any(b"".join(c.bytes[i] for i, _, _ in s) != raw for c, s in zip(coders, spans, strict=True)):
            spans = [[], []]
        a, b = spans
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        pairs.update(links)
        both = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in spans) for lo, hi in zip([0, *both], both, strict=False)]
        rows.append((len(a), len(b), links, groups))
    top = Counter()
    for (_, j), n in pairs.items():
        top[j] = max(top[j], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(pairs[p] == top[p[1]] for p in links), sum(pairs[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "")
        for n_a, n_b, links, groups in rows
    ]


@pytest.mark.parametrize("local", [True, False])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, local):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")]
    coders = [load_coder(p) for p in paths]
    assert all(c.local for c in coders)
    texts = [t[:600] if t else t for t in ODD] + CUTS + [prose(i, 40) for i in range(12)] + [prose(3, 40)]
    want = by_hand(texts, coders)
    if local:
        got = aligned_documents(documents(spark, texts), *paths).collect()
    else:  # whole texts, as for tokenizers that look across spaces
        monkeypatch.setattr(coders[0], "local", False)
        column, ids = token_alignment.pa.array(texts), token_alignment.pa.array(range(len(texts)))
        row = token_alignment.align_chunk(ids, column, tuple(coders)).to_pylist()[0]
        assert list(zip(row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["groups_sha256"], strict=True)) == [(*w[:4], w[6]) for w in want]
        return
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(want)) and len(got) == len(texts)


def test_rows_without_an_id_or_with_a_shared_one_and_empty_tables(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")]
    frame = spark.createDataFrame([(None, "one two"), (None, None), (4, "one two"), (4, "three")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_a > 0, r.groups_sha256 != "") for r in aligned_documents(frame, *paths).collect())
    assert got == [(0, False, False), (0, True, True), (4, True, True), (4, True, True)]
    assert aligned_documents(frame.limit(0), *paths).count() == 0
    assert aligned_documents(frame.where("text IS NULL"), *paths).count() == 1


def test_few_chunks_share_a_file(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 100)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")]
    frame = documents(spark, [prose(i, 30) for i in range(10)]).coalesce(1)
    files = token_alignment.aligned_chunks(frame, *paths).groupBy("_metadata.file_path").count().collect()
    assert sum(f["count"] for f in files) == 10 and max(f["count"] for f in files) <= token_alignment.CHUNKS_PER_FILE
