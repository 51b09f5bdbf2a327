"""Removal of repeated byte strings against a plain scan of all of them."""

import numpy as np
from pyspark.sql import functions as F
from texts import ODD, by_id, documents, prose

from enrichkit.llm.repeats import TRIGGER, remove_repeats
from enrichkit.llm.text import RangeHash


def plain_removal(texts):
    """Per text its kept bytes, removed bytes and removed runs; a text's place is its id."""
    first, out = {}, []
    data = [(t or "").encode() for t in texts]
    for i, b in enumerate(data):
        for s in range(len(b) - 49):
            first.setdefault(b[s : s + 50], i)
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for s in range(len(b) - 49):
            if first[b[s : s + 50]] < i:
                gone[s : s + 50] = b"\1" * 50
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((bytes(c for c, g in zip(b, gone, strict=True) if not g), sum(gone), runs))
    return out


def test_every_repeat_goes_and_nothing_else(spark):
    passage = prose(77, 60)
    texts = [
        *ODD, *[prose(s, 150) for s in range(6)], prose(2, 150), prose(3, 150)[40:600], "x" * 5000, "y" * 30 + "x" * 49, "x" * 50,
        *[prose(100 + s, 30) + passage[s : 300 - s] + prose(200 + s, 30) for s in range(12)],
        passage[:49] + "|" + passage[:50] + "|" + passage[1:51], "ab" * 400, "ba" * 300, "é" * 80, "é" * 80 + "z",
        *[" ".join(["changed" if i % 40 == s else w for i, w in enumerate(prose(5, 200).split(" "))]) for s in range(8)],
    ]
    got, want = by_id(remove_repeats(documents(spark, texts))), plain_removal(texts)
    for i, text in enumerate(texts):
        row = got[i]
        assert (bytes(row["kept"]), row["n_removed"], row["n_spans"]) == want[i], (i, text)
        assert row["n_bytes"] == len((text or "").encode())


def test_empty_table_and_repeated_rows(spark):
    assert remove_repeats(documents(spark, ["x"]).limit(0)).count() == 0
    twice = documents(spark, [prose(1, 60)]).unionAll(documents(spark, [prose(1, 60)]))
    assert [r.n_removed for r in remove_repeats(twice).collect()] == [0, 0]


def test_unique_text_around_a_very_common_string_stays(spark):
    letters = np.random.default_rng(6).integers(97, 123, 1_000_000).astype(np.uint8)
    at = int(np.argmin(RangeHash(letters).rolling(TRIGGER)))  # picked as the trigger wherever it stands
    common, digest = letters[at : at + TRIGGER].tobytes().decode(), F.sha2(F.col("id").cast("string"), 256)
    texts = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(F.substring(digest, 1, 26), F.lit(common), F.substring(digest, 27, 26)).alias("text"))
    assert remove_repeats(texts).where("n_removed > 0").count() == 0


def test_rows_without_an_id_count_as_the_first_document(spark):
    rows = [(None, prose(1, 60)), (None, prose(2, 60)), (3, prose(1, 60)), (-4, prose(3, 60))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in got) == [(-4, False), (0, False), (0, False), (3, True)]
