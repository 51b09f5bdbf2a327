"""SentencePiece ids against the library, and benchmark leaks against planted copies."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from texts import ODD, by_id, documents, prose

import corpus_pipeline
from enrichkit.llm.decontamination import GAP, MATCH, MISMATCH, contaminated_documents, smith_waterman
from enrichkit.llm.pieces import decode_pieces, encode_pieces, load_model


def test_chunked_ids_are_the_librarys_and_decode_to_the_text(spark):
    r = random.Random(4)
    letters = "".join(r.choice("abcdefghinrst") for _ in range(1500))
    texts = [*ODD, *[prose(s, 300) for s in range(4)], letters, "ab" * 400, " " * 300, "x  y   z" * 60, "\U0001f600é日本" * 60, "  the" * 99]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(documents(spark, texts), path, chunk_chars=100)
    got, library = by_id(decode_pieces(encoded, path)), load_model(path).library
    for i, text in enumerate(texts):
        assert list(got[i]["ids"]) == library.encode(text or ""), text
        assert got[i]["text"] == (text or "")
    assert encode_pieces(documents(spark, ["x"]).limit(0), path).count() == 0


def test_copied_and_edited_items_are_found_and_clean_texts_left(spark):
    items = [prose(500 + i, 30) for i in range(6)]
    rows = [*enumerate(items), (90, None), (91, ""), (92, "  ")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string").withColumn("doc_id", F.lit(5))
    edited = items[2].split(" ")
    edited[8] = edited[17] = "other"
    del edited[25]
    texts = [*ODD, f"{prose(1, 200)} {items[0]} {prose(2, 50)}", " ".join(edited), items[1].upper(), *[f"{prose(i, 20)} {items[3]}" for i in range(20, 60)], *[prose(i, 300) for i in range(20)]]
    got = {(r.doc_id, r.item_id): r.similarity for r in contaminated_documents(documents(spark, texts), benchmark).collect()}
    at = len(ODD)
    assert set(got) == {(at, 0), (at + 1, 2), (at + 2, 1), *((at + 3 + k, 3) for k in range(40))}
    assert got[at, 0] == 1 and 0.5 < got[at + 1, 2] < 1
    assert contaminated_documents(documents(spark, texts), benchmark.limit(0)).count() == 0
    assert contaminated_documents(documents(spark, texts).limit(0), benchmark).count() == 0


def test_copies_with_every_sixth_word_changed_are_found(spark):
    items = [prose(700 + i, 30) for i in range(8)]
    edited = [" ".join("changed" if k % 6 == i % 6 else w for k, w in enumerate(item.split(" "))) for i, item in enumerate(items)]
    texts = [f"{prose(i, 40)} {text} {prose(50 + i, 40)}" for i, text in enumerate(edited)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(documents(spark, texts), benchmark).collect()}
    assert got == {(i, i) for i in range(8)}


def plain_alignment(text, item):
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        here = [0]
        for k, other in enumerate(text):
            here.append(max(0, above[k] + (MATCH if word == other else MISMATCH), above[k + 1] - GAP, here[k] - GAP))
        above, best = here, max(best, *here)
    return best / (MATCH * len(item))


def edited_copy(words, share, r):
    """Words changed, left out and added at random."""
    out = []
    for word in words:
        change = r.random() < share
        out += [word] if not change else r.choice([["changed"], ["changed"], [], [word, "more"]])
    return out


def test_alignment_equals_the_plain_recurrence():
    r = random.Random(9)
    items = [[r.randrange(6) for _ in range(r.randint(1, 12))] for _ in range(60)]
    passages = [[r.randrange(6) for _ in range(r.randint(1, 20))] for _ in items]
    got = smith_waterman([np.array(p) for p in passages], [np.array(i) for i in items])
    assert got.tolist() == [plain_alignment(p, i) for p, i in zip(passages, items, strict=True)]


def test_edited_copies_are_found_as_by_aligning_all_pairs(spark):
    r = random.Random(12)
    plain = lambda text: text.lower().replace(",", "").replace(".", "").split()
    items = [plain(prose(1000 + i, 30)) for i in range(12)]
    regular = [["changed" if k % step == 1 else w for k, w in enumerate(items[i])] for i, step in enumerate([3, 3, 4, 4, 4, 5])]
    copies = regular + [edited_copy(items[i % 12], (0.1, 0.2, 0.3)[i % 3], r) for i in range(60)]
    texts = [plain(prose(2000 + i, 20)) + c + plain(prose(3000 + i, 20)) for i, c in enumerate(copies)]
    want = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items) if plain_alignment(text, item) >= 0.5}
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = {(x.doc_id, x.item_id) for x in contaminated_documents(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    assert got <= want and len(want) > 50
    assert {(i, i) for i in range(6)} <= got and len(got) >= 0.97 * len(want)


def test_long_rows_without_an_id_or_with_a_shared_one_are_encoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(1, prose(1, 200)), (1, prose(1, 200)), (1, prose(2, 150)), (None, prose(3, 200)), (None, prose(4, 120)), (None, "short")]
    got = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string"), path, chunk_chars=100).collect()
    library, order = load_model(path).library, lambda row: (row[0] or 0, row[1])
    assert sorted(((r.doc_id, list(r.ids)) for r in got), key=order) == sorted(((i, library.encode(t)) for i, t in rows), key=order)


def test_pipeline_stages_judge_every_row_by_itself(spark, tmp_path):
    item = prose(800, 30)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    good = [prose(900 + i, 200) for i in range(4)]
    rows = [(None, good[0]), (None, good[1]), (None, "too short"), (5, good[2]), (5, good[2]), (5, "too short"), (4, good[2]), (None, good[2]), (None, f"{good[3]} {item}")]
    docs = spark.createDataFrame([(*row, None) for row in rows], "doc_id long, text string, source string")
    for want, stage in [
        ([0, 1, 3, 4, 6, 7, 8], corpus_pipeline.keep_good_documents),
        ([0, 1, 6, 8], corpus_pipeline.keep_one_of_near_duplicates),
        ([0, 1, 6], corpus_pipeline.drop_benchmark_leaks),
    ]:
        docs = stage(spark, docs, str(tmp_path))
        assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted((rows[i][0] or 0, rows[i][1]) for i in want)
