"""Word statistics and token counts against plain loops and the tokenizer libraries."""

import os
import re
from collections import Counter

import pytest
from texts import ODD, by_id, documents, prose

from enrichkit.llm.quality import host_failure_rates, quality_verdicts
from enrichkit.llm.token_counts import batch_counter, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_plain_loops(spark):
    texts = [*ODD, *[prose(s, 20 * s) for s in range(8)], prose(3, 60) + "\n" + prose(3, 60), "# a | b\n# a | b\n\n\n x"]
    got = by_id(quality_verdicts(documents(spark, texts)))
    for i, text in enumerate(texts):
        want = plain_counts(text)
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want, text
        assert row["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row["base_failed"] and row["kept"])


def test_a_host_that_mostly_fails_takes_its_documents_along(spark):
    rows = [(i, prose(i, 80) if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(i, prose(i, 80) if i % 10 else "short", "good") for i in range(200, 400)] + [(400, "short", "new"), (401, prose(9, 80), "new")]
    got = by_id(quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not got[0]["base_failed"] and not got[0]["kept"]
    assert got[201]["kept"] and got[401]["kept"]


def test_rates_shrink_towards_the_corpus(spark):
    rows = [("big", i < 500) for i in range(1000)] + [("clean", False)] * 1000 + [("tiny", True)]
    rates = {r.host: r.failure_rate for r in host_failure_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert abs(rates["big"] - 0.5) < 0.02 and rates["clean"] < 0.02 and rates["tiny"] < 0.9


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_are_the_librarys(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*ODD, *[prose(s, 200) for s in range(5)], "don't. THE,, İstanbul. ΣΑΣ.", "é́, x\u0085y 1,000. 3.5,", "<|ENDOFTEXT|> a<|endoftext|>. b", "a.,b., º. ²,"]
    got = by_id(token_counts(documents(spark, texts), path, max_tokens=100))
    want = batch_counter(path)([t or "" for t in texts])
    assert [got[i]["n_tokens"] for i in range(len(texts))] == want
    assert all(r["over_limit"] == (r["n_tokens"] > 100) and r["n_bytes"] == len((texts[i] or "").encode()) for i, r in got.items())


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert quality_verdicts(empty).count() == 0
    assert token_counts(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
