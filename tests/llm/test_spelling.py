"""Spelling variants against comparing every two words."""

import random
import re
from collections import Counter

from texts import ODD, documents

from enrichkit.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_hand(texts, min_length=6, min_count=5, ratio=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def test_variants_equal_comparing_all_pairs(spark):
    r = random.Random(8)
    words = ["".join(r.choice("abÉ") for _ in range(r.choice([5, 6, 6, 7, 8]))) for _ in range(200)]
    long = "ab" * 900  # a very long word and three misspellings made up for the test
    words += [long, long[:700] + long[701:], long[:-1], "z" + long, "aaaaaa", "aaaaaaa", "aaaaaaaa", "AAAAAAÉ", "aaaaaaé", "÷×÷×÷×"]
    texts = [*ODD, *["chained"] * 200, *["chainéd"] * 31, *["chainéé"] * 5]
    for k, word in enumerate(words):
        times = r.choice([4, 5, 6, 30, 31, 200])
        texts += [f"{word}, {word.upper() if k % 3 == 0 and word.isascii() else word}1{word}"] * (times // 3) + [word] * (times % 3)
    got = {r[0]: tuple(r)[1:] for r in spelling_variants(documents(spark, texts)).collect()}
    want = by_hand(texts)
    assert len(want) > 80 and sum(v[0] is not None for v in want.values()) > 20 and any(v[0] != v[1] for v in want.values() if v[0])
    assert got == want


def test_few_or_no_words(spark):
    assert spelling_variants(documents(spark, ["x"]).limit(0)).count() == 0
    assert spelling_variants(documents(spark, ODD)).count() == len(by_hand(ODD))
    alone = spelling_variants(documents(spark, ["single " * 5])).collect()
    assert [tuple(row) for row in alone] == [("single", None, "single", 5, 0, None)]
