"""Small tables of texts made up for the tests, odd rows included."""

import random

SYLLABLES = ["ta", "ri", "mon", "el", "ve", "schu", "é", "lo", "par", "ing", "est", "ou"]


def prose(seed: int, words: int) -> str:
    """Invented words with punctuation, line breaks and capitals."""
    r = random.Random(seed)
    out = []
    for _ in range(words):
        word = "".join(r.choice(SYLLABLES) for _ in range(r.choice([1, 1, 2, 3])))
        out.append(r.choice([word, word, word, word.capitalize(), word + ",", word + ".\n"]))
    return " ".join(out)


ODD = ["", None, " \n\t ", "a", "word", "é\x0bü\x0cx", "x" * 5000, "a b\n" * 300, "\U0001f600 ok \U0001f600", "<|endoftext|> THE,, end...", "1.2.3.4.5 +1 2"]


def documents(spark, texts, start=0):
    """A documents table with columns whose names clash with those of results."""
    rows = [(start + i, t, "en", None if i % 7 == 3 else f"host{i % 3}", i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, spans string").repartition(3)


def by_id(frame):
    rows = {r["doc_id"]: r for r in frame.collect()}
    assert len(rows) == frame.count()
    return rows
