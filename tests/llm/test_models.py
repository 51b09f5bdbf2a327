"""Trained operators: held-out accuracy, and exact results where they have any. Texts and personal data are made up."""

import itertools
import math
import re

import numpy as np
import pyarrow as pa
from texts import ODD, by_id, documents, prose

from enrichkit.llm import personal_data as pd_
from enrichkit.llm.personal_examples import labelled_sentences
from enrichkit.llm.pseudo_likelihood import COMMON, TrainedNetwork, Vocabulary, pseudo_likelihoods, train_network
from enrichkit.llm import queries
from enrichkit.llm.toxicity import FEATURE_BITS, ftrl, toxicity_scores, train_toxicity

FORMATS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def plain_formats(text):
    out = []
    for kind, (name, pattern) in enumerate(FORMATS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if name == "ip" else False,
                "card": 12 <= len(digits) <= 19 and pd_.luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[name]
            if good:
                out.append((m.start(), m.end(), kind))
    return sorted(out)


def test_known_formats_match_the_plain_patterns():
    rng = np.random.default_rng(3)
    parts = ["a@b.co", "@", ".", "1", "255.1.2.3", "256.1.2.3", "0001.2.3.4", "4111 1111 1111 1111", "4111111111111112", "+1 (017) 555-7713", "+", " ", "é", "x@y", "-", "1.2.3.4.5.6.7.8"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 9)))
        assert pd_.known_formats(text) == plain_formats(text), text
    assert pd_.known_formats("a" * 200_000 + "1" * 200_000) == []


def test_personal_data_is_found_and_masked(spark):
    texts = [*ODD, *[f"{prose(i, 10)} mail{i}@site.example {prose(i, 5)} +1 (017) 555-77{i:02} 10.0.0.{i} end" for i in range(30)], *[prose(i, 50) for i in range(9)]]
    frame = documents(spark, texts)
    crf = pd_.train_crf(*labelled_sentences())
    got = by_id(pd_.personal_data_spans(frame, crf))
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i]["known"]] == plain_formats(text or ""), text
    clean = by_id(pd_.redact_personal_data(frame, crf))
    assert all("<email>" in clean[i]["text"] and "@" not in clean[i]["text"] for i in range(len(ODD), len(ODD) + 30))
    assert all(clean[i]["text"] == texts[i] for i in [0, 1, 4, *range(len(texts) - 9, len(texts))])
    assert pd_.personal_data_spans(frame.limit(0), crf).count() == 0


def test_forms_that_patterns_miss_are_found_in_unseen_texts(spark):
    texts, spans = labelled_sentences(400, seed=77)
    got = by_id(pd_.personal_data_spans(documents(spark, texts), pd_.train_crf(*labelled_sentences())))
    missed = [(i, s) for i, own in enumerate(spans) for s in own if s not in plain_formats(texts[i])]
    learnt = {(i, tuple(s)) for i in got for s in got[i]["learnt"]}
    assert len(missed) > 150 and np.mean([m in learnt for m in missed]) > 0.85
    wrong = [(i, s) for i, s in learnt if all(s[1] <= a or b <= s[0] for a, b, _ in spans[i])]
    assert len(wrong) < 0.05 * len(learnt)


def test_viterbi_equals_trying_all_paths():
    rng = np.random.default_rng(8)
    found = pd_.tokens(pa.array([" ".join(["7"] * n) for n in (1, 4, 2, 5, 3)]))
    found.features = rng.integers(0, 50, found.features.shape).astype(np.int32)
    crf = pd_.Crf(rng.normal(size=(50, pd_.LABELS)), rng.normal(size=(pd_.LABELS, pd_.LABELS)))
    scores, best = crf.potentials(found.features), []
    for own in np.split(np.arange(len(scores)), np.flatnonzero(np.diff(found.sequence)) + 1):
        total = lambda path: sum(scores[i, k] for i, k in zip(own, path, strict=True)) + sum(crf.transition[pair] for pair in itertools.pairwise(path))
        best += max(itertools.product(range(pd_.LABELS), repeat=len(own)), key=total)
    assert pd_.viterbi(crf, found).tolist() == best


def test_crf_learns_labels_and_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    text = pa.array([f"order {a} call 555 {b}" for a, b in rng.integers(1000, 9999, (200, 2))])
    found = pd_.tokens(text)
    labels = np.where(np.diff(found.sequence, append=-1) == 0, 4, np.where(np.diff(found.sequence, prepend=-1) == 0, 4, 0))
    crf = pd_.fit_crf(found.features, found.sequence, labels)
    assert (pd_.viterbi(crf, found) == labels).mean() > 0.99


def test_ftrl_equals_a_loop_over_single_weights():
    rng = np.random.default_rng(4)
    examples, labels = [rng.choice(12, 4, replace=False) for _ in range(80)], rng.integers(0, 2, 80)
    alpha, beta, l1, l2 = 0.5, 1.0, 0.3, 0.1
    z, n = [0.0] * 13, [0.0] * 13  # the last is the bias, which has no penalty
    rate = lambda i: (beta + math.sqrt(n[i])) / alpha
    weight = lambda i: -z[i] / rate(i) if i == 12 else 0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / (rate(i) + l2)
    for own, label in [*zip(examples, labels, strict=True)] * 2:
        at = [*own.tolist(), 12]
        w = [weight(i) for i in at]
        g = 1 / (1 + math.exp(-sum(w))) - label
        for i, x in zip(at, w, strict=True):
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * x
            n[i] += g * g
    model = ftrl(examples, labels, alpha, beta, l1, l2, 2)
    dense = model.dense()
    assert len(dense) == 1 << FEATURE_BITS and np.allclose(dense[:12], [weight(i) for i in range(12)], atol=1e-5)
    assert math.isclose(model.bias, weight(12), rel_tol=1e-9)


def test_toxicity_on_held_out_texts(spark):
    bad = ["awful", "rotten", "vile"]
    text = lambda i: prose(i, 60) + (f" {bad[i % 3]}, {bad[i % 2]} " if i % 4 == 0 else " ") + prose(i + 9000, 20)
    rows = [(text(i), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("", None)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [*ODD, *[text(i) for i in range(1000, 1100)]]
    got = by_id(toxicity_scores(documents(spark, texts), model))
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
    right = [got[len(ODD) + k]["predicted"] == (k % 4 == 0) for k in range(100)]
    assert np.mean(right) > 0.95 and got[0]["predicted"] == 0
    unlearnt = train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert {r["score"] for r in toxicity_scores(documents(spark, ["a"]), unlearnt).collect()} == {0.5}


def test_toxicity_training_leaves_texts_in_place(spark, monkeypatch, tmp_path):
    documents(spark, [prose(i, 20) for i in range(40)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(40).selectExpr("id AS doc_id", "int(id % 2) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    taken = []
    monkeypatch.setattr(queries, "MAX_ROWS", 10)
    monkeypatch.setattr(queries, "train_toxicity", lambda rows: taken.append(rows) or train_toxicity(rows))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert queries.toxicity(spark, str(tmp_path)).count() == 40
        plan = taken[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and 0 < taken[0].count() < 32


def test_words_in_order_are_likelier_than_shuffled(spark):
    pattern = "the cat sat on a mat and the dog lay by a door ".split()
    ordered = " ".join(pattern * 40)
    shuffled = " ".join(np.random.default_rng(1).permutation(pattern * 40))
    network = train_network(documents(spark, [ordered] * 60))
    texts = [*ODD, ordered, shuffled]
    got = by_id(pseudo_likelihoods(documents(spark, texts), network))
    assert got[len(ODD)]["mean_log_likelihood"] > got[len(ODD) + 1]["mean_log_likelihood"] + 0.5
    assert got[1]["log_likelihood"] == 0 and got[1]["mean_log_likelihood"] is None
    assert all(math.isfinite(r["log_likelihood"]) for r in got.values())
    assert pseudo_likelihoods(documents(spark, ["x"]).limit(0), train_network(documents(spark, ["x"]).limit(0))).count() == 0


def test_unknown_words_are_less_likely_than_rare_ones(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in rng.permutation(6000)) for _ in range(6)]
    trained = train_network(documents(spark, texts))
    garbled = texts[0].replace("w", "v")
    frame = documents(spark, [*ODD, texts[0], garbled])
    got = by_id(pseudo_likelihoods(frame, trained))
    assert got[len(ODD)]["mean_log_likelihood"] > got[len(ODD) + 1]["mean_log_likelihood"] + 0.5

    known = trained.vocabulary
    common = known.classes < COMMON
    fewer = Vocabulary(known.words[common], known.classes[common], known.shares[common], known.single)
    rarer = spark.createDataFrame([(int(w), 6) for w in known.words[~common].view(np.int64)], "word long, n long")
    joined = by_id(pseudo_likelihoods(frame, TrainedNetwork(trained.network, fewer, rarer)))
    assert all(math.isclose(joined[i]["log_likelihood"], row["log_likelihood"], rel_tol=1e-9) for i, row in got.items())
    some = train_network(documents(spark, texts[:2] + ["x y z"] * 9), most_words=10)
    assert len(some.vocabulary.words) == 3 and some.rarer.count() == 6000


def test_every_word_is_learnt(spark):
    ordered = " ".join("one two three four five six seven eight".split() * 40)
    frame = documents(spark, [ordered] * 300)
    assert by_id(pseudo_likelihoods(frame, train_network(frame)))[0]["mean_log_likelihood"] > -1
