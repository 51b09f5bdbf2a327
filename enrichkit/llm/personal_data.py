"""Personal data in text: fixed formats, and a linear-chain CRF for what departs from them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.text import NOT_WORDLIKE, RangeHash, Words, lower_ascii, mix, slices

KINDS = ["email", "ip", "card", "phone"]
#: Labels of the CRF: no personal data, then the kinds.
LABELS = 1 + len(KINDS)
FEATURE_BITS, TEMPLATES = 16, 8
#: Words looked at on both sides of a digit, an @ or a spelled-out dot.
REACH = 4
DOT = RangeHash(np.frombuffer(b"dot", np.uint8))(np.array([0]), np.array([3]))[0]
#: Punctuation that ends a sentence or clause, not an address or number.
CLOSING = np.frombuffer(b".,;:!?", np.uint8)

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from their @ signs so that long words cost one pass."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    return out


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """``start, end, kind number`` of every address, IP, card and phone number, by start."""
    found = [(a, b, 0) for a, b in emails(text)]
    found += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


_SHAPE = np.arange(256, dtype=np.uint8)  # punctuation stands for itself
_SHAPE[[*range(65, 91)]] = ord("X")
_SHAPE[[*range(97, 123), *range(128, 256)]] = ord("x")
_SHAPE[[*range(48, 58)]] = ord("9")


@dataclass
class Tokens:
    """The words around digits, @ signs and spelled-out dots, with their features.

    Every form of personal data holds one of these cues. ``sequence`` numbers
    the stretches of words that lie within ``REACH`` words of a cue; words
    beyond are plain, so decoding the stretches decodes the whole text.
    """

    row: np.ndarray
    sequence: np.ndarray
    features: np.ndarray
    start: np.ndarray
    end: np.ndarray
    cue: np.ndarray  # whether the word itself is one


def tokens(text: pa.Array) -> Tokens:
    """Word-shape features of a text column; positions are code points within the row."""
    words = Words(text)
    data, starts, ends = words.data, words.starts, words.ends
    marked = ((data >= 48) & (data <= 57)) | (data == ord("@"))
    count = np.concatenate(([0], np.cumsum(marked)))
    several = ends - starts > 1  # brackets and full stops at a word's ends don't belong to its name
    bare_starts = starts + (several & NOT_WORDLIKE[data[starts]])
    bare_ends = ends - (several & NOT_WORDLIKE[data[ends - 1]])
    names = RangeHash(lower_ascii(data))(np.minimum(bare_starts, bare_ends), bare_ends)
    cues = np.flatnonzero((count[ends] > count[starts]) | (names == DOT))
    near = np.zeros(len(words) + 1, np.int64)
    np.add.at(near, np.maximum(cues - REACH, words.first[words.row[cues]]), 1)
    np.add.at(near, np.minimum(cues + REACH + 1, words.first[words.row[cues] + 1]), -1)
    picked = np.flatnonzero(np.cumsum(near[:-1]) > 0)
    row = words.row[picked]
    opens = np.ones(len(picked), dtype=bool)
    opens[1:] = (np.diff(picked) > 1) | (np.diff(row) > 0)

    shape = _SHAPE[data]
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[starts] = True
    position = np.concatenate(([0], np.cumsum(kept)))
    around = np.clip(picked[:, None] + np.array([-1, 0, 1]), 0, max(0, len(words) - 1))
    same = words.row[around] == row[:, None] if len(picked) else np.zeros((0, 3), bool)
    same[:, 0] &= picked > 0
    same[:, 2] &= picked < len(words) - 1
    short = RangeHash(shape[kept])(position[starts[picked]], position[ends[picked]])
    full = np.where(same, RangeHash(shape)(starts[around], ends[around]), np.uint64(1))
    name = np.where(same, names[around], np.uint64(1))
    digits = count[ends[picked]] - count[starts[picked]]
    valid = np.zeros(len(picked), np.uint64)  # the check digit tells card numbers from order numbers of the same shape
    for i in np.flatnonzero((digits >= 12) & (digits <= 19)).tolist():
        valid[i] = 32 * luhn(re.sub("[^0-9]", "", words.text(picked[i])))
    raw = np.column_stack((
        short ^ valid, full[:, 1] ^ valid, full[:, 0] ^ (full[:, 1] * np.uint64(3)), full[:, 2] ^ (full[:, 1] * np.uint64(5)),
        np.minimum(digits, 20).astype(np.uint64) + valid, name[:, 1], name[:, 0], name[:, 2],
    ))
    mixed = mix(raw + np.arange(1, TEMPLATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    base = points[words.offsets[:-1]][row]
    last = ends[picked] - (several[picked] & np.isin(data[ends[picked] - 1], CLOSING))
    return Tokens(row, np.cumsum(opens) - 1, (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), points[starts[picked]] - base, points[last] - base, np.isin(picked, cues))


@dataclass
class Crf:
    """Weights of a linear-chain conditional random field."""

    emission: np.ndarray  # feature, label
    transition: np.ndarray  # label, next label

    def potentials(self, features: np.ndarray) -> np.ndarray:
        return self.emission[features].sum(axis=1)


def _steps(sequence: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Token indices of all sequences' first words, second words and so on, longest sequences first."""
    first = np.flatnonzero(np.diff(sequence, prepend=-1))
    lengths = np.diff(np.append(first, len(sequence)))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    return [first[:n] + k for k, n in enumerate(alive)], lengths


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def viterbi(crf: Crf, found: Tokens) -> np.ndarray:
    """The most likely label of every token, all sequences of a batch in step."""
    scores, steps = crf.potentials(found.features), _steps(found.sequence)[0]
    back, best = np.zeros((len(scores), LABELS), np.int8), scores.copy()
    for before, now in zip(steps, steps[1:], strict=False):
        paths = best[before[: len(now)], :, None] + crf.transition
        back[now], best[now] = paths.argmax(axis=1), paths.max(axis=1) + scores[now]
    labels = best.argmax(axis=1)  # right for the last word of each sequence
    for k in range(len(steps) - 1, 0, -1):
        now = steps[k]
        labels[now - 1] = back[now, labels[now]]
    return labels


def fit_crf(features: np.ndarray, sequence: np.ndarray, labels: np.ndarray, rounds: int = 100, rate: float = 0.3, l2: float = 1e-4) -> Crf:
    """Maximize the conditional log-likelihood by forward-backward and per-weight steps (Adagrad)."""
    crf = Crf(np.zeros((1 << FEATURE_BITS, LABELS)), np.zeros((LABELS, LABELS)))
    if not len(labels):
        crf.emission[:, 0] = 1.0
        return crf
    steps = _steps(sequence)[0]
    linked = np.flatnonzero(np.diff(sequence) == 0)
    truth = np.eye(LABELS)[labels]
    pairs = np.zeros((LABELS, LABELS))
    np.add.at(pairs, (labels[linked], labels[linked + 1]), 1)
    squares = [np.full_like(crf.emission, 1e-8), np.full_like(crf.transition, 1e-8)]
    for _ in range(rounds):
        scores = crf.potentials(features)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for before, now in zip(steps, steps[1:], strict=False):
            ahead[now] += _log_sum(ahead[before[: len(now)], :, None] + crf.transition, 1)
        for before, now in reversed(list(zip(steps, steps[1:], strict=False))):
            behind[before[: len(now)]] = _log_sum(crf.transition + (scores[now] + behind[now])[:, None, :], 2)
        total = _log_sum(ahead + behind, 1)[:, None]
        expected = np.exp(ahead[linked, :, None] + crf.transition + (scores + behind)[linked + 1][:, None, :] - total[linked][:, :, None])
        missing = np.repeat(truth - np.exp(ahead + behind - total), TEMPLATES, axis=0)
        emission = np.column_stack([np.bincount(features.ravel(), missing[:, k], 1 << FEATURE_BITS) for k in range(LABELS)])
        for weights, gradient, square in zip((crf.emission, crf.transition), (emission, pairs - expected.sum(axis=0)), squares, strict=True):
            gradient = gradient / len(labels) - l2 * weights
            square += gradient**2
            weights += rate * gradient / np.sqrt(square)
    return crf


def train_crf(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Crf:
    """Fit the CRF on a small labelled table: texts, and start, end and kind number of each span in them."""
    found = tokens(pa.array(texts, pa.string()))
    labels = np.zeros(len(found.row), np.int64)
    first = np.searchsorted(found.row, np.arange(len(texts) + 1))
    for i, own in enumerate(spans):
        part = slice(first[i], first[i + 1])
        for start, end, kind in own:
            labels[part][(found.start[part] < end) & (found.end[part] > start)] = kind + 1
    return fit_crf(found.features, found.sequence, labels)


def spans_of(text: pa.Array, crf: Crf) -> tuple[list[list[tuple[int, int, int]]], list[list[tuple[int, int, int]]]]:
    """Per row the spans of known formats, and those that only the CRF finds."""
    found = tokens(text)
    known: list[list] = [[] for _ in range(len(text))]
    added: list[list] = [[] for _ in range(len(text))]
    for i in np.unique(found.row).tolist():
        known[i] = known_formats(text[i].as_py())
    labels = viterbi(crf, found)
    personal = np.flatnonzero(labels)
    joined = (np.diff(personal) == 1) & (np.diff(labels[personal]) == 0) & (np.diff(found.sequence[personal]) == 0)
    for group in np.split(personal, np.flatnonzero(~joined) + 1) if len(personal) else []:
        row, start, end = int(found.row[group[0]]), int(found.start[group[0]]), int(found.end[group[-1]])
        if found.cue[group].any() and all(b <= start or end <= a for a, b, _ in known[row]):
            added[row].append((start, end, int(labels[group[0]]) - 1))
    return known, added


SPANS = "array<struct<start:int,end:int,kind_no:int>>"


def _spans_array(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind_no", pa.int32())]))
    return pa.array([[dict(zip(("start", "end", "kind_no"), s, strict=True)) for s in row] for row in rows], kind)


def personal_data_spans(documents: DataFrame, crf: Crf, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, known, learnt`` spans of every whole text, in code points, the end exclusive.

    ``known`` follows the fixed formats; ``learnt`` holds further spans that
    the CRF labels, that hold a digit, an @ or a spelled-out dot, and that no known span touches. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            known, added = spans_of(part.column("text"), crf)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _spans_array(known), _spans_array(added)], ["doc_id", "known", "learnt"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, known {SPANS}, learnt {SPANS}")


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(documents: DataFrame, crf: Crf, text_column: str = "text") -> DataFrame:
    """``documents`` with all its columns, personal data in ``text_column`` replaced by its kind; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            text = part.column(text_column)
            known, added = spans_of(text, crf)
            clean = [t if t is None or not (a or b) else redact(t, a + b) for t, a, b in zip(text.to_pylist(), known, added, strict=True)]
            yield part.set_column(part.schema.get_field_index(text_column), text_column, pa.array(clean, text.type))

    return documents.mapInArrow(run, documents.schema)
