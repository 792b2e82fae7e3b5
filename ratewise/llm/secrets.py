"""Secrets in texts: known formats by pattern, others by a linear-chain conditional random field.

The model labels each word as outside a secret, its begin or its inside.  Evidence is the shape of
the word and of both neighbours, plus two traits of the whole text.  It learns from words that the
patterns mark in a bounded sample.  Every such place is also shown with the key word and the sign before
the value hidden, so the model learns what the values look like and finds secrets that fit no pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "model")
SPANS = "array<struct<kind: string, start: int, end: int>>"

#: Where letters of one case, or digits, follow another kind, as they keep doing in random keys.
CHANGE = re.compile("(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
OUTSIDE, BEGIN, INSIDE = range(3)
KEY_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
#: Words in a training window, and shape features of a word (bits of an integer).
WINDOW = 21
SHAPES = 16
REMEMBERED = 1_000_000


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the known formats, found left to right without overlap within a kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class Shapes(dict):
    """Shape features of words (UTF-8), remembered per worker."""

    def __missing__(self, raw: bytes) -> int:
        word = raw.decode()
        if word not in KEY_WORDS and word.isalpha() and len(word) < 16 and word[1:].islower():  # an ordinary word, the usual case by far
            self[raw] = bits = 1 | (len(word) >= 8) << 3 | word.islower() << 7
            return bits
        core = word.strip("\"'.,;()[]{}<>")
        digits, letters = sum(map(str.isdigit, core)), sum(map(str.isalpha, core))
        tests = (
            True,
            digits > 0,
            digits >= 3 and letters >= 3,
            len(core) >= 8,
            len(core) >= 16,
            len(core) >= 32,
            core.isupper(),
            core.islower(),
            core != core.lower() and core[1:] != core[1:].lower(),
            "=" in word or ":" in word,
            any(k in word.lower() for k in KEY_WORDS),
            "@" in word or "/" in word,
            '"' in word or "'" in word,
            not digits and not letters,
            digits >= 1 and len(re.findall("[0-9]+", core)) >= 3,
            len(CHANGE.findall(core)) >= 4,
        )
        self[raw] = bits = sum(1 << i for i, test in enumerate(tests) if test)
        return bits


_shapes = Shapes()


def _traits(shapes: np.ndarray) -> int:
    """Features of the whole text: many assignments, many words with digits."""
    n = max(1, len(shapes))
    return int(20 * np.count_nonzero(shapes >> 9 & 1) > n) + 2 * int(10 * np.count_nonzero(shapes >> 1 & 1) > n)


def _shapes_of(words: list[bytes]) -> np.ndarray:
    if len(_shapes) > REMEMBERED:
        _shapes.clear()
    return np.fromiter(map(_shapes.__getitem__, words), np.int64, len(words))


def _bits(shapes: np.ndarray, size: int) -> np.ndarray:
    return (shapes[..., None] >> np.arange(size) & 1).astype(np.float64)


class Model(NamedTuple):
    """Weights of the shapes of a word, the one before and the one after, of text traits, and of label changes."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    traits: np.ndarray
    change: np.ndarray


def train(shapes: np.ndarray, labels: np.ndarray, traits: np.ndarray, steps: int = 100, penalty: float = 1e-3) -> Model:
    """Maximise the conditional likelihood of the labels of equally long windows (rows)."""
    x = _bits(shapes, SHAPES)
    still = np.zeros_like(x[:, :1])
    inputs = np.concatenate([x, np.concatenate([still, x[:, :-1]], 1), np.concatenate([x[:, 1:], still], 1)], 2)
    inputs = np.concatenate([inputs, np.repeat(_bits(traits, 2)[:, None], x.shape[1], 1)], 2)
    flat = inputs.reshape(-1, inputs.shape[2])
    weights, change = np.zeros((inputs.shape[2], 3)), np.zeros((3, 3))
    truth = np.eye(3)[labels]
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    speed = [np.zeros_like(weights), np.zeros_like(change)]
    scale = [np.zeros_like(weights), np.zeros_like(change)]
    log_sum = lambda v, axis: np.log(np.exp(v - (m := v.max(axis, keepdims=True))).sum(axis)) + m.squeeze(axis)
    length = x.shape[1]
    for step in range(1, steps + 1) if len(x) else ():
        scores = (flat @ weights).reshape(*labels.shape, 3)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            forward[:, t] += log_sum(forward[:, t - 1, :, None] + change, 1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = log_sum(change + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
        total = log_sum(forward[:, -1], 1)[:, None, None]
        expected = np.exp(forward + backward - total)
        joint = forward[:, :-1, :, None] + change + (scores + backward)[:, 1:, None] - total[..., None]
        gradients = (
            flat.T @ (truth - expected).reshape(-1, 3) / len(x) - penalty * weights,
            (pairs - np.exp(joint).sum((0, 1))) / len(x) - penalty * change,
        )
        for i, (values, gradient) in enumerate(zip((weights, change), gradients, strict=True)):  # Adam
            speed[i] = 0.9 * speed[i] + 0.1 * gradient
            scale[i] = 0.99 * scale[i] + 0.01 * gradient**2
            values += 0.1 * (speed[i] / (1 - 0.9**step)) / (np.sqrt(scale[i] / (1 - 0.99**step)) + 1e-8)
    tables = [_bits(np.arange(1 << SHAPES), SHAPES) @ weights[i * SHAPES : (i + 1) * SHAPES] for i in range(3)]
    return Model(*tables, _bits(np.arange(4), 2) @ weights[3 * SHAPES :], change)


def decode(model: Model, shapes: np.ndarray) -> np.ndarray:
    """Most likely labels of a text's words (Viterbi).

    Where "outside" leads by more than any change of labels can gain, every best path is outside, so
    only the stretches between such words need the recursion.
    """
    scores = model.own[shapes] + model.traits[_traits(shapes)]
    scores[1:] += model.before[shapes[:-1]]
    scores[:-1] += model.after[shapes[1:]]
    labels = np.zeros(len(shapes), np.int64)
    gain = 2 * (model.change.max() - model.change.min())
    open_words = np.flatnonzero(scores[:, OUTSIDE] - scores[:, BEGIN:].max(1) <= gain)
    if not len(open_words):
        return labels
    for part in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1):
        first, last = part[0], part[-1]
        best = scores[first] + (model.change[OUTSIDE] if first else 0)
        back = []
        for t in range(first + 1, last + 1):
            reach = best[:, None] + model.change
            back.append(reach.argmax(0))
            best = reach.max(0) + scores[t]
        label = int((best + (model.change[:, OUTSIDE] if last + 1 < len(shapes) else 0)).argmax())
        labels[last] = label
        for t, came_from in zip(range(last - 1, first - 1, -1), reversed(back), strict=True):
            labels[t] = label = int(came_from[label])
    return labels


def _windows(text: str, chosen: int) -> Iterator[tuple[list[int], list[int], int, bool]]:
    """Training windows of a text: one at a chosen word, and two around each pattern match.

    The second shows the match without the key word and sign before its value.  The last field tells windows
    around matches.
    """
    places = [m.span() for m in WORD.finditer(text)]
    if len(places) < WINDOW:
        return
    starts = np.array([a for a, _ in places])
    word_at = lambda character: int(np.searchsorted(starts, character, "right")) - 1
    shapes, labels = _shapes_of(text.encode().split()), np.zeros(len(places), np.int64)
    bare_shapes, bare_labels, centres = shapes.copy(), labels.copy(), []
    for start, end, kind in pattern_spans(text):
        first, last = word_at(start), word_at(end - 1)
        labels[first : last + 1] = np.where(labels[first : last + 1], labels[first : last + 1], INSIDE)
        labels[first] = BEGIN
        if kind == "assign":
            start = ASSIGN.match(text, start).start(2)
        value = word_at(start)
        bare_shapes[first:value] = _shapes[b"and"]
        bare_shapes[value] = _shapes[text[start:end].encode()]
        bare_labels[value] = BEGIN
        centres.append(first)
    traits = _traits(shapes)
    for centre, marked, seen, truth in [(chosen % len(places), False, shapes, labels)] + [
        (c, True, x, y) for c in centres for x, y in ((shapes, labels), (bare_shapes, bare_labels))
    ]:
        at = min(max(0, centre - WINDOW // 2), len(places) - WINDOW)
        yield seen[at : at + WINDOW].tolist(), truth[at : at + WINDOW].tolist(), traits, marked


def fit(docs: DataFrame, sample_docs: int = 20_000, sample_windows: int = 2_000) -> Model:
    """Train on about ``sample_docs`` documents chosen by a hash of their text, ``sample_windows`` windows at most.

    Up to half of the windows stand around pattern matches, and equal texts count once.  Texts shorter than a
    window teach nothing.  Without any window the model marks nothing.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            rows = [(*w, key) for text, key in texts for w in _windows(text, key & (1 << 30) - 1)]
            if rows:
                columns = zip(*rows, strict=True)
                kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.bool_(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["shapes", "labels", "traits", "marked", "key"]
                )

    share = min(1.0, sample_docs / max(1, docs.count()))
    key = F.xxhash64("text")
    sample = docs.where(F.col("text").isNotNull() & (F.pmod(key, F.lit(1_000_000)) < int(share * 1_000_000)))
    fields = "shapes array<long>, labels array<long>, traits long, marked boolean, key long"
    windows = sample.select("text", key).mapInArrow(cut, fields).distinct()
    half = lambda marked: windows.where(F.col("marked") == marked).orderBy("key", "shapes").limit(sample_windows // 2)
    rows = half(True).union(half(False)).collect()
    table = lambda name, width: np.array([r[name] for r in rows], np.int64).reshape(len(rows), *width)
    return train(table("shapes", (WINDOW,)), table("labels", (WINDOW,)), table("traits", ()))


def find_secrets(text: str, model: Model) -> list[tuple[int, int, str]]:
    """Pattern spans of a text plus spans of marked words that touch none of them, in order."""
    found = pattern_spans(text)
    words = text.encode().split()  # bytes break at the same characters as WORD
    labels = decode(model, _shapes_of(words)) if words else np.zeros(0)
    if labels.any():
        places = [m.span() for m in WORD.finditer(text)]
        marked = []
        for (start, end), label in zip(places, labels, strict=True):
            if label == INSIDE and marked and marked[-1][2]:
                marked[-1] = (marked[-1][0], end, True)
            else:
                marked.append((start, end, label != OUTSIDE))
        known = list(found)
        found += [
            (a, b, "model") for a, b, secret in marked if secret and not any(a < end and start < b for start, end, _ in known)
        ]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column, model: Model) -> Column:
    """Column expression: ``kind, start, end`` (characters, end exclusive) of every secret in a text.

    Kinds are ``assign``, ``access``, ``hex`` and ``model``.  A null or blank text gives an empty array.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def search(texts: pa.Array) -> pa.Array:
        found = (find_secrets(t.as_py() or "", model) for t in texts)
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found], kind)

    return search(text)
