"""Personal data in text: fixed patterns, and what a character model adds to them.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and phone
numbers. A bidirectional LSTM with a conditional random field on top learns from those
spans what such data looks like character by character, and finds variants that the
patterns miss, such as a card number with a wrong digit. It reads overlapping windows;
where two windows disagree, the one in whose middle a span stands decides.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin at the first of a run of digits, so the look-behind saves useless attempts.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches found from their @, which takes linear time however long a word is."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans as (start, kind, end), in order; kinds are numbered as in KINDS."""
    if not _TRIGGER.search(text):
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


# ---- the character model

WINDOW, STRIDE = 96, 48
HIDDEN = 12
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0@.+-() _%,:;/\"'=\n"
VOCABULARY = len(SYMBOLS) + 2
#: Label 0 is other text; each kind has one label for its first character and one for the rest.
LABELS = 1 + 2 * len(KINDS)
_CODE = np.full(0x110000, len(SYMBOLS), np.uint8)
for _i, _c in enumerate(SYMBOLS):
    _CODE[ord(_c)] = _CODE[ord(_c.upper())] = _i
_CODE[[ord(d) for d in "0123456789"]] = SYMBOLS.index("0")
_PAD = VOCABULARY - 1


def encode(text: str) -> np.ndarray:
    return _CODE[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


@dataclass
class CharacterModel:
    """Weights by name: for each direction input (x), recurrence (h); output (o), its bias (b), label pairs (t)."""

    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(codes: np.ndarray, x: np.ndarray, h: np.ndarray) -> list[tuple]:
    """Run over (windows, characters); returns for each step gates, cells and outputs."""
    state = cell = np.zeros((len(codes), HIDDEN), np.float32)
    steps = []
    for t in range(codes.shape[1]):
        gates = x[codes[:, t]] + state @ h
        inner = _sigmoid(gates[:, : 3 * HIDDEN])
        i, f, o = np.split(inner, 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, previous = cell, state
        cell = f * cell + i * g
        squashed = np.tanh(cell)
        state = o * squashed
        steps.append((i, f, o, g, before, squashed, previous, state))
    return steps


def _emissions(codes: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, list, list]:
    there, back = _lstm(codes, w["x0"], w["h0"]), _lstm(codes[:, ::-1], w["x1"], w["h1"])
    both = np.concatenate([np.stack([s[-1] for s in there], 1), np.stack([s[-1] for s in back[::-1]], 1)], 2)
    return both @ w["o"] + w["b"], both, there, back


def _crf_slopes(scores: np.ndarray, pairs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the log-likelihood: wanted labels and pairs less the expected ones."""
    count, length, _ = scores.shape
    potential, link = np.exp(scores - scores.max(2, keepdims=True)), np.exp(pairs)
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    message = potential[:, 0]
    for t in range(length):
        message = potential[:, t] * (forward[:, t - 1] @ link) if t else message
        forward[:, t] = message / message.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        message = (potential[:, t + 1] * backward[:, t + 1]) @ link.T
        backward[:, t] = message / message.sum(1, keepdims=True)
    chance = forward * backward
    slope = -chance / chance.sum(2, keepdims=True)
    np.put_along_axis(slope, labels[:, :, None], np.take_along_axis(slope, labels[:, :, None], 2) + 1, 2)
    left, right = forward[:, :-1], potential[:, 1:] * backward[:, 1:]
    norm = np.einsum("nti,ij,ntj->nt", left, link, right, optimize=True)
    wanted = np.zeros_like(pairs)
    np.add.at(wanted, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    return slope, wanted - link * np.einsum("nti,ntj->ij", left / norm[:, :, None], right, optimize=True)


def _lstm_slopes(steps: list[tuple], codes: np.ndarray, slopes: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Back through time: slopes of the input and recurrence weights."""
    of_x, of_h = np.zeros((VOCABULARY, 4 * HIDDEN), np.float32), np.zeros_like(h)
    state = cell = np.zeros((len(codes), HIDDEN), np.float32)
    for t in range(len(steps) - 1, -1, -1):
        i, f, o, g, before, squashed, previous, _ = steps[t]
        state = state + slopes[:, t]
        cell = cell + state * o * (1 - squashed**2)
        gates = np.concatenate([cell * g * i * (1 - i), cell * before * f * (1 - f), state * squashed * o * (1 - o), cell * i * (1 - g**2)], 1)
        np.add.at(of_x, codes[:, t], gates)
        of_h += previous.T @ gates
        state, cell = gates @ h.T, cell * f
    return of_x, of_h


def learn_characters(windows: np.ndarray, labels: np.ndarray, steps: int = 260, batch: int = 64, rate: float = 0.02, seed: int = 3) -> CharacterModel:
    """Fit the model to windows of characters with a label for each, by gradient steps over random batches."""
    random = np.random.default_rng(seed)
    shapes = {"x0": (VOCABULARY, 4 * HIDDEN), "h0": (HIDDEN, 4 * HIDDEN), "x1": (VOCABULARY, 4 * HIDDEN), "h1": (HIDDEN, 4 * HIDDEN), "o": (2 * HIDDEN, LABELS), "b": (LABELS,), "t": (LABELS, LABELS)}
    w = {name: (random.normal(0, 0.0 if name in "bt" else 0.25, shape)).astype(np.float32) for name, shape in shapes.items()}
    w["b"][0] = 2.0
    first, second = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1 if len(windows) else 1):
        chosen = random.integers(0, len(windows), min(batch, len(windows)))
        codes = windows[chosen]
        scores, both, there, back = _emissions(codes, w)
        slope, pairs = _crf_slopes(scores, w["t"], labels[chosen])
        inner = slope @ w["o"].T
        found = {"o": np.einsum("nth,ntl->hl", both, slope, optimize=True), "b": slope.sum((0, 1)), "t": pairs}
        found["x0"], found["h0"] = _lstm_slopes(there, codes, inner[:, :, :HIDDEN], w["h0"])
        found["x1"], found["h1"] = _lstm_slopes(back, codes[:, ::-1], inner[:, ::-1, HIDDEN:], w["h1"])
        scale = min(1.0, 5.0 / (np.sqrt(sum(float((g**2).sum()) for g in found.values())) / len(codes) + 1e-9)) / len(codes)
        for name, slope in found.items():
            first[name] = 0.9 * first[name] + 0.1 * slope * scale
            second[name] = 0.99 * second[name] + 0.01 * (slope * scale) ** 2
            w[name] = (w[name] + rate * (1 - step / (steps + 1)) * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return CharacterModel(w)


def decode(codes: np.ndarray, model: CharacterModel) -> np.ndarray:
    """The most likely labels of each window."""
    scores, pairs = _emissions(codes, model.weights)[0], model.weights["t"]
    best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
    for t in range(1, scores.shape[1]):
        options = best[:, :, None] + pairs
        back[:, t] = options.argmax(1)
        best = options.max(1) + scores[:, t]
    labels = np.empty(codes.shape, np.int8)
    labels[:, -1] = best.argmax(1)
    for t in range(codes.shape[1] - 1, 0, -1):
        labels[:, t - 1] = back[np.arange(len(codes)), t, labels[:, t]]
    return labels


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an @; no personal data is without either."""
    starts, at = [], _TRIGGER.search(text)
    while at:
        low = max(0, (at.start() - WINDOW) // STRIDE + 1) * STRIDE
        high = at.start() // STRIDE * STRIDE
        starts.extend(s for s in range(low, high + 1, STRIDE) if not starts or s > starts[-1])
        at = _TRIGGER.search(text, high + STRIDE)
    return starts


def _codes_at(text: str, start: int) -> np.ndarray:
    out = np.full(WINDOW, _PAD, np.uint8)
    piece = encode(text[start : start + WINDOW])
    out[: len(piece)] = piece
    return out


def _spans_in(labels: np.ndarray) -> Iterator[Span]:
    """Spans that begin with a first-character label and go on in the same kind."""
    at = 0
    while at < len(labels):
        if labels[at] % 2 == 1:
            end = at + 1
            while end < len(labels) and labels[end] == labels[at] + 1:
                end += 1
            yield at, (int(labels[at]) - 1) // 2, end
            at = end
        else:
            at += 1


def model_spans(texts: list[str], model: CharacterModel, size: int = 2048) -> list[list[Span]]:
    """What the model finds in each text, windows reconciled.

    A span belongs to the window whose middle half holds its own middle, so each is decided
    once, with at least a quarter of a window to see on either side.
    """
    places = [(row, start) for row, text in enumerate(texts) for start in window_starts(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for low in range(0, len(places), size):
        part = places[low : low + size]
        for (row, start), labels in zip(part, decode(np.stack([_codes_at(texts[row], s) for row, s in part]), model)):
            if not labels.any():
                continue
            left = 0 if start == 0 else STRIDE // 2
            for begin, kind, end in _spans_in(labels):
                if left <= (begin + end) // 2 < WINDOW - STRIDE // 2:
                    found[row].append((start + begin, kind, min(start + end, len(texts[row]))))
    return found


def _plausible(text: str, span: Span) -> bool:
    """A found span must hold what its kind can't be without."""
    piece = text[span[0] : span[2]]
    digits = sum(c in "0123456789" for c in piece)
    return "@" in piece[1:-1] if span[1] == 0 else digits >= (4, 12, 9)[span[1] - 1]


def merged(text: str, patterns: list[Span], added: list[Span]) -> list[Span]:
    """All pattern spans, and the model's where they touch none of them nor an earlier one of its own."""
    ordered = sorted(patterns)
    starts = [start for start, _, _ in ordered]
    # How far the pattern spans up to each one reach, so that one look tells whether a span touches any.
    reach = [0, *accumulate((end for _, _, end in ordered), max)]
    found, last = [], 0
    for span in sorted(added):
        if max(last, reach[bisect_left(starts, span[2])]) <= span[0] and _plausible(text, span):
            found.append(span)
            last = span[2]
    return sorted(ordered + found)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


#: Windows of one text that are learned from, spread evenly over it.
TEXT_WINDOWS = 40


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, labels = [], []
        for text in batch.column(0).to_pylist():
            starts = window_starts(text)
            starts = starts[:: -(-len(starts) // TEXT_WINDOWS) or 1]
            marked = np.zeros(len(text) + WINDOW, np.uint8)
            for start, kind, end in pattern_spans(text) if starts else ():
                marked[start], marked[start + 1 : end] = 1 + 2 * kind, 2 + 2 * kind
            for start in starts:
                codes.append(_codes_at(text, start).tobytes())
                labels.append(marked[start : start + WINDOW].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(labels, pa.binary())], ["codes", "labels"])


def learn_from(docs: DataFrame, id_col: str, text_col: str, rows: int, windows: int) -> CharacterModel:
    """Learn from the pattern spans of `rows` documents at most, chosen by a hash of their ids, and `windows` windows at most."""
    chosen = docs.select(F.col(id_col).alias("__id")).orderBy(F.xxhash64("__id"), "__id").limit(rows).distinct()
    texts = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).where(F.col(text_col).rlike("[0-9@]"))
    found = texts.select(text_col).mapInArrow(_training_windows, "codes binary, labels binary").orderBy(F.xxhash64("codes"), "codes", "labels").limit(windows).collect()
    table = lambda k: np.frombuffer(b"".join(bytes(r[k]) for r in found), np.uint8).reshape(-1, WINDOW)
    return learn_characters(table(0), table(1).astype(np.int64))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = 20_000, windows: int = 6000) -> DataFrame:
    """All spans of personal data in each text, null being empty.

    Returns one row per input row: doc_id; n_email, n_ip, n_card and n_phone, which count the
    pattern spans; base_sha256, the digest of those spans as `kind:start:end`, comma-joined
    (code points, end exclusive, by start); and spans, all spans written likewise.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_from(docs, id_col, text_col, rows, windows))
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[list[Span], str]] = [([], "")] * batch.num_rows
            held = [(row, text) for row, text in enumerate(t.as_py() or "" for t in batch.column(1)) if _TRIGGER.search(text)]
            for (row, text), added in zip(held, model_spans([text for _, text in held], shared.value)):
                patterns = pattern_spans(text)
                found[row] = patterns, listed(merged(text, patterns, added))
            counts = [pa.array([sum(s[1] == kind for s in patterns) for patterns, _ in found], pa.int64()) for kind in range(len(KINDS))]
            digests = [hashlib.sha256(listed(patterns).encode()).hexdigest() for patterns, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([spans for _, spans in found], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
