"""Find secrets in documents: by pattern, and by a sequence model of what surrounds them.

Three patterns find assignments to secret names, access keys and long hexadecimal strings. A
linear-chain conditional random field adds spans of its own: it tags tokens as beginning a
secret, continuing one or lying outside, from the token's shape, the words next to it and
features of the whole document, and the best sequence of tags is found by Viterbi's algorithm.
It is trained on the spans that the patterns find in at most ``max_documents`` documents, on
their whole texts.

Every token of a text can be tagged. What a token adds to a sequence's score depends on single
words only, so it is looked up by word. Tokens that no stretch of secrets could hold without
losing to a stretch of outside tags are outside in the best sequence; only the others are decoded.

Positions count code points, the end is exclusive. Null and empty texts hold no secrets.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import struct_udf

KINDS = ("assign", "access", "hex", "learned")
MAX_DOCUMENTS = 20_000
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHARS = r"A-Za-z0-9+/_.\-"
_TOKEN = re.compile(rf"[{_CHARS}]+|[^\s{_CHARS}]+")
_SHAPES = str.maketrans(
    {c: "a" for c in "abcdefghijklmnopqrstuvwxyz"}
    | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    | {c: "9" for c in "0123456789"}
)
_OUTSIDE, _BEGIN, _INSIDE = range(3)
_FEATURES = 1 << 12
_OWN = 4  # features of a word's own shape; one each for the next word, the one after and the one before follow
_MAX_WORDS = 1 << 18  # words whose scores a task remembers
_STEP_TOKENS = 1 << 18
_NEVER = -1e9
_SPANS = "spans array<struct<kind:int,start:int,end:int>>"

Span = tuple[int, int, int]  # place of the kind in KINDS, start, end


def pattern_spans(text: str) -> list[Span]:
    """Spans of the three patterns, leftmost and without overlap within a kind."""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += [(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(1, m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(2, m.start(), m.end()) for m in _HEX.finditer(text)]
    return spans


def _number(name: str) -> int:
    return zlib.crc32(name.encode()) % _FEATURES


def _word_features(word: str) -> list[int]:
    """What a word tells of itself, of the next word, of the one after that and of the one before."""
    shape = word.translate(_SHAPES)
    changes = sum(a != b for a, b in zip(shape, shape[1:]))
    kinds = "".join(sorted(set(shape)))
    names = [
        f"kinds {kinds}",
        f"kinds {kinds} length {min(len(word) // 8, 6)}",
        f"changes {min(changes // 3, 6)}",
        f"hex {re.fullmatch('[0-9a-f]+', word) is not None}",
        f"before 0 {word.lower()}",
        f"before 1 {word.lower()}",
        f"after {word[:12].lower()}",
    ]
    return [_number(name) for name in names]


class Vocabulary(dict):
    """Numbers words as they come, and keeps the features of each; the empty word is 0."""

    def __init__(self):
        self.features = array("H")
        self._codes = bytearray()  # 1 for long words with a digit
        self[""]

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.features.extend(_word_features(word))
        self._codes.append(len(word) >= 8 and re.search("[0-9]", word) is not None)
        return number

    def take_features(self) -> np.ndarray:
        """The features of the words that are new since the last call, one row for each."""
        taken, self.features = self.features, array("H")
        return np.frombuffer(taken, dtype=np.uint16).reshape(-1, _OWN + 3)

    def read(self, text: str) -> tuple[np.ndarray, list[int]]:
        """The text's words, with two empty ones before and one after, and the document's features."""
        words = _TOKEN.findall(text)
        numbers = np.fromiter(map(self.__getitem__, ["", "", *words, ""]), dtype=np.int32, count=len(words) + 3)
        codes = int(np.frombuffer(self._codes, dtype=np.uint8)[numbers].sum())
        per_code = min(len(text) // codes, 1 << 20) if codes else 1 << 20
        return numbers, [_number("any"), _number(f"document {per_code.bit_length()}")]


def _value_spans(text: str) -> list[tuple[int, int]]:
    """The secrets themselves in the patterns' spans, without the names they are assigned to."""
    spans = [(s, e) for kind, s, e in pattern_spans(text) if kind]
    return spans + [m.span(1) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]


def _tags(text: str) -> np.ndarray:
    """Training tags of a text's tokens: where the patterns find secrets."""
    tags = np.zeros(0, dtype=np.int8)
    if spans := _value_spans(text):
        places = np.array([m.span() for m in _TOKEN.finditer(text)])
        tags = np.zeros(len(places), dtype=np.int8)
        for start, end in sorted(spans):
            inside = np.flatnonzero((places[:, 0] < end) & (start < places[:, 1]) & (tags == _OUTSIDE))
            tags[inside] = _INSIDE
            tags[inside[:1]] = _BEGIN
    return tags


class TagModel:
    """Weights of the features for each tag, and of each tag after each other one."""

    def __init__(self, weights: np.ndarray, follow: np.ndarray):
        self.weights, self.follow = weights, follow
        self._forget()

    def _forget(self) -> None:
        self._words, self._scores = Vocabulary(), np.zeros((1024, 12))

    def __getstate__(self):
        return self.weights, self.follow

    def __setstate__(self, state) -> None:
        self.__init__(*state)

    def _tag(self, emitted: np.ndarray) -> list[int]:
        """The best sequence of tags for tokens that have outside tokens around them."""
        score, back = self.follow[_OUTSIDE] + emitted[0], []
        for own in emitted[1:]:
            reached = score[:, None] + self.follow
            back.append(reached.argmax(axis=0))
            score = reached.max(axis=0) + own
        tags = [int((score + self.follow[:, _OUTSIDE]).argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]

    def _emitted(self, text: str) -> np.ndarray:
        numbers, document = self._words.read(text)
        if self._words.features:
            new, known = self._words.take_features(), len(self._words)
            if known > len(self._scores):
                self._scores = np.concatenate([self._scores, np.zeros((known, 12))])
            own, others = self.weights[new[:, :_OWN]].sum(axis=1), self.weights[new[:, _OWN:]]
            self._scores[known - len(new) : known] = np.hstack([own, others.reshape(-1, 9)])
        scores = self._scores.take(numbers, axis=0)
        found = scores[2:-1, :3] + scores[1:-2, 3:6] + scores[:-3, 6:9] + scores[3:, 9:]
        return found + self.weights[document].sum(axis=0)

    def tags(self, emitted: np.ndarray) -> dict[int, int]:
        """The tokens that are not outside in the best sequence, with their tags."""
        outside = self.follow[_OUTSIDE, _OUTSIDE]
        # At most what a token gains by another tag than outside, and what leaving the stretch gains.
        gains = emitted[:, 1:].max(axis=1) - emitted[:, 0] + (self.follow[:, 1:].max() - outside)
        leaving = self.follow[1:, _OUTSIDE].max() - outside
        total = np.concatenate([[0.0], np.cumsum(gains)])
        most = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
        possible = np.flatnonzero(most + leaving > -1e-6)
        found = {}
        for run in np.split(possible, np.flatnonzero(np.diff(possible) > 1) + 1) if len(possible) else []:
            found |= {int(t): tag for t, tag in zip(run, self._tag(emitted[run])) if tag != _OUTSIDE}
        return found

    def spans(self, text: str) -> list[tuple[int, int]]:
        if len(self._words) > _MAX_WORDS:
            self._forget()
        found: list[tuple[int, int]] = []
        if tags := self.tags(self._emitted(text)):
            places = [m.span() for m in _TOKEN.finditer(text)]
            for token, tag in tags.items():
                if tag == _BEGIN:
                    found.append(places[token])
                else:
                    found[-1] = (found[-1][0], places[token][1])
        return found


class _Texts:
    """Tokens of texts, longest text first, ordered by their place in the text and then by text."""

    def __init__(self, texts: list[tuple[np.ndarray, list[int], np.ndarray]], features: np.ndarray):
        lengths = np.array([len(numbers) - 3 for numbers, _, _ in texts])
        self.active = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        self.starts = np.concatenate([[0], np.cumsum(self.active)])
        self.last = self.starts[lengths - 1] + np.arange(len(texts))
        self.text = np.concatenate([np.arange(n, dtype=np.int32) for n in self.active])
        order = np.repeat(np.arange(lengths[0], dtype=np.int32), self.active)
        offsets = np.concatenate([[0], np.cumsum(lengths + 3)[:-1]])
        place = offsets[self.text] + order
        numbers = np.concatenate([numbers for numbers, _, _ in texts])
        self.features = [column.astype(np.int64) for column in features[numbers[place + 2], :_OWN].T]
        self.features += [features[numbers[place + k], _OWN + n].astype(np.int64) for n, k in enumerate((1, 0, 3))]
        documents = np.array([document for _, document, _ in texts])
        self.features += [column[self.text] for column in documents.T]
        self.tags = np.zeros(len(place), dtype=np.int8)
        for n, (_, _, tags) in enumerate(texts):
            for t in np.flatnonzero(tags):
                self.tags[self.starts[t] + n] = tags[t]
        self.before = np.arange(self.active[0], len(place)) - np.repeat(self.active[:-1], self.active[1:])

    def add_slopes(self, slopes, weights: np.ndarray, follow: np.ndarray) -> None:
        """Add observed less expected counts of the features and of the pairs of tags."""
        emitted = sum(weights.take(column, axis=0) for column in self.features)
        emitted = np.exp(emitted - emitted.max(axis=1, keepdims=True))
        step, ones = np.exp(follow), np.ones((3, 1))
        forward, backward = np.empty_like(emitted), np.empty_like(emitted)
        last = step[_OUTSIDE][None, :]
        for t, n in enumerate(self.active):
            here = slice(self.starts[t], self.starts[t] + n)
            now = (last[:n] @ step if t else last) * emitted[here]
            now /= now @ ones
            forward[here] = last = now
        backward[:] = step[:, _OUTSIDE]  # what stands behind the last token of each text
        for t in range(len(self.active) - 1, 0, -1):
            here = slice(self.starts[t], self.starts[t + 1])
            now = (emitted[here] * backward[here]) @ step.T
            now /= now @ ones
            backward[self.starts[t - 1] : self.starts[t - 1] + self.active[t]] = now
        missing = forward * backward
        missing /= -(missing @ ones)
        missing[np.arange(len(missing)), self.tags] += 1
        for tag in range(3):
            weight = np.ascontiguousarray(missing[:, tag])
            slope = slopes[0][:, tag]
            slopes[0][:, tag] += sum(np.bincount(column, weight, _FEATURES) for column in self.features)
        first, later = self.active[0], emitted[self.active[0] :] * backward[self.active[0] :]
        earlier = forward[self.before]
        slopes[1] -= step * ((earlier / ((earlier @ step * later) @ ones)).T @ later)
        pairs = self.tags[self.before] * 3 + self.tags[first:]
        slopes[1] += np.bincount(pairs, minlength=9).reshape(3, 3)
        slopes[1][_OUTSIDE] += missing[:first].sum(axis=0)
        slopes[1][:, _OUTSIDE] += missing[self.last].sum(axis=0)


def train_tags(texts: Iterable[str], steps: int = 150) -> TagModel | None:
    """Fit a model to the patterns' secrets in whole texts by gradient ascent on their likelihood.

    Each step reads the next texts of about ``_STEP_TOKENS`` tokens, or all if there are fewer;
    every text is read at least once. Returns None if the texts hold no secret to learn from.
    """
    words = Vocabulary()
    ordered = sorted(texts, key=lambda text: (len(text), zlib.crc32(text.encode())))
    read = [(*words.read(text), _tags(text)) for text in ordered]
    read = sorted((r for r in read if len(r[0]) > 3), key=lambda r: -len(r[0]))
    if not any(tags.any() for _, _, tags in read):
        return None
    groups = np.cumsum([len(numbers) for numbers, _, _ in read]) // _STEP_TOKENS
    batches = [[r for _, r in group] for _, group in groupby(zip(groups, read), key=lambda g: g[0])]
    features = words.take_features()
    weights, follow = np.zeros((_FEATURES, 3)), np.zeros((3, 3))
    forbidden = np.zeros((3, 3))
    forbidden[_OUTSIDE, _INSIDE] = _NEVER
    size = [np.full_like(weights, 1e-6), np.full_like(follow, 1e-6)]
    for step in range(max(steps, len(batches))):
        slopes = [-0.01 / len(batches) * weights, -0.01 / len(batches) * follow]
        _Texts(batches[step % len(batches)], features).add_slopes(slopes, weights, follow + forbidden)
        for values, slope, seen in zip((weights, follow), slopes, size):
            seen += slope**2
            values += 0.3 * slope / np.sqrt(seen)
    return TagModel(weights, follow + forbidden)


def train(documents: DataFrame, max_documents: int = MAX_DOCUMENTS) -> TagModel | None:
    """Learn from the patterns' spans in up to ``max_documents`` documents, by hash of their id.

    Returns None if they hold no secret to learn from.
    """
    sample = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = documents.where("text is not null").join(F.broadcast(sample), "doc_id").select("text")
    return train_tags(texts.toArrow()["text"].to_pylist())


def all_spans(text: str | None, model: TagModel | None) -> list[Span]:
    """The patterns' spans and the model's further ones, by start and kind."""
    spans = pattern_spans(text or "")
    learned = model.spans(text) if model and text else []
    further = [(3, s, e) for s, e in learned if not any(a < e and s < b for _, a, b in spans)]
    return sorted(spans + further, key=lambda s: (s[1], s[0]))


def _scan(shared):
    def scan(texts: list) -> tuple[list]:
        names = ("kind", "start", "end")
        return ([[dict(zip(names, s)) for s in all_spans(text, shared.value)] for text in texts],)

    return scan


def find_secrets(documents: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The doc_id of every document with its ``spans``: kind (place in KINDS), start and end."""
    rows = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(train(rows, max_documents))
    return rows.select("doc_id", struct_udf(_scan(shared), _SPANS)("text")["spans"].alias("spans"))


def secret_summary(documents: DataFrame) -> DataFrame:
    """Per document: spans by pattern, a digest of those, and all spans as text."""

    def written(spans):
        kinds = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(
            F.transform(
                spans,
                lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]),
            ),
            ",",
        )

    spans = F.col("spans")

    def count_of(kind: int):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count_of(kind).alias(f"n_{KINDS[kind]}") for kind in range(3)]
    return find_secrets(documents).select(
        "doc_id",
        *counts,
        F.sha2(written(F.filter(spans, lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )
