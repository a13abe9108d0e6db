"""Encode and decode text with a SentencePiece model of the merge (BPE) type.

Merging the best pair of neighbours again and again is replaced by a search from left to right.
An Aho-Corasick automaton over the pieces finds the longest piece that starts at each place of the
text. The search takes it if it stands next to the piece before it: if merging the two
pieces' characters anew gives just these two. Otherwise it tries the next shorter piece, and where
none is left it goes back by one piece and marks the place, so that no place fails
twice. The result is exactly that of merging, in time proportional to the text.

Where no piece of the model holds both a letter and another character, stretches of either are encoded
by themselves, and short ones seen before are looked up. Characters without a piece become their UTF-8 bytes.

Null and empty texts have no pieces. Pieces that a model's user defined, or marked as unused, are
not supported.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark.sql import Column, SparkSession

from orderlens.llm.texts import struct_udf

SPACE = "▁"
# Stretches of a text that most models encode by themselves, finest first: letters or other characters
# with the spaces before them; words.
_STRETCHES = [
    re.compile(rf"{SPACE}*[^\W\d_²]+|{SPACE}*(?:[^\w{SPACE}]|[\d_²])+|{SPACE}+|.", re.DOTALL),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
    re.compile(".+", re.DOTALL),
]
_LONGEST_KEPT = 40  # characters of words that are remembered
_WORDS_KEPT = 1 << 18
_NO_PIECE = float("inf")


class PieceCoder(dict):
    """The pieces of a model, and the ids of the words met so far."""

    def __init__(self, model: bytes):
        self._model = model
        self._older: dict[str, tuple[int, ...]] = {}
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._library.get_piece_size()
        self.pieces = [self._library.id_to_piece(i) for i in range(size)]
        self.end_id = self._library.eos_id()
        self._bytes = [i for i in range(size) if self._library.is_byte(i)]
        special = {*self._bytes, *(i for i in range(size) if self._library.is_control(i) or self._library.is_unknown(i))}
        if len(self._bytes) != 256 or any(map(self._library.is_unused, range(size))):
            raise ValueError("the model needs a piece for each byte and no unused pieces")
        self._ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self._ranks = {piece: -self._library.get_score(i) for piece, i in self._ids.items()}
        self._stretches = next(s for s in _STRETCHES if all(map(s.fullmatch, self._ids)))
        self._starts = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._starts.add_word(piece, (len(piece) - 1, piece))
        self._starts.make_automaton()
        self._fits = lru_cache(1 << 18)(self._stay_apart)
        self._shorter = lru_cache(None)(self._next_shorter)
        values = {i: piece.replace(SPACE, " ").encode() for piece, i in self._ids.items()}
        values |= {i: bytes([byte]) for byte, i in enumerate(self._bytes)}
        self.bytes_of = [values.get(i, b"") for i in range(size)]
        values[self._library.unk_id()] = " ⁇ ".encode()
        self._written = [values.get(i, b"") for i in range(size)]

    def __reduce__(self):
        return PieceCoder, (self._model,)

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging gives ``before`` and ``piece`` where the two stand next to each other.

        Merging joins the best pair of neighbours first, of equal ones the leftmost.
        """
        parts, left = [*before, *piece], len(before)
        rank = self._ranks.get
        pairs = [rank(a + b, _NO_PIECE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < _NO_PIECE:
            place = pairs.index(best)
            if place == left - 1:  # a piece across the border
                return False
            left -= place < left
            joined = parts[place] + parts.pop(place + 1)
            parts[place] = joined
            del pairs[place]
            if place:
                pairs[place - 1] = rank(parts[place - 1] + joined, _NO_PIECE)
            if place < len(pairs):
                pairs[place] = rank(joined + parts[place + 1], _NO_PIECE)
        return len(parts) == (2 if before else 1)

    def _next_shorter(self, piece: str) -> str:
        return next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self._ids), piece[:1])

    def split(self, text: str) -> list[str]:
        """The pieces of a text, characters without a piece by themselves."""
        longest = [*text, ""]  # the longest piece that starts at each place
        for last, (before_last, piece) in self._starts.iter(text):
            longest[last - before_last] = piece
        failed: set[int] = set()
        fits, shorter = self._fits, self._shorter
        taken: list[str] = []
        place, before, piece = 0, "", longest[0]
        while piece:
            end = place + len(piece)
            if end not in failed and fits(before, piece):
                taken.append(piece)
                place, before, piece = end, piece, longest[end]
            elif len(piece) > 1:
                piece = shorter(piece)
            else:
                failed.add(place)
                piece = taken.pop()
                place -= len(piece)
                before = taken[-1] if taken else ""
        return taken

    def _encode_word(self, word: str) -> tuple[int, ...]:
        found: list[int] = []
        for piece in self.split(word):
            number = self._ids.get(piece)
            found += [self._bytes[b] for b in piece.encode()] if number is None else [number]
        return tuple(found)

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self._older.pop(word, None) or self._encode_word(word)
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= _WORDS_KEPT // 2:
                # Words met again move back from the older half, so frequent ones are never lost.
                self._older = dict(self)
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of a text's pieces, without those that mark its start and end."""
        stretches = self._stretches.findall(self._library.normalize(text))
        return list(chain.from_iterable(map(self.__getitem__, stretches)))

    def keeps(self, text: str) -> bool:
        """Whether the pieces of a text spell it exactly, after one space."""
        return SPACE not in text and self._library.normalize(text) == f" {text}".replace(" ", SPACE)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding puts in front is taken off again.

        Ids that mark the start or end have no text. Bytes that are no UTF-8 become U+FFFD each.
        """
        written = b"".join(map(self._written.__getitem__, ids)).decode(errors="replace")
        first = next((i for i in ids if self._written[i]), None)
        return written[1:] if first is not None and self.pieces[first].startswith(SPACE) else written


@lru_cache(4)
def _shared_coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


class SharedCoder:
    """A model that each Python process of the executors prepares once."""

    def __init__(self, model_path: str):
        with open(model_path, "rb") as file:
            self.model = file.read()

    def get(self) -> PieceCoder:
        return _shared_coder(self.model)


def encoded(spark: SparkSession, text: str, model_path: str, mark_end: bool = True) -> Column:
    """The ids of the text column ``text``, with the end id last if ``mark_end``.

    ``model_path`` is read where this is called; executors get the model from there.
    """
    shared = spark.sparkContext.broadcast(SharedCoder(model_path))

    def encode(texts: list) -> tuple[list]:
        coder = shared.value.get()
        end = [coder.end_id] if mark_end else []
        return ([coder.encode(t or "") + end for t in texts],)

    return struct_udf(encode, "ids array<int>")(text)["ids"]


def decoded(spark: SparkSession, ids: str, model_path: str) -> Column:
    """The text of the ids in the column ``ids``; null has the empty text."""
    shared = spark.sparkContext.broadcast(SharedCoder(model_path))

    def decode(rows: list) -> tuple[list]:
        coder = shared.value.get()
        return ([coder.decode(row or []) for row in rows],)

    return struct_udf(decode, "text string")(ids)["text"]


def encoded_and_decoded(spark: SparkSession, text: str, model_path: str) -> Column:
    """A struct of the ids of a text with the end id last, and of the text that they decode to.

    Both are made in one Python process, so ids do not travel to a second one with a model of its own.
    """
    shared = spark.sparkContext.broadcast(SharedCoder(model_path))

    def encode(texts: list) -> tuple[list, list]:
        coder = shared.value.get()
        ids = [coder.encode(t or "") + [coder.end_id] for t in texts]
        return ids, list(map(coder.decode, ids))

    return struct_udf(encode, "ids array<int>, text string")(text)
