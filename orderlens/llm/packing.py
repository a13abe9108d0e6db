"""Pack documents into training sequences of several permitted lengths.

A document is a run of tokens followed by one end-of-text token; one longer than the longest
sequence is cut into pieces of that length. Pieces are packed longest first. Each goes into
the open sequence that it fills best; if it fits none, a new sequence is opened. Which length to
open for pieces of which size is chosen for all sizes together, by the cost of the whole group:
a longer sequence may leave less room unused than two short ones. At the end each sequence
shrinks to the shortest permitted length that holds its contents.

Documents are dealt at random into groups of about ``group_bytes`` of text, and each group is
packed by itself, so the work spreads and the last sequences of a group are all that a larger
group could have filled better.

By default a token is a word with the white space after it, so pieces never cut a word. A null
or empty text is a piece with nothing but its end token: every document is placed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import map_partitions, rows_of

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
GROUP_BYTES = 32 << 20
_WORDS = re.compile(r"\s*\S+\s*|\s+")
_SEQUENCES = (
    "sequence_id string, capacity int, n_tokens int, "
    "pieces array<struct<doc_id:bigint,first_token:int,n_tokens:int,text:string>>"
)


def word_tokens(text: str) -> list[str]:
    """Words with the white space around them; joined, they are the text."""
    return _WORDS.findall(text)


def _cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention over its length."""
    return length * (1 + length / 65_536)


class BestFit:
    """Sequences being filled, found by the room that they have left."""

    def __init__(self):
        self.contents: list[list[int]] = []
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set if a sequence has r tokens of room

    def place(self, piece: int, size: int, length: int) -> None:
        """Put a piece of ``size`` tokens where it fits best, or into a new sequence of ``length``."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            room, sequence = length, len(self.contents)
            self.contents.append([])
        self.contents[sequence].append(piece)
        if room := room - size:
            self.by_room.setdefault(room, []).append(sequence)
            self.rooms |= 1 << room


def _pack_with(sizes: list[int], lengths: list[int], opened: list[int]) -> list[tuple[int, list[int]]]:
    """Pack, opening ``opened[k]`` for a piece whose shortest permitted length is ``lengths[k]``."""
    packer = BestFit()
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        packer.place(piece, sizes[piece], opened[bisect_left(lengths, sizes[piece])])
    used = [sum(sizes[i] for i in contents) for contents in packer.contents]
    return [(lengths[bisect_left(lengths, total)], contents) for total, contents in zip(used, packer.contents)]


def pack(
    sizes: list[int], lengths: tuple[int, ...] = SEQUENCE_LENGTHS, cost: Callable[[int], float] = _cost
) -> list[tuple[int, list[int]]]:
    """Sequences as (length, piece numbers) for pieces of the given sizes.

    Starting from the shortest length for every size, the length opened for one class of sizes
    is changed as long as that makes the whole packing cheaper.
    """
    lengths = sorted(lengths)

    def packed(opened: list[int]) -> tuple[float, list[tuple[int, list[int]]]]:
        sequences = _pack_with(sizes, lengths, opened)
        return sum(cost(length) for length, _ in sequences), sequences

    opened = list(lengths)
    least, best = packed(opened)
    improved = True
    while improved:
        improved = False
        for k in range(len(lengths) - 1):
            for length in lengths[k:]:
                if length == opened[k]:
                    continue
                changed = [*opened[:k], length, *opened[k + 1 :]]
                total, sequences = packed(changed)
                if total < least:
                    least, best, opened, improved = total, sequences, changed, True
    return best


def _pack_group(lengths: tuple[int, ...], tokenize: Callable[[str], list[str]]):
    longest = max(lengths)

    def sequences(group: str, pieces: list[tuple]) -> Iterator[tuple]:
        for number, (capacity, contents) in enumerate(pack([p[2] for p in pieces], lengths)):
            held = [pieces[i] for i in contents]
            yield f"{group}-{number}", capacity, sum(p[2] for p in held), [
                dict(zip(("doc_id", "first_token", "n_tokens", "text"), p)) for p in held
            ]

    def cut(doc_id: int | None, text: str) -> Iterator[tuple]:
        tokens = tokenize(text)
        for start in range(0, len(tokens) + 1, longest):  # the end token counts as one more
            part = tokens[start : start + longest]
            yield doc_id, start, min(longest, len(tokens) + 1 - start), "".join(part)

    def packed(batches) -> Iterator[tuple]:
        group, pieces = None, []
        for number, doc_id, text in rows_of(batches):
            if number != group and pieces:
                yield zip(*sequences(str(group), pieces))
                pieces = []
            group = number
            pieces.extend(cut(doc_id, text or ""))
        if pieces:
            yield zip(*sequences(str(group), pieces))

    return packed


def pack_documents(
    documents: DataFrame,
    lengths: tuple[int, ...] = SEQUENCE_LENGTHS,
    tokenize: Callable[[str], list[str]] = word_tokens,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Training sequences: sequence_id, capacity, n_tokens and the pieces in them, with text.

    ``tokenize`` cuts a text into tokens that join to the text again.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(total / group_bytes))
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group")
    dealt = documents.select(group, F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = dealt.repartition("group").sortWithinPartitions("group", F.xxhash64("doc_id", "text"))
    return map_partitions(ordered, _pack_group(lengths, tokenize), _SEQUENCES)
