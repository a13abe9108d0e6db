"""Token alignment against a direct computation with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_MODEL, PIECE_MODEL = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = "the of window stone anti-aging été 漢字 😀😀 naïve 12345 ... \n\n <|endoftext|> </s> don't  x_y".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    odd = [None, "", " ", "a", "▁", "a▁b", "\x00", " " * 6000 + "x", "é" * 300, "ab" * 400, "word " * 2000]
    return texts + odd + texts[:5]


def _direct(texts: list[str | None]) -> list[tuple]:
    library = Tokenizer.from_file(BYTE_MODEL)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)

    def piece_bytes(number: int) -> bytes:
        piece = pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()

    grouped = []
    for text in texts:
        groups: list[tuple] = []
        if text and "▁" not in text:
            found = library.encode(f" {text}", add_special_tokens=False)
            printed = {c: b for b, c in _byte_letters().items()}
            ends = defaultdict(lambda: ([], []))
            for side, tokens in enumerate((
                [(i, len(bytes(printed[c] for c in library.id_to_token(i)))) for i in found.ids],
                [(i, len(piece_bytes(i))) for i in pieces.encode(text)],
            )):
                place = 0
                for number, length in tokens:
                    place += length
                    ends[place][side].append(number)
            a, b = [], []
            for place in sorted(ends):
                a, b = a + ends[place][0], b + ends[place][1]
                if ends[place][0] and ends[place][1]:
                    groups.append((a, b))
                    a, b = [], []
            assert not a and not b
        grouped.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in grouped]
    counts = Counter(pair for found in links for pair in found)
    best: dict[int, int] = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = []
    for groups, found in zip(grouped, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            sum(found.values()),
            sum(n for pair, n in found.items() if counts[pair] == best[pair[0]]),
            sum(n * counts[pair] for pair, n in found.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def _byte_letters() -> dict[int, str]:
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + n) for n, b in enumerate(others)}


@pytest.mark.parametrize("chunk_bytes, common_pairs", [(alignment.CHUNK_BYTES, 10**6), (40, 50), (7, 0)])
def test_alignment_matches_a_direct_computation(spark, chunk_bytes, common_pairs):
    texts = _texts()
    rows = [(n if n % 9 else None, t, "x") for n, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, row string").repartition(3)
    found = alignment.align_tokens(documents, BYTE_MODEL, PIECE_MODEL, chunk_bytes, common_pairs).collect()
    expected = [(doc_id, *figures) for (doc_id, *_), figures in zip(rows, _direct(texts))]
    assert Counter(tuple(r) for r in found) == Counter(expected)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.align_tokens(documents, BYTE_MODEL, PIECE_MODEL).collect() == []
