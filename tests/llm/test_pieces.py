"""The piece encoder against the SentencePiece library on texts of every kind."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from orderlens.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ALPHABETS = ["aab ", "abcdehilnorst    ", " \n\t.,;:!?-_=*#", "éüß€😀漢字かな ▁\x00﻿　", "0123 ", "=-_  "]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def coder():
    return pieces.SharedCoder(MODEL).get()


def _texts(coder):
    rng = random.Random(11)
    yield from ("", " ", "  ", "▁", "<s> </s> <unk> <0x41>", " " * 100 + "x", "ab" * 5000, "x" * 3000, "\n" * 50)
    for _ in range(4000):
        alphabet = "".join(rng.sample(ALPHABETS, rng.randint(1, 2)))
        yield "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60)))
        yield "".join(rng.choice(coder.pieces) for _ in range(rng.randint(1, 8))).replace("▁", " ")


def test_ids_and_texts_equal_those_of_the_library(coder, library):
    for text in _texts(coder):
        ids = library.encode(text)
        assert coder.encode(text) == ids, text
        assert coder.decode(ids) == library.decode(ids), text


def test_decoding_ids_that_no_text_has(coder, library):
    for ids in ([0], [0, 5, 0], [1, 15043, 2], [2], [1, 0], [15043, 15043], [228, 15043]):
        assert coder.decode(ids) == library.decode(ids)


def test_columns_hold_ids_and_texts(spark, library):
    texts = [None, "", "a b", " a  b\n", "é▁x", "a b", "word " * 3000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    found = rows.withColumn("piece_ids", pieces.encoded(spark, "text", MODEL))
    found = found.withColumn("again", pieces.decoded(spark, "piece_ids", MODEL))
    found = found.withColumn("both", pieces.encoded_and_decoded(spark, "text", MODEL)).orderBy("doc_id").collect()
    assert [tuple(r.both) for r in found] == [(r.piece_ids, r.again) for r in found]
    assert [r.piece_ids for r in found] == [library.encode(t or "", add_eos=True) for t in texts]
    assert [r.again for r in found] == [library.decode(library.encode(t or "")) for t in texts]
    empty = rows.limit(0).select(pieces.encoded(spark, "text", MODEL, mark_end=False).alias("ids"))
    assert empty.collect() == []


def test_frequent_words_stay_known_while_others_come_and_go(library, monkeypatch):
    monkeypatch.setattr(pieces, "_WORDS_KEPT", 20)
    coder, split = pieces.PieceCoder(pieces.SharedCoder(MODEL).model), []
    search = coder.split
    monkeypatch.setattr(coder, "split", lambda word: split.append(word) or search(word))
    for number in range(300):
        other = "".join(chr(97 + int(digit)) for digit in f"{number:03}")
        text = f"often {other}"
        assert coder.encode(text) == library.encode(text)
        assert len(coder) + len(coder._older) <= 20
    assert split.count("▁often") == 1
