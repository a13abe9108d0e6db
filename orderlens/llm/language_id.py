"""Identify the languages of documents as a mixture.

Each language is a distribution over byte trigrams, counted over all labelled documents. A
document is taken as a mixture of languages: expectation-maximisation estimates the share of
each language from the likelihoods of the document's trigrams, first over all languages and
then over the leading ones alone. The set of languages kept is the one whose likelihood, less
a penalty for each language in it, is largest; the language with the largest share in that set
is the document's language and the share is its score.

Before counting, ASCII letters are lower-cased and every other ASCII character counts as a
space. A null text, or one without any letter, has the language ``und`` and score 0. With no
labelled document at all, every document is ``und``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import map_partitions, rows_of, struct_udf

UNDETERMINED = "und"
_BUCKETS = 1 << 16
_FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_ITERATIONS = 12
# What a further language must gain in log-likelihood per unit of log(number of trigrams).
_PENALTY = 3.0


def trigrams(text: bytes) -> np.ndarray:
    """The hashed trigram of each position of the folded text."""
    folded = b" " + b" ".join(text.translate(_FOLD).split()) + b" "
    codes = np.frombuffer(folded, dtype=np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, dtype=np.int64)
    joined = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (joined * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text) or any(map(str.isalpha, text.decode("utf-8", "replace"))))


def _count_trigrams(batches) -> Iterator[tuple]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, dtype=np.int64))
    for lang, text in rows_of(batches):
        np.add.at(counts[lang], trigrams(text), 1)
    for lang, found in counts.items():
        buckets = np.flatnonzero(found)
        yield [lang] * len(buckets), buckets, found[buckets]


class LanguageModel:
    """Trigram distributions by language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.5
        self.likelihood = (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float64)

    def mixture(self, text: bytes) -> dict[str, float]:
        """The languages kept for a text with their shares, largest share first."""
        grams, counts = np.unique(trigrams(text), return_counts=True)
        if not len(grams) or not self.languages:
            return {}
        likelihood = self.likelihood[:, grams]
        order = np.argsort(-self._shares(likelihood, counts), kind="stable")
        penalty = _PENALTY * np.log(counts.sum() + 1)
        # The best single language counts by likelihood, which a tie in shares can hide.
        single = np.log(likelihood) @ counts
        chosen, shares, best = [int(np.argmax(single))], np.ones(1), single.max() - penalty
        for size in range(2, len(order) + 1):
            members = order[:size]
            found = self._shares(likelihood[members], counts)
            value = np.log(found @ likelihood[members]) @ counts - size * penalty
            if value <= best:
                break
            chosen, shares, best = list(members), found, value
        ranked = sorted(zip(-shares, chosen))
        return {self.languages[i]: float(-share) for share, i in ranked}

    @staticmethod
    def _shares(likelihood: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Maximum-likelihood shares of the given languages, by expectation-maximisation."""
        shares = np.full(len(likelihood), 1 / len(likelihood))
        total = counts.sum()
        for _ in range(_ITERATIONS):
            shares *= likelihood @ (counts / (shares @ likelihood)) / total
        return shares


def train(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of all texts of ``labelled`` (text, lang); null texts and labels are left out.

    The driver gets one count per language and trigram bucket, whatever the number of texts.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        F.col("lang").cast("string"), F.col("text").cast("binary")
    )
    counted = map_partitions(rows, _count_trigrams, "lang string, bucket int, n bigint")
    totals = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(totals["lang"]))
    index = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((len(languages), _BUCKETS))
    counts[[index[lang] for lang in totals["lang"]], totals["bucket"]] = totals["n"]
    return LanguageModel(languages, counts)


def _identify(shared):
    def identify(texts: list) -> tuple[list, list, list]:
        leads, scores, sets = [], [], []
        for text in texts:
            found = shared.value.mixture(text) if text and has_letter(text) else {}
            lead = next(iter(found), UNDETERMINED)
            leads.append(lead)
            scores.append(min(1.0, found.get(lead, 0.0)))
            sets.append(list(found))
        return leads, scores, sets

    return identify


def with_language(documents: DataFrame, model: LanguageModel, name: str) -> DataFrame:
    """The documents with a struct column ``name``: lang_pred, score and all languages found."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    identify = struct_udf(_identify(shared), "lang_pred string, score double, languages array<string>")
    return documents.withColumn(name, identify(F.col("text").cast("binary")))


def is_held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by the checksum of their id, is kept from training; none without id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identified(documents: DataFrame, name: str) -> DataFrame:
    """Train on the labelled documents that are not held out, and identify all documents."""
    training = documents.where(~is_held_out()).select("text", "lang")
    return with_language(documents, train(training), name)


def language_table(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score and the languages found."""
    found = identified(documents.select("doc_id", "text", "lang"), "found")
    return found.select("doc_id", is_held_out().alias("held_out"), "found.*")


def drop_unidentified(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose leading language makes up at least ``min_score`` of the text."""
    name = "__language"
    found = identified(documents, name)
    keep = (F.col(f"{name}.lang_pred") != UNDETERMINED) & (F.col(f"{name}.score") >= min_score)
    return found.where(keep).drop(name)
