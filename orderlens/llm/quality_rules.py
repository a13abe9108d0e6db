"""Filter documents by rules learned from labelled examples.

``text_statistics`` measures each text. ``learn_rules`` covers the junk among labelled
documents one rule after another: a rule grows by the threshold condition that gains the most
information, loses its last conditions again while that helps on rows it has not seen, and the
rows it catches leave the data before the next rule. The result is an ordered list of
conjunctions over named statistics, applied as one Spark conditional expression.

Words are runs of characters other than ASCII white space. Null text has no words. The learned
rules depend on at most ``max_labelled`` labelled documents, taken by the hash of their id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import struct_udf

MAX_LABELLED = 20_000
WINDOW_WORDS = 8
_WHITE = b" \t\n\v\f\r"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes after the first of a character
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SMALL = _CAPITALS.lower()
_DIGITS = b"0123456789"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FURTHER = ["n_distinct_words", "n_capitals", "n_small", "n_digits", "n_marks", "n_lines"]
_SCHEMA = ", ".join(f"{c} bigint" for c in _COUNTS + _FURTHER)
_FACTORS = np.array([pow(6364136223846793005, k, 1 << 64) for k in range(WINDOW_WORDS)], dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur at least twice in the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        windows += hashes[k : k + n] * factor
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW_WORDS] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _count(text: bytes, kept_out: bytes) -> int:
    return len(text) - len(text.translate(None, kept_out))


def _statistics(texts: list) -> list[list]:
    rows = []
    for text in texts:
        text = text or b""
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
        rows.append(
            (
                len(words),
                len(text.translate(None, _WHITE + _CONTINUED)),
                _count(text, _SYMBOLS),
                len(lines) - len(set(lines)),
                repeated_words(words),
                len(set(words)),
                _count(text, _CAPITALS),
                _count(text, _SMALL),
                _count(text, _DIGITS),
                _count(text, b"!?"),
                len(lines),
            )
        )
    return [list(column) for column in zip(*rows)] or [[] for _ in _COUNTS + _FURTHER]


def with_statistics(documents: DataFrame, name: str) -> DataFrame:
    """The documents with a struct column ``name`` of counts over the whole text."""
    return documents.withColumn(name, struct_udf(_statistics, _SCHEMA)(F.col("text").cast("binary")))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def measures() -> dict[str, Column]:
    """Named measures over the statistics columns, for the rules to set thresholds on."""
    return {
        "word_length": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "word_chars"),
        "repeated_line_share": _share("n_dup_lines", "n_lines"),
        "repeated_word_share": _share("n_repeat_words", "n_words"),
        "distinct_word_share": _share("n_distinct_words", "n_words"),
        "capital_share": _share("n_capitals", "word_chars"),
        "small_share": _share("n_small", "word_chars"),
        "digit_share": _share("n_digits", "word_chars"),
        "mark_share": _share("n_marks", "word_chars"),
        "words_per_line": _share("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    """``measure`` at least (or at most) ``threshold``."""

    measure: str
    at_least: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.measure]
        return column >= self.threshold if self.at_least else column <= self.threshold

    def expression(self) -> Column:
        column = measures()[self.measure]
        return column >= self.threshold if self.at_least else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _matches(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    found = np.ones(n, dtype=bool)
    for condition in rule:
        found &= condition.holds(values)
    return found


def _best_condition(values, junk, covered) -> Condition | None:
    """The condition whose addition gains the most information about junk."""
    p0, n0 = (covered & junk).sum(), (covered & ~junk).sum()
    before = np.log2(p0 / (p0 + n0))
    best, gain = None, 1e-9
    for name, column in values.items():
        for cut in np.unique(np.quantile(column[covered], np.linspace(0, 1, 65))):
            for at_least in (True, False):
                condition = Condition(name, at_least, float(cut))
                held = covered & condition.holds(values)
                p, n = (held & junk).sum(), (held & ~junk).sum()
                if p and (found := p * (np.log2(p / (p + n)) - before)) > gain:
                    best, gain = condition, found
    return best


def _grow(values, junk) -> Rule:
    rule: Rule = ()
    covered = np.ones(len(junk), dtype=bool)
    while (covered & ~junk).any() and len(rule) < 4:
        condition = _best_condition(values, junk, covered)
        if condition is None:
            break
        rule += (condition,)
        covered &= condition.holds(values)
    return rule


def _worth(rule: Rule, values, junk) -> float:
    found = _matches(rule, values, len(junk))
    p, n = (found & junk).sum(), (found & ~junk).sum()
    return (p - n) / (p + n) if p + n else -1.0


def learn_rules(values: dict[str, np.ndarray], junk: np.ndarray, min_precision: float = 0.9) -> list[Rule]:
    """Rules that catch junk rows, in the order they were learned.

    Two rows in three grow a rule and the third prunes it; a rule must be right on at least
    ``min_precision`` of the pruning rows that it catches.
    """
    rules: list[Rule] = []
    left = np.ones(len(junk), dtype=bool)
    growing = np.arange(len(junk)) % 3 != 0
    while (left & junk & growing).sum() >= 5:
        grow, prune = left & growing, left & ~growing
        rule = _grow({k: v[grow] for k, v in values.items()}, junk[grow])
        unseen, truth = {k: v[prune] for k, v in values.items()}, junk[prune]
        shorter = [rule[:n] for n in range(len(rule), 0, -1)]
        rule = max(shorter, key=lambda r: _worth(r, unseen, truth), default=())
        if not rule or _worth(rule, unseen, truth) < 2 * min_precision - 1:
            break
        rules.append(rule)
        left &= ~_matches(rule, values, len(junk))
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """The number of the first rule that a row's statistics match, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        matched = F.lit(True)
        for condition in rule:
            matched &= condition.expression()
        found = F.when(matched, F.lit(number)).otherwise(found)
    return found


def train_rules(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn rules from at most ``max_labelled`` documents with a quality of 0 (junk) or 1."""
    sample = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    rows = with_statistics(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "counts"
    )
    table = (
        rows.select("doc_id", "quality", "counts.*")
        .select("doc_id", "quality", *[c.alias(n) for n, c in measures().items()])
        .toPandas()
        .sort_values("doc_id")
    )
    values = {name: table[name].to_numpy(dtype=float) for name in measures()}
    return learn_rules(values, table["quality"].to_numpy() == 0)


def quality_verdicts(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Per document its counts, whether the base limits fail it, the rule it matches and whether it is kept."""
    rules = train_rules(documents, labels, max_labelled)
    measured = with_statistics(documents.select("doc_id", "text"), "counts").select("doc_id", "counts.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id",
        *_COUNTS,
        failed.alias("base_failed"),
        rules_expression(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
