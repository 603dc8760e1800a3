"""Quality rules as a short-circuit cascade: cheap rules that reject much run first.

Every rule is tried on a sample, which gives its cost and its share of rejected texts. The rules then
run in falling order of rejections per second, and a text that one rule rejects is not shown to the
next. The verdict is the same in any order; only the work differs.
"""

from __future__ import annotations

import operator
import string
import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import sampled
from adlake.llm.words import windows, words

#: Texts on which cost and selectivity of the rules are estimated.
SAMPLE_ROWS = 2000
#: Words of a window that counts as repeated when a text has it twice.
REPEAT_WIDTH = 8

_SYMBOLS = b"#*$%&|<>"
_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STARTS_CHARACTER = ((np.arange(256) & 0xC0) != 0x80) & ~_IS_SPACE


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def too_many_symbols(text: bytes) -> bool:
    """More than one markup or currency sign to twelve bytes."""
    return 12 * _count(text, _SYMBOLS) > len(text)


def shouting(text: bytes) -> bool:
    """More capitals than small letters, in a text of some length."""
    capitals = _count(text, _UPPER)
    return capitals > 40 and capitals > _count(text, _LOWER)


def keyword_list(text: bytes) -> bool:
    """Columns or keywords set apart by bars, one to every thirty bytes."""
    return 30 * text.count(b" | ") > len(text)


def repeated_lines(text: bytes) -> bool:
    """More than a third of the lines with words repeat an earlier line."""
    lines, repeated = _lines(text)
    return 3 * repeated > lines


def stuttering(text: bytes) -> bool:
    """More than three in ten words repeat the word before."""
    found = text.split()
    return 10 * sum(map(operator.eq, found, found[1:])) > 3 * len(found)


#: Name and test of each rule; a test takes a text in UTF-8 and is true if it has to go.
RULES: tuple[tuple[str, Callable[[bytes], bool]], ...] = (
    ("too_many_symbols", too_many_symbols),
    ("shouting", shouting),
    ("keyword_list", keyword_list),
    ("repeated_lines", repeated_lines),
    ("stuttering", stuttering),
)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated windows of a whole text."""
    data = np.frombuffer(text, np.uint8)
    hashes = words(text, fold=False)[2]
    seen = windows(hashes, REPEAT_WIDTH)
    repeated = 0
    if len(seen) > 1:
        order = np.argsort(seen)
        same = seen[order[1:]] == seen[order[:-1]]
        if same.any():
            change = np.zeros(len(hashes) + 1, np.int64)
            starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            change[starts] += 1
            change[starts + REPEAT_WIDTH] -= 1
            repeated = int(np.count_nonzero(np.cumsum(change[:-1])))
    counts = np.bincount(data, minlength=256)
    return len(hashes), int(counts[_STARTS_CHARACTER].sum()), int(counts[_IS_SYMBOL].sum()), _lines(text)[1], repeated


def cascade_order(documents: DataFrame, rules: Sequence[tuple[str, Callable[[bytes], bool]]] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules in falling order of rejections per second, measured on about ``sample_rows`` texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).to_pylist()]
            found = []
            for name, test in rules:
                began = time.perf_counter()
                rejected = sum(map(test, texts))
                found.append((name, rejected, time.perf_counter() - began))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["rule", "rejected", "seconds"])

    texts = sampled(documents.select(F.col("text").cast("binary")), sample_rows)
    found = texts.mapInArrow(measure, "rule string, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected").alias("n"), F.sum("seconds").alias("s"))
    worth = {row.rule: row.n / max(row.s, 1e-9) for row in found.collect()}
    return sorted((name for name, _ in rules), key=lambda name: -worth.get(name, 0.0))


def quality_verdicts(documents: DataFrame, rules: Sequence[tuple[str, Callable[[bytes], bool]]] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict for every row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (fewer than 20 words, or more than 30 % of them in repeated windows) and ``kept``, which
    is false for such texts and for those that a rule rejects. Null and empty texts have no words and fail.
    Repeated rows and null ids give rows like any other; other columns are ignored.
    """
    tests = dict(rules)
    ordered = [tests[name] for name in cascade_order(documents, rules, sample_rows)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                counts = text_counts(text or b"")
                failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
                rows.append((*counts, failed, not failed and not any(test(text) for test in ordered)))
            types = [pa.int64()] * 5 + [pa.bool_()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], RESULT_NAMES)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")


RESULT_NAMES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
