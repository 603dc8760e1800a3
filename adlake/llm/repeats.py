"""Passages that repeat anywhere in a corpus, found by prefix-free parsing, and the texts without them.

A rolling hash marks trigger positions by content alone, so equal passages are cut into equal phrases
wherever they stand. All strings of the wanted length that start within one phrase have their first
trigger in common. They are compared as one: most phrases of a repeated passage have the same
surroundings as in another copy and settle all their strings at once, and a phrase whose text after
the trigger occurs nowhere else has no repeated string. Only at the rims of repeated passages are
single strings compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import stored
from adlake.llm.words import Fingerprints

#: Bytes of a trigger, and one trigger in so many positions on average.
TRIGGER, SPACING = 16, 64
#: Bytes from the trigger on that a phrase's strings share, as shares of their length: those that start
#: close before the trigger have more in common than those that start far from it.
SHARED = (0.75, 0.125)
#: Start positions handled at once, so that memory does not grow with the longest text.
PIECE = 1 << 20

_VALUES = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SETTLED, _SINGLE = 1, 2


def _parse(data: np.ndarray, length: int) -> Iterator[tuple[int, Fingerprints, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of a text its offset, fingerprints, and the phrases' first and last start and two keys.

    The first key is shared by all strings of the phrase that could repeat, the second fixes all of them.
    Strings without a trigger near their start are phrases of their own.
    """
    for at in range(0, len(data) - length + 1, PIECE):
        piece = data[at : at + PIECE + 2 * length]
        n = min(PIECE, len(data) - length + 1 - at)
        prints = Fingerprints(piece, _VALUES)
        triggers = np.flatnonzero(prints.rolling(TRIGGER) < np.uint64(2**64 // SPACING))
        before = np.concatenate([[-1], triggers[:-1]])[: len(triggers)]
        found, reach = [], -1
        for after in (max(TRIGGER, int(share * length)) for share in SHARED):
            lows = np.maximum(before + 1, triggers + after - length)
            highs = np.minimum(triggers - reach - 1, n - 1)
            some = (lows <= highs) & (triggers + after <= len(piece))
            found.append((lows[some], highs[some], triggers[some], triggers[some] + after))
            reach = length - after
        lows, highs, starts, ends = map(np.concatenate, zip(*found))
        near = np.zeros(n + 1, np.int8)
        np.add.at(near, lows, 1)
        np.add.at(near, highs + 1, -1)
        alone = np.flatnonzero(np.cumsum(near[:-1], dtype=np.int8) == 0)
        if len(alone):
            lows, highs = np.concatenate([lows, alone]), np.concatenate([highs, alone])
            starts, ends = np.concatenate([starts, alone]), np.concatenate([ends, alone + length // 2])
        first = prints.of(starts, ends)
        yield at, prints, lows, highs, first, prints.of(lows, highs + length)


def _represented(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each distinct pair of keys, which of them stands for every row, and how many it stands for."""
    _, index, inverse, times = np.unique(first * np.uint64(3) ^ second, return_index=True, return_inverse=True, return_counts=True)
    return index, inverse, times


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for doc_id, text, *more in zip(*(c.to_pylist() for c in batch.columns)):
            yield doc_id, np.frombuffer(text or b"", np.uint8), *more


def _batched(parts: Iterator[tuple], names: list[str], rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Numpy columns, whose first value may be one for all rows, gathered into record batches."""
    kept, size = [], 0
    for one, *columns in parts:
        kept.append((np.full(len(columns[0]), one), *(c.view(np.int64) for c in columns)))
        size += len(columns[0])
        if size >= rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*kept)], names)
            kept, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*kept)], names)


def _phrases(length: int):
    def parts(batches):
        for doc_id, data in _documents(batches):
            for at, _, lows, _, first, second in _parse(data, length):
                index, _, times = _represented(first, second)
                yield doc_id, lows[index] + at, first[index], second[index], times

    return lambda batches: _batched(parts(batches), ["doc_id", "start", "first", "second", "times"])


def _flagged(marks: np.ndarray, at: int, lows: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The flags of every phrase of a piece; ``marks`` holds four times a phrase's start plus its flags, sorted."""
    index, inverse, _ = _represented(first, second)
    starts = lows[index] + at
    found = np.minimum(np.searchsorted(marks >> 2, starts), len(marks) - 1)
    return np.where(marks[found] >> 2 == starts, marks[found] & 3, 0)[inverse]


def _strings(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """All start positions of the given phrases."""
    sizes = highs - lows + 1
    return np.arange(sizes.sum()) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)


def _rims(length: int):
    def parts(batches):
        for doc_id, data, marks in _documents(batches):
            marks = np.sort(np.array(marks, np.int64))
            for at, prints, lows, highs, first, second in _parse(data, length):
                flags = _flagged(marks, at, lows, first, second)
                for settled in (0, _SETTLED):
                    some = flags == _SINGLE + settled
                    starts = _strings(lows[some], highs[some])
                    keys = np.repeat(first[some], highs[some] - lows[some] + 1)
                    whole = prints.of(starts, starts + length)
                    index, _, times = _represented(keys, whole)
                    yield doc_id, keys[index], whole[index], times + (settled > 0), np.full(len(index), settled)

    return lambda batches: _batched(parts(batches), ["doc_id", "first", "whole", "times", "settled"])


def _without(length: int):
    def run(batches):
        rows = []
        for doc_id, data, marks, singles in _documents(batches):
            change = np.zeros(len(data) + 1, np.int32)
            if marks:
                marks, singles = np.sort(np.array(marks, np.int64)), np.array(singles or [], np.int64).view(np.uint64)
                for at, prints, lows, highs, first, second in _parse(data, length):
                    flags = _flagged(marks, at, lows, first, second)
                    whole = flags & _SETTLED > 0
                    rim = _strings(lows[flags == _SINGLE], highs[flags == _SINGLE])
                    rim = rim[np.isin(prints.of(rim, rim + length), singles)]
                    np.add.at(change, np.concatenate([lows[whole], rim]) + at, 1)
                    np.add.at(change, np.concatenate([highs[whole], rim]) + at + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            rows.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            if len(rows) >= 500:
                yield _results(rows)
                rows = []
        if rows:
            yield _results(rows)

    return run


def _results(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the passages of ``length`` bytes or more that also start anywhere else in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining UTF-8 bytes, which may split a character. A byte goes if any string of ``length`` bytes over
    it starts at another place of any document, its own included; matches never cross documents, and all
    copies go, the first included. Null and empty texts stay empty. Ids are expected to name one text each;
    repeated rows count as copies of each other, and of a row without an id nothing is removed. Other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    named = texts.where("doc_id IS NOT NULL")
    phrases = stored(named.mapInArrow(_phrases(length), "doc_id long, start long, first long, second long, times long"), "phrases")
    repeated = stored(
        phrases.groupBy("first").agg(F.sum("times").alias("n"), (F.min("second") != F.max("second")).alias("mixed")).where("n > 1").drop("n"),
        "repeated-contexts",
    )
    shared = stored(phrases.join(repeated, "first"), "shared-phrases")
    variants = stored(
        shared.where("mixed").groupBy("first", "second").agg(F.sum("times").alias("n"), F.min(F.struct("doc_id", "start")).alias("sample")),
        "variants",
    )
    same = F.col("n") > 1
    sampled = F.col("sample") == F.struct("doc_id", "start")
    mixed = shared.where("mixed").join(variants, ["first", "second"]).select(
        "doc_id", "start", (F.when(same, _SETTLED).otherwise(0) + F.when(~same | sampled, _SINGLE).otherwise(0)).alias("flags")
    )
    flags = mixed.unionByName(shared.where("NOT mixed").select("doc_id", "start", F.lit(_SETTLED).alias("flags")))
    marks = stored(flags.groupBy("doc_id").agg(F.collect_list(F.col("start") * 4 + F.col("flags")).alias("marks")), "marks")

    rimmed = marks.where(F.exists("marks", lambda m: m % 4 >= _SINGLE))
    rims = stored(named.join(rimmed, "doc_id").mapInArrow(_rims(length), "doc_id long, first long, whole long, times long, settled long"), "rims")
    twice = stored(rims.groupBy("first", "whole").agg(F.sum("times").alias("n")).where("n > 1").drop("n"), "repeated-strings")
    singles = rims.where("settled = 0").join(twice, ["first", "whole"]).groupBy("doc_id").agg(F.collect_list("whole").alias("singles"))
    found = stored(marks.join(singles, "doc_id", "left"), "found")
    return texts.join(found, "doc_id", "left").mapInArrow(_without(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
