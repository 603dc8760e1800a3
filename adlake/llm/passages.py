"""Passages of several sentences that documents share, found from a few windows of words chosen by their content.

In every run of neighbouring short word groups the one with the smallest fingerprint is an anchor. Where two
documents share a passage they choose the same anchors in it, so windows that start at anchors suffice to
compare, and no shared passage of the wanted length is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import likely_in, stored
from adlake.llm.words import distinct, mix, windows, words

#: Words of a group that may be an anchor, and of the window compared there.
_ANCHOR, _WINDOW = 4, 20
#: Low bits of a fingerprint that carry its place.
_PLACE = np.uint64(2**24 - 1)
_FACTORS = np.random.default_rng(20).integers(0, 2**63, _WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def smallest_places(values: np.ndarray, run: int) -> np.ndarray:
    """The places that hold the smallest value of any ``run`` neighbours, ties to the first, in order.

    Running minima from both ends of fixed blocks give each run's minimum at once. Places travel in the low bits.
    """
    every = np.arange(len(values), dtype=np.uint64)
    marked = np.full(-(-len(values) // run) * run, 2**64 - 1, np.uint64)
    marked[: len(values)] = values & ~_PLACE | every & _PLACE
    blocks = marked.reshape(-1, run)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = every[: len(values) - run + 1]
    least = np.minimum(after[: len(starts)], before[run - 1 : run - 1 + len(starts)])
    return np.unique(starts + ((least - starts) & _PLACE)).astype(np.int64)


def chosen_windows(text: bytes, length: int) -> np.ndarray:
    """Distinct fingerprints of the windows at a text's anchors; a passage of ``length`` words holds one at least."""
    hashes = words(text)[2]
    if len(hashes) < _WINDOW:
        return hashes[:0]
    groups = windows(hashes, _ANCHOR)
    anchors = smallest_places(groups, min(length - _WINDOW + 1, len(groups)))
    anchors = anchors[anchors <= len(hashes) - _WINDOW]
    return distinct(mix((hashes[anchors[:, None] + np.arange(_WINDOW)] * _FACTORS).sum(axis=1, dtype=np.uint64)))


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [chosen_windows(text, length) for text in batch.column(1).to_pylist()]
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64))], ["doc_id", "key"])


def shared_windows(documents: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id`` and ``n_shared_windows`` of every document that shares windows of 20 words with others.

    Only windows at anchors count, about one in sixteen words. A document that has a passage of ``length`` words in
    common with another one, but for the case of A-Z and white space, always shares at least one. Repeated rows
    share all they have, and rows without id or text take no part. Other columns are ignored.
    """
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = stored(texts.mapInArrow(partial(_windows, length=length), "doc_id long, key long"), "windows")
    shared = stored(found.groupBy("key").count().where("count > 1").select("key"), "shared-windows")
    return likely_in(found, shared, "key").join(shared, "key").distinct().groupBy("doc_id").agg(F.count("*").alias("n_shared_windows"))
