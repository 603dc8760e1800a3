"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, compared many at a time.

Each bit of a fingerprint is the majority among the hashes of a text's shingles. Fingerprints that differ
in at most ``radius`` bits agree on two of ``radius + 2`` pieces, so only those that share two pieces are
compared. A task holds them bit-sliced, one row of machine words for each of the 64 bits. One pass of
bitwise counters then measures 64 distances in every word, and a word is given up as soon as all of its
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import stored
from adlake.llm.components import connected_components

#: Words of a shingle, seed of its hash, and bits in which linked fingerprints may differ.
WIDTH, SEED, RADIUS = 3, 42, 3
#: Fingerprints of one group that are compared at once; a larger group is dealt out as pairs of blocks.
BLOCK_ROWS = 32_768
_BITS = 64
_FULL = np.uint64(2**64 - 1)
#: Bits compared before words are given up, and words compared at once.
_STEP, _TOGETHER = 8, 8192


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """The SimHash of a text in UTF-8: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are ``width`` words in lower case (A-Z only) with a space between, repeats included. A text with
    fewer words is one shingle, a text without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[min(width, len(words)) - 1 :]
    first = (ends - lengths)[: len(last)]
    shingles = [joined[a:b] for a, b in zip(first.tolist(), last.tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    set_in = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 255):  # so many rows fit a sum in single bytes
        set_in += np.unpackbits(hashes[at : at + 255, None].view(np.uint8), axis=1).sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * set_in > len(hashes)).view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text or b"", width) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """One row of 64-bit words for each bit of the fingerprints; place ``i`` is bit ``i % 64`` of word ``i // 64``."""
    places = np.zeros((len(prints) // 64 + 2) * 64, np.uint64)
    places[: len(prints)] = prints
    bits = np.unpackbits(places.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(planes: np.ndarray, groups: np.ndarray, gaps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of fingerprints of one group that differ in ``radius`` bits at most and lie one of ``gaps`` apart.

    Each distance is counted in one bit position of a few words. The counters start so high that one bit too
    many makes them overflow.
    """
    apart = np.ones((len(gaps), planes.shape[1] * 64), bool)
    for row, gap in zip(apart, gaps.tolist()):
        np.not_equal(groups[gap:], groups[:-gap], out=row[: len(groups) - gap])
    far = np.packbits(apart, axis=1, bitorder="little").view(np.uint64)
    row, word = np.nonzero(far != _FULL)
    far, gap = far[row, word], gaps[row]
    size = radius.bit_length()
    counters = [np.full(len(far), _FULL if 2**size - 1 - radius >> bit & 1 else 0, np.uint64) for bit in range(size)]
    for first in range(0, _BITS, _STEP):
        some, jump, turn = planes[first : first + _STEP], word + gap // 64, (gap % 64).astype(np.uint64)
        later = some[:, jump] >> turn | some[:, jump + 1] << np.uint64(64) - turn
        for carry in some[:, word] ^ later:
            for counter in counters:
                full = counter & carry
                counter ^= carry
                carry = full
            far |= carry
        live = far != _FULL
        word, gap, far, counters = word[live], gap[live], far[live], [c[live] for c in counters]
        if not len(word):
            break
    at, bit = np.nonzero(np.unpackbits(~far[:, None].view(np.uint8), axis=1, bitorder="little"))
    return word[at] * 64 + bit, word[at] * 64 + bit + gap[at]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The root of every place after the trees of each ``a`` and ``b`` are joined."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def linked(groups: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint the first place reachable over links within its group; equal groups are adjacent."""
    planes, root = bit_planes(prints), np.arange(len(prints))
    widest = np.bincount(groups).max(initial=0)
    at_once = 1 + _TOGETHER // len(planes[0])
    for gap in range(1, widest, at_once):
        root = _merge(root, *close_pairs(planes, groups, np.arange(gap, min(gap + at_once, widest)), radius))
    return root


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link every fingerprint to the first it reaches in its block. A block's rows arrive together, in ``key`` and ``pair``."""

    def found(rows: np.ndarray) -> pa.RecordBatch:
        keys, pairs, prints = rows
        new = (keys[1:] != keys[:-1]) | (pairs[1:] != pairs[:-1])
        first = linked(np.append(0, np.cumsum(new)), prints.view(np.uint64), radius)
        some = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(prints[some]), pa.array(prints[first[some]])], ["u", "v"])

    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rows, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        whole = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        if len(whole) and whole[-1] >= BLOCK_ROWS:
            yield found(rows[:, : whole[-1] + 1])
            rows = rows[:, whole[-1] + 1 :]
    if rows.shape[1]:
        yield found(rows)


def _shared_pieces(name: str, radius: int) -> Column:
    """A key for each two of ``radius + 2`` pieces of a fingerprint; its top bits say which two."""
    bounds = [_BITS * i // (radius + 2) for i in range(radius + 3)]
    pieces = [F.shiftrightunsigned(name, a).bitwiseAND(2 ** (b - a) - 1) for a, b in zip(bounds, bounds[1:])]
    widest = -(-_BITS // (radius + 2))
    return F.array(
        *[
            F.shiftleft(F.lit(at).cast("long"), 2 * widest).bitwiseOR(F.shiftleft(a, widest)).bitwiseOR(b)
            for at, (a, b) in enumerate(combinations(pieces, 2))
        ]
    )


def simhash_groups(documents: DataFrame, width: int = WIDTH, radius: int = RADIUS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``documents``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    smallest id reachable over links. Null texts and texts without words have the fingerprint zero and are
    linked like any other. A row without an id links others; its component has the smallest id of those that
    have one, or null. Repeated rows give repeated results. Other columns are ignored.

    Copies with equal fingerprints are compared once. A group of more than ``block_rows`` different fingerprints
    that share two pieces is compared block by block, in tasks of their own.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(partial(_fingerprints, width=width), "doc_id long, print long"), "fingerprints")
    distinct = stored(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")

    keyed = stored(distinct.select(F.explode(_shared_pieces("print", radius)).alias("key"), "print"), "fingerprint-keys")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = stored(shared.select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("parts")), "shared-keys")
    dealt = keyed.join(parts, "key").withColumn("own", F.pmod(F.hash("print"), "parts"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: (part != F.col("own")) | (F.col("parts") == 1))
    pairs = F.transform(others, lambda part: F.least("own", part).cast("long") * F.col("parts") + F.greatest("own", part))
    blocks = dealt.select("key", F.explode(pairs).alias("pair"), "print").repartition("key", "pair").sortWithinPartitions("key", "pair", "print")
    components = stored(connected_components(blocks.mapInArrow(partial(_links, radius=radius), "u long, v long")), "linked-fingerprints")

    members = stored(components.withColumnRenamed("node", "print").join(distinct, "print"), "members")
    firsts = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    joined = members.join(firsts, "component").select("print", "component_id")
    classes = distinct.join(joined, "print", "left").select("print", F.coalesce("component_id", "first_id").alias("component_id"))
    return signed.join(stored(classes, "classes"), "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
