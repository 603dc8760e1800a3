"""Near-duplicate documents: MinHash bands find candidates, signatures verify them, full shingle sets confirm them.

Copies with equal shingle sets are first reduced to one representative. Representatives that share a
band of their MinHash signatures are joined into neighbourhoods by connected components. Texts that only
have a template in common often share a band, so a neighbourhood is split again by comparing whole
signatures, which are small, with a margin that keeps every link. What is left together is compared on full
shingle sets, and the confirmed links are closed into groups. Both comparisons run in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import likely_in, stored
from adlake.llm.components import connected_components
from adlake.llm.shingles import WIDTH, linked_groups, shingle_set

#: Bands and hash minima per band. Texts with a similarity of 0.8 share no band with a probability of
#: (1 - 0.8 ** 4) ** 28, which is 4e-7.
BANDS, ROWS = 28, 4
#: Accepted probability that a link is lost because its signatures agree too little.
LOST = 1e-8
#: Bytes of text in one block of a neighbourhood; a larger neighbourhood is dealt over several.
BLOCK_BYTES = 16_000_000

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)


def hash_minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every universal hash over the shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(minima, (short[i : i + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=minima)
    return minima


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band: a fingerprint of its minima."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + column
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def least_agreement(percent: int) -> int:
    """How many minima two sets with a similarity of ``percent`` / 100 share at least, but for a probability of ``LOST``."""
    n, p, below = BANDS * ROWS, percent / 100, 0.0
    for agreeing in range(n):
        below += comb(n, agreeing) * p**agreeing * (1 - p) ** (n - agreeing)
        if below > LOST:
            return agreeing
    return n


def signature_groups(signatures: list[bytes], least: int) -> np.ndarray:
    """For each signature the index of the first one reachable over pairs that agree in ``least`` bytes or more."""
    columns = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1).T.copy()
    group = np.full(len(signatures), -1)
    rest, rest_columns = np.arange(len(signatures)), columns
    for first in range(len(signatures)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            one = queue.pop()
            gone = group[rest] >= 0
            if gone.mean() > 0.25:
                rest, rest_columns = rest[~gone], rest_columns[:, ~gone]
            if not len(rest):
                break
            agreeing = (rest_columns == columns[:, one, None]).sum(axis=0, dtype=np.uint8)
            near = rest[(agreeing >= least) & (group[rest] < 0)]
            group[near] = first
            queue.extend(near.tolist())
    return group


def _text_groups(texts: list[bytes], percent: int, width: int) -> np.ndarray:
    return linked_groups([shingle_set(text, width) for text in texts], percent)


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, same, bands, signatures = [], [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text or b"", width)
            minima = hash_minima(shingles) if len(shingles) else None
            counts.append(len(shingles))
            same.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(band_keys(minima) if len(shingles) else None)
            signatures.append(minima.astype(np.uint8).tobytes() if len(shingles) else None)
        columns = [pa.array(counts, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "same", "bands", "signature"])


def _compare(blocks: DataFrame, groups: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Apply ``groups`` to the contents of each block and link every row to the first of its group."""

    def links(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[groups([r[1] for r in rows])])], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != block:
                    if len(rows) > 1:
                        yield links(rows)
                    block, rows = key, []
                rows.append(row)
        if len(rows) > 1:
            yield links(rows)

    rows = blocks.select("block", "node", "content").repartition("block").sortWithinPartitions("block", "node")
    return rows.mapInArrow(run, "u long, v long")


def links_within(members: DataFrame, groups: Callable[[list[bytes]], np.ndarray], block_bytes: int) -> DataFrame:
    """Links ``(u, v)`` that join the rows ``(component, node, content)`` of each component as ``groups`` would join them.

    ``component`` is the smallest node of its rows. A component larger than a block is dealt over several,
    and its first row is put into each. Most rows of a large component are like the first, so this joins most of
    them, and each is read once. Only the rows left apart are then compared with all others.
    """
    size = F.octet_length("content")
    sizes = stored(members.groupBy("component").agg(F.ceil(F.sum(size) / block_bytes).cast("int").alias("blocks")), "sizes")
    dealt = members.join(sizes, "component").withColumn("own", F.pmod(F.hash("node"), "blocks"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    places = F.when(F.col("node") == F.col("component"), every).otherwise(F.array("own"))
    blocks = dealt.select("component", "node", "content", F.explode(places).alias("place"))
    links = stored(_compare(blocks.withColumn("block", F.concat_ws(":", "component", "place")), groups), "links")
    if sizes.where("blocks > 1").isEmpty():
        return links

    joined = connected_components(links).withColumnRenamed("component", "root")
    large = dealt.where("blocks > 1").join(joined, "node", "left").withColumn("apart", F.coalesce("root", "node") != F.col("component"))
    large = stored(large.drop("root"), "large")
    parts = large.where("apart").groupBy("component").agg(F.ceil(F.sum(size) / block_bytes).cast("int").alias("parts"))
    large = large.join(stored(parts, "parts"), "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    as_any = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: F.concat_ws(":", "component", "own", part))
    as_apart = F.transform(every, lambda own: F.concat_ws(":", "component", own, "part"))
    pairs = large.withColumn("block", F.explode(F.when(F.col("apart"), F.array_union(as_any, as_apart)).otherwise(as_any)))
    return links.unionByName(_compare(pairs, groups))


def near_duplicates(documents: DataFrame, percent: int = 80, block_bytes: int = BLOCK_BYTES, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Documents are linked if their sets of distinct ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, and ``component_id`` is the smallest id reachable over links. One document
    of each component is kept. Null texts and texts without words have an empty set, are linked with
    nothing and kept. A row with a null id belongs to its component but is only kept if no row there
    has an id. Repeated rows give repeated results. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(partial(_signatures, width=width), "doc_id long, n_shingles long, same binary, bands array<long>, signature binary"), "signatures")
    firsts = [F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("signature").alias("content")]
    distinct = stored(signed.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(*firsts), "distinct-sets")

    banded = distinct.select("first_id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("first_id").alias("v"), F.max("first_id").alias("last")).where("v < last").drop("last"), "shared-bands")
    near = stored(connected_components(banded.join(shared, "band").select(F.col("first_id").alias("u"), "v")), "neighbourhoods")

    signatures = stored(distinct.select(F.col("first_id").alias("node"), "content").join(near, "node"), "near-signatures")
    verified = links_within(signatures, partial(signature_groups, least=least_agreement(percent)), block_bytes // 16)
    alike = stored(connected_components(verified), "alike")

    members = likely_in(texts, alike.select("node"), "doc_id").select(F.col("doc_id").alias("node"), F.col("text").alias("content")).join(alike, "node")
    groups = connected_components(links_within(stored(members, "members"), partial(_text_groups, percent=percent, width=width), block_bytes))

    classes = stored(
        distinct.select("same", "first_id").join(groups, distinct.first_id == groups.node, "left").select("same", F.coalesce("component", "first_id").alias("component")),
        "classes",
    )
    result = signed.join(classes, "same", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def without_near_duplicates(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """The rows of ``documents`` less all but one of each group of near-duplicates; the smallest ``doc_id`` stays.

    Rows are told apart by a number of their own, as ids may be repeated or missing; a row without an id only stays
    if no row of its group has one. Rows with a null text or no words stay. All columns are returned as they are.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), width=width)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    members = stored(rows.select("row", "document.doc_id").join(groups, "row"), "row-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))["row"]
    firsts = members.groupBy("component_id").agg(first.alias("first"), F.count("row").alias("n")).where("n > 1")
    gone = members.join(stored(firsts, "firsts"), "component_id").where("row != first").select("row")
    return rows.join(gone, "row", "left_anti").select("document.*")
