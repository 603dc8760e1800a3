"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Scores are inner products of whole numbers, computed exactly by Kronecker packing. The components of
several candidates are made non-negative by a bias and put into separate fields of one wide number, so a
single multiplication by an anchor's component serves them all. Sums stay within their fields, from which
the scores are read. Doubles hold whole numbers up to 53 bits, so fast matrix products apply; components
that need more bits take Python's unbounded integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.common import stored

#: Candidates, and anchors, that are compared in one task.
BLOCK_ROWS = 16_384
#: Anchors whose scores a task holds at once.
_ANCHORS = 256
#: Bits of whole numbers that a double holds, and fields of the unbounded integers used beyond.
_EXACT_BITS, _WIDE_FIELDS = 53, 16


def exact_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of each anchor with each candidate, as whole numbers of any size."""
    bias = -min(0, int(anchors.min(initial=0)), int(candidates.min(initial=0)))
    width = anchors.shape[1]
    most = width * (int(anchors.max(initial=0)) + bias) * (int(candidates.max(initial=0)) + bias)
    bits = max(1, most.bit_length())
    kind, fields = (np.float64, _EXACT_BITS // bits) if bits <= _EXACT_BITS else (object, _WIDE_FIELDS)
    left, right = anchors.astype(kind) + bias, candidates.astype(kind) + bias
    packed = np.zeros((width, -(-len(right) // fields)), kind)
    for field in range(fields):
        some = right[field::fields].T
        packed[:, : some.shape[1]] += some * 2 ** (bits * field)
    sums = left @ packed
    whole = np.int64 if kind is np.float64 else object
    sums = sums.astype(whole)
    products = np.empty((len(left), len(right)), whole)
    for field in range(fields):
        part = products[:, field::fields]
        part[:] = sums[:, : part.shape[1]] >> bits * field & 2**bits - 1
    return products - (bias * left.sum(axis=1)).astype(whole)[:, None] - (bias * right.sum(axis=1)).astype(whole) + width * bias * bias


def first_places(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The places in ``among`` with the ``count`` largest scores, ties to the earlier place."""
    if len(among) > count:
        least = np.partition(scores[among], -count)[-count]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:count]]


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which arrive together."""
    pieces: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column(0)
        cuts = np.flatnonzero(pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(key)]):
            piece = batch.slice(start, end - start)
            if pieces and piece.column(0)[0] != pieces[0].column(0)[0]:
                yield pa.Table.from_batches(pieces)
                pieces = []
            pieces.append(piece)
    if pieces:
        yield pa.Table.from_batches(pieces)


def _long(score: int) -> int:
    return max(-(2**63), min(2**63 - 1, int(score)))


Choice = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]


def _compare(choose: Choice, names: list[str]):
    """Score the anchors of every block against its candidates and keep what ``choose`` takes for each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            block = block.combine_chunks().sort_by("vec_id")
            asked, rows = block.filter(pc.field("asks")), block.filter(~pc.field("asks"))
            if not len(asked) or not len(rows):
                continue
            vectors = _matrix(block.column("vector").combine_chunks())
            asks = block.column("asks").to_numpy()
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            anchors, candidates, found = vectors[asks], vectors[~asks], []
            for at in range(0, len(anchors), _ANCHORS):
                scores = exact_products(anchors[at : at + _ANCHORS], candidates)
                for anchor, own in zip(asked.slice(at, _ANCHORS).select(["vec_id", "label", "positives"]).to_pylist(), scores):
                    found.extend((anchor["vec_id"], *more) for more in choose(anchor, ids, labels, own))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    return run


def _positives(count: int) -> Choice:
    def choose(anchor, ids, labels, scores):
        for place in first_places(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), count):
            yield int(ids[place]), _long(scores[place])

    return choose


def _negatives(count: int, low: int, high: int) -> Choice:
    def choose(anchor, ids, labels, scores):
        others = np.flatnonzero(labels != anchor["label"])
        hundredfold = 100 * scores[others]
        for positive in anchor["positives"]:
            hard = (hundredfold >= low * positive["score"]) & (hundredfold <= high * positive["score"])
            for place in first_places(scores, others[hard], count):
                yield positive["id"], positive["score"], int(ids[place]), _long(scores[place])

    return choose


def _dealt(candidates: DataFrame, anchors: DataFrame) -> DataFrame:
    """Candidates and anchors of equal ``key`` in blocks of bounded size, such that each two meet in one block.

    Both sides are cut into as many parts as their ``parts`` and ``anchor_parts`` say, and each part is sent
    to all parts of the other side.
    """

    def sent(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        part, everywhere = F.pmod(F.xxhash64("vec_id"), own), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        rows = rows.withColumn("_own", part).withColumn("_other", everywhere)
        places = ("_other", "_own") if asks else ("_own", "_other")
        positives = F.col("positives") if asks and "positives" in rows.columns else F.lit(None)
        return rows.select(
            F.concat_ws(":", "key", *places).alias("block"), F.lit(asks).alias("asks"), "vec_id", "label", "vector",
            positives.cast("array<struct<id: long, score: long>>").alias("positives"),
        )

    both = sent(candidates, "parts", "anchor_parts", False).unionByName(sent(anchors, "anchor_parts", "parts", True))
    return both.repartition("block").sortWithinPartitions("block")


def _parts(rows: Column, block_rows: int) -> Column:
    return F.ceil(rows / block_rows).cast("int")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The hard negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``; rows for which ``is_anchor`` holds are
    anchors. A score is the inner product of two vectors whose components were multiplied by ``scale`` and rounded
    down. An anchor's positives are the ``positives`` other rows of its label with the highest scores. For each, the
    negatives are the ``negatives`` highest-scoring rows of other labels whose score is ``low`` to ``high`` percent
    of the positive's. Ties go to the smaller id; with fewer rows all are taken.

    Rows without id or label take no part, nor do vectors that are null or hold null or non-finite components.
    Of rows with one id only the smallest by label and components counts. A shorter vector is filled up with
    zeros. Scores beyond 64 bits are cut to the nearest 64-bit number. Other columns are ignored.
    """
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~unfit)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    entries = stored(fit.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*"), "whole-vectors")

    sizes = entries.groupBy("label").agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"))
    sizes = stored(sizes, "label-sizes")
    of_label = sizes.where("anchors > 0").select("label", _parts(F.col("rows"), block_rows).alias("parts"), _parts(F.col("anchors"), block_rows).alias("anchor_parts"))
    keyed = entries.join(of_label, "label").withColumn("key", F.col("label"))
    pairs = _dealt(keyed, keyed.where("is_anchor")).mapInArrow(
        _compare(_positives(positives), ["anchor_id", "positive_id", "positive_score"]), "anchor_id long, positive_id long, positive_score long"
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = pairs.withColumn("at", F.row_number().over(order)).where(F.col("at") <= positives)
    chosen = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))

    total = sizes.agg(F.sum("rows").alias("rows"), F.sum("anchors").alias("anchors")).first()
    parts = {"key": F.lit(0), "parts": _parts(F.lit(total.rows or 1), block_rows), "anchor_parts": _parts(F.lit(total.anchors or 1), block_rows)}
    anchors = entries.where("is_anchor").join(stored(chosen, "positives"), "vec_id").withColumns(parts)
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _dealt(entries.withColumns(parts), anchors).mapInArrow(_compare(_negatives(negatives, low, high), names), ", ".join(f"{name} long" for name in names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
