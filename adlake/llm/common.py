"""Reading the corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.session import fresh_location


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back.

    This cuts the lineage, so a lost executor costs no recomputation of earlier steps, and it gives
    joins on these rows a shuffle of their own, which adaptive execution can split for hot keys.
    """
    path = fresh_location(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sampled(rows: DataFrame, size: int, seed: int = 11) -> DataFrame:
    """About ``size`` rows drawn evenly from the whole table; all of them if there are no more."""
    return rows.sample(fraction=min(1.0, size / max(1, rows.count())), seed=seed)


#: Bits of the filter that ``likely_in`` builds, whatever the number of ids.
FILTER_BITS = 1 << 24


def likely_in(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The rows whose long column ``name`` may be in the one column of ``ids``; none that is goes missing.

    A hashed bitmap of fixed size reaches every task, so rows with wide columns can be left out before a
    join shuffles them. The more ids there are, the more other rows pass.
    """
    slot = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast("long")), F.lit(FILTER_BITS))
    words = ids.groupBy(F.floor(slot / 32).cast("int").alias("word")).agg(F.bit_or(F.pow(F.lit(2), slot % 32).cast("long")).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    for row in words.collect():
        bitmap[row.word] = row.bits
    return rows.withColumn("_slot", F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS))).mapInArrow(_passing(bitmap), rows.schema)


def _passing(bitmap: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            found = bitmap[slots // 32] >> (slots % 32).astype(np.uint32) & 1
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(found.astype(bool)))

    return run
