"""As-of join: for each left row, the right row with the same key and the nearest time on one side.

Spark has no native as-of join. This one is built from windows and aggregates so that it stays
linear and skew-tolerant:

1. Right rows are restricted to keys that occur on the left (a semi-join).
2. Times become microsecond numbers and are cut into fixed buckets. Inside each (key, bucket), one
   window over right and left rows sorted by time (same-time right rows by the tie rule) finds the
   nearest right row within the bucket.
3. Each (key, bucket) of right rows is summarised by its last row (a grouped ``min`` combined on
   the map side). A second window per key over
   these summaries carries the nearest row of an earlier bucket forward. It holds at most one row
   per bucket that has activity, which is bounded by the time span, not by the data volume.

A key with very many rows is therefore spread over all its buckets instead of landing in one task,
and no pairs of left and right rows are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators.clean import Order, best_row_per_key

HOUR_MICROS = 3_600 * 1_000_000
_EPOCH = "1970-01-01 00:00:00"


def micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def asof_match(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    ties: Sequence[Order] = (),
    direction: str = "backward",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Match each distinct ``(key, left_time)`` of ``left`` to one row of ``right``.

    ``backward`` finds the right row with the greatest ``right_time <= left_time``; ``forward`` the
    smallest ``right_time >= left_time``. Right rows at the same time are ranked by ``ties``.
    Returns ``key``, ``left_time``, ``match_time`` and the ``payload`` columns of the match (NULL
    when there is none). Rows with a NULL key or time never match and are not returned.
    """
    sign = 1 if direction == "backward" else -1
    lkeys = (
        left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull())
        .select(key, F.col(left_time).alias("_lt"))
        .distinct()
        .withColumn("_t", micros("_lt") * sign)
    )
    rrows = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        key, F.col(right_time).alias("_rt"), *payload
    )
    rrows = rrows.join(lkeys.select(key).distinct(), key, "left_semi")
    rrows = rrows.withColumn("_t", micros("_rt") * sign).withColumn("_b", F.floor(F.col("_t") / bucket_micros))

    hit = F.struct(F.col("_t"), F.col("_rt").alias("match_time"), *[F.col(c) for c in payload])
    right_side = rrows.select(key, "_t", "_b", F.lit(0).alias("_kind"), hit.alias("_hit"), F.lit(None).cast("timestamp_ntz").alias("_lt"), *[o.column for o in ties if o.column not in (key,)])
    hit_type = right_side.schema["_hit"].dataType
    left_side = lkeys.select(
        key, "_t", F.floor(F.col("_t") / bucket_micros).alias("_b"), F.lit(1).alias("_kind"),
        F.lit(None).cast(hit_type).alias("_hit"), "_lt",
        *[F.lit(None).cast(right_side.schema[o.column].dataType).alias(o.column) for o in ties if o.column not in (key,)],
    )
    rows = right_side.unionByName(left_side)

    # Same-time right rows sort so the preferred one comes last; left rows follow them.
    prefer_last = [F.col(o.column).asc_nulls_first() if o.descending else F.col(o.column).desc_nulls_first() for o in ties]
    upto_here = Window.partitionBy(key, "_b").orderBy("_t", "_kind", *prefer_last).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("_near", F.last("_hit", ignorenulls=True).over(upto_here)).where(F.col("_kind") == 1)

    # Last right row of each bucket: latest time, then the tie rule.
    last_in_bucket = best_row_per_key(
        rrows.select(key, "_b", F.col("_t").alias("_order_t"), *[o.column for o in ties], hit.alias("_hit")),
        [key, "_b"], [Order("_order_t", descending=True), *ties],
    ).select(key, "_b", "_hit")
    left_buckets = lkeys.select(key, F.floor(F.col("_t") / bucket_micros).alias("_b")).distinct()
    summaries = last_in_bucket.select(key, "_b", F.lit(1).alias("_kind"), "_hit").unionByName(
        left_buckets.select(key, "_b", F.lit(0).alias("_kind"), F.lit(None).cast(hit_type).alias("_hit"))
    )
    earlier = Window.partitionBy(key).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = summaries.withColumn("_carry", F.last("_hit", ignorenulls=True).over(earlier)).where(F.col("_kind") == 0)

    matched = near.join(carry.select(key, "_b", "_carry"), [key, "_b"], "left")
    best = F.coalesce(F.col("_near"), F.col("_carry"))
    return matched.select(
        key,
        F.col("_lt").alias(left_time),
        best["match_time"].alias("match_time"),
        *[best[c].alias(c) for c in payload],
    )
