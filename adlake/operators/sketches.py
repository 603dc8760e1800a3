"""Approximate distinct counts and quantiles that merge across separately processed pieces.

Reach uses Spark's HyperLogLog sketches (``hll_sketch_agg``): each piece of the input yields one
small binary sketch per group, sketches of pieces merge with ``hll_union_agg`` into the sketch of
their union, and the estimate is read at the end. Sketch size is fixed by ``lg_k`` (2^lg_k
registers), whatever the number of users.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: relative standard error about 0.8%.
DEFAULT_LG_K = 14


def reach_sketches(df: DataFrame, groups: Sequence[str | F.Column], user: str = "user_id", lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One mergeable sketch of distinct users per group."""
    return df.groupBy(*groups).agg(F.hll_sketch_agg(F.col(user), lg_k).alias("sketch"))


def rolling_reach(sketches: DataFrame, group: str, date: str, days: dict[str, int], first: dt.date, last: dt.date) -> DataFrame:
    """Approximate distinct users of each group in the days up to each date, from one sketch per group and date.

    ``days`` names the result's columns and how many days each looks back, its own date included. A group has a
    row for every date from ``first`` to ``last`` on which its longest look back finds a sketch. Rows without a date
    count nowhere. A group's sketches are moved once, and merged in order of their dates, at most one for each day.
    """
    longest = max(days.values())
    known = sketches.where(F.col(date).isNotNull()).select(group, date, "sketch")
    reached = known.select(group, F.explode(F.sequence(date, F.date_add(date, longest - 1))).alias(date)).distinct()
    every = known.unionByName(reached.withColumn("sketch", F.lit(None).cast("binary")))
    daily = every.repartition(group).groupBy(group, date).agg(F.first("sketch", ignorenulls=True).alias("sketch"))
    day = F.datediff(F.col(date), F.lit("1970-01-01"))
    merged = {
        name: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(Window.partitionBy(group).orderBy(day).rangeBetween(1 - n, 0))), F.lit(0))
        for name, n in days.items()
    }
    return daily.select(group, date, *[c.cast("double").alias(name) for name, c in merged.items()]).where(F.col(date).between(F.lit(first), F.lit(last)))


def reach_estimate(sketches: DataFrame, groups: Sequence[str]) -> DataFrame:
    return sketches.select(*groups, F.hll_sketch_estimate("sketch").cast("double").alias("users_estimate"))


def shows_quantiles(per_user: DataFrame, group: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-user show counts for each group.

    ``percentile_approx`` keeps a bounded summary per group (rank error about 1/accuracy) that Spark
    merges across tasks, and it always returns a value present in the data.
    """
    q = F.percentile_approx("shows", list(quantiles), accuracy)
    out = per_user.groupBy(group).agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return out.select(group, "users", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


#: Users that a summary for overlaps keeps at most, give or take chance, as a power of two. Estimates of shared users
#: then have a standard error of 0.4 % of both groups' users together; smaller groups are kept whole, so they are exact.
OVERLAP_LG_K = 16


def _summarised(hashes: DataFrame, group: str, lg_k: int) -> DataFrame:
    """One row per group with the smallest of its distinct ``_hash`` values, and the share of all values that they come from.

    ``_share`` of a row is the share that its hash was chosen from; a group goes by its least.
    """
    place = F.expr("shiftrightunsigned(_hash, 1)") / F.lit(2.0**63)
    least = hashes.groupBy(group).agg(F.min("_share").alias("_least"))
    kept = hashes.join(least, group).where(place < F.col("_least")).select(group, "_hash", "_least").distinct()
    sizes = kept.groupBy(group).agg((F.min("_least") * F.least(F.lit(1.0), F.lit(2.0**lg_k) / F.count("*"))).alias("share"))
    text = F.array_join(F.collect_list(F.lpad(F.hex("_hash"), 16, "0")), "")
    return kept.join(sizes, group).where(place < F.col("share")).groupBy(group).agg(F.unhex(text).alias("summary"), F.min("share").alias("share"))


def user_summaries(df: DataFrame, group: str, user: str = "user_id", lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """One summary of distinct users per group, of bounded size, from which shared users can be estimated.

    A summary holds the users' 8-byte hashes below a bound, and ``share`` is the part of all users that it stands for. The
    same users are kept in every group. Rows without a group count nowhere, and NULL is no user.
    """
    users = df.where(F.col(group).isNotNull() & F.col(user).isNotNull()).select(group, F.xxhash64(user).alias("_hash")).distinct()
    return _summarised(users.withColumn("_share", F.lit(1.0)), group, lg_k)


def merged_summaries(pieces: DataFrame, group: str, lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """The summaries of separately processed pieces, merged into one per group."""
    return _summarised(_members(pieces, group).select(group, F.expr("bigint(conv(_hash, 16, -10))").alias("_hash"), "_share"), group, lg_k)


def _members(summaries: DataFrame, group: str) -> DataFrame:
    """The hashes in each summary, one to a row, as hexadecimal text."""
    return summaries.select(group, F.col("share").alias("_share"), F.expr("explode(regexp_extract_all(hex(summary), '.{16}', 0))").alias("_hash"))


def _shared_users(members: DataFrame, group: str) -> DataFrame:
    """Estimated shared users of every pair of groups that share any. Only groups with a hash in common meet."""
    a = members.select("_hash", F.col(group).alias(f"{group}_a"), F.col("_share").alias("_share_a"))
    b = members.select("_hash", F.col(group).alias(f"{group}_b"), F.col("_share").alias("_share_b"))
    pairs = a.join(b, "_hash").where(F.col(f"{group}_a") < F.col(f"{group}_b"))
    shared = F.count("*") / F.min(F.least("_share_a", "_share_b"))
    return pairs.groupBy(f"{group}_a", f"{group}_b").agg(shared.alias("shared_estimate"))


def top_overlaps(summaries: DataFrame, group: str, size: int = 100) -> DataFrame:
    """The ``size`` pairs of groups that share the most users, from the rows of :func:`user_summaries`.

    A pair shares no more users than its smaller group has. One hash in sixteen finds pairs that probably share many;
    what these share sets a mark, and groups with fewer users than the mark are never paired. So the work grows with the
    users that large groups have in common, not with the number of pairs. ``summaries`` is read several times. Pairs
    that share nobody have no row; ties go by name.
    """
    order = [F.desc("shared_estimate"), f"{group}_a", f"{group}_b"]
    likely = _shared_users(_members(summaries, group).where("_hash LIKE '%0'"), group).orderBy(*order).limit(size).collect()
    named = summaries.where(F.col(group).isin(sorted({name for pair in likely for name in pair[:2]})))
    first = _shared_users(_members(named, group), group).orderBy(*order).limit(size).agg(F.count("*").alias("n"), F.min("shared_estimate").alias("least")).first()
    mark = max(1.0, first.least) if first.n == size else 1.0
    paired = summaries.where(F.octet_length("summary") / 8 / F.col("share") >= mark)
    found = _shared_users(_members(paired, group), group).orderBy(*order).limit(size)
    return found.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), f"{group}_a", f"{group}_b", "shared_estimate")
