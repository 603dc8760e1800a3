"""Estimated overlaps of groups against exact counts. All rows are made up for the tests."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from adlake.operators.sketches import _members, _shared_users, merged_summaries, top_overlaps, user_summaries


def test_small_groups_are_exact_and_merge(spark):
    draw = random.Random(3)
    users = {f"c{i:02d}": {f"u{draw.randrange(400)}" for _ in range(draw.choice((5, 60, 300)))} for i in range(60)}
    rows = [(c, u) for c, seen in users.items() for u in seen] + [("c00", None), (None, "u1"), ("empty", None)]
    seen = spark.createDataFrame(rows + rows[:500], "campaign_id string, user_id string")
    pieces = user_summaries(seen.where("user_id < 'u3'"), "campaign_id").unionByName(user_summaries(seen.where("user_id >= 'u3' OR user_id IS NULL"), "campaign_id"))
    exact = sorted((-len(users[a] & users[b]), a, b) for a, b in combinations(sorted(users), 2))
    for summaries in (user_summaries(seen, "campaign_id"), merged_summaries(pieces, "campaign_id")):
        found = top_overlaps(summaries, "campaign_id").orderBy("rank").collect()
        assert [tuple(r) for r in found] == [(i, a, b, float(-n)) for i, (n, a, b) in enumerate(exact[:100], 1)]
    assert top_overlaps(user_summaries(seen.limit(0), "campaign_id"), "campaign_id").collect() == []


def test_large_groups_stay_within_two_percent(spark):
    ids = spark.range(600_000)
    groups = {"a": (0, 400_000), "b": (100_000, 600_000), "c": (390_000, 420_000)}
    member = F.array_compact(F.array(*[F.when(F.col("id").between(low, high - 1), name) for name, (low, high) in groups.items()]))
    summaries = user_summaries(ids.select(F.explode(member).alias("part"), F.col("id").cast("string").alias("user_id")), "part")
    assert summaries.agg(F.max(F.octet_length("summary"))).first()[0] < 1_100_000
    found = {(r.part_a, r.part_b): r.shared_estimate for r in top_overlaps(summaries, "part").collect()}
    for pair, shared, either in ((("a", "b"), 300_000, 600_000), (("a", "c"), 10_000, 420_000), (("b", "c"), 30_000, 500_000)):
        assert abs(found[pair] - shared) <= 0.02 * either


def test_only_groups_with_a_common_user_meet(spark):
    ids = spark.range(3_000).select(F.explode(F.array(F.col("id"), F.col("id") - F.col("id") % 10)).alias("part"), F.col("id").cast("string").alias("user_id"))
    summaries = user_summaries(ids.withColumn("part", F.format_string("p%04d", "part")), "part")
    assert _shared_users(_members(summaries, "part"), "part").count() == 2_700
