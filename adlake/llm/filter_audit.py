"""What each filter of a chain removes, in every order in which the chain could run.

Filters play a removal game: a coalition of filters is worth the documents that at least one of them
removes. All coalitions of a part of the corpus are valued from one count for each set of failed filters.
The difference between two coalitions is what a filter removes after those before it, in any order. The
Hart-Mas-Colell potential of the game, computed from the smallest coalitions up, gives each filter's
Shapley value as the potential of all filters less the potential without it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import stored

#: Filters of :func:`document_failures`: too short, repetitive, shouting, markup, copy of an earlier document.
FILTERS = "ABCDE"
_SPACE = r"[\x20\x09-\x0D]+"


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part``, ``failed``, ``good`` and ``toxic``, as ``n``.

    ``part`` is the source, empty if null. ``failed`` has a bit for each filter, the first letter lowest:
    A, under 200 words; B, under half of the words distinct; C, over 2 % of the characters in A-Z; D, any of
    ``#$%&*|``; E, the same text as a document with a smaller id. ``good`` and ``toxic`` say whether a label
    has ``quality`` or ``toxic`` 1; documents without label have neither. A null text is an empty one. Of equal
    rows with one id the first counts as original and the rest as copies of it, and a document without an id
    is a copy of any that has one. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", _SPACE), lambda word: word != "")
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    counted = read.select("*", F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    fails = [F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"), 100 * capitals > 2 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    failed = sum((F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(fails)), F.lit(0))
    checked = counted.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("same"))

    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    traits = ["part", "failed", "good", "toxic"]
    marked = checked.join(known, "doc_id", "left").select("doc_id", "same", "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in traits[2:]])
    marked = stored(marked, "checked-documents")

    # All documents are counted as copies, then one of each text is moved to the originals.
    copy = 1 << len(fails)
    every = marked.groupBy(*traits).count().withColumn("failed", F.col("failed") + copy)
    first = marked.groupBy("same").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *traits)).alias("first"))
    originals = first.groupBy(*[F.col(f"first.{c}").alias(c) for c in traits]).count()
    moved = originals.withColumns({"failed": F.col("failed") + copy, "count": -F.col("count")})
    return every.unionByName(originals).unionByName(moved).groupBy(*traits).agg(F.sum("count").alias("n")).where("n > 0")


def _removed(filters: str, worth: Column) -> Column:
    """For each coalition, numbered by the bits of its filters, the sum of ``worth`` over documents it removes."""
    return F.array(*[F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(c) > 0, worth)), F.lit(0)) for c in range(1 << len(filters))])


def _potential(filters: str) -> Column:
    """The potential of each coalition times the factorial of its size, which keeps it whole.

    A coalition's potential is its worth plus the potentials of all coalitions with one filter less, divided by
    its size. Smaller coalitions have smaller numbers, so one pass over all numbers finds them ready.
    """

    def extended(known: Column, coalition: Column) -> Column:
        bits = F.array(*[F.lit(1 << bit) for bit in range(len(filters))])
        members = F.filter(bits, lambda bit: coalition.bitwiseAND(bit) > 0)
        smaller = F.aggregate(members, F.lit(0).cast("long"), lambda total, bit: total + F.get(known, coalition - bit))
        orders = F.get(F.array(*[F.lit(factorial(n)) for n in range(len(filters))]), F.size(members) - 1)
        return F.concat(known, F.array(orders * F.get("removed", coalition) + smaller))

    coalitions = F.sequence(F.lit(1), F.lit((1 << len(filters)) - 1))
    return F.aggregate(coalitions, F.array(F.lit(0).cast("long")), extended)


def _steps(filters: str) -> Column:
    """Every step of every order: its filter's bit and the coalition that has run before."""
    bit = {name: 1 << at for at, name in enumerate(filters)}
    steps = [
        f"('{''.join(order)}', {at + 1}, {bit[name]}, {sum(bit[f] for f in order[:at])})"
        for order in permutations(filters)
        for at, name in enumerate(order)
    ]
    return F.expr(f"array({', '.join(steps)})").cast("array<struct<filter_order: string, step: int, own: int, before: int>>")


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of each order of ``filters``, for every part.

    ``failures`` counts documents as :func:`document_failures` returns them. There is a row for each ``part``,
    ``filter_order`` and ``step`` (from 1), with these counts: ``kept`` after the step; ``removed`` by it, and
    among these ``good_lost`` and ``toxic_lost``; ``redundant``, which fail the filter but were removed before;
    ``unique_fails``, which fail no other filter; and ``shapley``, the documents that the filter removes summed
    over all orders. No documents give no rows.
    """
    n = F.col("n")
    games = failures.groupBy("part").agg(
        F.sum(n).alias("total"),
        _removed(filters, n).alias("removed"),
        _removed(filters, F.when(F.col("good"), n)).alias("good"),
        _removed(filters, F.when(F.col("toxic"), n)).alias("toxic"),
    )
    rows = games.withColumn("potential", _potential(filters)).withColumn("at", F.explode(_steps(filters))).select("*", "at.*")
    own, before, everyone = F.col("own"), F.col("before"), F.lit((1 << len(filters)) - 1)

    def added(game: str) -> Column:
        return F.get(game, before + own) - F.get(game, before)

    counts = {
        "kept": F.col("total") - F.get("removed", before + own),
        "removed": added("removed"),
        "redundant": F.get("removed", own) - added("removed"),
        "unique_fails": F.get("removed", everyone) - F.get("removed", everyone - own),
        "good_lost": added("good"),
        "toxic_lost": added("toxic"),
        "shapley": F.get("potential", everyone) - len(filters) * F.get("potential", everyone - own),
    }
    return rows.select("part", "filter_order", "step", *[c.cast("long").alias(name) for name, c in counts.items()])
