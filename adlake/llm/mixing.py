"""Mixing sources to target weights by iterative proportional fitting.

Documents are summed up into cells of equal source, language and topic. The cells' token weights are
raked until each of the three marginals meets its target, and documents are then drawn as often as
their cell needs: some of them where there is plenty, and more than once where tokens are scarce, up to a
limit. The cells stay in Spark throughout, so sources may be as many as web domains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import stored

MARGINALS = ("source", "lang", "topic")
#: Tokens drawn, as a share of all tokens.
SHARE = 0.75
#: How often a document is drawn at most. Tokens that a scarce cell can't give are left to the other cells.
MOST_DRAWS = 4
#: Power to which the present shares are raised where no target is given: below 1, large groups give way to small ones.
FLATTENING = 0.7
#: Topics by what their texts mention, tried in this order.
TOPICS = {
    "legal": r"(?i)\b(?:licen[sc]ed?|copyright|warranty|all rights reserved)\b",
    "markup": r"</?[a-z]+>|\{\{|#{2,}|%{3}",
    "tabular": r" \| .+ \| ",
    "technical": r"(?i)https?://|password=|[0-9]+\.[0-9]+\.[0-9]+",
}


def text_topic(text: Column) -> Column:
    """The first topic whose pattern a text has, else ``general``."""
    topic = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def _with_goal(cells: DataFrame, name: str, wanted: Mapping[str, float]) -> DataFrame:
    """The cells with the share that their value of a marginal is to have, as ``<name>_goal``."""
    values = cells.groupBy(name).agg(F.pow(F.sum("weight"), F.lit(FLATTENING)).alias("flat"))
    goal = F.col("flat") / values.agg(F.sum("flat")).scalar()
    if wanted:
        given = cells.sparkSession.createDataFrame([(v, float(g)) for v, g in wanted.items()], f"{name} string, given double")
        values = values.join(given, name, "left")
        goal = F.coalesce("given", goal)
    values = stored(values.select(name, goal.alias("goal")), "goals")
    return cells.join(values.select(name, (F.col("goal") / values.agg(F.sum("goal")).scalar()).alias(f"{name}_goal")), name)


def rake(
    cells: DataFrame, targets: Mapping[str, Mapping[str, float]], share: float = SHARE, most_draws: float = MOST_DRAWS, rounds: int = 50, tolerance: float = 1e-4
) -> DataFrame:
    """The cells with weights that sum to 1 and whose marginals meet the targets as closely as the cells allow.

    ``cells`` has a column for each marginal, without nulls, and positive ``tokens``. A value without a target gets
    its present share to the power of ``FLATTENING``; targets are scaled to sum to 1. ``<marginal>_goal`` holds
    them, ``weight`` the result and ``mean_draws`` how often a document of the cell is drawn on average, so that
    ``share`` of all tokens follow the weights. No cell is drawn more than ``most_draws`` times: what it lacks goes
    to the others, first to those that share its marginals. Fitting ends when a round moves less than ``tolerance``
    of the weight, after ``rounds`` rounds at the latest. Each round is written to the shared folder.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    weights = cells.select(*targets, "tokens", (F.col("tokens") / total).alias("weight"))
    for name, wanted in targets.items():
        weights = _with_goal(weights, name, wanted)
    most = F.col("tokens") * (most_draws / (share * total))
    weights = stored(weights, "raked")
    for _ in range(rounds):
        now = weights.withColumn("before", F.col("weight"))
        for name in targets:
            sums = now.groupBy(name).agg(F.sum("weight").alias("sum"))
            scaled = F.coalesce(F.col("weight") * F.col(f"{name}_goal") / F.nullif("sum", F.lit(0.0)), F.lit(0.0))
            now = now.join(sums, name).withColumn("weight", F.least(scaled, most)).drop("sum")
        now = stored(now, "raked")
        moved, whole = now.agg(F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("weight")).first()
        weights = now.drop("before").withColumn("weight", F.least(F.col("weight") / (whole or 1.0), most))
        if (moved or 0.0) < tolerance:
            break
    return weights.withColumn("mean_draws", F.col("weight") * (share * total) / F.col("tokens"))


def reached_shares(raked: DataFrame, marginals: Sequence[str] = MARGINALS) -> DataFrame:
    """For every value of each marginal its ``goal`` and the share ``reached``, from the rows of :func:`rake`."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("marginal"), F.col(m).alias("value"), F.col(f"{m}_goal").alias("goal")) for m in marginals]))
    return raked.select(stacked.alias("of"), "weight").groupBy("of.marginal", "of.value").agg(F.first("of.goal").alias("goal"), F.sum("weight").alias("reached"))


def document_cells(documents: DataFrame, topic: Column | None = None) -> DataFrame:
    """Tokens of every combination of source, language and topic; a null counts as empty."""
    return _in_cells(documents, topic).groupBy("cell").agg(F.sum("tokens").alias("tokens")).select("cell.*", "tokens")


def _in_cells(documents: DataFrame, topic: Column | None) -> DataFrame:
    """Each document as ``row``, beside its ``cell``, its number of ``tokens`` and its ``topic``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    topic = text_topic(text) if topic is None else topic
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    cell = F.struct(*[F.coalesce(v.cast("string"), F.lit("")).alias(name) for name, v in values.items()])
    tokens = F.ceil(F.greatest(F.octet_length(text), F.lit(1)) / 4)
    return documents.select(F.struct(*documents.columns).alias("row"), cell.alias("cell"), topic.alias("topic"), tokens.alias("tokens"))


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    share: float = SHARE,
    topic: Column | None = None,
    seed: int = 17,
    most_draws: int = MOST_DRAWS,
) -> DataFrame:
    """A sample as large as ``share`` of all tokens, mixed to target shares of source, language and topic.

    All columns stay; ``topic``, ``tokens`` (a quarter of the bytes, at least 1) and ``mean_draws`` are added
    and replace columns of these names. ``mean_draws`` follows the raked weights. A document has a row for each
    time it is drawn: the whole part of ``mean_draws``, and once more if the hash of its id, text and ``seed``
    is below the fraction, so the choice is repeatable and the same for repeated rows. None is drawn more than
    ``most_draws`` times. A null source, language or text counts as empty; an empty table stays empty.
    """
    targets = {name: (targets or {}).get(name, {}) for name in MARGINALS}
    raked = rake(stored(document_cells(documents, topic), "cells"), targets, share, most_draws)
    known = stored(raked.select(F.struct(*MARGINALS).alias("cell"), "mean_draws"), "mean-draws")
    matched = _in_cells(documents, topic).join(known, "cell")
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    chance = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", text), F.lit(1 << 40)) / float(1 << 40)
    times = F.ceil(F.col("mean_draws") - chance).cast("int")
    added = ("topic", "tokens", "mean_draws")
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in added]
    return matched.select(*kept, *added, F.explode(F.array_repeat(F.lit(True), times)).alias("_drawn")).select(*[c for c in documents.columns if c not in added], *added)
