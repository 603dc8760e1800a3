"""Toxicity scores from a weighted lexicon of word beginnings, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other alphabets and digits that stand for
letters become plain letters. A match counts where a word begins and no exception phrase covers it. The
summed weights are divided by the text's length and turned into a probability.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import sampled, stored

#: Labelled texts from which the lexicon's weights and the scale of the scores are learned, at most about so many.
TRAINING_ROWS = 20_000
#: Shortest and longest word beginning in the lexicon.
SHORTEST, LONGEST = 4, 8
#: Evidence, as a log-likelihood ratio, that a word beginning needs to enter the lexicon.
EVIDENCE = 30.0
#: Entries that the lexicon has in any case, whatever the labels say.
SEED_WORDS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "trash", "clown")
#: Phrases in which a listed word means no harm.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "sore loser")

#: Letters that look like a Latin letter, and digits and signs used in place of letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOK_ALIKES)


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with their weights, and the logistic curve over the weighted share of a text."""

    weights: dict[str, float]
    slope: float = 4.0
    offset: float = -4.0
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None))
        for word, weight in self.weights.items():
            found.add_word(word, (len(word), weight))
        found.make_automaton()
        return found

    def score(self, share: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.slope * math.log1p(share) + self.offset))))


def weighted_share(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the matches at word beginnings outside exception phrases, per thousand characters."""
    folded = fold(text)
    hits, spared = [], []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalnum():
            continue
        if weight is None:
            spared.append((start, end))
        else:
            hits.append((start, weight))
    if spared:
        spared.sort()
        starts, reach = [start for start, _ in spared], list(accumulate((end for _, end in spared), max))
        hits = [(at, weight) for at, weight in hits if not (before := bisect(starts, at)) or reach[before - 1] < at]
    return 1000 * sum(weight for _, weight in hits) / (len(folded) + 200)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word beginning occurs in toxic and in other texts, and in how many toxic texts.

    ``around`` has a bit set for each neighbourhood of the beginning in toxic texts, by the hash of the
    words beside it. Copies of one text share their neighbourhoods and so don't pass for many texts.
    """
    for batch in batches:
        counts, texts, around = (Counter(), Counter()), Counter(), Counter()
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            found = fold(text or "").split()
            beginnings = [(word[:n], at) for at, word in enumerate(found) for n in range(SHORTEST, min(len(word), LONGEST) + 1)]
            counts[toxic].update([word for word, _ in beginnings])
            if toxic:
                texts.update({word for word, _ in beginnings})
                beside = [1 << xxhash.xxh3_64_intdigest(" ".join(pair)) % 63 for pair in zip(["", *found], [*found[1:], ""])]
                for word, at in beginnings:
                    around[word] |= beside[at]
        names = list(counts[1] | counts[0])
        columns = [pa.array([c[n] for n in names], pa.int64()) for c in (counts[1], counts[0], texts, around)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *columns], ["word", "toxic", "other", "texts", "around"])


def _evidence(toxic: int, other: int, all_toxic: int, all_other: int) -> float:
    """Log-likelihood ratio of the counts against the same share in both classes."""
    share = (toxic + other) / (all_toxic + all_other)
    return 2 * sum(n * math.log(n / (total * share)) for n, total in ((toxic, all_toxic), (other, all_other)) if n)


def _fit_curve(shares: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression on the logarithm of the share, both classes weighing the same."""
    x = np.stack([np.log1p(shares), np.ones(len(shares))], axis=1)
    weight = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    beta, penalty = np.zeros(2), np.diag([1e-3, 1e-5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (toxic - p)) - penalty @ beta)
        beta += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def train_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn the lexicon's weights and the scale of the scores from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null there are ignored. About
    ``training_rows`` of them are used, so everything collected here is bounded. Without labels of both
    kinds the model is the seed lexicon with its default scale.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    texts = documents.select("doc_id", "text").join(F.broadcast(sampled(chosen, training_rows)), "doc_id").select("text", "toxic")
    texts = stored(texts, "labelled-texts")
    totals = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(dict.fromkeys(SEED_WORDS, 1.0))

    counts = texts.mapInArrow(_beginnings, "word string, toxic long, other long, texts long, around long").groupBy("word")
    counts = counts.agg(*(F.sum(c).alias(c) for c in ("toxic", "other", "texts")), F.bit_count(F.bit_or("around")).alias("around"))
    counts = stored(counts, "word-beginnings")
    n_toxic, n_other = counts.where(F.length("word") == SHORTEST).agg(F.sum("toxic"), F.sum("other")).first()
    telling = (F.col("texts") >= 3) & (F.col("toxic") * n_other > 5 * F.col("other") * n_toxic)
    independent = F.col("around") > 0.5 * 63 * (1 - F.exp(-F.col("toxic") / 63))
    found = {r.word: (r.toxic, r.other) for r in counts.where(telling & independent).collect()}
    ranked = sorted(((_evidence(*n, n_toxic, n_other), len(word), word) for word, n in found.items()), reverse=True)
    weights: dict[str, float] = {}
    for evidence, _, word in ranked:
        if evidence >= EVIDENCE and not any(word.startswith(w) or w.startswith(word) for w in weights):
            toxic, other = found[word]
            weights[word] = round(math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_other + 1)), 4)
    usual = float(np.median(list(weights.values()))) if weights else 1.0
    weights |= {word: usual for word in SEED_WORDS if not any(word.startswith(w) for w in weights)}

    automaton_of = ToxicityModel(weights)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of.automaton()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([weighted_share(t or "", automaton) for t in batch.column(0).to_pylist()], pa.float64()), batch.column(1)], ["share", "toxic"])

    known = texts.mapInArrow(shares, "share double, toxic long").toPandas()
    return ToxicityModel(weights, *_fit_curve(known.share.to_numpy(), known.toxic.to_numpy()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every whole text.

    Null and empty texts get the score of a text without matches. Repeated rows and null ids are scored
    like any other; other columns are ignored.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [model.score(weighted_share(text or "", automaton)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scores, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows, with all their columns, whose text scores below 0.5."""
    at = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            yield batch.filter(pa.array([model.score(weighted_share(t or "", automaton)) < 0.5 for t in batch.column(at).to_pylist()], pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def held_out_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of the held-out ones."""
    model = train_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
