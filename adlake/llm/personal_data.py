"""Personal data in texts: exact patterns, and further spans found by weak supervision.

Addresses and numbers with a strict form are found by patterns and checks alone. Credentials and account
numbers have no strict form: for every candidate a regular expression, a gazetteer and the words before it
vote or abstain. Expectation-maximisation over the counted vote patterns estimates how far each labeler can
be trusted, and a logistic span classifier is fitted to the resulting probabilities. Texts are only ever
handled by Spark's own functions; what reaches the driver is one row for each pattern of votes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import stored

#: Kinds with a strict form, in the order in which they are listed, with their patterns. They find leftmost
#: runs without overlap; possessive repetition and bounds keep them linear on long runs of digits or letters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A signed web token: a header in base64, which starts like this, and further parts joined by dots.
WEB_TOKEN = r"(?:[A-Za-z_]++=)?+eyJ[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++){2,4}+"
#: Kinds without a strict form and the patterns of their candidates.
CANDIDATES = {
    "secret": rf"(?<![A-Za-z0-9_=+/-])(?:{WEB_TOKEN}|(?=[A-Za-z_=+/-]*+[0-9])[A-Za-z0-9_=+/-]{{16,}}+)(?![A-Za-z0-9_=+/-])",
    "account": r"(?<![0-9A-Za-z+.@_-])[0-9]{9,19}+(?![0-9A-Za-z@_-])",
}
#: Names of settings that hold credentials, and words that announce an account or a credential.
CREDENTIAL_NAMES = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "access_key", "auth")
CUE_WORDS = ("account", "card", "iban", "login", "key", "credentials", "konto", "karte", "kennwort", "compte", "carte", "cuenta", "tarjeta", "clave")
LABELERS = ("regex", "gazetteer", "context")
#: Characters before a candidate that the labelers read.
LOOK_BACK = 24
#: Characters of the pieces from which a masked text is put together.
PIECE = 1024
#: Assumed share of personal data among a kind's candidates; estimated for kinds without one. Credentials are rare
#: and two labelers are silent on all else, so a low estimate would outweigh every vote for one.
SHARES = {"secret": 0.5}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _running(rows: Column, field: str, combine: Callable[[Column, Column], Column], back: bool = False) -> Column:
    """An array of structs whose ``field`` is combined with that of all elements before it, or after it if ``back``.

    Each step doubles how far an element has looked, so n elements take n log n time.
    """

    def step(done: Column, far: Column) -> Column:
        def one(row: Column, i: Column) -> Column:
            other = F.get(done, i + far if back else i - far)[field]
            return row.withField(field, F.when(other.isNull(), row[field]).otherwise(combine(row[field], other)))

        return F.when(far < F.size(done), F.transform(done, one)).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), rows, step)


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their start and end, counted in characters, the end exclusive, and the ``gap`` before.

    The gap is the end of the text between a match and the one before it, as far as the labelers look back.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<text:string,gap:string,start:int,end:int>>")

    def pair(match: Column, gap: Column) -> Column:
        return F.struct(match.alias("text"), F.right(gap, F.lit(LOOK_BACK)).alias("gap"), F.lit(0).alias("start"), (F.length(gap) + F.length(match)).alias("end"))

    pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)), pair)
    placed = F.transform(_running(pairs, "end", lambda a, b: a + b), lambda m: m.withField("start", m["end"] - F.length(m["text"])))
    return F.when(F.size(found) > 0, placed).otherwise(empty)


def _passes_luhn(number: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts as its doubled digits' sum."""
    digits = F.reverse(F.regexp_replace(number, "[ -]", ""))
    doubled = F.translate(digits, "0123456789", "0246813579")
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(i % 2 == 0, doubled).otherwise(digits).substr(i, F.lit(1)).cast("int")) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        return _passes_luhn(match)
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _before(found: Column, i: Column) -> Column:
    """The characters before a candidate. Three candidates are always longer than the labelers look back."""
    parts = [F.get(found, i - back)[name] for back, name in ((3, "text"), (2, "gap"), (2, "text"), (1, "gap"), (1, "text"), (0, "gap"))]
    return F.right(F.concat(*[F.coalesce(part, F.lit("")) for part in parts]), F.lit(LOOK_BACK))


def _votes(kind: str, match: Column, before: Column) -> Column:
    """Each labeler's vote on a candidate: 1 for, -1 against, 0 for no opinion.

    A credential's name may be part of the candidate or stand before it, as in ``token = "..."``. Only the form
    speaks against a credential: few digits, or none next to a letter, as in numbers, dates and paths. Words that
    merely stand before such a form are no evidence.
    """
    before = F.lower(before)
    cues = CUE_WORDS + CREDENTIAL_NAMES if kind == "secret" else CUE_WORDS
    cue = before.rlike(rf"\b(?:{'|'.join(cues)})\b[^.\n]*$")
    if kind == "secret":
        random = match.rlike("[0-9].*[0-9].*[0-9]") & match.rlike("[0-9][A-Za-z]|[A-Za-z][0-9]")
        shape = F.when(match.rlike(f"^(?:AKIA[0-9A-Z]{{16}}|gh[a-z]_[0-9A-Za-z]{{30,}}|sk-[0-9A-Za-z]{{20,}}|[A-Za-z_]+=[0-9A-Fa-f]{{12,}}|{WEB_TOKEN})$"), 1).when(random, 0).otherwise(-1)
        cue = cue & (shape >= 0)
        names = "|".join(CREDENTIAL_NAMES)
        named = F.lower(match).rlike(f"^(?:{names})=") | before.rlike(rf"(?:{names})[\"'`]?\s*[=:]\s*[\"'`]?$")
        listed = F.when(named | match.rlike(f"^(?:AKIA|gh[a-z]_|sk-|{WEB_TOKEN}$)"), 1).otherwise(0)
    else:
        shape = F.when(match.rlike("^[0-9]{15,16}$"), 1).otherwise(-1)
        listed = F.when(match.rlike("^(?:4|5[1-5]|3[47]|6011|2[2-7])"), 1).otherwise(-1)
    return F.struct(shape.alias("regex"), listed.alias("gazetteer"), F.when(cue, 1).otherwise(0).alias("context"), F.when(F.length(match) >= 20, 1).otherwise(0).alias("long"))


def labeler_reliability(votes: np.ndarray, counts: np.ndarray, share: float | None = None, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each vote pattern being personal data, and each labeler's reliability, by expectation-maximisation.

    ``votes`` has a row for each pattern with 1, -1 or 0 for each labeler, ``counts`` its number of
    candidates. ``share`` is the overall share of personal data, estimated if not given. It starts from labelers that are right four times in five; one pseudo-count for each
    outcome keeps every estimate away from 0 and 1.
    """
    right, prior = np.full(votes.shape[1], 0.8), share or 0.5
    chance = np.full(len(votes), 0.5)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + votes @ np.log(right / (1 - right))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        agree = np.where(votes == 1, chance[:, None], np.where(votes == -1, 1 - chance[:, None], 0)) * counts[:, None]
        given = (votes != 0) * counts[:, None]
        right = np.clip((agree.sum(axis=0) + 4) / (given.sum(axis=0) + 5), 0.55, 0.99)
        prior = share or float(np.clip((chance @ counts + 1) / (counts.sum() + 2), 0.05, 0.95))
    return chance, right


def _fit_classifier(features: np.ndarray, chance: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a regularised logistic regression on soft labels; the last one is the constant.

    The penalty shrinks with the number of candidates, so a few stay visible among many others.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    share, weights, penalty = counts / counts.sum(), np.zeros(x.shape[1]), min(1e-3, 1 / counts.sum())
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), x.T @ (share * (chance - p)) - penalty * weights)
    return weights


def train_span_classifiers(found: DataFrame) -> dict[str, list[float]]:
    """Classifier weights for each kind of candidate, from the counted vote patterns of all documents.

    Candidates on which no labeler has an opinion teach nothing and are left out.
    """
    weights = {}
    for kind in CANDIDATES:
        votes = found.select(F.explode(kind).alias("c")).select("c.votes.*").groupBy(*LABELERS, "long").count().collect()
        if votes:
            table, counts = np.array([row[:4] for row in votes], float), np.array([row[4] for row in votes], float)
            judged = table[:, :3].any(axis=1)
            if not judged.any():
                continue
            table, counts = table[judged], counts[judged]
            chance, _ = labeler_reliability(table[:, :3], counts, SHARES.get(kind))
            weights[kind] = _fit_classifier(table, chance, counts).round(6).tolist()
    return weights


def _strict(kind: str) -> Column:
    """Places of the valid spans of a strict kind."""
    valid = F.filter(_located(F.col("text"), PATTERNS[kind]), lambda s: _valid(kind, s["text"]))
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind)


def _candidates(kind: str) -> Column:
    """Places of all candidates of a loose kind with the labelers' votes."""

    def voted(found: Column) -> Column:
        return F.transform(found, lambda s, i: F.struct(s["start"].alias("start"), s["end"].alias("end"), _votes(kind, s["text"], _before(found, i)).alias("votes")))

    return _let(_located(F.col("text"), CANDIDATES[kind]), voted).alias(kind)


def _accepted(kind: str, weights: list[float]) -> Column:
    """Candidates that a labeler votes for, that the classifier takes for personal data and that no strict span overlaps."""

    def accept(s: Column) -> Column:
        score = sum((s["votes"][name] * F.lit(w) for name, w in zip((*LABELERS, "long"), weights)), F.lit(weights[-1]))
        return (score > 0) & (F.greatest(*(s["votes"][name] for name in LABELERS)) > 0)

    def placed(own: bool) -> Callable[[Column], Column]:
        """A span with the furthest end of strict spans up to it and the nearest start of those from it on."""
        return lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(own).alias("own"),
            (F.lit(0) if own else s["end"]).alias("reached"), (F.lit(2**31 - 1) if own else s["start"]).alias("next"),
        )

    def apart(own: Column) -> Column:
        among = F.array_sort(F.concat(own, F.transform(F.concat(*PATTERNS), placed(False))))
        among = _running(_running(among, "reached", F.greatest), "next", F.least, back=True)
        return F.when(F.size(own) > 0, F.filter(among, lambda s: s["own"] & (s["reached"] <= s["start"]) & (s["next"] >= s["end"]))).otherwise(own)

    return _let(F.transform(F.filter(kind, accept), placed(True)), apart)


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, the number of spans of each strict kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base`` with these spans and ``spans`` with all. A span reads ``kind:start:end`` in
    characters, the end exclusive, ordered by kind and start. Spans that weak supervision adds (``secret``,
    ``account``) come last and never overlap a strict one. Null and empty texts have none. Repeated rows
    and null ids give rows like any other; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = stored(texts.select("doc_id", *map(_strict, PATTERNS), *map(_candidates, CANDIDATES)), "personal-data")

    added = [_listed(kind, _accepted(kind, weights)) for kind, weights in train_span_classifiers(found).items()]
    base = F.concat(*(_listed(kind, F.col(kind)) for kind in PATTERNS))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.array_join(base, ",").alias("base"), F.array_join(F.concat(base, *added), ",").alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span found in their text replaced by its kind in brackets; all columns stay.

    Null texts stay null. The spans are found again where each text is, so no text is moved.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    weights = train_span_classifiers(stored(documents.select(text.alias("text")).select(*map(_candidates, CANDIDATES)), "candidates"))
    names = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*names).alias("row") if names else F.lit(None).alias("row"), "text")
    found = rows.select("row", "text", *map(_strict, PATTERNS), *map(_candidates, weights))
    spans = {kind: F.col(kind) for kind in PATTERNS} | {kind: _accepted(kind, w) for kind, w in weights.items()}
    places = [F.transform(c, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for c in spans.values()]
    named = [F.transform(p, _with_kind(kind)) for kind, p in zip(spans, places)]
    found = found.select("row", "text", F.array_sort(F.concat(*named)).alias("spans"))
    parts = F.struct(_running(F.col("spans"), "reached", F.greatest).alias("spans"), F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)).alias("pieces"))
    masked = _let(parts, lambda p: _without_spans(p["spans"], p["pieces"], F.length("text")))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text")).alias("text")
    return found.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def _with_kind(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["end"].alias("reached"))


def _without_spans(spans: Column, pieces: Column, length: Column) -> Column:
    """The text in ``pieces`` of equal length with its spans replaced; ``reached`` is the furthest end up to a span."""

    def between(start: Column, end: Column) -> Column:
        first, last = F.floor(start / PIECE).cast("int"), F.floor((end - 1) / PIECE).cast("int")
        near = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
        return F.when(end > start, F.substr(near, start - first * PIECE + 1, end - start)).otherwise("")

    def replaced(span: Column, i: Column) -> Column:
        done = F.coalesce(F.get(spans, i - 1)["reached"], F.lit(0))
        return F.concat(between(done, span["start"]), F.lit("["), span["kind"], F.lit("]"))

    return F.concat(F.array_join(F.transform(spans, replaced), ""), between(F.element_at(spans, -1)["reached"], length))
