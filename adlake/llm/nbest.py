"""The n best segmentations of texts into the pieces of a SentencePiece vocabulary, and back.

A text's lattice is a chain of the lattices of its words, since no piece crosses the start of a word.
Forward Viterbi scores of all distinct words of a batch are computed together. They give each word's best
segmentation and what its second best would lose, and only the words that lose least can differ in a
text's n best segmentations. For these an A-star search runs backwards over the pieces, with the forward
scores as exact estimates of what is left.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The sign that stands for a space in pieces.
SPACE = "▁"
#: Words up to this length are scored together; longer ones one by one.
_TOGETHER = 24
#: Distinct words that a task remembers.
_REMEMBERED = 300_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE = np.float32(-1e30)


class Pieces:
    """A vocabulary as log-probabilities of pieces, with bytes for characters that no piece covers.

    A unigram vocabulary stores log-probabilities. A byte-pair vocabulary stores merge ranks, which are
    turned into log-probabilities by Zipf's law.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in normal]
        if all(score == round(score) for score in scores):
            total = math.log(sum(1 / (rank + 2) for rank in range(len(normal))))
            scores = [-math.log(rank + 2) - total for rank in range(len(normal))]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.scores = dict(zip(self.ids, np.array(scores, np.float32).tolist()))
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.byte_score = float(np.float32(min(scores) - 10))
        self.longest = max(map(len, self.ids))
        texts = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self._text_sizes = np.array([len(texts.get(i, b"")) for i in range(size)])
        self._text_starts = np.cumsum(self._text_sizes) - self._text_sizes
        self._texts = np.frombuffer(b"".join(texts.get(i, b"") for i in range(size)), np.uint8)
        self._tables()

    def _tables(self) -> None:
        """Pieces by fingerprint, for looking up many strings at once, and the filter that rules out most."""
        names = sorted(self.ids, key=len)
        letters = np.array(names, dtype=f"U{self.longest}").view(np.uint32).reshape(len(names), -1)
        lengths = np.fromiter(map(len, names), np.int64, len(names))
        keys = np.zeros(len(names), np.uint64)
        for at in range(self.longest):
            more = np.searchsorted(lengths, at, side="right")
            keys[more:] = _step(keys[more:], letters[more:, at])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_scores = np.array([self.scores[n] for n in names], np.float32)[order]
        self._key_ids = np.array([self.ids[n] for n in names], np.int32)[order]
        self._filter = np.zeros(1 << 22, bool)
        self._filter[keys >> np.uint64(42)] = True

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the strings with the given fingerprints; a very low score and -1 where there is no such piece."""
        scores, ids = np.full(keys.shape, _NONE, np.float32), np.full(keys.shape, -1, np.int32)
        some = np.nonzero(self._filter[keys >> np.uint64(42)])
        wanted = keys[some]
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        known = self._keys[at] == wanted
        scores[some], ids[some] = np.where(known, self._key_scores[at], _NONE), np.where(known, self._key_ids[at], -1)
        return scores, ids

    def ids_of(self, piece: str) -> tuple[int, ...]:
        """The id of a piece, or those of the bytes of a character that has none."""
        if piece in self.ids:
            return (self.ids[piece],)
        return tuple(self.bytes[b] for b in piece.encode()) if self.bytes else (self.unknown,)

    def edges(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Start, score and ids of every piece of a word that ends at ``end``."""
        for start in range(max(0, end - self.longest), end):
            piece = word[start:end]
            if piece in self.ids:
                yield start, self.scores[piece], (self.ids[piece],)
        if word[end - 1] not in self.ids:
            ids = self.ids_of(word[end - 1])
            yield end - 1, self.byte_score * len(ids), ids

    def forward(self, word: str) -> list[float]:
        """Best score of each beginning of the word."""
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[start] + score for start, score, _ in self.edges(word, end)))
        return best

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """Score and ids of the ``n`` best segmentations of a word, by A-star from its end to its start.

        Of equally good ways the one begun last goes on first, so ties don't widen the search.
        """
        best = self.forward(word)
        found, heap, count = [], [(-best[-1], 0, len(word), 0.0, None)], 0
        while heap and len(found) < n:
            estimate, _, end, score, path = heapq.heappop(heap)
            if not end:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((-estimate, ids))
                continue
            for start, own, piece in self.edges(word, end):
                count += 1
                heapq.heappush(heap, (-(best[start] + own + score), -count, start, own + score, (piece, path)))
        return found

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that was encoded, without the space that encoding puts before it."""
        text = self._texts[_ranges(self._text_starts[ids], self._text_sizes[ids])].tobytes().decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of consecutive ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _step(keys: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Fingerprints of strings made one character longer."""
    keys = (keys + characters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


def score_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best score of each short word, what its second-best segmentation loses, and the number and ids of the best one's pieces.

    A second-best path has a piece that the best one lacks, and the best path over a piece has the score up
    to its start, its own and the score from its end, so one pass in each direction is enough.
    """
    width = max(map(len, words))
    letters = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width).T.copy()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    longest = min(pieces.longest, width)
    scores = np.full((longest + 1, width, len(words)), _NONE, np.float32)
    ids = np.full(scores.shape, -1, np.int32)
    keys = np.zeros(letters.shape, np.uint64)
    for size in range(1, longest + 1):
        keys = _step(keys[: width - size + 1], letters[size - 1 :])
        scores[size, : width - size + 1], ids[size, : width - size + 1] = pieces.look_up(keys)
    bare = (scores[1] == _NONE) & (letters > 0)
    size = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000) if pieces.bytes else np.ones_like(letters)
    scores[1][bare] = pieces.byte_score * size[bare]
    forward = np.full((width + 1, len(words)), _NONE, np.float32)
    back = np.zeros((width + 1, len(words)), np.int8)
    forward[0] = 0
    for end in range(1, width + 1):
        for size in range(1, min(end, longest) + 1):
            through = forward[end - size] + scores[size, end - size]
            better = through > forward[end]
            forward[end][better] = through[better]
            back[end][better] = size
    every = np.arange(len(words))
    backward = np.full((width + 1, len(words)), _NONE, np.float32)
    backward[lengths, every] = 0
    for start in range(width - 1, -1, -1):
        for size in range(1, min(width - start, longest) + 1):
            np.maximum(backward[start], scores[size, start] + backward[start + size], out=backward[start])
    ends = np.zeros((width + 1, len(words)), bool)
    at = lengths.copy()
    best = forward[lengths, every]
    while at.any():
        live = np.flatnonzero(at)
        ends[at[live], live] = True
        size = back[at[live], live].astype(np.int64)
        at[live] -= size
        scores[size, at[live], live] = _NONE
    second = np.full(len(words), _NONE, np.float32)
    for start in range(width):
        for size in range(1, min(width - start, longest) + 1):
            np.maximum(second, forward[start] + scores[size, start] + backward[start + size], out=second)
    of, cuts = np.nonzero(ends.T)
    starts = np.where(np.append(-1, of[:-1]) == of, np.append(0, cuts[:-1]), 0)
    found, counts = ids[cuts - starts, starts, of], np.ones(len(of), np.int64)
    bare_ids = {at: pieces.ids_of(words[of[at]][starts[at]]) for at in np.flatnonzero(found < 0).tolist()}
    counts[list(bare_ids)] = [len(own) for own in bare_ids.values()]
    found = np.repeat(found, counts)
    found[found < 0] = list(chain.from_iterable(bare_ids.values()))
    return best, best - second, np.bincount(of, counts, len(words)).astype(np.int64), found


class _Words:
    """What a task has learned about words, by a number for each: best score, loss of the second best, and best ids."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.n_best = lru_cache(50_000)(pieces.n_best)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.scores, self.losses = np.empty(0), np.empty(0)
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, words: set[str]) -> None:
        """Segment the words that are new, those of like length together."""
        if len(self.numbers) > _REMEMBERED:
            self._forget()
        new = sorted(words.difference(self.numbers), key=len)
        short = bisect(new, _TOGETHER, key=len)
        found = [score_words(new[at : min(at + 8192, short)], self.pieces) for at in range(0, short, 8192)]
        for word in new[short:]:
            (score, ids), *others = self.pieces.n_best(word, 2)
            found.append(([score], [score - others[0][0] if others else math.inf], [len(ids)], ids))
        if found:
            scores, losses, sizes, ids = map(np.concatenate, zip(*found))
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids.astype(np.int32))
            self.scores, self.losses = np.append(self.scores, scores), np.append(self.losses, losses)


@lru_cache(1)
def _words_of(model_path: str) -> _Words:
    """Loaded once for all tasks that a worker runs."""
    return _Words(Pieces(model_path))


def split_words(text: str) -> list[str]:
    """The words of a text with the spaces before them; no piece crosses their bounds."""
    return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def alternatives(words: list[str], losses: np.ndarray, lengths: np.ndarray, known: _Words, n: int) -> list[dict]:
    """The second to ``n``-th best segmentation of a text, each as its loss and the replaced ranges of the best ids.

    A word outside the ``n - 1`` that lose least can't change in them, as each of those alone is better.
    """
    few = np.argpartition(losses, n - 1)[: n - 1] if len(losses) > n else np.arange(len(losses))
    starts = np.cumsum(lengths) - lengths
    ways: list[tuple[float, tuple]] = [(0.0, ())]
    for at in sorted(few.tolist()):
        (top, _), *others = known.n_best(words[at], n)
        options = [(0.0, ()), *((top - score, ((int(starts[at]), int(starts[at] + lengths[at]), ids),)) for score, ids in others)]
        ways = heapq.nsmallest(n, ((a + b, x + y) for a, x in ways for b, y in options), key=lambda way: way[0])
    return [{"loss": loss, "starts": [c[0] for c in way], "ends": [c[1] for c in way], "ids": [c[2] for c in way]} for loss, way in ways[1:]]


_ALTERNATIVES = pa.list_(pa.struct([("loss", pa.float64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("ids", pa.list_(pa.list_(pa.int32())))]))
SCHEMA = "doc_id long, n_pieces int, score double, ids binary, alternatives array<struct<loss: double, starts: array<int>, ends: array<int>, ids: array<array<int>>>>"


def _segment(batches: Iterator[pa.RecordBatch], model_path: str, n: int, check: bool) -> Iterator[pa.RecordBatch]:
    known = _words_of(model_path)
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            texts = batch.column(1).to_pylist()
            split = [split_words(text or "") for text in texts]
            known.learn(set(chain.from_iterable(split)))
            counts = list(map(len, split))
            numbers = np.fromiter(map(known.numbers.__getitem__, chain.from_iterable(split)), np.int64, sum(counts))
            sizes = known.sizes[numbers]
            ids = known.ids[_ranges(known.starts[numbers], sizes)]
            rows, first, used = [], 0, 0
            for text, words, count in zip(texts, split, counts):
                some = numbers[first : first + count]
                lengths = sizes[first : first + count]
                own = ids[used : used + int(lengths.sum())]
                others = alternatives(words, known.losses[some], lengths, known, n)
                row = (len(own), float(known.scores[some].sum()), own.tobytes(), others)
                rows.append((*row, known.pieces.decode(own) == (text or "")) if check else row)
                first, used = first + count, used + len(own)
            types = (pa.int32(), pa.float64(), pa.binary(), _ALTERNATIVES, pa.bool_())
            names = ["doc_id", "n_pieces", "score", "ids", "alternatives", "unchanged"]
            columns = [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))]
            yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])


def segment_documents(documents: DataFrame, model_path: str, n: int = 3, check: bool = False) -> DataFrame:
    """The ``n`` best segmentations of every whole text.

    ``ids`` holds the best one as little-endian 32-bit integers and ``score`` its log-probability. Each of
    the up to ``n - 1`` ``alternatives`` says how much log-probability it loses and which ranges of the best
    ids it replaces by which others. Null and empty texts have no pieces. Repeated rows and null ids give
    rows like any other; other columns are ignored. With ``check``, the ids of every whole text are decoded again and
    ``unchanged`` says whether the text came back. ``model_path`` must be readable on every executor.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_segment, model_path=model_path, n=n, check=check), SCHEMA + (", unchanged boolean" if check else ""))


def decode_documents(segmented: DataFrame, model_path: str) -> DataFrame:
    """The rows with the whole text that their ``ids`` stand for as ``decoded``; all other columns stay.

    Null ids give null. A text comes back unchanged unless it has the sign that stands for a space in pieces.
    """

    def decode(ids: pa.Array) -> pa.Array:
        pieces = _words_of(model_path).pieces
        return pa.array([None if i is None else pieces.decode(np.frombuffer(i, np.int32)) for i in ids.to_pylist()], pa.string())

    return segmented.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))
