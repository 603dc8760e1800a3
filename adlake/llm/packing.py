"""Token sequences of a fixed length, packed from whole documents by best-fit decreasing.

Every document is encoded and closed with an end token. Documents longer than a sequence are split into
full pieces and a rest, so no token is lost. The pieces of a batch are then placed from the longest to
the shortest, each into the sequence with the least room that still takes it, which a segment tree over
the free capacities finds in logarithmic time.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens in a packed sequence.
LENGTH = 2048
#: Tokens that are gathered before they are packed; this bounds memory and the packing's view.
BATCH_TOKENS = 4_000_000
#: How the vocabulary's training split texts into words: a public byte-level pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens are remembered in a task.
_REMEMBERED = 300_000


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-pair encoding whose ranks are listed in a ``.tiktoken`` file."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class _Words(dict):
    """Token ids, as bytes, of words with the space before them."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = ids = np.array(self.encode(word), np.int32).tobytes()
        return ids


def text_encoder(encoding: tiktoken.Encoding) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, which encodes each distinct word only once.

    A single space before a word always starts a new unit of the pattern, so a text can be cut there.
    Texts with runs of spaces are encoded whole.
    """
    known = _Words(encoding)

    def encode(text: str) -> np.ndarray:
        if "  " in text or text.endswith(" "):
            return np.array(encoding.encode_ordinary(text), np.int32)
        first, *rest = text.split(" ")
        return np.frombuffer(b"".join([known[first], *(known[" " + word] for word in rest)]), np.int32)

    return encode


class Capacities:
    """Open sequences by free capacity, with a segment tree that finds the smallest one of at least a size."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _mark(self, capacity: int, filled: bool) -> None:
        node = capacity + self.leaves
        self.tree[node] = filled
        while node > 1:
            node //= 2
            filled = self.tree[2 * node] | self.tree[2 * node + 1]
            if self.tree[node] == filled:
                break
            self.tree[node] = filled

    def add(self, capacity: int, sequence: int) -> None:
        if not self.open[capacity]:
            self._mark(capacity, True)
        self.open[capacity].append(sequence)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with room for ``size``, as its capacity and number."""
        node = size + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: go up until there is a right neighbour
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of its level
                return None
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.open[capacity].pop()
        if not self.open[capacity]:
            self._mark(capacity, False)
        return capacity, sequence


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Numbers of the pieces in each sequence; no size exceeds ``length``."""
    sequences: list[list[int]] = []
    free = Capacities(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[piece])
        if found is None:
            found = length, len(sequences)
            sequences.append([])
        capacity, sequence = found
        sequences[sequence].append(piece)
        if capacity > sizes[piece]:
            free.add(capacity - sizes[piece], sequence)
    return sequences


SCHEMA = "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"


def _pack(pieces: list[tuple], length: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    """Record batches of packed sequences from ``(doc_id, offset, ids)`` pieces."""
    count = np.arange(length, dtype=np.int32)
    rows = []
    for sequence in best_fit_decreasing([len(ids) for _, _, ids in pieces], length):
        some = [pieces[i] for i in sequence]
        ends = np.cumsum([0, *(len(ids) for _, _, ids in some)], dtype=np.int32)
        ids = np.full(length, pad_id, np.int32)
        ids[: ends[-1]] = np.concatenate([ids for _, _, ids in some])
        resets = np.append(ends, length) if ends[-1] < length else ends
        positions = count - np.repeat(resets[:-1], np.diff(resets)).astype(np.int32)
        rows.append((ids.tobytes(), positions.tobytes(), ends, [d for d, _, _ in some], [o for _, o, _ in some]))
        if len(rows) == 500:
            yield _sequences(rows)
            rows = []
    if rows:
        yield _sequences(rows)


def _sequences(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"])


def _packed(batches: Iterator[pa.RecordBatch], ranks_path: str, length: int, end_id: int, batch_tokens: int) -> Iterator[pa.RecordBatch]:
    encode, end = text_encoder(load_encoding(ranks_path)), np.array([end_id], np.int32)
    pieces, tokens = [], 0
    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.concatenate([encode(text or ""), end])
            pieces += [(doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length)]
            tokens += len(ids)
            if tokens >= batch_tokens:
                yield from _pack(pieces, length, end_id)
                pieces, tokens = [], 0
    if pieces:
        yield from _pack(pieces, length, end_id)


def pack_documents(documents: DataFrame, ranks_path: str, end_id: int, length: int = LENGTH, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Packed sequences of exactly ``length`` tokens that hold every token of every document once.

    ``input_ids`` and ``position_ids`` are little-endian 32-bit integers, one matrix row each; positions
    start again at 0 with every piece. ``cu_seqlens`` has the pieces' cumulative lengths from 0 on; what
    lies beyond the last is padding with ``end_id``. ``doc_ids`` and ``doc_offsets`` say which document a
    piece comes from and at which of its tokens it starts. Null and empty texts are a single end token.
    Repeated rows are packed as often as they occur; null ids stay null. Other columns are ignored.
    ``ranks_path`` must be readable on every executor.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_packed, ranks_path=ranks_path, length=length, end_id=end_id, batch_tokens=batch_tokens), SCHEMA)


def id_matrix(rows: list, column: str = "input_ids") -> np.ndarray:
    """The given sequences' ids or positions as one matrix."""
    return np.stack([np.frombuffer(row[column], np.int32) for row in rows])
