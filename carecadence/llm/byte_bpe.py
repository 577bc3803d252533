"""Byte-level BPE: texts to packed token ids and back, by a rank file.

Encoding replays the merges over the vocabulary of a batch, not over its texts.  Every
distinct piece of the split pattern is laid out once; an inverted index leads from each token
pair to the places where it stands, and the merges are applied in rank order to all places of
a pair at once.  A merge changes only the pairs on its two sides, so only those are looked up
and indexed again.  The ids of a text are then those of its pieces, strung together.

Ids are stored packed, four little-endian bytes each, as training jobs read them.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of the texts that are held at a time, and distinct pieces whose ids are remembered.
BATCH_PIECES = 100_000
REMEMBERED_PIECES = 500_000

_NONE = np.int64(1 << 40)


class Merges:
    """The merges of a rank file: which neighbours join, and in which order."""

    def __init__(self, lines: list[bytes]):
        ranks = {}
        for line in lines:
            if line.strip():
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k] for k in sorted(pairs)], dtype=np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of tokens merges; a very large number if it doesn't."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, strung together, and where each piece starts."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n = int(lengths.sum())
        # One more place at the end stands for "no neighbour"; its token joins with none.
        token = np.append(self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        piece = np.repeat(np.arange(len(pieces)), lengths)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        starts = np.cumsum(lengths) - lengths
        ends = (starts + lengths - 1)[lengths > 0]
        after[ends] = n
        before[starts[lengths > 0]] = n
        after[n] = before[n] = n
        pair = np.full(n + 1, _NONE)
        inner = np.flatnonzero(after[:n] < n)
        pair[inner] = self.join(token[inner], token[after[inner]])

        index: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def enter(places: np.ndarray) -> None:
            places = places[pair[places] < _NONE]
            if not len(places):
                return
            places = places[np.argsort(pair[places], kind="stable")]
            ranks = pair[places]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, group in zip(ranks[np.append(0, cuts)].tolist(), np.split(places, cuts)):
                if rank in index:
                    index[rank].append(group)
                else:
                    index[rank] = [group]
                    heapq.heappush(due, rank)

        enter(inner)
        alive = np.ones(n, dtype=bool)
        while due:
            rank = heapq.heappop(due)
            places = index.pop(rank)
            places = np.unique(np.concatenate(places)) if len(places) > 1 else np.sort(places[0])
            places = places[pair[places] == rank]
            if not len(places):
                continue
            # The first place in each piece goes first: its merge may make a pair of lower rank.
            first = np.ones(len(places), dtype=bool)
            first[1:] = piece[places[1:]] != piece[places[:-1]]
            if not first.all():
                index[rank] = [places[~first]]
                heapq.heappush(due, rank)
                places = places[first]
            gone = after[places]
            beyond = after[gone]
            token[places] = rank
            alive[gone] = False
            pair[gone] = _NONE
            after[places] = beyond
            before[beyond] = places
            before[n] = n
            left = before[places]
            left = left[left < n]
            touched = np.concatenate([left, places])
            pair[touched] = self.join(token[touched], token[after[touched]])
            enter(touched)
        kept = np.zeros(len(pieces) + 1, dtype=np.int64)
        np.cumsum(np.bincount(piece[alive], minlength=len(pieces)), out=kept[1:])
        return token[:n][alive], kept


class Encoder:
    """Encodes texts, remembering the ids of pieces it has met."""

    def __init__(self, merges: Merges, pattern: str):
        self.merges, self.split = merges, regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = _Numbered()
        self.ids, self.starts = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Replay the merges over the pieces that are numbered but not encoded yet."""
        have = len(self.starts) - 1
        if have == len(self.known):
            return
        fresh = [piece.encode("utf-8", "surrogatepass") for piece in list(self.known)[have:]]
        ids, starts = self.merges.replay(fresh)
        self.starts = np.concatenate([self.starts, starts[1:] + self.starts[-1]])
        self.ids = np.concatenate([self.ids, ids.astype("<u4")])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out: list[bytes] = []
        held: list[np.ndarray] = []
        pieces = 0
        for i, text in enumerate(texts):
            found = self.split(text or "")
            held.append(np.fromiter(map(self.known.__getitem__, found), np.int64, len(found)))
            pieces += len(found)
            if pieces >= BATCH_PIECES or i == len(texts) - 1:
                self._learn()
                out += map(self._strung, held)
                held, pieces = [], 0
                if len(self.known) > REMEMBERED_PIECES:
                    self._forget()
        return out

    def _strung(self, pieces: np.ndarray) -> bytes:
        """The packed ids of a text whose pieces have these numbers."""
        starts, counts = self.starts[pieces], self.starts[pieces + 1] - self.starts[pieces]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())].tobytes()


class _Numbered(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


@lru_cache(maxsize=2)
def _merges(ranks: bytes) -> Merges:
    return Merges(ranks.splitlines())


def _shipped(spark: SparkSession, rank_file: str) -> Broadcast:
    """The contents of a rank file (under 1 MB), sent to every executor."""
    with open(rank_file, "rb") as ranks:
        return spark.sparkContext.broadcast(ranks.read())


def _spelled(tokens: list[bytes], ids: bytes | None) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(spark: SparkSession, text: Column | str, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column, without special tokens.

    A null text counts as an empty one and has no ids.  Texts are encoded whole, however long.
    """
    ranks = _shipped(spark, rank_file)

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(_merges(ranks.value), pattern)  # what it remembers goes with the task
        for texts in batches:
            yield pa.array(encoder.encode(texts.to_pylist()), pa.binary())

    return packed_ids(text)


def decode(spark: SparkSession, ids: Column | str, rank_file: str) -> Column:
    """The bytes that packed token ids stand for; null ids give no bytes."""
    ranks = _shipped(spark, rank_file)

    @F.arrow_udf("binary")
    def spelled(packed: pa.Array) -> pa.Array:
        tokens = _merges(ranks.value).tokens
        return pa.array([_spelled(tokens, x) for x in packed.to_pylist()], pa.binary())

    return spelled(ids)


def encode_and_decode(spark: SparkSession, text: Column | str, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of ids and decoded: :func:`encode` and :func:`decode` in one Python worker.

    Called one after the other in a query, they take a worker each, and twice the memory.
    """
    ranks = _shipped(spark, rank_file)

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = _merges(ranks.value)
        encoder = Encoder(merges, pattern)
        for texts in batches:
            ids = encoder.encode(texts.to_pylist())
            decoded = pa.array([_spelled(merges.tokens, x) for x in ids], pa.binary())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

    return both(text)


def token_count(ids: Column | str) -> Column:
    """How many ids a packed column holds; none for null."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.coalesce(F.octet_length(ids) / 4, F.lit(0)).cast("long")
