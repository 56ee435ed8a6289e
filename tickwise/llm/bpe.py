"""Byte-level byte-pair encoding of whole texts, and its inverse.

The merges of a byte-pair vocabulary are reproduced without running them over each text. Bytes are mapped
to Latin-1 characters, so that the trie of an Aho-Corasick automaton over the vocabulary finds the longest token
from any position in one step. The encoder takes these longest tokens from left to right and falls back to
shorter ones where two neighbours are incompatible: where merging their joined bytes would not give back
exactly these two tokens. A sequence whose neighbours are all compatible is the one that the merges give,
and it is unique, so a position that once proved a dead end stays one and the search is linear.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEMO_ENTRIES = 150_000


class _Memo(dict):
    """Results of a function by argument; starts anew when it is full, so that memory stays bounded."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[key] = value = self.compute(key)
        return value


class BytePairCodec:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.characters = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.characters.items():
            self.automaton.add_word(token, rank)
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.longest_token = max(map(len, ranks), default=0)
        self.shorter = {rank: self._longest_proper_prefix(token) for token, rank in ranks.items()}
        self.packed = _Memo(self._pack)
        self.halves = _Memo(self._halves)
        self.starts = _Memo(lambda token: self._growth(token, 0))
        self.ends = _Memo(lambda token: self._growth(token, 1))
        self.compatible = _Memo(self._compatible)

    def _longest_proper_prefix(self, token: bytes) -> int | None:
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        data, limit = self.tokens[token], len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _growth(self, token: int | None, half: int) -> list[tuple[bytes, int]]:
        """The parts that one edge of a token grows through, each with the rank of the merge that takes it up.

        half is 0 for the token's start and 1 for its end. The whole token comes first; no merge takes it up.
        """
        until, parts = len(self.ranks), []
        while token is not None:
            parts.append((self.tokens[token], until))
            until, halves = token, self.halves[token]
            token = halves and halves[half]
        return parts

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens.

        While a token is built, the part of it that touches the boundary grows from a byte to the whole
        token. The pair breaks if one such part of the left token merges with one of the right token before
        either is taken up by its own side. Of equal merges the leftmost goes first.
        """
        rank_of = self.ranks.get
        starts = self.starts[pair[1]]
        for left, left_until in self.ends[pair[0]]:
            for right, right_until in starts:
                rank = rank_of(left + right)
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def _longest(self, text: str, at: int) -> int | None:
        """The longest token that starts at a position; None at the end."""
        part = text[at : at + self.longest_token]
        size = self.automaton.longest_prefix(part)  # of any token's beginning, which may not be a token itself
        while size and part[:size] not in self.characters:
            size -= 1
        return self.characters[part[:size]] if size else None

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, lengths, shorter, compatible = len(piece), self.lengths, self.shorter, self.compatible
        text = piece.decode("latin-1")
        found: list[int] = []
        dead: set[int] = set()
        at, token = 0, self._longest(text, 0)
        while at < size:
            while token is not None and (
                at + lengths[token] in dead or found and not compatible[found[-1], token]
            ):
                token = shorter[token]
            if token is not None:
                found.append(token)
                at += lengths[token]
                token = self._longest(text, at)
            else:
                dead.add(at)
                last = found.pop()
                at -= lengths[last]
                token = shorter[last]
        return found

    def _pack(self, piece: str) -> bytes:
        return np.array(self.encode_piece(piece.encode()), "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.packed.__getitem__, self.pieces.findall(text)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """A rank file: on each line a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@cache
def _codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    """One codec for each vocabulary in a Python worker, which serves many tasks."""
    return BytePairCodec(parse_ranks(rank_file), pattern)


@cache
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    """Tokens by rank: all that decoding needs."""
    return {rank: token for token, rank in parse_ranks(rank_file).items()}


class Tokenizer:
    """Column functions that encode and decode with one vocabulary.

    The rank file is read where the session runs and sent to the executors as a broadcast; a vocabulary has
    a fixed size, about a megabyte.
    """

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN) -> None:
        with open(rank_path, "rb") as file:
            self.rank_file = spark.sparkContext.broadcast(file.read())
        self.pattern = pattern

    def encode(self, text: Column, packed: bool = False) -> Column:
        """Token ids as array<int>, or packed: as binary, four bytes for each id, the lowest first.

        A null or empty text has no ids.
        """
        rank_file, pattern = self.rank_file, self.pattern

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(rank_file.value, pattern)
            for texts in _small_batches(batches):
                yield _id_column([codec.encode(x.as_py() or "") for x in texts], packed)

        return F.arrow_udf(encode, "binary" if packed else "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids, an array or packed, stand for, as binary; null for null."""
        rank_file = self.rank_file

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = _tokens(rank_file.value).__getitem__
            for rows in _small_batches(batches):
                yield pa.array([b"".join(map(token, _id_list(row))) if row.is_valid else None for row in rows], pa.binary())

        return F.arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column, packed: bool = False) -> Column:
        """A struct of ids, as encode gives them, and decoded, the bytes decoded from these ids.

        One Python worker does both, where encode and decode would take two for each task.
        """
        rank_file, pattern = self.rank_file, self.pattern

        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(rank_file.value, pattern)
            for texts in _small_batches(batches):
                ids = [codec.encode(x.as_py() or "") for x in texts]
                decoded = pa.array([codec.decode(np.frombuffer(x, "<i4").tolist()) for x in ids], pa.binary())
                yield pa.StructArray.from_arrays([_id_column(ids, packed), decoded], ["ids", "decoded"])

        return F.arrow_udf(both, f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>")(text)


def _id_column(ids: list[bytes], packed: bool) -> pa.Array:
    if packed:
        return pa.array(ids, pa.binary())
    ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _small_batches(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows, fewer at a time, so that a worker holds the results of few texts."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _id_list(ids: pa.Scalar) -> list[int]:
    """Ids of one row, an array or packed."""
    if isinstance(ids, pa.ListScalar):
        return ids.values.to_numpy().tolist()
    return np.frombuffer(ids.as_buffer(), "<i4").tolist()


def tokenize(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """The documents with the token ids of their whole texts in ids_col, which replaces a column of that name.

    Rows keep their number, repeated ones included. Null and empty texts get an empty array.
    """
    return docs.withColumn(ids_col, tokenizer.encode(F.col(text_col)))
