"""Byte-level BPE: encode texts to token ids with a public vocabulary, and decode ids to bytes.

The result equals that of merging the lowest-ranked pair again and again,
without doing so.  A token sequence is that result exactly when each two
neighbours are: merging their joined bytes gives the same two tokens back.
So the encoder takes the longest token at each position, found for all
positions in one pass of an Aho-Corasick automaton, and steps back to a
shorter one where two neighbours are not compatible.  Compatibility is
remembered per pair, and the ids of a piece of text per piece.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wattline.llm.common import with_batch_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000
LONGEST_REMEMBERED = 32


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the contents of a rank file, lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merge_pairs(data: bytes, ranks: dict[bytes, int], least: int = 1) -> list[int]:
    """Plain BPE: merge the neighbours whose joined bytes rank lowest, leftmost first, until none do or ``least`` parts are left."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > least:
        rank, at = min((ranks.get(a + b, 1 << 31), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 31:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class _Pieces(dict):
    """Packed token ids of pieces of text, remembered up to a bound."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), np.int32).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encoder for one vocabulary; it must rank all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        # The two tokens whose merge makes a longer one, and the reverse.
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for token, rank in ranks.items():
            parts = merge_pairs(token, ranks, 2)
            if len(parts) <= 2:
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
            if len(parts) == 2:
                self.halves[rank] = parts[0], parts[1]
                self.merged[parts[0], parts[1]] = rank
        self.automaton.make_automaton()
        self.compatible_pairs: dict[tuple[int, int], bool] = {}
        self.pieces = _Pieces(self.encode_piece)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their joined bytes are merged."""
        known = self.compatible_pairs.get((left, right))
        if known is None:
            if len(self.compatible_pairs) >= REMEMBERED:
                self.compatible_pairs.clear()
            known = self.compatible_pairs[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges next to the border, the latest first.

        The tokens stay apart if at no time the two at the border would have
        merged before the merge that did come next.  Of equal merges the
        leftmost comes first.
        """
        following = 1 << 31
        while self.merged.get((left, right), 1 << 31) >= following:
            in_left, in_right = self.halves.get(left), self.halves.get(right)
            if in_left and (left > right or not in_right):
                following, left = left, in_left[1]
            elif in_right:
                following, right = right + 1, in_right[0]
            else:
                return True
        return False

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece: the whole piece if it is a token, else by backtracking."""
        if data in self.ranks:
            return [self.ranks[data]]
        starting: list[list[tuple[int, int]]] = [[] for _ in data]
        for last, (rank, length) in self.automaton.iter(data.decode("latin-1")):
            starting[last - length + 1].append((rank, length))
        ids: list[int] = []
        at, ends = 0, [0]
        while at < len(data):
            options = starting[at]
            while options:
                rank, length = options.pop()
                if not ids or self.compatible(ids[-1], rank):
                    ids.append(rank)
                    at += length
                    ends.append(at)
                    break
            else:
                ids.pop()
                ends.pop()
                at = ends[-1]
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as packed 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))


@lru_cache(maxsize=2)
def token_bytes(rank_lines: bytes) -> pa.Array:
    """The bytes each token id stands for, all that decoding needs."""
    of = {rank: token for token, rank in read_ranks(rank_lines).items()}
    return pa.array([of.get(i) for i in range(max(of) + 1)], pa.binary())


def decode_lists(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The joined bytes of each list of token ids; a null list has none."""
    found = tokens.take(ids.flatten())
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    starts = np.append(0, np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False)))
    edges = starts[np.append(0, ends).astype(np.int64)].astype(np.int32)
    joined = pa.py_buffer(b"") if not len(found) else found.buffers()[2]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(edges.tobytes()), joined])


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> BytePairCodec:
    """The codec of a rank file's contents, built once in each Python process."""
    return BytePairCodec(read_ranks(rank_lines))


def _shared_ranks(df: DataFrame, rank_file: str):
    """Broadcast the vocabulary, whose size doesn't depend on the data."""
    with open(rank_file, "rb") as lines:
        return df.sparkSession.sparkContext.broadcast(lines.read())


def encode_texts(docs: DataFrame, rank_file: str, column: str = "ids") -> DataFrame:
    """Replace ``text`` by ``column``, the token ids of each whole text; a null text has none."""
    shared = _shared_ranks(docs, rank_file)

    def encode(batch: pa.RecordBatch) -> list:
        encoder = codec(shared.value)
        packed = [encoder.encode(t) if t else b"" for t in batch.column("text").to_pylist()]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)]

    return with_batch_columns(docs, [T.StructField(column, T.ArrayType(T.IntegerType()))], encode, drop=("text",))


def decode_ids(tokens: DataFrame, rank_file: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add ``column``, the bytes that the token ids stand for; null ids count as none."""
    shared = _shared_ranks(tokens, rank_file)

    def decode(batch: pa.RecordBatch) -> list:
        return [decode_lists(batch.column(ids), token_bytes(shared.value))]

    return with_batch_columns(tokens, [T.StructField(column, T.BinaryType())], decode)
