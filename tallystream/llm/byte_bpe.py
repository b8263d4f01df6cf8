"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

A token sequence is the BPE encoding of its text exactly when no merge could have
fired across any of its token borders.  That turns the merge list into a transducer:
its state is the last token, it reads the longest token that the next bytes spell,
and it may emit this token or a prefix of it if the border to the last token holds.
Which ones may follow is determined the first time a state meets an input and then
kept.  Where more than one may, the longest goes first, and the next few bytes
confirm it or send the transducer back a step.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import named

# How texts are split before merging; merges never cross these pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bounds on what one worker remembers; beyond them it starts afresh.
MAX_MOVES, MAX_PIECES = 400_000, 500_000

_NONE = -1


class Transducer:
    """Turns bytes into token ids, given the rank of every token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The tokens as a tree of bytes: node << 8 | byte leads to the next node.
        self._tree: dict[int, int] = {}
        self._token_at = [_NONE]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                step = node << 8 | byte
                node = self._tree.get(step, 0)
                if not node:
                    node = self._tree[step] = len(self._token_at)
                    self._token_at.append(_NONE)
            self._token_at[node] = rank
        self._edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        # By last token << 32 | node of the longest match: the tokens that may follow.
        self._moves: dict[int, tuple[tuple[int, int], ...]] = {}

    def _last_merge(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; null for a single byte."""
        token = self.tokens[rank]
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            i = merges.index(min(merges))
            if merges[i] == rank:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, float]]:
        """What lies at one edge while a token is built, each with the merge that ends it."""
        edge = self._edges.get((rank, side))
        if edge is None:
            halves = self._last_merge(rank)
            edge = [(self.tokens[rank], float("inf"))]
            if halves:
                (inner, _), *deeper = self._edge(halves[side], side)
                edge += [(inner, rank), *deeper]
            self._edges[rank, side] = edge
        return edge

    def _border_holds(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those that build the two tokens."""
        merge_of = self.ranks.get
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in self._edge(right, 0):
                merge = merge_of(a + b)
                if merge is not None and merge < a_ends and merge <= b_ends:  # leftmost first
                    return False
        return True

    def _determine(self, last: int, match: bytes) -> tuple[tuple[int, int], ...]:
        """The tokens that may follow the last one, longest first, each with its length."""
        found = []
        for length in range(len(match), 0, -1):
            token = self.ranks.get(match[:length])
            if token is not None and (last == _NONE or self._border_holds(last, token)):
                found.append((token, length))
        return tuple(found)

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece of text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self._moves) >= MAX_MOVES:
            self._moves.clear()
        tree, token_at, moves, size = self._tree, self._token_at, self._moves, len(piece)
        at, last, out, starts, turns = 0, _NONE, [], [], [0]
        refuted = set()  # positions that no encoding of the whole piece passes
        while at < size:
            node = longest = 0
            i = end = at
            while i < size and (node := tree.get(node << 8 | piece[i], 0)):
                i += 1
                if token_at[node] != _NONE:
                    longest, end = node, i
            key = (last + 1) << 32 | longest
            options = moves.get(key)
            if options is None:
                options = moves[key] = self._determine(last, piece[at:end])
            turn = turns[-1]
            while turn < len(options) and at + options[turn][1] in refuted:
                turn += 1
            if turn < len(options):
                turns[-1] = turn + 1
                turns.append(0)
                starts.append(at)
                last, length = options[turn]
                out.append(last)
                at += length
            else:
                refuted.add(at)
                turns.pop()
                out.pop()
                at, last = starts.pop(), out[-1] if out else _NONE
        return out


class TextEncoder(dict):
    """Token ids of whole texts; pieces met before are looked up instead of run again."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as consecutive little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(read_ranks(path))


@lru_cache(2)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def decode_stream(chunks: Iterable[bytes], tokens: dict[int, bytes]) -> Iterator[str]:
    """Decode packed ids chunk by chunk; a character whose bytes are split waits for the rest.

    Bytes that can't become a character turn into U+FFFD.
    """
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        ids = np.frombuffer(chunk, "<u4").tolist()
        yield utf8.decode(b"".join(map(tokens.__getitem__, ids)))
    yield utf8.decode(b"", final=True)


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``: the text's ids, packed as little-endian unsigned 32-bit integers.

    ``rank_file`` must exist under the same path on every machine.  A null or empty
    text gives no ids.
    """
    def encode(texts: pa.Array) -> pa.Array:
        run = text_encoder(rank_file).encode
        return pa.array([run(t) if t else b"" for t in texts.to_pylist()], pa.binary())

    return docs.withColumn("token_ids", F.arrow_udf(encode, "binary")(named(text_col)))


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "token_ids",
               chunk_ids: int = 4096) -> DataFrame:
    """Add ``decoded``: the text that packed ids stand for, decoded ``chunk_ids`` at a time."""
    def decode(packed_ids: pa.Array) -> pa.Array:
        tokens, size = _tokens(rank_file), 4 * chunk_ids
        return pa.array(["".join(decode_stream((ids[i:i + size] for i in range(0, len(ids), size)),
                                               tokens))
                         for ids in (x or b"" for x in packed_ids.to_pylist())], pa.string())

    return docs.withColumn("decoded", F.arrow_udf(decode, "string")(named(ids_col)))
