"""Packing token sequences into as few full-length training sequences as possible.

Best-fit decreasing packs each partition.  A lower bound from dual-feasible functions
certifies the result; while there is a gap, sequences that aren't full exchange their
documents across partitions and are packed again.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallystream.llm.byte_bpe import SPLIT, read_ranks, text_encoder
from tallystream.llm.frames import cut_lineage, named

CAPACITY = 2048
END_OF_TEXT = 0
# Documents packed together by one task.  Each partition wastes half a sequence or so,
# against thousands that it fills.
PIECES_PER_PARTITION = 20_000
ROUNDS = 3
# Sequences with more free room than this share may give their documents back.
OPEN_SHARE = 0.02

# The tokenizer library fails on runs of white space some times longer than this.
LONGEST_BLANK = 100_000

_PIECES = "array<struct<piece:int,start:bigint,length:bigint,token_ids:binary>>"


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs, given how many pieces there are of each length.

    The best bound over a family of dual-feasible functions:
    For a threshold t up to half the capacity, pieces over capacity - t count as full,
    pieces under t as nothing and the others as they are.  No packing beats these sums.
    """
    capacity = len(counts) - 1
    tokens = counts * np.arange(capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(tokens)
    thresholds = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - thresholds]
    small = np.where(thresholds > 0, volume[thresholds - 1], 0)
    rest = volume[capacity - thresholds] - small
    return int((full + -(-rest // capacity)).max())


def best_fit_decreasing(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there.

    Takes the longest pieces first and puts each where the least room remains.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some sequence has room for exactly r tokens
    opened = 0
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target, opened = capacity, opened, opened + 1
        bins[piece], offsets[piece] = target, capacity - room
        if room > size:
            with_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins, offsets


@lru_cache(2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(rank_file, pat_str=SPLIT, mergeable_ranks=read_ranks(rank_file),
                             special_tokens={})


def _token_ids(text: str, rank_file: str, end_id: int) -> np.ndarray:
    if len(text) > LONGEST_BLANK and any(m.end() - m.start() > LONGEST_BLANK for m in re.finditer(r"\s+", text)):
        return np.append(np.frombuffer(text_encoder(rank_file).encode(text), "<u4"), np.uint32(end_id))
    ids = array("I", [*_encoding(rank_file).encode_ordinary(text), end_id])
    return np.frombuffer(ids, np.uint32).astype("<u4", copy=False)


def tokenize_to_pieces(docs: DataFrame, rank_file: str, text_col: str = "text",
                       capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of a document's token ids, closed by ``end_id``.

    Only documents longer than ``capacity`` are cut; then the first piece takes what is
    left over and all others are full.  Adds ``piece``, ``start``, ``length`` and
    ``token_ids`` (little-endian unsigned 32-bit) in place of the text.  A null or
    empty text is one piece that holds only ``end_id``.
    """
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            ids = _token_ids(text or "", rank_file, end_id)
            first = (len(ids) - 1) % capacity + 1
            edges = [0, *range(first, len(ids) + 1, capacity)]
            rows.append([{"piece": n, "start": a, "length": b - a, "token_ids": ids[a:b].tobytes()}
                         for n, (a, b) in enumerate(zip(edges, edges[1:]))])
        return pa.array(rows, pa.list_(pa.struct([
            ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
            ("token_ids", pa.binary())])))

    added = ("piece", "start", "length", "token_ids")
    kept = [named(c) for c in docs.columns if c != text_col and c not in added]
    return docs.select(*kept, F.inline(F.arrow_udf(cut, _PIECES)(named(text_col))))


def _pack(pieces: DataFrame, partitions: int, seed: int, capacity: int) -> DataFrame:
    """Deal the pieces out at random and pack each share by itself."""
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType()), StructField("filled", IntegerType())])

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        sizes = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(sizes, capacity)
        filled = np.bincount(bins, sizes).astype(np.int32)[bins]
        number = bins + (key[0].as_py() << 24) + (seed << 56)
        out = rows.drop_columns(["share"])
        for name, values in (("sequence_id", number), ("offset", offsets), ("filled", filled)):
            out = out.append_column(name, pa.array(values))
        return out

    share = F.floor(F.rand(seed) * partitions).cast("long")
    return pieces.withColumn("share", share).groupBy("share").applyInArrow(pack, schema)


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY,
                   pieces_per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Put pieces (any rows with a ``length`` from 1 to ``capacity``) into few sequences.

    Adds ``sequence_id`` and ``offset``; other columns travel along, so leave out what is
    heavy and not needed.  The lengths of all pieces give a lower bound on the number of
    sequences.  While there are more, the pieces of sequences with room left are dealt
    out anew and packed again, and a round counts only if it saves sequences.
    """
    pieces = cut_lineage(pieces)
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[row["length"]] = row["count"]
    bound, total = lower_bound(histogram), int(histogram.sum())

    done = None
    current = cut_lineage(_pack(pieces, -(-total // pieces_per_partition) or 1, 0, capacity))
    used = current.agg(F.count_distinct("sequence_id")).first()[0]
    for seed in range(1, ROUNDS + 1):
        if used <= bound:
            break
        is_open = F.col("filled") < capacity * (1 - OPEN_SHARE)
        loose = current.where(is_open)
        rows, before = loose.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        again = cut_lineage(_pack(loose.select(pieces.columns), -(-rows // pieces_per_partition) or 1,
                                  seed, capacity))
        after = again.agg(F.count_distinct("sequence_id")).first()[0]
        if after >= before:
            break
        closed = current.where(~is_open)
        done = closed if done is None else done.unionByName(closed)
        current, used = again, used - before + after
    result = current if done is None else done.unionByName(current)
    return result.drop("filled")
