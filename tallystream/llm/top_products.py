"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored column-wise: for each component a few bitmaps, one for
each bit of its quantised value, with one bit per vector.  The products with a query
are added up as bitmaps, for all vectors at once.  Going down from the most
significant bitmap of the sum finds the k-th best sum.  Only vectors within the
rounding error of that boundary are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.frames import cut_lineage, named

SLICES = 6
BLOCK_ROWS, QUERY_ROWS = 32_768, 1024
# Every block of queries meets the blocks of the index in this many separate tasks.
SHARES = 48

_LIMIT = 2.0 ** 31


def _add(levels: list[np.ndarray]) -> list[np.ndarray]:
    """Sum bitmaps; ``levels[i]`` holds those worth 2^i.  Returns one bitmap for each bit."""
    total, carried, level = [], None, 0
    while level < len(levels) or carried is not None:
        rows = levels[level] if level < len(levels) else carried[:0]
        if carried is not None:
            rows = np.concatenate([rows, carried])
        carries = []
        while len(rows) > 2:  # full adders, side by side
            third = len(rows) // 3
            a, b, c = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (c & half))
            rows = np.concatenate([half ^ c, rows[3 * third:]])
        if len(rows) == 2:
            carries.append((rows[0] & rows[1])[None])
            rows = (rows[0] ^ rows[1])[None]
        total.append(rows[0] if len(rows) else None)
        carried = np.concatenate(carries) if carries else None
        level += 1
    return total


class SlicedBlock:
    """A block of integer vectors with the bitmaps of their leading bits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, slices: int = SLICES):
        self.ids, self.vectors = ids, vectors
        low = int(vectors.min()) if vectors.size else 0
        spread = int(vectors.max()) - low if vectors.size else 0
        self.shift = max(0, spread.bit_length() - slices)
        levels = ((vectors - low) >> self.shift).astype(np.uint64)
        padded = np.zeros((-(-len(ids) // 64) * 64, vectors.shape[1]), np.uint64)
        padded[:len(ids)] = levels
        by_component = np.ascontiguousarray(padded.T)
        bits = [np.packbits((by_component >> np.uint64(j) & np.uint64(1)).astype(np.uint8), axis=1,
                            bitorder="little").view(np.uint64) for j in range(slices)]
        self.bits = np.stack(bits)  # slice, component, 64 vectors to a word
        self.rows = np.packbits(np.arange(len(padded)) < len(ids), bitorder="little").view(np.uint64)

    def top(self, query: np.ndarray, k: int, own_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best vectors, ties to the smaller id."""
        size, negative = np.abs(query), query < 0
        # A negative weight counts from the other end of the scale: its bitmaps are inverted.
        bits = self.bits ^ np.where(negative, ~np.uint64(0), np.uint64(0))[None, :, None]
        width = int(size.max()).bit_length() if len(size) else 0
        levels: list[list[np.ndarray]] = [[] for _ in range(width + len(bits))]
        for i in range(width):
            marked = np.flatnonzero((size >> i) & 1)
            if len(marked):
                for j, plane in enumerate(bits):
                    levels[i + j].append(plane[marked])
        total = _add([np.concatenate(x) if x else self.rows[None][:0] for x in levels])
        rows = self.rows.copy()
        if own_id is not None:
            for at in np.flatnonzero(self.ids == own_id).tolist():
                rows[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))

        boundary, above, tied = 0, np.zeros_like(rows), rows
        for i in range(len(total) - 1, -1, -1):
            ones = tied & total[i] if total[i] is not None else np.zeros_like(rows)
            if int(np.bitwise_count(above | ones).sum()) >= k:
                boundary, tied = boundary | 1 << i, ones
            else:
                above, tied = above | ones, tied & ~ones
        # Rounding hides at most this much of a product, in units of the last slice kept.
        reach = boundary - ((2 ** self.shift - 1) * int(size.sum()) >> self.shift)
        if reach > 0:
            over, level = np.zeros_like(rows), rows
            for i in range(len(total) - 1, -1, -1):
                ones = total[i] if total[i] is not None else np.zeros_like(rows)
                if reach >> i & 1:
                    level = level & ones
                else:
                    over, level = over | (level & ones), level & ~ones
            rows = over | level
        near = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        scores = self.vectors[near] @ query
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][best], scores[best]


def _blocks(size: int):
    """A function for mapInArrow that gathers vectors into blocks of up to ``size`` rows each."""
    def flush(ids: list, vectors: list, width: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "width": pa.array([width], pa.int32()),
            "ids": pa.array([np.array(ids, "<i8").tobytes()]),
            "vectors": pa.array([np.concatenate(vectors).astype("<i8").tobytes()])})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}
        for batch in batches:
            lists = batch.column(1)
            widths = np.diff(lists.offsets.to_numpy())
            values, ids = lists.flatten().to_numpy(zero_copy_only=False), batch.column(0).to_numpy()
            ends = np.cumsum(widths)
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                own_ids, own = waiting.setdefault(width, ([], []))
                for first in range(0, len(rows), size):
                    part = rows[first:first + size]
                    if len(own_ids) + len(part) > size:
                        yield flush(own_ids, own, width)
                        own_ids.clear()
                        own.clear()
                    own_ids += ids[part].tolist()
                    own.append(values[(ends[part] - width)[:, None] + np.arange(width)])
        for width, (own_ids, own) in waiting.items():
            if own_ids:
                yield flush(own_ids, own, width)

    return gather


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                read = lambda name: np.frombuffer(row[name], "<i8")
                if row["ids"] != last:
                    last = row["ids"]
                    block = SlicedBlock(read("ids"), read("vectors").reshape(-1, width))
                out = [[], [], []]
                queries = read("query_vectors").reshape(-1, width)
                for query_id, query in zip(read("query_ids").tolist(), queries):
                    ids, scores = block.top(query, k, query_id)
                    for column, values in zip(out, ([query_id] * len(ids), ids, scores)):
                        column.extend(values)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out],
                                                 ["query_id", "id", "score"])

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every query the k other vectors of highest integer inner product, exactly.

    Components x count as floor(scale * x), held within 32 bits.  Vectors that are null,
    empty or hold a null or non-finite component, and rows without an id, take no part;
    vectors meet only queries of their own length.  Returns ``query_id``, ``rank`` from 1,
    the id and ``score``; ties go to the smaller id.  Fewer than k vectors give fewer rows.

    Both sides are cut into blocks, and each block of queries is sent once to every share
    of the index, so the work is even however the ids are spread.
    """
    def prepared(frame: DataFrame) -> DataFrame:
        x = named(vector_col)
        sound = (named(id_col).isNotNull() & (F.size(x) > 0)
                 & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf"))))
        held = lambda v: F.greatest(F.lit(-_LIMIT), F.least(F.lit(_LIMIT - 1),
                                                            v.cast("double") * scale))
        return frame.where(F.coalesce(sound, F.lit(False))).select(
            named(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(held(v))).alias("x"))

    block = "width int, ids binary, vectors binary"
    index = (prepared(vectors).mapInArrow(_blocks(BLOCK_ROWS), block)
             .withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(SHARES))))
    asked = (prepared(queries).mapInArrow(_blocks(QUERY_ROWS), block)
             .select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share")))
    found = (index.join(asked, ["width", "share"])
             .mapInArrow(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
