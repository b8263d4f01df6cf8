"""The prefix trie of conversations: which turns, from the first on, conversations have in common.

Each distinct sequence of first turns is a node.  A prefix is known by a 128-bit digest, the
exclusive or of a digest of each turn and its place.  Most prefixes belong to one conversation
only, and a count-min sketch of all digests proves it: it never counts too low, so an estimate
of one is the truth.  Nodes of such prefixes are made where they stand.  Only prefixes that may
be shared are shuffled and grouped exactly; where the sketch is too full to tell, more are.

The conversation with the smallest id *owns* a node.  A conversation owns the nodes of its path
from some depth on, so sums over a subtree are sums over its member conversations, less what
the owner has further up.  No walk over the levels of the trie is needed.

- Turns are in order of ``turn``, nulls first; turns of equal number by role, then text.
- A null role or text is an empty one.  Turns without a conversation id are left out.
- An empty table gives no nodes.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.frames import stored

SKETCH_BITS = 23            # counters in each of the sketch's two rows; raise it for billions of turns
PIECE = 1 << 16             # counters that are merged together
IDS_IN_CHUNK = 50_000
HOT_SHARE = 1000            # a node is hot if it has this part of all memberships, so at most this many are

NODE = ["depth", "key1", "key2"]
PARENT = ["depth - 1 AS depth", "parent1 AS key1", "parent2 AS key2"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each prefix of each conversation, the empty one too, with its digest and its parent's."""
    empty = F.lit("")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = (turns.where("conv_id IS NOT NULL")
              .select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
              .withColumn("depth", F.row_number().over(in_order))
              .withColumn("own1", F.xxhash64(F.lit(1), "depth", "role", "text"))
              .withColumn("own2", F.xxhash64(F.lit(2), "depth", "role", "text")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    hashed = (placed.withColumn("key1", F.bit_xor("own1").over(so_far)).withColumn("key2", F.bit_xor("own2").over(so_far))
              .select("conv_id", *NODE, F.col("key1").bitwiseXOR(F.col("own1")).alias("parent1"),
                      F.col("key2").bitwiseXOR(F.col("own2")).alias("parent2"),
                      F.octet_length("text").cast("long").alias("bytes"), F.lead("depth").over(in_order).isNull().alias("last")))
    with_turns = turns.select("conv_id", F.lit(False).alias("last")).distinct()
    zero = F.lit(0).cast("long")
    roots = (conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(with_turns, "conv_id", "left")
             .select("conv_id", F.lit(0).alias("depth"), zero.alias("key1"), zero.alias("key2"), zero.alias("parent1"),
                     zero.alias("parent2"), zero.alias("bytes"), F.coalesce("last", F.lit(True)).alias("last")))
    return hashed.union(roots)


def _cells(keys: pa.Array) -> np.ndarray:
    return keys.to_numpy().view(np.uint64) >> np.uint64(64 - SKETCH_BITS)


def sketch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's count-min sketch, in pieces; counters stop at 2, since only "one" or "more" matters."""
    counters = np.zeros((2, 1 << SKETCH_BITS), np.uint8)
    for batch in batches:
        for row, keys in zip(counters, batch.columns):
            cells, counts = np.unique(_cells(keys), return_counts=True)
            row[cells] = np.minimum(row[cells] + counts, 2)
    for number, piece in enumerate(counters.reshape(-1, PIECE)):
        if piece.any():
            yield _pieces([number], [piece.tobytes()])


def _pieces(numbers: list[int], counters: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(counters, pa.binary())],
                                      names=["piece", "counters"])


def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pieces that all tasks made; what is left is a bit for each counter above one."""
    merged = {}
    for batch in batches:
        for number, counters in zip(*(c.to_pylist() for c in batch.columns)):
            piece = np.frombuffer(counters, np.uint8)
            merged[number] = np.minimum(merged[number] + piece, 2) if number in merged else piece
    if merged:
        yield _pieces(list(merged), [np.packbits(piece > 1).tobytes() for piece in merged.values()])


def mark_shared(prefixes: DataFrame) -> DataFrame:
    """Add ``shared`` and ``parent_shared``: false only where one conversation alone has the prefix."""
    pieces = "piece int, counters binary"
    sketch = np.zeros((2 << SKETCH_BITS) // PIECE * PIECE // 8, np.uint8).reshape(-1, PIECE // 8)
    for number, bits in (prefixes.select("key1", "key2").mapInArrow(sketch_keys, pieces)
                         .repartition("piece").mapInArrow(merge_sketches, pieces).collect()):
        sketch[number] = np.frombuffer(bits, np.uint8)
    shared_sketch = prefixes.sparkSession.sparkContext.broadcast(sketch.reshape(2, -1))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared_sketch.value

        def above_one(*keys: pa.Array) -> np.ndarray:
            cells = [_cells(k) for k in keys]
            return np.logical_and(*[row[c >> np.uint64(3)] << (c & np.uint64(7)).astype(np.uint8) & 128 > 0
                                    for row, c in zip(rows, cells)])

        for batch in batches:
            yield batch.append_column("shared", pa.array(above_one(batch["key1"], batch["key2"]))).append_column(
                "parent_shared", pa.array(above_one(batch["parent1"], batch["parent2"])))

    schema = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return prefixes.mapInArrow(estimate, schema + ", shared boolean, parent_shared boolean")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conversation) rows as comma-joined ids, a chunk of a node's at a time."""
    for batch in batches:
        node = [batch[c].to_numpy() for c in NODE]
        changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in node], axis=0)) + 1
        edges = np.unique(np.concatenate([[0], changes, np.arange(0, len(batch), IDS_IN_CHUNK), [len(batch)]])).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(edges), batch["conv_id"].cast(pa.string()))
        first = pa.array(edges[:-1])
        yield pa.RecordBatch.from_arrays([*[batch[c].take(first) for c in [*NODE, "conv_id"]], pc.binary_join(ids, ",")],
                                         names=[*NODE, "conv_id", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's chunks, which come in order; holds one chunk at a time."""
    node = digest = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(NODE, node), ends_sha256=digest.hexdigest())],
                                          schema=pa.schema([("depth", pa.int32()), ("key1", pa.int64()), ("key2", pa.int64()),
                                                            ("ends_sha256", pa.string())]))

    for batch in batches:
        for *key, ids in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = key, sha256()
            digest.update(ids.encode())
    if node:
        yield row()


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node, the digest of the ids that end there.  Ids are sorted and joined by many tasks, however many share a node."""
    key = "depth int, key1 long, key2 long"
    order = [*NODE, "conv_id"]
    chunks = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_join_ids, key + ", conv_id long, ids string"))
    return chunks.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(_hash_ids, key + ", ends_sha256 string")


def _with_parent_owner(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the owner of the parent node.  Hot parents are few, and are broadcast.

    A parent that is not among ``nodes`` belongs to one conversation only, so its child does too: the
    sketch took the child for a shared node, but not the parent.
    """
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"),
                           F.col("conv_id").alias("parent_conv_id"), "hot")
    key = ["depth", "parent1", "parent2"]
    known = rows.join(F.broadcast(parents.where("hot").drop("hot")), key, "left")
    rest = known.where("parent_conv_id IS NULL").drop("parent_conv_id").join(parents.where("NOT hot").drop("hot"), key, "left")
    own = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return known.where("parent_conv_id IS NOT NULL").unionByName(rest.withColumn("parent_conv_id", own))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the root included.

    ``conversations`` names all conversations by ``conv_id``, for those without turns.  Returns for each node
    ``conv_id`` (its owner), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of text that a subtree stores once instead of for each conversation) and
    ``ends_sha256`` (of the ascending ids of the conversations that end there, joined by commas).
    """
    prefixes = stored(conversation_prefixes(turns, turns if conversations is None else conversations), "prefixes")
    marked = stored(mark_shared(prefixes), "marked-prefixes")
    shared, single = marked.where("shared"), marked.where("NOT shared")

    grouped = stored(shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min("parent1").alias("parent1"), F.min("parent2").alias("parent2")), "shared-nodes")
    memberships = grouped.agg(F.sum("n_convs").alias("all"))
    # Tails of one conversation hang on shared nodes, or on the root if a single conversation is all there is.
    tops = single.where("parent_shared AND depth > 0")
    children = (grouped.where("depth > 0").selectExpr(*PARENT).union(tops.selectExpr(*PARENT))
                .groupBy(*NODE).agg(F.count("*").alias("n_children")))
    nodes = stored(grouped.join(children, NODE, "left").na.fill(0, ["n_children"]).join(F.broadcast(memberships))
                   .withColumn("hot", F.col("n_convs") * HOT_SHARE >= F.col("all"))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), "counted-nodes")

    # What each conversation owns, then summed over the members of each node.
    owned = (nodes.select("conv_id", "saved", (F.col("n_children") == 0).cast("long").alias("leaf"))
             .union(single.where("last").select("conv_id", F.lit(0).cast("long"), F.lit(1).cast("long")))
             .groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")))
    below = (shared.select("conv_id", *NODE).join(owned, "conv_id").groupBy(*NODE)
             .agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("all_saved")))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(sha256(b"").hexdigest())
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared_nodes = (_with_parent_owner(nodes.withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0))), nodes)
                    .join(below, NODE).join(_end_digests(shared.where("last")), NODE, "left")
                    .withColumn("saved_tokens", F.col("all_saved") - F.col("above"))
                    .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).select(*result))
    tails = (_with_parent_owner(tops, nodes)
             .unionByName(single.where("NOT parent_shared OR depth = 0")
                          .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))))
             .select("conv_id", "depth", "parent_conv_id", F.lit(1).alias("n_convs"),
                     F.when(F.col("last"), 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"),
                     F.lit(0).alias("saved_tokens"),
                     F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256")))
    every = shared_nodes.union(tails)
    return every.select(*[F.col(c).cast("long").alias(c) for c in result[:-1]], "ends_sha256")
