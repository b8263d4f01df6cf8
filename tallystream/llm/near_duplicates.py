"""Near duplicates from bottom-k sketches of word shingles.

One hash function orders all shingles; the k smallest hashes of a document are its
sketch.  Documents that share sketch values become candidates, the sketch of their
union estimates their similarity, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import batches_of, cut_lineage, filtered_by, named, packed, unpacked
from tallystream.llm.shingles import Shingler

WORDS, SIMILARITY = 5, 0.8
SKETCH = 64
# Sampling error that estimates allow for, in standard deviations.
DEVIATIONS = 5.0
# Values found in more than this share of sketches count as frequent.  At most
# SKETCH / FREQUENT values can be, so their table has a bound of some megabytes.
FREQUENT = 1e-4
# Each value of a sketch marks one of 128 bits.  Unrelated sketches have 20 marks in common,
# similar ones at least 30; this leaves room for chance.
LEAST_MARKS = 25
# Members of a list that are compared in one go, by the buckets that their values fall into.
BLOCK, BUCKETS = 256, 1024
# Parts that the blocks of one list are dealt out to.
SHARES = 16
# Rows that a Python worker gets at a time: of texts or sets, and of pairs of blocks (0.3 MB each).
TEXT_ROWS, BLOCK_ROWS = 1000, 64


def _least_share(similarity: float) -> float:
    """The share of a sketch that similar documents have in common, sampling error included."""
    return similarity - DEVIATIONS * (similarity * (1 - similarity) / SKETCH) ** 0.5


def _sketched(docs: DataFrame, text: str, words: int, full: bool) -> DataFrame:
    """Add ``n`` (shingles), ``set_key`` (equal for equal sets) and the sketch or the whole set."""
    def sketch(texts: pa.Array) -> pa.Array:
        from xxhash import xxh3_128_digest

        shingler, sizes, keys, kept = _shingler(words), [], [], []
        for text in texts:
            found = shingler.shingles(text.as_py() or "")
            sizes.append(len(found))
            keys.append(xxh3_128_digest(found.tobytes()))
            kept.append((found if full else found[:SKETCH]).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(kept, pa.binary())],
            ["n", "set_key", "hashes"])

    # Spark would move a join's test for null keys below all other filters, and so hash every text for it.
    udf = F.arrow_udf(sketch, "struct<n:bigint,set_key:binary,hashes:binary>").asNondeterministic()
    made = udf(F.col(text))
    return docs.withColumn("made", made).select(
        *[c for c in docs.columns if c != text], "made.n", "made.set_key", "made.hashes")


_shinglers: dict[int, Shingler] = {}


def _shingler(words: int) -> Shingler:
    return _shinglers.setdefault(words, Shingler(words))


def _lists(sets: DataFrame, similarity: float) -> DataFrame:
    """Inverted lists (value, set_key, hub, members, alike) that hold every similar pair.

    Similar sketches have most values in common.  So each document only enters the
    lists of its rarest values, just as many that a similar one can't miss them all.
    """
    values = sets.select(F.explode(F.expr(
        f"transform(sequence(1, length(hashes), 8), i -> substring(hashes, i, 8))")).alias("value"))
    least = max(8, int(sets.count() * FREQUENT))
    rows = (values.groupBy("value").count().where(F.col("count") > least)
            .orderBy("count", "value").select("value").toArrow())
    frequent = np.frombuffer(b"".join(rows["value"].to_pylist()), np.uint64)
    order = np.argsort(frequent, kind="stable")
    known = sets.sparkSession.sparkContext.broadcast((frequent[order], order))
    share, one = _least_share(similarity), np.uint64(1)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered, ranks = known.value
        for batch in batches:
            keys, found, sizes, marks = [], [], [], []
            for key, n, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                sketch = np.frombuffer(hashes, np.uint64)
                rank = np.full(len(sketch), -1)
                if len(ordered):
                    at = np.minimum(np.searchsorted(ordered, sketch), len(ordered) - 1)
                    rank = np.where(ordered[at] == sketch, ranks[at], -1)
                # Only if the largest similar set fits its sketch too do both sketches hold all that is common.
                needed = np.ceil((similarity if n <= similarity * SKETCH else share) * len(sketch) - 1e-9)
                first = np.lexsort((sketch, rank))[:len(sketch) - int(needed) + 1]
                keys += [key] * len(first)
                sizes += [n] * len(first)
                found.append(sketch[first].view(np.int64))
                bit, upper = one << (sketch & np.uint64(63)), (sketch & np.uint64(64)) > 0
                both = [np.bitwise_or.reduce(bit[side], initial=0) for side in (~upper, upper)]
                marks.append(np.tile(np.array(both, np.uint64).view(np.int64), (len(first), 1)))
            low, high = np.concatenate(marks or [np.zeros((0, 2), np.int64)]).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found or [np.zeros(0, np.int64)])), pa.array(keys, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(low), pa.array(high)],
                ["value", "set_key", "n", "low", "high"])

    entries = sets.select("set_key", "n", "hashes").mapInArrow(
        rarest, "value long, set_key binary, n long, low long, high long")
    # Each list has its own hub, picked by hash, so that a document meets many of them.
    hubs = (entries.groupBy("value").agg(
        F.count("*").alias("members"),
        F.min(F.struct(F.xxhash64("value", "set_key").alias("h"), "set_key", "n", "low", "high"))
        .alias("hub")).where("members > 1"))
    return cut_lineage(entries.join(hubs, "value").select(
        *entries.columns, "members", F.col("hub.set_key").alias("hub"),
        _alike("", "hub.", similarity).alias("alike")))


def _alike(a: str, b: str, similarity: float) -> Column:
    """Rule out most chance meetings by size and marks, before any sketch is looked at."""
    common = sum(F.bit_count(F.col(a + mark).bitwiseAND(F.col(b + mark))) for mark in ("low", "high"))
    small, large = (f(F.col(a + "n"), F.col(b + "n")) for f in (F.least, F.greatest))
    return (small >= large * similarity - 1e-6) & ((small < SKETCH) | (common >= LEAST_MARKS))


def _estimate(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity by the sketch of the union of two sketches."""
    union = np.union1d(a, b)[:max(SKETCH, 1)]
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / max(len(union), 1)


def _judge(pairs: DataFrame, sides: DataFrame, test) -> DataFrame:
    """The pairs (a, b) whose hashes pass ``test(hashes_a, hashes_b)``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                    for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(sides.select(F.col("set_key").alias("a"), F.col("hashes").alias("x")), "a")
    with_b = with_a.join(sides.select(F.col("set_key").alias("b"), F.col("hashes").alias("y")), "b")
    return with_b.select("a", "b", "x", "y").mapInArrow(judge, "a binary, b binary")


def _confirmed(pairs: DataFrame, source: DataFrame, sets: DataFrame, words: int,
               similarity: float) -> DataFrame:
    """The pairs that are similar by their full sets.

    The sets are made anew, and only from the one document that stands for each of them.
    """
    percent = round(similarity * 100)
    needed = (pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
              .join(sets.select("set_key", "row_hash"), "set_key").select("row_hash"))
    rows, maybe = filtered_by(source.select("text", "row_hash"), F.col("row_hash"), needed)
    full = (_sketched(rows.where(maybe).select("text"), "text", words, full=True)
            .dropDuplicates(["set_key"]))

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        common = len(np.intersect1d(x, y, True))
        return 100 * common >= percent * (len(x) + len(y) - common)

    return cut_lineage(_judge(pairs, full, similar))


def components(edges: DataFrame) -> DataFrame:
    """Connected components: each node of the edges (a, b) with the smallest node it can reach.

    Every round a node takes the smallest label around it, then the label of that label,
    so chains shrink by half at least.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy("a").agg(F.min("b").alias("low"))
                         .select(F.col("a").alias("node"), F.least("a", "low").alias("label")))
    while True:
        around = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                  .groupBy("a").agg(F.min("label").alias("low")))
        lower = (labels.join(around, F.col("node") == F.col("a"))
                 .select("node", F.col("label").alias("old"), F.least("label", "low").alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        stepped = cut_lineage(lower.join(jump, "label", "left").select(
            "node", "old", F.least("label", "next").alias("label")))
        labels = stepped.select("node", "label")
        if stepped.where("label != old").isEmpty():
            return labels


def _across(lists: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Similar-looking pairs within a list that aren't in one component yet.

    Short lists pair their members directly.  Long ones are cut into blocks, and blocks are
    compared as a whole, so a long list neither meets in one task nor turns into rows for
    all its pairs.
    """
    least = _least_share(similarity)
    placed = cut_lineage(
        lists.where("members > 2").join(labels, F.col("set_key") == F.col("node"), "left")
        .select("value", "members", "set_key", "n", "low", "high",
                F.coalesce("label", "set_key").alias("label")))
    short = placed.where(F.col("members") <= BLOCK)
    direct = (short.alias("a").join(short.alias("b"), (F.col("a.value") == F.col("b.value"))
                                    & (F.col("a.set_key") < F.col("b.set_key"))
                                    & (F.col("a.label") != F.col("b.label"))
                                    & _alike("a.", "b.", similarity))
              .select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).distinct())
    direct = cut_lineage(_judge(direct, sets, lambda x, y: _estimate(x, y) >= least))
    placed = placed.where(F.col("members") > BLOCK)
    mixed = (placed.groupBy("value", "label").count().groupBy("value")
             .agg(F.count("*").alias("labels"), F.max(F.struct("count", "label"))["label"].alias("main"))
             .where("labels > 1").select("value", "main"))
    block = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("members") / BLOCK)).alias("block")
    blocks = cut_lineage(
        placed.join(mixed, "value").join(sets.select("set_key", "hashes"), "set_key")
        .groupBy("value", (F.col("label") != F.col("main")).alias("apart"), block)
        .agg(F.collect_list(F.struct("set_key", "label", "hashes")).alias("own")))
    # The blocks are few bytes but much work.  Spark merges small partitions unless their
    # number is given.  Two blocks apart meet once.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x = (blocks.where("apart").select("value", F.col("block").alias("x_block"), F.col("own").alias("x"),
                                      F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
         .repartition(tasks, "value", "share"))
    y = (blocks.select("value", "apart", "block", F.col("own").alias("y"),
                       F.pmod("block", F.lit(SHARES)).cast("int").alias("share"))
         .repartition(tasks, "value", "share"))
    met = x.join(y, ["value", "share"]).where("NOT apart OR x_block <= block")

    def members(block: pa.StructArray) -> tuple[list[bytes], np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        sketches = [np.frombuffer(h, np.uint64) for h in block.field("hashes").to_pylist()]
        sizes = np.array([len(sketch) for sketch in sketches])
        buckets = np.zeros((len(sizes), BUCKETS), np.float32)
        buckets[np.repeat(np.arange(len(sizes)), sizes), np.concatenate(sketches) % np.uint64(BUCKETS)] = 1
        labels = np.frombuffer(b"".join(block.field("label").to_pylist()), "S16")
        return block.field("set_key").to_pylist(), labels, sketches, sizes, buckets

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (keys, labels, sketches, sizes, buckets), (
                    other_keys, other_labels, other_sketches, other_sizes, other_buckets) = (
                    members(batch.column(side)[row].values) for side in (0, 1))
                maybe = ((buckets @ other_buckets.T >= least / 2 * np.maximum.outer(sizes, other_sizes))
                         & (labels[:, None] != other_labels))
                pairs = {tuple(sorted((keys[i], other_keys[j]))) for i, j in np.argwhere(maybe)
                         if _estimate(sketches[i], other_sketches[j]) >= least}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pair[i] for pair in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])

    with batches_of(sets.sparkSession, BLOCK_ROWS):
        return cut_lineage(direct.union(met.select("x", "y").mapInArrow(compare, "a binary, b binary")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``similarity``.

    Adds ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``
    (the document has that id), and leaves the text out.  Equal sets are one node, so
    copies cost nothing extra.  Texts without words are linked with nothing.  Rows that
    repeat an id share its fate if their texts are linked.
    """
    with batches_of(docs.sparkSession, TEXT_ROWS):
        return _grouped(docs, id_col, text_col, words, similarity)


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, similarity: float) -> DataFrame:
    source = docs.select(packed(docs, (text_col,)).alias("row"), named(id_col).alias("id"),
                         named(text_col).alias("text"),
                         F.xxhash64(named(id_col), named(text_col)).alias("row_hash"))
    made = cut_lineage(_sketched(source, "text", words, full=False))
    sets = cut_lineage(made.where("n > 0").select("set_key", "n", "hashes", "row_hash").dropDuplicates(["set_key"]))
    lists = _lists(sets, similarity)
    least = _least_share(similarity)

    near = (lists.where("alike AND set_key != hub")
            .select(F.least("set_key", "hub").alias("a"), F.greatest("set_key", "hub").alias("b"))
            .distinct())
    links = _confirmed(cut_lineage(_judge(near, sets, lambda x, y: _estimate(x, y) >= least)),
                       source, sets, words, similarity)
    rest = _across(lists, components(links), sets, similarity)
    if not rest.isEmpty():
        links = links.union(_confirmed(rest, source, sets, words, similarity))
    labels = components(links)

    nodes = (made.where("n > 0").groupBy("set_key").agg(F.min("id").alias("low"))
             .join(labels, F.col("set_key") == F.col("node"), "left")
             .select("set_key", "low", F.coalesce("label", "set_key").alias("label")))
    lowest = nodes.groupBy("label").agg(F.min("low").alias("component"))
    found = made.select("row", "id", "n", F.when(F.col("n") > 0, F.col("set_key")).alias("set_key")).join(
        nodes.join(lowest, "label").select("set_key", "component"), "set_key", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return unpacked(found, "row", docs, {"n_shingles": F.col("n"), "component_id": component,
                                         "kept": component.eqNullSafe(F.col("id"))}, (text_col,))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The documents less all but one of each group of near duplicates.

    Rows without an id can't be told apart and all stay.
    """
    found = near_duplicates(docs.select(named(id_col).alias("id"), named(text_col).alias("text")),
                            "id", "text", words, similarity)
    dropped = found.where(~F.col("kept")).select(F.col("id").alias("_dropped")).distinct()
    return docs.join(dropped, named(id_col) == F.col("_dropped"), "left_anti")
