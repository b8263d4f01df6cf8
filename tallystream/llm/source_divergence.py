"""How the sources of each language differ in the words they use.

First the vocabulary: the terms that at least ``min_docs`` documents of a language hold.  It
is found by refining prefixes.  A pass over the texts counts the documents in which each
prefix of 6 bytes occurs; the next pass, with 12 bytes, leaves out every term whose prefix fell
short, and so on in doubling steps.  Terms no longer than the prefixes of a pass are counted
in full there.  The long tail of rare words is thus dropped by its prefixes and never
counted.  Prefixes go on to the next pass as a bitmap of fixed size; where two share a bit, a
rare term is counted needlessly, which the full count then shows.

Then the audit: each source's share of each term against the language as a whole (part
``term``) and against each other source (part ``pair``).  A share is
``p = 1 + floor(10^9 * (count + 1) / (N + V))``, with N the group's counts in total and V the
size of the vocabulary; the divergence of p from q is ``floor((p - q)^2 / q)``.

Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in lower case.  A null
text, language or source counts as empty; rows that repeat an id are separate documents; other
columns are ignored.  Languages without a kept term still list their pairs, with value 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.frames import stored

SCALE = 10**9
FIRST_PREFIX = 6
BITMAP_BITS, PIECE_BITS = 25, 15   # 4 MB, in the pieces that Spark's bitmaps have
HELD_TERMS = 400_000               # partial counts that a task holds before it passes them on
HELD_CELLS = 4_000_000             # cells of a task's largest matrix
EXACT_SHARE = 1 << 26              # shares whose squares a float holds exactly

# Bytes of terms as they count; every other byte separates.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

PARTIAL_COUNTS = "lang string, source string, complete boolean, term binary, docs long, count long"
# A task counts a term's occurrences in the lower bits of a long and its documents above them.
COUNT_BITS = 36
ONE_DOCUMENT = 1 << COUNT_BITS


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLDED).split()


class PrefixFilter(dict):
    """Whether a prefix may be frequent in one language; remembers what it was asked."""

    def __init__(self, lang: str, bitmap: np.ndarray):
        super().__init__()
        self.start, self.bitmap = crc32(lang.encode() + b"\0"), bitmap

    def __missing__(self, prefix: bytes) -> bool:
        if len(self) >= HELD_TERMS:
            self.clear()
        slot = crc32(prefix, self.start) >> (32 - BITMAP_BITS)
        found = self[prefix] = bool(self.bitmap[slot >> 3] >> (slot & 7) & 1)
        return found


def count_prefixes(batches: Iterator[pa.RecordBatch], shorter: int, longer: int,
                   frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Partial counts of terms of more than ``shorter`` bytes, cut to ``longer`` bytes.

    Terms that are not cut are complete and counted by source.  ``frequent`` marks the prefixes of ``shorter``
    bytes that are frequent enough.
    """
    held, filters, added = defaultdict(lambda: defaultdict(int)), {}, 0

    def partial_counts() -> Iterator[pa.RecordBatch]:
        for group, counts in held.items():
            both = np.fromiter(counts.values(), np.int64, len(counts))
            lang, source, complete = (pa.repeat(part, len(counts)) for part in group)
            yield pa.RecordBatch.from_arrays(
                [lang, source, complete, pa.array(list(counts), pa.binary()),
                 pa.array(both >> COUNT_BITS), pa.array(both & (ONE_DOCUMENT - 1))],
                names=["lang", "source", "complete", "term", "docs", "count"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = terms_of(text)
            if shorter:
                if lang not in filters:
                    filters[lang] = PrefixFilter(lang, frequent)
                passes = filters[lang]
                terms = [t for t in terms if len(t) > shorter and passes[t[:shorter]]]
            complete, cut = held[lang, source, True], set()
            terms = Counter(terms)
            for term, count in terms.items():
                if len(term) <= longer:
                    complete[term] += ONE_DOCUMENT + count
                else:
                    cut.add(term[:longer])
            prefixes = held[lang, "", False]
            for prefix in cut:
                prefixes[prefix] += ONE_DOCUMENT
            added += len(terms)
            if added > HELD_TERMS:
                added = sum(map(len, held.values()))
                if added > HELD_TERMS:
                    yield from partial_counts()
                    added = 0
    yield from partial_counts()


def _marked(prefixes: DataFrame) -> np.ndarray | None:
    """The prefixes as a bitmap; None if there is none."""
    slot = F.shiftright(F.crc32(F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), "term")), 32 - BITMAP_BITS)
    pieces = (prefixes.select(slot.alias("slot")).groupBy(F.shiftright("slot", PIECE_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("slot") % (1 << PIECE_BITS)).alias("bits")).collect())
    bitmap = np.zeros((1 << (BITMAP_BITS - PIECE_BITS), 1 << (PIECE_BITS - 3)), np.uint8)
    for piece, bits in pieces:
        bitmap[piece] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1) if pieces else None


def kept_terms(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """The vocabulary: ``lang``, ``term``, ``count`` in the language, and ``sources`` with each source's count."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    context, shorter, longer, frequent, levels = docs.sparkSession.sparkContext, 0, FIRST_PREFIX, None, []
    while True:
        def count(batches, shorter=shorter, longer=longer, frequent=context.broadcast(frequent)):
            return count_prefixes(batches, shorter, longer, frequent.value)

        # All counts of a term meet once; the list has an entry for each source, never for each document.
        key = ["lang", "complete", "term"]
        level = stored(texts.mapInArrow(count, PARTIAL_COUNTS).repartition(*key)
                       .groupBy(*key, "source").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
                       .groupBy(*key).agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"),
                                          F.collect_list(F.struct("source", "count")).alias("sources"))
                       .where(F.col("docs") >= min_docs), "terms")
        levels.append(level.where("complete")
                      .select("lang", F.col("term").cast("string").alias("term"), "count", "sources"))
        frequent = _marked(level.where(~F.col("complete")))
        if frequent is None:
            return reduce(DataFrame.union, levels)
        shorter, longer = longer, 2 * longer


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / total)``, exact for totals up to 9 * 10^15."""
    share, rest = np.divmod(count + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def compare_sources(batches: Iterator[pa.RecordBatch], totals: dict[str, dict[str, int]]) -> Iterator[pa.RecordBatch]:
    """Sums of the divergences between all sources of a language over a task's terms.

    ``totals`` has N + V of each source, in order.  Rows are sorted by language and ``part``, which says for which
    of the sources the sums are wanted, so that a task holds few of them.
    """
    current, sums, first = None, None, 0

    def summed() -> pa.RecordBatch:
        numbers = np.arange(first, first + len(sums))
        return pa.RecordBatch.from_arrays(
            [pa.array([current[0]] * len(sums)), pa.array(numbers, pa.int32()), pa.array(list(sums), pa.list_(pa.int64()))],
            names=["lang", "number", "sums"])

    for batch in batches:
        keys = list(zip(batch["lang"].to_pylist(), batch["part"].to_pylist()))
        starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]] + [len(keys)]
        for start, end in zip(starts, starts[1:]):
            total = np.array(list(totals[keys[start][0]].values()), np.int64)
            height = sources_in_part(len(total))
            if keys[start] != current:
                if current:
                    yield summed()
                current, first = keys[start], keys[start][1] * height
                sums = np.zeros((min(height, len(total) - first), len(total)), np.int64)
                places = {source: i for i, source in enumerate(totals[current[0]])}
            step = max(1, HELD_CELLS // 4 // len(total))
            for low in range(start, end, step):
                lists = batch["sources"].slice(low, min(step, end - low))
                term = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                entries = lists.flatten()
                source = np.fromiter(map(places.__getitem__, entries.field("source").to_pylist()), np.int64, len(term))
                share = np.repeat(shares(np.zeros(1, np.int64), total)[:, None], len(lists), axis=1)
                share[source, term] = shares(entries.field("count").to_numpy(), total[source])
                # Squares below 2^53 divide much faster as floats, and their quotients' whole parts are exact.
                divide = np.divide if share.max() < EXACT_SHARE else np.floor_divide
                share = share.astype(np.float64 if share.max() < EXACT_SHARE else np.int64)
                for row in range(len(sums)):
                    difference = share[first + row] - share
                    sums[row] += divide(difference * difference, share).astype(np.int64).sum(axis=1)
    if current:
        yield summed()


def sources_in_part(n_sources: int) -> int:
    return max(1, HELD_CELLS // n_sources)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """The audit of ``docs`` with ``lang``, ``source`` and ``text``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has every other
    source of the language, part ``term`` the ``top_terms`` terms that the source uses more than its language does.
    """
    kept = kept_terms(docs, min_docs)
    by_source = kept.select("lang", "term", F.col("count").alias("lang_count"), F.explode("sources").alias("of")).select(
        "lang", "term", "lang_count", F.col("of.source").alias("source"), F.col("of.count").alias("count"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("count").alias("lang_total"))
    used = by_source.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
                    .join(used, ["lang", "source"], "left").join(languages, "lang", "left")
                    .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
                    .na.fill(0), "sources")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                           F.row_number().over(order).alias("rank"))

    # From 9 * 10^9 on, a count times 10^9 exceeds a long and takes the slower decimals.
    share = """1 + CASE WHEN {0} < 9000000000 THEN 1000000000 * ({0} + 1) div ({1} + n_terms)
                        ELSE 1000000000 * cast({0} + 1 as decimal(28, 0)) div ({1} + n_terms) END"""
    terms = (by_source.join(groups, ["lang", "source"])
             .withColumn("p", F.expr(share.format("count", "total")))
             .withColumn("q", F.expr(share.format("lang_count", "lang_total"))).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))

    # The result has a row for each pair of sources, so their list is small wherever it can be written.
    totals = defaultdict(dict)
    for row in groups.orderBy("lang", "number").select("lang", "source", (F.col("total") + F.col("n_terms"))).collect():
        totals[row[0]][row[1]] = row[2]
    shared = docs.sparkSession.sparkContext.broadcast(dict(totals))
    n_sources = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    last_part = F.floor((F.col("n_sources") - 1) / F.greatest(F.lit(1), F.floor(HELD_CELLS / F.col("n_sources"))))
    sums = (kept.join(F.broadcast(n_sources), "lang")
            .select("lang", F.explode(F.sequence(F.lit(0), last_part.cast("int"))).alias("part"), "sources")
            .sortWithinPartitions("lang", "part")
            .mapInArrow(lambda batches: compare_sources(batches, shared.value), "lang string, number int, sums array<long>")
            .select("lang", "number", F.posexplode("sums").alias("other", "value"))
            .groupBy("lang", "number", "other").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = (groups.join(others, "lang").where("number != other")
             .join(sums, ["lang", "number", "other"], "left").na.fill(0, ["value"]))
    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= top_terms))
