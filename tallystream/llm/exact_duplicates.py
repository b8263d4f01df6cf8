"""Exact duplicates by progressive refinement: length, then a prefix hash, then a full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import FILTER_BITS, cut_lineage, filtered_by, named, packed, unpacked

PREFIX_CHARS = 64


def without_blanks(text: Column) -> Column:
    """The text without spaces, tabs and line breaks: what has to be equal."""
    bare = F.coalesce(text, F.lit(""))
    for blank in " \n\t\r\v\f":
        bare = F.replace(bare, F.lit(blank), F.lit(""))
    return bare


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """Find documents whose texts are equal apart from white space.

    Of equal texts the row with the longest original text stays, then the one with
    the smallest id.  Returns the input without its text, plus ``keep_id`` (id of the
    row that stays), ``group_size`` and ``kept``.  Empty and null texts are equal.
    Rows that repeat both id and text all count in ``group_size`` and share ``kept``.

    The first pass counts (length, prefix hash) pairs.  The second hashes the full content
    only where that pair occurs twice, which a bitmap of fixed size tells it.  When the
    bitmap fills up, more single documents get a full hash, and the result stays the
    same.  Texts are never shuffled.
    """
    # Selected first, so that each text is stripped once however often it is used.
    rows = docs.select(packed(docs, (text_col,)).alias("row"), named(id_col).alias("id"),
                       F.length(F.coalesce(named(text_col), F.lit(""))).alias("chars"),
                       without_blanks(named(text_col)).alias("bare"))
    rows = rows.withColumn("outline", F.xxhash64(F.length("bare"), F.substring("bare", 1, PREFIX_CHARS)))
    repeated = rows.groupBy("outline").count().where("count > 1").select("outline")
    rows, survives = filtered_by(rows, F.col("outline"), repeated, filter_bits)
    # Rows without a digest get keys of their own, shorter than any digest, so that no task gets them all.
    hashed = cut_lineage(rows.select(
        "row", "id", "chars", F.when(survives, F.sha2("bare", 256)).otherwise(F.hex("outline")).alias("digest")))

    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").alias("id")))
    groups = (hashed.where("length(digest) = 64").groupBy("digest")
              .agg(best["id"].alias("keep"), F.count("*").alias("size")).where("size > 1"))
    joined = hashed.join(groups, "digest", "left")
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return unpacked(joined, "row", docs, {
        "keep_id": keep, "group_size": F.coalesce("size", F.lit(1)).cast("long"),
        "kept": keep.eqNullSafe(F.col("id"))}, (text_col,))
