"""Removal of boilerplate: lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import cut_lineage, named, packed, unpacked

MIN_SITES = 5
# Sketches of 2^10 registers estimate within 3.3 %; three times that is "near".
SKETCH_BITS = 10
_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _bare(line: Column) -> Column:
    return F.trim(F.replace(line, F.lit("\r"), F.lit("")))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` hashes that occur with at least ``min_sites`` distinct ``site`` hashes.

    Lines seen on one site only or too few times are sorted out by plain counts.  A sketch
    per remaining line estimates its sites, and estimates near the limit are counted exactly.
    """
    lines = lines.where("site IS NOT NULL").select("line", "site")
    several = (lines.groupBy("line").agg(F.count("*").alias("n"), F.min("site").alias("low"),
                                         F.max("site").alias("high"))
               .where((F.col("n") >= min_sites) & ((F.col("low") < F.col("high")) | F.lit(min_sites < 2))))
    spread = (lines.join(several.select("line"), "line", "left_semi").groupBy("line")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")))
    margin = max(1.0, min_sites * _ERROR)
    judged = cut_lineage(spread.where(F.col("sites") >= min_sites - margin))
    near = judged.where(F.col("sites") <= min_sites + margin).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    return judged.where(F.col("sites") > min_sites + margin).select("line").unionByName(exact)


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Remove from each text the lines that many sites share, however much of it they are.

    Copies of one text don't make its lines boilerplate: all rows with an equal text count as
    one text of one site, the one whose hash is smallest.  So a copied text stays, and is left to
    the search for duplicate documents.  Spaces around a line don't matter; blank lines and rows
    without a site don't count.  Adds ``n_lines`` and ``n_removed``.  A null text stays null.
    """
    key = F.xxhash64(named(id_col), named(text_col))
    lines = cut_lineage(
        docs.select(key.alias("doc"), F.when(named(site_col).isNotNull(), F.xxhash64(named(site_col)))
                    .alias("site"), F.xxhash64(named(text_col)).alias("body"),
                    F.explode(_lines(named(text_col))).alias("text"))
        .where(_bare(F.col("text")) != "")
        .select("doc", "site", "body", _line_key(F.col("text")).alias("line")))
    in_texts = cut_lineage(lines.where("site IS NOT NULL").groupBy("line", "body").agg(F.min("site").alias("site")))
    hits = (lines.join(shared_lines(in_texts, min_sites), "line")
            .groupBy("doc").agg(F.collect_set("line").alias("shared")))
    found = (docs.select(packed(docs).alias("row"), key.alias("doc")).join(hits, "doc", "left")
             .withColumn("lines", _lines(F.col("row").getField(text_col)))
             .withColumn("own", F.when(F.col("shared").isNull(), F.col("lines")).otherwise(
                 F.filter("lines", lambda x: ~F.array_contains("shared", _line_key(x)))))
             .withColumn("rest", F.array_join("own", "\n")))
    text = F.col("row").getField(text_col)
    return unpacked(found, "row", docs, {
        text_col: F.when(F.col("shared").isNotNull(), F.col("rest")).otherwise(text),
        "n_lines": F.size("lines").cast("long"),
        "n_removed": (F.size("lines") - F.size("own")).cast("long")})
