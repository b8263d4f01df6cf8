"""A training corpus from raw documents, in stages.

Each stage takes all documents that the one before it kept, and its decisions take
effect: toxic documents go, lines shared by many sites go, one document of each group of
near duplicates stays, secrets are masked, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import near_duplicates, packing, repeated_lines, secrets, toxicity
from tallystream.llm.queries import RANKS, tokenizer_file
from tallystream.session import scratch_dir
from tallystream.sources.tables import load_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    index = toxicity.learn_toxicity(docs, load_table(spark, tables_dir, "labels"))
    return (toxicity.score_toxicity(docs, index)
            .where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many sources share; every document stays."""
    return _recounted(repeated_lines.remove_shared_lines(docs)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return _recounted(secrets.mask_secrets(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = packing.tokenize_to_pieces(docs.select("doc_id", "text"), tokenizer_file(RANKS))
    return packing.pack_sequences(pieces.select("doc_id", "piece", "start", "length",
                                                F.crc32("token_ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs, base = load_table(spark, tables_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
