"""The operators over a folder that holds ``documents``, ``labels``, ``embeddings`` and ``benchmark``.

Each function takes a session and the folder and returns the result for the whole table.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import (benchmark_passages, byte_bpe, exact_duplicates, languages, near_duplicates, packing,
                             repeated_lines, secrets, source_divergence, token_counts, top_products,
                             toxicity)
from tallystream.sources.tables import load_table

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The part of the documents, by a checksum of their id, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors of highest inner product for every fiftieth vector."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return top_products.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def bpe_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of every document, with digests of the ids and of the decoded text."""
    ranks = tokenizer_file(RANKS)
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    found = secrets.find_secrets(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.spans_text(of_kind("assign", "access", "hex")), 256)
                        .alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"),
                        count("private_key"), count("signed_token"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = toxicity.learn_toxicity(docs, load_table(spark, tables_dir, "labels").where(_fold(3) != 1))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.col("toxic_evidence").alias("evidence"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their pairs of neighbouring words."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, words=2, similarity=0.8)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.tokenize_to_pieces(docs, tokenizer_file(RANKS))
    return packing.pack_sequences(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    samples = languages.language_samples(docs.where(_fold(5) != 0))
    return languages.identify_languages(docs, samples).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents equal apart from white space, with a digest of what is compared."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.sha2(exact_duplicates.without_blanks(F.col("text")), 256)
    found = exact_duplicates.exact_duplicates(docs.withColumn("text_sha256", digest))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every document in unigram pieces."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(PIECES)).select("doc_id", "n_pieces")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return repeated_lines.remove_shared_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many of their words do."""
    found = benchmark_passages.benchmark_overlap(load_table(spark, tables_dir, "documents"),
                                                 load_table(spark, tables_dir, "benchmark"), size=10, slack=2)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_item_ids")


def source_divergence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other and from the language in their words."""
    return source_divergence.source_divergence(load_table(spark, tables_dir, "documents"))
