"""The corpus operators applied to a warehouse's ``documents``, ``labels``, ``benchmark`` and
``pages`` tables.

Each function takes the session and the folder of the tables.  Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import (bpe, decontamination, exact_dedup, language_model, line_dedup, near_dedup,
                             packing, quality, token_counts, toxicity, warc)
from playmetrics.llm.common import fold, read_table

TOKEN_LIMIT = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_fold(column: str, folds: int, number: int) -> Column:
    return F.coalesce(fold(column, folds) == number, F.lit(False))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how likely it is toxic; a fifth of the documents is never learnt from."""
    scored = toxicity.toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                               training=~is_fold("id", 5, 0))
    return scored.select("doc_id", is_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, its size in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"),
                                        tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its group of near-duplicates."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def token_digests(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Encoded documents, decoded again, as token counts and digests of ids and text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    summed = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                            F.sha2(ids, 256).alias("ids_sha256"), "token_ids")
    return (bpe.decode(summed, tokenizer, keep=["doc_id", "n_tokens", "ids_sha256"])
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, digests of its token ids and of the text they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return token_digests(bpe.encode(read_table(spark, root, "documents"), tokenizer), tokenizer)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and report, from the archives, what was stored for each."""
    archives = warc.write_archives(read_table(spark, root, "pages"))
    return (warc.read_archives(archives, content=False).filter("last")
            .select(F.col("record_id").cast("long").alias("page_id"),
                    F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
                    "record_type", F.col("refers_to").cast("long").alias("refers_to")))


def document_benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and of which items."""
    found = decontamination.benchmark_matches(read_table(spark, root, "documents"),
                                              read_table(spark, root, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "longest_match")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how likely it is good text; a third of the documents is never learnt from."""
    scored = quality.quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                             training=~is_fold("id", 3, 1))
    return scored.select("doc_id", is_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def document_likelihood(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, its log probability under a subword lattice learnt from nine tenths of them."""
    scored = language_model.text_likelihood(
        read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers),
        training=~is_fold("id", 10, 0))
    return scored.select("doc_id", is_fold("doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sources have."""
    return line_dedup.remove_boilerplate_lines(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of a document, its place among training sequences of 1,024 tokens; token 2 ends documents."""
    pieces = packing.cut_documents(read_table(spark, root, "documents"),
                                   tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
