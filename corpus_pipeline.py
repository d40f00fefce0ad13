"""From raw documents to training tokens, in stages.

Each stage takes the documents that the one before it kept and returns them in
the same columns, without those it rejects; the last returns tokens.  ``run``
applies all of them to a warehouse's ``documents``.  What a stage returns is
written to the cluster's shared folder before the next one starts, so a lost
executor costs only work of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from playmetrics.llm.common import read_table, staged
from playmetrics.llm.queries import is_fold, token_digests, tokenizer_file


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ids are chosen, NULL among them."""
    ids = chosen.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row per id and text.  Rows that repeat an id, or have none, can't be told apart by it: those
    with different texts all stay.  They are rare, so only they are grouped."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("repeated_id"))
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(repeated["repeated_id"])
    return docs.join(repeated, same, "left_anti").union(
        docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"), training=~is_fold("id", 3, 1))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return one_row_each(only(docs, exact_dedup.exact_duplicates(docs).filter("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_row_each(only(docs, near_dedup.near_duplicates(docs).filter("kept")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    return decontamination.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the digests of ids and decoded text that vouch for them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return token_digests(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("tokens", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
