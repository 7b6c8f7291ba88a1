"""Clean a corpus and encode it for training: the stages in order, each reading what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm import byte_bpe, decontaminate, exact_dedup, jobs, near_dedup, toxicity
from turnscope.llm.tables import corpus_table
from turnscope.operators.materialize import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the folder's labels, doesn't reject."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, folder))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group whose five-word shingles overlap by 80 percent."""
    return near_dedup.drop_near_copies(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return decontaminate.drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    ranks = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "text"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``. Each stage's result is written once to the shared checkpoint folder."""
    docs = corpus_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
