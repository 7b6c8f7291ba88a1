"""One function per corpus job, taking the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    language_id,
    lexical_search,
    near_dedup,
    repeats,
    secrets,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)
from turnscope.llm.tables import corpus_table


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, a digest of its ids, and a digest of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, ranks).drop("text")
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_dedup.copy_groups(corpus_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document over two-word shingles, and which one stays."""
    return near_dedup.near_groups(corpus_table(spark, folder, "documents"), size=2)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat benchmark items, with up to a tenth of the characters changed."""
    return decontaminate.find_passages(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


#: One labelled document in so many is held out from learning toxicity.
TOXICITY_FOLDS = 5


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = corpus_table(spark, folder, "labels").where(fold("doc_id", TOXICITY_FOLDS) != 0)
    return toxicity.learn(corpus_table(spark, folder, "documents"), labels)


def fold(key: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from learning."""
    scores = toxicity.score_texts(corpus_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select(
        "doc_id", (fold("doc_id", TOXICITY_FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those written openly, and all spans with those found by decoding."""
    found = secrets.find_secrets(corpus_table(spark, folder, "documents"))
    plain = F.filter("secrets", lambda span: ~span["hidden"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secrets.KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


#: Documents in one of so many folds are held out from learning languages.
LANGUAGE_FOLDS, HELD_OUT_FOLD = 4, 2


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, and whether its label was held out from learning."""
    docs = corpus_table(spark, folder, "documents")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == HELD_OUT_FOLD
    net = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: Documents with more tokens than this don't fit the model's context.
TOKEN_LIMIT = 2048


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the context."""
    docs = corpus_table(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with equally many documents, or one more, that keep copies together."""
    placed = sharding.assign_shards(corpus_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages of 20 words or more, and a digest of the rest."""
    found = repeats.remove_repeats(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


#: Which hosts and paths are allowed or blocked by hand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules above or by what the addresses they decide have in common."""
    return url_filter.judge_urls(corpus_table(spark, folder, "pages"), URL_RULES)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
