"""Jobs that run the corpus operators with standard settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.llm.bpe import encode
from galewatch.llm.corpus import in_fold, read_corpus_table
from galewatch.llm.jaccard_join import cluster_by_jaccard
from galewatch.llm.language_model import fit_language_model
from galewatch.llm.mixing import plan_mix, round_robin_weights
from galewatch.llm.projection_forest import cluster_embeddings
from galewatch.llm.quality import fit_quality
from galewatch.llm.substrings import mark_repeats
from galewatch.llm.token_counts import count_tokens
from galewatch.llm.toxicity import fit_toxicity
from galewatch.llm.vocabulary import Vocabulary

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 512


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        Vocabulary.load(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report what was removed from each document."""
    return mark_repeats(read_corpus_table(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings and keep the first in each cluster."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums for comparing tokenizations."""
    vocabulary = Vocabulary.load(ENCODING_TOKENIZER, tokenizer_dir)
    return encode(
        read_corpus_table(spark, data_dir), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir), count_links=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages. A fifth of the labels is held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(*_prediction_columns(held_out), "passages")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a training mix 1.5 times the size of the corpus."""
    return plan_mix(
        read_corpus_table(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A third of the labels is held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(*_prediction_columns(held_out))


def _prediction_columns(held_out: Column) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    ]
