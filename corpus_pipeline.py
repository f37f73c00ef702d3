"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.llm.batches import limit_arrow_batch_bytes
from galewatch.llm.bpe import encode
from galewatch.llm.corpus import read_corpus_table
from galewatch.llm.jaccard_join import drop_near_duplicates
from galewatch.llm.jobs import ENCODING_TOKENIZER, SOURCE_WEIGHTS
from galewatch.llm.mixing import mix_sources, round_robin_weights
from galewatch.llm.quality import fit_quality
from galewatch.llm.substrings import remove_repeats
from galewatch.llm.vocabulary import Vocabulary
from galewatch.storage.workspace import scratch, stage_table

# Keep batches small: encoding and decoding use roughly 40x the input text size in memory.
_ENCODE_BATCH_SIZE = 10**6


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop low-quality documents."""
    return fit_quality(docs, read_corpus_table(spark, sf_dir, "labels")).filter(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings from all but the first document containing them, and update ``n_chars``."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target weight."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and a checksum of the decoded text."""
    encoded_df = encode(
        docs, Vocabulary.load(ENCODING_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    with limit_arrow_batch_bytes(spark, _ENCODE_BATCH_SIZE):
        return stage_table(encoded_df)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
