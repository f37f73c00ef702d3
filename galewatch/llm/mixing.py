"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as its target allows. For the remainder, each document gets an
exponential sampling key divided by its quality, and documents are selected in key order until the target word
count is reached. Only built-in DataFrame functions are used.

To avoid sorting a source in a single task, keys are split into narrow buckets, each expected to hold less than
0.1% of a source. A running sum within each bucket is added to the total of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.llm.corpus import ORIGINAL, unnest_columns, nest_columns
from galewatch.llm.words import WORD_PATTERN
from galewatch.operators.lookups import join_lookup
from galewatch.operators.ordering import OrderedRows
from galewatch.storage.workspace import stage, stage_table

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeights = Callable[[DataFrame], DataFrame]

_QUALITY_RANGE = (1e-12, 1e12)
_BUCKETS_PER_LOG_UNIT = 512
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``budget`` times the corpus word count, using each source at most ``max_epochs`` times."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> SourceWeights:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(*map(F.lit, chain(*weights.items()))).cast(
            "map<string, double>"
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign the weights round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = OrderedRows.of(
            sources.withColumn("is_null", F.isnull("source")), [], ["is_null", "source"]
        )
        weight = F.array(*map(F.lit, weights))[
            (F.col("turn") % len(weights)).cast("int")
        ]
        return ordered.numbered("turn").rows.select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken``, ``repeats`` and ``source`` per row.

    The budget is allocated to sources by weight. Any shortfall from a source capped at ``max_epochs`` is
    redistributed to the others, also by weight. Documents are never split, so a source misses its target by at
    most half a document.

    ``quality`` is an expression on ``docs`` and defaults to the fraction of distinct words in a text. Documents
    with null, NaN or non-positive quality are sampled last. Null counts as its own source, a null text has size 0,
    and duplicate rows are separate documents. The same input and seed give the same result on any cluster.
    """
    keyed_docs = stage_table(
        _with_sampling_keys(docs, quality, settings.seed).drop("text", ORIGINAL)
    )
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    plan = _with_repeat_counts(keyed_docs, weights, settings)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats", "source"
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the documents with all their columns, each repeated as many times as ``plan_mix`` specifies."""
    plan = _with_repeat_counts(
        _with_sampling_keys(docs, quality, settings.seed), weights, settings
    )
    return unnest_columns(
        plan.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "repeats"))),
        docs.columns,
    )


def _with_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
    ).alias("words")
    quality_col = (
        (F.lit(None) if quality is None else quality).cast("double").alias("quality")
    )
    df = nest_columns(docs, "doc_id", "source", words, quality_col)
    if quality is None:
        df = df.withColumn(
            "quality", F.try_divide(F.size(F.array_distinct("words")), F.size("words"))
        )
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    weight = F.least(
        F.greatest(F.nanvl("quality", min_quality), min_quality), max_quality
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    keyed_docs = df.withColumns(
        {"size": F.size("words").cast("bigint"), "key": -F.log(uniform) / weight}
    )
    return keyed_docs.withColumn(
        "bucket", F.floor(F.log("key") * _BUCKETS_PER_LOG_UNIT)
    ).drop("words", "quality")


def _with_repeat_counts(
    keyed_docs: DataFrame, weights: SourceWeights, settings: MixSettings
) -> DataFrame:
    buckets = stage(
        keyed_docs.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    )
    sources = stage(
        buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    )
    targets = _with_targets(stage(weights(sources)), settings)
    bucket_offset = F.sum("bucket_size").over(
        Window.partitionBy("source")
        .orderBy("bucket")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    offsets = buckets.select(
        "source", "bucket", F.coalesce(bucket_offset, F.lit(0)).alias("offset")
    )
    join_key = F.struct("source", "bucket")
    bucket_lookup = (
        join_lookup(offsets, targets, ["source"], ["bucket"])
        .withColumn("place", join_key)
        .drop("source", "bucket")
    )
    joined = keyed_docs.withColumn("place", join_key).join(bucket_lookup, "place")
    bucket_window = (
        Window.partitionBy("place")
        .orderBy("key", "doc_id", "size")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    preceding_words = F.col("offset") + F.coalesce(
        F.sum("size").over(bucket_window), F.lit(0)
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = preceding_words + F.col("size") / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    return joined.withColumn("repeats", epochs.cast("int") + is_sampled.cast("int"))


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Set targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    cap = F.col("source_size") * settings.max_epochs
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    budget = settings.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * weight
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, words_per_weight * weight).alias("target"),
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped
