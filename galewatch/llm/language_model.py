"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for perplexity filtering.

Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-sequence (EOS) token. Nothing is
pruned. Counting takes one shuffle for the vocabulary and one per order, from the highest down: each
distinct n-gram adds to the continuation count of its suffix and to the statistics of its prefix, which are
both entries of the next lower order. Every shuffle is keyed by the full n-gram and pre-aggregated, so
frequent words and contexts do not cause shard skew.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from galewatch.llm.arrays import RaggedArray, mix64, concat_ranges, sum_by_key
from galewatch.llm.batches import LARGE_SLICE_BYTES, Columns, map_slices
from galewatch.llm.corpus import count_text_bytes
from galewatch.llm.hash_arrays import (
    HashLookup,
    HashTable,
    ShardResult,
    HashTableShard,
    map_with_lookups,
)
from galewatch.llm.shards import PACKED_BLOCK_SCHEMA, Records, Sharding
from galewatch.llm.words import Words
from galewatch.storage import files
from galewatch.storage.workspace import Stager, as_schema, new_staging_path, scratch

SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"

_EOS_HASH = np.uint64(0)
# Id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Below the highest order, an entry also stores statistics of the n-grams that extend it: the sum of their
# counts, and how many of them have a count of 1, 2, and 3 or more.
_N_CONTEXT_VALUES = 4
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]
_N_PASSES = 3
# A low estimate of the bytes of text per distinct word in a slice. Only used to size the shards.
_BYTES_PER_NEW_WORD = 24


@dataclass(frozen=True)
class LanguageModel:
    """``vocabulary`` maps a word to its id and count. ``grams`` and ``discounts`` are listed by order, from 1 up."""

    vocabulary: HashTable
    grams: list[HashTable]
    discounts: list[list[float]]
    empty_context: list[int]
    n_tokens: int
    n_types: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the model that ``fit_language_model`` saved to ``path``."""
        metadata = json.loads(files.read_bytes(spark, f"{path}/model.json"))
        tables = [metadata.pop("vocabulary"), *metadata.pop("grams")]
        vocabulary, *ngram_tables = (
            HashTable(**table | {"sharding": Sharding(**table["sharding"])})
            for table in tables
        )
        return cls(vocabulary, ngram_tables, **metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``SCORE_SCHEMA`` columns per row. An empty or null text is a single EOS token.

        ``score`` is the log10 probability of the text, and ``base_score`` the same under an add-one unigram
        model. Out-of-vocabulary words are treated as one extra word in the vocabulary.

        Workers memory-map a moderately sized model in full, which avoids a shuffle. If the model is larger or
        not on a mounted file system, lookups are shuffled to the shards instead. The results are the same.
        """
        tables = [self.vocabulary, *self.grams]
        schema = StructType([*docs.select("doc_id").schema, *as_schema(SCORE_SCHEMA)])

        def get_lookup_keys(
            texts: pa.Array, lookups: Sequence[HashLookup]
        ) -> np.ndarray:
            tokens = _tokenize(texts)
            if not lookups:
                return tokens.values
            return _hash_trailing_ngrams(
                _padded(tokens, lookups[0](tokens.values)[0], len(self.grams))[0],
                len(lookups),
            )

        def score_batch(
            batch: pa.RecordBatch, lookups: Sequence[HashLookup]
        ) -> Columns:
            return [batch["doc_id"], *self._scores(batch["text"], lookups)]

        return map_with_lookups(
            docs.select("doc_id", "text"), tables, get_lookup_keys, score_batch, schema
        )

    def _scores(self, texts: pa.Array, lookups: Sequence[HashLookup]) -> Columns:
        tokens = _tokenize(texts)
        ids, counts = _lookup_distinct(lookups[0], tokens.values)
        padded_ids, positions = _padded(tokens, ids, len(self.grams))
        probability = np.full(len(positions), 1 / (self.n_types + 1))
        context = np.array(self.empty_context)[:, None]
        for n, discounts in enumerate(self.discounts, start=1):
            hashes = _hash_trailing_ngrams(padded_ids, n)
            entries = (
                _lookup_distinct(lookups[n], hashes) if n == 1 else lookups[n](hashes)
            )
            count, total = entries[0, positions], context[0]
            backoff_mass = sum(
                discount * n_grams for discount, n_grams in zip(discounts, context[1:])
            )
            mass = (
                count
                - np.array([0, *discounts])[np.minimum(count, 3)]
                + backoff_mass * probability
            )
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
            context = entries[1:].take(positions - 1, axis=1)
        score = tokens.sums(np.log10(probability))
        base_score = tokens.sums(
            np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))
        )
        return [
            tokens.lengths,
            tokens.sums(counts > 0),
            base_score,
            score,
            10 ** (-score / tokens.lengths),
        ]


def fit_language_model(
    docs: DataFrame, order: int = 3, path: str | None = None
) -> LanguageModel:
    """Fit the model on all texts and save it to ``path``, by default a new shared staging directory.

    Duplicate rows are counted each time. With empty input, the model gives every text a probability of 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    path = path or new_staging_path(spark, "language-model")
    if files.exists(spark, path):
        raise FileExistsError(path)
    with scratch(spark) as stager:
        vocabulary, n_tokens, n_types = _build_vocabulary(
            texts, f"{path}/words", stager
        )
        sharding = Sharding.for_records(spark, n_tokens)
        blocks = _count_highest_order_ngrams(texts, vocabulary, order, sharding)
        ngram_tables, discounts = [], []
        for n in range(order, 0, -1):
            table = HashTable(
                f"{path}/order-{n}",
                sharding,
                1 if n == order else 1 + _N_CONTEXT_VALUES,
            )
            routed = sharding.relayed(blocks, partial(_sum_records, n + 1))
            build, n_passes = partial(_aggregate_ngram_shard, n, sharding), (
                _N_PASSES if n < order and routed is blocks else 1
            )
            table, stats, blocks = table.fill(
                routed, n + table.n_values, build, stager, n_passes
            )
            *context, n3, n4 = stats
            ngram_tables.insert(0, table)
            discounts.insert(0, _estimate_discounts([context[1], context[2], n3, n4]))
    model = LanguageModel(
        vocabulary, ngram_tables, discounts, context, n_tokens, n_types
    )
    files.create_atomically(
        spark, f"{path}/model.json", json.dumps(asdict(model)).encode()
    )
    return model


def _build_vocabulary(
    texts: DataFrame, path: str, stager: Stager
) -> tuple[HashTable, int, int]:
    """Return the vocabulary with the total and distinct token counts. Frequent words get small ids."""
    sharding = Sharding.for_records(
        texts.sparkSession, count_text_bytes(texts) // _BYTES_PER_NEW_WORD
    )

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(_tokenize(batch["text"]).values, return_counts=True)
        return sharding.scatter(sharding.shard_of(hashes), [hashes, counts])

    def build_shard(shard: int, records: Records) -> ShardResult:
        hashes, counts = _sum_records(1, records)
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            _FIRST_WORD_ID + shard + sharding.n_shards * np.arange(len(ids))
        )
        return ShardResult(
            HashTableShard.of(hashes.view(np.uint64), [ids, counts]),
            [counts.sum(), len(counts)],
        )

    routed = sharding.relayed(
        map_slices(texts, count_tokens, PACKED_BLOCK_SCHEMA, n_bytes=LARGE_SLICE_BYTES),
        partial(_sum_records, 2),
    )
    table, (n_tokens, n_types), _ = HashTable(path, sharding, 2).fill(
        routed, 2, build_shard, stager
    )
    return table, n_tokens, n_types


def _count_highest_order_ngrams(
    texts: DataFrame, vocabulary: HashTable, order: int, sharding: Sharding
) -> DataFrame:
    """Return packed blocks of the highest-order n-grams, as word ids, with their counts per slice."""

    def count_ngrams(batch: pa.RecordBatch, lookups: Sequence[HashLookup]) -> Columns:
        tokens = _tokenize(batch["text"])
        padded_ids, positions = _padded(
            tokens, _lookup_distinct(lookups[0], tokens.values)[0], order
        )
        records = sum_by_key(
            [padded_ids[positions - lag] for lag in reversed(range(order))],
            [np.ones_like(positions)],
        )
        return sharding.scatter(
            sharding.shard_of(_hash_ngrams(records[:order])), records
        )

    def get_lookup_keys(texts: pa.Array, _: Sequence[HashLookup]) -> np.ndarray:
        return _tokenize(texts).values

    return map_with_lookups(
        texts,
        [vocabulary],
        get_lookup_keys,
        count_ngrams,
        as_schema(PACKED_BLOCK_SCHEMA),
        LARGE_SLICE_BYTES,
    )


def _aggregate_ngram_shard(
    n: int, sharding: Sharding, _: int, records: Records
) -> ShardResult:
    """Aggregate one shard of order ``n``. Its statistics are the total count and the counts of counts."""
    records[:] = _sum_records(n, records)
    ids, values = records[:n], records[n:]
    shard = HashTableShard.of(_hash_ngrams(ids), values, np.uint32)
    is_observed = values[0] > 0
    ids, count = [column[is_observed] for column in ids], values[0][is_observed]
    context_values = [count, count == 1, count == 2, count >= 3]
    stats = [column.sum() for column in (*context_values, count == 3, count == 4)]
    if n == 1:
        return ShardResult(shard, stats)
    is_suffix = np.repeat([True, False], len(count))
    lower_order_ids = [np.concatenate(pair) for pair in zip(ids[1:], ids[:-1])]
    lower_order = sum_by_key(
        lower_order_ids,
        [
            is_suffix,
            *(np.concatenate([np.zeros_like(col), col]) for col in context_values),
        ],
    )
    return ShardResult(
        shard,
        stats,
        sharding.scatter(
            sharding.shard_of(_hash_ngrams(lower_order[: n - 1])), lower_order
        ),
    )


def _estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2, and 3 or more. Fall back to defaults if the corpus is too small."""
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    n1, n2 = counts_of_counts[:2]
    ratio = n1 / (n1 + 2 * n2)
    discounts = [
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _sum_records(n_keys: int, records: Records) -> Records:
    return sum_by_key(records[:n_keys], records[n_keys:])


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = Words.between_spaces(texts).hashes()
    return RaggedArray.of_lengths(
        np.insert(words.values, words.offsets[1:], _EOS_HASH), words.lengths + 1
    )


def _padded(
    tokens: RaggedArray, ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start tokens. Return the padded ids and the original tokens' positions."""
    positions = concat_ranges(
        tokens.offsets[:-1] + (order - 1) * np.arange(1, tokens.n_rows + 1),
        tokens.lengths,
    )
    padded_ids = np.full(len(ids) + (order - 1) * tokens.n_rows, _START_ID)
    padded_ids[positions] = ids
    return padded_ids, positions


def _hash_ngrams(ids: Sequence[np.ndarray]) -> np.ndarray:
    hashes = mix64(ids[0])
    for column in ids[1:]:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def _hash_trailing_ngrams(padded_ids: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram that ends at each position."""
    return _hash_ngrams([np.roll(padded_ids, lag) for lag in reversed(range(n))])


def _lookup_distinct(lookup: HashLookup, hashes: np.ndarray) -> np.ndarray:
    """Look up each distinct hash only once, for inputs with many duplicates."""
    codes, distinct = pd.factorize(hashes)
    return lookup(distinct).take(codes, axis=1)
