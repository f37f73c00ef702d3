import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from galewatch.llm.arrays import sum_by_key
from galewatch.llm.components import connected_components
from galewatch.llm.hash_arrays import HashTableShard
from galewatch.llm.linking import CHUNK_ITEMS_KEY, link_groups
from galewatch.llm.segments import find_maximal_segments
from galewatch.llm.shards import pack, unpack
from galewatch.llm.words import Words
from galewatch.session import session_setting
from galewatch.storage.workspace import create_local_dataframe, scratch
from tests.llm.making import split_words

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbé \t\n\0 ", max_size=40)
        | st.text("ab", min_size=7, max_size=30)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words.between_spaces(
        pa.array(["cut off", *texts], pa.string())[1:]
    ).hashes()
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(LONGS, LONGS)), st.integers(1, 40))
def test_pack_unpack_round_trip(records, n_repeats):
    columns = list(
        np.array(records, np.int64).reshape(-1, 2).repeat(n_repeats, axis=0).T
    )
    assert np.array_equal(unpack(pa.array([pack(columns)] * 2)), np.tile(columns, 2))


@settings(deadline=None)
@given(st.lists(st.tuples(LONGS, LONGS, LONGS)))
def test_records_are_summed_by_key(keys):
    summed = sum_by_key(
        list(np.array(keys, np.int64).reshape(-1, 3).T), [np.ones(len(keys), np.int64)]
    )
    assert list(zip(*summed)) == [(*key, keys.count(key)) for key in sorted(set(keys))]


def test_hash_table_finds_only_stored_hashes():
    hashes = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    for size in (0, 1, 33, 10_000):
        values = [np.arange(size) % 7 + 1, np.arange(size)]
        shard = HashTableShard.read(
            pa.py_buffer(HashTableShard.of(hashes[:size], values, np.uint32).to_bytes())
        )
        actual = shard.find(hashes, 2)
        assert np.array_equal(actual[:, :size], values) and not actual[:, size:].any()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    def reference_segments(low, high):
        spans = [
            (sum(scores[i:j]), i - j, i, j)
            for i in range(low, high)
            for j in range(i + 1, high + 1)
        ]
        total, _, start, end = max(spans, default=(0, 0, 0, 0))
        return (
            [
                *reference_segments(low, start),
                (start, end, total),
                *reference_segments(end, high),
            ]
            if total > 0
            else []
        )

    assert find_maximal_segments(scores) == reference_segments(0, len(scores))


def test_dense_cluster_needs_linear_number_of_comparisons(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def link_all_pairs(left, right):
        n_comparisons.add(len(left) * len(right))
        return np.ones((len(left), len(right)), bool)

    members = spark.range(2000).selectExpr(
        "id AS item", "1L AS copies", "array(0L) AS groups", "1 AS n_values"
    )
    with session_setting(spark, CHUNK_ITEMS_KEY, 20), scratch(spark) as materialize:
        assert (
            link_groups(members, link_all_pairs, materialize, count_links=False)
            .where("component = 0")
            .count()
            == 2000
        )
    assert n_comparisons.value < 2000 * 30


def test_connected_components_of_long_path_star_and_tree(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(150)] + [(1999, n) for n in range(1000, 1300)]
    edges += [(n, rng.randrange(2000, n)) for n in range(2001, 2200)]
    with scratch(spark) as materialize:
        actual = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint"), materialize
        ).collect()
    assert sorted(row.node for row in actual) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({row.component for row in actual}) == 3
    assert all(row.component // 1000 == row.node // 1000 for row in actual)
