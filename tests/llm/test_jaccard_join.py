import random
from contextlib import nullcontext

import numpy as np
import pytest

from galewatch.llm.arrays import RaggedArray
from galewatch.llm.jaccard_join import (
    choose_required_matches,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from galewatch.llm.linking import CHUNK_ITEMS_KEY
from galewatch.llm.set_join import RankedSets
from galewatch.session import session_setting
from tests.comparing import assert_same_rows
from tests.llm.making import (
    as_if_large,
    reference_components,
    make_corpus,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    split_words,
)


def make_near_duplicates():
    """Generate a cluster near the threshold, a chain of overlapping texts, boilerplate texts and exact duplicates."""
    rng = random.Random(1)
    cluster_template = generate_words(rng, 120)
    boilerplate = generate_words(rng, 60)
    chain_words = generate_words(rng, 400)
    texts = [
        apply_random_edits(rng, cluster_template, rng.randrange(5)) for _ in range(90)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    texts += [boilerplate + generate_words(rng, rng.randrange(25)) for _ in range(40)]
    texts += [rng.choices("ab", k=rng.randrange(1, 30)) for _ in range(80)]
    texts += [generate_words(rng, 80)] * 50 + [
        generate_words(rng, 50) for _ in range(30)
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def reference_jaccard_join(rows, width=5, threshold=0.75):
    word_lists = [split_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    adjacency = [
        [
            a and b and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
            for b in shingle_sets
        ]
        for a in shingle_sets
    ]
    components = reference_components([doc_id for doc_id, _ in rows], adjacency)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "n_links": n_links,
            "component_id": component_id,
        }
        for (doc_id, _), shingles, (n_links, component_id) in zip(
            rows, shingle_sets, components
        )
    ]


def test_clusters_match_all_pairs_reference(spark):
    rows = make_near_duplicates() + make_edge_case_documents()
    assert_same_rows(
        cluster_by_jaccard(make_corpus(spark, rows)), reference_jaccard_join(rows)
    )


def test_clusters_match_reference_with_hot_tokens_and_tiling(spark):
    with as_if_large(spark, shard_records=1500):
        assert_same_rows(
            cluster_by_jaccard(make_corpus(spark, make_near_duplicates())),
            reference_jaccard_join(make_near_duplicates()),
        )


def test_clusters_match_reference_without_link_counting(spark):
    expected = [
        {name: value for name, value in row.items() if name != "n_links"}
        for row in reference_jaccard_join(make_near_duplicates())
    ]
    with session_setting(spark, CHUNK_ITEMS_KEY, 8):
        assert_same_rows(
            cluster_by_jaccard(
                make_corpus(spark, make_near_duplicates()), count_links=False
            ),
            expected,
        )


def test_custom_shingle_width_and_threshold(spark):
    assert_same_rows(
        cluster_by_jaccard(make_corpus(spark, make_near_duplicates()), 2, 0.5),
        reference_jaccard_join(make_near_duplicates(), 2, 0.5),
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    assert [
        row.component_id
        for row in sorted(cluster_by_jaccard(make_corpus(spark, rows)).collect())
    ] == [1, 1, 3, 4]


def test_prefixes_are_extended_only_to_reduce_candidates():
    duplicates_only = [3] * 20
    mixed = [2] + [9] * 19
    frequent_tail = [2, 9, 9, 9, 9, 9] + [10**6] * 14
    frequencies = np.array([*duplicates_only, *mixed, *frequent_tail])
    sets = RankedSets(
        np.full(3, 20),
        RaggedArray.of_lengths(frequencies, np.full(3, 20)),
        frequencies,
        np.full(3, 4),
    )
    # For the second set, requiring m matches costs 8m + 280/m plus a constant.
    assert choose_required_matches(sets).tolist() == [1, 6, 3]


@pytest.mark.parametrize("is_large", [False, True])
def test_deduplication_keeps_one_row_per_cluster(spark, is_large):
    text_a, text_b, text_c, text_d = (
        " ".join(generate_words(random.Random(seed), 40)) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_a),
        (7, text_c),
        (None, text_d),
    ]
    docs = make_corpus(spark, [*rows, (8, ""), (9, ""), (10, None)])
    with as_if_large(spark) if is_large else nullcontext():
        deduplicated = drop_near_duplicates(docs).collect()
    expected = [
        (3, text_a + " more"),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    assert sorted((row[:2] for row in deduplicated), key=repr) == sorted(
        expected, key=repr
    )
    assert (
        set(deduplicated) <= set(docs.collect())
        and list(deduplicated[0].asDict()) == docs.columns
    )


def test_empty_tables(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
    assert cluster_by_jaccard(make_corpus(spark, [(1, None)])).collect() == [
        (1, 0, 0, 1)
    ]
