import math

import numpy as np

from galewatch.llm.projection_forest import ForestSettings, cluster_embeddings
from galewatch.storage.workspace import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.making import as_if_large, reference_components


def embeddings(spark, rows, element_type="float"):
    rows_with_clashing_columns = [(*row, "item", "node", "kept") for row in rows]
    schema = f"vec_id bigint, embedding array<{element_type}>, item string, node string, kept string"
    return create_local_dataframe(spark, rows_with_clashing_columns, schema)


def rotate_vectors(rng, vectors, cosine):
    """Return random unit vectors, each with the given cosine similarity to its input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def exact_similarity_links(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T >= 0.95


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((2000, 48))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:1500], 0.9501),
            rotate_vectors(rng, base_vectors[1500:], 0.9499),
        ]
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    actual = np.array(
        [
            row.n_links
            for row in sorted(
                cluster_embeddings(df, ForestSettings(leaf_size=64)).collect()
            )
        ]
    )
    expected = exact_similarity_links(vectors.astype(np.float32)).sum(axis=1) - 1
    assert (
        expected.sum() == 3000
        and (actual <= expected).all()
        and actual.sum() >= 0.99 * expected.sum()
    )


def test_dense_clusters_count_every_link_exactly_once(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((3, 32))
    clusters = [
        rotate_vectors(rng, np.tile(centres[0], (90, 1)), 0.999),
        rotate_vectors(rng, np.tile(centres[1], (30, 1)), 0.975),
    ]
    vectors = rng.permutation(
        np.vstack(
            [*clusters, np.tile(centres[2], (80, 1)), rng.standard_normal((40, 32))]
        )
    )
    components = reference_components(
        range(len(vectors)), exact_similarity_links(vectors.astype(np.float32))
    )
    with as_if_large(spark):
        df = embeddings(spark, list(enumerate(vectors.tolist())))
        actual = sorted(
            cluster_embeddings(df, ForestSettings(leaf_size=16, recall=0.99)).collect()
        )
    assert actual == [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (n_links, component_id) in enumerate(components)
    ]


def test_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 2.0, 0.0]]
    linked = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2e200]),
        (22, [1e-200, 2e-200]),
        (None, [1.0, 2.1]),
    ]
    expected = [(n, 0, n, True) for n in range(len(singletons))] + [
        (n, 4, 20, n == 20) for n, _ in linked
    ]
    actual = cluster_embeddings(
        embeddings(spark, [*enumerate(singletons), *linked], "double")
    )
    assert_same_rows(
        actual,
        [
            dict(zip(("vec_id", "n_links", "component_id", "kept"), row))
            for row in expected
        ],
    )


def test_empty_tables(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()


def test_tree_count_increases_with_depth():
    settings = ForestSettings()
    assert (
        3
        < settings.n_trees(settings.depth(10**5))
        < settings.n_trees(settings.depth(10**10))
        < 20
    )
