import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from galewatch.models.forest import ForestSettings, fit_forest
from galewatch.models.isolation import Nodes, Scorer, grow_trees
from galewatch.operators.scaling import NotEnoughDataError
from galewatch.plans.features import scaler_transform, single_series_features
from galewatch.storage.workspace import create_local_dataframe
from tests import by_hand

ID_KEY_KWARGS = {"row_key": ("id",), "features": ("x",)}


def table_to_trees(table):
    return [
        {node["node_id"]: node for node in nodes}
        for nodes in table["nodes"].to_pylist()
    ]


@pytest.mark.parametrize("sample_size", [2, 3, 256, 2000])
def test_bitset_scoring_matches_tree_traversal(sample_size, monkeypatch):
    monkeypatch.setattr("galewatch.models.isolation._TREES_PER_GROVE", 35)
    rng = np.random.default_rng(sample_size)
    samples = rng.normal(size=(40, sample_size, 3)).round(1) * [1, 1, 0]
    nodes = grow_trees(samples, np.arange(40), rng)
    boundary_vectors = rng.choice(nodes.split[nodes.slot >= 0], size=(300, 3))
    vectors = np.vstack([samples[0, :300], boundary_vectors, [[-9, 9, 1]]])
    trees = table_to_trees(nodes.to_trees())
    expected = [by_hand.isolation_score(trees, vector) for vector in vectors]
    assert Scorer(nodes, 3).score(vectors.T) == pytest.approx(expected, rel=1e-12)


def test_value_equal_to_split_goes_to_left_child():
    nodes = [(3, 1, None, None, 1), (1, 0, 0, 5.0, 4), (2, 1, None, None, 3)]
    trees = pa.table(
        {
            "tree_no": [9],
            "nodes": [[dict(zip(Nodes._fields[1:], node)) for node in nodes]],
        }
    )
    scores = Scorer(Nodes.from_trees(trees), 1).score(np.array([[5.0, 9.0]]))
    assert scores == pytest.approx([0.43766, 0.687744], abs=1e-6)


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(200_000).selectExpr("id", "double(id) AS x")
    forest, scores_df = fit_forest(df, ForestSettings(**ID_KEY_KWARGS), ["id"])
    reordered, _ = fit_forest(
        df.repartition(5).sortWithinPartitions(F.desc("id")),
        ForestSettings(**ID_KEY_KWARGS),
    )
    assert reordered.cutoff == pytest.approx(forest.cutoff, rel=1e-12)
    # Standardised x is uniform on [-sqrt(3), sqrt(3)], which gives the expected fraction of rows left of a split.
    errors = [
        tree[2]["n_rows"] / 256 - (tree[1]["split"] / 3**0.5 + 1) / 2
        for tree in table_to_trees(forest.trees)
    ]
    assert abs(np.mean(errors)) < 0.01 and 0.015 < np.std(errors) < 0.035
    assert scores_df.where("flag = 1 AND id BETWEEN 20000 AND 180000").isEmpty()


def test_tiny_constant_and_incomplete_input(spark):
    df = create_local_dataframe(
        spark, [(1, 3.0), (2, 3.0), (3, None), (4, math.nan)], "id long, x double"
    )
    forest, scores_df = fit_forest(
        df, ForestSettings(n_trees=3, **ID_KEY_KWARGS), ["id"]
    )
    assert sorted(map(tuple, scores_df.collect())) == [(1, 0.5, 0), (2, 0.5, 0)]
    assert [
        (row.score, row.flag) for row in forest.transform(df).where("id > 2").collect()
    ] == [(None, None)] * 2
    with pytest.raises(NotEnoughDataError):
        fit_forest(df.where("id > 1"), ForestSettings(**ID_KEY_KWARGS))
