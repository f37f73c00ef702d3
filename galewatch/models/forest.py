"""Isolation forest that flags rows isolated by few random splits as anomalies."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galewatch.columns import FEATURES
from galewatch.functions.numeric import flag_above
from galewatch.models.isolation import Nodes, Scorer, grow_trees
from galewatch.operators.features import FeatureSettings
from galewatch.operators.lookups import join_lookup
from galewatch.operators.quantiles import compute_exact_cutoffs
from galewatch.operators.scaling import (
    NotEnoughDataError,
    Scaler,
    compute_scaler_statistics,
    standardise_with_statistics,
)
from galewatch.storage.workspace import as_schema, stage, task_count, write_table

TREE_SCHEMA = "tree_no int, nodes array<struct<node_id: int, depth: int, slot: int, split: double, n_rows: int>>"

_TREES_PER_TASK = 50
_ROWS_PER_SCORING_BLOCK = 50_000


@dataclass(frozen=True)
class ForestSettings:
    """Training settings. ``row_key`` must be unique; sampling uses its hash and is independent of input order."""

    n_trees: int = 200
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42
    features: tuple[str, ...] = FEATURES
    row_key: tuple[str, ...] = ("turbine_id", "step")

    def __post_init__(self) -> None:
        if (
            self.n_trees < 1
            or self.sample_size < 2
            or not 0 < self.contamination <= 0.5
        ):
            raise ValueError(
                "a forest needs a tree, samples of two rows and a contamination in (0, 0.5]"
            )

    def parameters(self) -> dict[str, object]:
        return {"model": "IsolationForest", **asdict(self)}


@dataclass(frozen=True)
class Forest:
    """A fitted isolation forest: scaler, trees in ``TREE_SCHEMA``, anomaly score cutoff and feature settings."""

    scaler: Scaler
    trees: pa.Table
    cutoff: float
    version: int | None = None
    feature_settings: FeatureSettings = FeatureSettings()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``flag`` to a table or stream without a shuffle. Both are null if any feature is null."""
        return df.withColumn("score", self.score()).withColumn(
            "flag", self.flag(F.col("score"))
        )

    def score(self) -> Column:
        """Return the anomaly score column. Only the feature columns are sent to the Python worker."""
        create_scorer = _make_scorer_factory(self.scaler, self.trees)

        @F.arrow_udf("double")
        def forest_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score = create_scorer()
            for batch in batches:
                yield score(
                    np.stack(
                        [
                            column.to_numpy(zero_copy_only=False)
                            for column in batch.flatten()
                        ]
                    )
                )

        return _prevent_reevaluation(forest_score)(F.struct(*self.scaler.features))

    def score_lists(self, vectors: Column) -> Column:
        """Score each unscaled feature vector in an array column, preserving order."""
        create_scorer = _make_scorer_factory(self.scaler, self.trees)
        n_features = len(self.scaler.features)

        @F.arrow_udf("array<double>")
        def forest_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score = create_scorer()
            for batch in batches:
                values = (
                    batch.flatten()
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, n_features)
                )
                ends = np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
                offsets = pa.array(np.append(0, ends), pa.int32())
                yield pa.ListArray.from_arrays(
                    offsets, score(values.T), mask=batch.is_null()
                )

        return _prevent_reevaluation(forest_scores)(vectors)

    def flag(self, score: Column) -> Column:
        return flag_above(score, self.cutoff)

    def calibrate(
        self, df: DataFrame, contamination: float, keep_cols: Sequence[str] = ()
    ) -> tuple[Forest, DataFrame]:
        """Return a copy calibrated to flag a ``contamination`` fraction of ``df``, and the staged scores.

        The scores DataFrame contains ``keep_cols``, ``score`` and ``flag``.
        """
        scores = stage(
            df.select(F.lit(0).alias("_all"), *keep_cols, self.score().alias("score"))
        )
        cutoffs = compute_exact_cutoffs(
            scores.where("score IS NOT NULL"), ["_all"], [contamination]
        ).collect()
        if not cutoffs:
            raise NotEnoughDataError("a cutoff needs at least one complete row")
        forest = replace(self, cutoff=cutoffs[0].cutoff, version=None)
        return forest, scores.select(
            *keep_cols, "score", forest.flag(F.col("score")).alias("flag")
        )


def fit_forest(
    df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    keep_cols: Sequence[str] = (),
) -> tuple[Forest, DataFrame]:
    """Fit the scaler, trees and cutoff on rows with no missing features.

    Returns the forest and staged scores, as in ``Forest.calibrate``. ``df`` is scanned three times,
    so it should be a stored or staged table.
    """
    df = df.dropna(subset=settings.features)
    scaler, trees = grow_forest(df, settings)
    return Forest(scaler, trees.toArrow(), math.inf).calibrate(
        df, settings.contamination, keep_cols
    )


def grow_forest(
    df: DataFrame, settings: ForestSettings = ForestSettings()
) -> tuple[Scaler, DataFrame]:
    """Fit a scaler and grow trees on the standardised features. Expects rows with no missing features."""
    statistics = (
        compute_scaler_statistics(df, (), settings.features, repeatable=True)
        .where("n_rows >= 2")
        .collect()
    )
    if not statistics:
        raise NotEnoughDataError("a forest needs at least two complete rows")
    n_rows, means, scales = statistics[0]
    scaler = Scaler(tuple(means), tuple(scales), settings.features)
    return scaler, _grow_group_trees(
        df.withColumn("n_rows", F.lit(n_rows)), scaler.vector(), (), settings
    )


@dataclass(frozen=True)
class GroupForests:
    """One forest per group, stored in DataFrames and never collected because the group count is unbounded.

    ``models`` has one row per group with the output of ``compute_scaler_statistics`` and, once calibrated,
    a ``cutoff``.
    """

    group: Sequence[str]
    models: DataFrame
    trees: DataFrame
    settings: ForestSettings = ForestSettings()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        settings: ForestSettings = ForestSettings(),
    ) -> GroupForests:
        """Fit a forest for each group with at least two complete rows. ``df`` is scanned twice."""
        scalers = stage(
            compute_scaler_statistics(
                df, group_cols, settings.features, repeatable=True
            ).where("n_rows >= 2")
        )
        with_scalers = join_lookup(df, scalers, group_cols, settings.row_key)
        trees = _grow_group_trees(
            with_scalers,
            standardise_with_statistics(settings.features),
            group_cols,
            settings,
        )
        return cls(group_cols, scalers, stage(trees), settings)

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the group columns, ``keep_cols`` and ``score`` for each complete row whose group has a forest.

        Each group is salted into blocks of bounded size, and its trees are replicated to every block.
        """
        group_cols = list(self.group)
        features = self.settings.features
        block_counts = df.groupBy(*group_cols).agg(
            F.ceil(F.count("*") / _ROWS_PER_SCORING_BLOCK).alias("_n_blocks")
        )
        lookup = stage(
            self.models.select(*group_cols, "means", "scales").join(
                block_counts, group_cols
            )
        )
        salt = F.pmod(F.xxhash64(*self.settings.row_key), F.col("_n_blocks"))
        vectors = join_lookup(df, lookup, group_cols, self.settings.row_key).select(
            *group_cols,
            *keep_cols,
            salt.alias("_salt"),
            standardise_with_statistics(features).alias("_vector"),
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_blocks") - 1))
        trees = self.trees.join(lookup, group_cols).select(
            *group_cols, all_salts.alias("_salt"), "tree_no", "nodes"
        )
        schema = StructType(
            [*df.select(*group_cols, *keep_cols).schema, *as_schema("score double")]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def score_block(block: pa.Table, forest: pa.Table) -> pa.Table:
            scores = Scorer(Nodes.from_trees(forest), len(features)).score(
                _to_matrix(block["_vector"], len(features)).T
            )
            return pa.table(
                [*block.select([*group_cols, *keep_cols]).columns, scores],
                schema=arrow_schema,
            )

        keys = [*group_cols, "_salt"]
        n_tasks = task_count(df.sparkSession)
        left, right = (
            side.repartition(n_tasks, *keys).groupBy(*keys) for side in (vectors, trees)
        )
        return left.cogroup(right).applyInArrow(score_block, schema)

    def calibrate(self, training_scores: DataFrame) -> GroupForests:
        """Return a copy with per-group cutoffs computed from the staged training scores."""
        cutoffs = compute_exact_cutoffs(
            training_scores, self.group, [self.settings.contamination]
        )
        models = self.models.drop("cutoff").join(
            cutoffs.select(*self.group, "cutoff"), list(self.group)
        )
        return replace(self, models=stage(models))

    def with_flags(self, scores: DataFrame) -> DataFrame:
        """Join each group's ``n_train`` and ``cutoff`` to the scores and add the anomaly ``flag``."""
        cutoffs = self.models.select(
            *self.group, F.col("n_rows").alias("n_train"), "cutoff"
        )
        joined = join_lookup(scores, cutoffs, self.group, scores.columns)
        return joined.withColumn("flag", flag_above(F.col("score"), F.col("cutoff")))

    def save(self, path: str) -> None:
        write_table(self.trees.sortWithinPartitions(*self.group), f"{path}/trees")
        write_table(self.models, f"{path}/models")

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        group_cols: Sequence[str],
        settings: ForestSettings = ForestSettings(),
    ) -> GroupForests:
        return cls(
            group_cols,
            spark.read.parquet(f"{path}/models"),
            spark.read.parquet(f"{path}/trees"),
            settings,
        )


def _grow_group_trees(
    df: DataFrame, vector: Column, group_cols: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Grow each group's trees in parallel tasks. ``df`` must have the group size in an ``n_rows`` column.

    The sample size per tree is fixed regardless of table size, so each task receives only the rows
    with the lowest task-specific hash values: a prefix of a random permutation of the group.
    """
    n_trees = settings.n_trees
    sample_size = settings.sample_size
    seed = settings.seed
    n_features = len(settings.features)
    schema = StructType(
        [*df.select(*group_cols).schema, *as_schema(TREE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    required_rows = _TREES_PER_TASK * sample_size
    # Oversample by ten standard deviations so that every task gets enough rows.
    expected_rows = required_rows + 10 * math.sqrt(required_rows) + 100
    sample_hash = F.xxhash64(F.lit(seed), "_first_tree", *settings.row_key)
    sampled = (
        df.withColumn(
            "_first_tree", F.explode(F.lit(list(range(0, n_trees, _TREES_PER_TASK))))
        )
        .where(sample_hash / 2.0**64 + 0.5 <= expected_rows / F.col("n_rows"))
        .select(
            *group_cols,
            "_first_tree",
            "n_rows",
            sample_hash.alias("_draw"),
            vector.alias("_vector"),
        )
    )

    def grow_batch(key: tuple, candidates: pa.Table) -> pa.Table:
        first_tree = key[-1].as_py()
        n_rows = candidates["n_rows"][0].as_py()
        tree_nos = np.arange(first_tree, min(first_tree + _TREES_PER_TASK, n_trees))
        rng = np.random.default_rng([seed, first_tree])
        # Sample each tree's indices from the full group, then map the distinct ones onto the permutation prefix.
        row_indices = np.stack(
            [
                rng.choice(n_rows, min(sample_size, n_rows), replace=False)
                for _ in tree_nos
            ]
        )
        candidate_indices = np.unique(row_indices, return_inverse=True)[1].reshape(
            row_indices.shape
        )
        samples = _to_matrix(candidates.sort_by("_draw")["_vector"], n_features)[
            candidate_indices
        ]
        trees = grow_trees(samples, tree_nos, rng).to_trees()
        return pa.table(
            [*(pa.repeat(value, len(trees)) for value in key[:-1]), *trees.columns],
            schema=arrow_schema,
        )

    keys = [*group_cols, "_first_tree"]
    return (
        sampled.repartition(task_count(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(grow_batch, schema)
    )


def _make_scorer_factory(
    scaler: Scaler, trees: pa.Table
) -> Callable[[], Callable[[np.ndarray], pa.Array]]:
    """Return a factory, called once per task, for a function that scores unscaled ``(feature, row)`` arrays."""
    nodes = Nodes.from_trees(trees)
    means = np.array(scaler.means)[:, None]
    scales = np.array(scaler.scales)[:, None]

    def create_scorer() -> Callable[[np.ndarray], pa.Array]:
        scorer = Scorer(nodes, len(means))
        return lambda values: pa.array(
            scorer.score((values - means) / scales), mask=np.isnan(values).any(axis=0)
        )

    return create_scorer


def _prevent_reevaluation(udf):
    """Mark the UDF as nondeterministic so that Spark does not re-evaluate it when filtering on its result."""
    return udf.asNondeterministic()


def _to_matrix(vectors: pa.ChunkedArray, n_features: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, n_features)
