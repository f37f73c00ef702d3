"""Standardisation of the model features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.columns import FEATURES

_REPRODUCIBLE_PRECISION_BITS = 30


class NotEnoughDataError(ValueError):
    """Raised when there are too few rows to fit a model."""


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that maps a value x of the feature at index i to ``(x - means[i]) / scales[i]``."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    features: tuple[str, ...] = FEATURES

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, repeatable: bool = False
    ) -> Scaler:
        """Fit a scaler on all rows. See ``compute_scaler_statistics`` for ``repeatable``."""
        statistics = compute_scaler_statistics(df, (), features, repeatable).collect()
        if not statistics:
            raise NotEnoughDataError("a scaler needs at least one row")
        return cls(
            tuple(statistics[0].means), tuple(statistics[0].scales), tuple(features)
        )

    def vector(self) -> Column:
        """Return the standardised features as an array column."""
        return F.expr(f"array({', '.join(self._standardised())})")

    def mean_square(self) -> Column:
        """Return the mean square of each row's standardised features."""
        return F.expr(
            " + ".join(f"pow({expr}, 2)" for expr in self._standardised())
        ) / len(self.features)

    def _standardised(self) -> list[str]:
        feature_stats = zip(self.features, self.means, self.scales, strict=True)
        return [
            f"(`{name}` - {float(mean)!r}D) / {float(scale)!r}D"
            for name, mean, scale in feature_stats
        ]


def compute_scaler_statistics(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    repeatable: bool = False,
) -> DataFrame:
    """Return one row per non-empty group with ``n_rows`` and the arrays ``means`` and ``scales``.

    The low-order bits of a distributed sum depend on summation order, and training would amplify
    them into a different model. ``repeatable`` rounds the statistics to about a billionth of the scale.
    """
    means = F.array(*(stable_mean(name) for name in features))
    scales = F.array(*(stddev_or_default(name, if_constant=1.0) for name in features))
    statistics = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), means.alias("means"), scales.alias("scales")
    )
    if repeatable:
        statistics = statistics.withColumns(
            {
                name: F.zip_with(name, "scales", _quantise)
                for name in ("means", "scales")
            }
        )
    return statistics.where("n_rows > 0")


def standardise_with_statistics(features: Sequence[str] = FEATURES) -> Column:
    """Return the equivalent of ``Scaler.vector`` for rows joined to the output of ``compute_scaler_statistics``."""
    exprs = (
        f"(`{name}` - means[{index}]) / scales[{index}]"
        for index, name in enumerate(features)
    )
    return F.expr(f"array({', '.join(exprs)})")


def explode_scaler_statistics(
    statistics: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode the ungrouped output of ``compute_scaler_statistics`` into one row per feature."""
    exploded = statistics.select(
        "n_rows", "scales", F.posexplode("means").alias("slot", "mean")
    )
    return exploded.select(
        "slot",
        feature_name_for_slot(features),
        "n_rows",
        "mean",
        F.get("scales", "slot").alias("scale"),
    )


def collect_scaler(feature_stats: DataFrame) -> Scaler:
    """Collect a table of ``slot``, ``feature``, ``mean`` and ``scale`` into a ``Scaler``."""
    rows = sorted(feature_stats.select("slot", "mean", "scale", "feature").collect())
    if not rows:
        raise NotEnoughDataError("the table holds no scaler")
    _, means, scales, features = zip(*rows)
    return Scaler(means, scales, features)


def feature_name_for_slot(features: Sequence[str] = FEATURES) -> Column:
    """Return the ``feature`` name for the index in the ``slot`` column."""
    return F.get(F.lit(list(features)), "slot").alias("feature")


def stable_mean(col_name: str) -> Column:
    """Return the mean. A constant column yields its exact value, which floating-point summation would not guarantee."""
    return F.expr(
        f"if(min(`{col_name}`) = max(`{col_name}`), min(`{col_name}`), avg(`{col_name}`))"
    )


def stddev_or_default(col_name: str, if_constant: float) -> Column:
    """Return the population standard deviation, or ``if_constant`` if all values are equal."""
    return F.expr(
        f"if(min(`{col_name}`) = max(`{col_name}`), {if_constant}D, stddev_pop(`{col_name}`))"
    )


def _quantise(value: Column, scale: Column) -> Column:
    step_size = F.pow(2.0, F.rint(F.log2(scale)) - _REPRODUCIBLE_PRECISION_BITS)
    return F.rint(value / step_size) * step_size
