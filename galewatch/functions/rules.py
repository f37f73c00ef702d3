"""Domain rules that produce weak anomaly labels when no fault records exist."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from galewatch.columns import EXPECTED_POWER, POWER
from galewatch.functions.numeric import any_of


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds in kW. A rule fires when its value is strictly below its threshold."""

    deviation: float = -500.0
    power: float = -10.0
    delta: float = -1000.0


def power_deviation() -> Column:
    """Return actual minus expected power."""
    return F.col(POWER) - F.col(EXPECTED_POWER)


def build_rule_conditions(
    thresholds: RuleThresholds = RuleThresholds(),
) -> dict[str, Column]:
    """Return each rule's condition on a feature row, keyed by rule name. Null and NaN values never match."""
    return {
        "underperformance": F.col("power_deviation") < thresholds.deviation,
        "negative_power": F.col(POWER) < thresholds.power,
        "sudden_drop": F.col("power_delta") < thresholds.delta,
    }


def rule_label(thresholds: RuleThresholds = RuleThresholds()) -> Column:
    """Return 1 if any rule fires, else 0."""
    return F.when(any_of(build_rule_conditions(thresholds).values()), 1).otherwise(0)
