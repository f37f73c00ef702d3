"""Rolling, lag and calendar features of sensor readings, and their rule labels."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from galewatch.columns import (
    TIME_ORDER_COLUMNS,
    TURBINE_PARTITION_COLUMNS,
    CORE_MEASURES,
    EXPECTED_POWER,
    POWER,
    WIND_DIRECTION,
    WIND_SPEED,
)
from galewatch.functions.clock import utc_date, utc_hour
from galewatch.functions.frames import rolling_count, rolling_mean
from galewatch.functions.numeric import any_of, is_finite, is_missing
from galewatch.functions.rules import RuleThresholds, power_deviation, rule_label
from galewatch.operators.ordering import OrderedRows, WindowColumns
from galewatch.storage.workspace import create_local_dataframe

DEFAULT_RATED_POWER_KW = 3600.0
_MAX_RATINGS = 500_000


@dataclass(frozen=True)
class FeatureSettings:
    """Frames count rows, not time: at one reading per ten minutes, 6 rows back is an hour and 144 a day.

    ``ratings`` pairs the ids of turbines with a rated power of their own. All others have ``rated_power_kw``.
    """

    power_rows_back: int = 6
    wind_rows_back: int = 144
    rated_power_kw: float = DEFAULT_RATED_POWER_KW
    limits: RuleThresholds = RuleThresholds()
    ratings: tuple[tuple[int, float], ...] | None = None

    def __post_init__(self) -> None:
        if (
            self.power_rows_back < 1
            or self.wind_rows_back < 0
            or not self.rated_power_kw > 0
        ):
            raise ValueError(
                "the power frame needs an earlier row, and the rated power must be positive"
            )

    def with_ratings(self, turbines: DataFrame) -> FeatureSettings:
        """These settings with the finite, positive ratings of a fleet register."""
        rating = F.col("rated_power_kw")
        own = turbines.where(
            is_finite(rating) & (rating > 0) & (rating != self.rated_power_kw)
        )
        ratings = own.select("turbine_id", rating).take(_MAX_RATINGS + 1)
        if len(ratings) > _MAX_RATINGS:
            raise ValueError(
                f"more than {_MAX_RATINGS:,} turbines with ratings of their own do not fit in a model"
            )
        return replace(self, ratings=tuple(sorted(map(tuple, ratings))))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str | None) -> FeatureSettings:
        """The inverse of ``to_json``. Without a text, the standard settings."""
        saved = json.loads(text or "{}")
        ratings = (
            None
            if saved.get("ratings") is None
            else tuple(map(tuple, saved["ratings"]))
        )
        return cls(
            **saved
            | {"limits": RuleThresholds(**saved.get("limits", {})), "ratings": ratings}
        )

    @property
    def history(self) -> int:
        """How many earlier readings can affect a reading's features."""
        return max(self.power_rows_back, self.wind_rows_back)


def annotate_readings(
    readings: OrderedRows,
    settings: FeatureSettings = FeatureSettings(),
    required: Sequence[Column | str] | None = None,
    also: WindowColumns | None = None,
) -> OrderedRows:
    """Give each distinct reading its features, its ``anomaly`` label and its ``drop_reason``.

    The reason is null exactly for readings whose timestamp, core measures, features and further
    ``required`` values (by default the wind direction, if there is one) are neither null nor NaN.
    Incomplete readings still feed the frames of later ones. ``also`` adds columns over the same window.
    """
    if required is None:
        required = [name for name in readings.rows.columns if name == WIND_DIRECTION]
    types = (data_type for _, data_type in readings.rows.select(*required).dtypes)
    missing = [
        is_missing(value) if kind == "double" else F.isnull(value)
        for value, kind in zip(required, types)
    ]

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        power_frame = window.rowsBetween(-settings.power_rows_back, 0)
        return {
            "power_rolling_mean_1h": F.avg(POWER).over(power_frame),
            "power_rolling_std_1h": F.stddev_samp(POWER).over(power_frame),
            "wind_rolling_mean_24h": rolling_mean(
                WIND_SPEED, settings.wind_rows_back, window
            ),
            "power_lag_1": F.lag(POWER).over(window),
            "drop_reason": _drop_reason(
                window, settings, any_of([*map(is_missing, CORE_MEASURES), *missing])
            ),
            **(also(window) if also else {}),
        }

    framed = readings.look_back(settings.history, window_columns)
    rating = F.lit(settings.rated_power_kw)
    if settings.ratings is not None:
        own = create_local_dataframe(
            readings.rows.sparkSession,
            settings.ratings,
            "turbine_id bigint, rated_power_kw double",
        )
        rating = F.coalesce("rated_power_kw", rating)
        framed = framed.joined_to(own, "turbine_id").with_columns(
            {"rated_power_kw": rating}
        )
    date = utc_date("timestamp")
    row_columns = {
        "power_deviation": power_deviation(),
        "capacity_factor": F.col(POWER) / rating,
        "hour": utc_hour("timestamp"),
        "day_of_week": F.dayofweek(date),
        "month": F.month(date),
        "power_delta": F.col(POWER) - F.col("power_lag_1"),
    }
    return framed.with_columns(row_columns).with_columns(
        {"anomaly": rule_label(settings.limits)}
    )


def build_features(
    readings: DataFrame,
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
    order: Sequence[str] = TIME_ORDER_COLUMNS,
    settings: FeatureSettings = FeatureSettings(),
    required: Sequence[Column | str] | None = None,
) -> DataFrame:
    """The complete readings with their features and labels.

    ``step`` numbers the returned rows of each series from 0, and ``raw_step`` is a row's position
    before incomplete readings were dropped.
    """
    assessed = annotate_readings(
        OrderedRows.of(readings, series, order), settings, required
    )
    kept = F.col("drop_reason").isNull()
    numbered = assessed.accumulate(
        sums={"raw_step": F.lit(1), "step": kept.cast("int")}
    )
    return numbered.rows.where(kept).drop("drop_reason")


def build_csv_features(
    readings: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """``build_features`` for lines of CSV files, which have no ids and all count, however often they repeat.

    Lines with equal times are ordered by their values, so the order within a file does not matter.
    Wind direction is required only of files that have that column.
    """
    order = (
        "timestamp",
        "file_id",
        POWER,
        WIND_SPEED,
        EXPECTED_POWER,
        WIND_DIRECTION,
        "_others",
        "line_id",
    )
    # Text that sorts like the list of the other fields: by code point, with nulls first.
    others = F.array_join(
        F.transform(F.map_values("other_columns"), lambda field: F.hex(field)), " ", ""
    )
    direction = F.when(F.col("has_direction"), F.col(WIND_DIRECTION)).otherwise(0.0)
    sortable = readings.withColumn("_others", others)
    return build_features(
        sortable, TURBINE_PARTITION_COLUMNS, order, settings, [direction]
    ).drop("_others")


def find_dropped_readings(
    readings: DataFrame,
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
    order: Sequence[str] = TIME_ORDER_COLUMNS,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """The readings that ``build_features`` leaves out, as they came, with ``raw_step`` and ``reason``."""
    assessed = (
        annotate_readings(OrderedRows.of(readings, series, order), settings)
        .numbered("raw_step")
        .rows
    )
    dropped = assessed.where(F.col("drop_reason").isNotNull())
    return dropped.select(
        *readings.columns, "raw_step", F.col("drop_reason").alias("reason")
    )


def _drop_reason(
    window: WindowSpec, settings: FeatureSettings, lacks_value: Column
) -> Column:
    """Worked out from the inputs of the frames, so a query that needs no rolling value computes none."""
    nan_power = rolling_count(F.isnan(POWER), settings.power_rows_back, window) > 0
    nan_wind = rolling_count(F.isnan(WIND_SPEED), settings.wind_rows_back, window) > 0
    return (
        F.when(F.isnull("timestamp"), "bad_time")
        .when(lacks_value, "missing_value")
        .when(F.row_number().over(window) == 1, "first_row")
        .when(is_missing(F.lag(POWER).over(window)), "previous_power")
        .when(nan_power | nan_wind, "nan_in_frame")
    )
