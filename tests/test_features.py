from datetime import datetime

import pytest
from pyspark.sql import functions as F

from galewatch.functions.clock import parse_timestamp
from galewatch.functions.rules import RuleThresholds
from galewatch.operators.features import (
    FeatureSettings,
    build_features,
    find_dropped_readings,
)
from galewatch.operators.scaling import NotEnoughDataError, Scaler, collect_scaler
from galewatch.operators.sequences import SequenceSpec, map_sequences, with_sequences
from galewatch.plans import features
from galewatch.sources.tables import SchemaError, prepare_readings
from galewatch.storage.workspace import create_local_dataframe
from tests.comparing import as_dicts, assert_same_rows
from tests.making import NAN, format_slot_time

RAW_READINGS_SCHEMA = "reading_id long, turbine_id long, date_time string, wind_speed_m_s int, lv_activepower_kw double, "
RAW_READINGS_SCHEMA += "theoretical_power_curve_kwh double"


def readings(spark, powers, expected_powers=None, slots=None):
    slot_values = zip(
        slots or range(len(powers)), powers, expected_powers or [0.0] * len(powers)
    )
    rows = [
        (slot, 1, format_slot_time(slot), 5, *values) for slot, *values in slot_values
    ]
    return prepare_readings(create_local_dataframe(spark, rows, RAW_READINGS_SCHEMA))


def collect_column(df, column):
    return [row[column] for row in df.orderBy("reading_id").collect()]


def test_timestamp_parsing_is_strict(spark):
    expected = {
        "02 01 2018 00:10": datetime(2018, 1, 2, 0, 10),
        "29 02 1960 23:59": datetime(1960, 2, 29, 23, 59),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "x",
            "1 1 2018 0:10",
            "29 02 2018 00:00",
            "01 13 2018 00:00",
            "01 01 2018 24:00",
            "01 01 2018 00:60",
        ]
        + [
            " 01 01 2018 00:00",
            "01 01 2018 00:00\n",
            "01 01 2018 00:00:00",
            "01 01 0000 00:00",
            "01 01 -201 00:00",
        ]
    )
    text_df = create_local_dataframe(spark, zip(expected), "text string")
    parsed = as_dicts(text_df.withColumn("time", parse_timestamp(F.col("text"))))
    assert {row["text"]: row["time"] for row in parsed} == expected


def test_value_equal_to_threshold_is_not_anomalous(spark):
    powers = [1000.0, 1500.0, 1499.0, 499.0, 1900.0, 899.0, -10.0, -11.0]
    expected_powers = [1000.0, 2000.0, 2000.0, 600.0, 2000.0, 1000.0, 0.0, 0.0]
    assert collect_column(
        build_features(readings(spark, powers, expected_powers)), "anomaly"
    ) == [0, 1, 0, 0, 1, 0, 1]


@pytest.mark.parametrize(
    ("third_power", "kept", "reasons"),
    [
        (None, [1, 4, 5, 6, 7, 8, 9], ["first_row", "missing_value", "previous_power"]),
        (
            NAN,
            [1, 9],
            ["first_row", "missing_value", "previous_power", *["nan_in_frame"] * 5],
        ),
    ],
)
def test_null_invalidates_next_row_and_nan_invalidates_window_frame(
    spark, third_power, kept, reasons
):
    readings_df = readings(spark, [1.0, 2.0, third_power, *[3.0] * 7])
    assert collect_column(build_features(readings_df), "reading_id") == kept
    assert collect_column(find_dropped_readings(readings_df), "reason") == reasons


def test_extra_columns_can_be_required(spark):
    readings_df = readings(spark, [1.0] * 4).withColumn(
        "note", F.when(F.col("reading_id") != 2, "fine")
    )
    assert collect_column(build_features(readings_df), "reading_id") == [1, 2, 3]
    assert collect_column(
        build_features(readings_df, required=readings_df.columns), "reading_id"
    ) == [1, 3]


def test_features_use_row_based_windows_and_custom_settings(spark):
    settings = FeatureSettings(
        power_rows_back=2, rated_power_kw=10.0, limits=RuleThresholds(power=35.0)
    )
    features_df = build_features(
        readings(spark, [10.0, 30.0, 50.0, 70.0], slots=[0, 1, 500, 9000]),
        settings=settings,
    )
    assert collect_column(features_df, "power_rolling_mean_1h") == [20.0, 30.0, 50.0]
    assert collect_column(features_df, "power_rolling_std_1h") == pytest.approx(
        [200**0.5, 20.0, 20.0]
    )
    assert collect_column(features_df, "capacity_factor") == [3.0, 5.0, 7.0]
    assert collect_column(features_df, "anomaly") == [1, 0, 0]


def test_schema_error_names_missing_and_non_numeric_columns(spark):
    raw_df = create_local_dataframe(spark, [], RAW_READINGS_SCHEMA)
    with pytest.raises(SchemaError, match="lack.*date_time"):
        prepare_readings(raw_df.drop("date_time"))
    with pytest.raises(SchemaError, match="numeric: wind_speed_m_s"):
        prepare_readings(raw_df.withColumn("wind_speed_m_s", F.lit("calm")))


def test_rerun_overwrites_feature_table(spark, data_dir, odd_dir, output):
    features.labelled_features(spark, data_dir, output)
    features.labelled_features(spark, odd_dir, output)
    assert_same_rows(
        spark.read.parquet(f"{output}/features"),
        features.labelled_features(spark, odd_dir),
    )


def test_scaler_uses_population_stddev_and_centres_constants_exactly(spark):
    df = create_local_dataframe(
        spark, [(x, 0.1) for x in (2, 4, 4, 4, 5, 5, 7, 9)], "x int, constant double"
    )
    scaler = Scaler.fit(df, ["x", "constant"])
    assert (scaler.means, scaler.scales) == ((5.0, 0.1), (pytest.approx(2.0), 1.0))
    assert df.where("x = 9").select(scaler.vector()).first()[0] == [
        pytest.approx(2.0),
        0.0,
    ]
    with pytest.raises(NotEnoughDataError):
        Scaler.fit(df.limit(0), ["x"])


def test_reloaded_scaler_reproduces_scaled_features(spark, data_dir, output):
    features.scaler_fit(spark, data_dir, output)
    scaler = collect_scaler(spark.read.parquet(f"{output}/scaler"))
    vectors_df = features.feed_features(spark, data_dir).select(
        "reading_id", scaler.vector().alias("features")
    )
    assert_same_rows(
        vectors_df,
        features.scaler_transform(spark, data_dir).select(vectors_df.columns),
    )


@pytest.mark.parametrize(
    ("length", "includes_own_row"), [(3, False), (3, True), (1, True), (600, False)]
)
def test_sequences_span_chunks_but_not_series(spark, length, includes_own_row):
    sizes = {1: 1100, 2: length, 3: 512}
    rows = [
        (turbine, step, float(turbine * 10_000 + step))
        for turbine, size in sizes.items()
        for step in range(size)
    ]
    df = create_local_dataframe(spark, rows, "turbine_id long, step long, x double")
    spec = SequenceSpec(length, includes_own_row=includes_own_row)
    expected = [
        {
            "turbine_id": turbine,
            "step": step,
            "x_sequence": [x - spec.history + index for index in range(length)],
        }
        for turbine, step, x in rows
        if step >= spec.history
    ]
    mapped_df = map_sequences(
        df,
        ["x"],
        ["turbine_id", "step"],
        lambda batch: [batch[:, 0]],
        "x_sequence array<double>",
        spec,
    )
    assert_same_rows(with_sequences(df, ["x"], spec).drop("x"), expected)
    assert_same_rows(mapped_df, expected)


def test_stored_sequences_contain_full_feature_vectors(spark, odd_dir, output):
    features.sliding_sequences(spark, odd_dir, output)
    vectors = {
        (row.turbine_id, row.step): row.features
        for row in features.scaler_transform(spark, odd_dir).collect()
    }
    expected = [
        {
            "turbine_id": turbine,
            "step": step,
            "sequence": [vectors[turbine, i] for i in range(step - 48, step)],
        }
        for turbine, step in vectors
        if step >= 48
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/sequences").select(
            "turbine_id", "step", "sequence"
        ),
        expected,
    )
