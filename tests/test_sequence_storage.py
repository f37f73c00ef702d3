from pathlib import Path

from galewatch.plans import features


def test_overlapping_sequences_compress_to_well_under_one_byte_per_value(
    spark, tmp_path, output
):
    # Generate synthetic readings.
    spark.range(0, 6000, 1, 1).selectExpr(
        "id AS reading_id",
        "1L AS turbine_id",
        "date_format(timestamp_seconds(1600000000 + id * 600), 'dd MM yyyy HH:mm') AS date_time",
        "rand(1) * 20 AS wind_speed_m_s",
        "rand(2) * 3000 AS lv_activepower_kw",
        "rand(3) * 3000 AS theoretical_power_curve_kwh",
        "rand(4) * 360 AS wind_direction_deg",
        "timestamp_seconds(1600000000 + id * 600) AS received_at",
    ).write.parquet(str(tmp_path / "scada_readings.parquet"))
    n_sequences = features.sliding_sequences(spark, str(tmp_path), output).count()
    n_values = (
        spark.read.parquet(f"{output}/sequences")
        .selectExpr("sum(size(flatten(sequence)))")
        .first()[0]
    )
    assert n_values == 480 * n_sequences > 0
    assert (
        sum(path.stat().st_size for path in Path(output, "sequences").glob("*.parquet"))
        < 0.4 * n_values
    )
