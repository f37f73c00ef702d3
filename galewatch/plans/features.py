"""Jobs that build the feature table from the live feed and prepare it for the models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.columns import (
    TURBINE_PARTITION_COLUMNS,
    DERIVED_SCHEMA,
    FEATURES,
    MEASURE_SCHEMA,
    POWER,
)
from galewatch.functions.arrays import mean_of_elements
from galewatch.operators.features import (
    FeatureSettings,
    build_features,
    find_dropped_readings,
)
from galewatch.operators.incremental import (
    ReadingHistory,
    describe_changes,
    feature_store,
    revised_readings,
)
from galewatch.operators.scaling import (
    NotEnoughDataError,
    Scaler,
    compute_scaler_statistics,
    explode_scaler_statistics,
)
from galewatch.operators.sequences import SequenceSpec, with_sequences
from galewatch.plans.results import output_schema
from galewatch.sources.tables import read_readings
from galewatch.storage import files
from galewatch.storage.workspace import (
    as_schema,
    fingerprint,
    new_staging_path,
    stage,
    stage_table,
    read_or_create_table,
    write_table,
)

FEATURE_TABLE_SCHEMA = f"reading_id bigint, turbine_id bigint, step bigint, timestamp timestamp, {MEASURE_SCHEMA}, {DERIVED_SCHEMA}"
# Key and label columns of a feature row in model job outputs.
LABELLED_KEYS = ("reading_id", "turbine_id", "step", "anomaly")
LABELLED_KEY_SCHEMA = "reading_id bigint, turbine_id bigint, step bigint, anomaly int"

_WINDOW_FEATURES_SCHEMA = (
    "power_rolling_mean_1h double, power_rolling_std_1h double, wind_rolling_mean_24h double, "
    "power_lag_1 double, power_delta double, anomaly int"
)
# Consecutive sequences share all but one reading. Bit-packed dictionary encoding would hide that redundancy from zstd.
_SEQUENCE_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def compute_feed_fingerprint(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Return the feed fingerprint, which must be unchanged for an interrupted run to resume."""
    return fingerprint(read_readings(spark, data_dir).drop("timestamp"))


def feed_features(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = FeatureSettings(),
    partition_columns: Sequence[str] = TURBINE_PARTITION_COLUMNS,
) -> DataFrame:
    """Return the feed's labelled features as a lazy plan, so Spark can prune unused columns."""
    return build_features(
        read_readings(spark, data_dir), partition_columns, settings=settings
    )


def stage_model_inputs(
    spark: SparkSession,
    data_dir: str,
    passthrough_columns: Sequence[str] = LABELLED_KEYS,
    feature_columns: Sequence[str] = FEATURES,
    settings: FeatureSettings = FeatureSettings(),
    partition_columns: Sequence[str] = TURBINE_PARTITION_COLUMNS,
) -> DataFrame:
    """Stage the feed's passthrough and feature columns for reuse across the passes of a model job."""
    return stage_table(
        feed_features(spark, data_dir, settings, partition_columns).select(
            *passthrough_columns, *feature_columns
        )
    )


@output_schema(FEATURE_TABLE_SCHEMA)
def labelled_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build and write each turbine's rolling, lag, deviation and calendar features, with rule labels."""
    features_df = build_features(read_readings(spark, data_dir), settings=settings)
    output = output or new_staging_path(spark, "labelled_features")
    return write_table(
        features_df.select(as_schema(FEATURE_TABLE_SCHEMA).names), f"{output}/features"
    )


@output_schema(
    f"reading_id bigint, raw_step bigint, step bigint, timestamp timestamp, {MEASURE_SCHEMA}, {DERIVED_SCHEMA}"
)
def single_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features over all readings as one time series, avoiding a single-partition sort."""
    return build_features(read_readings(spark, data_dir), series=())


@output_schema(
    "reading_id bigint, turbine_id bigint, raw_step bigint, timestamp timestamp, reason string"
)
def dropped_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine readings dropped during feature engineering, with their raw values and the drop reason."""
    output = output or new_staging_path(spark, "dropped_readings")
    return write_table(
        find_dropped_readings(read_readings(spark, data_dir)),
        f"{output}/dropped_readings",
    )


@output_schema(
    f"reading_id bigint, turbine_id bigint, timestamp timestamp, change string, {_WINDOW_FEATURES_SCHEMA}"
)
def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge readings received at or after ``since`` into the feature table and return the changed rows.

    If the table does not exist, it is bootstrapped from earlier readings. Later refreshes read only the
    new readings and the stored history around them. Refreshes are idempotent: changes are persisted
    before the merge, so a rerun returns the same changes without modifying anything.
    """
    output = output or new_staging_path(spark, "refresh_feature_table")
    changes_df = refresh_features(read_readings(spark, data_dir), since, output)
    is_deleted = F.col("change") == "delete"
    return changes_df.withColumns(
        {
            name: F.when(~is_deleted, F.col(name))
            for name in as_schema(_WINDOW_FEATURES_SCHEMA).names
        }
    )


def refresh_features(
    readings_df: DataFrame,
    since: datetime,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
    post_refresh_hook: Callable[
        [str, DataFrame, DataFrame], DataFrame
    ] = lambda refresh_name, changes_df, features_df: changes_df,
) -> DataFrame:
    """Incrementally refresh the feature table in ``output``, first completing any interrupted refresh.

    ``post_refresh_hook`` receives the refresh name, the changed rows and the refreshed table, and its result
    is returned. It may be called more than once for the same refresh.
    """
    spark = readings_df.sparkSession
    is_new = F.col("received_at") >= F.lit(since)
    table = feature_store(spark, f"{output}/current_features")
    history = ReadingHistory(spark, f"{output}/history")
    if not table.exists():
        historical_df = stage_table(
            readings_df.where(~is_new).dropDuplicates(["reading_id"])
        )
        history.add(historical_df, 0)
        table.replace(build_features(historical_df, settings=settings))

    def apply_refresh(refresh_name: str) -> DataFrame:
        path = f"{output}/refreshes/{refresh_name}"
        refresh_number = int(refresh_name.partition("_")[0])

        def compute_changes() -> DataFrame:
            revised_df = stage(
                revised_readings(
                    readings_df.where(is_new), history, refresh_number, settings
                )
            )
            return describe_changes(revised_df, table.read())

        revised_df = read_or_create_table(spark, path, compute_changes)
        changes_df = revised_df.where("change IS NOT NULL")
        if not files.exists(spark, f"{path}/_merged"):
            table.merge(changes_df, deleted=F.col("change") == "delete")
            history.add(revised_df.where("is_new"), refresh_number)
            files.create(spark, f"{path}/_merged")
        return post_refresh_hook(refresh_name, changes_df, table.read())

    batch_fingerprint = "_".join(map(str, fingerprint(readings_df.where(is_new))))
    refresh_names = list(
        files.iter_names_descending(spark, f"{output}/refreshes/[0-9]*")
    )
    if refresh_names:
        apply_refresh(refresh_names[0])
    return apply_refresh(
        next(
            (name for name in refresh_names if name.endswith(f"_{batch_fingerprint}")),
            f"{len(refresh_names) + 1:09d}_{batch_fingerprint}",
        )
    )


@output_schema("slot int, feature string, n_rows bigint, mean double, scale double")
def scaler_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write the mean and scale used to standardise each model feature."""
    statistics_df = explode_scaler_statistics(
        compute_scaler_statistics(feed_features(spark, data_dir))
    )
    return write_table(
        statistics_df, f"{output or new_staging_path(spark, 'scaler_fit')}/scaler"
    )


@output_schema(
    f"{LABELLED_KEY_SCHEMA}, features array<double>", empty_on=NotEnoughDataError
)
def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the standardised ten-feature vector used by both models to each complete reading."""
    inputs_df = stage_model_inputs(spark, data_dir)
    return inputs_df.withColumn("features", Scaler.fit(inputs_df).vector())


@output_schema(
    f"{LABELLED_KEY_SCHEMA}, first_reading_id bigint, last_reading_id bigint, "
    "power_sequence array<double>, mean_square double",
    empty_on=NotEnoughDataError,
)
def sliding_sequences(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sequencing: SequenceSpec = SequenceSpec(),
) -> DataFrame:
    """Write each sliding window of standardised features (48 readings by default) with the next reading's label."""
    inputs_df = stage_model_inputs(spark, data_dir)
    scaler = Scaler.fit(inputs_df)
    vectors_df = inputs_df.select(
        *LABELLED_KEYS,
        scaler.vector().alias("features"),
        scaler.vector()[FEATURES.index(POWER)].alias("power"),
        scaler.mean_square().alias("square"),
    )
    sequences_df = with_sequences(
        vectors_df, ["reading_id", "features", "power", "square"], sequencing
    ).select(
        *LABELLED_KEYS,
        F.element_at("reading_id_sequence", 1).alias("first_reading_id"),
        F.element_at("reading_id_sequence", -1).alias("last_reading_id"),
        F.col("features_sequence").alias("sequence"),
        "power_sequence",
        mean_of_elements("square_sequence", sequencing.length).alias("mean_square"),
    )
    return write_table(
        sequences_df,
        f"{output or new_staging_path(spark, 'sliding_sequences')}/sequences",
        **_SEQUENCE_WRITE_OPTIONS,
    )
