"""Match readings to logged fault intervals.

Fault entries can overlap and span most of a series, so a range join to readings could multiply rows
without bound. A sweep line is used instead: each entry's start and end events are sorted together with
the turbine's readings, and results come from running aggregates over that timeline.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.columns import TURBINE_PARTITION_COLUMNS
from galewatch.operators.ordering import OrderedRows
from galewatch.storage.workspace import stage

# Sort order of events with the same timestamp. Readings sort last, so intervals are half-open: [start, end).
_SPELL, _END, _START, _READING = range(4)


def get_valid_fault_entries(fault_log: DataFrame) -> DataFrame:
    """Return the distinct entries that have a turbine id and a positive duration."""
    valid_entries = fault_log.where("turbine_id IS NOT NULL AND started_at < ended_at")
    return valid_entries.select(
        "fault_id", "turbine_id", "started_at", "ended_at"
    ).distinct()


def label_with_faults(readings: DataFrame, fault_entries: DataFrame) -> DataFrame:
    """Add ``n_entries``, ``fault`` and ``fault_id`` to deduplicated, timestamped readings.

    ``fault_id`` is the earliest-starting entry that covers the reading. An entry takes precedence once
    all entries that started before it have ended, which is marked by a ``_SPELL`` event. These precedence
    intervals never overlap, so the latest such event identifies the entry.
    """
    fault_entries = stage(fault_entries)
    ordered_entries = OrderedRows.of(
        fault_entries, TURBINE_PARTITION_COLUMNS, ["started_at", "fault_id"]
    )
    precedence_events = (
        ordered_entries.accumulate(maxima={"earlier_end": F.col("ended_at")})
        .rows.withColumn("timestamp", F.greatest("started_at", "earlier_end"))
        .where("timestamp < ended_at")
        .select(
            *_event_columns(F.col("timestamp"), _SPELL, "fault_id"),
            F.struct("timestamp", "fault_id").alias("_spell"),
        )
    )
    event_type = F.col("_kind")
    timeline = _build_timeline(readings, fault_entries, precedence_events).accumulate(
        sums={
            "n_entries": F.when(event_type == _START, 1).when(event_type == _END, -1)
        },
        maxima={"_last_spell": F.col("_spell")},
    )
    in_fault = F.col("n_entries") > 0
    return timeline.rows.where(event_type == _READING).select(
        *readings.columns,
        in_fault.cast("int").alias("fault"),
        "n_entries",
        F.when(in_fault, F.col("_last_spell.fault_id")).alias("fault_id"),
    )


def compute_detection_delays(
    scored_readings: DataFrame, fault_entries: DataFrame
) -> DataFrame:
    """Count each fault entry's scored and flagged readings, and compute the delay to its first flag.

    Counts are differences between the running totals at the entry's end and start. Its first alarm is
    the flagged reading with the same ``flags_before`` as the start event.
    """
    event_type = F.col("_kind")
    readings = scored_readings.select("reading_id", "turbine_id", "timestamp", "flag")
    timeline = _build_timeline(readings, fault_entries).accumulate(
        sums={
            "readings_before": (event_type == _READING).cast("int"),
            "flags_before": F.col("flag"),
        }
    )
    events = stage(timeline.rows.where((event_type != _READING) | (F.col("flag") == 1)))
    intervals = (
        events.where(event_type != _READING)
        .groupBy(F.col("_id").alias("fault_id"), "turbine_id")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.min("readings_before").alias("first_step"),
            F.min("flags_before").alias("flags_before"),
            (F.max("readings_before") - F.min("readings_before")).alias("n_readings"),
            (F.max("flags_before") - F.min("flags_before")).alias("n_flagged"),
        )
    )
    alarms = events.where(event_type == _READING).select(
        "turbine_id", "flags_before", "readings_before", "timestamp"
    )
    delay_minutes = (F.unix_micros("timestamp") - F.unix_micros("started_at")) / 60e6
    first_alarm_columns = {
        "detected_at": F.col("timestamp"),
        "latency_steps": F.col("readings_before") - F.col("first_step"),
        "delay_minutes": delay_minutes,
    }
    return intervals.join(alarms, ["turbine_id", "flags_before"], "left").select(
        "fault_id",
        "turbine_id",
        "n_readings",
        "n_flagged",
        *(
            F.when(F.col("n_flagged") > 0, value).alias(name)
            for name, value in first_alarm_columns.items()
        ),
    )


def evaluate_rules_against_faults(
    labelled_readings: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per rule with its confusion matrix against ``fault``, even if the input is empty."""
    is_fault = F.col("fault") == 1
    confusion_matrices = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(condition & is_fault).alias("tp"),
            F.count_if(condition & ~is_fault).alias("fp"),
            F.count_if(~condition & is_fault).alias("fn"),
            F.count_if(~condition & ~is_fault).alias("tn"),
        )
        for name, condition in rules.items()
    ]
    counts = labelled_readings.agg(
        F.array(*confusion_matrices).alias("matrices")
    ).select(F.inline("matrices"))
    return counts.selectExpr(
        "*", "try_divide(tp, tp + fp) AS precision", "try_divide(tp, tp + fn) AS recall"
    )


def _event_columns(
    timestamp: Column, event_type: int, id_col: str
) -> list[Column | str]:
    return [
        "turbine_id",
        timestamp.alias("timestamp"),
        F.lit(event_type).alias("_kind"),
        F.col(id_col).alias("_id"),
    ]


def _build_timeline(
    readings: DataFrame, fault_entries: DataFrame, *extra_events: DataFrame
) -> OrderedRows:
    events = readings.withColumns(
        {"_kind": F.lit(_READING), "_id": F.col("reading_id")}
    )
    start_events = fault_entries.select(
        *_event_columns(F.col("started_at"), _START, "fault_id")
    )
    end_events = fault_entries.select(
        *_event_columns(F.col("ended_at"), _END, "fault_id")
    )
    for other in (start_events, end_events, *extra_events):
        events = events.unionByName(other, allowMissingColumns=True)
    return OrderedRows.of(
        stage(events), TURBINE_PARTITION_COLUMNS, ["timestamp", "_kind", "_id"]
    )
