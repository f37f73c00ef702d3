"""Test data helpers. All readings, files, requests and faults are synthetic; malformed ones are intentional."""

from __future__ import annotations

import json
import math
import random
import shutil
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from galewatch.columns import FEATURES
from galewatch.operators.blocks import MAX_SERIES_ROWS_SETTING
from galewatch.session import session_setting
from galewatch.sources.tables import SCHEMAS

NAN = math.nan
START = datetime(2023, 12, 30, tzinfo=UTC)
SAMPLE_RECORD = dict(
    zip(FEATURES, (6.5, 640, 700.5, -60.5, 0.18, 655, 31.5, -12, 9, 11))
)

_APPEND_ONLY_TABLES = (
    "scada_readings",
    "scada_exports",
    "scoring_requests",
    "detector_scores",
    "fault_log",
    "batch_losses",
)


def at(slot: float) -> datetime:
    """Return the timestamp of a ten-minute slot, counted from ``START``."""
    return START + timedelta(minutes=10 * slot)


def format_slot_time(slot: float) -> str:
    return at(slot).strftime("%d %m %Y %H:%M")


def write_tables(folder: Path, template_dir: str, **tables: list[tuple]) -> str:
    """Write the given tables to ``folder``, copy the rest from ``template_dir``, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        source = Path(template_dir, f"{name}.parquet")
        target = folder / f"{name}.parquet"
        if name in tables:
            schema = pq.read_schema(source)
            pq.write_table(
                pa.Table.from_pylist(
                    [dict(zip(schema.names, row)) for row in tables[name]], schema
                ),
                target,
            )
        else:
            shutil.copyfile(source, target)
    return str(folder)


def write_empty_tables(folder: Path, template_dir: str) -> str:
    return write_tables(
        folder, template_dir, **{name: [] for name in _APPEND_ONLY_TABLES}
    )


def write_edge_case_tables(folder: Path, template_dir: str) -> str:
    rng = random.Random(7)
    generators = (
        _generate_readings,
        _generate_exports,
        _generate_requests,
        _generate_detector_scores,
        _generate_fault_log,
        _generate_batch_losses,
    )
    tables = {
        name: generate(rng) for name, generate in zip(_APPEND_ONLY_TABLES, generators)
    }
    for name, rows in tables.items():
        if name != "scada_exports":
            rows += rng.sample(rows, len(rows) // 10) + [rows[len(rows) // 3]] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
    turbines = [
        (-5, "North", 2000.0),
        (0, None, 0.0),
        (7, " south ", NAN),
        (8, "South", math.inf),
    ]
    return write_tables(folder, template_dir, turbines=turbines, **tables)


def force_small_series_blocks(spark: SparkSession) -> AbstractContextManager:
    """Split series into blocks shorter than the window frames, simulating series too large for a single task."""
    return session_setting(spark, MAX_SERIES_ROWS_SETTING, 60)


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def interrupted(
    owner: object, name: str, on_call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the given call of a function, and assert that the block raises it."""
    original, calls = getattr(owner, name), []

    def inject_failure(*args, **kwargs):
        calls.append(args)
        if len(calls) != on_call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash("interrupted on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="interrupted on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def record_calls(
    monkeypatch: pytest.MonkeyPatch, owner: object, name: str
) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each subsequent call."""
    original: Callable = getattr(owner, name)
    calls: list[tuple] = []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, name, spy)
    return calls


def _maybe_replace(
    rng: random.Random, value: object, probability: float, *replacements: object
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_readings(rng: random.Random) -> list[tuple]:
    """Generate series spanning a year boundary.

    Includes duplicate timestamps, gaps, late arrivals and values at the rule thresholds.
    """
    rows = []
    ids = iter(rng.sample(range(-500, 5000), 2000))
    for turbine, length in ((-5, 700), (0, 260), (7, 70), (8, 2), (2**40, 1)):
        slot = 0.0
        for index in range(length):
            slot += _maybe_replace(
                rng, _maybe_replace(rng, 1, 0.3, 0, 0.1, 0.3), 0.02, 2, 6, 144, 145
            )
            malformed_times = (
                "",
                None,
                "31 02 2024 10:00",
                "01 01 2024 24:00",
                "1 1 2024 0:10",
                f"{format_slot_time(slot)} ",
            )
            power = rng.choice(
                (
                    0.0,
                    1000.0,
                    1000.0,
                    1000.0,
                    1500.0,
                    2500.0,
                    -10.0,
                    -10.5,
                    rng.uniform(0, 3600),
                )
            )
            rows.append(
                (
                    next(ids),
                    turbine,
                    _maybe_replace(rng, format_slot_time(slot), 0.1, *malformed_times),
                    (
                        NAN
                        if index == 400
                        else _maybe_replace(
                            rng, rng.uniform(0, 20), 0.02, None, 99.9, 1e12
                        )
                    ),
                    _maybe_replace(rng, power, 0.02, None, NAN),
                    _maybe_replace(
                        rng,
                        power + rng.choice((0, 0, 0, 20, 500, 501, 1001)),
                        0.02,
                        None,
                        NAN,
                    ),
                    _maybe_replace(rng, rng.uniform(0, 360), 0.02, None, NAN),
                    at(
                        slot
                        + _maybe_replace(rng, 0.05, 0.15, -0.1, 6, 6.1, 300, 60_000)
                    ),
                )
            )
    # A reading with null power arrives over a year late and invalidates the next reading.
    for slot, power, delay in (
        (0, 5.0, 0),
        (1, 5.0, 0),
        (2, None, 60_000),
        (3, 5.0, 0),
    ):
        rows.append(
            (
                next(ids),
                9,
                format_slot_time(slot),
                1.0,
                power,
                5.0,
                1.0,
                at(slot + delay),
            )
        )
    return rows


def _generate_exports(rng: random.Random) -> list[tuple]:
    headers = (
        "Date/Time,Wind Speed m/s,LV ActivePower kW,Theoretical_Power_Curve KWh,Wind Direction deg",
        "\ufeffdate_time,lv_activepower_kw,wind_speed_m_s,theoretical_power_curve_kwh",
        '\n  \n"Date Time", WIND SPEED M/S ,"LV ActivePower kW",THEORETICAL POWER CURVE KWH,"Note, free"',
        "Zeitstempel,WINDSTÄRKE m/s,Wirkleistung kW,Sollleistung kW,Nacelle Heading (°)",
        "date_time,wind_speed_m_s,lv_activepower_kw,theoretical_power_curve_kwh,ws_avg",
        "Date/Time,Wind Speed m/s,Wind Speed m s,LV ActivePower kW,Theoretical_Power_Curve KWh",
        "Date/Time,,LV ActivePower kW",
    )
    dirty_values = (
        "",
        "NaN",
        "n/a",
        "#ERR",
        " 12.5 ",
        '"7.25"',
        "1e2",
        "+.5",
        "Infinity",
        "12d",
        '"1,5"',
        '""',
    )
    texts = [None, "", "\n \r\n", "\ufeff", headers[0]]
    for header in headers * 3:
        lines, first_slot = [header], rng.randrange(150)
        for slot in range(first_slot, first_slot + 40):
            fields = [
                _maybe_replace(
                    rng,
                    format_slot_time(slot),
                    0.05,
                    "",
                    "x",
                    f" {format_slot_time(slot)}",
                    f'"{format_slot_time(slot)}"',
                )
            ]
            fields += [
                _maybe_replace(
                    rng, str(rng.randrange(-20, 2000)), 0.02, *dirty_values[2:]
                )
                for _ in range(6)
            ]
            lines += [
                ",".join(fields[: _maybe_replace(rng, 5, 0.06, 1, 3, 7)])
            ] * _maybe_replace(rng, 1, 0.1, 2, 3)
        lines += [
            "",
            header.lstrip("\ufeff"),
            ",".join([format_slot_time(500), *rng.sample(dirty_values, 4)]),
        ]
        texts.append(rng.choice(("\n", "\r\n")).join(lines) + rng.choice(("", "\n")))
    return [
        (index - 3, rng.choice((-5, -5, 7)), "export.csv", START, text)
        for index, text in enumerate(texts)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    def generate_record() -> dict:
        values = {
            name: value * rng.choice((1, 1, 0.5, 4))
            for name, value in SAMPLE_RECORD.items()
        } | {"month": 3}
        values = {
            _maybe_replace(rng, name, 0.01, name.upper()): value
            for name, value in values.items()
        }
        non_numeric_values = (None, "12.5", True, [1], {"hour": 1})
        return {
            name: _maybe_replace(rng, value, 0.02, *non_numeric_values)
            for name, value in values.items()
        }

    valid_json = json.dumps({"data": [SAMPLE_RECORD]})
    payloads = [
        None,
        "",
        "ping",
        "{}",
        '{"data": []}',
        '{"data": "later"}',
        valid_json[:-2],
        f"{valid_json} x",
        f"[{valid_json}]",
    ]
    payloads += [
        json.dumps({"data": [SAMPLE_RECORD, invalid]})
        for invalid in (None, 3, {}, [SAMPLE_RECORD])
    ]
    for _ in range(60):
        body = {
            "trace": {"data": 1},
            "data": [generate_record() for _ in range(rng.choice((1, 1, 2, 9)))],
        }
        payloads.append(
            json.dumps(body, indent=rng.choice((None, 2)), sort_keys=rng.random() < 0.5)
        )
    callers = ("gateway", "Gateway", "süd", None)
    return [
        (index, rng.choice(callers), at(rng.randrange(600)), payload)
        for index, payload in enumerate(payloads)
    ]


def _generate_detector_scores(rng: random.Random) -> list[tuple]:
    detectors = {
        "noisy": lambda label: rng.gauss(label, 1),
        "Noisy": lambda label: float(rng.randrange(4) + label),
        "zero": lambda label: rng.choice((0.0, -0.0)),
        "all_sound": lambda label: -rng.random(),
        "all_faulty": lambda label: rng.random(),
    }
    rows = []
    for name, score_fn in detectors.items():
        ids = iter(rng.sample(range(-500, 5000), 400))
        for turbine, length in ((-5, 200), (0, 30), (7, 1)):
            label = 1
            for slot in range(length):
                label = {"all_sound": 0, "all_faulty": 1}.get(
                    name, _maybe_replace(rng, label, 0.2, 1 - label)
                )
                score = _maybe_replace(
                    rng, score_fn(label), 0.05, None, NAN, math.inf, -math.inf
                )
                rows.append(
                    (
                        next(ids),
                        name,
                        turbine,
                        at(slot // 2),
                        score,
                        _maybe_replace(rng, label, 0.05, None, 2),
                    )
                )
    return [
        *rows,
        (1, "single", 0, START, 0.5, 1),
        (1, "unjudged", 0, START, 0.5, None),
    ]


def _generate_fault_log(rng: random.Random) -> list[tuple]:
    rows = []
    for fault_id in rng.sample(range(-50, 500), 120):
        start = rng.randrange(0, 1200, 20) + rng.choice((0, 0, 0.025))
        bounds = (
            _maybe_replace(rng, at(slot), 0.05, None)
            for slot in (start, start + rng.choice((-3, 0, 1, 7, 20, 130)))
        )
        rows.append(
            (fault_id, rng.choice((-5, -5, -5, 0, 7, 99, None)), *bounds, "yaw", None)
        )
    return rows


def _generate_batch_losses(rng: random.Random) -> list[tuple]:
    return [
        (
            run,
            epoch,
            rng.randrange(4),
            128,
            _maybe_replace(rng, rng.random(), 0.2, None, NAN),
            at(rng.randrange(2)),
        )
        for run in (-1, 2**40)
        for epoch in range(6)
        for _ in range(8)
    ]
