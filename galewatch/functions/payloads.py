"""Expressions for the JSON bodies of scoring requests and responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from galewatch.columns import FEATURES
from galewatch.functions.numeric import is_finite

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
_SENTINEL_KEY = "galewatch_seal"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'


def parse_records(payload: Column) -> Column:
    """Parse a ``{"data": [objects]}`` payload into one ten-feature vector per record; other payloads yield null.

    A feature that is missing or not a finite JSON number is null in its vector. For duplicate keys,
    the last value is used.
    """
    records = F.coalesce(
        _parse_json_field(payload, "data", _build_records_schema("", "double")),
        _parse_records_fallback(payload),
    )

    def to_vector(record: Column) -> Column:
        return F.transform(
            F.array(*(record[name] for name in FEATURES)),
            lambda value: F.when(is_finite(value), value),
        )

    return _bind_once(
        records,
        lambda parsed: F.when(
            ~F.exists(parsed, F.isnull), F.transform(parsed, to_vector)
        ),
    )


def build_response_json(anomalies: Column, scores: Column) -> Column:
    """Build the response body ``{"anomalies": [...], "scores": [...]}``."""
    return F.to_json(F.struct(anomalies.alias("anomalies"), scores.alias("scores")))


def _parse_records_fallback(payload: Column) -> Column:
    """Parse records on the slow path, used for the rare payloads that contain a type mismatch.

    Any JSON value can be read as a string, but the number 12 and the string "12" are then indistinguishable.
    To tell them apart, every string, including keys, is first prefixed with an underscore.
    """
    prefixed_json = F.regexp_replace(payload, _JSON_STRING_PATTERN, '"_$1')
    data_json = F.concat(
        F.lit('{"_data":'),
        _parse_json_field(prefixed_json, "_data", "string"),
        F.lit("}"),
    )
    raw_records = _parse_json_field(
        data_json, "_data", _build_records_schema("_", "string")
    )
    return F.transform(
        raw_records,
        lambda record: F.struct(
            *(record[f"_{name}"].try_cast("double").alias(name) for name in FEATURES)
        ),
    )


def _parse_json_field(text: Column, key: str, data_type: str) -> Column:
    """Extract ``key`` as ``data_type``; return null on a type mismatch or if ``text`` is not one valid JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    between two sentinels holding its hash. It parses as the middle of three elements only if it is a single value.
    """
    checksum = F.xxhash64(text)
    sentinel = F.to_json(F.struct(checksum.alias(_SENTINEL_KEY)))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"items array<struct<{key}: {data_type}, {_SENTINEL_KEY}: bigint>>, mismatch string"

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["mismatch"].isNull() & (
            parsed["items"][_SENTINEL_KEY] == F.array(checksum, F.lit(None), checksum)
        )
        return F.when(is_valid, F.get(parsed["items"], 1)[key])

    return _bind_once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def _build_records_schema(prefix: str, value_type: str) -> str:
    return f"array<struct<{', '.join(f'{prefix}{name}: {value_type}' for name in FEATURES)}>>"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]
