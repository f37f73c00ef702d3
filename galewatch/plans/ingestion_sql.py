"""DuckDB SQL equivalents of the ingestion jobs."""

from galewatch.columns import CORE_MEASURES, MEASURES, REQUIRED_COLUMNS
from galewatch.plans.features_sql import (
    DERIVED_LIST,
    DISTINCT_READINGS,
    MEASURE_LIST,
    PARSED_TIME,
    annotated_readings_sql,
)

_CORE_MEASURE_LIST = ", ".join(CORE_MEASURES)


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))"""


def _parse_measure_sql(name: str) -> str:
    field_expr = f"trim(fields[list_position(names, '{name}')])"
    return f"""if(regexp_full_match({field_expr}, 'NaN|[-+0-9.eE]+'), try_cast({field_expr} AS DOUBLE), NULL) AS {name}"""


def _header_checks_sql(aliases: str) -> str:
    return f"""
    SELECT *,
           list_transform(cleaned_names, lambda name: coalesce(aliases[name], name)) AS names,
           list_has_any(cleaned_names, map_keys(aliases)) AS mapped,
           list_filter({list(REQUIRED_COLUMNS)}, lambda name: NOT list_contains(names, name)) AS missing_names,
           CASE WHEN len(lines) = 0 THEN 'no_header'
                WHEN list_unique(names) < len(names) THEN 'collision'
                WHEN len(missing_names) > 0 THEN 'missing_columns'
                ELSE 'ok' END AS status
    FROM (
        SELECT file_id, turbine_id, {aliases} AS aliases,
               list_filter(regexp_split_to_array(ltrim(coalesce(csv_text, ''), chr(65279)), '\\r?\\n'),
                           lambda line: trim(line) <> '') AS lines,
               coalesce(list_transform({_fields("lines[1]")}, lambda name: translate(lower(trim(name)), ' /', '__')),
                        []) AS cleaned_names
        FROM scada_exports
    )"""


def _parse_readings_sql(files: str) -> str:
    return f"""
    SELECT file_id, turbine_id, mapped, list_contains(names, 'wind_direction_deg') AS has_direction,
           nullif(fields[list_position(names, 'date_time')], '') AS date_time, {PARSED_TIME} AS timestamp,
           {", ".join(map(_parse_measure_sql, MEASURES))}
    FROM (
        SELECT *, {_fields("line")} AS fields
        FROM (SELECT file_id, turbine_id, mapped, names, unnest(lines[2:]) AS line FROM ({files}) WHERE status = 'ok')
    )"""


_STANDARD_FILES = _header_checks_sql("MAP {}::MAP(VARCHAR, VARCHAR)")
_VENDOR_FILES = _header_checks_sql(
    "(SELECT map(list(vendor_header), list(standard_header)) FROM header_aliases)"
)

HEADER_CHECKS = f"""
    SELECT file_id, cleaned_names, missing_names, status, greatest(len(lines) - 1, 0) AS n_lines
    FROM ({_STANDARD_FILES})"""

CSV_READINGS = f"SELECT file_id, turbine_id, date_time, timestamp, {MEASURE_LIST} FROM ({_parse_readings_sql(_STANDARD_FILES)})"

VENDOR_READINGS = f"SELECT file_id, turbine_id, mapped, timestamp, {MEASURE_LIST} FROM ({_parse_readings_sql(_VENDOR_FILES)})"

_LINE_ORDER = """PARTITION BY turbine_id ORDER BY timestamp NULLS FIRST, file_id, lv_activepower_kw NULLS FIRST,
    wind_speed_m_s NULLS FIRST, theoretical_power_curve_kwh NULLS FIRST, wind_direction_deg NULLS FIRST, line_no"""
_NUMBERED_LINES = f"SELECT *, row_number() OVER () AS line_no FROM ({_parse_readings_sql(_STANDARD_FILES)})"

CSV_FEATURES = f"""
    SELECT turbine_id, row_number() OVER (PARTITION BY turbine_id ORDER BY raw_step) - 1 AS step, file_id, timestamp,
           {_CORE_MEASURE_LIST}, {DERIVED_LIST}, anomaly
    FROM ({annotated_readings_sql(_NUMBERED_LINES, _LINE_ORDER, f"{_CORE_MEASURE_LIST}, if(has_direction, wind_direction_deg, 0)")})
    WHERE kept"""

LATEST_READINGS = f"""
    SELECT turbine_id, timestamp, reading_id, received_at, {MEASURE_LIST}
    FROM ({DISTINCT_READINGS})
    WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY turbine_id, timestamp ORDER BY received_at DESC, reading_id DESC) = 1"""
