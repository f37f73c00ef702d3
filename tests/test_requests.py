"""Scoring request tests. All payloads are synthetic, and some are intentionally malformed."""

import json
import math
import random

from pyspark.sql import functions as F

from galewatch.columns import FEATURES
from galewatch.functions.payloads import parse_records
from galewatch.plans.serving import json_responses, score_requests
from galewatch.plans.serving_sql import ANSWERS
from galewatch.storage.workspace import create_local_dataframe
from tests.comparing import assert_same_rows, run_sql
from tests.making import SAMPLE_RECORD, START, write_tables

EDGE_CASE_PAYLOADS = [
    '{"data": [{"hour": 1, "hour": "2"}, {"hour": "1", "hour": 2}, {"hour": 1, "hour": null}]}',
    '{"data": "later", "data": [{"hour": 1}]}',
    '{"data": [{"hour": 1}], "data": "later"}',
    '{"data": [{"hour": 1}], "data": null}',
    '{"data": "[{\\"hour\\": 1}]"}',
    '{"data": [{"hour": {"a": 1, "a": 2}, "month": 1e999, "power_delta": -1.5E-3, "HOUR": 4}]}',
    '{"data": [{"hour": "NaN", "month": "Infinity", "power_delta": 123456789012345678901234567890}]}',
    '{"data": [{"hour": "", "month": false, "_hour": 3, "note": "a \\" b \\\\", "h\\u006fur": 5}]}',
    '{"data": [{"hour": NaN}]}',
    '{"data": [{"hour": 01}]}',
    '{"data": [{"hour": 1,}]}',
    '{"data": [{"hour": 1, "note": "\\q"}]}',
    "{'data': [{'hour': 1}]}",
    '{"Data": [{"hour": 1}]}',
    '{"data": {"hour": 1}}',
    '{"data": [""]}',
    '{"data": [{"hour": 1}]}, {"data": [{"hour": 2}]}',
    '{"data": [{"hour": 1}]}], "seal": 0}',
    ' \n{"data": [{}], "mismatch": "x"}\t',
]


def parse_records_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def to_finite_float(value):
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    try:
        body = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None
    records = body.get("data") if isinstance(body, dict) else None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None
    return [
        [to_finite_float(record.get(name)) for name in FEATURES] for record in records
    ]


def test_payload_parsing_matches_strict_json_parser(spark):
    rng = random.Random(0)
    payloads = set(EDGE_CASE_PAYLOADS)
    for payload in EDGE_CASE_PAYLOADS * 150:
        offset = rng.randrange(len(payload))
        payloads.add(
            payload[:offset]
            + rng.choice(["", *'{}[]",:\\1e-. '])
            + payload[offset + rng.randrange(3) :]
        )
    requests_df = create_local_dataframe(spark, zip(payloads), "payload string")
    parsed_df = requests_df.withColumn("records", parse_records(F.col("payload")))
    assert_same_rows(
        parsed_df,
        [
            {"payload": payload, "records": parse_records_in_python(payload)}
            for payload in payloads
        ],
    )


def test_parsed_responses_match_reference_sql(spark, odd_dir):
    responses = json_responses(spark, odd_dir).collect()
    parsed = [
        {"request_id": row.request_id} | json.loads(row.response) for row in responses
    ]
    accepted_sql = (
        f"SELECT request_id, anomalies, scores FROM ({ANSWERS}) WHERE status = 'ok'"
    )
    assert_same_rows(parsed, run_sql(accepted_sql, odd_dir))


def test_responses_and_rejections_are_stored(spark, data_dir, tmp_path, output):
    without_hour = {
        name: value for name, value in SAMPLE_RECORD.items() if name != "hour"
    }
    bodies = [
        [SAMPLE_RECORD, without_hour, dict(reversed(SAMPLE_RECORD.items()))],
        [without_hour],
        [],
    ]
    payloads = [json.dumps({"data": records}) for records in bodies] + ["{", None]
    requests = [
        (request_id, "caller", START, payload)
        for request_id, payload in enumerate(payloads)
    ]
    results_df = score_requests(
        spark,
        write_tables(tmp_path / "in", data_dir, scoring_requests=requests),
        output,
    )

    result = results_df.where("status = 'ok'").first()
    (stored,) = spark.read.parquet(f"{output}/responses").collect()
    assert json.loads(stored.response) == {
        "anomalies": result.anomalies,
        "scores": result.scores,
    }
    assert (
        result.scores[0] == result.scores[2]
        and result.scores[1] is result.anomalies[1] is None
    )
    assert {
        row.payload: row.reason
        for row in spark.read.parquet(f"{output}/rejected_requests").collect()
    } == {
        payloads[1]: "missing_features: hour",
        payloads[2]: "no_records",
        "{": "malformed_payload",
        None: "no_payload",
    }
