"""Tests for request body parsing and validation against Python's strict JSON parser."""

import json
import math
import random
import re

import pytest

from holdfast.operators import requests
from holdfast.schema import FIELDS
from tests.samples import RECORD, collect_rows

VALID_BODY = json.dumps(RECORD)
# Synthetic test data: deliberately malformed and edge-case JSON.
VALUES = [
    *(
        "null",
        "true",
        "[]",
        "[1]",
        "{}",
        '{"tenure":1}',
        '""',
        '"null"',
        "NaN",
        "Infinity",
    ),
    *(
        "0",
        "-0",
        "-0.0",
        "1",
        "-1",
        "25.0",
        "2.5",
        "1e2",
        "1E+1",
        "101",
        "1e30",
        "1e999",
        "1" * 30,
    ),
    *(
        "01",
        "+1",
        "1.",
        ".5",
        '"7"',
        '" 7 "',
        '"7."',
        '".5"',
        '"+7"',
        '"7d"',
        '"0x7"',
        '"1,5"',
    ),
    *(
        '"NaN"',
        r'"7\n"',
        r'"\t7"',
        '"Yes"',
        '"yes"',
        '"Yes "',
        r'"\u0059es"',
        r'"Yes\\"',
        "'Yes'",
    ),
    *('"DSL"', '"Male"', r'"\x"', r'"\""', '"a\tb"', r'"\\\""', r'"\null"'),
]
BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
    ),
    *(
        VALID_BODY,
        f" \n{VALID_BODY}\t",
        VALID_BODY + VALID_BODY,
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY},",
        f"{VALID_BODY} x",
        f"{VALID_BODY}]}}",
    ),
    *(VALID_BODY[:-1], VALID_BODY[:-1] + ",}", "\N{BYTE ORDER MARK}" + VALID_BODY),
    *(f"/* c */{VALID_BODY}", VALID_BODY + '],"x":[1'),
    VALID_BODY.replace("tenure", "Tenure"),
    VALID_BODY.replace("tenure", r"\u0074enure"),
    VALID_BODY[:-1] + r', "\"": 1, "customers": 5, "note": {"a": [null, "}"]}}',
    *(
        f'{{"customers": {customers}}}'
        for customers in (
            *(
                "null",
                "[]",
                "{}",
                '""',
                '"[]"',
                VALID_BODY,
                f"[{VALID_BODY}]",
                f"[{VALID_BODY},]",
                f"[[{VALID_BODY}]]",
            ),
            f'[null, 1, "", "{{}}", true, {json.dumps(VALID_BODY)}, {VALID_BODY}]',
            json.dumps(f"[{VALID_BODY}]"),
            f'5, "customers": [{VALID_BODY}]',
            f'[{VALID_BODY}], "customers": 5',
            f'[{VALID_BODY}], "customers": "[]"',
            rf'[{VALID_BODY}], "customers": "\u005B]"',
            f'[{VALID_BODY}], "customers": []',
            f"[{VALID_BODY}, {VALID_BODY}, {VALID_BODY}]",
            f"[{VALID_BODY}, {VALID_BODY}, {VALID_BODY}, {{}}]",
        )
    ),
]
MAX_RECORDS = 3


def expected_records(endpoint: str, body: str | None) -> list[dict] | None:
    try:
        payload = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    records = (
        [payload] if endpoint == requests.SINGLE_ENDPOINT else payload.get("customers")
    )
    if not isinstance(records, list):
        return None
    return [record if isinstance(record, dict) else {} for record in records]


def expected_problem(field, record: dict) -> str | None:
    if field.source_name not in record:
        return "missing" if field.default is None else None
    value = record[field.source_name]
    if field.values:
        return None if value in field.values else "domain"
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", str(value)
    ):
        return "type"
    number = float(value)
    if not math.isfinite(number) or field.dtype == "int" and number % 1:
        return "type"
    return None if field.low <= number <= (field.high or math.inf) else "range"


def corrupt_body(body: str, rng: random.Random) -> str:
    pos = rng.randrange(len(body))
    return (
        body[:pos]
        + rng.choice(['"', "\\", ",", "}", "]", "{", "", " ", "e"])
        + body[pos + 1 :]
    )


@pytest.fixture(scope="module")
def calls():
    keys = ("tenure", "SeniorCitizen", "TotalCharges", "Partner", "InternetService")
    variants = [
        f'{VALID_BODY[:-1]}, "{key}": {value}}}' for key in keys for value in VALUES
    ]
    batches = [f'{{"customers": [{VALID_BODY}, {record}]}}' for record in variants]
    rng = random.Random(1)
    bodies = [
        *BODIES,
        *variants,
        *batches,
        *(corrupt_body(b, rng) for b in 3 * (variants + batches)),
    ]
    return list(
        enumerate(
            (endpoint, body) for body in bodies for endpoint in requests.ENDPOINTS
        )
    )


def parse_requests(spark, calls):
    rows = [(request_id, *call) for request_id, call in calls]
    df = spark.createDataFrame(rows, "request_id long, endpoint string, body string")
    return requests.parse_bodies(df)


def test_validation_results_match_strict_json_parser(spark, calls):
    validated_df = requests.with_verdict(
        parse_requests(spark, calls), MAX_RECORDS
    ).drop("records")
    for row in collect_rows(validated_df):
        records = expected_records(row["endpoint"], row["body"])
        expected = (None, None, "malformed")
        if records is not None:
            invalid_count = sum(
                any(expected_problem(f, record) for f in FIELDS) for record in records
            )
            verdict = "bad_record" if invalid_count else "accepted"
            is_valid_size = 1 <= len(records) <= MAX_RECORDS
            expected = (
                len(records),
                invalid_count,
                verdict if is_valid_size else "bad_size",
            )
        assert (
            row["record_count"],
            row["invalid_records"],
            row["verdict"],
        ) == expected, row


def test_reports_all_rule_violations(spark, calls):
    expected = {
        (request_id, record_no, field.source_name, violation)
        for request_id, call in calls
        for record_no, record in enumerate(expected_records(*call) or [], 1)
        for field in FIELDS
        if (violation := expected_problem(field, record))
    }
    assert (
        set(map(tuple, requests.violations(parse_requests(spark, calls)).collect()))
        == expected
    )


def test_valid_record_gets_defaults_and_derived_features(spark):
    body = json.dumps({"customers": [{}, RECORD | {"tenure": "24.0"}]})
    records_df = requests.explode_valid_records(
        parse_requests(spark, [(1, (requests.BATCH_ENDPOINT, body))]), []
    )
    (row,) = collect_rows(requests.featurize_records(records_df, 64.76))
    assert (row["record_no"], row["tenure"], row["is_long_term"]) == (2, 24, 0)
    assert (row["gender"], row["phone_service"], row["streaming_tv"]) == (
        "Male",
        "Yes",
        "No",
    )
    assert row["num_services"] == 2
    assert row["avg_monthly_spend"] == pytest.approx(1390.4 / 25)
    assert row["monthly_charge_ratio"] == pytest.approx(81.25 / 64.76)
