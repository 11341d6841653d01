"""Tests for envelope validation and unnesting. All malformed request bodies are synthetic."""

import json

import pytest

from tallyweir.operators import envelopes
from tallyweir.plans import bridge
from tallyweir.plans.specifications import load_specification
from tallyweir.sources.tables import BRIDGE_REQUESTS
from tests.support import assert_same_rows, collect_sorted, run_sql

STATUS_CASES = [
    ('{"records":[{"value":1}]}', "ok"),
    (' {"other":1,"records":[{}]}\n', "ok"),
    ('{"records":1,"records":[{}]}', "ok"),
    ('{"records":[]}', "empty"),
    ('{"records":[{}],"records":null}', "bad_envelope"),
    ('{"records":[{},null]}', "bad_envelope"),
    ('{"records":[{},[]]}', "bad_envelope"),
    ('{"records":"[{}]"}', "bad_envelope"),
    ('{"Records":[{}]}', "bad_envelope"),
    ("null", "bad_envelope"),
    ("17", "bad_envelope"),
    ('{"records":[{}]} x', "malformed"),
    ('{"records":[{}]},1', "malformed"),
    ('{"records":[{}]}]', "malformed"),
    ('{"records":[{},]}', "malformed"),
    (" ", "malformed"),
    ("", "malformed"),
    (None, "malformed"),
]


@pytest.fixture
def posted(table):
    def build(bodies, copies=1):
        rows = [
            (request_id, 0, "counters", body) for request_id, body in enumerate(bodies)
        ]
        return table(BRIDGE_REQUESTS, rows * copies)

    return build


def test_validation_assigns_expected_status(posted):
    validated_df = envelopes.validate_envelopes(
        posted([body for body, _ in STATUS_CASES])
    )
    assert [
        row[1:] for row in collect_sorted(validated_df, "request_id", "body", "status")
    ] == STATUS_CASES


def test_unnest_preserves_values_of_every_json_type(posted):
    values = [{"z": [1, {"y": None}], "a": "é"}, [], '["é"]', 1.5, 10**45, False, None]
    body = json.dumps(
        {"records": [{"key": value, "value": value} for value in values] + [{}]}
    )
    actual = collect_sorted(
        envelopes.unnest_envelopes(posted([body], copies=3)),
        "position",
        "record_key",
        "value_type",
        "message",
    )
    assert [
        (key, value_type, text and json.loads(text))
        for _, key, value_type, text in actual
    ] == [
        (None, "object", values[0]),
        (None, "array", []),
        ('["é"]', "string", '["é"]'),
        (None, "number", 1.5),
        (None, "number", 10**45),
        (None, "boolean", False),
        (None, "null", None),
        (None, "null", None),
    ]


def test_audit_deduplicates_requests(posted):
    object_value = {"user": "a"}
    string_value = '{"user":"a"}'
    body = json.dumps(
        {
            "records": [
                {"value": object_value},
                {"value": object_value},
                {"value": string_value},
                {},
            ]
        }
    )
    audit_df = envelopes.audit_requests(posted([body, "{"], copies=3))
    assert collect_sorted(audit_df, "status", "records", "accepted", "copies") == [
        ("malformed", 0, 0, 3),
        ("ok", 4, 2, 3),
    ]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_unnest_matches_specification_after_json_normalization(request, spark, dataset):
    def normalize_json(records):
        messages = records["message"].to_pylist()
        normalized = [
            text and json.dumps(json.loads(text), sort_keys=True) for text in messages
        ]
        return records.drop_columns("message").append_column("message", [normalized])

    data_dir = request.getfixturevalue(dataset)
    assert_same_rows(
        normalize_json(bridge.envelope_unnest(spark, data_dir).toArrow()),
        normalize_json(run_sql(load_specification("envelope_records"), data_dir)),
    )


def test_unnest_preserves_numbers_that_overflow_double(posted):
    body = '{"records":[{"value":1e400},{"value":-1e400}]}'
    unnested = collect_sorted(
        envelopes.unnest_envelopes(posted([body])), "value_type", "message"
    )
    assert unnested == [("number", "-1e400"), ("number", "1e400")]
