"""Tests for message decoding. All malformed payloads are synthetic."""

import json
import math
import re
import time
from decimal import Decimal
from random import Random

import pytest

from tallyweir.functions.text import decode_utf8
from tallyweir.operators import decode
from tallyweir.sources.tables import TOPIC_MESSAGES
from tests.support import make_messages, collect_sorted

CASES = [
    (b'{"user":"a","counter":2}', "ok", "a", 2),
    (b'{"user":"a","counter":"2"}', "ok", "a", 2),
    (b'{"counter": -3, "user": "a"}', "ok", "a", -3),
    (b'{"user":"a","counter":" +02\\t"}', "ok", "a", 2),
    (b'{"user":"a"}', "ok", "a", 0),
    (b'{"user":"a","counter":null}', "ok", "a", 0),
    (b'{"user":"a","counter":" "}', "ok", "a", 0),
    (b'{"user":"a","counter":2.9}', "ok", "a", 2),
    (b'{"user":"a","counter":-2.9}', "ok", "a", -2),
    (b'{"user":"a","counter":1e2}', "ok", "a", 100),
    (b'{"user":"a","counter":-2147483648}', "ok", "a", -(2**31)),
    (b'{"user":"a","counter":2147483647.9}', "ok", "a", 2**31 - 1),
    (b'{"user":"a","counter":0.' + b"9" * 41 + b"}", "ok", "a", 0),
    (b'{"user":"a","counter":7.' + b"1" * 1100 + b"}", "ok", "a", 7),
    (b'{"user":"a","counter":2.147483647999999999e9}', "ok", "a", 2**31 - 1),
    (b'{"user":"0.' + b"9" * 41 + b'","counter":1.0}', "ok", "0." + "9" * 41, 1),
    (b'{"user":"\\ud800"}', "ok", "�", 0),
    (b'{"user":"\\ud83e\\udd8a\\\\ud800\\udc00?"}', "ok", "🦊\\ud800�?", 0),
    (b'{"user":7,"counter":1}', "ok", "7", 1),
    (b'{"user":' + b"9" * 45 + b"}", "ok", "9" * 45, 0),
    (b'{"user":false,"counter":1}', "ok", "false", 1),
    (b'{"user":"","counter":1}', "ok", "", 1),
    (b'{"user":"\\u00e9\\"\\n","counter":1}', "ok", 'é"\n', 1),
    ('{ "user":"é🦊"}'.encode(), "ok", "é🦊", 0),
    (b'{"user":"a","user":"b"}', "ok", "b", 0),
    (b'{"user":{"user":"a"},"user":"b"}', "ok", "b", 0),
    (b'{"user":":,}","counter":1}', "ok", ":,}", 1),
    (b'{"user":"a\xff\xe2\x82","counter":1}', "ok", "a\ufffd\ufffd", 1),
    (b'{"\\u0075ser":"a"}', "ok", "a", 0),
    (b'{"user":"a","counter":"x","counter":5}', "ok", "a", 5),
    (b' {"user":"a","counter":1} junk', "ok", "a", 1),
    (b'{"user":"a","counter":"2.9"}', "bad_type", None, None),
    (b'{"user":"a","counter":"2\\u00a0"}', "bad_type", None, None),
    (b'{"user":"a","counter":"\\u0662"}', "bad_type", None, None),
    (b'{"user":"a","counter":true}', "bad_type", None, None),
    (b'{"user":"a","counter":[1]}', "bad_type", None, None),
    (b'{"user":"a","counter":2147483648}', "bad_type", None, None),
    (b'{"user":"a","counter":"-2147483649"}', "bad_type", None, None),
    (b'{"user":"a","counter":1e400}', "bad_type", None, None),
    (b'{"user":{"n":1},"counter":1}', "bad_type", None, None),
    (b'{"counter":"x"}', "bad_type", None, None),
    (b'{"user":"a","counter":1,"x":null}', "unknown_field", None, None),
    (b'{"User":"a","counter":"x"}', "unknown_field", None, None),
    (b'{"user":"a","' + b"n\\n" * 30_000 + b'" :1}', "unknown_field", None, None),
    (b'{"user":{"' + b"n" * 60_000 + b'":1}}', "bad_type", None, None),
    (b'{"user":"a","' + b"n" * 60_000 + b'\\x":1}', "malformed", None, None),
    (b'{"user": "' + b"n" * 60_000 + b'"}', "ok", "n" * 60_000, 0),
    (b'{"counter":1,"user": -' + b"8" * 1100 + b" }", "ok", "-" + "8" * 1100, 1),
    (b'{"user":":' + b"8" * 1100 + b',"}', "ok", ":" + "8" * 1100 + ",", 0),
    (b'{"user":"a","counter":' + b"8" * 1100 + b"}", "bad_type", None, None),
    (b'{"x":[' + b"8" * 1100 + b"," + b"8" * 1100 + b"]}", "unknown_field", None, None),
    (b'{"user":0' + b"8" * 1100 + b"}", "malformed", None, None),
    (b'{"user":"a", ' + b"8" * 1100 + b":1}", "malformed", None, None),
    (b'{"counter":1}', "null_key", None, None),
    (b'{"user":"a","user":null}', "null_key", None, None),
    (b"{}", "null_key", None, None),
    (b'{"user":"a",', "malformed", None, None),
    (b'{"user":"a",}', "malformed", None, None),
    (b"{'user':'a'}", "malformed", None, None),
    (b'{"user":"a","counter":NaN}', "malformed", None, None),
    (b'{"user":"a","counter":01}', "malformed", None, None),
    (b'{"user":"a\tb","counter":1}', "malformed", None, None),
    (b'\xef\xbb\xbf{"user":"a"}', "malformed", None, None),
    (b'[{"user":"a"}]', "malformed", None, None),
    (b'"{}"', "malformed", None, None),
    (b"null", "malformed", None, None),
    (b"", "malformed", None, None),
    (None, "malformed", None, None),
]


@pytest.fixture
def topic(table):
    return lambda payloads: table(
        TOPIC_MESSAGES, make_messages(*[(0, raw) for raw in payloads])
    )


def collect_outcomes(topic, payloads):
    decoded_df = decode.decode_messages(topic(payloads))
    rows = collect_sorted(decoded_df, "offset_no", "reason", "user_name", "counter")
    return [(payloads[offset], *outcome) for offset, *outcome in rows]


def test_decodes_payloads_to_expected_outcomes(topic):
    assert collect_outcomes(topic, [payload for payload, *_ in CASES]) == CASES


def decode_in_python(payload: bytes) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    parser = json.JSONDecoder(parse_float=Decimal, parse_constant=reject_constant)
    try:
        fields, _ = parser.raw_decode(
            payload.decode(errors="replace").lstrip(" \t\r\n")
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "malformed", None, None
    if fields.keys() - {"user", "counter"}:
        return "unknown_field", None, None

    user = fields.get("user")
    counter = fields.get("counter")
    if isinstance(counter, str) and re.fullmatch(
        r"\s*([+-]?\d+)?\s*", counter, re.ASCII
    ):
        counter = int(counter.strip() or 0)
    counter = 0 if counter is None else counter
    is_valid_counter = (
        type(counter) in (int, Decimal) and -(2**31) - 1 < counter < 2**31
    )
    if isinstance(user, (dict, list)) or not is_valid_counter:
        return "bad_type", None, None
    if user is None:
        return "null_key", None, None
    name = json.dumps(user) if isinstance(user, bool) else str(user)
    return "ok", re.sub(r"[\ud800-\udfff]", "\ufffd", name), math.trunc(counter)


def test_fuzzed_payloads_match_reference_parser(topic):
    rng = Random(1)
    seeds = [payload for payload, *_ in CASES if payload and b"u00" not in payload]
    seeds += [
        b'{"user":"ada","counter":1234567890}',
        b'{"counter":"-12","user":"ada"}',
    ] * 15
    mutations = [
        b"",
        b"",
        *[bytes([byte]) for byte in b' \n"\\,:{}[]-+019a\x00\x7f\xc3'],
    ]
    payloads = []
    for _ in range(5000):
        payload = rng.choice(seeds)
        index = rng.randrange(len(payload))
        payload = (
            payload[:index]
            + rng.choice(mutations)
            + payload[index + rng.randrange(2) :]
        )
        payloads.append(payload)
    assert collect_outcomes(topic, payloads) == [
        (raw, *decode_in_python(raw)) for raw in payloads
    ]


def test_invalid_utf8_replacement_follows_unicode_standard(topic):
    rng = Random(7)
    boundary_bytes = bytes.fromhex(
        "00 41 7f 80 8f 90 9f a0 bf c0 c1 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5000)
    ]
    text_df = topic(payloads).select("offset_no", decode_utf8("payload"))
    assert collect_sorted(text_df) == list(
        enumerate(raw.decode(errors="replace") for raw in payloads)
    )


def test_handles_large_and_deeply_nested_payloads(topic):
    name = "n🦊" * 150_000
    payloads = [f'{{"user":"{name}\\n"}}'.encode(), b'{"user":' + b"[" * 50_000]
    assert [outcome[1:3] for outcome in collect_outcomes(topic, payloads)] == [
        ("ok", name + "\n"),
        ("malformed", None),
    ]


def test_unterminated_string_is_scanned_in_linear_time(topic):
    double_encoded = json.dumps({"user": json.dumps([{"user": "a"}] * 60_000)}).encode()
    payloads = [
        b'{"user":"' + b'\\"' * 500_000,
        double_encoded[:-2],
        double_encoded[:-5],
    ]
    collect_outcomes(topic, [b"{"])
    start_time = time.monotonic()
    assert {outcome[1] for outcome in collect_outcomes(topic, payloads)} == {
        "malformed"
    }
    # Rescanning to the end from every escaped quote is quadratic and would take hours.
    assert time.monotonic() - start_time < 20


def test_accepts_unpaired_surrogate_in_user_name(topic):
    payloads = [b'{"user":"a\\ud83e"}', b'{"user":"a\\ud83ex"}', b'{"user":"a\\udd8a"}']
    assert {
        (reason, user[0]) for _, reason, user, _ in collect_outcomes(topic, payloads)
    } == {("ok", "a")}


def test_rejects_preserve_raw_text_and_payload_size(topic):
    rejects_df = decode.get_rejected_messages(
        topic([b'{"user":"a"}', b" \xff\xf0\x9f", b"", None])
    )
    assert collect_sorted(
        decode.format_rejects(rejects_df), "offset_no", "raw_text", "payload_bytes"
    ) == [
        (1, " \ufffd\ufffd", 4),
        (2, "", 0),
        (3, None, None),
    ]


def test_recovery_only_relaxes_field_name_validation(topic):
    payloads = [
        b'{"USER":"a","Counter":"3","extra":1}',
        b'{"user":"first","User":"second","user":"last"}',
        b'{"user":"first","User":"last","counter":2.5}',
        b'{"\\u0055ser" :"\\"User\\": \xc3\xa9","inner":{"USER":"not this"}}',
        b'{"u\xc5\xbfer":"not ASCII"}',
        b'{"User":"a","counter":"x"}',
        b'{"counter":1}',
    ]
    recovered_df = decode.recover_misnamed_fields(
        decode.get_rejected_messages(topic(payloads))
    )
    assert collect_sorted(recovered_df, "offset_no", "user_name", "counter") == [
        (0, "a", 3),
        (1, "last", 0),
        (2, "last", 2),
        (3, '"User": é', 0),
    ]


def test_supports_custom_field_names(topic):
    payloads = [b'{"id":"a","n-1":2}', b'{ "n-1":"3.5" }', b'{"id":7}', b'{"user":"a"}']
    decoded_df = decode.decode_messages(
        topic(payloads), fields=decode.EventFields("id", "n-1")
    )
    assert collect_sorted(
        decoded_df, "offset_no", "reason", "user_name", "counter"
    ) == [
        (0, "ok", "a", 2),
        (1, "bad_type", None, None),
        (2, "ok", "7", 0),
        (3, "unknown_field", None, None),
    ]


@pytest.mark.parametrize("names", [("a", "a"), ("a'", "b"), ("a", "")])
def test_rejects_invalid_or_duplicate_field_names(names):
    with pytest.raises(ValueError):
        decode.EventFields(*names)
