"""Small synthetic test tables with a high proportion of edge cases.

Timestamps fall on or near window, hour and day boundaries. The data includes duplicate rows, null
labels, dangling references, malformed text, and a hot key that holds a third of each table.
"""

import json
from random import Random

from tallyweir.sources import tables
from tests.support import (
    DAY_S,
    HOUR_S,
    timestamp_at,
    epoch_millis,
    make_payload,
    status,
)

_USERS = ["busy"] * 4 + ["ada", "Ada", "ada ", "", 'say "hi"\\', "tab\t\x1f", "é", "é"]
_COUNTERS = [0, 1, 2, 7, -3, 2**31 - 1, 2**31 - 1, -(2**31)]
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b'{"user":"ada",',
    b"[1]",
    b'{"user":"ada","counter":1,}',
    b'{"user":"\xff\xe2\x82","counter":" +4 "}',
    b'{"user":7,"counter":-2.9} and more',
    b'{"user":true,"counter":""}',
    b'{"counter":1,"user":"ada","counter":"5"}',
    b'{"user":"ada","counter":"x"}',
    b'{"user":["ada"],"counter":1}',
    b'{"user":"ada","counter":2147483648}',
    b'{"user":null}',
    b"{}",
    b'{"USER":"ada","Counter":3}',
    b'{"user":"ada","User":"late","counter":3,"extra":{"a":null}}',
    b'{"usr":"ada","counter":3}',
    '{"User":"é","é":1,"è":{"a":1,"a":2},"\\u00e9":null,"":[]} tail'.encode(),
    b'{"User":"ada","counter":false}',
    b'{"user":"ada","unit":7,"source":"app","meta":{"retry":true,"tags":["a",null,1]}}',
    b'{"user":"ada","counter":"9223372036854775807","meta":1,"meta":{"tags":[]}}',
    b'{"user":[],"meta":{"retry":false,"Tags":[]}}',
    b'{"user":"ada","meta":{"retry":"true"}}',
    b'{"meta":{"tags":[{"other":1}]}}',
]
_EDGE_CASE_BODIES = [
    None,
    "",
    '{"records":[{"value":',
    '{"records":[]}',
    '{"records":[]} {}',
    '{"records":[{"value":{"user":"ada"}},3]}',
    '{"records":{"value":1}}',
    '{"Records":[{}]}',
    "[]",
    '{"records":1,"records":[{},{"key":5,"value":null},{"value":"{\\"user\\":\\"ada\\"}"}]}',
    '{"records":[{"value":{}}],"records":[{"key":"k","key":null,"value":1,"value":null}]}',
    '{"records":[{"key":"é","value":[1]},{"value":true},{"value":1,"value":{"user":"ada"}}]}',
]
_TEXTS = [
    None,
    "INVALID",
    "INVALID",
    "invalid",
    " INVALID\t",
    "ınvalid",
    "",
    " ",
    "a\nb\n",
]
_TEXTS += ["a\rb", "it's %s {}", "é", "ok", "ok", "ok"]
_TEXTS += [
    "é\n;999999999;0.01",
    ";0;1.00",
    "a;7;0.07",
    "a;1;0.00",
    "a;1;1.5",
    "a;1;1.50\n",
]
_ERRORS = [
    "app.Boom: made up\n\tat somewhere",
    "app.Boom",
    "app.Lost\n",
    "no class here",
    None,
]
_RUN_IDS = [f"{number * 0x9E3779B1 % 2**32:08x}" for number in range(1, 61)]
_DEPLOYMENTS = ["east", "east", "west", "West"]


def build() -> dict[tables.InputTable, list[tuple]]:
    rng = Random(20250106)
    rows_by_table = {
        tables.TOPIC_MESSAGES: _generate_messages(rng),
        tables.BRIDGE_REQUESTS: _add_duplicates(rng, _generate_requests(rng)),
        tables.CONSUMER_COMMITS: _add_duplicates(rng, _generate_commits(rng)),
        tables.INPUT_RECORDS: _generate_records(rng),
        tables.RUN_SUBMISSIONS: _generate_submissions(rng),
        tables.RUN_STATUSES: _add_duplicates(rng, _generate_statuses(rng)),
        tables.METRIC_SAMPLES: _add_duplicates(rng, _samples(rng)),
        tables.SINK_OBJECTS: _generate_objects(rng),
        tables.TASK_LOGS: _add_duplicates(rng, _generate_log_lines(rng)),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _random_time(
    rng: Random, anchors=(0, HOUR_S, DAY_S, 2 * DAY_S, 7 * DAY_S, 8 * DAY_S)
) -> float:
    offset = rng.choice([0, 0, 0, 2.5, 5, 7.5, 15, 60, 65, 120, 300, 600, 1800])
    jitter = rng.choice([0, 0, 0, 0, 1e-6, -1e-6, 0.0015])
    return round(rng.choice(anchors) + rng.choice([1, -1]) * offset + jitter, 6)


def _random_time_near_midnight(rng: Random) -> float:
    return _random_time(rng, anchors=(DAY_S, DAY_S, DAY_S + HOUR_S))


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    next_offset = {0: 999_900, 1: 999_900, 2: 2**33, 7: 0}
    for _ in range(900):
        arrived_at = _random_time(rng)
        if rows and rng.random() < 0.25:
            _, _, first_arrived_at, sent_at, key, payload = rng.choice(rows[-20:])
            arrived_at = first_arrived_at + rng.choice([0, 1, 600, 600.000001])
        else:
            user = rng.choice(_USERS)
            payload = make_payload(user, rng.choice(_COUNTERS))
            if rng.random() < 0.3:
                payload = rng.choice(_EDGE_CASE_PAYLOADS)
            key = rng.choice([user, user, None])
            lag = rng.choice(
                [0, 0, 1, 60, 65, -60, -60.000001, 3 * DAY_S, 56 * 365 * DAY_S]
            )
            sent_at = rng.choice([arrived_at - lag] * 5 + [None])
        partition = rng.choice([0, 0, 0, 1, 1, 2] if len(rows) > 2 else [7])
        rows.append(
            (next_offset[partition], partition, arrived_at, sent_at, key, payload)
        )
        next_offset[partition] += rng.choice([1] * 20 + [2, 3_000_000])
    return rows


def _generate_requests(rng: Random) -> list[tuple]:
    def make_envelope() -> str:
        values = [
            {"user": rng.choice(_USERS), "counter": rng.choice([*_COUNTERS, "2", "x"])}
            for _ in range(rng.randint(1, 6))
        ]
        return json.dumps(
            {"records": [{"key": "k", "value": value} for value in values * 2]}
        )

    bodies = _EDGE_CASE_BODIES * 2 + [make_envelope() for _ in range(60)]
    topics = ["counters"] * 5 + ["Counters"]
    return [
        (i, _random_time(rng), rng.choice(topics), body)
        for i, body in enumerate(bodies)
    ]


def _generate_commits(rng: Random) -> list[tuple]:
    offsets = [None, 0, 999_900, 999_950, 4_000_000, 30_000_000, 2**33 + 5, 2**40]
    return [
        (rng.choice([0, 0, 1, 2, 7, 9]), rng.choice("aab"), _random_time(rng), offset)
        for offset in offsets * 12
    ]


def _generate_records(rng: Random) -> list[tuple]:
    run_ids = _RUN_IDS[:1] * 20 + _RUN_IDS[1:40] + ["unknown"]
    rows = []
    for record_id in range(300):
        task = rng.choice(run_ids), rng.randrange(2)
        rows.append(
            (record_id, *task, _random_time_near_midnight(rng), rng.choice(_TEXTS))
        )
    return rows


def _generate_submissions(rng: Random) -> list[tuple]:
    parent_ids = [None, "unknown", _RUN_IDS[0]]
    rerun_of = {
        run_id: rng.choice([*parent_ids, _RUN_IDS[i], None])
        for i, run_id in enumerate(_RUN_IDS[1:])
    }
    # Add a long chain, a cycle with a run leading into it, and a self-reference.
    rerun_of |= dict(zip(_RUN_IDS[41:53], _RUN_IDS[40:]))
    rerun_of |= {
        _RUN_IDS[54]: _RUN_IDS[55],
        _RUN_IDS[55]: _RUN_IDS[54],
        _RUN_IDS[56]: _RUN_IDS[55],
    }
    rerun_of |= {_RUN_IDS[57]: _RUN_IDS[57]}
    return [
        (
            run_id,
            f"resource-{run_id}",
            rng.choice(_DEPLOYMENTS),
            round(_random_time_near_midnight(rng)),
            rng.choice(["cron", "cron", "cron", "manual", None]),
            rng.choice([None, -1, 0, 1, 2, 3]),
            rng.choice(["2.3.0", "2.3.0", "2.4.1-rc", None]),
            rerun_of.get(run_id),
        )
        for run_id in _RUN_IDS
    ]


def _generate_statuses(rng: Random) -> list[tuple]:
    states = ["CREATED", "RUNNING", "RUNNING", "RESTARTING", "running", None]
    final_states = ["FAILED"] * 4 + ["FINISHED"] * 4 + ["CANCELED", "RUNNING", None]
    rows, version = [], 999_990
    for run_id in [*_RUN_IDS[:-2], "unknown"]:
        transitions = rng.choices(
            states, k=90 if run_id == _RUN_IDS[0] else rng.randrange(4)
        )
        for state in [*transitions, rng.choice(final_states)]:
            version += rng.choice([1, 1, 1, 400_000])
            started_at, updated_at = sorted(
                _random_time_near_midnight(rng) for _ in range(2)
            )
            started_at = rng.choice(
                [started_at] * 8 + ["-1", None, epoch_millis(updated_at + 1)]
            )
            updated_at = rng.choice([updated_at] * 8 + ["", "1" * 14])
            error = rng.choice(_ERRORS) if state == "FAILED" else None
            row = status(
                version,
                run_id,
                _random_time_near_midnight(rng),
                state,
                started_at,
                updated_at,
                error,
            )
            row[3]["checkpoint_path"] = rng.choice([None, f"chk-{version}"])
            row[3]["savepoint_history"] = rng.choice(
                [None, [], ["first", f"save-{version}"]]
            )
            rows.append(
                row if state or rng.random() < 0.5 else (*row[:3], None, "lost")
            )
    return rows


def _samples(rng: Random) -> list[tuple]:
    metrics = [
        "error_counter",
        "error_counter",
        "success_counter",
        "num_running_jobs",
        "other",
    ]
    labels = [("east", _RUN_IDS[0], 0)] * 4 + [
        ("east", None, None),
        ("west", _RUN_IDS[0], 0),
    ]
    labels += [
        ("east", _RUN_IDS[1], 1),
        ("east", _RUN_IDS[2], None),
        ("west", "unknown", 0),
    ]
    values = {
        (
            rng.choice(metrics),
            *rng.choice(labels),
            _random_time_near_midnight(rng),
        ): value
        for value in [0, 0, 1, 1, 2, 5, 9, None] * 60
    }
    return [(*sample_key, value) for sample_key, value in values.items()]


def _generate_objects(rng: Random) -> list[tuple]:
    folders = [
        "data/2025-01-06--00",
        "data/2025-01-06--00",
        "errors/2025-01-06--00",
        "data/007",
    ]
    folders += ["errors/a b%2F=c", "Data/x", "data", "data/x/y", "data/empty"]
    lines = [
        "Processed: a",
        "Processed: Processed: ",
        "Invalid Row: null",
        "",
        "a\rb",
        "é",
    ]
    rows = []
    for i in range(70):
        folder = rng.choice(folders)
        file_prefix = rng.choice(["part-", "part-", "part-", ".part-", "_SUCCESS"])
        text = "\n".join(rng.choices(lines, k=rng.randrange(5))) + rng.choice(
            ["", "\n"]
        )
        modified_at = rng.choice([10, 20, 20, HOUR_S])
        rows.append(
            (
                f"{folder}/{file_prefix}{i}",
                modified_at,
                "" if "empty" in folder else text,
            )
        )
    return rows


def _generate_log_lines(rng: Random) -> list[tuple]:
    publish_prefix = "Sending aggregated Request: "
    messages = [
        publish_prefix + '{"user":"ada","total":8}',
        publish_prefix + '{"user":"a\\"\\u00e9","total":-2147483648,"more":1} tail',
        publish_prefix + '{"user":"ada","total":1.0}',
        publish_prefix + '{"user":7,"total":1}',
        publish_prefix + '{"user":"ada","total":9223372036854775808}',
        publish_prefix + '{"user":"ada","tot',
        " " + publish_prefix + '{"user":"ada","total":8}',
        "Row 'it's' processed successfully",
        "Row '' processed successfully",
        "Processing Row 'INVALID' failed",
        "Row 'cut",
        "",
        "  padded [] - twice \r",
    ]
    non_header_lines = [
        "",
        "\tat made.up.Frame(Frame.java:1)",
        "2025-02-30 00:00:00,000 INFO a [] - b",
    ]
    non_header_lines += [
        "2025-01-06 00:00:00,000 info a [] - b",
        "2025-01-06 00:00:00,000 INFO a []",
    ]
    non_header_lines += ["off' processed successfully"]
    rows = []
    for pod, line_count in (("busy", 150), ("quiet", 40), ("tiny", 1)):
        line_no = 99_950
        for _ in range(line_count):
            line_no += rng.choice([1] * 30 + [2, 250_000])
            timestamp = (
                f"{timestamp_at(_random_time(rng, (0, HOUR_S))):%Y-%m-%d %H:%M:%S,%f}"[
                    :-3
                ]
            )
            level = rng.choice(["INFO ", "ERROR"])
            header = f"{timestamp} {level} app.Worker   [] - {rng.choice(messages)}"
            rows.append(
                (
                    pod,
                    line_no,
                    rng.choice([header, header, rng.choice(non_header_lines)]),
                )
            )
    return rows
