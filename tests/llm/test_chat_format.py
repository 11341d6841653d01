"""Tests for chat event resolution and formatting. All turns and events are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallyweir.llm.chat_events import EVENT_SCHEMA, EVENT_KINDS, resolve_final_messages
from tallyweir.llm.chat_format import ChatTemplate, build_chat_report, format_chats
from tests.llm.corpus import LONG_TEXT, collect_as_dict
from tests.support import get_physical_plan, collect_sorted

REPORT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
TEXT_FRAGMENTS = [
    *ChatTemplate().controls,
    *"< [ \\ /s> |end|> INST] 😀 $0".split(),
    "ok ",
    "\n",
]


def replay_events(events: list[tuple]) -> list[tuple]:
    """Apply events in sequence order and return each message's ``(conv_id, turn, role, text)``."""
    texts, roles = defaultdict(str), defaultdict(str)
    for *key, _, kind, role, text, start, length in sorted(
        set(events), key=lambda event: event[3]
    ):
        key, text = tuple(key), text or ""
        current, roles[key] = texts[key], roles[key] if role is None else role
        if kind in ("message", "regenerate", "delete"):
            texts[key] = None if kind == "delete" else text
        elif current is not None and kind == "delta":
            texts[key] = current + text
        elif current is not None:
            start = max(start or 0, 0)
            suffix = "" if length is None else current[start + max(length, 0) :]
            texts[key] = current[:start] + text + suffix
    return [
        (*key[:2], roles[key], text) for key, text in texts.items() if text is not None
    ]


def brute_force_report(turns: list[tuple]) -> dict[int, tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    report = {}
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        report[conv_id] = (
            len(rows),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
    return report


def generate_event_log(seed: int, size: int) -> list[tuple]:
    rng, events = random.Random(seed), []
    for seq in range(size):
        events.append(
            (
                max(0, rng.randrange(-15, 30)),
                rng.choice([None, -1, *range(6)]),
                rng.randrange(2),
                seq,
                rng.choices(EVENT_KINDS, [2, 8, 3, 1, 1])[0],
                rng.choice([None, "user", "assistant", "assistant", "tool\n<|text|>"]),
                rng.choice(
                    [
                        None,
                        *["".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in range(5)],
                    ]
                ),
                rng.choice([None, -2, 0, 3, 20, 2**31 - 1]),
                rng.choice([None, -1, 0, 2, 2**31 - 1]),
            )
        )
    return rng.sample(events * 2, 2 * size)[: size * 3 // 2]


def make_message_event(conv_id, turn, role, text) -> tuple:
    return conv_id, turn, 0, 0, "message", role, text, None, None


def test_applies_deltas_edits_regenerations_and_deletions_in_order(table):
    events = [
        make_message_event(1, 0, "user", "What is 2+3?"),
        (1, 1, 0, 1, "message", "assistant", "It is", None, None),
        (1, 1, 0, 2, "delta", None, " 5.", None, None),
        (1, 0, 0, 3, "edit", None, "4", 10, 1),
        (1, 1, 0, 4, "regenerate", None, None, None, None),
        (1, 1, 0, 5, "delta", None, "Si", None, None),
        (1, 1, 0, 6, "delta", None, "x.", None, None),
        (1, 2, 0, 7, "message", "user", "Oops", None, None),
        (1, 2, 0, 8, "delete", None, None, None, None),
        (1, 2, 0, 9, "delta", None, "!", None, None),
    ]
    chat = format_chats(table(EVENT_SCHEMA, events[::-1] + events[4:7])).first()
    assert chat.formatted == (
        "<|turn|>user<|text|>What is 2+4?<|end|><|turn|>assistant<|text|>Six.<|end|>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["Six."]


def test_resolved_messages_match_sequential_replay(table):
    events = generate_event_log(seed=0, size=3000)
    messages = (
        resolve_final_messages(table(EVENT_SCHEMA, events))
        .drop("part", "message_id")
        .collect()
    )
    assert sorted(map(tuple, messages), key=repr) == sorted(
        replay_events(events), key=repr
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_formatted_chats_round_trip(table, turns_per_part):
    events = [
        event
        for event in generate_event_log(seed=1, size=2000)
        if event[0] % 2 or event[1] in range(6)
    ]
    chats = format_chats(table(EVENT_SCHEMA, events), turns_per_part=turns_per_part)
    assert collect_as_dict(
        build_chat_report(chats), *REPORT_COLUMNS
    ) == brute_force_report(replay_events(events))


def test_control_strings_are_escaped_reversibly(table):
    template, rng = ChatTemplate(), random.Random(2)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=6)) for _ in range(3000)] + [
        r"C:\new [a\b] <i>"
    ]
    df = table("text string", [(text,) for text in texts])
    df = df.select("text", template.escape("text").alias("escaped"))
    rows = df.withColumn("restored", template.unescape("escaped")).collect()
    assert (
        all(row.restored == row.text for row in rows) and rows[-1].escaped == texts[-1]
    )
    assert not [
        row for row in rows for control in template.controls if control in row.escaped
    ]


def test_custom_template_sets_delimiters_and_loss_roles(table):
    template = ChatTemplate("[+", "]:", "$.", reserved=(), learned_roles=("user",))
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))
    chats = format_chats(
        table(EVENT_SCHEMA, [make_message_event(1, 0, "user", "5$. <s>")]), template
    )
    assert chats.first().formatted == r"[+user]:5$\. <s>$."
    assert (
        chats.select(template.learned_text("formatted", "loss_spans")).first()[0]
        == "5$. <s>"
    )


def test_splits_long_conversations_and_concatenates_streamed_deltas(table):
    events = [
        make_message_event(1, turn, "assistant", f"turn {turn}") for turn in range(1000)
    ]
    events += [
        (2, 0, 0, seq, "delta", "assistant", "token ", None, None)
        for seq in range(100_000)
    ]
    chats = format_chats(table(EVENT_SCHEMA, events))
    sizes = chats.selectExpr("conv_id", "part", "is_whole", "size(loss_spans)")
    assert collect_sorted(sizes) == [(1, n, False, 256) for n in range(3)] + [
        (1, 3, False, 232),
        (2, 0, True, 1),
    ]
    assert (
        collect_as_dict(build_chat_report(chats), "conv_id", "loss_chars")[2] == 600_000
    )


def test_plan_shuffles_texts_once_and_has_no_python_udfs(table):
    plan = get_physical_plan(
        format_chats(table(EVENT_SCHEMA, [make_message_event(1, 0, "user", "hi")]))
    )
    formatting_plan = plan[: plan.index("FileScan")]
    assert formatting_plan.count("Exchange") == 1 and "Python" not in plan


def test_edge_case_rows(table):
    events = [
        make_message_event(1, None, None, None),
        make_message_event(2, 2**62, "assistant", LONG_TEXT),
        make_message_event(None, 0, "user", "belongs nowhere"),
        (3, 0, None, None, "delta", "user", "never opened", None, None),
        (4, 0, 0, 0, "typing", "user", "unknown kind", None, None),
        (5, 0, 0, 7, "delta", "user", "b", None, None),
        (5, 0, 0, 7, "delta", "user", "a", None, None),
    ]
    conflicting_columns = (
        "part events cuts head body end turns formatted is_whole".split()
    )
    events_df = table(EVENT_SCHEMA, events).selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in conflicting_columns]
    )
    expected = [
        (1, 0, "", ""),
        (2, 0, "assistant", LONG_TEXT),
        (3, 0, "user", "never opened"),
    ]
    expected = brute_force_report([*expected, (5, 0, "user", "ab")])
    assert (
        collect_as_dict(build_chat_report(format_chats(events_df)), *REPORT_COLUMNS)
        == expected
    )
    assert build_chat_report(format_chats(table(EVENT_SCHEMA, []))).collect() == []
