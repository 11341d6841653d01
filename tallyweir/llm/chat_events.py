"""Reconstruct final messages from a chat service's event log, using only built-in Spark functions.

Each event identifies its message by ``conv_id``, ``turn`` and ``message_id``, and has a sequence
number ``seq`` within its conversation's log. Its ``kind`` determines the operation::

    message      creates the message with a ``role`` and initial ``text``
    delta        appends ``text``, as in a streamed response
    edit         replaces ``length`` code points at the 0-based offset ``start`` with ``text``
    regenerate   replaces the entire message content with ``text``
    delete       deletes the message until it is created or regenerated again
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.time import floor_div
from tallyweir.llm.texts import sanitize_text

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
MESSAGE, DELTA, EDIT, REGENERATE, DELETE = EVENT_KINDS

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, "
    "text string, start int, length int"
)
PART_KEY_COLUMNS = ("conv_id", "part")
TURNS_PER_PART = 256

# Apply one fold step to the text. An edit's null start means offset 0; null length, to the end.
_APPLY_STEP_SQL = f"""
    CASE
        WHEN step.kind IN ('{MESSAGE}', '{REGENERATE}') THEN step.text
        WHEN step.kind = '{DELTA}' THEN held || step.text
        WHEN step.kind = '{EDIT}' THEN concat(
            left(held, greatest(step.start, 0)),
            step.text,
            coalesce(substring(held, try_add(try_add(greatest(step.start, 0), 1), step.length)), '')
        )
    END"""
# Concatenate the deltas after each event at once, so the cost stays linear in the streamed text.
_STEPS_SQL = """
    transform(cuts, (cut, n) -> (
        events[cut].kind AS kind,
        events[cut].text AS text,
        events[cut].start AS start,
        if(events[cut].length < 0, 0, events[cut].length) AS length,
        array_join(
            slice(events, cut + 2, coalesce(get(cuts, n + 1), size(events)) - cut - 1).text, ''
        ) AS streamed
    ))"""


def assign_conversation_parts(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the valid events, each assigned to a ``part`` of its conversation.

    A part is a range of turns, which prevents very long conversations from skewing a single task.
    Events with a null ``conv_id`` or an unknown kind are dropped, and null turns form the last part.
    """
    part = F.coalesce(
        floor_div(F.col("turn").cast("bigint"), turns_per_part), F.lit(2**63 - 1)
    )
    return events.where(
        F.col("conv_id").isNotNull() & F.col("kind").isin(*EVENT_KINDS)
    ).select(
        "conv_id",
        part.alias("part"),
        *["turn", "message_id", "seq", "kind", "role"],
        sanitize_text("text").alias("text"),
        *[F.col(name).cast("int") for name in ("start", "length")],
    )


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per non-deleted message, with its ``part``, ``turn``, ``role`` and ``text``.

    Events may be in any order and are deduplicated. Events with a null ``seq`` sort first, and ties
    are broken by content. A message with no ``message`` event starts empty. The role is the last
    non-null one, or an empty string if there is none. The result stays partitioned by conversation
    and part, so rendering it needs no further shuffle.
    """
    event = F.struct("seq", "kind", "role", "text", "start", "length")
    step_starts_sql = f"filter(sequence(0, size(events) - 1), n -> n = 0 OR events[n].kind <> '{DELTA}')"
    fold_sql = f"aggregate({_STEPS_SQL}, '', (held, step) -> {_APPLY_STEP_SQL} || step.streamed)"
    # The generator blocks pushdown of the filter on text, which would evaluate the fold twice.
    text_sql = f"explode(array({fold_sql}))"
    role_sql = (
        "make_valid_utf8(coalesce(try_element_at(array_compact(events.role), -1), ''))"
    )
    return (
        assign_conversation_parts(events, turns_per_part)
        .repartition(*PART_KEY_COLUMNS)
        .groupBy(*PART_KEY_COLUMNS, "turn", "message_id")
        .agg(F.sort_array(F.collect_set(event)).alias("events"))
        .withColumn("cuts", F.expr(step_starts_sql))
        .selectExpr(
            *PART_KEY_COLUMNS,
            "turn",
            "message_id",
            f"{role_sql} AS role",
            f"{text_sql} AS text",
        )
        .where("text IS NOT NULL")
    )
