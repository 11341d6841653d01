"""Render conversations as training text with a loss mask, and parse that text back into turns.

Uses only built-in Spark functions. The event log is shuffled once, by conversation and part;
resolving, ordering and concatenating the turns all reuse that partitioning.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm.chat_events import (
    PART_KEY_COLUMNS,
    TURNS_PER_PART,
    resolve_final_messages,
    assign_conversation_parts,
)

# Strings that common tokenizers encode as control tokens.
COMMON_SPECIAL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Within a role or text, these markers and the ``reserved`` strings are escaped by inserting a
    backslash after their first character, even if already escaped: ``</s>`` becomes ``<\/s>``,
    which becomes ``<\\/s>``. Escaping is reversible and leaves all other backslashes unchanged.
    The loss mask covers the text of turns whose role is in ``learned_roles``.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: Sequence[str] = COMMON_SPECIAL_TOKENS
    learned_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        forbidden_chars = {token[:1] for token in self.controls} | {"\\"}
        has_overlap = any(
            forbidden_chars & set(token[1:]) or token[0] == "\\"
            for token in self.controls
            if token
        )
        has_prefix_conflict = any(
            token.startswith(other) for token, other in permutations(self.controls, 2)
        )
        markers = {self.turn_start, self.text_start, self.turn_end}
        if (
            has_overlap
            or has_prefix_conflict
            or len(markers) < 3
            or min(map(len, self.controls)) < 2
        ):
            raise ValueError(
                "Control strings must differ, have two characters or more and no backslash, and "
                "none may begin another or hold the first character of one further on"
            )

    @property
    def controls(self) -> list[str]:
        return sorted({self.turn_start, self.text_start, self.turn_end, *self.reserved})

    def escape(self, text: Column | str) -> Column:
        return F.regexp_replace(text, self._openers(r"\\*+"), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        return F.regexp_replace(text, "(" + self._openers(r"\\++") + r")\\", "$1")

    def turns(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of turns with the original ``role`` and ``text``."""

        def parse_turn(rendered_turn: Column) -> Column:
            header, text = (
                F.substring_index(rendered_turn, self.text_start, side)
                for side in (1, -1)
            )
            role = F.substring_index(header, self.turn_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def learned_text(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """Return the text covered by the loss mask, unescaped and joined without a separator."""

        def extract_span(span: Column) -> Column:
            start = span["start"].cast("int")
            end = span["end"].cast("int")
            return self.unescape(F.substr(formatted, start + 1, end - start))

        return F.array_join(F.transform(loss_spans, extract_span), "")

    def _openers(self, escape_pattern: str) -> str:
        """Build a regex that matches the first character of any control string.

        The character must be followed by ``escape_pattern`` and then the rest of that string.
        """
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        suffix_patterns = (
            f"(?<={re.escape(token[0])}){escape_pattern}{re.escape(token[1:])}"
            for token in self.controls
        )
        return f"[{first_chars}](?={'|'.join(suffix_patterns)})"


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Resolve a ``chat_events.EVENT_SCHEMA`` log to its final messages and render each part.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its ``loss_spans`` (code point offsets,
    end-exclusive) and ``is_whole``, which is true if the conversation has a single part.
    Concatenating the parts in order gives the full conversation.

    Messages are ordered by turn (nulls last), then by role and text, and are not deduplicated by
    content. An empty text is rendered as a normal turn. A conversation whose messages were all
    deleted produces no row. Other input columns are dropped.
    """
    header = F.concat(
        F.lit(template.turn_start), template.escape("role"), F.lit(template.text_start)
    )
    turn_end_length = len(template.turn_end)
    turn_window = Window.partitionBy(*PART_KEY_COLUMNS).orderBy("turn", "role", "text")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    text_end = (
        F.sum(F.length("head") + F.length("body") + turn_end_length).over(
            cumulative_window
        )
        - turn_end_length
    )
    turn_struct = F.struct(
        (F.col("end") - F.length("body")).alias("start"),
        "end",
        F.col("role").isin(*template.learned_roles).alias("is_learned"),
        F.concat("head", "body", F.lit(template.turn_end)).alias("written"),
    )
    rendered_df = (
        resolve_final_messages(events_df, turns_per_part)
        .withColumns({"head": header, "body": template.escape("text")})
        .withColumn("end", text_end)
        .groupBy(*PART_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .selectExpr(
            *PART_KEY_COLUMNS,
            "array_join(turns.written, '') AS formatted",
            "transform(filter(turns, it -> it.is_learned), it -> (it.start, it.end)) AS loss_spans",
        )
    )
    part_count = F.count("*").over(Window.partitionBy("conv_id"))
    parts_df = (
        assign_conversation_parts(events_df, turns_per_part)
        .select(*PART_KEY_COLUMNS)
        .distinct()
    )
    multipart_df = parts_df.withColumn("is_whole", part_count == 1).where(
        "NOT is_whole"
    )
    return rendered_df.join(multipart_df, list(PART_KEY_COLUMNS), "left").fillna(
        {"is_whole": True}
    )


def build_chat_report(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_chats` and return counts and digests per conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` hashes the text covered by the loss mask. Single-part conversations are hashed
    before aggregation. Digests of parts cannot be combined, so the text of a multi-part
    conversation has to be aggregated first and then hashed.
    """
    turn_lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    hash_inputs = {"turns": F.array_join(turn_lines, ""), "loss": F.col("loss")}

    def aggregate_digest(col_name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", col_name)))[
            col_name
        ]
        concatenated = F.array_join(sorted_parts, "")
        return F.when(F.every("is_whole"), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    parsed_df = chats_df.select(
        *PART_KEY_COLUMNS,
        "is_whole",
        template.turns("formatted").alias("turns"),
        template.learned_text("formatted", "loss_spans").alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    ).withColumns(
        {"n_turns": F.size("turns"), "loss_chars": F.length("loss")}
        | {
            k: F.when(F.col("is_whole"), F.sha2(v, 256)).otherwise(v)
            for k, v in hash_inputs.items()
        }
    )
    return parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("turns").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
