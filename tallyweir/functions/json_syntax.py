"""Strict JSON grammar and helpers for locating syntax errors.

Every regex here scans its input in a single left-to-right pass, even if the input is malformed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGIT = "[0-9a-fA-F]"
JSON_STRING_CHAR = rf'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u{HEX_DIGIT}{{4}})'
_INTEGER = "(?:0|[1-9][0-9]*+)"
NUMBER = rf"-?{_INTEGER}(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
# A string literal's content (valid or not) and its terminator. An unterminated string consumes the
# rest of the input; otherwise the regex search would restart at every escaped quote inside it.
STRING_CONTENT = r'(?:[^"\\]++|\\(?s:.))*+'
STRING_END = r'(?:"|\\?\z)'

# Matches through the next unpaired surrogate escape, capturing the text before it.
_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|\\[^u]|\\u(?![dD][89a-fA-F])|\\u[dD][89abAB]{HEX_DIGIT}{{2}}\\u[dD][c-fC-F])*+)"
    rf"\\u[dD][89a-fA-F]{HEX_DIGIT}{{2}}"
)

_WHITESPACE = " \t\n\r"
_TOKEN = rf'(?:"{JSON_STRING_CHAR}*+"|{NUMBER}(?![.eE])|true|false|null|[{{}}\[\],:])[ \t\n\r]*+'
# The longest valid prefix of an incomplete token; may be empty.
_PARTIAL_EXPONENT = "[eE][-+]?[0-9]*+"
_PARTIAL_TOKEN = (
    rf'"{JSON_STRING_CHAR}*+(?:\\(?:u{HEX_DIGIT}{{0,3}})?)?|tru|tr|t|fals|fal|fa|f|nul|nu|n'
    rf"|-?(?:{_INTEGER}(?:\.(?:[0-9]++(?:{_PARTIAL_EXPONENT})?)?|{_PARTIAL_EXPONENT})?)?"
)

# Parse table: stack symbol -> (description of the expected input, {token type: replacement symbols}).
# A token's type is its first character, with "0" standing for numbers, booleans and null.
_GRAMMAR = {
    "R": ("'{'", {"{": "F"}),
    "F": ("a name or '}'", {'"': "C", "}": ""}),
    "N": ("a name", {'"': "C"}),
    "C": ("':'", {":": "VM"}),
    "V": ("a value", {'"': "", "0": "", "{": "F", "[": "E"}),
    "M": ("',' or '}'", {",": "N", "}": ""}),
    "E": ("a value or ']'", {'"': "L", "0": "L", "{": "FL", "[": "EL", "]": ""}),
    "L": ("',' or ']'", {",": "VL", "]": ""}),
}
_UNQUOTED_VALUE_STARTS = "-123456789tfn"
# F.aggregate copies its accumulator at every step. A chunk of N tokens can only touch the top N
# stack symbols, so the rest of a deep stack stays out of the accumulator while the chunk is parsed.
_TOKENS_PER_CHUNK = 256


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def replace_lone_surrogates(text: Column) -> Column:
    """Replace each unpaired surrogate escape with the escape for U+FFFD."""
    return F.regexp_replace(text, _LONE_SURROGATE, r"$1\\uFFFD")


def locate_syntax_error(text: Column) -> Column:
    """Parse ``text`` as a strict JSON object and locate the first syntax error.

    Returns a struct of ``position`` and ``expected``. ``position`` is the length in code points of
    the longest valid prefix: the full length for truncated input, and 0 for null input.
    ``expected`` describes the input required at that position, and is null after a complete object.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.ltrim(text, F.lit(_WHITESPACE))
    complete_tokens = F.regexp_extract_all(trimmed, F.lit(rf"\G{_TOKEN}"), 0)
    partial_token = F.regexp_extract(trimmed, rf"\A(?:{_TOKEN})*+({_PARTIAL_TOKEN})", 1)
    initial_state = _make_parser_state(
        F.lit("R"), (F.length(text) - F.length(trimmed)).cast("bigint"), F.lit(False)
    )
    expected_by_symbol = _literal_map(
        {symbol: description for symbol, (description, _) in _GRAMMAR.items()}
    )

    def build_result(state: Column) -> Column:
        expected = F.when(
            state["stuck"],
            F.try_element_at(expected_by_symbol, state["stack"].substr(1, 1)),
        )
        expected = expected.otherwise("the rest of a name or value")
        return F.struct(state["position"].alias("position"), expected.alias("expected"))

    def parse_tokens(tokens: Column) -> Column:
        def parse_chunk(state: Column, chunk_start: Column) -> Column:
            stack = state["stack"]
            stack_tail = F.substr(stack, F.lit(_TOKENS_PER_CHUNK + 1))
            return F.aggregate(
                F.slice(tokens, chunk_start, _TOKENS_PER_CHUNK),
                _make_parser_state(
                    stack.substr(1, _TOKENS_PER_CHUNK),
                    state["position"],
                    state["stuck"],
                ),
                _advance_parser_state,
                lambda acc: _make_parser_state(
                    F.concat(acc["stack"], stack_tail), acc["position"], acc["stuck"]
                ),
            )

        chunk_starts = F.sequence(F.lit(1), F.size(tokens), F.lit(_TOKENS_PER_CHUNK))
        return F.aggregate(chunk_starts, initial_state, parse_chunk, build_result)

    return evaluate_once(
        F.concat(complete_tokens, F.array(partial_token)), parse_tokens
    )


def _advance_parser_state(state: Column, token: Column) -> Column:
    transitions = {
        top + lookahead: rhs
        for top, (_, rules) in _GRAMMAR.items()
        for lookahead, rhs in rules.items()
    }
    token_type = F.translate(
        token.substr(1, 1), _UNQUOTED_VALUE_STARTS, "0" * len(_UNQUOTED_VALUE_STARTS)
    )
    stack = state["stack"]
    position = state["position"]
    replacement = F.try_element_at(
        _literal_map(transitions), F.concat(stack.substr(1, 1), token_type)
    )
    stack_tail = F.substr(stack, F.lit(2))
    return F.when(
        state["stuck"] | replacement.isNull(),
        _make_parser_state(stack, position, F.lit(True)),
    ).otherwise(
        _make_parser_state(
            F.concat(replacement, stack_tail), position + F.length(token), F.lit(False)
        )
    )


def _make_parser_state(stack: Column, position: Column, is_halted: Column) -> Column:
    return F.struct(
        stack.alias("stack"), position.alias("position"), is_halted.alias("stuck")
    )


def _literal_map(entries: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
