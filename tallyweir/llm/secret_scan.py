"""Detect and redact secrets in full texts, using built-in Spark functions and no shuffle.

Three regex patterns detect known secret formats. Any other long token is a secret if it is much
more likely under a Markov model of random strings than under one of ordinary identifiers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.markov import RandomnessModel, evaluate_once
from tallyweir.llm.texts import sanitize_text

_SPANS_SCHEMA = "array<struct<start: bigint, rank: int, kind: string, end: bigint>>"
_CHUNK_SIZE = 256


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: the prefix regex ``lead`` followed by the regex ``secret``.

    The ``secret`` part must match at least ``min_length`` characters. Matches are found left to
    right and do not overlap. Neither regex may contain a capturing group.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_TOKEN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}={0,2}")


def find_secret_spans(
    text: Column | str,
    model: RandomnessModel,
    min_bits: float = 12.0,
    with_lead: bool = False,
) -> Column:
    """Return the secrets in a text as an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in
    :data:`SECRET_PATTERNS` order; spans of different kinds may overlap. A ``random`` span is a
    token that contains a letter, has a log-likelihood ratio of at least ``min_bits``, and is not
    fully contained in a pattern's span. An empty or null text yields an empty array.

    By default a span covers only the secret value, as redaction requires. With ``with_lead`` it
    covers the full match, so the span of an assignment starts at its keyword.
    """

    def is_random_token(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.log_likelihood_ratio(token) >= min_bits)

    def find_all_spans(clean_text: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(clean_text, pattern, rank, with_lead)
            for rank, pattern in enumerate(SECRET_PATTERNS)
        ]
        random_spans = _find_pattern_spans(
            clean_text, RANDOM_TOKEN, len(SECRET_PATTERNS), with_lead, is_random_token
        )
        return evaluate_once(
            F.array_sort(F.concat(*pattern_spans, random_spans)), _drop_redundant_spans
        )

    return evaluate_once(sanitize_text(text), find_all_spans)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, text: str = "text", with_lead: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the result of :func:`find_secret_spans` for each text."""
    return docs.withColumn(
        "secrets", find_secret_spans(text, model, with_lead=with_lead)
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    placeholder: str = "<SECRET>",
    text: str = "text",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    Texts without secrets are left unchanged.
    """

    def redact(spans: Column) -> Column:
        clean_text = sanitize_text(text)
        return F.when(F.size(spans) == 0, F.col(text)).otherwise(
            evaluate_once(
                clean_text,
                lambda value: F.array_join(
                    _split_around_spans(value, spans), placeholder
                ),
            )
        )

    return docs.withColumn(text, evaluate_once(find_secret_spans(text, model), redact))


def _find_pattern_spans(
    text: Column,
    pattern: SecretPattern,
    rank: int,
    with_lead: bool,
    predicate: Callable | None = None,
) -> Column:
    """Return the spans of the secrets that match one pattern.

    Spark's regex functions do not return the offsets of all matches, so these are computed as a
    cumulative sum of match and gap lengths.
    """
    regex = F.lit(f"{pattern.lead}({pattern.secret})")

    def is_secret(candidate: Column) -> Column:
        is_long_enough = F.length(candidate) >= pattern.min_length
        return is_long_enough & predicate(candidate) if predicate else is_long_enough

    def build_spans(secret_lengths: Column) -> Column:
        matches = F.regexp_extract_all(text, regex, 0)
        gaps = F.split(text, regex)
        offset_deltas = F.zip_with(
            matches, gaps, lambda match, gap: F.length(match) + F.length(gap)
        )
        ends = _running(
            F.slice(offset_deltas, 1, F.size(secret_lengths)), lambda a, b: a + b
        )
        span_lengths = secret_lengths
        if with_lead and pattern.lead:
            span_lengths = F.zip_with(
                secret_lengths, matches, lambda n, match: F.when(n > 0, F.length(match))
            )
        spans = F.zip_with(
            span_lengths,
            ends,
            lambda n, end: F.struct(end - n, F.lit(rank), F.lit(pattern.kind), end),
        )
        valid_spans = F.filter(
            spans.cast(_SPANS_SCHEMA), lambda span: span["start"].isNotNull()
        )
        return F.when(F.array_max(secret_lengths) > 0, valid_spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    candidates = F.regexp_extract_all(text, regex, 1)
    return evaluate_once(
        F.transform(candidates, lambda x: F.when(is_secret(x), F.length(x))),
        build_spans,
    )


def _drop_redundant_spans(spans: Column) -> Column:
    """Drop ``random`` spans contained in an earlier span, and remove the ``rank`` sort key."""

    def drop_contained(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != RANDOM_TOKEN.kind)
            | (span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))),
        )

    return F.transform(
        evaluate_once(_running(spans["end"], F.greatest), drop_contained),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after sorted spans, merging overlapping spans.

    Spark locates a code point by scanning from the start of the string, so the text is split into
    short chunks and each substring is extracted from only the chunks it overlaps.
    """

    def extract_gaps(max_ends: Column, chunks: Column) -> Column:
        def extract_gap(start: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            has_gap = (i == 0) | (i == F.size(spans)) | (start > prev_end)
            first_chunk, last_chunk = (
                F.floor(offset / _CHUNK_SIZE).cast("int")
                for offset in (prev_end, start)
            )
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.when(
                has_gap,
                F.substr(chunk_text, prev_end % _CHUNK_SIZE + 1, start - prev_end),
            )

        return F.transform(
            F.array_append(spans["start"], F.length(text).cast("bigint")), extract_gap
        )

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    max_ends = _running(spans["end"], F.greatest)
    return evaluate_once(
        chunks,
        lambda bound_chunks: evaluate_once(
            max_ends, lambda bound_ends: extract_gaps(bound_ends, bound_chunks)
        ),
    )


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima with a Hillis-Steele scan: O(n log n) instead of O(n^2)."""

    def prefix_scan(elements: Column) -> Column:
        num_rounds = F.ceil(F.log2(F.greatest(F.size(elements), F.lit(2)))).cast("int")
        return F.aggregate(
            F.sequence(F.lit(0), num_rounds - 1),
            elements,
            lambda acc, round_idx: F.transform(
                acc,
                lambda value, i: combine(
                    value,
                    F.coalesce(
                        F.get(acc, i - F.pow(2, round_idx).cast("int")), F.lit(0)
                    ),
                ),
            ),
        )

    return evaluate_once(values.cast("array<bigint>"), prefix_scan)
