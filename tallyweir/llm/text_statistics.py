"""Document-level counts and ratios for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.llm.texts import map_texts, segment_sums
from tallyweir.llm.words import Words

_WORD_FEATURE_BY_COUNT = {
    "word_chars": "chars",
    "n_symbols": "symbols",
    "n_digits": "digits",
    "n_stops": "stops",
    "n_exclamations": "exclamations",
    "n_short_words": "short_words",
    "n_capital_words": "capital_words",
    "n_letterless_words": "letterless_words",
}
COUNT_FIELDS = (
    "n_words",
    *_WORD_FEATURE_BY_COUNT,
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# (name, numerator, denominator) for each ratio. Unlike the type-token ratio, none depends on the
# length of ordinary prose, so rules learned on short texts also apply to very long ones.
_RATIOS = (
    ("mean_word_length", "word_chars", "n_words"),
    ("symbols_per_word", "n_symbols", "n_words"),
    ("digit_share", "n_digits", "word_chars"),
    ("stops_per_word", "n_stops", "n_words"),
    ("exclamations_per_word", "n_exclamations", "n_words"),
    ("short_word_share", "n_short_words", "n_words"),
    ("capital_word_share", "n_capital_words", "n_words"),
    ("letterless_word_share", "n_letterless_words", "n_words"),
    ("stutter_share", "n_stutters", "n_words"),
    ("repeat_word_share", "n_repeat_words", "n_words"),
    ("dup_line_share", "n_dup_lines", "n_lines"),
    ("words_per_line", "n_words", "n_lines"),
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of the :data:`COUNT_FIELDS`; all are 0 for an empty or null text.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once, and ``n_stutters``
    the words that repeat the previous word.
    """
    return map_texts(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_FIELDS), text
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Return the ratios used by quality rules, keyed by name; a zero denominator gives 0."""
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, numerator, denominator in _RATIOS
    }


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    features = words.traits()
    per_word = {
        name: features[feature][words.codes]
        for name, feature in _WORD_FEATURE_BY_COUNT.items()
    } | {
        "n_stutters": words.stutters(),
        "n_repeat_words": words.in_repeated_triples(),
    }
    counts = {
        name: segment_sums(values, words.bounds) for name, values in per_word.items()
    }
    counts["n_words"] = np.diff(words.bounds)
    line_counts = [_line_counts(text) for text in texts.cast(pa.binary()).to_pylist()]
    counts["n_lines"], counts["n_dup_lines"] = (
        np.array(line_counts, np.int64).reshape(-1, 2).T
    )
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))
