import hashlib
import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import periodic_runs
from tallyweir.llm.periodic_runs import (
    RepetitionThresholds,
    find_periodic_runs,
    build_run_report,
    compute_runs,
)
from tallyweir.llm.suffix_array import SuffixArray
from tests.llm.corpus import EDGE_CASE_ROWS, collect_as_dict, generate_text
from tests.support import get_physical_plan

REPORT_COLUMNS = (
    "n_runs start length period exponent_milli runs_sha256 collapsed_sha256".split()
)


def brute_force_runs(words, min_words: int = 6, min_repeats: int = 4) -> list[tuple]:
    """Find runs by trying periods in ascending order, so each run keeps its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate([[0], word_ids[period:] == word_ids[:-period], [0]])
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def brute_force_report(words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    max_exponent_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = (
        "".join("{},{},{}\n".format(*run) for run in runs),
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )
    return (
        len(runs),
        *(
            (*max_exponent_run, 1000 * max_exponent_run[1] // max_exponent_run[2])
            if max_exponent_run
            else [None] * 4
        ),
        *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
    )


def find_all_runs(symbols) -> list[tuple]:
    runs = zip(
        *[column.tolist() for column in compute_runs(np.array(symbols, np.int64))]
    )
    return sorted(runs, key=lambda run: run[::2])


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffix_array_matches_naive_suffix_sort(symbols):
    symbols = [*symbols, -1]
    suffix_array = SuffixArray.of(np.array(symbols))
    starts = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    lcp = [
        next(n for n, (x, y) in enumerate(zip(symbols[a:], symbols[b:])) if x != y)
        for a, b in zip(starts, starts[1:])
    ]
    assert (suffix_array.starts.tolist(), suffix_array.lcp.tolist()) == (
        starts,
        [0, *lcp, 0],
    )


def test_all_short_binary_sequences_match_brute_force():
    for length in range(11):
        for symbols in product((0, 1), repeat=length):
            assert find_all_runs(symbols) == brute_force_runs(symbols, 2, 2)


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 6)),
        max_size=6,
    )
)
@settings(deadline=None)
def test_nested_repeats_match_brute_force(blocks):
    symbols = [symbol for block, repeats in blocks for symbol in block * repeats] * 2
    assert find_all_runs(symbols) == brute_force_runs(symbols, 2, 2)


def test_fibonacci_word_matches_brute_force_with_small_batches(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_TESTED_AT_ONCE", 50)
    previous, word = [0], [0, 1]
    while len(word) < 1500:
        previous, word = word, word + previous
    assert find_all_runs(word) == brute_force_runs(word, 2, 2)


def test_runs_are_collapsed_to_their_first_period(docs_of):
    texts = [
        "so\tno no\nno  no no no more",
        "a b " * 4 + "a",
        "a b " * 3,
        "x " * 5,
        "x X " * 3,
    ]
    assert collect_as_dict(
        find_periodic_runs(docs_of(texts)), "doc_id", "runs", "collapsed"
    ) == {
        0: ([(1, 6, 1)], "so no more"),
        1: ([(0, 9, 2)], "a b"),
        2: ([], "a b a b a b"),
        3: ([], "x x x x x"),
        4: ([], "x X x X x X"),
    }
    low_threshold_df = find_periodic_runs(
        docs_of(texts), RepetitionThresholds(min_words=2, min_repeats=2)
    )
    assert collect_as_dict(low_threshold_df, "doc_id", "collapsed")[2] == "a b"
    with pytest.raises(ValueError):
        RepetitionThresholds(min_repeats=1)


def test_report_matches_brute_force_and_runs_do_not_span_documents(docs_of):
    rng = random.Random(0)
    texts = ["ha " * 4] * 3 + [("go " * 6 + "on ") * 6, "a " * 8 + "b c " * 8, None, ""]
    for seed in range(60):
        repeated_phrases = [
            f"{generate_text(rng.randint(1, 9), n)} " * rng.randint(1, 8)
            for n in range(5)
        ]
        texts.append(
            generate_text(seed, seed)
            + " "
            + "".join(repeated_phrases) * rng.choice([1, 1, 5])
        )
    report = build_run_report(docs_of(texts))
    expected = {
        doc_id: brute_force_report(split_words(text))
        for doc_id, text in enumerate(texts)
    }
    assert collect_as_dict(report, "doc_id", *REPORT_COLUMNS) == expected
    assert "Exchange" not in get_physical_plan(report)


def test_sample_documents_match_brute_force(sample_docs, sample_texts):
    expected = {
        doc_id: brute_force_report(split_words(text))
        for doc_id, text in sample_texts.items()
    }
    assert (
        collect_as_dict(build_run_report(sample_docs), "doc_id", *REPORT_COLUMNS)
        == expected
    )


def test_very_long_runs_are_not_split(docs_of):
    texts = ["la " * 300_000 + "di la da", f"{generate_text(50_000, seed=4)} " * 5]
    actual = collect_as_dict(find_periodic_runs(docs_of(texts)), "doc_id", "runs")
    assert actual == {0: [(0, 300_000, 1)], 1: [(0, 250_000, 50_000)]}


def test_edge_case_rows(odd_docs, no_docs):
    conflicting_df = odd_docs.selectExpr(
        "*", "1 AS runs", "2 AS collapsed", "3 AS strongest"
    )
    runs_df = find_periodic_runs(conflicting_df)
    assert (
        runs_df.columns == conflicting_df.columns
        and runs_df.count() == build_run_report(conflicting_df).count() == 8
    )
    expected = {
        doc_id: " ".join(split_words(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert collect_as_dict(runs_df, "doc_id", "collapsed") == expected
    assert build_run_report(no_docs).collect() == []
