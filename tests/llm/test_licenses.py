"""Tests for license notice detection. The misspelled notices are synthetic."""

import random
import re

import pytest

from tallyweir.llm import queries
from tallyweir.llm.licenses import LicenseNotice, scan_licenses
from tallyweir.llm.tables import DOCUMENTS
from tests.llm.corpus import EDGE_CASE_ROWS, collect_as_dict, generate_text
from tests.support import write_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text: str) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_brute_force(text: str) -> tuple:
    words = split_words(text)
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_query_matches_brute_force(spark, sample_texts, tmp_path):
    rng = random.Random(0)
    fragments = [
        *PHRASES,
        "CC",
        "BY",
        "cc-by",
        "All_Rights\nRESERVED",
        "É",
        "all",
        " ",
        " ",
        ".",
        "s",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(500)]
    texts += sample_texts.values()
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    write_rows(DOCUMENTS.path_in(str(tmp_path)), DOCUMENTS.schema, rows)
    report = queries.license_report(spark, str(tmp_path))
    assert collect_as_dict(report, *report.columns[:6]) == dict(
        enumerate(map(by_brute_force, texts))
    )


def test_finds_all_notices_within_error_bound_with_minimum_edit_distance(docs_of):
    rng = random.Random(1)
    notice = LicenseNotice("gpl", "general public license", 3)
    texts = []
    for i in range(400):
        chars = list(notice.phrase)
        for _ in range(i % 6):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é", " "])
        texts.append(
            f"{generate_text(i % 4, i)} {''.join(chars)} {generate_text(i % 3, i)}"
        )

    def compute_expected_edits(text: str) -> list[int]:
        words = split_words(text)
        candidates = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(
            distance(notice.phrase, candidate) for candidate in candidates
        )
        return [min_distance] if min_distance <= notice.errors else []

    actual = collect_as_dict(
        scan_licenses(docs_of(texts), [notice]), "doc_id", "notices.edits"
    )
    assert actual == dict(enumerate(map(compute_expected_edits, texts)))


def test_span_offsets_refer_to_original_text(docs_of):
    text = "😀 Ünder the GNU  Genral\nPublic Licence; ALL rights-reserved! MIT License."
    row = scan_licenses(docs_of([text])).first()
    assert [
        (notice.label, text[notice.start : notice.end], notice.edits)
        for notice in row.notices
    ] == [
        ("gpl", "Genral\nPublic Licence", 2),
        ("reserved", "ALL rights-reserved", 0),
        ("mit", "MIT License", 0),
    ]
    assert (row.labels, row.score) == (["gpl", "mit", "reserved"], 1.0)


def test_edge_case_rows(odd_docs, no_docs, docs_of):
    scanned = (
        scan_licenses(odd_docs).select("n_words", "labels", "score", "kept").collect()
    )
    assert scanned == [
        (len(split_words(row[1] or "")), [], 0.0, "mine") for row in EDGE_CASE_ROWS
    ]
    assert scan_licenses(no_docs).collect() == []
    assert (
        len(scan_licenses(docs_of(["all rights reserved " * 5000])).first().notices)
        == 5000
    )
    with pytest.raises(Exception, match="too short"):
        scan_licenses(docs_of(["mit"]), [LicenseNotice("mit", "mit", 2)]).collect()


def test_short_notices_do_not_match_ordinary_prose(docs_of):
    texts = [
        "does it license music",
        "a bad license plate",
        "the cache license",
        "a space license",
    ]
    assert [row.labels for row in scan_licenses(docs_of(texts)).collect()] == [
        []
    ] * len(texts)
