"""Fuzzy detection of short license notices in full texts, tolerant of typos and corrupted text.

Texts and notices are normalized before matching: A to Z are lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. A notice that allows ``k`` errors is split into
``k + 1`` seeds. Any match contains at least one seed exactly, so a single Aho-Corasick pass finds
every candidate, and the ``regex`` library's fuzzy matching runs only on a window around each seed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.texts import map_texts


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, matched within an edit distance of ``errors``."""

    label: str
    phrase: str
    errors: int = 0


# Common license notice phrases. The edit limits are chosen to avoid false positives in ordinary prose.
LICENSE_NOTICES = (
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("gpl", "general public license", 3),
    LicenseNotice("reserved", "all rights reserved", 2),
    LicenseNotice("reserved", "tous droits réservés", 2),
    LicenseNotice("reserved", "alle rechte vorbehalten", 3),
    LicenseNotice("reserved", "todos los derechos reservados", 3),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 3),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("public-domain", "into the public domain", 2),
    LicenseNotice("gpl", "gnu gpl"),
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "mit licence"),
    LicenseNotice("mit", "licensed under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "bsd licence"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("mpl", "mozilla public license", 3),
    LicenseNotice("epl", "eclipse public license", 3),
)

_MATCH_FIELDS = {
    "label": pa.string(),
    "phrase": pa.string(),
    "word": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "edits": pa.int64(),
}
_SCAN_ARROW_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(pa.struct(_MATCH_FIELDS))}
)
_SCAN_SCHEMA = (
    "n_words bigint, notices array<struct<"
    "label: string, phrase: string, word: bigint, start: bigint, end: bigint, edits: bigint>>"
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    text: str = "text",
) -> DataFrame:
    """Scan for license notices and add ``n_words``, ``notices``, ``labels`` and ``score`` columns.

    ``notices`` lists every match, sorted by position and then by the order of the given notices.
    Each has a ``label``, a ``phrase``, the zero-based index of its first ``word``, ``start`` and
    exclusive ``end`` offsets in code points, and its number of ``edits``. Matches are aligned to
    word boundaries. ``labels`` holds their sorted distinct labels, and ``score`` is the highest
    ``1 - edits / length(phrase)``. An empty or null text has no words, no matches and a score of 0.
    """
    notices = tuple(notices)

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(notices)
        return pa.array(
            [scanner.scan(text) for text in texts.cast(pa.binary()).to_pylist()],
            _SCAN_ARROW_TYPE,
        )

    result = map_texts(scan_batch, _SCAN_SCHEMA, text)
    matches = result["notices"]
    match_scores = F.transform(
        matches, lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return docs.withColumns(
        {
            "n_words": result["n_words"],
            "notices": matches,
            "labels": F.array_sort(F.array_distinct(matches["label"])),
            "score": F.coalesce(F.array_max(match_scores), F.lit(0.0)),
        }
    )


class _LicenseScanner:
    """Finds candidates with one Aho-Corasick automaton and verifies them with per-notice regexes."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = notices
        self._phrases = [
            _normalize_text(notice.phrase.encode())[0] for notice in notices
        ]
        self._patterns = []
        seeds = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            if len(phrase) - 2 <= 2 * notice.errors:
                raise ValueError(
                    f"{notice.phrase!r} is too short for {notice.errors} errors"
                )
            # An exact-match notice has a single seed, which includes the surrounding spaces.
            margin = 1 if notice.errors else 0
            length, num_seeds = len(phrase) - 2 * margin, notice.errors + 1
            boundaries = [
                margin + length * i // num_seeds for i in range(num_seeds + 1)
            ]
            for start, end in pairwise(boundaries):
                seeds[phrase[start:end]].append((notice_idx, end))
            phrase_pattern = f"(?:{regex.escape(phrase.strip())})"
            self._patterns.append(
                [
                    regex.compile(
                        rf"(?<= )(?! ){phrase_pattern}{{e<={edits}}}(?<! )(?= )"
                    )
                    for edits in range(notice.errors + 1)
                ]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> dict:
        normalized, n_words = _normalize_text(text)
        candidates = defaultdict(set)
        for last_char_idx, occurrences in (
            self._seeds.iter(normalized) if self._notices else ()
        ):
            for notice_idx, seed_end in occurrences:
                candidates[notice_idx].add(last_char_idx + 1 - seed_end)
        verified = sorted(
            (start, notice_idx, end, edits)
            for notice_idx, starts in candidates.items()
            for start, end, edits in self._verified(normalized, notice_idx, starts)
        )
        spans = (
            [word.span() for word in _WORD.finditer(text.decode())] if verified else []
        )
        matches, first_word, position = [], 0, 1
        for start, notice_idx, end, edits in verified:
            first_word = first_word + normalized.count(" ", position, start)
            position = start
            last_word = first_word + normalized.count(" ", start, end)
            label, phrase, _ = self._notices[notice_idx]
            matches.append(
                (
                    label,
                    phrase,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                    edits,
                )
            )
        return {"n_words": n_words, "notices": matches}

    def _verified(
        self, normalized: str, notice_idx: int, starts: set[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(start, end, edits)`` per match. Exact matches may overlap; fuzzy ones may not."""
        phrase = self._phrases[notice_idx]
        errors = self._notices[notice_idx].errors
        exact_starts = {
            start
            for start in starts
            if start >= 0 and normalized.startswith(phrase, start)
        }
        yield from ((start + 1, start + len(phrase) - 1, 0) for start in exact_starts)
        patterns, prev_end = self._patterns[notice_idx], 0
        for start in sorted(starts - exact_starts) if errors else ():
            window = max(start - errors, prev_end), start + len(phrase) + errors
            if not patterns[errors].search(normalized, *window):
                continue
            edits, match = next(
                (edits, match)
                for edits, pattern in enumerate(patterns)
                if (match := pattern.search(normalized, *window))
            )
            if edits:
                prev_end = match.end()
                yield match.start(), match.end(), edits


def _normalize_text(text: bytes) -> tuple[str, int]:
    """Return the normalized words, joined and padded with single spaces, and the word count."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    return f" {b' '.join(words).decode()} ", len(words)


@lru_cache(maxsize=4)
def _get_scanner(notices: tuple[LicenseNotice, ...]) -> _LicenseScanner:
    return _LicenseScanner(notices)
