"""Synthetic text and document rows for tests."""

import random

from tallyweir.llm.tables import DOCUMENTS

_SYLLABLES = "an ble ed en er ha in ly nd on or ou re sh st th ti wh".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words grouped into sentences and paragraphs."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [86, 5, 7, 2])[0])
    return "".join(parts).strip()


LONG_TEXT = generate_text(400_000, seed=1)

# Extra columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id key row score predicted kept labels secrets n_words epoch path offset length piece "
    "class_id label blocks domain tokens"
).split()
EDGE_CASE_SCHEMA = DOCUMENTS.schema + "".join(
    f", {name} string" for name in CONFLICTING_COLUMNS
)
EDGE_CASE_ROWS = [
    (*row, *["mine"] * len(CONFLICTING_COLUMNS))
    for row in [
        (1, generate_text(80, seed=2), "en", "src0", 1),
        (1, generate_text(80, seed=2), "en", "src0", 1),
        (2, None, None, None, None),
        (3, "", "de", "src0", 0),
        (4, " \n\t ", "de", None, 4),
        (None, generate_text(70, seed=3), None, "src1", 1),
        (-5, "😀 漢字 é x\x00", "fr", "src12", 9),
        (2**62, LONG_TEXT, "en", "src18", 1),
    ]
]


def collect_as_dict(df, *columns: str) -> dict:
    """Collect a dict mapping the first column to the second, or to a tuple of the remaining ones."""
    rows = df.select(*columns).collect()
    return {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
