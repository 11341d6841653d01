import random
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyweir.llm import merkle
from tallyweir.llm.merkle import (
    compute_edited_spans,
    fingerprint_of,
    compute_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_as_dict, generate_text

TEXTS = st.text("ab .!\n#é😀", max_size=40)


@given(TEXTS, TEXTS)
def test_root_hashes_are_equal_iff_texts_are_equal(left, right):
    assert (fingerprint_of(left)[:64] == fingerprint_of(right)[:64]) == (left == right)


def test_similarity_is_fraction_of_characters_in_common_sentences(table):
    cases = [("Ab. Cd. ", "Cd. Ef😀. ", 8 / 17), ("A. A. ", "A. B. ", 1 / 2)]
    cases += [("", "A.", 0), ("", "", 1), ("A. B. ", "B. A. A. ", 6 / 15)]
    cases_df = table("a string, b string, expected double", cases)
    similarity = merkle.fingerprint_similarity(
        merkle.merkle_fingerprint("a"), merkle.merkle_fingerprint("b")
    )
    assert cases_df.where(similarity != F.col("expected")).collect() == []


@given(TEXTS)
def test_leaves_cover_entire_text(text):
    assert compute_edited_spans(fingerprint_of(""), fingerprint_of(text)) == (
        [(0, len(text))] if text else []
    )
    assert compute_edited_spans(fingerprint_of(text), fingerprint_of(text)) == []


def test_each_node_digest_is_hash_of_its_children(sample_docs, sample_texts):
    def verify_digest(node: str, depth: int, remaining_chars: list[str]) -> bytes:
        if depth == 3:
            content = "".join(
                remaining_chars.pop() for _ in range(int(node[12:], 16))
            ).encode()
        else:
            content = b"".join(
                verify_digest(child, depth + 1, remaining_chars)
                for child in node.split("/;,"[depth])[1:]
            )
        node_hash = sha256(bytes([depth]) + content)
        assert node.startswith(node_hash.hexdigest()[: 12 if depth else 64])
        return node_hash.digest()

    for doc_id, fingerprint in sample_docs.select(
        "doc_id", merkle.merkle_fingerprint("text")
    ).collect():
        remaining_chars = list(reversed(sample_texts[doc_id]))
        assert verify_digest(fingerprint, 0, remaining_chars) and not remaining_chars


def test_similarity_matches_longest_common_subsequence_for_distinct_sentences():
    rng = random.Random(0)
    sentences = [f"{letter}. " for letter in "abcdefghijkl"]
    for _ in range(300):
        left, right = (rng.sample(sentences, rng.randint(1, 12)) for _ in range(2))
        lcs = [[0] * (len(right) + 1)]
        for left_sentence in left:
            lcs.append([0])
            for j, right_sentence in enumerate(right):
                diagonal = lcs[-2][j] + (left_sentence == right_sentence)
                lcs[-1].append(max(diagonal, lcs[-2][j + 1], lcs[-1][j]))
        similarity = compute_similarity(
            fingerprint_of("".join(left)), fingerprint_of("".join(right))
        )
        assert similarity == 2 * lcs[-1][-1] / (len(left) + len(right))


@given(TEXTS, TEXTS)
def test_unedited_characters_are_subsequence_of_old_text(before, after):
    edits = compute_edited_spans(fingerprint_of(before), fingerprint_of(after))
    unedited = [
        char
        for pos, char in enumerate(after)
        if not any(start <= pos < end for start, end in edits)
    ]
    remaining = iter(before)
    assert all(char in remaining for char in unedited)


def test_moved_and_repeated_sentences_are_edits():
    assert compute_edited_spans(
        fingerprint_of("A. B. C. "), fingerprint_of("B. C. A. ")
    ) == [(6, 9)]
    assert compute_edited_spans(
        fingerprint_of("A. B. "), fingerprint_of("A. A. B. ")
    ) == [(0, 3)]


def test_locates_inserted_character_in_unpunctuated_text():
    text = "".join(filter(str.isalpha, generate_text(3000, seed=8)))
    before = fingerprint_of(text)
    after = fingerprint_of(f"{text[:500]}😀{text[500:]}")
    [(start, end)] = compute_edited_spans(before, after)
    assert start <= 500 < end < start + 1000 and compute_similarity(before, after) > 0.9


def test_inserted_paragraph_is_located_and_other_sections_are_unchanged(table):
    lines = generate_text(3000, seed=5).splitlines(keepends=True)
    prefix = "".join(lines[:20])
    inserted = "Something new 😀. And more.\n"
    before = "".join(lines)
    after = prefix + inserted + "".join(lines[20:])
    fingerprints = table("a string, b string", [(before, after)]).select(
        merkle.merkle_fingerprint("a").alias("a"),
        merkle.merkle_fingerprint("b").alias("b"),
    )
    row = fingerprints.select(
        "*",
        merkle.edited_spans("a", "b"),
        merkle.edited_spans("b", "a"),
        merkle.fingerprint_similarity("a", "b"),
    ).first()
    assert [tuple(span) for span in row[2]] == [
        (len(prefix), len(prefix) + len(inserted))
    ]
    assert row[3] == []
    assert 0.99 < row[4] < 1
    assert len(set(row.b.split("/")[1:]) - set(row.a.split("/"))) <= 2


def test_edge_case_rows(odd_docs, no_docs):
    fingerprints = odd_docs.withColumn("print", merkle.merkle_fingerprint("text"))
    assert fingerprints.count() == len(EDGE_CASE_ROWS)
    roots = collect_as_dict(
        fingerprints.withColumn("root", merkle.merkle_root("print")), "doc_id", "root"
    )
    assert roots[2] == roots[3] and len(set(roots.values())) == len(roots) - 1
    null_fingerprint = F.lit(None).cast("string")
    similarities = fingerprints.select(
        merkle.fingerprint_similarity("print", "print"),
        merkle.fingerprint_similarity("print", null_fingerprint),
    )
    assert set(map(tuple, similarities.collect())) == {(1.0, None)}
    assert no_docs.select(merkle.merkle_fingerprint("text")).collect() == []
