"""Merkle tree document fingerprints, with levels for sections, paragraphs and sentences.

Equal root hashes imply equal texts. When roots differ, descending into the mismatched subtrees
locates the edits, and the matching subtrees measure how much text is shared. A fingerprint
serializes the whole tree to a string, so comparisons do not need the original texts::

    <root>/<section>/<section>      root: SHA-256 in hex
    <digest>;<paragraph>;...        a section
    <digest>,<sentence>,...         a paragraph
    <digest><length>                a sentence or a chunk of a long one; length in code points, in hex

Non-root digests are truncated to 48 bits when serialized; the root is computed from full digests.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm.hashing import mix64
from tallyweir.llm.shipping import ship_library
from tallyweir.llm.texts import map_texts

_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_DIGEST_PREFIX_LENGTH = 12
_SEPARATORS = "/;,"
_LEAF_LENGTH = re.compile(rf",\w{{{_DIGEST_PREFIX_LENGTH}}}(\w+)")
# Sections break at blank lines, at headings and, by digest, after one in N paragraphs on average.
# Inserting a paragraph therefore changes one section without shifting all later boundaries.
_PARAGRAPHS_PER_SECTION = 4
# Long sentences are split by content-defined chunking, so an edit moves only nearby boundaries.
_LONGEST_LEAF = 400
_SHORTEST_LEAF = 16
_CHARACTERS_PER_CUT = 96


def merkle_fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text column. Empty or null text gives a root with no children."""
    return map_texts(
        lambda texts: pa.array(map(fingerprint_of, texts.to_pylist()), pa.string()),
        "string",
        text,
    )


def merkle_root(fingerprint: Column | str) -> Column:
    """Extract the root hash, for use as a grouping or join key on identical texts."""
    return F.substring_index(fingerprint, _SEPARATORS[0], 1)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of both texts' characters that lie outside their :func:`edited_spans`.

    The result is 1 only for equal texts, including empty ones, and null if a fingerprint is null.
    """
    ship_library(SparkSession.active())

    @F.arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [compute_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return compare(left, right)


def edited_spans(before: Column | str, after: Column | str) -> Column:
    """Return the ``(start, end)`` spans of the second text that were added or changed.

    Moved or repeated sentences also count as edits. Offsets are in code points, and ``end`` is
    exclusive. Swap the arguments to find deletions. The result is null if a fingerprint is null.
    """
    ship_library(SparkSession.active())

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def compare(before_batch: pa.Array, after_batch: pa.Array) -> pa.Array:
        pairs = zip(before_batch.to_pylist(), after_batch.to_pylist())
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return pa.array(
            [
                compute_edited_spans(old, new) if old and new else None
                for old, new in pairs
            ],
            spans_type,
        )

    return compare(before, after)


def fingerprint_of(text: str) -> str:
    sections, paragraphs = [], []
    for paragraph in _PARAGRAPH.findall(text):
        if paragraphs and paragraph.startswith("#"):
            sections.append(_build_branch(1, paragraphs))
            paragraphs = []
        digest, _ = node = _build_branch(
            2, [_build_leaf(chunk) for chunk in _split_sentences(paragraph)]
        )
        paragraphs.append(node)
        if paragraph.endswith("\n\n") or digest[-1] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append(_build_branch(1, paragraphs))
            paragraphs = []
    if paragraphs:
        sections.append(_build_branch(1, paragraphs))
    return _build_branch(0, sections)[1]


def compute_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    shared_length = sum(
        _node_text_length(node)
        for node, unchanged in _diff_nodes([left], [right], 0)
        if unchanged
    )
    return shared_length and 2 * shared_length / (
        _node_text_length(left) + _node_text_length(right)
    )


def compute_edited_spans(before: str, after: str) -> list[tuple[int, int]]:
    spans, end = [], 0
    for node, unchanged in _diff_nodes([before], [after], 0):
        start, end = end, end + _node_text_length(node)
        if not unchanged:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
            )
    return spans


def _diff_nodes(
    old: list[str], new: list[str], depth: int
) -> Iterator[tuple[str, bool]]:
    """Diff serialized nodes against ``old``, yielding ``(subtree, unchanged)`` pairs that cover ``new``.

    Equal children are matched in order, and the diff recurses only into the gaps between matches.
    """
    if depth == len(_SEPARATORS) or not (old and new):
        yield from ((node, False) for node in new)
        return
    sep = _SEPARATORS[depth]
    old, new = (
        [sep + child for node in side for child in node.split(sep)[1:]]
        for side in (old, new)
    )
    matches = [(-1, -1), *_match_nodes_in_order(old, new), (len(old), len(new))]
    for (old_prev, new_prev), (old_next, new_next) in pairwise(matches):
        yield from _diff_nodes(
            old[old_prev + 1 : old_next], new[new_prev + 1 : new_next], depth + 1
        )
        if new_next < len(new):
            yield new[new_next], True


def _match_nodes_in_order(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """Pair the n-th occurrences of equal nodes and return the longest increasing subsequence of pairs.

    The common suffix is matched first, so that an earlier duplicate does not misalign it.
    """
    matches = []
    while (
        len(matches) < min(len(old), len(new))
        and old[~len(matches)] == new[~len(matches)]
    ):
        matches.append((len(old) - len(matches) - 1, len(new) - len(matches) - 1))
    old_positions = defaultdict(list)
    for old_idx in reversed(range(len(old) - len(matches))):
        old_positions[old[old_idx]].append(old_idx)
    tails, subsequences = [], [None]
    for new_idx, node in enumerate(new[: len(new) - len(matches)]):
        if old_positions.get(node):
            old_idx = old_positions[node].pop()
            length = bisect_left(tails, old_idx)
            tails[length : length + 1] = [old_idx]
            subsequences[length + 1 : length + 2] = [
                ((old_idx, new_idx), subsequences[length])
            ]
    subsequence = subsequences[-1]
    while subsequence:
        pair, subsequence = subsequence
        matches.append(pair)
    return matches[::-1]


def _node_text_length(node: str) -> int:
    return sum(int(hex_length, 16) for hex_length in _LEAF_LENGTH.findall(node))


def _split_sentences(paragraph: str) -> Iterator[str]:
    for sentence in _SENTENCE.findall(paragraph):
        start = 0
        for boundary in (
            _content_defined_boundaries(sentence)
            if len(sentence) > _LONGEST_LEAF
            else ()
        ):
            while boundary - start >= _SHORTEST_LEAF:
                end = min(boundary, start + _LONGEST_LEAF)
                yield sentence[start:end]
                start = end
        if start < len(sentence):
            yield sentence[start:]


def _content_defined_boundaries(sentence: str) -> list[int]:
    """Return chunk boundaries chosen by hashing the preceding four code points, plus the end offset."""
    code_points = np.frombuffer(sentence.encode("utf-32-le"), "<u4").astype(np.uint64)
    bigram_hashes = mix64(code_points[:-1] << np.uint64(32) | code_points[1:])
    window_hashes = mix64(bigram_hashes[:-2] * np.uint64(3) + bigram_hashes[2:])
    return [
        *(np.flatnonzero(window_hashes % _CHARACTERS_PER_CUT == 0) + 4).tolist(),
        len(sentence),
    ]


def _build_leaf(sentence: str) -> tuple[bytes, str]:
    digest = sha256(b"\x03" + sentence.encode()).digest()
    return digest, f"{digest.hex()[:_DIGEST_PREFIX_LENGTH]}{len(sentence):x}"


def _build_branch(depth: int, children: list[tuple[bytes, str]]) -> tuple[bytes, str]:
    """Return a node's digest and serialized form. The depth is hashed for domain separation."""
    digest = sha256(
        bytes([depth]) + b"".join([child[0] for child in children])
    ).digest()
    hex_digest = digest.hex()[: _DIGEST_PREFIX_LENGTH if depth else None]
    return digest, _SEPARATORS[depth].join(
        [hex_digest, *[child[1] for child in children]]
    )
