"""Dictionary-encode the words in a batch of texts, so each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyweir.llm.texts import (
    sizes_to_bounds,
    segment_ids,
    segment_sums,
    to_utf8_buffer,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Words are delimited by ASCII whitespace (space and U+0009 to U+000D).
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty string.
        is_word = codes != encoded.dictionary.index("").as_py()
        bounds = sizes_to_bounds(is_word)[
            sizes_to_bounds(pc.list_value_length(word_lists).to_numpy())
        ]
        return cls(codes[is_word], encoded.dictionary, bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word, stable across batches."""
        lowercased = pc.utf8_lower(self.vocabulary).cast(pa.binary()).to_pylist()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
        )
        return vocab_hashes[self.codes]

    def traits(self) -> dict[str, np.ndarray]:
        """Return features of each vocabulary entry, such as its digit and comma counts."""
        data, offsets = to_utf8_buffer(self.vocabulary)
        class_counts = {
            name: segment_sums(
                np.isin(np.arange(256), list(class_bytes))[data], offsets
            )
            for name, class_bytes in _CHARACTER_CLASSES.items()
        }
        lengths = pc.utf8_length(self.vocabulary).to_numpy()
        return class_counts | {
            "chars": lengths,
            "short_words": lengths <= 3,
            "long_words": lengths >= 15,
            "capital_words": _to_numpy_mask(pc.utf8_is_upper(self.vocabulary)),
            "lower_words": _to_numpy_mask(pc.utf8_is_lower(self.vocabulary)),
            "plain_words": _to_numpy_mask(pc.utf8_is_alpha(self.vocabulary)),
            "letterless_words": sum(class_counts.values()) >= lengths,
        }

    def numbered_within(self, bounds: np.ndarray) -> np.ndarray:
        """Return an id for each word, with one id per distinct (segment, word) pair.

        Ids are assigned in order of first occurrence.
        """
        return _numbered(segment_ids(bounds) * len(self.vocabulary) + self.codes)

    def in_repeated_triples(self) -> np.ndarray:
        """Return a mask of the words in any trigram that occurs more than once in its text."""
        num_words = len(self.codes)
        mask = np.zeros(num_words, bool)
        text_ids = segment_ids(self.bounds)
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        word_ids = self.numbered_within(self.bounds)
        bigram_ids = _numbered(word_ids[starts] * num_words + word_ids[starts + 1])
        trigram_ids = _numbered(bigram_ids * num_words + word_ids[starts + 2])
        repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        for offset in range(3):
            mask[repeated_starts + offset] = True
        return mask

    def stutters(self) -> np.ndarray:
        """Return a mask of the words that repeat the previous word in the same text."""
        is_repeat = np.zeros(len(self.codes) + 1, bool)
        is_repeat[1:-1] = self.codes[1:] == self.codes[:-1]
        is_repeat[self.bounds] = False
        return is_repeat[:-1]


# Disjoint classes of non-letter ASCII characters.
_CHARACTER_CLASSES = {
    "symbols": b"#*$%&|<>",
    "digits": b"0123456789",
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "other_marks": b"\"'()+-/=@[\\]^_`{}~",
}


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of each id's first occurrence. Ids must be assigned in first-occurrence order."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _numbered(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)
