"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

Encoding every text with the library costs about a second per megabyte. Since words repeat, each
task splits texts at guaranteed token boundaries, encodes each distinct piece once, and
concatenates the ids. The result is identical to encoding the whole text.
"""

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column

from tallyweir.llm.texts import to_binary_array, map_texts, to_utf8_buffer

TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 32 << 20
_TEXTS_PER_CALL = 1000

# ASCII and Latin-1 letters, and a pattern for a word of them with an optional leading space.
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_LATIN_WORD = f"^ ?[{_LATIN_LETTERS}]+$"

# Bytes that can only start a non-whitespace character. All non-ASCII whitespace starts with
# one of the four excluded bytes.
_IS_VISIBLE_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Splitting is enabled for a tokenizer only if it leaves the ids of this text unchanged.
_PROBE_TEXT = (
    "It's one,  two.\n\nThree...\tfour\u00a0 five \n six 12 345, (é) ΑΣ 漢字 e\u0301.com/a,b x.\n"
    f"Über the {_LATIN_LETTERS} camelCase"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file accessible to every executor, and the end-of-document token id.

    Special token strings are encoded as plain text, so a document cannot inject an end token.
    """

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from a file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def size(self) -> int:
        return max(_get_encoder(self.path).tokenizer.get_vocab_size(), self.end_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a text's token ids and the end id as a binary of little-endian uint32 values."""

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(texts)
        return to_binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize)

    return map_texts(encode, "binary", text)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in a text, including the end token."""
    return map_texts(
        lambda texts: pa.array(np.diff(vocabulary.encode(texts)[1])), "bigint", text
    )


class _CachingEncoder:
    """A tokenizer with a size-bounded LFU cache of encoded pieces."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._spelling = {
            ord(char): self._as_the_model_reads(char) for char in _LATIN_LETTERS + " "
        }
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())
        self._uses = np.empty(0, np.int64)
        self._cuts = True
        piecewise_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._cuts = piecewise_ids.tolist() == self._through_all_steps([_PROBE_TEXT])[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._cuts:
            return _flatten_id_lists(self._through_all_steps(texts.to_pylist()))
        data, text_offsets = to_utf8_buffer(texts)
        is_start = _token_boundaries(data)
        is_start[text_offsets] = True
        piece_offsets = np.flatnonzero(is_start)
        pieces = (
            to_binary_array(data, piece_offsets).view(pa.string()).dictionary_encode()
        )
        id_bytes, offsets = to_utf8_buffer(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        first_piece_indices = np.searchsorted(piece_offsets, text_offsets)
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            offsets[first_piece_indices] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, encoding and caching any cache misses."""
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(pieces.take(misses), _LATIN_WORD)
        is_word = is_word.to_numpy(zero_copy_only=False)
        words, non_words = (pieces.take(misses[mask]) for mask in (is_word, ~is_word))
        id_lists = self._by_model(words) + self._through_all_steps(
            non_words.to_pylist()
        )
        ids, offsets = _flatten_id_lists(id_lists)

        insert_order = np.concatenate([misses[is_word], misses[~is_word]])
        cache_indices[insert_order] = len(self._known) + np.arange(len(insert_order))
        new_ids = to_binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize).cast(
            pa.large_binary()
        )
        self._known = pa.concat_arrays([self._known, words, non_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        self._uses = np.concatenate([self._uses, np.zeros(len(insert_order), np.int64)])
        piece_ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget_the_rarer_half()
        return piece_ids

    def _forget_the_rarer_half(self) -> None:
        retained = np.sort(
            np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        )
        self._known, self._known_ids = self._known.take(retained), self._known_ids.take(
            retained
        )
        self._uses = self._uses[retained]

    def _by_model(self, words: pa.Array) -> list[list[int]]:
        """Encode plain words directly with the tokenizer's model, since they need no splitting."""
        tokenize = self.tokenizer.model.tokenize
        normalized = "\n".join(words.to_numpy(zero_copy_only=False)).translate(
            self._spelling
        )
        normalized_words = normalized.split("\n") if len(words) else []
        return [[token.id for token in tokenize(word)] for word in normalized_words]

    def _as_the_model_reads(self, char: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single character."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        char = normalizer.normalize_str(char) if normalizer else char
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(char))
            if pre_tokenizer
            else char
        )

    def _through_all_steps(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]


def _flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    list_array = pa.array(id_lists, pa.large_list(pa.uint32()))
    return list_array.values.to_numpy(), list_array.offsets.to_numpy()


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which word-splitting tokenizers always start a new token.

    These are a space before a visible character, a period or comma after an ASCII letter, and a
    newline after a visible ASCII character.
    """
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = _IS_VISIBLE_START_BYTE[data[spaces + 1]]
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[before_punct + 1] = _IS_LETTER[data[before_punct]]
    before_newline = np.flatnonzero(data[1:] == ord("\n"))
    is_start[before_newline + 1] = (data[before_newline] > 0x20) & (
        data[before_newline] < 0x7F
    )
    return is_start


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)
