"""Split batches of texts into words stored as flat arrays."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and, if ``lower`` is set, A-Z to a-z."""
    letters = string.ascii_lowercase if lower else string.ascii_uppercase
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (letters + " " * len(separators)).encode(),
    )


CASE_SENSITIVE = _build_translation_table(string.whitespace, lower=False)
ASCII_LOWER = _build_translation_table(string.whitespace, lower=True)
_ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower=True
)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the end offset. Nulls count as empty."""
    texts = (
        texts.cast(pa.large_binary()).fill_null(b"")
        if texts.null_count
        else texts.cast(pa.large_binary())
    )
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(content: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``content`` and its 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of ``length`` consecutive hashes."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(length):
        ngram_hashes += hashes[shift : shift + n_ngrams]
        ngram_hashes *= _ODD_MULTIPLIER
    return ngram_hashes


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the group sizes, return each item's group index and its position within that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


@dataclass(frozen=True)
class Words:
    """The words of a batch, indexed consecutively across all texts.

    ``content`` holds the words, each with a trailing space, and ``bounds`` holds their start offsets. ``firsts`` holds
    the index of each text's first word. These two arrays end with the total byte and word count, respectively.
    ``origins`` holds each word's byte offset in its source text.
    """

    content: bytes
    bounds: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        raw, offsets = concat_text_bytes(texts)
        normalized = np.insert(
            np.frombuffer(raw.translate(translation_table), np.uint8), offsets, _SPACE
        )
        offsets = offsets + np.arange(len(offsets))
        is_word = normalized != _SPACE
        curr_is_word = is_word[1:]
        prev_is_word = is_word[:-1]
        content = normalized[1:][curr_is_word | prev_is_word]
        starts = np.flatnonzero(curr_is_word > prev_is_word)
        first_indices = np.searchsorted(starts, offsets)
        bounds = np.concatenate([[0], np.flatnonzero(content == _SPACE) + 1])
        return cls(
            content.tobytes(),
            bounds,
            first_indices,
            starts - np.repeat(offsets[:-1], np.diff(first_indices)),
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Split texts into lowercase words made of Unicode letters, digits and combining marks."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
        )
        return cls.split(normalized, _ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` range, joined by spaces."""
        content = self.content
        start_offsets = self.bounds[starts]
        end_offsets = np.maximum(self.bounds[ends] - 1, start_offsets)
        return [
            content[start:end]
            for start, end in zip(start_offsets.tolist(), end_offsets.tolist())
        ]

    def texts(self) -> list[bytes]:
        """Return the words of each text, joined by spaces."""
        return self.passages(self.firsts[:-1], self.firsts[1:])

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, with their trailing spaces, and the vocabulary index of each occurrence."""
        encoded = to_binary_array(self.content, self.bounds).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab, word_ids = self.vocabulary()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(vocab))[word_ids]
