"""Cached tokenization with a ``tokenizers`` file, much cheaper than encoding every text from scratch.

Word-level BPE tokenizers never merge across word boundaries, so texts are split into pieces at those boundaries. Only
pieces missing from the worker's cache are sent to the tokenizer. The token ids match those of uncached encoding.
"""

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from termtally.llm.words import to_binary_array, concat_text_bytes

END_ID = 2

# Larger batches have a lower proportion of distinct pieces.
ENCODING_BYTES = 4 << 20

_MEMORY_BYTES = 48 << 20
_PIECES_PER_CALL = 512
_ID_LISTS = pa.list_(pa.uint32())

# BPE vocabulary markers for a leading space and for the end of a word.
_WORD_START, _WORD_END = "Ġ", "</w>"

# Synthetic text covering every boundary type. If splitting changes its token ids, texts are encoded whole instead.
_PROBE = (
    'It\'s one, two.\nThree!  "Four"; five?\n\nsix: 7 8.9 café é (x) *a* b### c%\n d \n'
    * 2
)


def _build_flag_table(first: str, second: str) -> bytes:
    """Build a byte translation table of bit flags: 1 for characters in ``first``, plus 2 for those in ``second``."""
    return bytes(
        (chr(byte) in first) + 2 * (chr(byte) in second) for byte in range(256)
    )


# Split between a visible character and a space or line feed, or between a letter and a punctuation mark.
_BEFORE_CUT = _build_flag_table(
    string.ascii_letters + string.digits + string.punctuation, string.ascii_letters
)
_AFTER_CUT = _build_flag_table(" \n", ".,;:!?#$%&*")


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def _find_piece_boundaries(content: bytes) -> np.ndarray:
    """Return a boolean mask of piece boundaries, with one entry per byte plus one for the end offset."""
    values, before, after = (
        np.frombuffer(content.translate(t), np.uint8)
        for t in (None, _BEFORE_CUT, _AFTER_CUT)
    )
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = before[:-1] & after[1:]
    # No character from U+00C0 to U+07FF is whitespace.
    is_boundary[2:-1] |= (
        (values[:-2] >= 0xC3) & (values[:-2] <= 0xDF) & (after[2:] == 1)
    )
    return is_boundary


def _batch_pieces(pieces: pa.Array, indices: np.ndarray) -> Iterator[list[str]]:
    """Return the pieces at ``indices`` as batches of strings, each small enough for one tokenizer call."""
    strings = (
        pieces.take(indices).view(pa.large_string()).to_numpy(zero_copy_only=False)
    )
    return map(list, batched(strings, _PIECES_PER_CALL))


class TextEncoder:
    """A tokenizer with a size-bounded cache of encoded pieces."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word, self._closes_word = np.zeros(
            (2, max(vocabulary.values()) + 1), bool
        )
        self._opens_word[
            [i for token, i in vocabulary.items() if token.startswith(_WORD_START)]
        ] = True
        self._closes_word[
            [i for token, i in vocabulary.items() if token.endswith(_WORD_END)]
        ] = True
        self._forget()
        self._may_cut = True
        probe_ids = self.encode(pa.array([_PROBE]), END_ID)[0][:-1].tolist()
        self._may_cut = (
            probe_ids == self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the start offset of each text.

        The final offset is the total token count.
        """
        content, offsets = concat_text_bytes(texts)
        is_boundary = (
            _find_piece_boundaries(content)
            if self._may_cut
            else np.zeros(len(content) + 1, bool)
        )
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(content, piece_offsets).dictionary_encode()
        id_lists = self._ids_of(pieces.dictionary).take(pieces.indices)
        starts = id_lists.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)]
        ids = np.insert(id_lists.values.to_numpy(), starts[1:], end_id)
        return ids.astype("<u4", copy=False), starts + np.arange(len(starts))

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._id_lists.nbytes > _MEMORY_BYTES:
            self._forget()
        # Look up cached pieces in the incoming ones so that the hash table is built on the smaller side.
        matches = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.array(
            pc.match_substring_regex(
                pieces.take(misses).view(pa.large_string()), r"^ \pL+$"
            )
        )
        words = misses[is_word]
        non_words = misses[~is_word]
        misses = np.concatenate([words, non_words])
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        id_lists = [
            *map(self._encode_words, _batch_pieces(pieces, words)),
            *map(self._encode_each, _batch_pieces(pieces, non_words)),
        ]
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
        self._id_lists = pa.concat_arrays([self._id_lists, *id_lists])
        return self._id_lists.take(cache_indices)

    def _encode_each(self, pieces: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode the words as one string, which is twice as fast.

        Falls back to encoding each word separately if the word boundaries cannot be recovered from the tokens.
        """
        ids = self._encode_each(["".join(words)]).values.to_numpy()
        starts = (
            np.flatnonzero(self._closes_word[ids[:-1]] | self._opens_word[ids[1:]]) + 1
        )
        if len(starts) + 1 != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.concatenate([[0], starts, [len(ids)]]), ids)

    def _forget(self) -> None:
        self._pieces, self._id_lists = pa.array([], pa.large_binary()), pa.array(
            [], _ID_LISTS
        )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a local tokenizer file so that executors do not need their own copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return the cached encoder shared by all tasks in a Python worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
