"""Vectorized tokenization of text batches into numeric arrays, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fareband.llm.arrays import (
    to_list_array,
    mixed,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)

# Byte translation tables, applied to UTF-8 text before it is split on ASCII whitespace.
VERBATIM = bytes(range(256))
LOWER_CASE = VERBATIM.lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)

_WORD_COUNT_BATCH_BYTES = 1024**2


@dataclass(frozen=True)
class Words:
    """Flattened word IDs for a batch of texts. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.StringArray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = VERBATIM) -> "Words":
        """Split texts into words. Null texts are treated as empty."""
        tokens = _split_words(texts, translation_table)
        encoded = tokens.values.dictionary_encode()
        ids = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        empty_positions = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
        offsets = tokens.offsets.to_numpy()
        return cls(
            np.delete(ids, empty_positions),
            offsets - np.searchsorted(empty_positions, offsets),
            encoded.dictionary,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and 64-bit hash of every n-gram of ``width`` words within a single text."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        hashes, hashed_width = self.hashes, 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            hashes = mixed(hashes[:-step]) + hashes[step:]
            hashed_width += step
        return starts, mixed(hashes[starts])

    def sequence_hashes(self, text_indices: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each selected text's word sequence. Each text must have at least one word."""
        counts = self.counts[text_indices]
        positions = concat_ranges(np.ones_like(counts), counts).astype(np.uint64)
        terms = mixed(
            self.hashes[concat_ranges(self.offsets[text_indices], counts)]
            + mixed(positions)
        )
        return mixed(np.add.reduceat(terms, lengths_to_offsets(counts)[:-1]))

    def spelled(self, positions: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Decode the words at ``positions`` into texts of ``lengths`` words each, joined by single spaces."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.ids[positions]), lengths), " "
        )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    counts = np.zeros(len(texts), np.int64)
    for batch_slice in text_slices(texts, _WORD_COUNT_BATCH_BYTES):
        tokens = _split_words(texts[batch_slice], VERBATIM)
        counts[batch_slice] = np.diff(
            lengths_to_offsets(pc.binary_length(tokens.values).to_numpy() > 0)[
                tokens.offsets.to_numpy()
            ]
        )
    return counts


def _split_words(texts: pa.Array, translation_table: bytes) -> pa.ListArray:
    # A slice shares its parent's buffer; concatenating copies out only the slice's bytes.
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    _, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(translation_table))
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, translated])
    )
