"""Tokenize a batch of texts into flat word arrays and map word masks back to the texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pannier.llm.blocks import lengths_to_offsets, to_struct_array

#: Spans of word positions within a text; ``stop`` is exclusive.
SPANS_TYPE = "array<struct<start int, stop int>>"


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match the regex."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null texts as one flat byte array, along with the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def covered(start: np.ndarray, stop: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of which of ``length`` positions fall in any range. Ranges may overlap."""
    deltas = np.bincount(start, minlength=length + 1) - np.bincount(
        stop, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Word ``i`` is ``data[start[i]:stop[i]]``.

    Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``, and ``byte_bounds`` holds
    the corresponding byte offsets. ``owner`` maps each word to the index of its text.
    """

    data: np.ndarray
    is_word_byte: np.ndarray
    byte_bounds: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        """Tokenize each text into maximal runs of ``word_bytes``."""
        data, byte_offsets = flatten_bytes(texts)
        is_word_byte = word_bytes[data]
        prev_in_word = np.append(False, is_word_byte)
        next_in_word = np.append(is_word_byte, False)
        mid_word = prev_in_word & next_in_word
        mid_word[byte_offsets] = False
        start = np.flatnonzero(next_in_word & ~mid_word)
        stop = np.flatnonzero(prev_in_word & ~mid_word)
        word_offsets = np.searchsorted(start, byte_offsets)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        return cls(
            data, is_word_byte, byte_offsets, start, stop, word_offsets, text_idx
        )

    def __len__(self) -> int:
        return len(self.start)

    @property
    def per_text(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def values(self, translation_table: np.ndarray | None = None) -> pa.Array:
        """Return the words as byte strings, optionally mapping each byte through a lookup table."""
        word_data = self.data[self.is_word_byte]
        word_data = (
            word_data if translation_table is None else translation_table[word_data]
        )
        return unflatten_bytes(word_data, lengths_to_offsets(self.stop - self.start))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owner[mask], minlength=len(self.bounds) - 1)

    def position(self, word_idx: np.ndarray) -> np.ndarray:
        """Convert flat word indices to positions within their texts."""
        return word_idx - self.bounds[self.owner[word_idx]]

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a window of ``width`` words within one text."""
        return np.arange(len(self)) + width <= self.bounds[self.owner + 1]

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words in each text's spans, which may overlap or exceed the text."""
        text_idx = spans.value_parent_indices().to_numpy()
        flat_spans = spans.flatten()
        low = self.bounds[text_idx]
        high = self.bounds[text_idx + 1]
        start, stop = (
            np.clip(low + field.to_numpy(), low, high) for field in flat_spans.flatten()
        )
        return covered(start, stop, len(self))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words selected by ``mask``, as ``SPANS_TYPE``."""
        first, last = self._runs(mask)
        runs = to_struct_array(start=self.position(first), stop=self.position(last) + 1)
        return pa.ListArray.from_arrays(np.searchsorted(first, self.bounds), runs)

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove each run of words selected by ``mask``, returning null for unchanged texts.

        Separators around a removed run are preserved, so adjacent words are never concatenated.
        """
        first, last = self._runs(mask)
        texts = [None] * len(self.per_text)
        run_offsets = np.searchsorted(first, self.bounds)
        for text_idx in np.flatnonzero(np.diff(run_offsets)):
            runs = slice(run_offsets[text_idx], run_offsets[text_idx + 1])
            starts = [self.byte_bounds[text_idx], *self.stop[last[runs]]]
            stops = [*self.start[first[runs]], self.byte_bounds[text_idx + 1]]
            texts[text_idx] = b"".join(
                self.data[start:stop] for start, stop in zip(starts, stops)
            )
        return pa.array(texts, pa.binary())

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_idx = np.flatnonzero(mask)
        # Adding the text index creates a gap between texts, so runs never cross a text boundary.
        is_boundary = (
            np.diff(word_idx + self.owner[word_idx], prepend=-2, append=-2) != 1
        )
        return word_idx[is_boundary[:-1]], word_idx[is_boundary[1:]]
