"""Vectorised word tokenisation and hashing for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from placematch.llm.arrays import (
    group_into_lists,
    expand_ranges,
    mix_hash,
    sizes_to_offsets,
    find_runs,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Half-open ranges of zero-based word positions within a text.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
SPAN_REMOVAL_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``raw[starts[i]:ends[i]]`` and belongs to text ``rows[i]``. Text ``r`` has
    ``counts[r]`` words, starting at index ``offsets[r]``. ``lower`` affects only A to Z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        encoded_texts = to_utf8_bytes(texts)
        raw = b" ".join([b"", *encoded_texts, b" " * _CHUNK_BYTES])
        self.texts, self.separators = texts, separators
        self.raw = raw.lower() if lower else raw
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(raw.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = (
            sizes_to_offsets([len(text) + 1 for text in encoded_texts]) + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(encoded_texts)), self.counts)
        self._spaced_words = None

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        offsets = sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        word_bytes = self.raw.translate(None, self.separators)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each half-open index range, with a space after every word."""
        buffer, offsets = self._spaced
        return (
            buffer[start:end]
            for start, end in zip(offsets[starts].tolist(), offsets[ends].tolist())
        )

    def prefixes(self, size: int) -> np.ndarray:
        """Return each word's first ``size`` bytes (at most eight) as a little-endian integer."""
        return self._bytes_at(self.starts, np.minimum(self.ends - self.starts, size))

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, deterministic across tasks."""
        sizes = self.ends - self.starts
        hashes = mix_hash(self._bytes_at(self.starts, sizes))
        long_words = np.flatnonzero(sizes > _CHUNK_BYTES)
        range_idx, chunk_idx = expand_ranges(
            np.ones_like(long_words), -(-sizes[long_words] // _CHUNK_BYTES)
        )
        word_idx = long_words[range_idx]
        byte_offsets = chunk_idx * _CHUNK_BYTES
        chunks = self._bytes_at(
            self.starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
        )
        np.add.at(hashes, word_idx, mix_hash(chunks ^ mix_hash(chunk_idx)))
        return mix_hash(hashes + sizes.view(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + width <= self.offsets[1:][self.rows]
        )

    def count(self, selected: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.rows[selected], minlength=len(self.counts))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return the words selected by ``mask`` as one ``SPANS_TYPE`` value per text."""
        rows, run_starts, run_ends = self._stretches(mask)
        bounds = [run_starts - self.offsets[rows], run_ends - self.offsets[rows]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return group_into_lists(rows, spans, len(self.counts))

    def cut(self, remove_mask: np.ndarray) -> dict:
        """Remove the selected words and their trailing separators.

        Returns the columns of ``SPAN_REMOVAL_SCHEMA``.
        """
        texts = self.texts.cast(pa.large_binary()).to_pylist()
        rows, run_starts, run_ends = self._stretches(remove_mask)
        text_ends = self.text_starts[1:] - 1
        resume_offsets = np.minimum(
            np.append(self.starts, len(self.raw))[run_ends], text_ends[rows]
        )
        for first_run, num_runs in zip(*find_runs(rows)):
            row = rows[first_run]
            row_runs = slice(first_run, first_run + num_runs)
            keep_ends = [*self.starts[run_starts[row_runs]], text_ends[row]]
            keep_ranges = zip(
                [self.text_starts[row], *resume_offsets[row_runs]], keep_ends
            )
            texts[row] = b"".join(
                self.raw[start:end] for start, end in keep_ranges
            ).rstrip(self.separators)
        return {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": self.counts,
            "n_removed": self.count(remove_mask),
            "removed_spans": self.spans(remove_mask),
        }

    @property
    def _spaced(self) -> tuple[bytes, np.ndarray]:
        if self._spaced_words is None:
            to_spaces = bytes.maketrans(self.separators, b" " * len(self.separators))
            normalised = np.frombuffer(self.raw.translate(to_spaces), np.uint8)
            keep_mask = normalised != ord(" ")
            keep_mask[self.ends] = True
            self._spaced_words = normalised[keep_mask].tobytes(), sizes_to_offsets(
                self.ends - self.starts + 1
            )
        return self._spaced_words

    def _bytes_at(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        chunks = np.ndarray(
            len(self.raw) - _CHUNK_BYTES + 1, "<u8", self.raw, strides=(1,)
        )
        return chunks[starts] & _CHUNK_MASKS[np.minimum(sizes, _CHUNK_BYTES)]

    def _stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and exclusive end of each maximal run of selected words."""
        run_starts, run_lengths = find_runs(mask, self.rows)
        run_starts, run_lengths = (
            run_starts[mask[run_starts]],
            run_lengths[mask[run_starts]],
        )
        return self.rows[run_starts], run_starts, run_starts + run_lengths
