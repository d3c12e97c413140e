"""Extracts two independent feature views of a document: text content and page characteristics.

* The content view has character class ratios, repetition rates, and the frequencies of each
  label's learned ``LabelIndicators``.
* The page view uses no word-level features. It has the declared language, source and size, line
  layout statistics, and the compression ratio.

Each view starts with ``NUMERIC_FEATURE_COUNTS[view]`` continuous features, followed by indicators.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json, xxhash64

from placematch.llm.arrays import find_runs, hash_windows
from placematch.llm.character_grams import compute_ngram_features
from placematch.llm.frames import RestoreColumns, isolate_columns
from placematch.llm.lexicons import Lexicon, stem_counts
from placematch.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words, to_utf8_bytes

VIEWS = ("content", "page")
NUMERIC_FEATURE_COUNTS = {"content": 10, "page": 6}

_METADATA_TYPES = {"lang": "string", "source": "string", "n_chars": "bigint"}
_HASHED_SLOTS = {"lang": 16, "source": 32}
# The leading stems of a lexicon each get their own slot; the rest are hashed into shared slots.
_LEADING_STEMS = 32
_SHARED_STEM_SLOTS = 16

# Classes for the ratio features: uppercase, digits, sentence and other punctuation, whitespace.
_SENTENCE_MARKS = ".,"
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_MARKS.encode(),
    string.punctuation.encode().translate(None, _SENTENCE_MARKS.encode()),
    WHITE_SPACE,
)


class LabelIndicators(NamedTuple):
    """Word stems and character n-grams that predict a label's unwanted value."""

    lexicon: Lexicon
    grams: np.ndarray


def isolate_document_columns(docs: DataFrame) -> tuple[DataFrame, RestoreColumns]:
    """Apply ``isolate_columns`` to the id, the text and any metadata columns that are present."""
    column_names = {name.lower() for name in docs.columns}
    metadata_types = {
        name: dtype for name, dtype in _METADATA_TYPES.items() if name in column_names
    }
    return isolate_columns(docs, doc_id="bigint", text="string", **metadata_types)


def row_key(df: DataFrame) -> Column:
    """Build a non-null key that is equal for rows with the same id, text and metadata."""
    metadata = to_json(
        struct("doc_id", *(name for name in _METADATA_TYPES if name in df.columns))
    )
    return struct(
        xxhash64("doc_id").alias("id"), xxhash64(metadata, "text").alias("page")
    )


def extract_features(
    block: pa.RecordBatch, indicators: tuple[LabelIndicators, ...]
) -> dict[str, np.ndarray]:
    """Return a feature matrix for each view, with one row per document in the block."""
    texts = to_utf8_bytes(block["text"])
    views = {
        "content": _content_features(block, texts, indicators),
        "page": _page_features(block, texts),
    }
    return {
        name: np.column_stack(features).astype(np.float32)
        for name, features in views.items()
    }


def _content_features(
    block: pa.RecordBatch, texts: list[bytes], indicators: tuple
) -> list[np.ndarray]:
    words = Words(block["text"], NOT_ALPHANUMERIC, lower=True)
    hashes = words.names()
    trigrams = words.windows(3)
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    letter_counts = np.bincount(words.rows, words.ends - words.starts, len(texts))
    repeated_words, max_repeats = _count_repeats(words.rows, hashes, len(texts))
    repeated_trigrams, _ = _count_repeats(
        words.rows[trigrams], hash_windows(hashes, 3)[trigrams], len(texts)
    )
    return [
        np.array([_character_class_ratios(text) for text in texts]),
        np.log1p(words.counts),
        np.log1p(letter_counts * inv_word_counts),
        repeated_words * inv_word_counts,
        max_repeats * inv_word_counts,
        repeated_trigrams * inv_word_counts,
        *(
            _lexicon_features(words, indicator.lexicon, inv_word_counts)
            for indicator in indicators
        ),
        compute_ngram_features(texts, [indicator.grams for indicator in indicators]),
    ]


def _lexicon_features(
    words: Words, lexicon: Lexicon, inv_word_counts: np.ndarray
) -> np.ndarray:
    """Compute presence and density features for each stem slot and for the lexicon as a whole."""
    slots = np.arange(len(lexicon))
    tail_hashes = map(xxhash.xxh64_intdigest, lexicon[_LEADING_STEMS:])
    slots[_LEADING_STEMS:] = [
        _LEADING_STEMS + stem_hash % _SHARED_STEM_SLOTS for stem_hash in tail_hashes
    ]
    counts = stem_counts(words, lexicon, slots)
    present = counts > 0
    percent = 100 * counts * inv_word_counts[:, None]
    totals = present.sum(axis=1), percent.sum(axis=1)
    return np.column_stack([present, np.log1p(percent), *np.log1p(totals)])


def _character_class_ratios(text: bytes) -> list[float]:
    non_lowercase = text.translate(None, string.ascii_lowercase.encode())
    counts = (
        len(non_lowercase) - len(non_lowercase.translate(None, chars))
        for chars in _CHARACTER_CLASSES
    )
    return [count / max(len(text), 1) for count in counts]


def _count_repeats(
    rows: np.ndarray, hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each row's duplicate hashes, in total and for its most frequent hash."""
    keys = np.sort(rows << 32 | hashes.astype(np.uint32))
    run_starts, run_lengths = find_runs(keys)
    max_repeats = np.zeros(size, np.int64)
    np.maximum.at(max_repeats, keys[run_starts] >> 32, run_lengths - 1)
    return np.bincount(keys[run_starts] >> 32, run_lengths - 1, size), max_repeats


def _page_features(block: pa.RecordBatch, texts: list[bytes]) -> list[np.ndarray]:
    def get_metadata(name: str) -> list:
        return (
            block[name].to_pylist()
            if name in block.column_names
            else [None] * len(texts)
        )

    def one_hot_encode(name: str, num_slots: int) -> np.ndarray:
        values = ((value or "").encode() for value in get_metadata(name))
        slots = [xxhash.xxh64_intdigest(value) % num_slots for value in values]
        return np.eye(num_slots)[slots]

    compress = zstandard.ZstdCompressor(level=1).compress
    sizes = [
        max(size or len(text), 0) for size, text in zip(get_metadata("n_chars"), texts)
    ]
    return [
        np.log1p(sizes),
        np.array([min(len(compress(text)) / max(len(text), 1), 1) for text in texts]),
        np.array([_layout_features(text) for text in texts]),
        *(one_hot_encode(name, num_slots) for name, num_slots in _HASHED_SLOTS.items()),
    ]


def _layout_features(text: bytes) -> tuple[float, ...]:
    lines = text.split(b"\n")
    line_stats = len(lines), len(text) / len(lines), max(map(len, lines))
    return *np.log1p(line_stats), len(set(lines)) / len(lines)
