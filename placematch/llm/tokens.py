"""Tokenizes documents and splits the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from placematch.llm.arrays import expand_ranges, sizes_to_offsets
from placematch.llm.frames import (
    isolate_id_and_text,
    split_into_blocks,
    limit_arrow_batch_size,
)
from placematch.llm.words import to_utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 32 << 20

_PIECES_SCHEMA = "piece int, start bigint, length bigint, token_ids binary"
_WORDS_PER_CALL = 100
_PUNCTUATION = b".,"
# Words matching this pattern can be concatenated without affecting each other's tokenization.
_BATCHABLE_WORD_PATTERN = r"(?s)^ .*[\pL\pN\pP\pS]$"
_TOKEN_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_tokens``.

    Only a document's first piece may be shorter than ``max_tokens``. Returns one row per piece with
    all input columns except ``text``, plus ``piece`` (zero-based index), ``start`` (token offset),
    ``length`` and ``token_ids`` (packed little-endian uint32). A null or empty text yields a single
    piece containing ``end_id``. Duplicate input rows are each tokenized.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the driver. It
    defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` env variable.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least one")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    df, restore = isolate_id_and_text(docs)
    schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(_PIECES_SCHEMA).fields
    )
    column_names = schema.names

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_broadcast.value)
        for block in split_into_blocks(batches):
            ids, offsets = encoder.encode(to_utf8_bytes(block["text"]))
            ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_DTYPE)
            token_counts = np.diff(offsets) + 1
            row_idx, piece_idx = expand_ranges(
                np.zeros_like(token_counts), -(-token_counts // max_tokens)
            )
            end = (token_counts[row_idx] - 1) % max_tokens + 1 + piece_idx * max_tokens
            length = np.minimum(end, max_tokens)
            token_ids = _slice_buffer(
                ids.tobytes(), sizes_to_offsets(length) * _TOKEN_DTYPE.itemsize
            )
            passthrough_columns = block.drop_columns(["text"]).take(row_idx).columns
            piece_columns = [
                piece_idx.astype(np.int32),
                end - length,
                length,
                token_ids,
            ]
            yield pa.record_batch([*passthrough_columns, *piece_columns], column_names)

    limit_arrow_batch_size(docs.sparkSession)
    return restore(df.mapInArrow(tokenize_partition, schema))


class CachingEncoder:
    """Tokenizer wrapper that returns identical ids but caches them per distinct word.

    A byte-level tokenizer always starts a new token at a space adjacent to a visible character, and
    at a period or comma after a letter, so texts can safely be split there. Other tokenizer types
    are given whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_into_words(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        raw = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(raw) + 1, bool)
        if self._by_word and len(raw) > 2:
            codes = np.frombuffer(raw, np.uint8)
            is_visible = (codes > ord(" ")) & (codes <= ord("~"))
            is_boundary[1:-2] = (codes[1:-1] == ord(" ")) & (
                is_visible[:-2] | is_visible[2:]
            )
            punct_idx = (
                np.flatnonzero(
                    np.any([codes[1:] == punct for punct in _PUNCTUATION], axis=0)
                )
                + 1
            )
            is_boundary[punct_idx] = (codes[punct_idx - 1] >= ord("a")) & (
                codes[punct_idx - 1] <= ord("z")
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _slice_buffer(raw, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return ids.flatten().to_numpy(), offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_idx >= 0)
        cache_slots = np.full(len(words), -1)
        cache_slots[word_idx[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_slots < 0)
        is_batchable = pc.match_substring_regex(
            words.take(cache_misses).view(pa.string()), _BATCHABLE_WORD_PATTERN
        )
        for batchable, tokenize in (
            (True, self._tokenize_joined),
            (False, self._tokenize_apart),
        ):
            new_idx = cache_misses[
                is_batchable.to_numpy(zero_copy_only=False) == batchable
            ]
            cache_slots[new_idx] = len(self._words) + np.arange(len(new_idx))
            self._words = pa.concat_arrays([self._words, words.take(new_idx)])
            self._ids = pa.concat_arrays([self._ids, tokenize(words.take(new_idx))])
        return self._ids.take(cache_slots)

    def _tokenize_joined(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in concatenated batches, then split the ids by word using token lengths."""
        if self._by_word:
            batch_offsets = np.append(
                np.arange(0, len(words), _WORDS_PER_CALL), len(words)
            )
            texts = pc.binary_join(pa.ListArray.from_arrays(batch_offsets, words), b"")
            ids = self._tokenize_apart(texts).flatten()
            token_offsets = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
            word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
            if token_offsets[-1] == word_offsets[-1]:
                return pa.ListArray.from_arrays(
                    np.searchsorted(token_offsets, word_offsets), ids
                )
        return self._tokenize_apart(words)

    def _tokenize_apart(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            encode([text.decode(errors="replace")])[0].ids for text in texts.to_pylist()
        ]
        return pa.array(ids, self._ids.type)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _splits_into_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    spans_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(b" " + _PUNCTUATION)
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or spans_boundaries
        )
    )


def _slice_buffer(raw: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
