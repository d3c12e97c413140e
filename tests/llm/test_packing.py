from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placematch.errors import BadInputError
from placematch.llm import packing, queries, tokens
from placematch.llm.packing import assemble_sequences, pack_best_fit, pack
from placematch.llm.tokens import (
    DEFAULT_TOKENIZER,
    CachingEncoder,
    tokenize_into_pieces,
)
from placematch.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    records,
    run_sql,
    with_clashing_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / DEFAULT_TOKENIZER).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = CachingEncoder(TOKENIZER_JSON)
FRAGMENTS = [*"   \n\t\x1c\x85\u00a0\u3000aé7.,'語€", "'s", "the", "<|endoftext|>"]


def reference_chunks(rows, size: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]
        boundaries = sorted({0, *range(len(ids), 0, -size)})
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            token_ids = np.array(ids[start:end], "<u4").tobytes()
            pieces[doc_id, piece, start, end - start, token_ids] += 1
    return pieces


def count_valid_sequences(result: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(result, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"] or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    bin_loads = [0]
    for size in sizes:
        bin_loads[
            bin_loads.index(max(load for load in bin_loads if load + size <= capacity))
        ] += size
        bin_loads += [0] if bin_loads[-1] else []
    return sorted(bin_loads[:-1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_caching_encoder_matches_tokenizer(texts):
    ids, offsets = ENCODER.encode([text.encode() for text in texts])
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_when_cache_overflows(monkeypatch, file):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 100)
    tokenizer_json = (TOKENIZER_DIR / file).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in (prose(random.Random(seed), 50, 30) for seed in range(3)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text.encode()])[0].tolist() == expected


def test_packed_sequences_round_trip_all_documents(spark, tiny_blocks):
    rng = random.Random(0)
    rows = [(n, prose(rng, rng.randrange(60))) for n in range(80)]
    rows += [rows[0], (None, "no id"), (90, None), (91, ""), (92, prose(rng, 20_000))]
    rows += [(100 + size, " a" * size) for size in (62, 63, 64, 127, 128)]
    docs = with_clashing_columns(documents(spark, rows), "length", "offset", "bin")
    packed = pack(tokenize_into_pieces(docs, max_tokens=64), 64)
    result = records(packed)
    count_valid_sequences(result, 64)
    assert_clashing_columns_preserved(result)
    sequences = {
        r["sequence_id"]: r["token_ids"] for r in records(assemble_sequences(packed))
    }
    unpacked = Counter(
        (r["doc_id"], r["piece"], r["start"], r["length"])
        + (sequences[r["sequence_id"]][4 * r["offset"] :][: 4 * r["length"]],)
        for r in result
    )
    assert unpacked == reference_chunks(rows, 64)


def test_report_on_sample_data(spark, sample_dir):
    rows = zip(
        *run_sql(sample_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    expected = {
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_chunks(rows, 1024)
    }
    result = records(queries.packed_pieces(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in result) == sorted(expected)
    assert (
        count_valid_sequences(result, 1024)
        < 1.02 * sum(r["length"] for r in result) / 1024
    )


def test_multilevel_packing_merges_underfilled_bins_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ITEMS", 12)
    rng = random.Random(1)
    sizes = [rng.randint(1, 6) for _ in range(1_500)]
    pieces = create_literal_df(
        spark, [(size,) for size in [*sizes, 0, None]], "length int"
    )
    result = records(pack(pieces, 400))
    assert len(result) == len(sizes) + 2
    assert count_valid_sequences(result, 400) < 1.35 * sum(sizes) / 400


def test_pieces_too_large_to_combine_get_separate_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ITEMS", 20)
    result = records(
        pack(create_literal_df(spark, [(60,)] * 200 + [(45,)], "length int"), 100)
    )
    assert count_valid_sequences(result, 100) == 201


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1))
def test_best_fit_matches_brute_force(sizes):
    bin_loads = np.bincount(pack_best_fit(sizes, 30)[0], sizes)
    assert sorted(bin_loads[bin_loads > 0]) == reference_best_fit(sizes, 30)


def test_empty_table_and_oversized_piece(spark):
    assert records(pack(tokenize_into_pieces(documents(spark, [])))) == []
    with pytest.raises(BadInputError):
        pack(create_literal_df(spark, [(1025,)], "length int"))
