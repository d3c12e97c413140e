"""Learns a lexicon of word stems that predict which labelled texts are flagged.

A stem is a whole word, such as ``scum``, or a prefix of longer words, such as ``scum*``. The two
are separate features because either may be harmless while the other is not.

Stems are selected by weighted covering (Lavrac et al., 2004): a flagged text is down-weighted for
each selected stem that it contains. This prevents the largest language or a large cluster of near
duplicates from dominating the top of the lexicon. Selection stops when no significant stem is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, endswith, expr, lit, octet_length

from placematch.llm.arrays import (
    group_into_lists,
    expand_ranges,
    flatten_lists,
    sizes_to_offsets,
    find_runs,
)
from placematch.llm.frames import map_blocks
from placematch.llm.words import NOT_ALPHANUMERIC, Words

Lexicon = tuple[bytes, ...]

_PREFIX_WILDCARD = b"*"
_PREFIX_LENGTHS = range(3, 13)
# Significance threshold: about one stem in 100,000 reaches this G statistic by chance.
MIN_G_STATISTIC = 18
MIN_FLAGGED_TEXTS = 3
_COVERED_TEXT_WEIGHT = 0.25


def stem_counts(
    words: Words, lexicon: Lexicon, columns: np.ndarray | None = None
) -> np.ndarray:
    """Return a text-by-stem count matrix. Stems with the same index in ``columns`` are summed."""
    columns = np.arange(len(lexicon)) if columns is None else columns
    counts = np.zeros((len(words.counts), columns.max(initial=-1) + 1), np.int32)
    if lexicon:
        rows, stem_ids = _find_stem_occurrences(words, lexicon)
        np.add.at(counts, (rows, columns[stem_ids]), 1)
    return counts


def telling_stems(labelled: DataFrame) -> Lexicon:
    """Return the stems of ``text`` significantly associated with ``flagged``, strongest first.

    The input must be bounded in bytes, because the candidate stems of every flagged row are
    collected to the driver.
    """
    n_total, n_flagged = labelled.selectExpr("count(*)", "count_if(flagged)").first()
    if not 0 < n_flagged < n_total:
        return ()
    deviance = expr("hits * ln(hits / expected) - hits + expected")
    is_prefix = endswith("stem", lit(_PREFIX_WILDCARD))
    candidates = (
        map_blocks(labelled, _count_stems, "stem binary, n bigint, hits double")
        .groupBy("stem")
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        .withColumn("expected", col("n") * (n_flagged / n_total))
        .filter(f"hits >= {MIN_FLAGGED_TEXTS} AND hits > expected")
        .orderBy(deviance.desc(), is_prefix, octet_length("stem"), "stem")
        .toArrow()
    )
    if not candidates.num_rows:
        return ()
    stems = tuple(candidates["stem"].to_pylist())

    def match_stems(block: pa.RecordBatch) -> dict:
        rows, stem_ids = _find_stem_occurrences(_words(block), stems)
        pairs = np.sort(rows * np.int64(len(stems)) + stem_ids)
        return {
            "entries": group_into_lists(
                *np.divmod(pairs[find_runs(pairs)[0]], len(stems)), block.num_rows
            )
        }

    matches = map_blocks(
        labelled.filter("flagged"), match_stems, "entries array<int>"
    ).toArrow()
    stems_by_text = matches["entries"].combine_chunks()
    # Sort the texts so that weight sums, and therefore ties between stems, are deterministic.
    order = sorted(
        range(n_flagged), key=lambda i: stems_by_text[i].values.to_numpy().tobytes()
    )
    false_positives = candidates["n"].to_numpy() - candidates["hits"].to_numpy()
    return _select_covering_stems(
        stems, stems_by_text.take(order), false_positives, n_total - n_flagged
    )


def _find_stem_occurrences(
    words: Words, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and lexicon index of every occurrence of a lexicon stem."""
    # Prefilter by prefix, so stems are extracted only from the few words that could match.
    prefixes = np.array([stem[: _PREFIX_LENGTHS[0]] for stem in lexicon], "S8").view(
        "<u8"
    )
    candidates = np.flatnonzero(
        pc.is_in(words.prefixes(_PREFIX_LENGTHS[0]), pa.array(prefixes))
    )
    word_indices, stems = _extract_stems(words.strings().take(candidates))
    lexicon_indices = pc.index_in(
        stems.dictionary, pa.array(lexicon, pa.binary())
    ).fill_null(-1)
    stem_ids = lexicon_indices.take(stems.indices).to_numpy()
    return words.rows[candidates[word_indices[stem_ids >= 0]]], stem_ids[stem_ids >= 0]


def _words(block: pa.RecordBatch) -> Words:
    return Words(block["text"], NOT_ALPHANUMERIC, lower=True)


def _extract_stems(words: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the word index and bytes of every stem, computed once per distinct word."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    lengths = pc.binary_length(vocabulary).to_numpy()
    stem_word_ids = [np.arange(len(lengths))]
    stems = [vocabulary]
    for length in _PREFIX_LENGTHS:
        stem_word_ids.append(np.flatnonzero(lengths > length))
        prefixes = pc.binary_slice(vocabulary.take(stem_word_ids[-1]), 0, length)
        stems.append(pc.binary_join_element_wise(prefixes, _PREFIX_WILDCARD, b""))
    stem_word_ids = np.concatenate(stem_word_ids)
    offsets = sizes_to_offsets(np.bincount(stem_word_ids))
    word_indices, positions = expand_ranges(offsets[word_ids], offsets[word_ids + 1])
    word_order = np.argsort(stem_word_ids, kind="stable")
    return word_indices, pa.concat_arrays(stems).dictionary_encode().take(
        word_order[positions]
    )


def _count_stems(block: pa.RecordBatch) -> dict:
    """Return each stem's document frequency in a block, overall and among flagged texts."""
    words = _words(block)
    word_indices, stems = _extract_stems(words.strings())
    pairs = np.sort(
        stems.indices.to_numpy() * np.int64(block.num_rows) + words.rows[word_indices]
    )
    stem_ids, rows = np.divmod(pairs[find_runs(pairs)[0]], block.num_rows)
    hits = np.bincount(stem_ids, block["flagged"].to_numpy(zero_copy_only=False)[rows])
    return {"stem": stems.dictionary, "n": np.bincount(stem_ids), "hits": hits}


def _select_covering_stems(
    stems: Lexicon,
    stems_by_text: pa.ListArray,
    false_positives: np.ndarray,
    n_unflagged: int,
) -> Lexicon:
    """Select stems greedily. ``stems_by_text`` lists the stem indices in each flagged text.

    A stem must be significant, either over all texts or over those that remain to be covered.
    """
    text_ids, stem_ids = map(np.asarray, flatten_lists(stems_by_text))
    offsets = stems_by_text.offsets.to_numpy()
    overlaps = _find_overlapping_stems(stems)
    weights = np.ones(len(stems_by_text))
    hits = np.bincount(stem_ids, minlength=len(stems)).astype(float)
    selected, (significant, redundant) = [], np.zeros((2, len(stems)), bool)
    while True:
        g_scores = g_statistic(hits, false_positives, weights.sum(), n_unflagged)
        significant |= g_scores >= MIN_G_STATISTIC
        eligible = np.flatnonzero(significant & ~redundant)
        if not len(eligible):
            return tuple(selected)
        best = eligible[g_scores[eligible].argmax()]
        selected.append(stems[best])
        redundant[overlaps[best]] = True
        covered = text_ids[stem_ids == best]
        weight_deltas = weights[covered] * (1 - _COVERED_TEXT_WEIGHT)
        covered_indices, positions = expand_ranges(
            offsets[covered], offsets[covered + 1]
        )
        weights[covered] -= weight_deltas
        hits -= np.bincount(
            stem_ids[positions], weight_deltas[covered_indices], len(stems)
        )


def _find_overlapping_stems(stems: Lexicon) -> list[list[int]]:
    """For each stem, return the indices of the stems that it subsumes or is subsumed by."""
    stem_ids = {stem: stem_id for stem_id, stem in enumerate(stems)}
    overlaps = [[stem_id] for stem_id in range(len(stems))]
    for stem, stem_id in stem_ids.items():
        for prefix in (stem[:length] + _PREFIX_WILDCARD for length in _PREFIX_LENGTHS):
            if prefix in stem_ids and _subsumes(prefix, stem):
                overlaps[stem_id].append(stem_ids[prefix])
                overlaps[stem_ids[prefix]].append(stem_id)
    return overlaps


def _subsumes(stem: bytes, other: bytes) -> bool:
    """Return whether every word that matches ``other`` also matches ``stem``."""
    if not stem.endswith(_PREFIX_WILDCARD):
        return stem == other
    return other.startswith(stem[:-1]) and len(other) >= len(stem)


def g_statistic(
    hits, false_positives, n_flagged: float, n_unflagged: int
) -> np.ndarray:
    """Return the G statistic of each stem, or zero if it is associated with unflagged texts."""

    def log_likelihood(*counts):
        counts = [np.maximum(count, 1e-12) for count in counts]
        return sum(count * np.log(count / sum(counts)) for count in counts)

    without_stem = log_likelihood(n_flagged - hits, n_unflagged - false_positives)
    log_ratio = (
        log_likelihood(hits, false_positives)
        + without_stem
        - log_likelihood(n_flagged, n_unflagged)
    )
    return np.where(hits * n_unflagged > false_positives * n_flagged, 2 * log_ratio, 0)
