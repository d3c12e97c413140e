"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance ``d`` are within ``d // 2`` on at least one of their two
segments. Each distinct fingerprint is therefore indexed in one hash table per segment and probes a
small Hamming ball around its own value; candidates are then verified on all 64 bits. Using 32-bit
segments keeps buckets to a handful of entries even for tens of billions of documents.

Fingerprints are deduplicated before the search. Buckets skewed by near-duplicates are re-indexed
on the other segment, and tasks emit a spanning forest of their edges instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    md5,
    unhex,
)

from placematch.llm.arrays import expand_ranges, sizes_to_offsets, find_runs
from placematch.llm.frames import (
    isolate_id_and_text,
    with_block_columns,
    join_on_keys,
    rebatch_by_key,
)
from placematch.llm.words import to_utf8_bytes
from placematch.operators.components import contract_to_stars, connected_components
from placematch.operators.skew import broadcast_if_small, single_pass_lookup_join
from placematch.session import materialize, materialize_all

SHINGLE_SEED = 42
CROWDED_BUCKET = 4_000

_COMPARISONS_PER_BATCH = 1_000_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns each row without its text, adding ``fingerprint`` (a signed 64-bit integer),
    ``component_id`` (the group's smallest ``doc_id``; null only if all its ids are null) and
    ``component_key`` (the group's smallest fingerprint). Texts with no words have fingerprint zero
    and are grouped like any other. Duplicate input rows are preserved.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")
    df, restore = isolate_id_and_text(docs)

    def add_fingerprints(block: pa.RecordBatch) -> dict:
        hashes = map(fingerprint, to_utf8_bytes(block["text"]), repeat(shingle_words))
        return {"fingerprint": np.fromiter(hashes, np.uint64).view(np.int64)}

    df = materialize(
        with_block_columns(df, add_fingerprints, "fingerprint bigint", drop=["text"])
    )
    fingerprint_aggs = F.min("doc_id").alias("first_id"), count("*").alias("copies")
    distinct_df = materialize(df.groupBy("fingerprint").agg(*fingerprint_aggs))
    # Two Python operators in one stage would double the workers, which the executor keeps alive.
    edges = materialize(
        link_similar_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )
    components = connected_components(edges).toDF("fingerprint", "component_key")
    members = materialize(
        distinct_df.join(components, "fingerprint", "left").withColumn(
            "component_key", coalesce("component_key", "fingerprint")
        )
    )
    # Most rows are singleton groups, so leave them out of the lookup table.
    group_aggs = F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
    groups = (
        members.groupBy("component_key")
        .agg(*group_aggs)
        .filter("size > 1")
        .drop("size")
    )
    members = members.select("fingerprint", "component_key")
    group_lookup = materialize(
        single_pass_lookup_join(
            members, materialize(groups), ["component_key"], "inner"
        )
    )
    fallbacks = {"component_key": "fingerprint", "component_id": "doc_id"}
    labelled = single_pass_lookup_join(df, group_lookup, ["fingerprint"])
    return restore(
        labelled.withColumns(
            {name: coalesce(name, fallbacks[name]) for name in fallbacks}
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per ``near_duplicate_groups`` group.

    The other rows are removed by an anti join on a digest of id and text. Full texts are only
    grouped when a retained row has exact duplicates.
    """
    df, restore = isolate_id_and_text(docs)
    row_key = concat_ws(":", expr("nvl(string(doc_id), '')"), "text")
    df = df.withColumn("identity", unhex(md5(row_key)))
    groups = near_duplicate_groups(
        df.select("doc_id", "text", "identity"), shingle_words, max_distance
    )
    is_first = expr("doc_id <=> component_id AS is_first")
    key_counts = materialize(
        groups.groupBy("identity", "component_key", is_first).count()
    )
    candidates = key_counts.filter("is_first").groupBy("component_key")
    canonical = materialize(
        candidates.agg(expr("min(struct(identity, count)) row")).select("row.*")
    )
    drop_keys = key_counts.join(
        canonical.filter("count = 1"), "identity", "left_anti"
    ).select("identity")
    drop_keys, duplicate_keys = materialize_all(
        drop_keys, canonical.filter("count > 1").select("identity")
    )
    result = join_on_keys(df, drop_keys, "left_anti")
    if not duplicate_keys.isEmpty():
        deduplicated = join_on_keys(df, duplicate_keys, "left_semi").dropDuplicates(
            ["identity"]
        )
        result = result.unionByName(deduplicated)
    return restore(result.drop("identity"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a bitwise majority vote over the XXH64 of each lowercased shingle.

    Ties give a zero bit. A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big")


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all fingerprints within ``max_distance``, possibly transitively.

    ``fingerprints`` must be distinct and materialized.
    """
    entries = fingerprints.selectExpr(
        "fingerprint", "explode(array(0, 32)) AS shift"
    ).selectExpr(
        "fingerprint",
        "shiftleft(bigint(shift), 32) | (shiftright(fingerprint, shift) & 4294967295) AS bucket",
        "shiftright(fingerprint, 32 - shift) AS rest",
    )
    probes = _probe_neighbour_buckets(entries, max_distance // 2).withColumn(
        "is_entry", expr("flip = 0")
    )
    oversized = entries.groupBy("bucket").count().filter(col("count") > CROWDED_BUCKET)
    hot_buckets = materialize(
        _probe_neighbour_buckets(oversized, max_distance // 2)
        .select("bucket")
        .distinct()
    )
    if not hot_buckets.isEmpty():
        hot_buckets = broadcast_if_small(hot_buckets)
        reindexed = _probe_other_segment(
            probes.join(hot_buckets, "bucket", "left_semi"), max_distance
        )
        probes = probes.join(hot_buckets, "bucket", "left_anti").unionByName(reindexed)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_key(batches, "bucket"):
            yield from _verify_candidate_links(buckets, max_distance)

    partitioned = probes.select("bucket", "fingerprint", "is_entry").repartition(
        "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        verify_partition, "node bigint, component bigint"
    )


def _hamming_ball(bits: int, radius: int) -> Column:
    bit_sets = (
        bit_set
        for size in range(radius + 1)
        for bit_set in combinations(range(bits), size)
    )
    masks = ", ".join(f"{sum(1 << bit for bit in bit_set)}L" for bit_set in bit_sets)
    return explode(expr(f"array({masks})"))


def _probe_neighbour_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Emit a probe per bucket within ``radius``. In each pair, only the higher probes the lower."""
    probes = entries.withColumn("flip", _hamming_ball(32, radius)).filter(
        "bucket ^ flip <= bucket"
    )
    return probes.withColumn("bucket", expr("bucket ^ flip"))


def _probe_other_segment(probes: DataFrame, max_distance: int) -> DataFrame:
    """Re-index buckets on each half of the other segment, capping them at 2^16 entries."""
    sub_bucket_columns = {
        "bucket": expr(
            "xxhash64(bucket, half, (shiftright(rest, half) & 65535) ^ rest_flip)"
        ),
        "is_entry": expr("is_entry AND rest_flip = 0"),
    }
    return (
        probes.withColumn("half", expr("explode(array(0, 16))"))
        .withColumn("rest_flip", _hamming_ball(16, max_distance // 2))
        .filter(f"bit_count(flip) + 2 * bit_count(rest_flip) <= {max_distance}")
        .withColumns(sub_bucket_columns)
        .drop("half", "rest_flip")
    )


def _verify_candidate_links(
    buckets: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    bucket_ids = buckets["bucket"].to_numpy()
    fingerprints = buckets["fingerprint"].to_numpy()
    is_entry = buckets["is_entry"].to_numpy(zero_copy_only=False)
    entries = fingerprints[is_entry]
    starts, ends = (
        np.searchsorted(bucket_ids[is_entry], bucket_ids, side)
        for side in ("left", "right")
    )
    for offset, size in zip(
        *find_runs(sizes_to_offsets(ends - starts)[:-1] // _COMPARISONS_PER_BATCH)
    ):
        probe_idx, entry_idx = expand_ranges(
            starts[offset : offset + size], ends[offset : offset + size]
        )
        a = fingerprints[offset + probe_idx]
        b = entries[entry_idx]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
            a != b
        )
        if is_match.any():
            yield contract_to_stars(pa.table({"a": a[is_match], "b": b[is_match]}))
