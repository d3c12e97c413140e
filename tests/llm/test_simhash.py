from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from placematch.llm import queries, simhash
from placematch.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    near_duplicate_groups,
)
from placematch.operators.components import connected_components
from placematch.session import materialize, create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    records,
    run_sql,
    make_overlapping_corpus,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_component_labels(values: set[int], max_distance: int) -> dict[int, int]:
    labels: dict[int, int] = {}
    for start in sorted(values):
        stack = [] if start in labels else [start]
        while stack:
            value = stack.pop()
            unvisited = values - labels.keys()
            neighbours = [
                other
                for other in unvisited
                if ((other ^ value) % 2**64).bit_count() <= max_distance
            ]
            labels.update(dict.fromkeys(neighbours, start))
            stack += neighbours
    return labels


def reference_groups(rows: list) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    labels = reference_component_labels({value for _, value in fingerprints}, 3)
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(labels[value], doc_id)
    return Counter(
        (doc_id, value, min_doc_ids.get(labels[value]))
        for doc_id, value in fingerprints
    )


def test_groups_match_brute_force(spark, either_path):
    base_text = prose(random.Random(1), 600)
    rows = make_overlapping_corpus() + [
        (800 + n, f"{base_text} Edit{n}") for n in range(30)
    ]
    rows += [(900, "One"), (901, "oNE"), (902, "two  Words"), (903, "É"), (904, "é")]
    result = records(
        near_duplicate_groups(with_clashing_columns(documents(spark, rows), "flip"))
    )
    actual = Counter(
        (r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in result
    )
    assert actual == reference_groups(rows)
    assert_clashing_columns_preserved(result)


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = zip(
        *run_sql(sample_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    expected = {
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_groups(rows)
    }
    assert (
        set(map(tuple, queries.near_duplicates(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "crowded"), [(0, 99), (3, 9_999), (3, 3), (4, 20)]
)
def test_similarity_search_preserves_connected_components(
    spark, monkeypatch, distance, crowded
):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowded)
    rng, values = random.Random(distance), set()
    for _ in range(30):
        cluster, bits = [rng.getrandbits(64)], rng.choice(
            [range(64), range(34), range(30, 64)]
        )
        for _ in range(30):
            flipped_bits = rng.sample(bits, rng.randint(1, 5))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        values.update(value - 2**63 for value in cluster)
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    labels = dict(
        connected_components(
            link_similar_fingerprints(fingerprints_df, distance)
        ).collect()
    )
    assert {v: labels.get(v, v) for v in values} == reference_component_labels(
        values, distance
    )


def test_dropping_few_duplicates_does_not_sort_or_shuffle_texts(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "quite another text")]
    deduplicated_df = drop_near_duplicates(materialize(documents(spark, rows)))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert (
        "Exchange hash"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_keeps_exactly_one_row_per_group(spark, either_path):
    a, b, c, d = (prose(random.Random(seed), 200) for seed in range(4))
    rows = [
        (5, a),
        (3, a.upper()),
        (3, a.upper()),
        (None, a),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
    ]
    deduplicated = records(
        drop_near_duplicates(documents(spark, [*rows, (9, None), (10, "")]))
    )
    expected = [(3, a.upper()), (7, b), (7, c), (None, d), (9, None)]
    assert Counter(tuple(row.values()) for row in deduplicated) == Counter(expected)


def test_empty_table(spark):
    assert records(near_duplicate_groups(documents(spark, []))) == []
