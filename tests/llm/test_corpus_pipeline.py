"""Tests for the corpus pipeline. All low-quality and toxic samples are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from placematch.llm.tables import read
from placematch.session import materialize, create_literal_df
from placematch.sources.tables import table_path
from tests.llm.support import (
    CLASHING_COLUMNS,
    assert_clashing_columns_preserved,
    prose,
    records,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_data_dir(
    spark, data_dir, docs: list, labels: list = (), benchmark: list = ()
) -> str:
    doc_rows = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in docs
    ]
    tables = {
        "documents": (doc_rows, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for table, (rows, schema) in tables.items():
        create_literal_df(spark, rows, schema).write.parquet(
            table_path(data_dir, table)
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: prose(rng, rng.randint(100, 400)) for n in range(100)}
    clean[8] = prose(rng, 30_000)
    low_quality = {
        n: prose(rng, 150).upper().replace(" ", "!! ") for n in range(100, 140)
    }
    toxic = {
        n: f"{prose(rng, 100)} nincompoop {prose(rng, 100)}" for n in range(140, 180)
    }
    question = prose(rng, 30)
    unique_text = prose(rng, 200)
    injected = {
        200: clean[1],
        201: clean[2].replace(" ", "  ", 1),
        202: f"{unique_text} {' '.join(clean[3].split()[10:70])}",
        203: f"{prose(rng, 100)} {question} {prose(rng, 100)}",
    }
    labels = [
        (n, int(n not in low_quality), int(n in toxic)) for n in range(180) if n % 8
    ]
    rows = [*(clean | low_quality | toxic | injected).items(), (0, clean[0])]
    data_dir = write_data_dir(spark, tmp_path, rows, labels, [(1, question)])

    docs = with_clashing_columns(read(spark, data_dir, "documents"), "n_words", "keep")
    extras = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = stage(spark, docs, data_dir)
        docs = materialize(docs)
        result = records(docs)
        assert docs.dtypes == input_dtypes
        assert_clashing_columns_preserved(result)
        assert all(row["n_chars"] == len(row["text"]) for row in result)
        texts = {row["doc_id"]: row["text"] for row in result}
        assert clean.items() <= texts.items()
        extras.append((len(result) - len(texts), sorted(texts.keys() - clean.keys())))
    assert extras == [
        (1, [200, 201, 202, 203]),
        (0, [202, 203]),
        (0, [202, 203]),
        (0, [202]),
    ]
    assert texts[202] == unique_text
    pieces = records(corpus_pipeline.pack_sequences(spark, docs, data_dir))
    assert {row["doc_id"] for row in pieces} == texts.keys()
    assert not set(CLASHING_COLUMNS) & pieces[0].keys()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda row: row["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == corpus_pipeline.SEQUENCE_TOKENS


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), ([(None, None), (2, None), (1, ""), (1, "")], [(1, 1)])],
)
def test_pipeline_handles_empty_and_null_input(spark, tmp_path, rows, packed):
    result = records(corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows)))
    assert [(row["doc_id"], row["length"]) for row in result] == packed
