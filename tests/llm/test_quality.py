"""Tests for quality and toxicity filtering. Junk text, toxic terms and sources are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from placematch.llm import quality, queries
from placematch.llm.document_views import VIEWS, extract_features
from placematch.llm.quality import (
    co_train,
    drop_rejected,
    classify_documents,
    fit_corpus,
)
from placematch.llm.tables import read
from placematch.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    records,
    with_clashing_columns,
)
from tests.support import assert_same_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    docs = read(spark, sample_dir, "documents")
    labels = read(spark, sample_dir, "labels")
    model = co_train(docs, labels.where("doc_id % 4 != 0"))
    rows = (
        classify_documents(docs, model)
        .join(labels.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    for label in ("quality", "toxic"):
        assert ((rows[f"{label}_score"] > 0.5) == rows[label]).mean() >= 0.95
        assert ((rows[f"{label}_score"] - rows[label]) ** 2).mean() < 0.04
    assert rows.keep[(rows.quality == 1) & (rows.toxic == 0)].mean() >= 0.97


def test_detects_toxic_documents_in_every_language(spark, sample_dir):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs = read(spark, larger_dir, "documents")
    labels = read(spark, larger_dir, "labels")
    model = co_train(docs, labels.where("doc_id % 4 != 0"))
    held_out = docs.join(labels.where("doc_id % 4 = 0 AND quality = 1"), "doc_id")
    keep_rate = (
        classify_documents(held_out, model)
        .toPandas()
        .groupby(["toxic", "lang"])
        .keep.mean()
    )
    assert keep_rate[0].min() >= 0.99
    assert keep_rate[1].max() <= 0.05


def test_report_scores_every_document(spark, sample_dir):
    report = queries.document_quality(spark, sample_dir).dropna()
    assert report.count() == read(spark, sample_dir, "documents").count()


def test_page_view_pseudo_labels_train_content_view_on_unseen_junk(spark):
    rng = random.Random(0)

    def make_alphabetic_text() -> str:
        return prose(rng, 60).translate(str.maketrans("0123456789", "abcdefghij"))

    good_rows = [(n, make_alphabetic_text(), "en", "library", None) for n in range(600)]
    uppercase_rows = [
        (1_000 + n, make_alphabetic_text().upper(), "en", "farm", None)
        for n in range(200)
    ]
    digit_rows = [(2_000 + n, prose(rng, 60), "en", "farm", None) for n in range(400)]
    labels = [(row[0], 1, 0) for row in good_rows[:200]] + [
        (row[0], 0, 0) for row in uppercase_rows
    ]
    docs = create_literal_df(
        spark, good_rows + uppercase_rows + digit_rows, DOCUMENTS_SCHEMA
    )

    def get_mean_digit_rows_score(rounds: int) -> float:
        model = co_train(
            docs,
            create_literal_df(spark, labels, LABELS_SCHEMA),
            {"quality": 1},
            rounds,
        )
        assert all(counts["quality", "content"] > 400 for counts in model.exchanged)
        scored_df = classify_documents(docs.where("doc_id >= 2000"), model)
        return scored_df.selectExpr("avg(quality_content_score)").first()[0]

    assert get_mean_digit_rows_score(rounds=0) > 0.9
    assert get_mean_digit_rows_score(rounds=2) < 0.1


def test_detects_many_unrelated_toxic_terms(spark):
    rng = random.Random(0)
    words = rng.sample(list(map("".join, product("bcdfghjklm", repeat=3))), 120)
    texts = [f"{prose(rng, 30)} {words[n % 120]}" for n in range(4_920)]
    labels = create_literal_df(
        spark, [(n, None, n % 2) for n in range(4_800)], LABELS_SCHEMA
    )
    docs = documents(spark, list(enumerate(texts)))
    kept_df = drop_rejected(docs.where("doc_id >= 4800"), co_train(docs, labels))
    assert {row.doc_id for row in kept_df.collect()} == set(range(4_800, 4_920, 2))


def test_detects_toxic_terms_in_text_without_spaces(spark):
    rng = random.Random(0)

    def make_cjk_text(length: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(800)) for _ in range(length))

    toxic_terms = [make_cjk_text(2), make_cjk_text(3), make_cjk_text(4), "nincompoop"]
    infixes = (
        make_cjk_text(3) if n % 5 else rng.choice(toxic_terms) for n in range(1_400)
    )
    texts = [
        make_cjk_text(rng.randrange(20, 90)) + infix + make_cjk_text(40)
        for infix in infixes
    ]
    labels = create_literal_df(
        spark, [(n, None, int(n % 5 == 0)) for n in range(900)], LABELS_SCHEMA
    )
    verdicts = fit_corpus(documents(spark, list(enumerate(texts))), labels).verdicts()
    rejected_ids = {
        row.doc_id for row in verdicts.where("doc_id >= 900 AND NOT keep").collect()
    }
    toxic_ids = set(range(900, 1_400, 5))
    assert len(rejected_ids & toxic_ids) >= 97 and len(rejected_ids - toxic_ids) <= 4


def test_stored_features_give_same_verdicts_as_raw_text(spark, request):
    rng = random.Random(2)
    rows = [
        (n, prose(rng, 30) + " you dolt" * (n % 2), "en", "web", 9) for n in range(200)
    ]
    rows += [(doc_id, *row[1:]) for doc_id in (None, 300, 300) for row in rows[:2]]
    rows += [(None, None, None, None, None)]
    docs = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA), "key", "keep"
    )
    fitted = fit_corpus(
        docs,
        create_literal_df(spark, [(n, None, n % 2) for n in range(150)], LABELS_SCHEMA),
    )
    verdicts = fitted.verdicts()
    kept_rows = records(fitted.kept())
    expected = classify_documents(docs, fitted.model).select(verdicts.columns)
    assert_same_table(verdicts.toArrow(), expected.toArrow())
    assert [row["text"] for row in kept_rows if row["doc_id"] == 300] == [
        rows[0][1]
    ] * 2
    assert sorted(kept_rows, key=str) == sorted(
        records(drop_rejected(docs, fitted.model)), key=str
    )
    request.getfixturevalue("tiny_slices")
    assert sorted(kept_rows, key=str) == sorted(records(fitted.kept()), key=str)


def test_labelled_sample_fits_byte_budget_without_truncating_texts(spark):
    texts = [(f"{n:0100}",) for n in range(50)] + [("x" * 5_000,), (None,)]
    sampled = quality._sample_within_byte_budget(
        create_literal_df(spark, texts, "text string"), 1_050
    ).collect()
    assert sorted(len(row.text or "") for row in sampled) == [0] + [100] * 10


def test_handles_edge_case_rows_with_capped_training_sample(spark):
    rng = random.Random(1)
    texts = [prose(rng, 50) + " you nincompoop" * (n % 3 == 0) for n in range(400)]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    rows += [rows[0], (None, None, None, None, None), (500, "", "", "", -1)]
    rows += [(501, prose(rng, 100_000), "xx", "new", 2**62)]
    labels = [(n, None, int(n % 3 == 0)) for n in range(400)]
    labels += [labels[0], (1, None, 1), (None, 1, 1), (999, 1, 0)]
    docs = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA), "keep", "content", "label_0"
    )
    model = co_train(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA), max_labelled=150
    )
    assert list(model.models) == ["toxic"]
    result = records(classify_documents(docs, model))
    assert len(result) == len(rows)
    assert all(
        0 <= row["toxic_score"] <= 1 and row["quality_score"] is None for row in result
    )
    kept_rows = records(drop_rejected(docs.where("doc_id < 400"), model))
    assert {row["doc_id"] for row in kept_rows} == {n for n in range(400) if n % 3}
    assert_clashing_columns_preserved(kept_rows)
    assert kept_rows[0]["keep"] == "kept"


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_keeps_all_documents_without_labels_or_metadata(spark, rows):
    docs = documents(spark, rows)
    fitted = fit_corpus(docs, create_literal_df(spark, [], LABELS_SCHEMA))
    assert (
        drop_rejected(docs, fitted.model).count() == fitted.kept().count() == len(rows)
    )


@pytest.fixture(scope="module")
def small_corpus(spark):
    """Return documents, labels for a third of them, and a model trained only on those labels."""
    rng = random.Random(0)
    variants = [(str.upper, "farm"), (str, "library")]
    rows = [
        (n, variants[n % 2][0](prose(rng, 40)), "en", variants[n % 2][1], None)
        for n in range(600)
    ]
    docs = create_literal_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    labels = create_literal_df(
        spark, [(n, n % 2, None) for n in range(200)], LABELS_SCHEMA
    )
    return docs, labels, co_train(docs, labels, rounds=0)


def test_co_training_round_matches_row_by_row_reference(small_corpus):
    docs, labels, before = small_corpus
    after = co_train(docs, labels, rounds=1, confidence=0.9)
    (batch,) = docs.toArrow().combine_chunks().to_batches()
    ids = batch["doc_id"].to_pylist()
    views = extract_features(batch, before.cues)
    train_ids = {
        row.doc_id
        for row in labels.where(f"NOT {quality._HOLDOUT_CONDITION}").collect()
    }
    for view, other_view in zip(VIEWS, reversed(VIEWS)):
        student, teacher = (
            before.models["quality"].views[name] for name in (view, other_view)
        )
        rows = list(
            zip(ids, student.design(views[view]), teacher.log_odds(views[other_view]))
        )
        labelled = [(x, n % 2, 1) for n, x, _ in rows if n in train_ids]
        pseudo_labelled = [
            (x, logit > 0, 0.25)
            for n, x, logit in rows
            if n >= 200 and abs(logit) >= np.log(9)
        ]
        weights = student.weights
        for _ in range(2):
            gradient = -0.3 * weights
            curvature = 0.3 * np.eye(len(weights))
            for x, label, sample_weight in labelled + pseudo_labelled:
                margin = x @ weights
                gradient = (
                    gradient + sample_weight * (label - 1 / (1 + np.exp(-margin))) * x
                )
                curvature += (
                    sample_weight * np.tanh(margin / 2) / (2 * margin) * np.outer(x, x)
                )
            weights = weights + np.linalg.solve(curvature, gradient)
        assert after.exchanged[0]["quality", view] == len(pseudo_labelled) > 0
        assert after.models["quality"].views[view].weights == pytest.approx(
            weights, abs=1e-6
        )


@pytest.mark.parametrize("wanted", [0, 1])
def test_keeps_documents_scored_at_decision_threshold(small_corpus, wanted):
    docs, _, model = small_corpus
    neutral_model = replace(model.models["quality"], blend=np.zeros(3))
    model = replace(
        model, wanted={"quality": wanted}, models={"quality": neutral_model}
    )
    scored_df = (
        classify_documents(docs, model).select("keep", "quality_score").distinct()
    )
    assert scored_df.collect() == [(True, 0.5)]
