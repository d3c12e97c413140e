from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from placematch.llm import language_model, queries
from placematch.llm.language_model import score_ngrams, score_documents, train
from placematch.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    records,
    with_clashing_columns,
    split_words,
)

RNG = random.Random(0)
TRAINING_DOCS = [(n, prose(RNG, RNG.randrange(60), 40)) for n in range(30)]
TRAINING_DOCS += [
    TRAINING_DOCS[1],
    (31, None),
    (32, " \n"),
    (None, "Él  DIJO\tél"),
    (33, "y" * 100),
]
UNSEEN_DOCS = [
    (40, prose(RNG, 5_000, 60)),
    (41, "語 \x00 zzz"),
    (42, ""),
    (43, "y" * 100 + " él"),
]


def tokens(text: str | None) -> list[bytes | None]:
    return [word.encode().lower() for word in split_words(text)] + [None]


def steps(text: str | None, order: int) -> list[tuple[bytes, int]]:
    stream = b"\xff" * order + b" ".join(tokens(text)[:-1]) + b"\xff"
    return [(stream[i - order : i], stream[i]) for i in range(order, len(stream))]


class ReferenceModel:
    """Reference implementation of standard PPM-D that processes one byte at a time."""

    def __init__(self, rows, order: int):
        self.order = order
        self.seen = defaultdict(Counter)
        self.words = Counter(token for _, text in rows for token in tokens(text))
        for context, symbol in (
            step for _, text in rows for step in steps(text, order)
        ):
            for skip in range(order + 1):
                self.seen[context[skip:]][symbol] += 1
                if self.seen[context[skip:]][symbol] > 1:
                    break

    def chance(self, context: bytes, symbol: int) -> float:
        probability, excluded = 1.0, set()
        for counts in filter(
            None, (self.seen[context[skip:]] for skip in range(self.order + 1))
        ):
            escape = len(counts) / 2
            total = escape + sum(
                n - 0.5 for other, n in counts.items() if other not in excluded
            )
            if symbol in counts:
                return probability * (counts[symbol] - 0.5) / total
            probability, excluded = probability * escape / total, excluded | set(counts)
        return probability / (256 - len(excluded))

    def scores(self, text: str | None) -> dict:
        counts = [self.words[token] for token in tokens(text)]
        total = self.words.total()
        smoothed_total = total + 0.5 * (len(self.words) + 1)
        return {
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "train_tokens": total,
            "base_score": sum(
                math.log10((count + 0.5) / smoothed_total) for count in counts
            ),
            "score": sum(
                math.log10(self.chance(*step)) for step in steps(text, self.order)
            ),
        }


@pytest.mark.parametrize(
    ("training", "order", "broadcast"),
    [
        (TRAINING_DOCS, 4, 10**6),
        (TRAINING_DOCS, 6, 25),
        (TRAINING_DOCS, 0, 0),
        ([], 2, 10**6),
    ],
)
def test_scores_match_reference_model(
    spark, monkeypatch, tiny_blocks, training, order, broadcast
):
    monkeypatch.setattr(language_model, "BROADCAST_ENTRIES", broadcast)
    docs = with_clashing_columns(
        documents(spark, TRAINING_DOCS + UNSEEN_DOCS), "score", "n"
    )
    result = records(score_documents(docs, train(documents(spark, training), order)))
    reference = ReferenceModel(training, order)
    texts = dict(TRAINING_DOCS + UNSEEN_DOCS)
    assert len(result) == len(TRAINING_DOCS + UNSEEN_DOCS)
    assert_clashing_columns_preserved(result)
    for row in result:
        expected = reference.scores(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, 1e-9, 1e-9
        )


def test_probabilities_sum_to_one_and_empty_input_returns_no_rows(spark, tiny_slices):
    model = train(documents(spark, TRAINING_DOCS), order=3)
    contexts = [int.from_bytes(context, "big") for context in (b" w1", b"qw2", b"???")]
    ngrams = [(context << 8 | symbol,) for context in contexts for symbol in range(256)]
    totals = Counter()
    for ngram, score in score_ngrams(
        create_literal_df(spark, ngrams, "gram bigint"), model
    ).collect():
        totals[ngram >> 8] += 10**score
    assert list(totals.values()) == pytest.approx([1, 1, 1])
    assert records(score_documents(documents(spark, []), model)) == []


def test_report_trains_only_on_training_fold(spark, sample_dir):
    report = queries.language_model_scores(spark, sample_dir).toPandas()
    assert list(report.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in report.doc_id
    ]
    training = report[~report.held_out]
    held_out = report[report.held_out]
    assert (
        set(report.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert -held_out.score.sum() * math.log2(10) / held_out.n_bytes.sum() < 2.5
