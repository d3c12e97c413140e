"""Test helpers and small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from placematch.session import create_literal_df
from placematch.sources.tables import table_path

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal temporary columns.
CLASHING_COLUMNS = (
    "row",
    "item",
    "head",
    "shared",
    "repeated",
    "bucket",
    "wrapper",
    "_aside_0",
    "a.b`c",
)


def documents(spark, rows: Iterable[Document], num_partitions: int = 3) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    names = (*CLASHING_COLUMNS, *extra_cols)
    return df.selectExpr("*", *["'kept'"] * len(names)).toDF(*df.columns, *names)


def assert_clashing_columns_preserved(result: list[dict]) -> None:
    assert result and all(
        row[name] == "kept" for row in result for name in CLASHING_COLUMNS
    )


def records(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def prose(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_overlapping_corpus(seed: int = 0) -> list[Document]:
    """Build a corpus of duplicates, overlapping excerpts, repetitive text and id/text edge cases."""
    rng = random.Random(seed)
    sources = [
        prose(rng, 150, vocab_size).split() for vocab_size in (2, 3, 10, 5_000, 5_000)
    ]
    sources += [["la"] * 150, ["tick", "tock"] * 75]
    sources.append([f"überlangeswort{n % 70}" for n in range(150)])

    def make_excerpt() -> list[str]:
        start = rng.randrange(100)
        return (
            rng.choice(sources)[start : start + rng.randrange(90)]
            + prose(rng, 2, 3).split()
        )

    def make_text() -> str:
        words = [word for _ in range(rng.randrange(4)) for word in make_excerpt()]
        return "".join(
            word + rng.choice([" ", " ", " ", "\n", " \t ", "\x0b"]) for word in words
        )

    rows = [(doc_id, make_text()) for doc_id in rng.sample(range(-50, 500), 120)]
    long_text = prose(rng, 30_000)
    return rows + [
        *rows[:5],
        (rows[6][0], make_text()),
        *((600 + n, rows[7][1]) for n in range(40)),
        (None, " ".join(sources[3])),
        (None, None),
        (700, None),
        (701, ""),
        (702, " \n "),
        (703, "x" * 100_000 + " no\u00a0break\x00 İ"),
        (2**62, long_text),
        (2**62 + 1, f"before {long_text[5_000:]} after"),
    ]


def reference_remove_repeats(rows: list[Document], window: int) -> list[tuple]:
    """Return (id, word count, removed positions, kept words) by brute-force n-gram comparison."""

    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_by_ngram: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(i, i + window))
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (doc_id, len(words), tuple(sorted(removed_positions)), kept_words)
        )
    return results


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(query).to_arrow_table()
