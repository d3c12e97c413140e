"""Compare parsing of multi-split CSV files with Python's csv module. All data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from placematch.errors import BadInputError
from placematch.sources import csv_records
from placematch.sources.csv_records import read_csv_columns, read_records
from tests.support import collect_sorted_rows

COLUMNS = ["id", "name", "note"]
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    '","',
    "\n",
    "\r\n",
    "\n\n",
    '"\n"',
    " ",
    "\t",
    "\\",
    "#",
]
CSV_FRAGMENTS += ["ç🌟", "\uffff", "\ufffe1"]


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def to_csv_bytes(rows: list, **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([COLUMNS, *rows])
    return buffer.getvalue().encode()


@settings(deadline=None)
@given(st.text('",\na'))
def test_record_boundaries_match_python_csv_parser(text):
    lines = text.split("\n")
    reader = csv.reader(f"{line}\n" for line in [*lines, "the end"])
    expected = [
        line_num
        for line_num in (reader.line_num for _ in reader)
        if line_num <= len(lines)
    ]
    quote_states = csv_records._compute_quote_states(pa.array(lines, pa.binary()))[0]
    assert [
        line_num for line_num, in_quotes in enumerate(quote_states, 1) if not in_quotes
    ] == expected


@pytest.mark.parametrize(
    "row_end, quoting", [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
)
def test_parallel_parsing_of_one_file_preserves_all_values(
    spark, tmp_path, tiny_splits, row_end, quoting
):
    rng = random.Random(0)

    def random_field() -> str | None:
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(8))) or None

    rows = [(f"{i:03}", random_field(), random_field()) for i in range(400)]
    rows[100] = "100", 'a,"b",c\n' * 500, "x" * 3_000 + "\n" + "y" * 3_000
    path = tmp_path / "one.csv"
    path.write_bytes(
        b"\xef\xbb\xbf" + to_csv_bytes(rows, lineterminator=row_end, quoting=quoting)
    )
    assert collect_sorted_rows(read_csv_columns(spark, str(path), COLUMNS)) == rows
    assert (
        read_records(spark, str(path)).select(spark_partition_id()).distinct().count()
        >= 10
    )


def test_handles_unescaped_quotes_blank_lines_gzip_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\nid,name,note\n1,12" pizza,"a\nb"\n\n2,short\n3,"cut\noff'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([("4", "c\r\nd", "")]))
    )
    (tmp_path / "c.csv").write_bytes(to_csv_bytes([]))
    (tmp_path / "d.csv").touch()
    assert collect_sorted_rows(read_csv_columns(spark, str(tmp_path), COLUMNS)) == [
        ("1", '12" pizza', "a\nb"),
        ("2", "short", None),
        ("3", "cut\noff", None),
        ("4", "c\r\nd", None),
    ]


def test_supports_carriage_return_line_terminator(spark, tmp_path):
    rows = [("1", "a\rb", "c"), ("2", "d", "e")]
    (tmp_path / "old.csv").write_bytes(to_csv_bytes(rows, lineterminator="\r"))
    assert collect_sorted_rows(read_csv_columns(spark, str(tmp_path), COLUMNS)) == rows


def test_rejects_file_with_different_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,note\n1,a,b\n")
    (tmp_path / "b.csv").write_text("id,note,name\n2,c,d\n")
    with pytest.raises(SparkRuntimeException, match="header differs"):
        read_csv_columns(spark, str(tmp_path), COLUMNS).collect()


def test_rejects_unclosed_quote(spark, tmp_path, tiny_splits, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_OVERHANG_BYTES", 500)
    (tmp_path / "a.csv").write_text('id,name,note\n1,"open,b\n' + "2,c,d\n" * 500)
    with pytest.raises(BadInputError, match="not closed"):
        read_csv_columns(spark, str(tmp_path), COLUMNS)
