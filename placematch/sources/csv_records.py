"""Parallel reader for multiline CSV files, with one task per file split.

Spark reads a multiline CSV file in a single task, because it cannot tell mid-file whether a line
starts inside quotes. This module scans the files as plain text in two passes. The first pass tracks
the quote state through each split for both possible initial states. Chaining these summaries gives
each split's actual initial state, and the second pass joins lines into records. Records that cross
a split boundary are completed with fragments saved by the first pass. No other data is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    endswith,
    expr,
    from_csv,
    isnull,
    length,
    lit,
    raise_error,
    replace,
    sort_array,
    struct,
    substring,
    when,
)

from placematch.errors import BadInputError
from placematch.functions.reuse import settled
from placematch.operators.skew import broadcast_if_small, lookup_join
from placematch.session import materialize, create_literal_df, spread

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A record that extends further than this into the next split is treated as an unclosed quote.
MAX_OVERHANG_BYTES = 32 << 20

# Only a quote at the start of a field opens a quoted value. Others, as in 12" pizza, are literal.
_QUOTED = '(?:[^"]|"")*'
_PLAIN = '(?:[^,"][^,]*)?'
_OPEN_QUOTE_PATTERN = f'(?:(?:"{_QUOTED}")?{_PLAIN},)*"{_QUOTED}'
_ENDS_IN_QUOTES_PATTERNS = {
    False: f"^{_OPEN_QUOTE_PATTERN}$",
    True: f'^{_QUOTED}(?:"{_PLAIN},{_OPEN_QUOTE_PATTERN})?$',
}

# Escape U+FFFF, which ``from_csv`` would treat as the end of the record.
_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}

_SPLIT_KEY = ["file", "start"]
_SPLIT_SUMMARY_SCHEMA = "file string, start bigint, ends_open array<boolean>, head binary, head_closes boolean"
_BYTES_PER_ROW = 100


def read_csv_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns as strings from a CSV file or a directory of CSV files.

    Columns are resolved by header name in any order, and extra columns are ignored. If their
    positions differ from the first file's, the read fails rather than misaligning fields. Blank
    lines are skipped, and missing trailing fields are null.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if missing := [name for name in columns if name not in header]:
        raise BadInputError(f"{path} lacks the columns {', '.join(missing)}")
    schema = ", ".join(f"cell_{position} string" for position in range(len(header)))
    fields = {
        name: _unescape(col(f"cells.cell_{header.index(name)}")) for name in columns
    }
    records = spread(read_records(spark, path)).withColumn(
        "record", _escape(col("record"))
    )
    parsed = records.select(
        "header_of", from_csv("record", schema, CSV_OPTIONS).alias("cells")
    )
    header_matches = array(*fields.values()) == lit(list(columns))
    error_message = concat(
        lit("the header differs from the first file's in "), "header_of"
    )
    is_data_row = when(isnull("header_of"), True).when(header_matches, False)
    data_rows = settled(parsed, "cells").filter(
        is_data_row.otherwise(raise_error(error_message))
    )
    return data_rows.select(*(field.alias(name) for name, field in fields.items()))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV ``record`` as text. ``header_of`` holds the file path for header records."""
    first_line = (
        spark.read.text(path, lineSep="\n")
        .select(col("value").rlike("\r[^\r]"))
        .first()
    )
    line_sep = b"\r" if first_line and first_line[0] else b"\n"
    lines = spark.read.text(path, lineSep=line_sep.decode()).selectExpr(
        "_metadata.file_path file",
        "_metadata.file_block_start start",
        "binary(value) line",
    )
    summaries = materialize(
        lines.mapInArrow(
            lambda batches: _summarise_splits(batches, line_sep), _SPLIT_SUMMARY_SCHEMA
        )
    )
    owners = _find_owner_splits(summaries)
    continuation_splits = spark.sparkContext.broadcast(set(owners))
    records = lines.mapInArrow(
        lambda batches: _extract_records(batches, line_sep, continuation_splits.value),
        "record binary, header_of string, file string, owner bigint",
    )
    if owners:
        records = _complete_partial_records(records, summaries, owners, line_sep)
    has_trailing_cr = endswith("record", lit(b"\r")).cast("int")
    text = substring("record", 1, length("record") - has_trailing_cr).cast("string")
    return records.select(text.alias("record"), "header_of")


def _escape(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    for character, escape in reversed(_ESCAPES.items()):
        text = replace(text, lit(escape), lit(character))
    return text


def _find_owner_splits(summaries: DataFrame) -> dict[tuple[str, int], int]:
    """Map each split that starts inside quotes to the offset of the split where that record began.

    This collects only a few flags per split, and the driver already holds a list of all splits.
    """
    flags = summaries.select(*_SPLIT_KEY, "ends_open", "head_closes", isnull("head"))
    owners = {}
    for _, splits in groupby(sorted(flags.collect()), itemgetter(0)):
        in_quotes, owner = False, None
        for file, start, ends_open, head_closes, is_too_long in splits:
            if in_quotes and is_too_long:
                raise BadInputError(
                    f"a quote before byte {start} of {file} is not closed"
                )
            if in_quotes:
                owners[file, start] = owner
            if not in_quotes or head_closes:
                owner = start
            in_quotes = ends_open[in_quotes]
    return owners


def _complete_partial_records(
    records: DataFrame, summaries: DataFrame, owners: dict, line_sep: bytes
) -> DataFrame:
    """Complete each partial record by appending the ``head`` of every split it extends into."""
    split_owners = [(*split, owner) for split, owner in owners.items()]
    split_owners = create_literal_df(
        records.sparkSession, split_owners, "file string, start bigint, owner bigint"
    )
    heads = sort_array(collect_list(struct("start", "head")))["head"]
    suffix = aggregate(
        heads, lit(b""), lambda acc, head: concat(acc, lit(line_sep), head)
    )
    suffixes = (
        summaries.join(split_owners, _SPLIT_KEY)
        .groupBy("file", "owner")
        .agg(suffix.alias("rest"))
    )
    suffixes = materialize(suffixes)
    maybe_broadcast = broadcast_if_small(suffixes, 1 + length("rest") / _BYTES_PER_ROW)
    join_keys = ["file", "owner"]
    joined = (
        lookup_join(records, suffixes, join_keys)
        if maybe_broadcast is suffixes
        else records.join(maybe_broadcast, join_keys, "left")
    )
    return joined.withColumn("record", expr("nvl2(rest, concat(record, rest), record)"))


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.Array]]]:
    """Yield the (file, start) key of each split in a task, with its lines as ordered chunks."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in batches:
            ends = np.union1d(
                *(pc.run_end_encode(batch[name]).run_ends for name in _SPLIT_KEY)
            )
            for first, end in zip([0, *ends], ends):
                yield tuple(batch[name][first].as_py() for name in _SPLIT_KEY), batch[
                    "line"
                ][first:end]

    for split, group in groupby(iter_chunks(), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends in quotes, for an unquoted (row 0) or quoted (row 1) start."""
    from_outside, from_inside = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _ENDS_IN_QUOTES_PATTERNS.values()
    )
    # Most lines preserve or toggle the quote state. Some reset it regardless of how they start.
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    indices = np.arange(len(lines))
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, indices, -1)
    )
    return (
        np.where(last_reset < 0, [[False], [True]], (from_outside ^ parity)[last_reset])
        ^ parity
    )


def _summarise_splits(
    batches: Iterable[pa.RecordBatch], line_sep: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state for both initial states, along with its ``head``.

    The head is the leading text that would belong to a record continued from the previous split.
    """
    for (file, start), chunks in _group_by_split(batches):
        ends_open, head, head_bytes, head_closes = [False, True], [], 0, False
        for lines in chunks:
            quote_states = _compute_quote_states(lines)
            if not head_closes and head_bytes <= MAX_OVERHANG_BYTES:
                head_closes = not quote_states[1].all()
                head.append(
                    lines[: quote_states[1].argmin() + 1] if head_closes else lines
                )
                head_bytes += head[-1].nbytes
            ends_open = [bool(quote_states[int(state), -1]) for state in ends_open]
        within_limit = head_bytes <= MAX_OVERHANG_BYTES
        text = (
            line_sep.join(pa.chunked_array(head).to_pylist()) if within_limit else None
        )
        columns = [
            [file],
            [start],
            [ends_open],
            pa.array([text], pa.binary()),
            [head_closes],
        ]
        yield pa.record_batch(
            columns, [*_SPLIT_KEY, "ends_open", "head", "head_closes"]
        )


def _extract_records(
    batches: Iterable[pa.RecordBatch], line_sep: bytes, continuation_splits: set
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start in each split. Partial records have its offset as ``owner``."""
    for (file, start), chunks in _group_by_split(batches):
        header_of = file if start == 0 else None
        for records, is_complete in _join_lines(
            chunks, line_sep, (file, start) in continuation_splits
        ):
            records = records.filter(
                pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
            )
            if not len(records):
                continue
            padding = [None] * (len(records) - 1)
            metadata = {
                "header_of": pa.array([header_of, *padding], pa.string()),
                "file": pa.array(
                    [None if is_complete else file, *padding], pa.string()
                ),
                "owner": pa.array(
                    [None if is_complete else start, *padding], pa.int64()
                ),
            }
            yield pa.record_batch({"record": records, **metadata})
            header_of = None


def _join_lines(
    chunks: Iterable[pa.Array], line_sep: bytes, starts_in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Join lines into records and yield (records, is_complete), skipping a continued record."""
    in_quotes = starts_in_quotes
    skip_head = starts_in_quotes
    pending = []
    for lines in chunks:
        quote_states = _compute_quote_states(lines)[int(in_quotes)]
        in_quotes = quote_states[-1]
        ends = np.flatnonzero(~quote_states) + 1
        if len(ends):
            record_lines = pa.concat_arrays([*pending, lines[: ends[-1]]])
            offsets = np.append(0, ends + len(record_lines) - ends[-1]).astype(np.int32)
            records = pc.binary_join(
                pa.ListArray.from_arrays(offsets, record_lines), line_sep
            )
            yield records[int(skip_head) :], True
            lines = lines[ends[-1] :]
            skip_head = False
            pending = []
        pending.append(lines)
    if in_quotes and not skip_head:
        yield pa.array([line_sep.join(pa.chunked_array(pending).to_pylist())]), False
