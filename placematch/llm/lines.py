"""Removes boilerplate lines shared by many documents, such as menus, notices and licence texts.

Lines are exploded, normalised and replaced by 128-bit hashes, and the distinct documents per hash
are counted. The positions of the lines to drop are joined back to their documents, which are
rebuilt from the remaining lines. As a result, only hashes are grouped and each text is shuffled
once, as a whole. No Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from placematch.functions.reuse import let
from placematch.llm.frames import isolate_id_and_text
from placematch.llm.words import WHITE_SPACE
from placematch.operators.skew import lookup_join
from placematch.session import materialize

# Rows with the same id may have different texts, and therefore different line positions.
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def remove_common_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines``, ``n_dropped`` and ``dropped_lines``.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII white space, with A
    to Z lower-cased. If a key has at least ``min_chars`` code points and occurs under at least
    ``min_documents`` ids, its lines are dropped from every document but the one with the largest
    id. ``dropped_lines`` lists their zero-based positions. All other lines are unchanged.

    A null or empty text counts as one empty line, and a text whose lines are all dropped becomes
    empty. Texts are never truncated. Rows with the same id count as one document, but each gets
    its own output row. Rows with a null id are neither counted nor deduplicated. Other columns
    pass through unless an output column has the same name. Empty input gives empty output.
    """
    if min_documents < 1:
        raise ValueError(f"min_documents must be positive, not {min_documents}")
    rows, restore = isolate_id_and_text(docs)
    rows = rows.withColumn("text_hash", xxhash64("text"))
    lines = materialize(_hash_lines(rows.filter("doc_id IS NOT NULL"), min_chars))
    common_hashes = materialize(_find_common_hashes(lines, min_documents))
    dropped_positions = (
        lookup_join(lines, common_hashes, ["line_hash"], "inner")
        .filter("doc_id != keeper")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    return restore(
        _reassemble_text(
            lookup_join(rows, dropped_positions, _ROW_KEY_COLUMNS).drop("text_hash")
        )
    )


def line_key(line: Column) -> Column:
    """Normalise a line for comparison: trim ASCII white space and lower-case A to Z."""
    stripped = btrim(line, lit(WHITE_SPACE.decode()))
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    is_ascii = octet_length(line) == length(line)
    translated = translate(stripped, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(stripped)).otherwise(translated)


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _hash_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    exploded = rows.select(
        *_ROW_KEY_COLUMNS, posexplode(_split_lines()).alias("position", "line")
    )
    is_long = length(btrim("line", lit(WHITE_SPACE.decode()))) >= min_chars
    line_hash = substring(unhex(sha2(line_key(col("line")), 256)), 1, 16)
    return exploded.filter(is_long).select(
        *_ROW_KEY_COLUMNS, "position", line_hash.alias("line_hash")
    )


def _find_common_hashes(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return each common ``line_hash`` with its largest ``doc_id`` as ``keeper``.

    Both the distinct and the count use map-side partial aggregation before their shuffle.
    """
    docs_by_hash = lines.select("line_hash", "doc_id").distinct().groupBy("line_hash")
    doc_counts = docs_by_hash.agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    return doc_counts.filter(col("documents") >= min_documents).drop("documents")


def _reassemble_text(rows: DataFrame) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    output_columns = {
        "text": when(isnull("dropped"), col("text")).otherwise(
            let(_split_lines(), join_remaining_lines)
        ),
        "n_lines": size(_split_lines()).cast("bigint"),
        "n_dropped": size(dropped_positions).cast("bigint"),
        "dropped_lines": dropped_positions,
    }
    return rows.withColumns(output_columns).drop("dropped")
