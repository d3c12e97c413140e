"""Parquet layout and predicate pushdown for key lookups that skip most row groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

from placematch.session import materialize

ROW_GROUP_ROWS = 50_000

# Larger key sets are not collected for pushdown; they would scan much of the table anyway.
MAX_PUSHDOWN_KEYS = 2_000
_MAX_KEY_LISTS = 50


def create_indexed_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer that sorts by ``key`` and writes small row groups with bloom filters on it."""
    options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": ROW_GROUP_ROWS,
        # Each filter is probed with every lookup key; one false positive forces a row group read.
        f"parquet.bloom.filter.fpp#{key}": 0.01 / MAX_PUSHDOWN_KEYS,
    }
    return materialize(df).sort(key).write.options(**options)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to the rows whose string or integer ``key`` appears in ``wanted``.

    Up to ``MAX_PUSHDOWN_KEYS`` keys become a predicate that Spark pushes down to Parquet. With
    more keys, ``df`` is returned unfiltered.
    """
    keys = sorted(
        row[0]
        for row in wanted.select(key).dropna().distinct().take(MAX_PUSHDOWN_KEYS + 1)
    )
    if len(keys) > MAX_PUSHDOWN_KEYS:
        return df
    literals = [
        f"string(X'{k.encode().hex()}')" if isinstance(k, str) else f"{k}L"
        for k in keys
    ]
    # Parquet compares only the min and max of a long IN list with row group statistics. Short
    # lists of adjacent keys prune more row groups, so fewer bloom filters have to be fetched.
    chunk_size = len(literals) // _MAX_KEY_LISTS + 1
    in_lists = (
        ", ".join(literals[i : i + chunk_size])
        for i in range(0, len(literals), chunk_size)
    )
    return df.filter(
        " OR ".join(f"{key} IN ({values})" for values in in_lists) or "false"
    )
