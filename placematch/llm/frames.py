"""Helpers for processing DataFrames in size-bounded Arrow blocks without column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placematch.llm.arrays import sizes_to_offsets, find_runs
from placematch.operators.skew import broadcast_if_small, lookup_join

# Bytes of text a task processes at a time. A block exceeds this by at most the size of its last text.
BLOCK_BYTES = 3 << 20
_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES

Step = Callable[[pa.RecordBatch], dict]
RestoreColumns = Callable[[DataFrame], DataFrame]


def isolate_columns(
    df: DataFrame, **column_types: str
) -> tuple[DataFrame, RestoreColumns]:
    """Cast the columns in ``column_types`` and rename all others to temporary aliases.

    Also returns a function that restores the original names in a result DataFrame, dropping any
    aliased column whose original name collides with a result column.
    """
    aliases = [
        name.lower() if name.lower() in column_types else f"_aside_{index}"
        for index, name in enumerate(df.columns)
    ]
    original_names = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if alias not in column_types
    }

    def restore(result_df: DataFrame) -> DataFrame:
        result_cols = result_df.columns
        reserved_names = set(result_cols) - set(original_names)
        shadowed_cols = {
            alias
            for alias, name in original_names.items()
            if name.lower() in reserved_names
        }
        retained_cols = [
            name
            for name in aliases
            if name in result_cols and name not in shadowed_cols
        ]
        ordered_cols = retained_cols + [
            name for name in result_cols if name not in aliases
        ]
        return result_df.select(*ordered_cols).toDF(
            *(original_names.get(name, name) for name in ordered_cols)
        )

    casts = {name: col(name).cast(dtype) for name, dtype in column_types.items()}
    return df.toDF(*aliases).withColumns(casts), restore


def isolate_id_and_text(docs: DataFrame) -> tuple[DataFrame, RestoreColumns]:
    """Apply ``isolate_columns`` to ``doc_id`` and ``text``, aliasing all other columns."""
    return isolate_columns(docs, doc_id="bigint", text="string")


def join_on_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join documents to materialized, distinct ``keys``.

    If the key count is small enough, the keys are broadcast to avoid shuffling the text.
    """
    maybe_broadcast = broadcast_if_small(keys)
    if maybe_broadcast is keys:
        return lookup_join(docs, keys, keys.columns, how)
    return docs.join(maybe_broadcast, keys.columns, how)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one block, unless the session already configures a limit.

    Spark's default 64 MB batches are held in memory several times over, all off-heap.
    """
    conf_key, max_bytes = _BATCH_LIMIT_CONF
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, max_bytes)


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``BLOCK_BYTES`` of ``text``."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, num_rows in zip(
            *find_runs(sizes_to_offsets(text_sizes)[:-1] // BLOCK_BYTES)
        ):
            yield batch.slice(start, num_rows)
        # Python workers are reused and would otherwise retain their peak memory across tasks.
        pa.default_memory_pool().release_unused()


def map_blocks(docs: DataFrame, step: Step, schema: str | StructType) -> DataFrame:
    """Apply ``step`` to each block of documents and return its output columns as ``schema``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema.toNullable())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            columns = step(block)
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(process_partition, spark_schema.toNullable())


def with_block_columns(
    docs: DataFrame, step: Step, added_ddl: str, drop: Iterable[str] = ()
) -> DataFrame:
    """Add or replace the columns that ``step`` computes per block, and remove those in ``drop``."""
    added_schema = StructType.fromDDL(added_ddl)
    retained_schema = StructType(
        [
            field
            for field in docs.schema
            if field.name not in {*added_schema.names, *drop}
        ]
    )
    retained_cols = retained_schema.names

    def add_columns(block: pa.RecordBatch) -> dict:
        return {name: block[name] for name in retained_cols} | step(block)

    return map_blocks(
        docs, add_columns, StructType(retained_schema.fields + added_schema.fields)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
