"""Skew-resistant joins that salt hot keys.

Adaptive query execution (AQE) splits a shuffle partition once it exceeds a size threshold. That
misses two cases that are common here: a many-to-many key whose few megabytes on each side expand
into billions of comparisons, and a join against an aggregate that reuses its own shuffle. The joins
below detect hot keys first and salt them. Salting affects only partitioning, never the join result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from placematch.session import (
    is_small,
    materialize,
    shuffle_partitions,
    create_literal_df,
    union_all,
)

# Target rows per salt bucket on each side: low for many-to-many joins, high for lookup joins.
PAIRING_SLICE_ROWS = 2_000
LOOKUP_SLICE_ROWS = 200_000

MAX_BROADCAST_ROWS = 500_000

# Caps the size of the broadcast hot key table. Any key beyond this limit accounts for a
# negligible share of the work and is joined without salting.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_SALT = 50
_SALTS_PER_TASK = 4
_TYPICAL_ROW_BYTES = 50
_SALT_COUNTS_SCHEMA = "_key bigint, _left_slices bigint, _right_slices bigint"
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and their salt counts; falsy if there are none.

    Rows are assigned to salt buckets by a content hash, so exact duplicates share a bucket. Use
    ``with_copies`` for inputs that may have many duplicates, at the cost of a per-partition sort.
    """

    on: tuple[str, ...]
    slices: DataFrame | None = None
    has_copies: bool = False

    def __bool__(self) -> bool:
        return self.slices is not None

    @classmethod
    def find(
        cls,
        left: DataFrame,
        right: DataFrame | None,
        on: Sequence[str],
        rows_per_salt: int,
        key_transforms: Sequence[Callable[[DataFrame], DataFrame]] = (),
    ) -> HotKeys:
        """Detect hot keys and estimate the number of salt buckets each needs on either side.

        A small random sample is enough to detect keys this frequent. Pass ``right=None`` to split
        only the left side. If the inputs do not have their join key columns yet,
        ``key_transforms`` derives them for the sampled rows only.
        """
        spark = left.sparkSession
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        samples = [
            df.sample(fraction, seed=0) for df in (left, right) if df is not None
        ]
        samples = [
            transform(df) for transform, df in zip(key_transforms, samples)
        ] or samples
        keys_df = union_all(
            df.selectExpr(f"xxhash64({', '.join(on)}) AS key", f"{side} AS side")
            for side, df in enumerate(samples)
        )
        max_salts = _SALTS_PER_TASK * shuffle_partitions(spark)

        def count_salts(side: int) -> Column:
            required_salts = (
                f"ceil(count_if(side = {side}) / {fraction * rows_per_salt}D)"
            )
            return expr(
                f"least(greatest({required_salts}, 1), {max_salts}) AS slices_{side}"
            )

        hot_keys_df = (
            keys_df.groupBy("key")
            .agg(count_salts(0), count_salts(1))
            .filter("slices_0 * slices_1 > 1")
        )
        top_keys = hot_keys_df.orderBy(expr("slices_0 * slices_1").desc()).take(
            _MAX_HOT_KEYS
        )
        return cls(
            tuple(on),
            (
                create_literal_df(spark, top_keys, _SALT_COUNTS_SCHEMA)
                if top_keys
                else None
            ),
        )

    def with_copies(self) -> HotKeys:
        return replace(self, has_copies=True)

    def cleared(self) -> HotKeys:
        """Return an unsalted join on the same columns, for inputs with the hot keys removed."""
        return HotKeys(self.on)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with non-skewed keys and those with hot keys."""
        if not self:
            return rows, rows.limit(0)
        return self._look_up(rows, "left_anti"), self._look_up(rows, "left_semi")

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Equi-join the inputs, joining each left/right bucket pair of a hot key separately."""
        if not self:
            return left.join(right, list(self.on), how)
        join_keys = [*self.on, "_left_slice", "_right_slice"]
        # Salt buckets are hash-partitioned, so balancing the load takes several tasks per core.
        num_cores = left.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            shuffle_partitions(left.sparkSession), _SALTS_PER_TASK * num_cores
        )
        salted_dfs = self._sliced(left, "left", "right"), self._sliced(
            right, "right", "left"
        )
        return _merge_join(*salted_dfs, join_keys, how, num_partitions).drop(
            "_left_slice", "_right_slice"
        )

    def pair_up(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner-join exploded inputs without broadcasting, since Spark misestimates their size."""
        if self:
            return self.join(left, right)
        num_cores = left.sparkSession.sparkContext.defaultParallelism
        if shuffle_partitions(left.sparkSession) > num_cores:
            return left.join(right.hint("merge"), list(self.on))
        # With only one partition per core, there is nothing for AQE to coalesce.
        return _merge_join(left, right, list(self.on), "inner", num_cores)

    def grouped(
        self, left: DataFrame, right: DataFrame, *shared_dfs: DataFrame
    ) -> GroupedData:
        """Union the inputs and group by join key and salt pair, for joining within a task.

        ``_side`` is the zero-based input index; ``_left_slice`` and ``_right_slice`` are the salts.
        Rows of ``shared_dfs`` are replicated to every group of their key. Columns that exist only
        in other inputs are null.
        """
        salt_columns = {"_left_slice": "_left_slices", "_right_slice": "_right_slices"}
        if self:
            input_dfs = [
                self._sliced(left, "left", "right"),
                self._sliced(right, "right", "left"),
            ]
            for df in shared_dfs:
                df = self._look_up(df, "left")
                for salt_col, count_col in salt_columns.items():
                    df = df.selectExpr(
                        "*", f"explode(sequence(0, nvl({count_col}, 1) - 1)) {salt_col}"
                    )
                input_dfs.append(df.drop(*self.slices.columns))
        else:
            zero_salts = dict.fromkeys(salt_columns, lit(0))
            input_dfs = [
                df.withColumns(zero_salts) for df in (left, right, *shared_dfs)
            ]
        union_df, *other_dfs = (
            df.withColumn("_side", lit(i)) for i, df in enumerate(input_dfs)
        )
        for df in other_dfs:
            union_df = union_df.unionByName(df, allowMissingColumns=True)
        num_partitions = shuffle_partitions(left.sparkSession) * (
            1 if is_small(left) else _SALTS_PER_TASK
        )
        return union_df.repartition(num_partitions, *self.on, *salt_columns).groupBy(
            *self.on, *salt_columns
        )

    def _look_up(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(broadcast(self.slices), xxhash64(*self.on) == col("_key"), how)

    def _sliced(self, rows: DataFrame, side: str, other_side: str) -> DataFrame:
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        joined_df = self._look_up(rows, "left")
        salt_source = xxhash64(*hashable_cols)
        if self.has_copies:
            # Assign salts round-robin. Sorting keeps the assignment deterministic on task retry.
            joined_df = joined_df.sortWithinPartitions(salt_source)
            salt_source = monotonically_increasing_id() + spark_partition_id()
        explode_salts_sql = f"explode(sequence(0, nvl(_{other_side}_slices, 1) - 1))"
        return (
            joined_df.withColumn(
                f"_{side}_slice", pmod(salt_source, expr(f"nvl(_{side}_slices, 1)"))
            )
            .withColumn(f"_{other_side}_slice", expr(explode_salts_sql))
            .drop(*self.slices.columns)
        )


def _merge_join(
    left: DataFrame, right: DataFrame, on: list, how: str, num_partitions: int
) -> DataFrame:
    # Spark normalises floating-point join keys, so repartitioning on them would shuffle twice.
    if not any(dtype == "double" for name, dtype in left.dtypes if name in on):
        left, right = left.repartition(num_partitions, *on), right.repartition(
            num_partitions, *on
        )
    return left.join(right.hint("merge"), on, how)


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join on keys that may be heavily skewed on both sides.

    Both inputs are read twice, so they should be materialized or cheap to compute.
    """
    return HotKeys.find(left, right, on, PAIRING_SLICE_ROWS).pair_up(left, right)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with only a few rows per key.

    ``rows`` is read twice, so it should be materialized or cheap to compute.
    """
    if is_small(rows, LOOKUP_SLICE_ROWS * _TYPICAL_ROW_BYTES):
        return rows.join(lookup, list(on), how)
    return HotKeys.find(rows, None, on, LOOKUP_SLICE_ROWS).join(rows, lookup, how)


def lookup_counted(
    rows: DataFrame, lookup: DataFrame, size: int, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a narrow ``lookup`` of ``size`` rows, by broadcast if small, else ``lookup_join``."""
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(on), how)
    return lookup_join(rows, lookup, on, how)


def single_pass_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join expensive-to-compute ``rows`` to a narrow, materialized ``lookup``.

    ``rows`` is computed once, and is materialized only if the lookup is too large to broadcast.
    """
    hinted_lookup = broadcast_if_small(lookup)
    if hinted_lookup is lookup:
        return lookup_join(materialize(rows), lookup, on, how)
    return rows.join(hinted_lookup, list(on), how)


def broadcast_if_small(rows: DataFrame, entries: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is low, else return it as is.

    For rows that hold arrays, ``entries`` gives the element count to sum instead of counting rows.
    """
    size = rows.count() if entries is None else rows.agg(F.sum(entries)).first()[0] or 0
    return broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows
