"""Per-group ranking, top-N selection and voting that avoid sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from placematch.operators import skew
from placematch.operators.skew import HotKeys
from placematch.session import materialize, task_count

Order = Sequence[Column | str]

# Up to this rank, Spark's window group limit optimization trims each group before the shuffle.
_BUILT_IN_GROUP_LIMIT = 1000


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Each partition contributes only its local top rows of a group to the final ranking.
    """

    def take_top(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > _BUILT_IN_GROUP_LIMIT:
        shard = pmod(xxhash64(*df.columns), lit(task_count(df)))
        df = take_top(df.withColumn("_shard", shard), *group_cols, "_shard").drop(
            "_shard"
        )
    return take_top(df, *group_cols)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order, 1, "_rank").drop("_rank")


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Order, rank_col: str
) -> DataFrame:
    """Number all rows of each group from 1, for groups that are known to be small."""
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def add_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order: Order, amount: Column, sum_col: str
) -> DataFrame:
    """Add ``sum_col``, the sum of ``amount`` over a group's preceding rows, for any group size.

    Rows are range-partitioned by (group, order) and summed within each partition. A group that
    continues from earlier partitions is then offset by its total in those partitions. At most one
    group continues into each partition, so the offset table has at most one row per task.
    """
    partitioned = df.repartitionByRange(task_count(df), *group_cols, *order)
    partitioned = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_amount": amount})
    )
    range_keys = [*group_cols, "_range"]

    def sum_preceding(partition_cols: Sequence[str], order_by: Order) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_amount").over(window) - col("_amount")

    subtotals = partitioned.groupBy(*range_keys).agg(F.sum("_amount").alias("_amount"))
    offsets = subtotals.select(
        *range_keys, sum_preceding(group_cols, ["_range"]).alias("_shift")
    ).filter("_shift != 0")
    summed = partitioned.withColumn(sum_col, sum_preceding(range_keys, order)).join(
        broadcast(offsets), range_keys, "left"
    )
    return summed.select(*df.columns, expr(f"{sum_col} + nvl(_shift, 0) AS {sum_col}"))


def add_row_numbers_by_range(
    df: DataFrame, group_cols: Sequence[str], order: Order, rank_col: str
) -> DataFrame:
    """Number all rows of each group from 1, for groups of any size."""
    indexed = add_exclusive_prefix_sum(df, group_cols, order, lit(1), rank_col)
    return indexed.withColumn(rank_col, expr(f"int({rank_col} + 1)"))


def add_row_numbers_skew_aware(
    df: DataFrame, order: Order, **groupings: Sequence[str]
) -> DataFrame:
    """Add a row number column for each grouping, passed as ``output_col=group_cols``.

    Only groups detected as hot keys incur the cost of range partitioning.
    """
    materialized = df = materialize(df)
    for rank_col, group_cols in groupings.items():
        if hot_keys := HotKeys.find(
            materialized, None, group_cols, skew.LOOKUP_SLICE_ROWS
        ):
            normal_df, hot_df = hot_keys.split(
                df if df is materialized else materialize(df)
            )
            df = add_row_numbers(normal_df, group_cols, order, rank_col)
            df = df.unionByName(
                add_row_numbers_by_range(hot_df, group_cols, order, rank_col)
            )
        else:
            df = add_row_numbers(df, group_cols, order, rank_col)
    return df


def unpivot_fields(
    df: DataFrame, id_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot string fields to (``id_cols``, field, value) rows, dropping null and empty values."""
    return df.unpivot(list(id_cols), list(fields), "field", "value").filter(
        "value != ''"
    )


def plurality_vote(
    value_col: str, votes_col: str, tie_break: str | None = None, among: str = "true"
) -> Column:
    """Return an aggregate over pre-counted rows that picks the non-null value with the most votes.

    Ties go to the lowest ``tie_break``, which defaults to the value itself. ``among`` is a SQL
    predicate that filters the rows to aggregate.
    """
    sort_key = f"struct(-{votes_col} AS votes, {tie_break or value_col} AS tie, {value_col} AS value)"
    return expr(f"min({sort_key}) FILTER (WHERE {value_col} IS NOT NULL AND {among})")[
        "value"
    ]
