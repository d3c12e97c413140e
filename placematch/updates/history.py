"""Build SCD Type 2 version histories from repeated observations of the same places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from placematch.session import materialize, task_count


def build_version_history(
    observations: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive observations with equal ``tracked_cols`` into one row per version.

    The input must be unique on (id, fetched_at). A single place may have more observations than
    one task can sort, so rows are range-partitioned by (id, fetched_at). Window functions run
    within each partition, and values that cross partition boundaries are propagated through a
    summary with one row per id and partition.
    """
    partitioned = materialize(
        observations.select("id", "fetched_at", struct(*tracked_cols).alias("state"))
        .repartitionByRange(task_count(observations), "id", "fetched_at")
        .withColumn("part", spark_partition_id())
    )
    partition_window = Window.partitionBy("id", "part").orderBy("fetched_at")
    flagged = partitioned.select(
        "*",
        row_number().over(partition_window).alias("position"),
        (col("state") != lag("state").over(partition_window)).alias("changed"),
    )
    partition_stats = flagged.groupBy("id", "part").agg(
        count("*").alias("length"),
        count_if("changed").alias("changes"),
        F.min("fetched_at").alias("first_time"),
        min_by("state", "position").alias("first_state"),
        max_by("state", "position").alias("last_state"),
        expr(
            "min(struct(position, fetched_at)) FILTER (WHERE changed) AS first_change"
        ),
    )

    place_window = Window.partitionBy("id").orderBy("part")
    lookahead_window = place_window.rowsBetween(1, Window.unboundedFollowing)
    partition_stats = partition_stats.withColumns(
        {
            "opens": ~col("first_state").eqNullSafe(
                lag("last_state").over(place_window)
            ),
            "offset": F.sum("length").over(place_window) - col("length"),
            "total": F.sum("length").over(Window.partitionBy("id")),
        }
    )
    version_count = expr("changes + int(opens)")
    first_version_start = expr(
        "CASE WHEN opens THEN struct(offset + 1 AS place_position, first_time AS fetched_at)"
        " WHEN changes > 0 THEN"
        " struct(offset + first_change.position AS place_position, first_change.fetched_at) END"
    )
    partition_context = partition_stats.select(
        *["id", "part", "opens", "offset", "total"],
        (F.sum(version_count).over(place_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_version_start).over(lookahead_window).alias("later_start"),
    )

    version_starts = (
        flagged.join(partition_context, ["id", "part"])
        .filter("nvl(changed, opens)")
        .withColumn("place_position", expr("offset + position"))
    )
    next_start = lead(struct("place_position", "fetched_at")).over(partition_window)
    return version_starts.withColumn(
        "following", coalesce(next_start, "later_start")
    ).select(
        "id",
        "state.*",
        (col("versions_before") + row_number().over(partition_window))
        .cast("int")
        .alias("version_no"),
        col("fetched_at").alias("valid_from"),
        col("following.fetched_at").alias("valid_to"),
        expr("nvl(following.place_position, total + 1) - place_position AS sightings"),
    )
