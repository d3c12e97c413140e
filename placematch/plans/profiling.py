"""Jobs that validate and profile the sources before matching."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from placematch.errors import EmptySourceError
from placematch.functions.json_text import (
    parse_json_map,
    parse_json_object,
    deduplicate_entries,
    string_value,
)
from placematch.functions.text import has_text
from placematch.matching.places import Snapshots, fsq_key, osm_key
from placematch.operators.ranking import plurality_vote
from placematch.session import run_in_parallel, materialize, spread, union_all
from placematch.sources.tables import check_schema, read_table, table_path
from placematch.storage import WorkArea

# Match key types, mapped to their feature columns.
_KEY_FEATURES = {"name": "match_name", "phone": "phone", "website": "website"}

_UNLOCATABLE_PROBLEMS = ["no_coordinates", "out_of_range", "zero_point"]

# 2**14 buckets: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def validate_raw_places(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """List all validation errors per place, and split each source into valid and quarantine tables.

    A place is quarantined if its coordinates are missing or invalid. A schema mismatch or an empty
    source fails the job before anything is written.
    """
    area, tables = area or WorkArea.fresh(spark), {}
    for source in ("fsq", "osm"):
        table = f"{source}_raw"
        tables[source] = check_schema(
            spark.read.parquet(table_path(data_dir, table)), table
        )
        if tables[source].isEmpty():
            raise EmptySourceError(f"{table} has no rows")

    def validate(source: str) -> DataFrame:
        raw_df = tables[source]
        places = materialize(_with_validation_errors(raw_df, source))
        flagged_df = places.select(
            *raw_df.columns,
            array_intersect("problems", lit(_UNLOCATABLE_PROBLEMS)).alias("reasons"),
        )
        run_in_parallel(
            spark,
            lambda: area.replace_table(
                f"{source}_quarantine", flagged_df.filter("size(reasons) > 0")
            ),
            lambda: area.replace_table(
                f"{source}_valid",
                flagged_df.filter("size(reasons) = 0").drop("reasons"),
            ),
        )
        return places.select(
            "place_key", explode("problems").alias("problem"), "row_count"
        )

    return union_all(
        run_in_parallel(spark, lambda: validate("fsq"), lambda: validate("osm"))
    )


def _with_validation_errors(raw_df: DataFrame, source: str) -> DataFrame:
    lat = "nanvl(lat, NULL)"
    lon = f"nanvl({'lng' if source == 'fsq' else 'lon'}, NULL)"
    checks = {
        "repeated": col("row_count") > 1,
        "no_coordinates": expr(f"{lat} IS NULL OR {lon} IS NULL"),
        "out_of_range": expr(f"abs({lat}) > 90 OR abs({lon}) > 180"),
        "zero_point": expr(f"{lat} = 0 AND {lon} = 0"),
        "no_name": ~has_text(col("name")),
    }
    if source == "osm":
        # This check runs after deduplication, so an id has one row per element type.
        checks["shared_id"] = count("*").over(Window.partitionBy("id")) > 1
        checks["bad_tags"] = parse_json_object(col("tags")).isNull()
    problems = array(
        *[when(condition, problem) for problem, condition in checks.items()]
    )
    return (
        spread(raw_df)
        .groupBy(*raw_df.columns)
        .agg(count("*").alias("row_count"))
        .withColumn(
            "place_key", fsq_key("id") if source == "fsq" else osm_key("type", "id")
        )
        .withColumn("problems", array_compact(problems))
    )


def osm_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the free-form OSM tags to identify which are worth extracting as features."""
    places = (
        spread(read_table(spark, data_dir, "osm_raw"))
        .select("id", "type", "tags")
        .distinct()
    )
    return (
        places.select(parse_json_map(col("tags")).alias("tags"))
        .select(inline(deduplicate_entries(col("tags"))))
        .groupBy(col("key").alias("tag_key"), string_value(col("value")).alias("value"))
        .agg(count("*").alias("holders"))
        .filter("value IS NOT NULL")
        .groupBy("tag_key")
        .agg(
            F.sum("holders").alias("places"),
            count("*").alias("distinct_values"),
            plurality_vote("value", "holders").alias("top_value"),
            F.max("holders").alias("top_value_places"),
        )
    )


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places with each field populated, by source and category, with source totals."""
    features = ("source", "category", "lat", "name", "address", "phone", "website")
    places = Snapshots.read(spark, data_dir).both(*features).fillna("", "category")
    return places.groupingSets(
        [["source", "category"], ["source"]], "source", "category"
    ).agg(
        count("*").alias("places"),
        count("lat").alias("with_point"),
        count_if(has_text(col("name"))).alias("with_name"),
        count_if(has_text(col("address"))).alias("with_address"),
        count("phone").alias("with_phone"),
        count("website").alias("with_website"),
    )


def _aggregate_by_key_type(df: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate to one row per key type in a single pass; ``{}`` is the key column placeholder."""
    values = df.selectExpr(
        *[f"nullif({name}, '') AS {name}" for name in _KEY_FEATURES.values()]
    )

    def build_summary(key_type: str, feature: str) -> Column:
        columns = [
            expr(sql.format(feature)).alias(name) for name, sql in aggregates.items()
        ]
        return struct(lit(key_type).alias("key_kind"), *columns)

    summaries = array(
        *[
            build_summary(key_type, feature)
            for key_type, feature in _KEY_FEATURES.items()
        ]
    )
    return values.agg(summaries.alias("summaries")).select(inline("summaries"))


def distinct_keys_approx(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Estimate distinct counts of names, phones and websites, per source and across both sources.

    HyperLogLog sketches are stored per source and merged without rescanning the places.
    """
    snapshots = Snapshots.read(spark, data_dir)
    features = _KEY_FEATURES.values()
    sketch_sql = f"hll_sketch_agg({{}}, {_SKETCH_PRECISION})"
    sketches = union_all(
        _aggregate_by_key_type(
            places, places="count({})", sketch=sketch_sql
        ).withColumn("source", lit(source))
        for source, places in (
            ("fsq", snapshots.fsq(*features)),
            ("osm", snapshots.osm(*features)),
        )
    )
    stored_sketches = (area or WorkArea.fresh(spark)).replace_table(
        "key_sketches", sketches
    )
    return (
        stored_sketches.withColumn("source", expr("explode(array(source, 'both'))"))
        .groupBy("source", "key_kind")
        .agg(
            F.sum("places").alias("places"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values"),
        )
    )


def frequent_keys_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: names, phones and websites too common to be good evidence of a match.

    Among places with the field populated, every value with a frequency of at least ``share`` is
    returned, and none below half of that. Only fixed-size sketches are shuffled, not the values.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1, not {share}")
    places = Snapshots.read(spark, data_dir).both(*_KEY_FEATURES.values())
    # The sketch error is at most 3.5 / max_tracked of all places, which is below share / 4.
    k = math.ceil(2 / share)
    max_tracked = math.ceil(16 / share)
    top_k_sql = (
        f"approx_top_k({{0}}, {k}, {max_tracked}) FILTER (WHERE {{0}} IS NOT NULL)"
    )
    return (
        _aggregate_by_key_type(places, kind_places="count({})", top=top_k_sql)
        .selectExpr("key_kind", "inline(top) AS (key_value, places)", "kind_places")
        .filter(col("places") >= 0.75 * share * col("kind_places"))
    )


def blocking_key_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comparisons each blocking key would generate, using only block sizes.

    A count that overflows 64 bits fails the job, whether or not ANSI mode is enabled.
    """
    features = {**_KEY_FEATURES, "category": "category"}
    key_arrays = {kind: f"array({name})" for kind, name in features.items()} | {
        "trigram": "trigrams"
    }
    is_fsq = col("source") == "fsq"
    blocks = (
        Snapshots.read(spark, data_dir)
        .both("source", "trigrams", *features.values())
        .selectExpr(
            "source",
            f"posexplode(array({', '.join(key_arrays.values())})) AS (kind, held)",
        )
        .selectExpr("source", "kind", "explode(held) AS value")
        .filter("value != ''")
        .groupBy("kind", "value")
        .agg((count_if(is_fsq).cast("decimal(18)") * count_if(~is_fsq)).alias("size"))
        .filter("size > 0")
    )
    # Add a placeholder per key type so that types with no blocks still get an output row.
    placeholders = spark.range(len(key_arrays), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL"
    )

    def checked_bigint(count_sql: str) -> Column:
        overflow_error = (
            f"raise_error(concat({count_sql}, ' comparisons do not fit into 64 bits'))"
        )
        return expr(
            f"bigint(if({count_sql} > {2**63 - 1}, {overflow_error}, {count_sql}))"
        )

    return (
        blocks.union(placeholders)
        .groupBy(get(lit(list(key_arrays)), col("kind")).alias("key_kind"))
        .agg(
            count("value").alias("blocks"),
            checked_bigint("nvl(sum(size), 0)").alias("comparisons"),
            plurality_vote("value", "size").alias("largest_key"),
            checked_bigint("max(size)").alias("largest_size"),
        )
    )
