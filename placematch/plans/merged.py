"""Jobs that merge matched places, resolve entities, and report enrichments and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from placematch.functions.scores import DEFAULT_THRESHOLD_M, NAME_SIMILARITY_THRESHOLD
from placematch.functions.text import has_text
from placematch.matching.entities import (
    LINK_FEATURES,
    find_bridge_links,
    prepare_linkable_records,
    resolve_entities,
    find_similar_neighbours,
    build_golden_records,
)
from placematch.matching.merging import (
    FIELDS,
    validate_each_place_once,
    matches_with_features,
    merge_places,
)
from placematch.matching.places import OSM_ID, PAIR_ID, Snapshots
from placematch.matching.reviews import reviewed_places
from placematch.session import materialize
from placematch.sources.tables import read_table
from placematch.storage import WorkArea


def merged_places(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    area: WorkArea | None = None,
) -> DataFrame:
    """Merge the places from both sources into one stored table, with provenance and confidence.

    The new table replaces the old one only if it contains every source place exactly once.
    """
    snapshots = Snapshots.read(spark, data_dir)
    return (area or WorkArea.fresh(spark)).replace_table(
        "merged_places",
        merge_places(snapshots, threshold_m),
        check=lambda staged_df: validate_each_place_once(staged_df, snapshots),
    )


def apply_review_verdicts(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Store the merged places with confirmed pairs enforced and rejected pairs split and rematched.

    When confirmed pairs share a place, the latest verdict wins. Displaced pairs are also stored.
    """
    area = area or WorkArea.fresh(spark)
    snapshots = Snapshots.read(spark, data_dir)
    places, displaced = reviewed_places(
        snapshots, read_table(spark, data_dir, "match_labels")
    )
    area.replace_table("displaced_verdicts", displaced)
    return area.replace_table(
        "reviewed_places",
        places,
        check=lambda staged_df: validate_each_place_once(staged_df, snapshots),
    )


def osm_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for an OSM place's missing tags from its matched FSQ place."""
    features = ("name", "address", "phone", "website", "phone_text", "website_text")
    # Each entry is (tag key, presence check, feature to check, column with the suggested value).
    tag_specs = [
        ("name", has_text, "name", "fsq_name"),
        ("addr:full", has_text, "address", "fsq_address"),
        ("phone", isnotnull, "phone", "fsq_phone_text"),
        ("website", isnotnull, "website", "fsq_website_text"),
    ]
    suggestions = [
        struct(
            lit(tag).alias("tag_key"),
            col(value_col).alias("suggested_value"),
            (
                has_value(col(f"fsq_{feature}")) & ~has_value(col(f"osm_{feature}"))
            ).alias("is_wanted"),
        )
        for tag, has_value, feature, value_col in tag_specs
    ]
    return (
        matches_with_features(Snapshots.read(spark, data_dir), *features)
        .select(*OSM_ID, inline(array(*suggestions)), "fsq_id", "confidence")
        .filter("is_wanted")
        .drop("is_wanted")
    )


def match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the normalised fields whose values differ between the two sources of a matched place."""
    fields = {
        "name": "match_name",
        "category": "category",
        "phone": "phone",
        "website": "website",
    }
    stack_args = ", ".join(
        f"'{field}', fsq_{name}, osm_{name}" for field, name in fields.items()
    )
    unpivoted = matches_with_features(
        Snapshots.read(spark, data_dir), *fields.values()
    ).selectExpr(
        *PAIR_ID,
        f"stack({len(fields)}, {stack_args}) AS (field, fsq_value, osm_value)",
        "confidence",
    )
    return unpivoted.filter(
        "fsq_value != osm_value AND fsq_value != '' AND osm_value != ''"
    )


def duplicates_within_source(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    min_jaccard: float = NAME_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find duplicates within each source: nearby places with similar names."""
    places = materialize(Snapshots.read(spark, data_dir).both(*LINK_FEATURES, "source"))
    return find_similar_neighbours(places, threshold_m, min_jaccard, within=["source"])


def _read_linkable_records(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    other_places = read_table(spark, data_dir, "other_places")
    return prepare_linkable_records(
        Snapshots.read(spark, data_dir), other_places, *features
    )


def multi_source_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    min_jaccard: float = NAME_SIMILARITY_THRESHOLD,
    area: WorkArea | None = None,
) -> DataFrame:
    """Run entity resolution across all sources and store the record-to-entity mapping."""
    resolved = resolve_entities(
        _read_linkable_records(spark, data_dir), threshold_m, min_jaccard
    )
    entities = resolved.select("place_key", "entity_key", "members")
    return (area or WorkArea.fresh(spark)).replace_table("place_entities", entities)


def fragile_entity_links(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    min_jaccard: float = NAME_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Audit entities for over-merging by finding bridges: links whose removal splits an entity."""
    return find_bridge_links(
        _read_linkable_records(spark, data_dir), threshold_m, min_jaccard
    )


def golden_records(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    min_jaccard: float = NAME_SIMILARITY_THRESHOLD,
    area: WorkArea | None = None,
) -> DataFrame:
    """Store one golden record per entity, choosing each field by a vote of its member records."""
    records = _read_linkable_records(spark, data_dir, "source", *FIELDS)
    members = materialize(resolve_entities(records, threshold_m, min_jaccard))
    area = area or WorkArea.fresh(spark)
    return area.replace_table("golden_records", build_golden_records(members))
