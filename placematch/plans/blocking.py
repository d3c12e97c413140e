"""Blocking jobs that find candidates by name, embedding, contact or address instead of radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, nvl

from placematch.embeddings import NameEncoder
from placematch.embeddings.search import BlockingConfig, find_nearest_names
from placematch.functions import addresses
from placematch.functions.geo import distance_km
from placematch.functions.names import to_alphanumeric
from placematch.functions.reuse import settled
from placematch.functions.scores import WIDE_THRESHOLD_M
from placematch.matching.pairs import with_name_jaccard
from placematch.matching.places import FSQ_ID, OSM_ID, Snapshots, feature, normalise_osm
from placematch.matching.strategies import contact_matches, find_nearest_same_name
from placematch.operators.name_join import similar_names, similar_names_by_minhash
from placematch.operators.skew import salted_join, single_pass_lookup_join
from placematch.operators.spatial_join import prefixed
from placematch.plans.inputs import default_encoder
from placematch.session import materialize_all, spread
from placematch.sources.tables import read_table
from placematch.storage import WorkArea


def _distinct_names_by_source(
    spark: SparkSession, data_dir: str, name_expr: Column
) -> list[DataFrame]:
    """Return the distinct values of ``name_expr`` in FSQ and in OSM, ignoring null names."""
    raw_dfs = (read_table(spark, data_dir, table) for table in ("fsq_raw", "osm_raw"))
    return [
        df.filter("name IS NOT NULL").select(name_expr.alias("name")).distinct()
        for df in raw_dfs
    ]


def similar_names_exact(
    spark: SparkSession, data_dir: str, *, jaccard: float = 0.8
) -> DataFrame:
    """Find all FSQ/OSM name pairs that meet the trigram Jaccard similarity threshold.

    Names are normalised to a-z and 0-9, and each is returned with its place count.
    """
    snapshots = Snapshots.read(spark, data_dir)
    place_dfs = snapshots.fsq("squashed_name"), snapshots.osm("squashed_name")
    fsq_counts_df, osm_counts_df = materialize_all(
        *(df.groupBy(col("squashed_name").alias("name")).count() for df in place_dfs)
    )
    pairs_df = similar_names(fsq_counts_df, osm_counts_df, jaccard).toDF(
        "fsq_name", "osm_name", "jaccard"
    )
    for source, counts_df in (("fsq", fsq_counts_df), ("osm", osm_counts_df)):
        counts_df = counts_df.toDF(f"{source}_name", f"{source}_places")
        pairs_df = single_pass_lookup_join(
            pairs_df, counts_df, [f"{source}_name"], "inner"
        )
    return pairs_df.select(
        "fsq_name", "osm_name", "jaccard", "fsq_places", "osm_places"
    )


def similar_names_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    jaccard: float = 0.7,
    miss_rate: float = 0.03,
    band_width: int = 6,
) -> DataFrame:
    """Find similar but non-identical normalised names across sources using MinHash LSH.

    The search is approximate and may miss some pairs.
    """
    name_dfs = _distinct_names_by_source(spark, data_dir, to_alphanumeric(col("name")))
    pairs_df = similar_names_by_minhash(*name_dfs, jaccard, miss_rate, band_width)
    return pairs_df.toDF("fsq_name", "osm_name", "jaccard").filter(
        "fsq_name != osm_name"
    )


def nearest_names_by_embedding(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbors: int = 3,
    min_cosine: float = 0.8,
    blocking: BlockingConfig = BlockingConfig(),
    encoder: NameEncoder | None = None,
) -> DataFrame:
    """Find each FSQ name's approximate nearest neighbours among the OSM name embeddings."""
    encoder = encoder or default_encoder(spark, data_dir)
    name_dfs = _distinct_names_by_source(spark, data_dir, col("name"))
    neighbors_df = find_nearest_names(
        *name_dfs, encoder, neighbors, min_cosine, blocking
    )
    return neighbors_df.toDF("fsq_name", "neighbor_no", "osm_name", "cosine")


def same_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match FSQ places to the nearest OSM place with the same name, ignoring legal suffixes."""
    return find_nearest_same_name(Snapshots.read(spark, data_dir))


def same_contact_matches(
    spark: SparkSession, data_dir: str, *, threshold_m: float = WIDE_THRESHOLD_M
) -> DataFrame:
    """Match on phone or website, which also recovers places with wrong or missing coordinates."""
    return contact_matches(Snapshots.read(spark, data_dir), threshold_m)


def link_by_address(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Write each place's normalised street address, then join FSQ and OSM places on it.

    OSM address tags take precedence over the free-text address. Coordinates are not required.
    """
    snapshots = Snapshots.read(spark, data_dir)
    address_cols = addresses.ADDRESS_PARTS
    text_address = addresses.parse_address_text(col("address"))
    tag_address = addresses.parse_address_tags(col("tags"))
    fsq_df = snapshots.fsq_rows.withColumn("parts", text_address)
    osm_df = normalise_osm(spread(snapshots.osm_raw), "tags").withColumn(
        "parts", nvl(tag_address, text_address)
    )
    place_cols = [*FSQ_ID, *OSM_ID, "source", "name", "lat", "lon"]
    places_df = fsq_df.unionByName(osm_df, allowMissingColumns=True).select(
        *place_cols, addresses.normalize_address(col("parts")).alias("standard")
    )
    places_df = (
        settled(places_df, "standard")
        .dropna(subset="standard")
        .select(*place_cols, "standard.*")
    )
    addresses_df = (area or WorkArea.fresh(spark)).replace_table(
        "place_addresses", places_df.distinct()
    )

    def select_source(source: str, id_cols: list[str]) -> DataFrame:
        df = addresses_df.filter(col("source") == source)
        df = df.select(*id_cols, *address_cols, "lat", "lon", feature("trigram_codes"))
        return prefixed(df, source, *address_cols)

    pairs_df = with_name_jaccard(
        salted_join(
            select_source("fsq", FSQ_ID), select_source("osm", OSM_ID), address_cols
        )
    )
    distance = distance_km("fsq_lat", "fsq_lon", "osm_lat", "osm_lon").alias(
        "distance_km"
    )
    return pairs_df.select(*FSQ_ID, *OSM_ID, *address_cols, "name_jaccard", distance)
