"""Jobs that apply newly landed fetches to stored tables and track the changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, isnull, size, struct, when

from placematch.matching.entities import prepare_linkable_records, resolve_entities
from placematch.matching.merging import merge_places
from placematch.matching.places import PAIR_ID, Snapshots
from placematch.operators.ranking import first_per_group
from placematch.session import run_in_parallel, materialize, spread
from placematch.sources import fsq_pages
from placematch.sources.fsq_export import parse_export_places
from placematch.sources.raw_files import save_places
from placematch.sources.tables import column_names, read_table
from placematch.storage import WorkArea
from placematch.updates import refresh, releases
from placematch.updates.history import build_version_history
from placematch.updates.upserts import FeedTable, MapTable, split_into_arrival_batches

_FEED_VALUE_COLUMNS = column_names("fsq_raw")[1:]


def fsq_paged_fetch_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = fsq_pages.DEFAULT_RESULT_LIMIT,
    area: WorkArea | None = None,
) -> DataFrame:
    """Read each fetch run's pages in order until the limit, the last page or the first failure.

    Writes the places from those pages and returns each run's page and result counts and stop reason.
    """
    pages = fsq_pages.assemble_runs(read_table(spark, data_dir, "fsq_pages"), limit)
    places = fsq_pages.extract_page_places(pages.filter("taken"))
    save_places(area or WorkArea.fresh(spark), "fsq_fetched", places)
    return (
        pages.groupBy("run_id", "stop_reason")
        .agg(
            count_if("taken").alias("pages"),
            expr("sum(if(taken, results, 0)) AS results"),
        )
        .select("run_id", "pages", "results", "stop_reason")
    )


def upsert_fsq_places(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    area: WorkArea | None = None,
) -> DataFrame:
    """Upsert landed pages, including late-arriving ones, into the stored FSQ table."""
    table = FeedTable(area or WorkArea.fresh(spark))
    table.start(read_table(spark, data_dir, "fsq_raw"))
    for pages in split_into_arrival_batches(
        read_table(spark, data_dir, "fsq_pages"), batches
    ):
        table.apply(spread(pages))
    return table.read()


def upsert_osm_places(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    area: WorkArea | None = None,
) -> DataFrame:
    """Apply landed inserts, updates and closures to the stored OSM table."""
    table = MapTable(area or WorkArea.fresh(spark))
    table.start(read_table(spark, data_dir, "osm_raw"))
    for responses in split_into_arrival_batches(
        read_table(spark, data_dir, "osm_responses"), batches
    ):
        table.apply(spread(responses))
    return table.read()


def export_feed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the bulk export against the FSQ snapshot, giving a status and changed columns per id."""
    values = struct(*_FEED_VALUE_COLUMNS)
    export = (
        parse_export_places(spread(read_table(spark, data_dir, "fsq_export")))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min(values).alias("export"),
            (F.min(values) != F.max(values)).alias("conflicts"),
        )
    )
    feed = (
        read_table(spark, data_dir, "fsq_raw")
        .distinct()
        .select("id", values.alias("feed"))
    )

    def diff_expr(name: str) -> str:
        template = "nanvl({}, NULL)" if name in ("lat", "lng") else "nullif({}, '')"
        is_equal = " <=> ".join(
            template.format(f"{side}.{name}") for side in ("export", "feed")
        )
        return f"if({is_equal}, NULL, '{name}')"

    changes = expr(
        f"array_compact(array({', '.join(map(diff_expr, _FEED_VALUE_COLUMNS))}))"
    )
    status = (
        when(col("conflicts"), "conflicting")
        .when(isnull("feed"), "only_export")
        .when(isnull("export"), "only_feed")
        .when(size("changes") > 0, "changed")
        .otherwise("same")
    )
    return (
        export.join(feed, "id", "full")
        .withColumn("changes", changes)
        .withColumn("status", status)
        .selectExpr(
            "id",
            "status",
            "if(status = 'changed', changes, array()) AS changed_columns",
        )
    )


def fsq_place_history(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Store each fetched place's versions and validity intervals to track moves and edits."""
    places = fsq_pages.flatten_pages(spread(read_table(spark, data_dir, "fsq_pages")))
    latest_first = [desc("page_id"), desc("entry_no")]
    deduped = first_per_group(
        places.filter("id IS NOT NULL"), ["id", "fetched_at"], latest_first
    )
    history = build_version_history(materialize(deduped), _FEED_VALUE_COLUMNS)
    return (area or WorkArea.fresh(spark)).replace_table("fsq_place_history", history)


def _read_fetches(spark: SparkSession, data_dir: str) -> refresh.Fetches:
    landed = (
        read_table(spark, data_dir, name) for name in ("fsq_pages", "osm_responses")
    )
    return refresh.Fetches.of(*map(spread, landed))


def incremental_rescore(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Update the stored pair scores for the fetched places only, and return the changes."""
    snapshots = Snapshots.read(spark, data_dir)
    table = (area or WorkArea.fresh(spark)).keyed_table("pair_scores", *PAIR_ID)
    fetches, _ = run_in_parallel(
        spark,
        lambda: _read_fetches(spark, data_dir),
        lambda: table.create_if_absent(lambda: refresh.pair_scores(snapshots)),
    )
    return refresh.rescore(table, snapshots, fetches)


def refresh_merged_places(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Refresh the stored merged places from new fetches and emit a change feed for consumers."""
    area = area or WorkArea.fresh(spark)
    snapshots = Snapshots.read(spark, data_dir)
    table = area.keyed_table("merged_places", "poi_key")
    fetches, _ = run_in_parallel(
        spark,
        lambda: _read_fetches(spark, data_dir),
        lambda: table.create_if_absent(lambda: merge_places(snapshots)),
    )
    return refresh.refresh_merged(area, table, snapshots, fetches)


def stable_entity_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    release: int = 2,
    area: WorkArea | None = None,
) -> DataFrame:
    """Carry entity ids over to the next release, and record merges, splits and retirements.

    Release 1 is built from the snapshots if it does not exist yet. The given ``release`` includes
    the landed fetches and inherits its ids from the previous stored release.
    """
    area, other_places = area or WorkArea.fresh(spark), read_table(
        spark, data_dir, "other_places"
    )

    def build_entities(snapshots: Snapshots) -> DataFrame:
        resolved = resolve_entities(prepare_linkable_records(snapshots, other_places))
        return resolved.select("place_key", "entity_key", "members")

    def ensure_first_release() -> None:
        if not area.has_table("entity_ids_1"):
            first = releases.build_first_release(
                build_entities(Snapshots.read(spark, data_dir))
            )
            area.replace_table("entity_ids_1", first)

    upserts = upsert_fsq_places, upsert_osm_places
    steps = (
        partial(upsert, spark, data_dir, batches=1, area=area) for upsert in upserts
    )
    *current, _ = run_in_parallel(spark, *steps, ensure_first_release)
    previous = area.table(f"entity_ids_{release - 1}")
    ids = releases.build_next_release(
        previous, materialize(build_entities(Snapshots(*current))), release
    )
    return releases.id_records(area.replace_table(f"entity_ids_{release}", ids))
