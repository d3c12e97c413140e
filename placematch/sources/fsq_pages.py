"""Parse paginated search results from the commercial FSQ feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    posexplode,
    transform,
    try_variant_get,
)

from placematch.functions.json_text import (
    parse_json_entry,
    variant_to_double,
    string_value,
)
from placematch.functions.reuse import settled
from placematch.operators.ranking import first_per_group, top_per_group
from placematch.operators.skew import lookup_join
from placematch.session import materialize, union_all
from placematch.sources.landing import parse_bodies

DEFAULT_RESULT_LIMIT = 50

_ENTRY_SCHEMA = """
    fsq_id variant, name variant, website variant, tel variant,
    geocodes struct<main struct<latitude variant, longitude variant>>,
    location struct<formatted_address variant>,
    categories array<variant>
"""

# Sort key for records of the same place; greater values are more recent.
RECENCY_COLUMNS = ["fetched_at", "page_id", "entry_no"]


def parse_pages(raw_pages: DataFrame) -> DataFrame:
    """Parse each landed page into a ``document``, or record the failure in ``problem``."""
    return parse_bodies(raw_pages, "results", "context struct<next_cursor string>")


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the failed or unreadable pages with their status and ``problem``."""
    return pages.filter("problem IS NOT NULL").drop("document")


def extract_page_places(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per entry, with lineage and raw place columns."""
    lineage_cols = ["run_id", "fetched_at", "page_id"]
    entries = pages.select(
        *lineage_cols, posexplode("document.results").alias("entry_no", "text")
    )
    entries = entries.withColumn("entry", parse_json_entry(col("text"), _ENTRY_SCHEMA))
    entry, empty = col("entry"), lit("")
    labels = transform(
        entry["categories"],
        lambda item: coalesce(
            string_value(try_variant_get(item, "$.name", "variant")), empty
        ),
    )
    address = string_value(entry["location"]["formatted_address"])
    places = entries.select(
        *lineage_cols,
        "entry_no",
        string_value(entry["fsq_id"]).alias("id"),
        string_value(entry["name"]).alias("name"),
        variant_to_double(entry["geocodes"]["main"]["latitude"]).alias("lat"),
        variant_to_double(entry["geocodes"]["main"]["longitude"]).alias("lng"),
        coalesce(address, empty).alias("formatted_address"),
        concat_ws(", ", labels).alias("categories"),
        string_value(entry["website"]).alias("website"),
        string_value(entry["tel"]).alias("phone"),
    )
    return settled(places, "id", "lat", "lng")


def flatten_pages(raw_pages: DataFrame) -> DataFrame:
    """Parse landed pages and apply ``extract_page_places``. Supports streaming DataFrames."""
    return extract_page_places(parse_pages(raw_pages))


def get_latest_places(places: DataFrame) -> DataFrame:
    """Return the latest record for each non-null place id."""
    return first_per_group(
        places.filter("id IS NOT NULL"), ["id"], [desc(c) for c in RECENCY_COLUMNS]
    )


def assemble_runs(raw_pages: DataFrame, limit: int = DEFAULT_RESULT_LIMIT) -> DataFrame:
    """Parse the latest attempt at each page and add ``taken`` and its run's ``stop_reason``.

    A run consumes whole pages in order. It stops before an invalid page ('error'), or after the
    page that reaches ``limit`` results ('limit') or has no cursor ('end'). Otherwise it is
    'incomplete'.
    """
    if limit < 1:
        raise ValueError(f"the result limit must be at least 1, not {limit}")
    latest_first = [desc("fetched_at"), desc("page_id")]
    pages = parse_pages(first_per_group(raw_pages, ["run_id", "page_no"], latest_first))
    pages = materialize(
        pages.withColumn("results", expr("nvl(array_size(document.results), 0)"))
    )

    # The limit can only be reached within the first `limit` non-empty pages, so the running total
    # is restricted to those, regardless of run length.
    non_empty_pages = pages.filter("results > 0").select("run_id", "page_no", "results")
    running_total = F.sum("results").over(
        Window.partitionBy("run_id").orderBy("page_no")
    )
    first_pages = top_per_group(
        non_empty_pages, ["run_id"], ["page_no"], limit, "_rank"
    )
    stops_by_reason = {
        "error": pages.filter("problem IS NOT NULL"),
        "limit": first_pages.withColumn("so_far", running_total).filter(
            col("so_far") >= limit
        ),
        "end": pages.filter("nvl(document.context.next_cursor, '') = ''"),
    }
    stops = union_all(
        df.selectExpr(
            "run_id", f"struct(page_no, {precedence}, '{reason}' AS reason) AS stop"
        )
        for precedence, (reason, df) in enumerate(stops_by_reason.items())
    )
    first_stop = stops.groupBy("run_id").agg(F.min("stop").alias("stop"))
    return lookup_join(pages, first_stop, ["run_id"]).selectExpr(
        *pages.columns,
        "problem IS NULL AND nvl(page_no <= stop.page_no, true) AS taken",
        "nvl(stop.reason, 'incomplete') AS stop_reason",
    )
